from railpulse.cli import main

main()
