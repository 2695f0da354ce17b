"""railpulse: a Spark-native warehouse and analytics library for urban rail feeds and census data.

Two rail operators deliver station, timetable and passenger-survey records; an address list, a postal
lookup and a census describe where stations are and who lives and works around them. The library turns
those raw inputs into four typed tables (stations, timetables, population, passengers), checks them with
declarative quality rules, and answers questions that relate ridership and service to the day/night
population of each municipality.

Everything is expressed with the DataFrame API and built-in Spark expressions so that Catalyst can prune
columns, push filters into the Parquet scans and choose join strategies; the same code runs on a laptop
and on a large cluster.
"""

__all__ = ["schemas", "session"]
