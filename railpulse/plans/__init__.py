"""Composite jobs: warehouse table builders, quality checks, reports and analyses."""
