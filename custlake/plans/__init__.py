"""Batch jobs that populate the lake: ingest, crawl, silver, gold, and the refresh job that runs them in sequence."""
