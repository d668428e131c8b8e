"""End-to-end jobs bound to named input tables.

Every job takes a SparkSession and the folder holding the input tables and returns a
DataFrame. Jobs that write (ingest, upserts, streams, models) write below the session's
shared checkpoint folder in a fresh sub-folder per run.
"""
