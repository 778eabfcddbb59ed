"""End-to-end jobs over the project's tables.

Every job takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame. Jobs
that must leave tables behind write them under a fresh run folder in the
shared folder (``spark.checkpoint.dir``) unless given ``out_dir``.
"""
