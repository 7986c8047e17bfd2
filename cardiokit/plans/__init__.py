"""End-to-end jobs over a folder of tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs that must keep results
write them below the session's shared checkpoint folder.
"""
