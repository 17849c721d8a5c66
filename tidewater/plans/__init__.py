"""End-to-end batch jobs: read tables, apply operators, publish results.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` folder per input table, and returns a DataFrame.
Jobs that publish tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return the published rows.
"""
