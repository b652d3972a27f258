"""End-to-end jobs over a folder of named tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet``, and returns its result as a DataFrame.
Jobs that export files write them under the session's shared folder.
"""
