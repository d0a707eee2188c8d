"""End-to-end jobs over a folder of input tables.

Every job here is a function ``job(spark, tables_dir) -> DataFrame`` that
reads the tables it needs from ``tables_dir`` (one ``<name>.parquet`` per
table) and returns its result lazily; nothing is collected to the driver.
"""
