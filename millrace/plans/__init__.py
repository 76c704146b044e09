"""Jobs: the medallion stages, reports and maintenance runs over the layers.

Every job function named after a query takes ``(spark, tables_dir)``, where
``tables_dir`` is a folder of Parquet input tables (``raw_readings``,
``curated_readings``, ``machines``), and returns a DataFrame.
"""
