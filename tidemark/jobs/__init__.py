"""Ready-made reports and loads over a folder of tables (``<name>.parquet`` each).

Every job is a function ``job(spark, tables_dir) -> DataFrame``. Where a job's result can be stated
in SQL, the SQL sits beside it as a module constant named ``<JOB>_SQL``, written for DuckDB with
the tables registered as views under their own names; the tests compare the two.
"""
