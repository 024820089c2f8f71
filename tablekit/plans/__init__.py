"""Reports and jobs: each module pairs DataFrame transforms with jobs that read a warehouse.

A transform takes DataFrames and parameters and returns a lazy DataFrame. A job takes
``(spark, warehouse)``, where ``warehouse`` is a folder of ``<table>.parquet`` datasets, reads
the tables it needs and applies the transform with the report's standard parameters.
Where a result can be stated in SQL, a ``*_SQL`` constant beside the job states it over
views named after the tables; tests run it in DuckDB and compare.
"""
