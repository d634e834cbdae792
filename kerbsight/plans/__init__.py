"""Predefined queries over a data directory that contains the input tables as ``<table>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write also take an ``output`` directory,
which defaults to a new one under ``spark.checkpoint.dir``. Most queries have a ``.sql`` file alongside them with the
equivalent DuckDB SQL, used as documentation and in tests; see :mod:`kerbsight.plans.statements`.
"""
