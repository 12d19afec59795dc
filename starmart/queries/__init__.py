"""Predefined jobs with the signature ``query(spark, folder)``, each returning a DataFrame.

A query reads the source tables in ``folder`` and runs one job end to end with the settings in
``scenario``. Any output is written to a new directory under ``spark.checkpoint.dir``. To use a
persistent warehouse or different settings, call the underlying functions directly.

The ``*_SQL`` constant after each query defines its expected result in DuckDB SQL, independently
of the Spark code. The tests compare the two.
"""
