"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each query reads the tables in ``data_dir``, runs a job or report over them in full and returns the
result. Streaming jobs run until their input is exhausted. Each query module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference.
"""
