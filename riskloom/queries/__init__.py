"""Predefined queries and jobs over a directory of Parquet tables.

Each is a function ``(spark, data_dir) -> DataFrame``. Jobs that write tables use a temporary warehouse and
return the resulting data. To persist the tables, call the job in :mod:`riskloom.plans` with your own
warehouse. Queries expressible in plain SQL are tested against a reference implementation in ``sql/``.
"""
