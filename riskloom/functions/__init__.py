"""Expressions shared by the jobs; all of them run inside the JVM.

The raw text parsers (:mod:`values`, :mod:`csv_lines`) take and return Spark SQL strings, so they can be used in
``selectExpr``, ``spark.sql`` and higher-order array functions.
"""
