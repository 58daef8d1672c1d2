"""Batch jobs over the lender's tables.

A job takes ``(spark, data_dir)`` and returns its result. Jobs that write audit artifacts also take
``output_dir``. Each ``*_sql`` module is an independent DuckDB SQL reference implementation of the
matching job module, and the tests compare their results.
"""
