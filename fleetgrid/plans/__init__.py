"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` run a job with its default parameters on a directory of tables
and return the result. Each ``*_sql`` module holds the reference SQL queries for the matching job module.
"""
