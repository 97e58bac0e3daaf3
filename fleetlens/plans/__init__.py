"""Runnable jobs over a folder of stored tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, applies the
session settings it relies on, reads the tables it needs with their declared
schemas and returns a DataFrame (jobs that write also return what they wrote,
read back). Reports at a time or over a range take it as an argument: a default
would leave out later data without a word.
"""
