"""Whole jobs over a folder of tables.

Every job function here has the signature ``(spark, tables_dir, ...)``: it
reads the tables it needs from ``tables_dir`` with declared schemas, runs the
operators, writes what the job must keep under the session's workspace, and
returns the result as a DataFrame.
"""
