"""Jobs and reports, each a function that takes (spark, export_folder) and returns a DataFrame.

Reports read the export directly. Jobs that write data run in a sandbox populated from the
export and return the rows they wrote. Each module has a companion `_sql` module with
equivalent DuckDB queries, which the tests use as a reference.
"""
