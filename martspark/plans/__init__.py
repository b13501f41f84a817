"""The warehouse's jobs and reports, one package per business domain.

A job is a function of a session and the folder that holds the raw inputs; it returns a DataFrame. Jobs
that store tables also take ``warehouse_dir`` and, without it, start from an empty warehouse. Each
package's ``sql`` module states the same results independently, in DuckDB's SQL, for the tests.
"""
