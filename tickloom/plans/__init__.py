"""Predefined queries over a recorded dataset.

Each query is a function that takes (spark, folder) and returns a DataFrame. Queries that write
tables or run streams use their own scratch warehouse. If a query has a SQL equivalent, it is
stored in `sql/` under the query's name.
"""
