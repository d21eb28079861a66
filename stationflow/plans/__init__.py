"""Predefined queries over a directory of input tables.

Each query is a function in its topic's ``queries`` module that takes ``(spark, data_dir)`` plus
optional keyword arguments. Queries that run a job create a new store in the cluster's shared
directory and read their result back from it. If a query can be expressed in SQL, ``<query>.sql``
next to the module holds the DuckDB equivalent, and the tests compare the two.
"""
