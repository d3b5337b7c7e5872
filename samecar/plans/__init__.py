"""The jobs. Each takes a session and the root folder of its input tables, and returns a DataFrame.

Jobs that store something also take `out`, the root to write under; by default it is a new folder in the
shared scratch space. Durations are milliseconds, and a negative gap means that the first driver is faster.
Beside a module, `<module>_sql` states the same results in DuckDB's SQL, for the tests.
"""
