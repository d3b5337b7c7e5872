"""Row-level column expressions. Each function takes a column name or any SQL expression."""
