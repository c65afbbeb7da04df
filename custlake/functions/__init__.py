"""Column expression builders. All use built-in Spark functions, avoiding Python UDF overhead."""
