"""Jobs over stored tables: f(spark, folder) -> DataFrame, the writing jobs, and DuckDB statements used as tests."""
