"""Column expressions and column naming helpers. None of them triggers a Spark job."""
