"""Column expressions built from native Spark functions only, avoiding Python UDF overhead."""
