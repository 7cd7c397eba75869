"""Column expressions for JSON values, timestamps and field conversions. None of them uses a Python UDF."""
