"""Column expressions whose semantics differ from Spark's similarly named built-ins."""
