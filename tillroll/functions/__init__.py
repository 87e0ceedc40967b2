"""Column expressions shared by the operators: grammar, serving keys, time buckets."""
