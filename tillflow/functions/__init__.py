"""Column expressions: payload typing, time buckets and business rules."""
