"""Column expressions and the small matrix helpers that run inside tasks."""
