"""Column expressions and aggregate measures shared by all jobs."""
