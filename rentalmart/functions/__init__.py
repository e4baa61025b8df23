"""Column expressions and key assignment shared by the jobs."""
