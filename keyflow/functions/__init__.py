"""Column expressions shared by the operators and jobs."""
