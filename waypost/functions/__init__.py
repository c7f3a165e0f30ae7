"""Column expressions shared by the jobs: rule parsing, rule text, times, keys."""
