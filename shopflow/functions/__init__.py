"""Column expressions shared by the jobs: parsing, shape checks and formatting."""
