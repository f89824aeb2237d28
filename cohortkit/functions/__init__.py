"""Column expressions shared by the jobs: exact ratios and means, SQL-style text slicing, dates."""
