"""Column expressions shared by the features and reports."""
