"""Column expressions for ratings, titles, timestamps, error metrics and vectors."""
