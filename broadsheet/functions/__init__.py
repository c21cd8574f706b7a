"""Column expressions for headlines, timestamps, URLs, JSON strings and categories."""
