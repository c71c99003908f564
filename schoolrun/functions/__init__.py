"""Column expressions for timestamps, text, incident filters and scores."""
