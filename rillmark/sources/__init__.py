"""Data sources: tables, text, topics and databases."""
