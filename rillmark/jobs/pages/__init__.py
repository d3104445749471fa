"""Page events: a typed table over a JSON topic, filtering, and visitor counts."""
