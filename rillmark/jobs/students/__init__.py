"""Students and exam scores: lookups, relational tables and publishing."""
