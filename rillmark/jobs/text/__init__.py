"""Text jobs: copying lines, merging them and transforming them with user-defined functions."""
