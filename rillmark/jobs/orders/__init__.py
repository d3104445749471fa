"""E-commerce order jobs: windowing, late data, running aggregates, reviews and routing."""
