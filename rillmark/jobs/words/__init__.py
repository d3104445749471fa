"""Word counts over lines of text, as totals, running counts and changelogs."""
