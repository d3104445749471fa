"""Sales per category: the live dashboard and daily reports."""
