"""DuckDB reference queries for the text jobs, using the same input tables."""

from rillmark.jobs.words.sql import OCCURRENCES

WORDS_OF_LINES = OCCURRENCES

LINE_COUNTS = (
    "SELECT count(*) AS lines_counted, count(*) AS lines_written FROM text_lines"
)

MERGED_LINES = (
    "SELECT raw_line FROM text_lines UNION ALL SELECT raw_line FROM traffic_lines"
)

MASKED_LINES = """
SELECT seq, array_to_string([CASE WHEN piece = 'godie' THEN '***' ELSE piece END FOR piece IN pieces], ' ')
           AS masked_line,
       CAST(len([piece FOR piece IN pieces IF piece = 'godie']) AS INTEGER) AS masked_words
FROM (SELECT seq, string_split(raw_line, ' ') AS pieces FROM text_lines WHERE replace(raw_line, ' ', '') <> '')
"""
