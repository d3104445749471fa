"""DuckDB reference queries for the word jobs, using the same input tables."""

OCCURRENCES = """
SELECT seq, CAST(generate_subscripts(words, 1) AS INTEGER) AS word_no, unnest(words) AS word
FROM (
    SELECT seq, string_split(rtrim(raw_line, ' '), ' ') AS words FROM text_lines
    WHERE raw_line = '' OR rtrim(raw_line, ' ') <> ''
)
"""

_COUNTS = f"""
occurrences AS ({OCCURRENCES}), totals AS (
    SELECT word, count(*) AS frequency FROM occurrences GROUP BY word
), running AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, word_no) AS running_count FROM occurrences
)"""

RANKED_TOTALS = f"WITH {_COUNTS} SELECT *, rank() OVER (ORDER BY frequency DESC) AS place FROM totals ORDER BY place"

TOTALS_AS_LINES = f"WITH {_COUNTS} SELECT '(' || word || ',' || frequency || ')' AS out_line FROM totals"

TOTALS_WITHOUT_BANNED = f"WITH {_COUNTS} SELECT * FROM totals WHERE word <> 'godie'"

TOTALS_AS_MESSAGES = (
    f"WITH {_COUNTS} SELECT word, word || ':::' || frequency AS message FROM totals"
)

TOTALS_AS_HASH = f"""
WITH {_COUNTS} SELECT 'WordCount' AS hash_name, word AS hash_field, CAST(frequency AS VARCHAR) AS hash_value FROM totals
"""

ROUTED_TOTALS = f"""
WITH {_COUNTS}
SELECT 'custom' AS scheme, word, CASE WHEN word = 'hello' THEN 0 ELSE 1 END AS partition_no, frequency FROM totals
UNION ALL SELECT 'global', word, 0, frequency FROM totals
"""

RUNNING_COUNTS = f"WITH {_COUNTS} SELECT * FROM running"

FREQUENCY_CHANGES = f"""
WITH {_COUNTS}
SELECT seq, word_no, true AS is_add, word, running_count AS frequency FROM running
UNION ALL SELECT seq, word_no, false, word, running_count - 1 FROM running WHERE running_count > 1
"""

SEEN_TWICE_CHANGES = f"""
WITH {_COUNTS}
SELECT word, running_count = 2 AS is_add, seq, word_no, CAST(2 AS BIGINT) AS frequency
FROM running WHERE running_count IN (2, 3)
"""
