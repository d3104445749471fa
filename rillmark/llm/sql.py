"""DuckDB equivalents of the corpus queries that can be expressed in SQL, run against the same tables."""

from rillmark.llm.quality import RULES, STANDARD_POLICY

_FAILURE_BITS = " + ".join(f"if({rule.fails_when}, {rule.mask}, 0)" for rule in RULES)
_FAILED_RULES = " || ".join(
    f"if({rule.fails_when}, ['{rule.name}'], [])" for rule in STANDARD_POLICY.rules
)

QUALITY_VERDICTS_SQL = rf"""
WITH pieces AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces
), runs AS (
    SELECT doc_id, place, word = lag(word) OVER (PARTITION BY doc_id ORDER BY place) AS doubled,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS covered
    FROM (SELECT * FROM runs WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT covered) FROM repeated WHERE doc_id = pieces.doc_id) AS n_repeat_words,
           len(lines) AS n_lines, length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           (SELECT count(*) FROM runs WHERE doc_id = pieces.doc_id AND doubled) AS n_doubled_words,
           len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) AS n_ellipsis_lines
    FROM pieces
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, len({_FAILED_RULES}) = 0 AS kept,
       n_lines, n_letters, n_capitals, n_doubled_words, n_bullet_lines, n_ellipsis_lines,
       CAST({_FAILURE_BITS} AS BIGINT) AS failure_bits, '{STANDARD_POLICY.version}' AS policy, {_FAILED_RULES} AS failed_rules
FROM measured
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           CAST(list_inner_product(asking.steps, other.steps) AS BIGINT) AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id != other.vec_id WHERE asking.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
