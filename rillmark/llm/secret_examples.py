"""Synthetic training data for secret detection, for teams without labelled findings of their own.

No value here is a real secret: each is generated from hashes of the row id, in the public format of a
credential or of a common false positive.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    concat,
    left,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    right,
    size,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from rillmark.llm.secret_features import DICTIONARY
from rillmark.llm.secret_scan import CONTEXT_CHARS

# In the templates below, {hex 32 64} expands to 32 to 64 random symbols from the alphabet named hex.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + string.digits * 2 + "!#&*?_-",
    "snake": [f"{word}_" for word in DICTIONARY],
    "folder": [f"{word}/" for word in DICTIONARY],
    "camel": [word.capitalize() for word in DICTIONARY],
    "shout": [word.upper() for word in DICTIONARY],
    "word": DICTIONARY,
    "x": "x",
}

ISSUER_TOKEN_TEMPLATES = (
    "AKIA{upper 16 16}",
    "ASIA{upper 16 16}",
    "ghp_{mixed 36 36}",
    "glpat-{mixed 20 20}",
    "xoxb-{digit 11 12}-{digit 11 12}-{mixed 24 24}",
    "sk_live_{mixed 24 32}",
    "AIza{mixed 35 35}",
    "eyJ{mixed 20 40}.eyJ{mixed 30 90}.{mixed 43 43}",
    "-----BEGIN PRIVATE KEY-----\n{base 64 400}\n-----END PRIVATE KEY-----",
)
RANDOM_TOKEN_TEMPLATES = (
    "{hex 16 32}",
    "{hex 32 64}",
    "{hex 40 40}",
    "{mixed 16 48}",
    "{base 40 40}",
    "{base 22 86}==",
)
PASSWORD_TEMPLATES = (
    "{typed 8 24}",
    "{hex 10 24}",
    "{mixed 8 16}",
    "{lower 4 8}{digit 2 4}{typed 1 3}",
)
PLACEHOLDER_TEMPLATES = (
    "your_{snake 1 2}here",
    "<{snake 1 2}{word 1 1}>",
    "${{shout 1 1}_{shout 1 2}}",
    "{shout 1 2}_{shout 1 2}",
    "{word 1 2}.{snake 0 2}{word 1 1}",
    "{word 1 1}{camel 1 3}()",
    "{word 2 3}",
    "{x 6 32}",
    "********",
    "changeme",
    "[REDACTED]",
)
SAMPLE_TOKEN_TEMPLATES = (
    "AKIA{upper 9 9}EXAMPLE",
    "ghp_{x 36 36}",
    "sk_live_{x 24 24}",
)
IDENTIFIER_TEMPLATES = (
    "{hex 8 8}-{hex 4 4}-4{hex 3 3}-{hex 4 4}-{hex 12 12}",
    "{word 1 1}{camel 3 6}{digit 0 2}",
    "{snake 3 5}v{digit 1 2}",
    "{folder 3 6}{word 1 1}{digit 1 4}",
    "{lower 8 20}-{digit 4 8}-{lower 3 12}",
    "{digit 16 24}",
)

# Templates for the text around a value. The pipe character marks the value's position.
CREDENTIAL_CONTEXTS = (
    "password=|",
    'password = "|"',
    "DB_PASSWORD: |",
    "pwd='|'",
    'token = "|"',
    "access_token=|",
    '"api_key": "|",',
    "export SECRET_KEY=|",
    "client_secret: |",
    "Authorization: Bearer |",
    "postgres://{lower 3 8}:|@{lower 4 9}/",
)
IDENTIFIER_CONTEXTS = (
    "commit |",
    "sha256: |",
    'checksum = "|"',
    '"integrity": "|",',
    "request_id=|",
    "public_key: |",
)
SAMPLE_CONTEXTS = ('example_token = "|"', "fake_password=|", 'key = "|"  # dummy value')
PROSE_CONTEXTS = ("|", "(|)", '"|"', "{word 1 1} = |")

PATH_TEMPLATES = (
    "",
    "{lower 3 9}",
    "src/{word 1 2}.py",
    ".env",
    "config/{word 1 1}.yaml",
    "docs/{word 1 1}.md",
)
SAMPLE_PATH_TEMPLATES = (
    "",
    "tests/{word 1 2}.py",
    "examples/{word 1 1}.js",
    "README.md",
)

# Each spec is (is_secret, value templates, context templates, path templates).
FINDING_SPECS = (
    (True, ISSUER_TOKEN_TEMPLATES, PROSE_CONTEXTS, PATH_TEMPLATES),
    (
        True,
        ISSUER_TOKEN_TEMPLATES,
        CREDENTIAL_CONTEXTS + IDENTIFIER_CONTEXTS,
        PATH_TEMPLATES,
    ),
    (True, RANDOM_TOKEN_TEMPLATES, CREDENTIAL_CONTEXTS, PATH_TEMPLATES),
    (True, PASSWORD_TEMPLATES, CREDENTIAL_CONTEXTS, PATH_TEMPLATES),
    (
        False,
        PLACEHOLDER_TEMPLATES,
        CREDENTIAL_CONTEXTS,
        PATH_TEMPLATES + SAMPLE_PATH_TEMPLATES,
    ),
    (
        False,
        SAMPLE_TOKEN_TEMPLATES,
        CREDENTIAL_CONTEXTS + PROSE_CONTEXTS,
        PATH_TEMPLATES + SAMPLE_PATH_TEMPLATES,
    ),
    (
        False,
        RANDOM_TOKEN_TEMPLATES + PASSWORD_TEMPLATES,
        SAMPLE_CONTEXTS,
        SAMPLE_PATH_TEMPLATES,
    ),
    (
        False,
        RANDOM_TOKEN_TEMPLATES,
        IDENTIFIER_CONTEXTS + PROSE_CONTEXTS[:3],
        PATH_TEMPLATES,
    ),
    (False, IDENTIFIER_TEMPLATES, IDENTIFIER_CONTEXTS + PROSE_CONTEXTS, PATH_TEMPLATES),
)


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 9000, seed: int = 0
) -> DataFrame:
    """Generate synthetic findings with the schema ``train_secret_model`` expects. Deterministic for a given seed."""

    def random_int(upper_bound: Column, *salt: Column) -> Column:
        return pmod(xxhash64("id", lit(seed), *salt), upper_bound).cast("int")

    def choose_template(
        name: str, templates_by_kind: Sequence[Sequence[str]]
    ) -> Column:
        templates = array(*map(_string_array_literal, templates_by_kind))[col("kind")]
        return templates[random_int(size(templates), lit(name))]

    alphabets = map_from_arrays(
        _string_array_literal(list(ALPHABETS)),
        array(*map(_string_array_literal, ALPHABETS.values())),
    )

    def render_template(name: str, template: Column) -> Column:
        def expand_part(part: Column, part_index: Column) -> Column:
            fields = split(part, "[{} ]")
            salt = (lit(name), part_index)
            alphabet = alphabets[fields[1]]
            min_count = fields[2].cast("int")
            max_count = fields[3].cast("int")
            choices = array_repeat(
                alphabet, min_count + random_int(max_count - min_count + 1, *salt)
            )
            sampled = transform(
                choices,
                lambda symbols, index: symbols[random_int(size(symbols), *salt, index)],
            )
            return when(part.rlike(r"^\{\w"), array_join(sampled, "")).otherwise(part)

        parts = regexp_extract_all(template, lit(r"\{\w+ \d+ \d+\}|\{|[^{]+"), 0)
        return array_join(transform(parts, expand_part), "").alias(name)

    labels, value_templates, context_templates, path_templates = zip(*FINDING_SPECS)
    filler = lit(" {lower 2 9} {lower 2 9} {lower 2 9} ")
    base_df = spark.range(num_rows).withColumn(
        "kind", (col("id") % len(FINDING_SPECS)).cast("int")
    )
    rendered_df = base_df.select(
        render_template("value", choose_template("value", value_templates)),
        render_template(
            "around",
            concat(filler, choose_template("around", context_templates), filler),
        ),
        render_template("path", choose_template("path", path_templates)),
        lit(list(labels))[col("kind")].alias("is_secret"),
    )
    before = right(substring_index("around", "|", 1), lit(CONTEXT_CHARS))
    after = left(substring_index("around", "|", -1), lit(CONTEXT_CHARS))
    return rendered_df.select(
        "value", before.alias("before"), after.alias("after"), "path", "is_secret"
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return split(lit("\t".join(values)), "\t")
