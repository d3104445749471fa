"""Random forest features extracted from a candidate secret and its context."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    lit,
    mask,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from rillmark.llm.columns import null_to_empty

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple("""
    access account add admin and api app array auth backup base buffer build cache change check class client
    code config connect content context count create data default delete demo dev dummy enter env error event
    example factory fake field file find for from function get handler here hidden http image index info input
    insert item json key lib list load local log main manager message model module name new none null number
    object option output page param pass password path placeholder private project public query read redacted
    release replace report request required response result sample secret server service session set src state
    store stream string table test text the this time todo token type undefined update url user util value
    version view with word write your
    """.split())

# Prefix patterns for credentials from well-known issuers.
ISSUER_PREFIXES = {
    "private_key": r"-----BEGIN",
    "aws_access_key": r"A[KS]IA[A-Z0-9]{16}$",
    "github_token": r"gh[pousr]_|github_pat_",
    "gitlab_token": r"glpat-",
    "slack_token": r"xox[abprs]-",
    "stripe_key": r"[sr]k_live_",
    "google_api_key": r"AIza",
    "web_token": r"eyJ[\w-]+\.eyJ",
}

CREDENTIAL_WORDS = r"pass|pwd|secret|token|key|auth|credential|bearer"
_IDENTIFIER_WORDS = r"sha-?\d|md5|hash|checksum|digest|commit|revision|uuid|etag|integrity|base64|public|[\W_]id\b"
_SAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|mock"
_SAMPLE_PATHS = rf"test|fixture|docs?/|readme|\.md$|lock|{_SAMPLE_WORDS}"
_SETTINGS_PATHS = (
    r"\.env|config|settings|secret|credential|\.(?:ya?ml|ini|toml|properties|pem)$"
)


def extract_candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str] = DICTIONARY,
) -> Column:
    """Return a struct of numeric features: length, character transitions, dictionary coverage, path and context.

    ``before`` and ``after`` are the text on either side of the candidate. Nulls are treated as empty strings.
    """
    value, before, after, path = map(null_to_empty, (value, before, after, path))
    length = greatest(F.length(value), lit(1))
    char_classes = mask(value, lit("A"), lit("a"), lit("9"), lit("_"))
    words_pattern = "|".join(
        re.escape(word) for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_rate(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    features = {
        "length": length,
        "digits": match_rate(value, r"\d"),
        "capitals": match_rate(value, r"[A-Z]"),
        "symbols": match_rate(value, r"[^A-Za-z0-9]"),
        "hex_digits": match_rate(value, r"[0-9a-fA-F]"),
        "class_changes": match_rate(char_classes, r"(.)(?=.)(?!\1)"),
        "digit_changes": match_rate(char_classes, r"9(?=[aA])|[aA](?=9)"),
        "case_changes": match_rate(char_classes, r"a(?=A)|A(?=a)"),
        "repeats": match_rate(value, r"(.)(?=\1)"),
        "vowel_changes": match_rate(
            value, r"(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"
        ),
        "dictionary_coverage": 1
        - F.length(regexp_replace(value, f"(?i){words_pattern}", "")) / length,
        "issuer_prefix": value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES.values())})"),
        "template_marks": value.rlike(r"^[$<{%\[]|[(\[]$|\(\)"),
        "sample_value": value.rlike(rf"(?i){_SAMPLE_WORDS}|(\w)\1{{5}}"),
        "sample_path": path.rlike(f"(?i){_SAMPLE_PATHS}"),
        "settings_path": path.rlike(f"(?i){_SETTINGS_PATHS}"),
        "credential_before": before.rlike(
            rf"(?i)(?:{CREDENTIAL_WORDS})\w*(?: is)?\W*$|://[^\s:/]+:$"
        ),
        "identifier_before": before.rlike(rf"(?i)(?:{_IDENTIFIER_WORDS})\w*\W*$"),
        "assigned": before.rlike(r"""[:=]\s*["']?$"""),
        "sample_nearby": concat_ws(" ", before, after).rlike(
            rf"(?i)(?:{_SAMPLE_WORDS})(?!\w*\.\w)"
        ),
    }
    return struct(
        *[feature.cast("double").alias(name) for name, feature in features.items()]
    )


def detect_credential_kind(value: Column) -> Column:
    """Return the credential kind matching the value's issuer prefix, or ``generic`` if none matches."""
    matches = [
        when(value.rlike(f"^(?:{prefix})"), kind)
        for kind, prefix in ISSUER_PREFIXES.items()
    ]
    return coalesce(*matches, lit("generic"))
