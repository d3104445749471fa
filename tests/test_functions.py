from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rillmark.functions.money import to_decimal_amount, to_cents
from rillmark.functions.text import (
    to_json_object,
    parse_integer,
    format_record,
    split_words,
    unquote,
)
from rillmark.functions.times import (
    HOUR_MS,
    bucket_end,
    bucket_number,
    format_time,
    format_timestamp,
)
from rillmark.jobs.ads.clicks import decode_clicks, validate_messages
from rillmark.jobs.pages.events import decode_page_events, register_event_table
from rillmark.jobs.traffic.readings import decode_readings
from rillmark.operators.decoding import get_accepted_rows, get_rejected_rows
from rillmark.operators.json_messages import decode_json, encode_json
from tests.streams import multiset, collect_multiset


def at(hour, minute, second):
    return ((hour * 60 + minute) * 60 + second) * 1000


CASES = {
    "words": (
        split_words,
        "string",
        {" a  b  ": ["", "a", "", "b"], "": [""], "  ": [], "a\tb　": ["a\tb　"]},
    ),
    "integers": (
        lambda text: parse_integer(text, "int"),
        "string",
        {
            "+7": 7,
            "-007": -7,
            "2147483648": None,
            " 1": None,
            "1\n": None,
            "1.0": None,
            "": None,
            "٣": None,
        },
    ),
    "quotes": (
        unquote,
        "string",
        {' "a" ': "a", '""a""': '"a"', '"': '"', '""': "", '" a, b "': " a, b "},
    ),
    "records": (
        lambda value: format_record(value, lit(7)),
        "string",
        {"a,b": "(a,b,7)", "": "(,7)", None: "(null,7)"},
    ),
    "json": (
        lambda value: to_json_object(z=lit(1), a=value),
        "string",
        {
            None: '{"z":1}',
            "": '{"z":1,"a":""}',
            '名"\\/🪁': '{"z":1,"a":"名\\"\\\\/🪁"}',
        },
    ),
    "cents": (
        lambda price: to_cents(to_decimal_amount(price)),
        "double",
        {
            2.675: Decimal("2.68"),
            -1.005: Decimal("-1.01"),
            0.004: Decimal("0.00"),
            float("inf"): None,
        },
    ),
    "bucket labels": (
        lambda ms: format_time(bucket_end(ms, 10_000)),
        "bigint",
        {
            at(13, 27, 9): "13:27:10",
            at(13, 27, 10): "13:27:20",
            at(13, 59, 55): "14:00:00",
            at(23, 59, 55): "00:00:00",
        },
    ),
    "bucket numbers": (
        lambda ms: bucket_number(ms, 10),
        "bigint",
        {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, None: None},
    ),
    "local stamps": (
        lambda ms: format_timestamp(ms, 8 * HOUR_MS),
        "bigint",
        {
            at(16, 0, 0) - 1: "1970-01-01 23:59:59",
            at(16, 0, 0): "1970-01-02 00:00:00",
            None: None,
        },
    ),
}


@pytest.mark.parametrize(("function", "kind", "expected"), CASES.values(), ids=CASES)
def test_column_function(spark, function, kind, expected):
    input_df = spark.createDataFrame([(value,) for value in expected], f"value {kind}")
    assert dict(input_df.select("value", function(col("value"))).collect()) == expected


def test_rejected_clicks_are_saved_with_rejection_reason(spark, tmp_path):
    # Synthetic, intentionally malformed payloads.
    reasons = {
        "": "empty",
        '{"clickTime":NaN}': "not_json",
        '{"clickTime":1}]': "not_json",
        "{}": "bad_time",
    }
    messages_df = spark.createDataFrame(
        enumerate([*reasons, ' {"clickTime": "007"} ']), "seq bigint, payload string"
    )
    decoded_df = validate_messages(
        messages_df, str(tmp_path / "all"), str(tmp_path / "rejects")
    )
    assert collect_multiset(
        decoded_df.where("verdict = 'ok'").select("seq", "click_ms")
    ) == multiset((4, 7))
    expected_rejects = [
        (seq, reason, payload) for seq, (payload, reason) in enumerate(reasons.items())
    ]
    assert collect_multiset(spark.read.parquet(str(tmp_path / "rejects"))) == multiset(
        *expected_rejects
    )


def test_decode_clicks_rejects_trailing_content_and_preserves_numeric_literals(spark):
    # Synthetic payloads that are intentionally malformed or cover edge cases.
    expected = {
        '{"clickTime":5},null]': ("not_json", None, None),
        '{"clickTime":5},{"clickTime":6}] junk': ("not_json", None, None),
        '{"clickTime":5},{"_end":""}]': ("not_json", None, None),
        '{"clickTime":5,"advertiseId":1.}': ("not_json", None, None),
        '{"clickTime":-0}': ("bad_time", None, None),
        '{"clickTime":0,"advertiseId": 1.50,"clickUserId":1e2}': ("ok", "1.50", "1e2"),
        '{"clickTime":0,"advertiseId":"\\":1.50 ","clickUserId":-0}': (
            "ok",
            '":1.50 ',
            "-0",
        ),
    }
    messages_df = spark.createDataFrame(
        [(text, text) for text in expected], "sent string, payload string"
    )
    assert {
        row.sent: (row.verdict, row.ad_id, row.uid)
        for row in decode_clicks(messages_df).collect()
    } == expected


def test_large_prices_are_aggregated_or_raise_on_overflow(spark):
    def aggregate_prices(*prices):
        amount = to_decimal_amount(col("price"))
        return (
            spark.createDataFrame(zip(prices), "price double")
            .agg(count(amount), to_cents(F.sum(amount)))
            .first()
        )

    assert aggregate_prices(1e18, -1e18, 1.0, float("nan")) == (3, 1)
    with pytest.raises(SparkRuntimeException, match="too many digits"):
        aggregate_prices(1e40)


@pytest.mark.parametrize(
    ("decode", "column", "valid", "invalid"),
    [
        (decode_clicks, "payload", '{"clickTime":1}', '{"clickTime":-1}'),
        (decode_page_events, "payload", '{"user_id":"1"}', '{"user_id":"guest"}'),
        (decode_readings, "raw_line", "9,3", "9,three"),
    ],
)
def test_strict_decoder_fails_on_invalid_input(spark, decode, column, valid, invalid):
    schema = f"seq bigint, {column} string"
    assert decode(spark.createDataFrame([(1, valid)], schema), strict=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="invalid input at seq 2"):
        decode(
            spark.createDataFrame([(1, valid), (2, invalid)], schema), strict=True
        ).count()


def test_flat_schema_rows_round_trip_through_json(spark):
    schema = "n tinyint, price decimal(5,2), paid boolean, day date, note string"
    rows = [
        (1, -128, Decimal("2.50"), True, date(2025, 11, 11), '名"'),
        (2, None, None, None, None, None),
    ]
    valid_df = spark.createDataFrame(rows, f"seq bigint, {schema}")
    # Synthetic payloads that intentionally violate the schema.
    invalid_df = spark.createDataFrame(
        [(3, '{"n":128}'), (4, '{"price":"free"}')], "seq bigint, payload string"
    )
    decoded_df = decode_json(
        encode_json(valid_df, valid_df.columns[1:]).union(invalid_df), schema
    )
    assert collect_multiset(get_accepted_rows(decoded_df)) == multiset(*rows)
    assert collect_multiset(get_rejected_rows(decoded_df).drop("payload")) == multiset(
        (3, "bad_n"), (4, "bad_price")
    )


def test_registered_event_table_is_queryable_with_sql(spark):
    payloads = [
        '{"user_id":"9007199254740993","page_id":1}',
        '{"user_id":9007199254740993,"page_id":"2"}',
        "junk",
    ]
    register_event_table(
        spark.createDataFrame(enumerate(payloads), "seq bigint, payload string"),
        "views",
    )
    assert collect_multiset(
        spark.sql("SELECT user_id, sum(page_id) FROM views GROUP BY user_id")
    ) == multiset((2**53 + 1, 3))
