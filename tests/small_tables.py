"""Small input tables of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rillmark.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
UTC_MIDNIGHT_MS = 1_762_819_200_000
LOCAL_MIDNIGHT_MS = UTC_MIDNIGHT_MS + 16 * 3_600_000
LARGEST_INT = 2**31 - 1

MALFORMED_JSON = [
    None,
    "",
    " ",
    "ping",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    '{"clickTime":5',
    "{'clickTime':5}",
]
MALFORMED_CLICKS = [
    *MALFORMED_JSON,
    '[{"clickTime":5}]',
    '{"clickTime":5} tail',
    '{"clickTime":5},{"clickTime":6}',
    "{}",
    '{"clicktime":5}',
    '{"inner":{"clickTime":5}}',
    *[
        json.dumps({"clickTime": time})
        for time in (None, "", " 5", "5\n", -5, 5.0, True, 10**13, "soon", "٥")
    ],
]


def arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema. Timestamps are given in microseconds."""
    fields = [
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.table(
        [[row[i] for row in rows] for i in range(len(fields))], schema=pa.schema(fields)
    )


def make_click_payload(
    user_id: str | None,
    ad_id: str | None,
    click_time: int | str,
    province: str | None = "P",
    city: str | None = "C",
) -> str:
    fields = {
        "clickUserId": user_id,
        "advertiseId": ad_id,
        "clickUserProvince": province,
        "clickUserCity": city,
    }
    return json.dumps({"clickTime": click_time, **fields})


def _generate_arrivals(
    rng: random.Random, count: int, base_time_ms: int
) -> Iterator[tuple[int, int]]:
    """Yield increasing sequence numbers and microsecond timestamps with ties, whole seconds and out-of-order values."""
    seq = -(2**40)
    time_us = (base_time_ms - count * 800) * 1000
    for _ in range(count):
        seq += rng.choice([1, 1, 97, 2**36])
        time_us += rng.choice([0, 0, 0, 500_000, 1_000_000, 1_000_000, 10_000_000])
        yield seq, time_us + rng.choice([0, 0, 0, 0, 1, -1, -7_000_000])


def _generate_click_messages(rng: random.Random) -> Iterator[tuple]:
    # Bots r1 to r3 are linked transitively by two ads; "edge" is exactly at the click limit; "split" spans midnight.
    click_counts = [
        ("r1", "A", 62),
        ("r2", "A", 61),
        ("r2", "B", 70),
        ("r3", "B", 61),
        ("é", "C", 61),
        ("edge", "A", 60),
    ]
    click_counts += [("listed", "D", 65), (None, "A", 65), ("adless", None, 65)]
    click_specs = [
        (user_id, ad_id, True)
        for user_id, ad_id, count in click_counts
        for _ in range(count)
    ] + [("split", "E", False)] * 80
    click_specs += [
        (
            rng.choice(["u1", "U1", "u1 ", "", "r1"]),
            rng.choice(["A", "a", "", "F"]),
            False,
        )
        for _ in range(150)
    ]
    click_specs += [None] * 3 * len(MALFORMED_CLICKS)
    rng.shuffle(click_specs)
    malformed_payloads = iter(MALFORMED_CLICKS * 3)
    for spec, (seq, arrival_us) in zip(
        click_specs, _generate_arrivals(rng, len(click_specs), UTC_MIDNIGHT_MS)
    ):
        if spec is None:
            payload = next(malformed_payloads)
        else:
            user_id, ad_id, is_single_day = spec
            click_time = arrival_us // 1000 - rng.choice(
                [0, 0, 0, 4_999, 5_000, 25_000, 70_000]
            )
            click_time = (
                min(click_time, UTC_MIDNIGHT_MS - 1) if is_single_day else click_time
            )
            region = rng.choice(
                [
                    ("省", "市"),
                    ("P", "市"),
                    ("P", 'q"\\\t'),
                    (None, None),
                    ("", ""),
                    ("P", "🪁"),
                ]
            )
            payload = make_click_payload(
                user_id,
                ad_id,
                rng.choice([click_time, click_time, str(click_time)]),
                *region,
            )
        topic = rng.choice(
            [
                "ad_click_web",
                "ad_click_",
                "AD_CLICK_X",
                "old_ad_click_web",
                "ad_click_a b/c",
            ]
        )
        key = None if topic == "ad_click_" else rng.choice(["A", "B", "", None])
        yield seq, arrival_us + rng.choice(
            [0, 0, 12 * 3_600_000_000]
        ), topic, rng.randrange(3), key, payload


def _generate_orders(rng: random.Random) -> Iterator[tuple]:
    for i, (seq, arrival_us) in enumerate(_generate_arrivals(rng, 300, 0)):
        lag_ms = rng.choice(
            [
                0,
                0,
                0,
                0,
                -1_000,
                2_000,
                3_000,
                4_000,
                7_000,
                8_000,
                9_000,
                13_000,
                400_000,
            ]
        )
        yield (
            seq,
            UTC_MIDNIGHT_MS * 1000 + arrival_us,
            rng.choice(["a", "a", "b", "b", "A"]),
            rng.choice([f"o{i}"] * 5 + [f"o{rng.randrange(300)}", "hot", "", None]),
            rng.choice([7, 7, 7, -1, 2**62, None]),
            rng.choice(["tea", "tea", "Tea", "", "茶", None]),
            rng.choice([1, 2, 3, LARGEST_INT]),
            rng.choice([0, 5, 5, -3, -40, 12, None, LARGEST_INT, -LARGEST_INT - 1]),
            rng.choice([arrival_us // 1000 - lag_ms] * 15 + [None]),
        )


def _generate_reviews(rng: random.Random, orders: Sequence[tuple]) -> Iterator[tuple]:
    for review_id in rng.sample(range(1000), 400):
        order = rng.choice(orders)
        delay_ms = rng.choice([-1, 0, 0, 2_500, 5_000, 5_001, None])
        review_time = (
            None if delay_ms is None or order[-1] is None else order[-1] + delay_ms
        )
        review = (
            review_id,
            rng.choice([order[3]] * 9 + ["unknown"]),
            rng.choice([1, 3, 5, 0, 10, None]),
            review_time,
        )
        yield from [review] * rng.choice([1, 1, 2])


def _generate_sales(rng: random.Random) -> Iterator[tuple]:
    prices = [
        2.675,
        1.005,
        -1.005,
        0.004,
        -0.004,
        0.0,
        10.0,
        1e9,
        0.0000005,
        None,
        float("nan"),
        float("inf"),
    ]
    for seq, arrival_us in _generate_arrivals(rng, 200, LOCAL_MIDNIGHT_MS):
        category = rng.choice(
            ["tea", "tea", "Tea", "tea ", "茶", "", "null", None, "🪁", "～"]
        )
        yield seq, arrival_us + rng.choice(
            [0] * 9 + [3 * 86_400_000_000]
        ), category, rng.choice(prices)


def _generate_page_messages(rng: random.Random) -> Iterator[tuple]:
    ids = [
        1,
        "1",
        1,
        2,
        "2",
        "-3",
        None,
        2**63 - 1,
        str(2**53 + 1),
        2**63,
        "guest",
        "",
        "1 ",
        1.5,
    ]
    for seq, arrival_us in _generate_arrivals(rng, 250, LOCAL_MIDNIGHT_MS):
        status = rng.choice(
            ["success", "success", "fail", "SUCCESS", "success ", "", None]
        )
        fields = {
            "user_id": rng.choice(ids),
            "page_id": rng.choice(ids),
            "status": status,
            "extra": {"page_id": "x"},
        }
        payload = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.9}
        )
        yield seq, arrival_us, (
            payload if rng.random() < 0.9 else rng.choice(MALFORMED_JSON)
        )


def _generate_traffic_lines(rng: random.Random) -> Iterator[tuple]:
    counts = [
        "3",
        "4",
        "0",
        "+5",
        "-2",
        "007",
        "9,extra",
        str(LARGEST_INT),
        str(-LARGEST_INT - 1),
    ] * 3
    counts += [
        "",
        " 1",
        "1 ",
        "1.0",
        "1e1",
        "many",
        str(LARGEST_INT + 1),
        "٣",
        '"3"',
        "+",
    ]
    for seq, arrival_us in _generate_arrivals(rng, 300, UTC_MIDNIGHT_MS):
        line = f"{rng.choice(['9', '9', '9', '09', ' 9', ''])},{rng.choice(counts)}"
        yield seq, arrival_us, rng.choice([line] * 20 + ["", "9", "9，3"])


def _generate_text_lines(rng: random.Random) -> Iterator[tuple]:
    words = [
        "a",
        "a",
        "a",
        "A",
        "",
        "",
        "hello",
        "godie",
        "Godie",
        "godie.",
        "x:::1",
        ":::",
        "(y,2)",
        '"q"',
        "t\tt",
    ]
    words += ["\u00e9", "e\u0301", "\u3000", "\u00a0", "🪁", "\\"]
    for i, (seq, _) in enumerate(_generate_arrivals(rng, 80, 0)):
        line = " ".join(
            rng.choices([*words, f"w{i // 9}", f"v{i}"], k=rng.randrange(9))
        )
        file_name = rng.choice(
            [
                "plain.txt",
                "with space+%41.txt",
                "名.txt.gz",
                "packed.gz",
                "_a.txt",
                ".b.gz",
            ]
        )
        yield seq, file_name, "\ufeff" * (i < 9) + rng.choice(
            [line] * 9 + ["", "   ", "thrice thrice thrice"]
        )


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    orders = list(_generate_orders(rng))
    names = [
        "Ada",
        "Ada",
        "",
        " padded ",
        None,
        "q\"\\'",
        "名",
        "🪁" * 255,
        "a,b",
        "tab\t",
    ]
    name_lines = [
        '1, "first"',
        "2,bare ",
        '003, "a, b"',
        '4, ""',
        '5, "',
        "6,",
        '7, ""x""',
        ' 8, "no"',
        "9",
        "",
    ]
    name_lines += [
        '01, "later"',
        '-1, "no"',
        f'{10**18}, "no"',
        "id, name",
        '10,\t"tab"',
        '11, " in "',
    ]
    return {
        "ad_click_messages": list(_generate_click_messages(rng)),
        "banned_users": [("listed",), ("never clicks",), ("U1",)],
        "stored_region_counts": [
            ("2025-11-10", "省", "市", "A", 999),
            ("2025-11-09", "省", "市", "A", 5),
        ],
        "shop_orders": orders,
        "order_reviews": list(_generate_reviews(rng, orders)),
        "category_sales": list(_generate_sales(rng)),
        "page_event_messages": list(_generate_page_messages(rng)),
        "traffic_lines": list(_generate_traffic_lines(rng)),
        "text_lines": list(_generate_text_lines(rng)),
        "students": [
            (student_id, name, rng.choice([18, 18, None]))
            for student_id, name in zip([*range(-1, 8), 2**62], names)
        ],
        "student_scores": [
            (
                rng.choice([*range(13), None]),
                rng.choice(["art", None]),
                rng.choice([50, None]),
            )
            for _ in range(90)
        ],
        "student_name_lines": list(enumerate(name_lines)),
    }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write each table as four Parquet files, with rows in random order."""
    rng = random.Random(seed)
    for name, rows in _generate_tables(rng).items():
        rng.shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        for part in range(4):
            pq.write_table(
                arrow_table(SCHEMAS[name], rows[part::4]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow_table(schema, []), folder / f"{name}.parquet")
    return str(folder)
