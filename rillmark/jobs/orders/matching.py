"""Stream-stream join of reviews and orders, where either side may arrive first."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rillmark.functions.conditions import all_not_null
from rillmark.jobs.orders.reviews import REVIEW_TIMEOUT_MS, REVIEWS
from rillmark.operators import decoding
from rillmark.operators.joins import anti_join, join_lookup
from rillmark.operators.json_messages import decode_json
from rillmark.operators.ranking import first_per_key
from rillmark.operators.unions import union_all, union_with_labels
from rillmark.session import cached, run_in_parallel
from rillmark.sinks import Sink
from rillmark.sinks.tables import ClusteredTable
from rillmark.sources.tables import SCHEMAS
from rillmark.streaming.runs import Run, StreamJob, start_stream

ORDER_RECORD_SCHEMA = (
    "seq bigint, order_id string, user_id bigint, product string, event_time bigint"
)
REVIEW_RECORD_SCHEMA = SCHEMAS[REVIEWS]
MATCH_SCHEMA = "review_id bigint, order_id string, stars int, user_id bigint, product string, wait_ms bigint, verdict string"


def classify_reviews(
    reviews: DataFrame, orders: DataFrame, timeout_ms: int
) -> DataFrame:
    """Left join reviews to orders, adding the time from order to review (``wait_ms``) and a ``verdict``.

    ``orders`` must be unique on ``order_id``.
    """
    wait_ms = col("review_time") - col("event_time")
    verdict = (
        when(~all_not_null("order_id", "review_time"), "invalid")
        .when(wait_ms.isNull(), "orphan")
        .when(wait_ms < 0, "early")
        .when(wait_ms <= timeout_ms, "in_time")
        .otherwise("after_deadline")
    )
    order_columns = {
        name: when(wait_ms.isNotNull(), col(name)) for name in ("user_id", "product")
    }
    joined = join_lookup(reviews, orders.drop("seq"), "order_id", "left")
    return joined.withColumns(
        {**order_columns, "wait_ms": wait_ms, "verdict": verdict}
    ).drop("event_time")


def start_review_matching(
    order_messages: DataFrame,
    review_messages: DataFrame,
    matches: Sink,
    rejects: Sink,
    run: Run,
    *,
    timeout_ms: int = REVIEW_TIMEOUT_MS,
) -> StreamJob:
    """Append each review to ``matches`` once, as soon as both it and its order have arrived.

    Both streams contain JSON records. Orders are deduplicated by ``order_id``, keeping the first
    complete record, and reviews by ``review_id``. Unmatched reviews stay in state indefinitely and
    are emitted as orphans when the job is finished. Each micro-batch looks up only its own keys in
    the order and pending-review state tables.
    """
    spark = order_messages.sparkSession
    known_orders = ClusteredTable(
        spark, run.state_path("orders"), ["order_id"], ORDER_RECORD_SCHEMA
    )
    pending_reviews = ClusteredTable(
        spark, run.state_path("waiting"), ["order_id"], REVIEW_RECORD_SCHEMA
    )
    seen_review_ids = ClusteredTable(
        spark, run.state_path("reviews"), ["review_id"], "review_id bigint"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:

            def cache_for_batch(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            records = decoding.get_accepted_rows(cache_for_batch(batch_df))
            orders = records.where(
                (col("side") == "order") & all_not_null("order_id", "event_time")
            )
            reviews = records.where(col("side") == "review").select(
                *pending_reviews.schema.names
            )
            existing_orders = known_orders.matching(records, batch_id)

            deduplicated_orders = first_per_key(
                orders.select(*known_orders.schema.names), ["order_id"], "seq"
            )
            new_orders = cache_for_batch(
                _anti_join(deduplicated_orders, existing_orders, "order_id")
            )
            duplicate_ids = seen_review_ids.matching(reviews, batch_id)
            new_reviews = cache_for_batch(
                _anti_join(
                    reviews.dropDuplicates(["review_id"]), duplicate_ids, "review_id"
                )
            )
            reviews_to_match = union_all(
                new_reviews, pending_reviews.matching(new_orders, batch_id)
            )
            classified = cache_for_batch(
                classify_reviews(
                    reviews_to_match, union_all(new_orders, existing_orders), timeout_ms
                )
            )
            outputs = [
                (matches, classified.where("verdict != 'orphan'").drop("review_time")),
                (pending_reviews, classified.where("verdict = 'orphan'")),
                (known_orders, new_orders),
                (seen_review_ids, new_reviews),
                (rejects, decoding.get_rejected_rows(batch_df)),
            ]
            run_in_parallel(
                batch_df.sparkSession,
                *[partial(sink.write, df, batch_id) for sink, df in outputs],
            )

    def flush_orphans(batch_id: int) -> None:
        orphans = anti_join(pending_reviews.read(), known_orders.read(), "order_id")
        matches.write(
            classify_reviews(orphans, known_orders.read().limit(0), timeout_ms).drop(
                "review_time"
            ),
            batch_id,
        )

    streams = {
        "order": decode_json(order_messages, ORDER_RECORD_SCHEMA),
        "review": decode_json(review_messages, REVIEW_RECORD_SCHEMA),
    }
    return start_stream(
        union_with_labels("side", streams), write_batch, run, close=flush_orphans
    )


def _anti_join(df: DataFrame, existing_df: DataFrame | None, key: str) -> DataFrame:
    return df if existing_df is None else df.join(existing_df, key, "left_anti")
