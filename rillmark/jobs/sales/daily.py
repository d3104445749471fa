"""Sales per local calendar day."""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    format_string,
    sort_array,
    struct,
    timestamp_millis,
    try_divide,
)

from rillmark.functions.money import CENTS_TYPE, to_cents
from rillmark.functions.text import format_record
from rillmark.functions.times import DAY_MS
from rillmark.jobs.sales.dashboard import (
    SALES,
    SHOP_DAYS,
    get_top_categories,
    get_valid_sales,
)
from rillmark.operators.day_to_date import DAY, LocalDays
from rillmark.operators.ranking import RANK
from rillmark.operators.user_code import UserAggregate, apply_user_aggregate
from rillmark.sources.tables import read_repartitioned, read_table

DECIMAL_CONTEXT = Context(prec=38)
COUNT_AND_SUM = UserAggregate(
    start=lambda: (0, Decimal(0)),
    add=lambda acc, amount: (acc[0] + 1, DECIMAL_CONTEXT.add(acc[1], amount)),
    merge=lambda left, right: (
        left[0] + right[0],
        DECIMAL_CONTEXT.add(left[1], right[1]),
    ),
    finish=lambda result: result,
    schema="sale_count bigint, amount decimal(38,6)",
)


def compute_daily_totals(sales: DataFrame, days: LocalDays = SHOP_DAYS) -> DataFrame:
    """Return ``category_total`` per day and category, rounded to cents, with the date label in ``sale_day``."""
    totals = (
        get_valid_sales(sales, days)
        .groupBy(DAY, "category")
        .agg(to_cents(F.sum("amount")).alias("category_total"))
    )
    return totals.withColumn("sale_day", days.label(col(DAY)))


def sales_daily_user_aggregate(
    spark: SparkSession, data_dir: str, days: LocalDays = SHOP_DAYS
) -> DataFrame:
    """Count and sum sales per day and category with a user-defined Python aggregate."""
    sales = get_valid_sales(read_repartitioned(spark, data_dir, SALES), days)
    return apply_user_aggregate(
        sales, [DAY, "category"], "amount", COUNT_AND_SUM
    ).select(
        timestamp_millis(DAY).alias("day_start"),
        "category",
        "sale_count",
        to_cents(col("amount")).alias("category_total"),
    )


def sales_day_report(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Each day's closing dashboard as a line such as ``2025-11-11 total=9.50 top3=(tea:7.00),(kites:2.50)``."""
    top_categories = get_top_categories(
        compute_daily_totals(read_table(spark, data_dir, SALES)), ["sale_day"], places
    )
    entry = format_record(col("category"), col("category_total"), separator=":").alias(
        "text"
    )
    entries = array_join(sort_array(collect_list(struct(RANK, entry)))["text"], ",")
    report = format_string(
        f"%s total=%s top{places}=%s",
        "sale_day",
        F.max("day_total").cast("string"),
        entries,
    )
    return top_categories.groupBy("sale_day").agg(report.alias("report"))


def sales_vs_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily total with the previous calendar day's total, the difference and the growth rate."""
    previous_day_window = (
        Window.partitionBy("category").orderBy(DAY).rangeBetween(-DAY_MS, -DAY_MS)
    )
    difference = (col("category_total") - col("previous_total")).cast(CENTS_TYPE)
    return (
        compute_daily_totals(read_table(spark, data_dir, SALES))
        .withColumn("previous_total", F.max("category_total").over(previous_day_window))
        .select("sale_day", "category", "category_total", "previous_total")
        .withColumn("difference", difference)
        .withColumn(
            "growth",
            try_divide(difference.cast("double"), col("previous_total").cast("double")),
        )
    )
