"""DuckDB reference queries that reproduce the order jobs' results from the same tables."""

# overdue_ms is the maximum event time of all preceding rows minus the end of the row's window.
_WATERMARKED = """
marked AS (
    SELECT *, epoch_ms(event_time - (event_time % 5000 + 5000) % 5000) AS window_start,
           window_start + INTERVAL 5 SECOND AS window_end,
           coalesce(max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - epoch_ms(window_end), -1) AS overdue_ms
    FROM shop_orders WHERE event_time IS NOT NULL
)"""

WINDOW_SUMS = f"""
WITH {_WATERMARKED}
SELECT user_id, window_start, window_end, CAST(sum(money) AS BIGINT) AS money_sum
FROM marked WHERE overdue_ms < 3000 GROUP BY ALL
"""

WINDOW_MEMBERS = f"""
WITH {_WATERMARKED}
SELECT user_id, window_start, window_end, list(strftime(epoch_ms(event_time), '%H:%M:%S') ORDER BY seq) AS event_times
FROM marked WHERE overdue_ms < 3000 GROUP BY ALL
"""

WINDOW_STATS = f"""
WITH {_WATERMARKED}
SELECT user_id, window_start, count(*) AS order_count, max(money) AS max_money, min(money) AS min_money
FROM marked WHERE overdue_ms < 2000 GROUP BY ALL
"""

CORRECTED_SUMS = f"""
WITH {_WATERMARKED}
SELECT user_id, window_start, count(*) FILTER (overdue_ms < 3000) AS on_time_rows,
       count(*) FILTER (overdue_ms >= 3000) AS late_rows, CAST(sum(money) AS BIGINT) AS money_sum
FROM marked WHERE overdue_ms < 8000 GROUP BY ALL
"""

TOO_LATE_ROWS = f"WITH {_WATERMARKED} SELECT seq, order_id, user_id, money, event_time FROM marked WHERE overdue_ms >= 8000"

WINDOW_FIRINGS = f"""
WITH {_WATERMARKED}
SELECT user_id, window_start, CAST(0 AS BIGINT) AS firing, CAST(NULL AS BIGINT) AS late_seq,
       CAST(sum(money) AS BIGINT) AS money_sum
FROM marked WHERE overdue_ms < 3000 GROUP BY user_id, window_start
UNION ALL
SELECT user_id, window_start, count(*) FILTER (overdue_ms >= 3000) OVER so_far, seq,
       CAST(sum(money) OVER so_far AS BIGINT)
FROM marked WHERE overdue_ms < 8000
WINDOW so_far AS (PARTITION BY user_id, window_start ORDER BY seq) QUALIFY overdue_ms >= 3000
"""

BACKFILLED_WINDOWS = f"""
WITH {_WATERMARKED}
SELECT user_id, window_start, count(*) AS order_count, CAST(sum(money) AS BIGINT) AS money_sum,
       count(*) FILTER (overdue_ms >= 8000) AS backfilled_rows
FROM marked GROUP BY ALL
"""

LOSSES_PER_DELAY = f"""
WITH {_WATERMARKED}, delays AS (SELECT unnest([0, 2, 3, 5, 8, 10, 60, 300]) AS delay_s)
SELECT delay_s, count(seq) AS dropped_rows, CAST(coalesce(sum(money), 0) AS BIGINT) AS dropped_money,
       count(seq) / nullif((SELECT count(*) FROM marked), 0) AS dropped_share
FROM delays LEFT JOIN marked ON overdue_ms >= delay_s * 1000 GROUP BY delay_s
"""

WATERMARK_TRACE = """
SELECT seq, user_id, event_time, max(event_time) OVER (ORDER BY seq) - 3001 AS watermark_ms
FROM shop_orders WHERE event_time IS NOT NULL
"""

SORTED_DELAYS = """
SELECT feed, strftime(epoch_ms(epoch_us(arrival_ts) // 1000), '%Y-%m-%d') AS arrival_day,
       list_sort(list(epoch_us(arrival_ts) // 1000 - event_time)) AS delays
FROM shop_orders WHERE event_time IS NOT NULL GROUP BY ALL
"""

SESSIONS = """
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS gap
    FROM shop_orders WHERE event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 10000) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS session_no FROM gaps
)
SELECT user_id, epoch_ms(min(event_time)) AS session_start, epoch_ms(max(event_time) + 10000) AS session_end,
       count(*) AS order_count, CAST(sum(money) AS BIGINT) AS money_sum
FROM numbered GROUP BY user_id, session_no
"""

MEDIANS_PER_MINUTE = """
SELECT user_id, epoch_ms(event_time - (event_time % 60000 + 60000) % 60000) AS window_start, count(*) AS order_count,
       median(CAST(money AS DOUBLE)) AS median_money
FROM shop_orders WHERE event_time IS NOT NULL AND money IS NOT NULL GROUP BY ALL
"""

RUNNING_MAXIMUM = """
SELECT seq, user_id, money, best.money AS max_money, -best.earliness AS max_seq, best.order_id AS max_order_id
FROM (
    SELECT *, max({'money': money, 'earliness': -seq, 'order_id': order_id})
              OVER (PARTITION BY user_id ORDER BY seq) AS best
    FROM shop_orders WHERE money IS NOT NULL
)
"""

RUNNING_EXTREMES = """
SELECT seq, product, lowest.money AS min_money, max_money, lowest.seq AS min_seq, lowest.order_id AS min_order_id
FROM (
    SELECT *, min({'money': money, 'seq': seq, 'order_id': order_id}) OVER so_far AS lowest,
           max(money) OVER so_far AS max_money
    FROM shop_orders WHERE money IS NOT NULL WINDOW so_far AS (PARTITION BY product ORDER BY seq)
)
"""

# The floored total is the running total, offset by the most negative value it has reached so far.
RUNNING_TOTALS = """
WITH totals AS (
    SELECT seq, user_id, CAST(sum(money) OVER so_far AS BIGINT) AS running_total, row_number() OVER so_far AS row_no
    FROM shop_orders WHERE money IS NOT NULL WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
)
SELECT seq, user_id, running_total,
       running_total - least(0, min(running_total) FILTER (row_no > 1) OVER (PARTITION BY user_id ORDER BY seq))
           AS floored_total
FROM totals
"""

_FIRST_ORDERS = """
complete AS (
    SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND event_time IS NOT NULL
), first_orders AS (
    SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
)"""

_REVIEWED = f"""{_FIRST_ORDERS}, reviewed AS (
    SELECT o.*, r.stars, r.review_id IS NULL AS is_automatic
    FROM first_orders o LEFT JOIN order_reviews r
      ON r.order_id = o.order_id AND r.review_time BETWEEN o.event_time AND o.event_time + 5000
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY r.review_time, r.review_id) = 1
)"""

REVIEW_DECISIONS = f"""
WITH {_REVIEWED}
SELECT order_id, user_id, epoch_ms(event_time + 5000) AS deadline,
       CASE WHEN is_automatic THEN 'auto' ELSE 'reviewed' END AS outcome,
       CASE WHEN is_automatic THEN 5 END AS auto_stars
FROM reviewed
"""

PRODUCT_RATINGS = f"""
WITH {_REVIEWED}
SELECT product, count(*) AS order_count, count(*) FILTER (is_automatic) AS auto_count,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS customer_stars,
       avg(CASE WHEN is_automatic THEN 5 WHEN stars BETWEEN 1 AND 5 THEN stars END) AS shown_stars
FROM reviewed GROUP BY product
"""

TIMER_RELEASES = f"""
WITH {_FIRST_ORDERS}, clock_steps AS (
    SELECT clock, min(seq) AS reached_at FROM (SELECT seq, max(event_time) OVER (ORDER BY seq) AS clock FROM complete)
    GROUP BY clock
)
SELECT order_id, user_id, event_time + 5000 AS due_ms,
       CASE WHEN reached_at IS NOT NULL THEN greatest(seq, reached_at) END AS release_seq
FROM first_orders ASOF LEFT JOIN clock_steps ON event_time + 5000 <= clock
"""

LARGE_AND_SMALL_ORDERS = """
SELECT user_id, product, amount FROM shop_orders WHERE feed = 'a' AND amount > 2 OR feed = 'b' AND amount < 2
"""

ACTIVITY_FEED = """
SELECT 'order' AS kind, seq AS source_id, order_id, event_time AS activity_ms, money AS figure FROM shop_orders
UNION ALL SELECT 'review', review_id, order_id, review_time, stars FROM order_reviews
"""

ORDERS_BY_PARITY = """
SELECT seq, CASE WHEN money % 2 = 0 THEN 'even' ELSE 'odd' END AS output_name, money
FROM shop_orders WHERE money IS NOT NULL
"""

DEDUPLICATED_ORDERS = """
SELECT seq, order_id, user_id, money, event_time FROM shop_orders
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
"""

ROWS_PER_USER = (
    "SELECT user_id, count(*) AS row_count FROM shop_orders GROUP BY user_id"
)

STORE_CONTENT = """
WITH usable AS (SELECT * FROM shop_orders WHERE user_id IS NOT NULL AND product IS NOT NULL)
SELECT 'string' AS structure, 'last:' || user_id AS store_key, arg_max(product, seq) AS item,
       CAST(NULL AS BIGINT) AS figure
FROM usable GROUP BY user_id
UNION ALL SELECT 'list', 'history:' || user_id, product, row_number() OVER (PARTITION BY user_id ORDER BY seq) - 1
FROM usable
UNION ALL SELECT DISTINCT 'set', 'products:' || user_id, product, NULL FROM usable
UNION ALL SELECT 'sorted_set', 'units', product, CAST(sum(amount) AS BIGINT) FROM usable GROUP BY product
"""

REVENUE_OF_LATEST_VERSIONS = """
WITH latest AS (
    SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
)
SELECT date_trunc('hour', epoch_ms(event_time)) AS hour_start, product, count(*) AS order_count,
       CAST(sum(money) AS BIGINT) AS money_sum
FROM latest GROUP BY ALL
"""

MEASURE_CHANGES = """
WITH results AS (
    SELECT seq, user_id, {
        'money_sum': CAST(sum(money) OVER so_far AS BIGINT),
        'max_money': max(money) OVER so_far,
        'min_money': min(money) OVER so_far
    } AS result
    FROM shop_orders WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
), changes AS (
    SELECT *, lag(result) OVER (PARTITION BY user_id ORDER BY seq) AS previous FROM results
    QUALIFY previous IS DISTINCT FROM result
)
SELECT seq, true AS is_add, user_id, result.* FROM changes
UNION ALL SELECT seq, false, user_id, previous.* FROM changes WHERE previous IS NOT NULL
"""
