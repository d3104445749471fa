"""DuckDB reference queries that reproduce the page jobs' results from the same tables."""

_EVENTS = """
objects AS (
    SELECT seq, epoch_ms(epoch_us(arrival_ts) // 1000000 * 1000) AS tick,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM page_event_messages
), fields AS (
    SELECT *, TRY_CAST(regexp_extract(body ->> 'user_id', '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
           TRY_CAST(regexp_extract(body ->> 'page_id', '^[+-]?[0-9]+$') AS BIGINT) AS page_id
    FROM objects WHERE body IS NOT NULL
), page_events AS (
    SELECT seq, user_id, page_id, body ->> 'status' AS status, tick,
           strftime(tick + INTERVAL 8 HOUR, '%Y-%m-%d') AS view_day
    FROM fields
    WHERE (user_id IS NOT NULL OR (body ->> 'user_id') IS NULL)
      AND (page_id IS NOT NULL OR (body ->> 'page_id') IS NULL)
)"""

VALID_EVENTS = f"WITH {_EVENTS} SELECT seq, user_id, page_id, status FROM page_events"

SUCCESSFUL_EVENTS = f"WITH {_EVENTS} SELECT user_id, page_id, status FROM page_events WHERE status = 'success'"

VIEWS_AND_VISITORS_TODAY = f"""
WITH {_EVENTS}, flagged AS (
    SELECT *,
           user_id IS NOT NULL AND row_number() OVER (PARTITION BY view_day, user_id ORDER BY tick) = 1
               AS is_first_visit
    FROM page_events
)
SELECT tick, CAST(sum(count(*)) OVER so_far AS BIGINT) AS page_views,
       CAST(sum(count(*) FILTER (is_first_visit)) OVER so_far AS BIGINT) AS visitors
FROM flagged GROUP BY view_day, tick WINDOW so_far AS (PARTITION BY view_day ORDER BY tick)
"""

EXACT_VISITORS_PER_PAGE = f"""
WITH {_EVENTS}
SELECT view_day, page_id, count(*) AS page_views, count(DISTINCT user_id) AS visitors FROM page_events GROUP BY ALL
"""
