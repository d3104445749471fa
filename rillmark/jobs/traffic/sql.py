"""DuckDB reference queries for the traffic jobs, using the same input tables."""

_READINGS = """
parsed AS (
    SELECT seq, make_timestamp(epoch_us(arrival_ts)) AS arrived, split_part(raw_line, ',', 1) AS sensor_id,
           TRY_CAST(regexp_extract(split_part(raw_line, ',', 2), '^[+-]?[0-9]+$') AS INTEGER) AS vehicles
    FROM traffic_lines
), readings AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS reading_no,
           time_bucket(INTERVAL 5 SECOND, arrived) AS slot
    FROM parsed WHERE vehicles IS NOT NULL
)"""

PARSED_LINES = f"""
WITH {_READINGS}
SELECT seq, vehicles IS NOT NULL AS is_valid, CASE WHEN is_valid THEN sensor_id END AS sensor_id, vehicles FROM parsed
"""

TUMBLING_SUMS = f"""
WITH {_READINGS}
SELECT sensor_id, slot AS window_start, slot + INTERVAL 5 SECOND AS window_end,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM readings GROUP BY sensor_id, slot
"""

SLIDING_SUMS = f"""
WITH {_READINGS}
SELECT sensor_id, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM (SELECT *, unnest([slot - INTERVAL 5 SECOND, slot]) AS window_start FROM readings) GROUP BY sensor_id, window_start
"""

SESSIONS = f"""
WITH {_READINGS}, gaps AS (
    SELECT *, arrived - lag(arrived) OVER (PARTITION BY sensor_id ORDER BY arrived, seq) > INTERVAL 10 SECOND AS is_new
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sensor_id ORDER BY arrived, seq) AS session_no FROM gaps
)
SELECT sensor_id, min(arrived) AS session_start, max(arrived) + INTERVAL 10 SECOND AS session_end, count(*) AS readings,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM numbered GROUP BY sensor_id, session_no
"""

TUMBLING_COUNT_WINDOW_SUMS = f"""
WITH {_READINGS}
SELECT sensor_id, (reading_no + 5) // 6 AS block_no, max(seq) AS last_seq, CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM readings GROUP BY sensor_id, block_no HAVING count(*) = 6
"""

SLIDING_COUNT_WINDOW_SUMS = f"""
WITH {_READINGS}
SELECT sensor_id, reading_no, seq AS last_seq,
       CAST(sum(vehicles) OVER (PARTITION BY sensor_id ORDER BY seq ROWS 5 PRECEDING) AS BIGINT) AS vehicles
FROM readings QUALIFY reading_no % 3 = 0
"""

PLAUSIBLE_READINGS = f"""
WITH {_READINGS}
SELECT seq, sensor_id, vehicles, lag(vehicles) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous
FROM parsed WHERE vehicles BETWEEN 0 AND 1000
"""
