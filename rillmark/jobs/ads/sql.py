"""DuckDB reference queries for the ad jobs, run against the same input tables."""

_DECODED = """
objects AS (
    SELECT seq, payload,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM ad_click_messages
), verdicts AS (
    SELECT seq, body,
           CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                WHEN body IS NULL THEN 'not_json'
                WHEN regexp_full_match(body ->> 'clickTime', '[0-9]{1,13}') THEN 'ok'
                ELSE 'bad_time' END AS verdict
    FROM objects
), clicks AS MATERIALIZED (
    SELECT seq, TRY_CAST(body ->> 'clickTime' AS BIGINT) AS click_ms, body ->> 'advertiseId' AS ad_id,
           body ->> 'clickUserId' AS uid, body ->> 'clickUserProvince' AS province, body ->> 'clickUserCity' AS city,
           strftime(epoch_ms(click_ms), '%Y-%m-%d') AS click_day, (click_ms // 10000 + 1) * 10000 AS bucket_end
    FROM verdicts WHERE verdict = 'ok'
)"""

DECODED_MESSAGES = f"""
WITH {_DECODED}
SELECT seq, verdict, click_ms, ad_id, uid, province, city FROM verdicts LEFT JOIN clicks USING (seq)
"""

PUBLISHED_CLICKS = f"""
WITH {_DECODED}
SELECT '{{' || concat_ws(',', '"advertiseId":' || to_json(ad_id), '"clickTime":' || click_ms,
                        '"clickUserCity":' || to_json(city), '"clickUserId":' || to_json(uid),
                        '"clickUserProvince":' || to_json(province)) || '}}' AS message
FROM clicks
"""

CLICK_TIME_LABELS = f"""
WITH {_DECODED}
SELECT seq, click_day, strftime(epoch_ms(click_ms), '%H:%M:%S') AS clock_time,
       strftime(epoch_ms(click_ms) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS local_stamp,
       strftime(epoch_ms(bucket_end), '%H:%M:%S') AS bucket_label
FROM clicks
"""

REGION_COUNTS = f"""
WITH {_DECODED}
SELECT click_day, province, city, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
"""

UPSERTED_REGION_REPORT = f"""
WITH counted AS ({REGION_COUNTS})
SELECT * FROM counted
UNION ALL
SELECT click_day, province, city, ad_id, click_count
FROM stored_region_counts ANTI JOIN counted USING (click_day, province, city, ad_id)
"""

REGION_UPSERT_LOG = f"""
WITH {_DECODED}
SELECT seq, click_day, province, city, ad_id,
       row_number() OVER (PARTITION BY click_day, province, city, ad_id ORDER BY seq) AS click_count
FROM clicks
"""

_BANS = f"""{_DECODED}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY uid, ad_id, click_day ORDER BY seq) AS click_no
    FROM clicks ANTI JOIN banned_users USING (uid) WHERE uid IS NOT NULL AND ad_id IS NOT NULL
), bans AS (
    SELECT uid, min(seq) AS ban_seq, arg_min(click_day, seq) AS ban_day, arg_min(ad_id, seq) AS ban_ad_id
    FROM numbered WHERE click_no = 61 GROUP BY uid
)"""

FINAL_BLACKLIST = f"WITH {_BANS} SELECT * FROM bans UNION ALL SELECT uid, NULL, NULL, NULL FROM banned_users"

COUNTS_UNTIL_BANNED = f"""
WITH {_BANS}
SELECT click_day, uid, ad_id, count(*) AS click_count
FROM numbered LEFT JOIN bans USING (uid) WHERE ban_seq IS NULL OR seq <= ban_seq GROUP BY ALL
"""

CLICKS_NOT_BANNED = f"WITH {_DECODED} SELECT seq, uid, ad_id, click_ms FROM clicks ANTI JOIN banned_users USING (uid)"

_IN_WINDOWS = f"""{_DECODED}, marked AS (
    SELECT *, max(click_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM clicks
), in_windows AS (
    SELECT *, unnest(range(bucket_end, bucket_end + 60000, 10000)) AS end_ms FROM marked
), series AS (
    SELECT end_ms, bucket_end, strftime(epoch_ms(bucket_end), '%H:%M:%S') AS xtime, count(*) AS yclick
    FROM in_windows WHERE mark IS NULL OR mark < end_ms + 5000 GROUP BY ALL
)"""

LAST_MINUTE_SERIES = f"WITH {_IN_WINDOWS} SELECT epoch_ms(end_ms) AS window_end, xtime, yclick FROM series"

LATEST_CHART = f"""
WITH {_IN_WINDOWS}
SELECT epoch_ms(end_ms) AS window_end,
       '[' || string_agg('{{"xtime":"' || xtime || '","yclick":"' || yclick || '"}}', ',' ORDER BY bucket_end) || ']'
           AS snapshot
FROM series WHERE end_ms + 5000 <= (SELECT max(click_ms) FROM clicks)
GROUP BY end_ms ORDER BY end_ms DESC LIMIT 1
"""

SLIDING_COUNTS_PER_AD = f"""
WITH {_IN_WINDOWS}
SELECT ad_id, epoch_ms(end_ms - 60000) AS window_start, epoch_ms(end_ms) AS window_end, count(*) AS click_count
FROM in_windows GROUP BY ALL
"""

LATEST_BUCKETS = f"""
WITH {_IN_WINDOWS}
SELECT CAST(row_number() OVER (ORDER BY bucket_end DESC, end_ms DESC) AS INTEGER) AS place,
       epoch_ms(end_ms) AS window_end, strftime(epoch_ms(bucket_end), '%H:%M:%S') AS xtime, count(*) AS click_count
FROM in_windows GROUP BY bucket_end, end_ms QUALIFY place <= 24
"""

COUNT_TABLE_SIZES = f"""
WITH {_DECODED}
SELECT 'region' AS table_name, click_day, count(DISTINCT (province, city, ad_id)) AS key_count, count(*) AS click_count
FROM clicks GROUP BY click_day
UNION ALL SELECT 'user', click_day, count(DISTINCT (uid, ad_id)), count(*) FROM clicks GROUP BY click_day
UNION ALL SELECT 'trend', click_day, count(DISTINCT bucket_end), count(*) FROM clicks GROUP BY click_day
"""

TOP_ADS_PER_PROVINCE = f"""
WITH {_DECODED}, counts AS (
    SELECT click_day, province, ad_id, count(*) AS click_count
    FROM clicks ANTI JOIN banned_users USING (uid) WHERE ad_id IS NOT NULL GROUP BY ALL
)
SELECT click_day, province,
       CAST(row_number() OVER (PARTITION BY click_day, province ORDER BY click_count DESC, ad_id) AS INTEGER) AS place,
       ad_id, click_count, CAST(sum(click_count) OVER (PARTITION BY click_day, province) AS BIGINT) AS province_clicks
FROM counts QUALIFY place <= 3
"""

CITIES_PER_USER = f"""
WITH {_DECODED}, entries AS (
    SELECT uid, city, min(seq) AS first_seq, count(*) AS click_count
    FROM clicks WHERE uid IS NOT NULL AND city IS NOT NULL GROUP BY ALL
)
SELECT uid, list(city ORDER BY first_seq) AS cities, first(city ORDER BY click_count DESC, first_seq) AS usual_city,
       max(click_count) AS usual_clicks
FROM entries GROUP BY uid
"""

_ATTACKS = f"""{_DECODED}, attacks AS (
    SELECT DISTINCT uid, ad_id FROM clicks WHERE uid IS NOT NULL AND ad_id IS NOT NULL
    GROUP BY uid, ad_id, click_day HAVING count(*) > 60
)"""

CLICK_AUDIT = f"""
WITH {_ATTACKS}, sorted AS (
    SELECT click_day, ad_id,
           CASE WHEN row_number() OVER (PARTITION BY ad_id, click_ms, uid, province, city ORDER BY seq) > 1
                THEN 'resent'
                WHEN uid IN (SELECT uid FROM attacks UNION SELECT uid FROM banned_users) THEN 'blocked'
                ELSE 'billable' END AS kind
    FROM clicks
)
SELECT click_day, ad_id, count(*) AS click_count, count(*) FILTER (kind = 'resent') AS resent,
       count(*) FILTER (kind = 'blocked') AS blocked, count(*) FILTER (kind = 'billable') AS billable
FROM sorted GROUP BY ALL
"""

FRAUD_RINGS = f"""
WITH RECURSIVE {_ATTACKS}, reached(uid, other) AS (
    SELECT uid, uid FROM attacks
    UNION
    SELECT reached.uid, fellow.uid
    FROM reached JOIN attacks own ON own.uid = reached.other JOIN attacks fellow ON fellow.ad_id = own.ad_id
), members AS (
    SELECT uid, min(other) AS ring_id FROM reached GROUP BY uid
), rings AS (
    SELECT ring_id, count(DISTINCT uid) AS ring_users, count(DISTINCT ad_id) AS ring_ads
    FROM members JOIN attacks USING (uid) GROUP BY ring_id
)
SELECT uid, ring_id, ring_users, ring_ads FROM members JOIN rings USING (ring_id)
"""

EXACT_REACH = f"""
WITH {_DECODED}
SELECT ad_id, period, count(*) AS click_count, count(DISTINCT uid) AS reach
FROM (SELECT ad_id, uid, unnest([click_day, 'all']) AS period FROM clicks WHERE uid IS NOT NULL AND ad_id IS NOT NULL)
GROUP BY ALL
"""

DAILY_COUNT_BOUNDS = f"""
WITH {_IN_WINDOWS}
SELECT click_day, ad_id,
       count(*) FILTER (mark IS NULL OR mark < (click_ms // 86400000 + 1) * 86400000 + 5000) AS fewest, count(*) AS most
FROM marked GROUP BY ALL
"""

BUSIEST_USERS_PER_WINDOW = f"""
WITH {_DECODED}, clocked AS (
    SELECT ad_id, uid, bucket_end, max(click_ms) OVER (ORDER BY seq) AS clock FROM clicks
), per_user AS (
    SELECT ad_id, bucket_end + ahead AS end_ms, uid, count(*) AS clicks
    FROM clocked, range(0, 60000, 10000) AS steps(ahead) WHERE clock < bucket_end + ahead + 5000 GROUP BY ALL
)
SELECT ad_id, epoch_ms(end_ms) AS window_end, CAST(sum(clicks) AS BIGINT) AS click_count, click_count AS rows_seen,
       max(if(uid IS NULL, 0, clicks)) AS top_user_clicks
FROM per_user GROUP BY ad_id, end_ms
"""
