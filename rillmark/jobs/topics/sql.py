"""DuckDB reference queries for the topic jobs, using the same input tables."""

PARTITION_SKEW = """
WITH per_key AS (
    SELECT topic, partition_no, msg_key, count(*) AS row_count FROM ad_click_messages GROUP BY ALL
), per_partition AS (
    SELECT topic, partition_no, CAST(sum(row_count) AS BIGINT) AS messages,
           first(msg_key ORDER BY row_count DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
           coalesce(max(row_count) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages
    FROM per_key GROUP BY topic, partition_no
)
SELECT topic, partition_no, messages, messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio,
       top_key, top_key_messages
FROM per_partition
"""

DENSE_THROUGHPUT = """
WITH counts AS (
    SELECT epoch_us(arrival_ts) // 10000000 AS bucket_no, count(*) AS messages FROM ad_click_messages GROUP BY ALL
), buckets AS (
    SELECT unnest(generate_series(min(bucket_no), max(bucket_no))) AS bucket_no FROM counts
)
SELECT bucket_no, epoch_ms(bucket_no * 10000) AS bucket_start, coalesce(messages, 0) AS messages
FROM buckets LEFT JOIN counts USING (bucket_no)
"""

ARRIVAL_NUMBERS = """
SELECT row_number() OVER (ORDER BY arrival_ts, seq) AS arrival_no, topic, partition_no, seq AS source_seq
FROM ad_click_messages
"""
