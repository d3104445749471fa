"""DuckDB reference queries for the sales jobs, using the same input tables."""

_SALES = """
sales AS (
    SELECT category, CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 6)) AS amount,
           epoch_ms(epoch_us(arrival_ts) // 1000000 * 1000) AS tick, CAST(tick + INTERVAL 8 HOUR AS DATE) AS sale_date
    FROM category_sales WHERE isfinite(price)
)"""

_RUNNING = f"""{_SALES}, grid AS (
    SELECT sale_date, tick, category, NULL AS amount
    FROM (SELECT DISTINCT sale_date, tick FROM sales)
    JOIN (SELECT DISTINCT sale_date, category FROM sales) USING (sale_date)
), running AS (
    SELECT tick, category,
           CAST(round(sum(sum(amount)) OVER (PARTITION BY sale_date, category ORDER BY tick), 2) AS DECIMAL(18, 2))
               AS category_total
    FROM (SELECT * FROM sales UNION ALL BY NAME SELECT * FROM grid)
    GROUP BY sale_date, tick, category QUALIFY category_total IS NOT NULL
)"""

RUNNING_CATEGORY_TOTALS = f"WITH {_RUNNING} SELECT * FROM running"

DASHBOARD = f"""
WITH {_RUNNING}
SELECT tick,
       CAST(row_number() OVER (PARTITION BY tick ORDER BY category_total DESC, category NULLS LAST) AS INTEGER)
           AS place,
       category, category_total, CAST(sum(category_total) OVER (PARTITION BY tick) AS DECIMAL(18, 2)) AS day_total
FROM running QUALIFY place <= 3
"""

_DAILY = f"""{_SALES}, daily AS (
    SELECT sale_date, CAST(sale_date AS VARCHAR) AS sale_day, category, count(*) AS sale_count,
           CAST(round(sum(amount), 2) AS DECIMAL(18, 2)) AS category_total
    FROM sales GROUP BY sale_date, category
)"""

DAILY_TOTALS = f"""
WITH {_DAILY} SELECT sale_date - INTERVAL 8 HOUR AS day_start, category, sale_count, category_total FROM daily
"""

DAY_REPORTS = f"""
WITH {_DAILY}
SELECT sale_day,
       sale_day || ' total=' || sum(category_total) || ' top3=' || array_to_string(
           list('(' || coalesce(category, 'null') || ':' || category_total || ')'
                ORDER BY category_total DESC, category NULLS LAST)[1:3], ',') AS report
FROM daily GROUP BY sale_day
"""

CHANGE_ON_PREVIOUS_DAY = f"""
WITH {_DAILY}
SELECT today.sale_day, today.category, today.category_total, earlier.category_total AS previous_total,
       CAST(today.category_total - previous_total AS DECIMAL(18, 2)) AS difference,
       CAST(difference AS DOUBLE) / nullif(CAST(previous_total AS DOUBLE), 0) AS growth
FROM daily today LEFT JOIN daily earlier
  ON earlier.sale_date = today.sale_date - 1 AND earlier.category IS NOT DISTINCT FROM today.category
"""
