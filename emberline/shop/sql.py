"""DuckDB reference SQL for the shop queries with exact results, used in tests to validate the Spark output."""

EVENTS_CLEAN = """
SELECT *, hour(event_time)::INT AS event_hour, (dayofweek(event_time) + 1)::INT AS day_of_week,
       day(event_time)::INT AS day_of_month, month(event_time)::INT AS event_month,
       regexp_extract(category_code, '^[^.]*') AS main_category
FROM shop_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND isfinite(price)
"""

_FUNNEL_COUNTS = """
count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
count(*) FILTER (event_type = 'purchase') AS purchases
"""
_REVENUE = "coalesce(sum(price) FILTER (event_type = 'purchase'), 0)"
_TOTAL_SPEND = "sum(price::VARCHAR::DECIMAL(28, 2))"

DISTINCT_EVENTS = "SELECT DISTINCT * FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL"

COLUMN_PROFILE = " UNION ALL BY NAME ".join(
    [
        f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count({name}) AS value_count,
                   avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
            FROM (SELECT {name}, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x FROM shop_events)"""
        for name in ("product_id", "category_id", "price", "user_id")
    ]
    + [
        f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count({name}) AS value_count,
                   min({name}) AS min_text, max({name}) AS max_text FROM shop_events"""
        for name in ("event_type", "category_code", "brand", "user_session")
    ]
    + [
        """SELECT 'event_time' AS column_name, count(*) - count(event_time) AS null_count,
                  count(event_time) AS value_count FROM shop_events"""
    ]
)

INTERACTION_TOTALS = f"""
SELECT user_id, product_id, event_type, count(*) AS event_count, sum(price) AS total_price, avg(price) AS avg_price
FROM ({EVENTS_CLEAN}) GROUP BY ALL
"""

KPI_DASHBOARD = f"""
SELECT views, carts, purchases AS orders, revenue, buyers,
       coalesce(revenue / nullif(purchases, 0), 0) AS avg_order_value,
       coalesce(100 * purchases / nullif(views, 0), 0) AS conversion_pct,
       coalesce(100 * (carts - purchases) / nullif(carts, 0), 0) AS abandonment_pct
FROM (SELECT {_FUNNEL_COUNTS}, {_REVENUE} AS revenue,
             count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers FROM ({EVENTS_CLEAN}))
"""

FUNNEL = f"""
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS users FROM ({EVENTS_CLEAN}) GROUP BY ALL
"""

CATEGORY_REPORT = f"""
SELECT *, coalesce(100 * revenue / nullif(sum(revenue) OVER (), 0), 0) AS revenue_pct
FROM (SELECT coalesce(main_category, 'Unknown') AS main_category, count(*) AS event_count, avg(price) AS avg_price,
             min(price) AS min_price, max(price) AS max_price, count(*) FILTER (event_type = 'purchase') AS orders,
             {_REVENUE} AS revenue
      FROM ({EVENTS_CLEAN}) GROUP BY 1)
"""

DAILY_ACTIVITY = f"""
SELECT day_of_month, views, carts, removals, purchases, n - views - carts - removals - purchases AS others, revenue
FROM (SELECT day_of_month, {_FUNNEL_COUNTS}, count(*) FILTER (event_type = 'remove_from_cart') AS removals,
             count(*) AS n, {_REVENUE} AS revenue
      FROM ({EVENTS_CLEAN}) GROUP BY 1)
"""

HOURLY_ACTIVITY = f"""
SELECT event_hour, count(*) AS event_count, {_FUNNEL_COUNTS},
       count(*) FILTER (day_of_week = 1) AS sun, count(*) FILTER (day_of_week = 2) AS mon,
       count(*) FILTER (day_of_week = 3) AS tue, count(*) FILTER (day_of_week = 4) AS wed,
       count(*) FILTER (day_of_week = 5) AS thu, count(*) FILTER (day_of_week = 6) AS fri,
       count(*) FILTER (day_of_week = 7) AS sat,
       (row_number() OVER (ORDER BY count(*) DESC, event_hour NULLS LAST))::INT AS busy_rank
FROM ({EVENTS_CLEAN}) GROUP BY 1
"""

SESSION_BASKETS = f"""
SELECT user_session, count(*) AS item_count, string_agg(product_id::VARCHAR, ',' ORDER BY product_id) AS products
FROM ({EVENTS_CLEAN}) WHERE event_type = 'purchase' GROUP BY 1 HAVING count(*) > 1
"""

BASKET_LINES = f"""
SELECT user_session, product_id, count(*) AS quantity FROM ({EVENTS_CLEAN}) WHERE event_type = 'purchase' GROUP BY ALL
"""

PRODUCT_PERFORMANCE = f"""
SELECT *, coalesce(100 * purchases / nullif(views, 0), 0) AS conversion_pct,
       coalesce(100 * carts / nullif(views, 0), 0) AS cart_pct,
       coalesce(100 * purchases / nullif(carts, 0), 0) AS cart_to_purchase_pct,
       CASE WHEN views > 0 AND 100 * purchases >= 5 * views THEN 'Star'
            WHEN views > 0 AND 100 * purchases >= 3 * views THEN 'Good'
            WHEN views >= 50 THEN 'Potential' ELSE 'New' END AS performance_class
FROM (SELECT product_id, brand, category_code, {_FUNNEL_COUNTS}, avg(price) AS avg_price,
             count(DISTINCT user_id) AS users
      FROM ({EVENTS_CLEAN}) GROUP BY ALL)
"""

PRODUCT_CLASSES = f"SELECT performance_class, count(*) AS products FROM ({PRODUCT_PERFORMANCE}) GROUP BY 1"

PRODUCT_LEADERS = f"""
WITH performance AS ({PRODUCT_PERFORMANCE}),
boards AS (
    SELECT 'viewed' AS board, product_id, brand, category_code AS category, views::DOUBLE AS metric,
           views AS event_count
    FROM performance WHERE views > 0
    UNION ALL
    SELECT 'converting', product_id, brand, category_code, conversion_pct, views FROM performance WHERE views >= 50
    UNION ALL
    SELECT 'revenue', product_id, brand, main_category, {_TOTAL_SPEND}::DOUBLE, count(*)
    FROM ({EVENTS_CLEAN}) WHERE event_type = 'purchase' GROUP BY ALL)
SELECT board, (row_number() OVER (PARTITION BY board
                                  ORDER BY metric DESC, product_id, brand NULLS FIRST, category NULLS FIRST)
              )::INT AS place, product_id, brand, category, metric, event_count
FROM boards QUALIFY place <= 10
"""

USER_METRICS = f"""
SELECT user_id, count(*) AS event_count, count(DISTINCT product_id) AS products,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(*) FILTER (event_type = 'cart') AS carts,
       avg(price) AS avg_price, max(price) AS max_price, 100 * purchases / event_count AS conversion_pct
FROM ({EVENTS_CLEAN}) GROUP BY 1
"""

TOP_SPENDERS = f"""
SELECT (row_number() OVER (ORDER BY {_TOTAL_SPEND} DESC, user_id))::INT AS place, user_id, {_TOTAL_SPEND}::DOUBLE AS spend
FROM ({EVENTS_CLEAN}) WHERE event_type = 'purchase' GROUP BY user_id QUALIFY place <= 5
"""

_RFM = f"""
WITH clean AS ({EVENTS_CLEAN})
SELECT user_id, ((SELECT max(event_time)::DATE FROM clean) - max(event_time)::DATE)::INT AS recency,
       count(*) AS frequency, {_TOTAL_SPEND} AS monetary
FROM clean WHERE event_type = 'purchase' GROUP BY 1
"""

RFM_SEGMENTS = f"""
SELECT * REPLACE (monetary::DOUBLE AS monetary),
       CASE WHEN recency < 7 AND frequency > 5 AND monetary > 1000 THEN 'Champion'
            WHEN recency < 14 AND frequency > 3 THEN 'Loyal'
            WHEN recency < 30 AND frequency > 1 THEN 'Potential'
            WHEN recency >= 30 THEN 'At Risk' ELSE 'New' END AS segment
FROM ({_RFM})
"""

SEGMENT_REVENUE = f"""
SELECT segment, count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary, sum(monetary) AS revenue
FROM ({RFM_SEGMENTS}) GROUP BY 1
"""

_RFM_SEGMENT_CASE = """
CASE WHEN rfm_score >= 10 THEN 'Champions' WHEN rfm_score >= 8 THEN 'Loyal' WHEN rfm_score >= 6 THEN 'Potential'
     WHEN rfm_score >= 4 THEN 'At Risk' ELSE 'Lost' END
"""

RFM_QUARTILES = f"""
SELECT *, r_quartile + f_quartile + m_quartile AS rfm_score, {_RFM_SEGMENT_CASE} AS segment
FROM (SELECT * REPLACE (monetary::DOUBLE AS monetary),
             (ntile(4) OVER (ORDER BY recency NULLS FIRST, user_id))::INT AS r_quartile,
             (ntile(4) OVER (ORDER BY frequency DESC, user_id))::INT AS f_quartile,
             (ntile(4) OVER (ORDER BY monetary DESC, user_id))::INT AS m_quartile
      FROM ({_RFM}))
"""

CHURN_EXPOSURE = f"""
WITH buyers AS ({RFM_QUARTILES}),
scored AS (SELECT 'best_low' AS scoring, rfm_score, frequency, monetary FROM buyers
           UNION ALL SELECT 'best_high', 15 - rfm_score, frequency, monetary FROM buyers)
SELECT scoring, {_RFM_SEGMENT_CASE} AS segment, count(*) AS customers, avg(frequency) AS avg_frequency,
       sum(monetary) AS spend, bool_and(rfm_score < 6) AS churn_risk
FROM scored GROUP BY 1, 2
"""

ACTION_RATINGS = f"""
SELECT user_id, product_id,
       sum(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 0 END)::BIGINT AS rating
FROM ({EVENTS_CLEAN}) GROUP BY ALL
"""

BOUGHT_TOGETHER = f"""
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, count(DISTINCT user_session) OVER () AS total
    FROM (SELECT DISTINCT user_session, product_id FROM ({EVENTS_CLEAN})
          WHERE event_type = 'purchase' AND user_session IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together, a.baskets AS baskets_a,
       b.baskets AS baskets_b, together / a.total AS support, together / a.baskets AS confidence_ab,
       together / b.baskets AS confidence_ba, together * a.total / (a.baskets * b.baskets) AS lift
FROM lines AS a JOIN lines AS b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.total HAVING together >= 2
"""
