"""DuckDB statements that state what the dashboard jobs return.

They run over the same Parquet tables registered as views under their table
names, use the job defaults (no filters, k = 10, run time 2025-02-01 UTC) and
serve as independent checks of the Spark plans.
"""

_LINE_PRICE = (
    "CAST(unit_price AS DECIMAL(14,4)) * CAST(quantity AS DECIMAL(10,0))"
    " * (1 - CAST(discount AS DECIMAL(5,4)))"
)

_STG = """stg AS (
  SELECT *, date_diff('day', order_date, shipped_date) AS days_to_ship,
         date_diff('day', order_date, required_date) AS required_days
  FROM order_headers)"""

_TOTALS = f"""totals AS (
  SELECT order_id, SUM(quantity) AS total_items, SUM({_LINE_PRICE}) AS total_revenue
  FROM order_lines GROUP BY order_id)"""

_DIM = f"""{_STG}, {_TOTALS}, dim AS (
  SELECT s.order_id, customer_id, employee_id, order_date, required_date, shipped_date,
         ship_country, freight, days_to_ship, required_days,
         COALESCE(t.total_items, 0) AS total_items,
         COALESCE(t.total_revenue, 0) AS total_revenue,
         CASE WHEN shipped_date IS NULL THEN 'not_shipped'
              WHEN shipped_date <= required_date THEN 'on_time' ELSE 'late' END
           AS shipping_performance,
         TIMESTAMPTZ '2025-02-01 00:00:00+00' AS updated_at
  FROM stg s LEFT JOIN totals t ON s.order_id = t.order_id)"""

_FACT = f"""fact AS (
  SELECT l.order_id, product_id, unit_price, quantity, discount,
         {_LINE_PRICE} AS net_revenue, h.order_date,
         CAST(date_trunc('month', h.order_date) AS DATE) AS order_month
  FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id)"""

_LINES = f"""{_FACT}, lines AS (
  SELECT order_id, product_id, unit_price, quantity, discount, net_revenue, order_date,
         strftime(order_date, '%Y-%m') AS order_month FROM fact)"""

_TOP = f"""{_LINES}, prod AS (
  SELECT product_id, SUM(net_revenue) AS net_revenue FROM lines GROUP BY product_id),
top AS (SELECT * FROM prod ORDER BY net_revenue DESC, product_id LIMIT 10)"""


def _pct(part: str, whole: str, n: int = 1) -> str:
    scale = 10**n
    return f"round_even(({part}) * 100.0 / NULLIF({whole}, 0) * {scale}, 0) / {scale}"


STG_ORDERS_SQL = f"WITH {_STG} SELECT * FROM stg"

STG_ORDER_LINES_SQL = f"""
SELECT order_id, product_id, unit_price, quantity, discount,
       CAST({_LINE_PRICE} AS DOUBLE) AS total_price, source_file, landed_at
FROM order_lines"""

ORDER_TOTALS_SQL = f"""WITH {_TOTALS}
SELECT order_id, total_items, CAST(total_revenue AS DOUBLE) AS total_revenue FROM totals"""

DIM_ORDERS_SQL = f"""WITH {_DIM}
SELECT * REPLACE (CAST(total_revenue AS DOUBLE) AS total_revenue) FROM dim"""

FACT_ORDER_STATUS_SQL = """
SELECT order_id, customer_id, order_date, shipped_date, required_date,
       CASE WHEN shipped_date IS NOT NULL THEN 1 ELSE 0 END AS is_shipped,
       CASE WHEN shipped_date <= required_date THEN 1 ELSE 0 END AS is_on_time,
       CASE WHEN shipped_date > required_date THEN 1 ELSE 0 END AS is_late
FROM order_headers"""

FACT_PRODUCT_REVENUE_SQL = f"""WITH {_FACT}
SELECT * REPLACE (CAST(net_revenue AS DOUBLE) AS net_revenue) FROM fact"""

REVENUE_LINES_SQL = f"""WITH {_LINES}
SELECT * REPLACE (CAST(net_revenue AS DOUBLE) AS net_revenue) FROM lines"""

TOP_PRODUCTS_MONTHLY_SQL = f"""WITH {_TOP}
SELECT order_month, product_id, CAST(SUM(net_revenue) AS DOUBLE) AS net_revenue
FROM lines WHERE product_id IN (SELECT product_id FROM top)
GROUP BY order_month, product_id"""

TOP_PRODUCTS_SHARE_SQL = f"""WITH {_TOP}
SELECT product_id, CAST(net_revenue AS DOUBLE) AS net_revenue,
       round_even(CAST(net_revenue AS DOUBLE) / CAST((SELECT SUM(net_revenue) FROM lines) AS DOUBLE)
                  * 100 * 100, 0) / 100 AS share_pct
FROM top"""

TOP_PRODUCTS_PIVOT_SQL = f"""WITH {_TOP}, monthly AS (
  SELECT order_month, product_id, SUM(net_revenue) AS net_revenue
  FROM lines WHERE product_id IN (SELECT product_id FROM top) GROUP BY order_month, product_id),
months AS (SELECT DISTINCT order_month FROM monthly)
SELECT m.order_month, t.product_id, CAST(COALESCE(x.net_revenue, 0) AS DOUBLE) AS net_revenue
FROM months m CROSS JOIN top t
LEFT JOIN monthly x ON x.order_month = m.order_month AND x.product_id = t.product_id"""

TOTAL_NET_REVENUE_SQL = f"""WITH {_LINES}
SELECT CAST(COALESCE(SUM(net_revenue), 0) AS DOUBLE) AS net_revenue FROM lines"""

PRODUCT_REVENUE_SQL = f"""WITH {_LINES}
SELECT product_id, CAST(SUM(net_revenue) AS DOUBLE) AS net_revenue FROM lines GROUP BY product_id"""

MONTHLY_PRODUCT_REVENUE_ALL_SQL = f"""WITH {_LINES}
SELECT order_month, product_id, CAST(SUM(net_revenue) AS DOUBLE) AS net_revenue,
       COUNT(*) AS lines
FROM lines GROUP BY order_month, product_id"""

DATE_BOUNDS_SQL = f"""WITH {_FACT}
SELECT MIN(order_date) AS min_date, MAX(order_date) AS max_date FROM fact"""

PRODUCT_LIST_SQL = f"""WITH {_FACT}
SELECT DISTINCT product_id FROM fact ORDER BY product_id"""

KPI_SUMMARY_SQL = f"""WITH {_DIM}
SELECT COUNT(*) AS total_orders,
       CAST(round_even(COALESCE(SUM(total_revenue), 0), 2) AS DOUBLE) AS total_revenue,
       {_pct("COUNT(*) FILTER (WHERE shipping_performance = 'on_time')", "COUNT(*)")} AS on_time_pct,
       round_even(AVG(days_to_ship) FILTER (WHERE shipping_performance IN ('on_time', 'late')) * 10, 0)
         / 10 AS avg_days_to_ship
FROM dim"""

SHIPPING_DISTRIBUTION_SQL = f"""WITH {_DIM}
SELECT shipping_performance, COUNT(*) AS order_count FROM dim
GROUP BY shipping_performance ORDER BY order_count DESC, shipping_performance"""

MONTHLY_TIMELINE_SQL = f"""WITH {_DIM}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS order_count,
       CAST(round_even(SUM(total_revenue), 2) AS DOUBLE) AS revenue
FROM dim GROUP BY 1 ORDER BY 1"""

TOP_COUNTRIES_SQL = f"""WITH {_DIM}
SELECT ship_country, COUNT(*) AS order_count,
       CAST(round_even(SUM(total_revenue), 2) AS DOUBLE) AS revenue
FROM dim GROUP BY ship_country ORDER BY revenue DESC, ship_country LIMIT 10"""

SHIPPER_PERFORMANCE_SQL = f"""WITH {_STG}
SELECT ship_via, COUNT(*) AS orders, COUNT(shipped_date) AS shipped,
       {_pct("COUNT(*) FILTER (WHERE shipped_date <= required_date)", "COUNT(*)")} AS on_time_pct,
       round_even(AVG(days_to_ship) * 10, 0) / 10 AS avg_days_to_ship,
       CAST(round_even(AVG(CAST(freight AS DECIMAL(20,8))), 2) AS DOUBLE) AS avg_freight
FROM stg GROUP BY ship_via"""

EMPLOYEE_PERFORMANCE_SQL = f"""WITH {_DIM}
SELECT employee_id, COUNT(*) AS orders,
       CAST(round_even(SUM(total_revenue), 2) AS DOUBLE) AS revenue,
       {_pct("COUNT(*) FILTER (WHERE shipping_performance = 'on_time')", "COUNT(*)")} AS on_time_pct
FROM dim GROUP BY employee_id"""

KPI_CARDS_SQL = f"""WITH k AS ({KPI_SUMMARY_SQL})
SELECT CAST(total_orders AS VARCHAR) AS orders_text,
       CASE WHEN total_revenue < 0 THEN '$-' || format('{{:,.2f}}', -total_revenue)
            ELSE '$' || format('{{:,.2f}}', total_revenue) END AS revenue_text,
       COALESCE(format('{{:.1f}}', on_time_pct), 'None') || '%' AS on_time_text,
       COALESCE(format('{{:.1f}}', avg_days_to_ship), 'None') || ' days' AS days_text
FROM k"""

DASHBOARD_PAGE_SQL = f"""WITH k AS ({KPI_SUMMARY_SQL}), s AS ({SHIPPING_DISTRIBUTION_SQL}), m AS ({MONTHLY_TIMELINE_SQL}),
c AS ({TOP_COUNTRIES_SQL}), p AS ({TOP_PRODUCTS_SHARE_SQL}), g AS ({TOP_PRODUCTS_PIVOT_SQL}), figures AS (
  SELECT 'kpi_summary' AS report, '' AS item,
         UNNEST([{{'m': 'total_orders', 'v': CAST(total_orders AS DOUBLE)}}, {{'m': 'total_revenue', 'v': total_revenue}},
                 {{'m': 'on_time_pct', 'v': on_time_pct}}, {{'m': 'avg_days_to_ship', 'v': avg_days_to_ship}}]) AS f FROM k
  UNION ALL SELECT 'shipping_distribution', shipping_performance, {{'m': 'order_count', 'v': order_count}} FROM s
  UNION ALL SELECT 'monthly_timeline', CAST(order_month AS VARCHAR),
                   UNNEST([{{'m': 'order_count', 'v': CAST(order_count AS DOUBLE)}}, {{'m': 'revenue', 'v': revenue}}]) FROM m
  UNION ALL SELECT 'top_countries', ship_country,
                   UNNEST([{{'m': 'order_count', 'v': CAST(order_count AS DOUBLE)}}, {{'m': 'revenue', 'v': revenue}}]) FROM c
  UNION ALL SELECT 'top_products_share', CAST(product_id AS VARCHAR),
                   UNNEST([{{'m': 'net_revenue', 'v': net_revenue}}, {{'m': 'share_pct', 'v': share_pct}}]) FROM p
  UNION ALL SELECT 'top_products_pivot', order_month, {{'m': CAST(product_id AS VARCHAR), 'v': net_revenue}} FROM g)
SELECT report, item, f.m AS measure, f.v AS value FROM figures"""
