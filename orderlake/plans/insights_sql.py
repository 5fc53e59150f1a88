"""DuckDB statements that state what the further domain reports return."""

from orderlake.plans.checks_sql import RECONCILE_LOAD_COUNTS_SQL
from orderlake.plans.dashboard_sql import _FACT, _LINE_PRICE
from orderlake.plans.prepare_sql import CURATED_ORDERS_SQL, DEDUPE_LATEST_ORDERS_SQL

PRODUCT_PRICE_DRIFT_SQL = f"""WITH {_FACT}
SELECT f.order_month, f.product_id, COUNT(*) AS lines, any_value(p.unit_price) AS list_price,
       CAST(AVG(CAST(f.unit_price AS DECIMAL(20,8))) AS DOUBLE) AS avg_line_price,
       CASE WHEN any_value(p.unit_price) IS NOT NULL
            THEN COUNT(*) FILTER (WHERE abs(f.unit_price - p.unit_price) > 0.005) END AS off_list_lines
FROM fact f LEFT JOIN products p ON f.product_id = p.product_id
GROUP BY f.order_month, f.product_id"""

CUSTOMER_RETENTION_MONTHLY_SQL = r"""WITH a AS (
  SELECT DISTINCT upper(NULLIF(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '')) AS customer,
         CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM order_headers),
b AS (SELECT * FROM a WHERE customer IS NOT NULL AND order_month IS NOT NULL),
r AS (SELECT b.customer, b.order_month,
             EXISTS (SELECT 1 FROM b c WHERE c.customer = b.customer AND c.order_month > b.order_month
                     AND c.order_month <= b.order_month + INTERVAL 3 MONTH) AS retained
      FROM b)
SELECT order_month, COUNT(*) AS customers, COUNT(*) FILTER (WHERE retained) AS retained,
       (COUNT(*) FILTER (WHERE retained)) / COUNT(*) AS retention_rate,
       order_month + INTERVAL 3 MONTH < (SELECT date_trunc('month', max(order_date)) FROM order_headers) AS complete
FROM r GROUP BY order_month"""


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_FACT}, holds AS (SELECT DISTINCT order_id, product_id FROM fact),
held AS (SELECT product_id, COUNT(*) AS n FROM holds GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
          FROM holds a JOIN holds b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM holds) / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
WHERE orders_together >= 3 AND lift > 1"""

LATE_LINE_ARRIVALS_SQL = """WITH first_load AS (
  SELECT order_id, MIN(landed_at) AS first_at
  FROM (SELECT order_id, landed_at FROM order_headers UNION ALL SELECT order_id, landed_at FROM order_lines) GROUP BY order_id),
l AS (SELECT l.order_id, CAST(date_trunc('month', landed_at) AS DATE) AS landing_month,
             landed_at > first_at + INTERVAL 60 MINUTE AS late
      FROM order_lines l LEFT JOIN first_load f ON l.order_id IS NOT DISTINCT FROM f.order_id)
SELECT landing_month, COUNT(*) AS lines, COUNT(*) FILTER (WHERE late) AS late_lines, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT order_id) FILTER (WHERE late) AS late_orders
FROM l GROUP BY landing_month"""

# Every snapshot is computed from the rows known at its end.
TIMELINE_REVISIONS_SQL = f"""WITH landed AS (SELECT landed_at FROM order_headers UNION ALL SELECT landed_at FROM order_lines),
snaps AS (SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(landed_at)), date_trunc('month', MAX(landed_at)),
                                             INTERVAL 1 MONTH)) AS DATE) AS snapshot_month FROM landed),
totals AS (SELECT snapshot_month, order_id, SUM({_LINE_PRICE}) AS total
           FROM snaps JOIN order_lines ON landed_at < snapshot_month + INTERVAL 1 MONTH GROUP BY ALL),
timeline AS (
  SELECT snapshot_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS order_count,
         CAST(round_even(SUM(COALESCE(total, 0)), 2) AS DOUBLE) AS revenue
  FROM snaps JOIN order_headers ON landed_at < snapshot_month + INTERVAL 1 MONTH
  LEFT JOIN totals USING (snapshot_month, order_id) GROUP BY ALL)
SELECT t.*, round_even(t.revenue - COALESCE(p.revenue, 0), 2) AS revenue_change
FROM timeline t LEFT JOIN timeline p ON p.snapshot_month = t.snapshot_month - INTERVAL 1 MONTH
  AND p.order_month IS NOT DISTINCT FROM t.order_month"""

REVENUE_PROVENANCE_SQL = f"""
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS order_month, h.source_file AS orders_file, l.source_file AS lines_file,
       COUNT(*) AS line_count, CAST(SUM({_LINE_PRICE}) AS DOUBLE) AS net_revenue
FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id GROUP BY ALL"""

OVERDUE_ORDERS_SQL = f"""WITH latest AS ({DEDUPE_LATEST_ORDERS_SQL}),
totals AS (SELECT order_id, SUM({_LINE_PRICE}) AS total FROM order_lines GROUP BY order_id)
SELECT l.order_id, customer_id, required_date, date_diff('day', required_date, DATE '2025-01-01') AS days_overdue,
       CAST(COALESCE(total, 0) AS DOUBLE) AS order_value
FROM latest l LEFT JOIN totals t ON l.order_id = t.order_id
WHERE shipped_date IS NULL AND required_date < DATE '2025-01-01' AND NOT EXISTS (
  SELECT 1 FROM order_status_changes e WHERE e.order_id = l.order_id
  AND lower(trim(e.status)) IN ('shipped', 'delivered', 'returned', 'cancelled'))"""

SLO_SCORECARD_SQL = f"""WITH r AS (SELECT epoch_us(MAX(finished_at)) - epoch_us(MIN(started_at)) AS us FROM load_runs GROUP BY run_id),
t AS (SELECT arg_max(status, attempt) AS status FROM load_runs GROUP BY run_id, file_key HAVING COUNT(*) > 1),
c AS ({RECONCILE_LOAD_COUNTS_SQL}),
d AS (SELECT epoch_us(MIN(l.finished_at)) - any_value(h.landed) AS us
      FROM (SELECT source_file, epoch_us(MIN(landed_at)) AS landed FROM order_headers GROUP BY source_file) h
      JOIN load_runs l ON l.file_key = h.source_file AND l.status = 'ok' GROUP BY h.source_file),
m AS (
  SELECT 'run_minutes' AS slo, MAX(us) / 6e7 AS value, 10.0 AS target, MAX(us) / 6e7 < 10 AS met FROM r
  UNION ALL SELECT 'retry_success_pct', COUNT(*) FILTER (WHERE status = 'ok') / COUNT(*) * 100, 95,
                   COUNT(*) FILTER (WHERE status = 'ok') / COUNT(*) * 100 > 95 FROM t
  UNION ALL SELECT 'reconciled_pct', COUNT(*) FILTER (WHERE state = 'match') / COUNT(*) * 100, 99.5,
                   COUNT(*) FILTER (WHERE state = 'match') / COUNT(*) * 100 > 99.5 FROM c
  UNION ALL SELECT 'duplicate_orders', COUNT(*), 0, COUNT(*) = 0
            FROM (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'orders_not_curated', COUNT(DISTINCT order_id), 0, COUNT(DISTINCT order_id) = 0
            FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM ({CURATED_ORDERS_SQL}))
  UNION ALL SELECT 'load_delay_minutes', MAX(us) / 6e7, 60, MAX(us) / 6e7 < 60 FROM d)
SELECT slo, CAST(value AS DOUBLE) AS value, CAST(target AS DOUBLE) AS target, met FROM m"""
