"""DuckDB statements that state what the quality, audit and event-log jobs return.

They use the job defaults: run time and ``at`` 2025-02-01 00:00 UTC, a
60-minute freshness limit and the default fill-rate columns.
"""

from orderlake.plans.dashboard_sql import _DIM, _FACT, _LINE_PRICE

_STATUS = r"lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))"
_EVENTS = f"""ev AS (
  SELECT change_id, any_value(order_id) AS order_id, any_value({_STATUS}) AS status,
         any_value(changed_at) AS changed_at
  FROM order_status_changes GROUP BY change_id)"""

NULL_CUSTOMER_ORDERS_SQL = """
SELECT order_id, source_file, landed_at FROM order_headers WHERE customer_id IS NULL"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS n_records, COUNT(DISTINCT source_file) AS n_files
FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1"""

ORPHAN_LINES_SQL = """
SELECT * FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)"""

STATUS_ROWCOUNT_CHECK_SQL = """
SELECT (SELECT COUNT(*) FROM order_headers) AS count_a, (SELECT COUNT(*) FROM order_headers) AS count_b,
       CAST(0 AS BIGINT) AS diff"""

QUALITY_REPORT_SQL = f"""WITH {_DIM}, {_FACT},
orphans AS (SELECT COUNT(*) AS n FROM order_lines l WHERE order_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)),
dup_h AS (SELECT COUNT(*) AS n FROM (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL
          GROUP BY order_id HAVING COUNT(*) > 1)),
dup_d AS (SELECT COUNT(*) AS n FROM (SELECT order_id FROM dim WHERE order_id IS NOT NULL
          GROUP BY order_id HAVING COUNT(*) > 1)),
checks AS (
  SELECT 'raw_orders' AS model, 'order_id' AS column_name, 'not_null' AS check_name,
         (SELECT COUNT(*) FROM order_headers WHERE order_id IS NULL) AS failures
  UNION ALL SELECT 'raw_orders', 'customer_id', 'not_null', (SELECT COUNT(*) FROM order_headers WHERE customer_id IS NULL)
  UNION ALL SELECT 'raw_orders', 'order_id', 'unique', (SELECT n FROM dup_h)
  UNION ALL SELECT 'raw_order_details', 'order_id', 'not_null', (SELECT COUNT(*) FROM order_lines WHERE order_id IS NULL)
  UNION ALL SELECT 'raw_order_details', 'product_id', 'not_null', (SELECT COUNT(*) FROM order_lines WHERE product_id IS NULL)
  UNION ALL SELECT 'raw_order_details', 'order_id', 'relationships', (SELECT n FROM orphans)
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', (SELECT COUNT(*) FROM stg WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'order_id', 'unique', (SELECT n FROM dup_h)
  UNION ALL SELECT 'stg_order_details', 'order_id', 'not_null', (SELECT COUNT(*) FROM order_lines WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_order_details', 'total_price', 'not_null',
    (SELECT COUNT(*) FROM order_lines WHERE ({_LINE_PRICE}) IS NULL)
  UNION ALL SELECT 'dim_orders', 'order_id', 'not_null', (SELECT COUNT(*) FROM dim WHERE order_id IS NULL)
  UNION ALL SELECT 'dim_orders', 'total_revenue', 'not_null', (SELECT COUNT(*) FROM dim WHERE total_revenue IS NULL)
  UNION ALL SELECT 'dim_orders', 'order_id', 'unique', (SELECT n FROM dup_d)
  UNION ALL SELECT 'fact_order_status', '*', 'equal_rowcount', 0
  UNION ALL SELECT 'fact_product_revenue', 'product_id', 'not_null', (SELECT COUNT(*) FROM fact WHERE product_id IS NULL)
  UNION ALL SELECT 'fact_product_revenue', 'net_revenue', 'not_null', (SELECT COUNT(*) FROM fact WHERE net_revenue IS NULL))
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks"""

RECONCILE_MART_REVENUE_SQL = f"""WITH {_DIM}, {_FACT},
a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, SUM(total_revenue) AS r FROM dim GROUP BY 1),
b AS (SELECT order_month, SUM(net_revenue) AS r FROM fact GROUP BY 1)
SELECT COALESCE(a.order_month, b.order_month) AS order_month,
       CAST(COALESCE(a.r, 0) AS DOUBLE) AS order_revenue, CAST(COALESCE(b.r, 0) AS DOUBLE) AS line_revenue,
       CAST(COALESCE(a.r, 0) - COALESCE(b.r, 0) AS DOUBLE) AS diff,
       abs(COALESCE(a.r, 0) - COALESCE(b.r, 0)) <= 0.005 AS matched
FROM a FULL OUTER JOIN b ON a.order_month = b.order_month"""

RECONCILE_LOAD_COUNTS_SQL = """WITH
rep AS (SELECT file_key, target_table,
               arg_max(rows_loaded, (started_at, attempt)) FILTER (WHERE status = 'ok') AS reported_rows
        FROM load_runs GROUP BY file_key, target_table),
act AS (SELECT source_file AS file_key, 'raw_orders' AS target_table, COUNT(*) AS actual_rows
        FROM order_headers GROUP BY 1
        UNION ALL SELECT source_file, 'raw_order_details', COUNT(*) FROM order_lines GROUP BY 1)
SELECT COALESCE(rep.file_key, act.file_key) AS file_key, COALESCE(rep.target_table, act.target_table) AS target_table,
       rep.reported_rows, COALESCE(act.actual_rows, 0) AS actual_rows,
       CASE WHEN rep.file_key IS NULL THEN 'not_in_log'
            WHEN rep.reported_rows IS NULL THEN 'no_ok_attempt'
            WHEN rep.reported_rows = COALESCE(act.actual_rows, 0) THEN 'match' ELSE 'mismatch' END AS state
FROM rep FULL OUTER JOIN act ON rep.file_key = act.file_key AND rep.target_table = act.target_table"""

_FEED_STATE = f"""latest AS (
  SELECT order_id, MAX(landed_at) AS l FROM order_headers GROUP BY order_id),
feed AS (
  SELECT h.order_id, bool_or(h.shipped_date IS NOT NULL) AS shipped_in_feed,
         CAST(date_trunc('month', MIN(h.order_date)) AS DATE) AS order_month
  FROM order_headers h JOIN latest ON h.order_id = latest.order_id AND h.landed_at = latest.l
  GROUP BY h.order_id),
log AS (
  SELECT order_id, bool_or({_STATUS} IN ('shipped', 'delivered', 'returned')) AS shipped_in_log
  FROM order_status_changes GROUP BY order_id),
rec AS (
  SELECT COALESCE(feed.order_id, log.order_id) AS order_id, shipped_in_feed, shipped_in_log, order_month,
         CASE WHEN feed.order_id IS NULL THEN 'no_feed' WHEN log.order_id IS NULL THEN 'no_log'
              WHEN shipped_in_feed AND shipped_in_log THEN 'both_shipped'
              WHEN NOT shipped_in_feed AND NOT shipped_in_log THEN 'both_open'
              WHEN shipped_in_feed THEN 'feed_only' ELSE 'log_only' END AS state
  FROM feed FULL OUTER JOIN log ON feed.order_id = log.order_id)"""

RECONCILE_STATUS_LOG_SQL = f"""WITH {_FEED_STATE}
SELECT order_id, shipped_in_feed, shipped_in_log, state FROM rec"""

STATUS_FEED_DIVERGENCE_MONTHLY_SQL = f"""WITH {_FEED_STATE}
SELECT order_month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE state = 'feed_only') AS feed_only,
       COUNT(*) FILTER (WHERE state = 'log_only') AS log_only,
       COUNT(*) FILTER (WHERE state = 'no_log') AS no_log,
       (COUNT(*) - COUNT(*) FILTER (WHERE state IN ('feed_only', 'log_only', 'no_log'))) / COUNT(*) AS match_rate
FROM rec WHERE state <> 'no_feed' GROUP BY order_month"""

CONTENT_CHECKSUMS_SQL = """WITH t AS (
  SELECT source_file, concat_ws('|',
    COALESCE(CAST(order_id AS VARCHAR), ''), COALESCE(customer_id, ''), COALESCE(CAST(employee_id AS VARCHAR), ''),
    COALESCE(strftime(order_date, '%Y-%m-%d'), ''), COALESCE(strftime(required_date, '%Y-%m-%d'), ''),
    COALESCE(strftime(shipped_date, '%Y-%m-%d'), ''), COALESCE(CAST(ship_via AS VARCHAR), ''),
    COALESCE(printf('%.2f', freight), ''), COALESCE(ship_name, ''), COALESCE(ship_address, ''),
    COALESCE(ship_city, ''), COALESCE(ship_region, ''), COALESCE(ship_postal_code, ''),
    COALESCE(ship_country, '')) AS txt
  FROM order_headers)
SELECT source_file, COUNT(*) AS row_count,
       CAST(SUM(CAST(('0x' || substr(sha256(txt), 1, 15)) AS BIGINT)) AS DECIMAL(38,0)) AS checksum
FROM t GROUP BY source_file"""

TABLE_FRESHNESS_SQL = """WITH n AS (
  SELECT 'order_headers' AS table_name, MAX(landed_at) AS newest_at FROM order_headers
  UNION ALL SELECT 'order_lines', MAX(landed_at) FROM order_lines
  UNION ALL SELECT 'order_status_changes', MAX(recorded_at) FROM order_status_changes)
SELECT table_name, newest_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(newest_at)) / 60000000.0) AS BIGINT)
         AS age_minutes,
       floor((epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(newest_at)) / 60000000.0) <= 60 AS fresh
FROM n"""

FILL_RATE_ALERTS_SQL = """WITH m AS (
  SELECT CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS period, COUNT(*) AS n,
         COUNT(customer_id) AS customer_id, COUNT(shipped_date) AS shipped_date,
         COUNT(ship_region) AS ship_region, COUNT(ship_postal_code) AS ship_postal_code
  FROM order_headers GROUP BY 1),
l AS (
  SELECT period, 'customer_id' AS column_name, customer_id / n AS fill_rate FROM m
  UNION ALL SELECT period, 'shipped_date', shipped_date / n FROM m
  UNION ALL SELECT period, 'ship_region', ship_region / n FROM m
  UNION ALL SELECT period, 'ship_postal_code', ship_postal_code / n FROM m),
p AS (SELECT *, lag(fill_rate) OVER (PARTITION BY column_name ORDER BY period) AS prev_fill_rate FROM l)
SELECT period, column_name, fill_rate, prev_fill_rate,
       COALESCE(prev_fill_rate - fill_rate > 0.05, false) AS alert FROM p"""

RUN_HEALTH_SQL = """WITH f AS (
  SELECT run_id, file_key, COUNT(*) AS n, arg_max(status, attempt) = 'ok' AS ends_ok,
         SUM(rows_loaded) FILTER (WHERE status = 'ok') AS rows_ok,
         MIN(started_at) AS s, MAX(finished_at) AS fin
  FROM load_runs GROUP BY run_id, file_key)
SELECT run_id, COUNT(*) AS files, CAST(SUM(n) AS BIGINT) AS attempts,
       COUNT(*) FILTER (WHERE ends_ok) AS files_ok, COUNT(*) FILTER (WHERE NOT ends_ok) AS files_failed,
       CAST(COALESCE(SUM(rows_ok), 0) AS BIGINT) AS rows_loaded,
       COUNT(*) FILTER (WHERE n > 1) AS retried_files,
       (COUNT(*) FILTER (WHERE n > 1 AND ends_ok)) / NULLIF(COUNT(*) FILTER (WHERE n > 1), 0) AS retry_success_rate,
       MIN(s) AS started_at, MAX(fin) AS finished_at,
       CASE WHEN COUNT(*) FILTER (WHERE NOT ends_ok) = 0 THEN 'success' ELSE 'failed' END AS run_status
FROM f GROUP BY run_id"""

LOAD_FAILURES_SQL = r"""
SELECT f.run_id, f.file_key, f.attempt, f.started_at,
       regexp_extract(f.error_message, '^[^\r\n]*') AS error_first_line,
       EXISTS (SELECT 1 FROM load_runs o WHERE o.run_id = f.run_id AND o.file_key = f.file_key
               AND o.status = 'ok' AND o.attempt > f.attempt) AS recovered
FROM load_runs f WHERE f.status = 'failed'"""

DELIVERY_FUNNEL_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS ordered,
       COUNT(shipped_date) AS shipped, COUNT(*) FILTER (WHERE shipped_date <= required_date) AS on_time,
       COUNT(*) FILTER (WHERE shipped_date > required_date) AS late,
       COUNT(shipped_date) / COUNT(*) AS ship_rate,
       (COUNT(*) FILTER (WHERE shipped_date <= required_date)) / NULLIF(COUNT(shipped_date), 0) AS on_time_rate
FROM order_headers GROUP BY 1"""

LATE_ARRIVALS_SQL = """WITH r AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, order_date FROM order_headers)
SELECT CAST(date_trunc('month', landed_day) AS DATE) AS landing_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date_diff('day', order_date, landed_day) > 1) AS late_rows,
       MAX(date_diff('day', order_date, landed_day)) AS max_delay_days, MIN(order_date) AS oldest_order_date
FROM r GROUP BY 1"""

DUPLICATE_DELIVERY_IMPACT_SQL = f"""WITH {_DIM}
SELECT order_id, COUNT(*) AS copies, CAST(MAX(total_revenue) AS DOUBLE) AS order_revenue,
       CAST(MAX(total_revenue) * (COUNT(*) - 1) AS DOUBLE) AS overcount
FROM dim GROUP BY order_id HAVING COUNT(*) > 1"""

FULFILMENT_LEAD_TIMES_SQL = f"""WITH {_EVENTS},
g AS (SELECT order_id, MIN(changed_at) FILTER (WHERE status = 'placed') AS placed_at,
             MIN(changed_at) FILTER (WHERE status = 'packed') AS p,
             MIN(changed_at) FILTER (WHERE status = 'shipped') AS s,
             MIN(changed_at) FILTER (WHERE status = 'delivered') AS d
      FROM ev GROUP BY order_id)
SELECT order_id, placed_at, (epoch_us(p) - epoch_us(placed_at)) / 3600000000.0 AS hours_to_packed,
       (epoch_us(s) - epoch_us(placed_at)) / 3600000000.0 AS hours_to_shipped,
       (epoch_us(d) - epoch_us(placed_at)) / 3600000000.0 AS hours_to_delivered
FROM g WHERE placed_at IS NOT NULL"""

ORDER_STATUS_HISTORY_SQL = f"""WITH {_EVENTS},
s AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS prev FROM ev),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev <> status)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, status, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)"""

CURRENT_ORDER_STATUS_SQL = f"""WITH {_EVENTS}
SELECT order_id, arg_max(status, (changed_at, change_id)) AS status, MAX(changed_at) AS status_at,
       COUNT(*) AS events
FROM ev GROUP BY order_id"""

STATUS_EVENTS_HOURLY_SQL = f"""WITH {_EVENTS}
SELECT make_timestamptz(CAST(floor(epoch_us(changed_at) / 3600000000.0) * 3600000000 AS BIGINT)) AS hour_start,
       status, COUNT(*) AS events
FROM ev GROUP BY 1, 2"""

STREAM_MONTHLY_REVENUE_SQL = f"""WITH {_FACT}
SELECT order_month, COUNT(*) AS lines, CAST(SUM(net_revenue) AS DOUBLE) AS revenue FROM fact GROUP BY 1"""

ROUTE_LANDING_FILES_SQL = """WITH f AS (
  SELECT file_key, regexp_extract(file_key, '[^/]*$') AS base FROM landing_files)
SELECT file_key, left(base, length(base) - 4) AS base_name,
       CASE left(base, length(base) - 4) WHEN 'orders' THEN 'raw_orders' ELSE 'raw_order_details' END
         AS target_table
FROM f WHERE suffix(file_key, '.csv') AND left(base, length(base) - 4) IN ('orders', 'order_details')"""


SCHEMA_DRIFT_REPORT_SQL = r"""WITH f AS (
  SELECT file_key, body, regexp_extract(file_key, '[^/]*$') AS base FROM landing_files
  WHERE suffix(file_key, '.csv')),
routed AS (
  SELECT file_key, body, CASE left(base, length(base) - 4) WHEN 'orders' THEN 'raw_orders'
                              WHEN 'order_details' THEN 'raw_order_details' END AS t
  FROM f WHERE left(base, length(base) - 4) IN ('orders', 'order_details')),
hdr AS (
  SELECT file_key, t, CASE WHEN length(body) > 0 THEN string_split(
           regexp_replace(regexp_replace(split_part(body, chr(10), 1), '^' || chr(65279), ''), chr(13) || '$', ''),
           ',') END AS cols
  FROM routed),
actual AS (
  SELECT file_key, trim(cols[i]) AS column_name, CAST(i AS INTEGER) AS actual_position
  FROM hdr, range(1, len(cols) + 1) AS r(i) WHERE cols IS NOT NULL),
exp_cols AS (
  SELECT 'raw_orders' AS t, ['order_id', 'customer_id', 'employee_id', 'order_date', 'required_date',
         'shipped_date', 'ship_via', 'freight', 'ship_name', 'ship_address', 'ship_city', 'ship_region',
         'ship_postal_code', 'ship_country'] AS cols
  UNION ALL SELECT 'raw_order_details', ['order_id', 'product_id', 'unit_price', 'quantity', 'discount']),
expected AS (
  SELECT routed.file_key, e.cols[i] AS column_name, CAST(i AS INTEGER) AS expected_position
  FROM routed JOIN exp_cols e ON routed.t = e.t, range(1, len(e.cols) + 1) AS r(i)),
j AS (
  SELECT COALESCE(e.file_key, a.file_key) AS file_key, COALESCE(e.column_name, a.column_name) AS column_name,
         e.expected_position, a.actual_position
  FROM expected e FULL OUTER JOIN actual a ON e.file_key = a.file_key AND e.column_name = a.column_name)
SELECT file_key, column_name,
       CASE WHEN actual_position IS NULL THEN 'missing' WHEN expected_position IS NULL THEN 'extra'
            WHEN actual_position <> expected_position THEN 'moved' END AS issue,
       expected_position, actual_position
FROM j WHERE actual_position IS NULL OR expected_position IS NULL OR actual_position <> expected_position"""
