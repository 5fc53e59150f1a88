"""DuckDB statements that state what the preparation jobs return (default salt ``orderlake``, k = 10)."""

from orderlake.plans.dashboard_sql import _DIM, _LINE_PRICE, _TOP, _pct


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _blank_null(c: str) -> str:
    return f"NULLIF({_trim(c)}, '')"


_KEY = f"upper({_blank_null('customer_id')})"

_SPELLINGS = f"""sp AS (
  SELECT lower(s) AS grp, s, COUNT(*) AS n FROM (SELECT {_blank_null('ship_country')} AS s FROM order_headers)
  WHERE s IS NOT NULL GROUP BY 1, 2),
canon AS (SELECT grp, arg_min(s, (-n, s)) AS canonical FROM sp GROUP BY grp)"""

NORMALIZE_ORDERS_SQL = f"""WITH {_SPELLINGS}
SELECT order_id, {_KEY} AS customer_id, employee_id, order_date, required_date, shipped_date, ship_via,
       freight, {_blank_null('ship_name')} AS ship_name, {_blank_null('ship_address')} AS ship_address,
       {_blank_null('ship_city')} AS ship_city, {_blank_null('ship_region')} AS ship_region,
       {_blank_null('ship_postal_code')} AS ship_postal_code, canon.canonical AS ship_country,
       source_file, landed_at
FROM order_headers LEFT JOIN canon ON lower({_blank_null('ship_country')}) = canon.grp"""

_ORDER_REASONS = f"""list_filter([
    CASE WHEN {_KEY} IS NULL THEN 'customer_missing' END,
    CASE WHEN {_KEY} IS NOT NULL AND {_KEY} NOT IN (SELECT customer_id FROM customer_accounts)
         THEN 'customer_unknown' END,
    CASE WHEN order_date IS NULL OR required_date IS NULL OR required_date < order_date
         THEN 'required_before_order' END,
    CASE WHEN shipped_date IS NOT NULL AND shipped_date < order_date THEN 'shipped_before_order' END,
    CASE WHEN freight IS NULL OR freight < 0 THEN 'freight_negative' END], lambda x: x IS NOT NULL)"""

VALIDATE_ORDERS_SQL = f"""WITH r AS (SELECT order_id, source_file, landed_at, {_ORDER_REASONS} AS reasons
                        FROM order_headers)
SELECT order_id, source_file, landed_at, reasons, len(reasons) = 0 AS valid FROM r"""

VALIDATE_LINES_SQL = """WITH r AS (
  SELECT order_id, product_id, source_file, list_filter([
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_not_positive' END,
    CASE WHEN discount IS NULL OR discount < 0 OR discount > 1 THEN 'discount_out_of_range' END,
    CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'price_negative' END,
    CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
              OR order_id IS NULL THEN 'order_unknown' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
              OR product_id IS NULL THEN 'product_unknown' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines)
SELECT order_id, product_id, source_file, reasons, len(reasons) = 0 AS valid FROM r"""

DEDUPE_LATEST_ORDERS_SQL = """
SELECT UNNEST(arg_max(h, (h.landed_at, h.source_file, h.customer_id, h.shipped_date, h.freight)))
FROM order_headers h GROUP BY h.order_id"""

_ENRICHED = f"""en AS (
  SELECT l.order_id, l.product_id, {_LINE_PRICE.replace("unit_price", "l.unit_price")} AS net_revenue,
         h.order_date,
         COALESCE({_trim('p.product_name')}, 'unknown') AS product_name, COALESCE(p.category, 'unknown') AS category,
         h.customer_id, COALESCE(a.company_name, 'unknown') AS company_name,
         COALESCE(a.country, 'unknown') AS customer_country
  FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN customer_accounts a ON upper({_blank_null('h.customer_id')}) = upper({_blank_null('a.customer_id')}))"""

ENRICH_LINES_SQL = f"""WITH {_ENRICHED}
SELECT * REPLACE (CAST(net_revenue AS DOUBLE) AS net_revenue) FROM en"""

CATEGORY_REVENUE_MONTHLY_SQL = f"""WITH {_ENRICHED}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category,
       CAST(SUM(net_revenue) AS DOUBLE) AS net_revenue, COUNT(DISTINCT order_id) AS orders
FROM en GROUP BY 1, 2"""

MASK_PII_SQL = """
SELECT * REPLACE (
  sha256('orderlake' || '|' || ship_name) AS ship_name,
  CASE WHEN ship_address IS NOT NULL THEN 'REDACTED' END AS ship_address,
  left(ship_postal_code, 2) || repeat('*', greatest(length(ship_postal_code) - 2, 0)) AS ship_postal_code)
FROM order_headers"""

TOP_PRODUCTS_NAMED_SQL = f"""WITH {_TOP}
SELECT CAST(row_number() OVER (ORDER BY t.net_revenue DESC, t.product_id) AS INTEGER) AS rank, t.product_id,
       COALESCE({_trim('p.product_name')}, 'unknown') AS product_name, COALESCE(p.category, 'unknown') AS category,
       CAST(t.net_revenue AS DOUBLE) AS net_revenue,
       round_even(CAST(t.net_revenue AS DOUBLE) / CAST((SELECT SUM(net_revenue) FROM lines) AS DOUBLE)
                  * 100 * 100, 0) / 100 AS share_pct
FROM top t LEFT JOIN products p ON t.product_id = p.product_id"""

TOP_CUSTOMERS_SQL = f"""WITH {_DIM}, c AS (
  SELECT upper({_blank_null('customer_id')}) AS customer_id, COUNT(*) AS orders,
         CAST(round_even(SUM(total_revenue), 2) AS DOUBLE) AS revenue,
         {_pct("COUNT(*) FILTER (WHERE shipping_performance = 'on_time')", "COUNT(*)")} AS on_time_pct
  FROM dim WHERE {_blank_null('customer_id')} IS NOT NULL GROUP BY 1
  ORDER BY revenue DESC, customer_id LIMIT 10)
SELECT c.customer_id, a.company_name, c.orders, c.revenue, c.on_time_pct
FROM c LEFT JOIN customer_accounts a ON c.customer_id = upper({_blank_null('a.customer_id')})"""

COUNTRY_SHIPPING_PERFORMANCE_SQL = f"""WITH {_DIM}, {_SPELLINGS}
SELECT canon.canonical AS ship_country, COUNT(*) AS orders,
       {_pct("COUNT(*) FILTER (WHERE shipping_performance = 'on_time')", "COUNT(*)")} AS on_time_pct,
       {_pct("COUNT(*) FILTER (WHERE shipping_performance = 'late')", "COUNT(*)")} AS late_pct,
       round_even(AVG(days_to_ship) FILTER (WHERE shipped_date IS NOT NULL) * 10, 0) / 10 AS avg_days_to_ship
FROM dim LEFT JOIN canon ON lower({_blank_null('dim.ship_country')}) = canon.grp
GROUP BY canon.canonical"""

_ORDER_RULES_NO_LOOKUP = f"""list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_missing' END,
    CASE WHEN order_date IS NULL OR required_date IS NULL OR required_date < order_date
         THEN 'required_before_order' END,
    CASE WHEN shipped_date IS NOT NULL AND shipped_date < order_date THEN 'shipped_before_order' END,
    CASE WHEN freight IS NULL OR freight < 0 THEN 'freight_negative' END], lambda x: x IS NOT NULL)"""

_CURATED = f"""norm AS ({NORMALIZE_ORDERS_SQL}),
valid AS (SELECT * FROM norm WHERE len({_ORDER_RULES_NO_LOOKUP}) = 0),
latest AS (SELECT UNNEST(arg_max(v, (v.landed_at, v.source_file))) FROM valid v GROUP BY v.order_id),
totals AS (SELECT order_id, SUM(quantity) AS total_items, SUM({_LINE_PRICE}) AS total_revenue
           FROM order_lines GROUP BY order_id),
cur AS (
  SELECT l.order_id, customer_id, order_date, required_date, shipped_date, ship_country, freight,
         COALESCE(t.total_items, 0) AS total_items, COALESCE(t.total_revenue, 0) AS total_revenue,
         CASE WHEN shipped_date IS NULL THEN 'not_shipped'
              WHEN shipped_date <= required_date THEN 'on_time' ELSE 'late' END AS shipping_performance
  FROM latest l LEFT JOIN totals t ON l.order_id = t.order_id)"""

CURATED_ORDERS_SQL = f"""WITH {_CURATED}
SELECT * REPLACE (CAST(total_revenue AS DOUBLE) AS total_revenue) FROM cur"""

CURRENT_KPI_SUMMARY_SQL = f"""WITH {_CURATED}
SELECT COUNT(*) AS total_orders,
       CAST(round_even(COALESCE(SUM(total_revenue), 0), 2) AS DOUBLE) AS total_revenue,
       {_pct("COUNT(*) FILTER (WHERE shipping_performance = 'on_time')", "COUNT(*)")} AS on_time_pct,
       round_even(AVG(date_diff('day', order_date, shipped_date))
                  FILTER (WHERE shipping_performance IN ('on_time', 'late')) * 10, 0) / 10 AS avg_days_to_ship
FROM cur"""

DEDUPE_LATEST_ORDERS_SQL = """
SELECT UNNEST(arg_max(h, (h.landed_at, h.source_file))) FROM order_headers h GROUP BY h.order_id"""
