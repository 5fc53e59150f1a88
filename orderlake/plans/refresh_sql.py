"""DuckDB statements that state what the refresh jobs return."""

BUILD_MARTS_SQL = """
SELECT 'dim_orders' AS mart_name, COUNT(*) AS row_count FROM order_headers
UNION ALL SELECT 'fact_order_status', COUNT(*) FROM order_headers
UNION ALL SELECT 'fact_product_revenue', COUNT(*) FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id"""
