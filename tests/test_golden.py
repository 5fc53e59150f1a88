"""Marts and reports on the hand-made edge-case tables."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.operators import marts, quality, reports, staging
from tests import fixtures

AT = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    o, li = fixtures.orders(spark), fixtures.lines(spark)
    stg = staging.stg_orders(o)
    return {
        "orders": o, "lines": li, "stg": stg,
        "dim": marts.dim_orders(stg, li, AT),
        "fact": marts.fact_product_revenue(stg, li),
        "status": marts.fact_order_status(stg),
    }


def test_dim_orders(tables):
    got = {r.order_id: (r.days_to_ship, r.required_days, r.total_items, r.total_revenue, r.shipping_performance)
           for r in tables["dim"].collect()}
    assert got == {
        1: (5, 28, 7, 95.0, "on_time"),
        2: (14, 14, 4, 20.0, "on_time"),
        3: (29, 28, 2, 80.0, "late"),
        4: (None, 28, 6, 75.0, "not_shipped"),
        5: (-3, 28, 0, 0.0, "on_time"),
        6: (None, 28, 4, 50.0, "not_shipped"),
    }


def test_fact_product_revenue_drops_orphans(tables):
    rows = tables["fact"].collect()
    assert len(rows) == 8
    assert sum(r.net_revenue for r in rows) == pytest.approx(320.0)
    assert {r.order_month for r in rows} == {dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)}


def test_status_flags_add_up(tables):
    for r in tables["status"].collect():
        assert r.is_shipped == r.is_on_time + r.is_late
    assert tables["status"].count() == tables["stg"].count()


def test_kpi_summary_rounds_half_to_even(tables):
    r = reports.kpi_summary(tables["dim"]).first()
    assert (r.total_orders, r.total_revenue, r.on_time_pct, r.avg_days_to_ship) == (6, 320.0, 50.0, 11.2)
    cards = reports.kpi_cards(reports.kpi_summary(tables["dim"])).first()
    assert tuple(cards) == ("6", "$320.00", "50.0%", "11.2 days")


def test_top_products_share(tables):
    lines = reports.revenue_lines(tables["fact"])
    got = [tuple(r) for r in reports.top_products_share(lines, 3).collect()]
    assert got == [(10, 90.0, 28.12), (30, 80.0, 25.0), (20, 75.0, 23.44)]


def test_top_products_monthly_keeps_zero_pairs(tables):
    lines = reports.revenue_lines(tables["fact"])
    got = sorted(tuple(r) for r in reports.top_products_monthly(lines, 3).collect())
    assert got == [("2024-01", 10, 40.0), ("2024-01", 20, 75.0), ("2024-02", 20, 0.0),
                   ("2024-02", 30, 80.0), ("2024-04", 10, 50.0)]


def test_top_products_pivot(tables):
    lines = reports.revenue_lines(tables["fact"])
    long = {(r.order_month, r.product_id): r.net_revenue
            for r in reports.top_products_pivot(lines, 3).collect()}
    assert long == {
        ("2024-01", 10): 40.0, ("2024-01", 20): 75.0, ("2024-01", 30): 0.0,
        ("2024-02", 10): 0.0, ("2024-02", 20): 0.0, ("2024-02", 30): 80.0,
        ("2024-04", 10): 50.0, ("2024-04", 20): 0.0, ("2024-04", 30): 0.0,
    }
    wide = reports.top_products_pivot(lines, 3, wide=True)
    assert sorted(wide.columns) == sorted(["order_month", "10", "20", "30"])


def test_shipping_distribution_and_timeline(tables):
    dist = [tuple(r) for r in reports.shipping_distribution(tables["dim"]).collect()]
    assert dist == [("on_time", 3), ("not_shipped", 2), ("late", 1)]
    tl = [tuple(r) for r in reports.monthly_timeline(tables["dim"]).collect()]
    assert tl == [(dt.date(2024, 1, 1), 2, 115.0), (dt.date(2024, 2, 1), 2, 155.0), (dt.date(2024, 4, 1), 2, 50.0)]


def test_top_countries_fewer_than_k(tables):
    got = [tuple(r) for r in reports.top_countries(tables["dim"]).collect()]
    assert got == [("Brazil", 2, 175.0), ("France", 1, 75.0), ("Germany", 2, 70.0), ("Ireland", 1, 0.0)]


def test_period_filter_is_inclusive(tables):
    lines = reports.revenue_lines(tables["fact"], dt.date(2024, 1, 31), dt.date(2024, 2, 1))
    assert reports.total_net_revenue(lines).first().net_revenue == pytest.approx(100.0)
    none = reports.revenue_lines(tables["fact"], dt.date(2030, 1, 1))
    assert reports.total_net_revenue(none).first().net_revenue == 0.0
    assert reports.top_products_share(none).count() == 0
    only10 = reports.revenue_lines(tables["fact"], product_ids=[10])
    assert reports.total_net_revenue(only10).first().net_revenue == pytest.approx(90.0)


def test_quality_report(tables):
    t = tables
    rep = quality.quality_report(t["orders"], t["lines"], t["stg"], staging.stg_order_lines(t["lines"]),
                                 t["dim"], t["status"], t["fact"]).collect()
    assert len(rep) == 16
    failed = [(r.model, r.column_name, r.check_name, r.failures) for r in rep if not r.passed]
    assert failed == [("raw_order_details", "order_id", "relationships", 1)]


def test_reports_on_empty_marts(spark, tables):
    empty_dim = tables["dim"].limit(0)
    r = reports.kpi_summary(empty_dim).first()
    assert (r.total_orders, r.total_revenue, r.on_time_pct, r.avg_days_to_ship) == (0, 0.0, None, None)
    assert tuple(reports.kpi_cards(reports.kpi_summary(empty_dim)).first()) == ("0", "$0.00", "None%", "None days")
    assert reports.monthly_timeline(empty_dim).count() == 0
