"""Status history against a brute-force walk, with one order holding most events."""

from __future__ import annotations

import datetime as dt
import random

from orderlake.operators import history


def brute_force(rows):
    """Versions computed by walking each order's events in (changed_at, change_id) order."""
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    by_order = {}
    for change_id, order_id, status, changed_at in seen.values():
        by_order.setdefault(order_id, []).append((changed_at, change_id, status.strip().lower()))
    out = []
    for order_id, evs in by_order.items():
        evs.sort()
        versions = []
        for changed_at, _, st in evs:
            if not versions or versions[-1][1] != st:
                versions.append((changed_at, st))
        for i, (start, st) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((order_id, i + 1, st, start, end, end is None))
    return sorted(out, key=lambda x: (x[0], x[1]))


def test_history_matches_brute_force_with_a_hot_order(spark):
    # Invented events: order 1 has thousands of events over many hours, others have a few.
    rng = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    statuses = ["placed", "packed", " Shipped", "shipped", "delivered", "returned"]
    rows = []
    cid = 0
    for i in range(3000):
        cid += 1
        rows.append((cid, 1, rng.choice(statuses), t0 + dt.timedelta(minutes=rng.randrange(0, 60 * 72))))
    for order in range(2, 40):
        for _ in range(rng.randrange(1, 6)):
            cid += 1
            rows.append((cid, order, rng.choice(statuses), t0 + dt.timedelta(minutes=rng.randrange(0, 600))))
    # Copies of a delivery share the change id; equal times are ordered by change id.
    rows += rows[:25]
    rows.append((cid + 1, 1, "placed", rows[0][3]))
    events = spark.createDataFrame(
        [(c, o, s, t, t, "wms", None) for c, o, s, t in rows],
        "change_id long, order_id long, status string, changed_at timestamp, recorded_at timestamp, "
        "source_system string, note string")
    got = sorted((tuple(r) for r in history.order_status_history(events).collect()), key=lambda x: (x[0], x[1]))
    assert got == brute_force(rows)
