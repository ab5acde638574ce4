"""Window totals on constructed events, and skew-safe sessions against a brute-force oracle."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from saleslake.operators import customers, windows
from saleslake.sources.queue import EVENT_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_golden_window_row(spark):
    # 70 sales of 3 units for 63.00 and 2 of 4 units for 70.00, 400 ms apart: one 30-second window.
    rows = [
        (i, 1, 1, "Alimentos", 3 if i < 70 else 4, Decimal("63.00") if i < 70 else Decimal("70.00"), T0 + dt.timedelta(milliseconds=400 * i))
        for i in range(72)
    ]
    out = windows.sales_window_agg(events(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.categoria, r.qtd_eventos, r.faturamento, r.qtd_itens) == ("Alimentos", 72, 4550.0, 218)
    assert r.window_end - r.window_start == dt.timedelta(seconds=30)


def test_window_bounds_nulls_and_30_minutes(spark):
    rows = [
        (1, None, None, None, None, Decimal("1.00"), T0 + dt.timedelta(seconds=29, microseconds=999999)),
        (2, None, None, None, 2, Decimal("2.00"), T0 + dt.timedelta(seconds=30)),
        (3, None, None, "X", None, Decimal("-1.00"), T0 - dt.timedelta(microseconds=1)),
    ]
    out = {(r.categoria, r.window_start.replace(tzinfo=None)): r for r in windows.sales_window_agg(events(spark, rows)).collect()}
    assert out[(None, dt.datetime(2024, 1, 1))].qtd_itens is None
    assert out[(None, dt.datetime(2024, 1, 1, 0, 0, 30))].qtd_itens == 2
    assert out[("X", dt.datetime(2023, 12, 31, 23, 59, 30))].faturamento == -1.0
    half_hour = windows.sales_window_agg(events(spark, rows), "30 minutes").collect()
    assert sorted((r.categoria or "", r.qtd_eventos) for r in half_hour) == [("", 2), ("X", 1)]


def test_sliding_windows_count_each_event_five_times(spark, odd):
    from saleslake.plans import sales

    total = sales.sliding_category_windows(spark, odd).agg(F.sum("qtd_eventos")).first()[0]
    assert total == 5 * sales.queue_event_parse(spark, odd).count()


def brute_sessions(rows, gap):
    out = []
    by_customer = {}
    for r in rows:
        if r[1] is not None:
            by_customer.setdefault(r[1], []).append(r)
    for c, evs in by_customer.items():
        evs.sort(key=lambda r: r[6])
        cur = None
        for r in evs:
            if cur and r[6] - cur["last"] < gap:
                cur["last"] = r[6]
                cur["n"] += 1
                cur["spend"] += r[5]
            else:
                if cur:
                    out.append(cur)
                cur = {"c": c, "first": r[6], "last": r[6], "n": 1, "spend": r[5]}
        out.append(cur)
    return sorted((s["c"], s["first"], s["last"] + gap, s["n"], s["spend"]) for s in out)


def test_sessions_match_brute_force_with_a_hot_customer(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        hot = rnd.random() < 0.4
        customer = 1000000000 if hot else rnd.choice([None, 5, 6, 7])
        gap = dt.timedelta(minutes=rnd.choice([0, 1, 29, 30, 31, 200]), seconds=rnd.choice([0, 0, 59]))
        rows.append((i, customer, 1, "A", 1, Decimal("1.25"), T0 + gap * (i // 3)))
    got = sorted(
        (r.cliente_id, r.inicio.replace(tzinfo=dt.timezone.utc), r.fim.replace(tzinfo=dt.timezone.utc), r.eventos, r.gasto)
        for r in customers.customer_sessions(events(spark, rows)).collect()
    )
    assert got == brute_sessions(rows, dt.timedelta(minutes=30))
