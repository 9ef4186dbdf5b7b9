import json
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F
from tessera.operators.market import clean_ticks, daily_bars, history_bars
from tessera.operators.tools import validate_calls

TICKS = "tick_id bigint, symbol string, ts timestamp, price double, volume bigint, received_at timestamp"


def _ticks(spark):
    base = datetime(2025, 3, 3, 9, 30, 15, tzinfo=timezone.utc)
    rows = []
    for i in range(400):
        ts = base + timedelta(minutes=37 * i, seconds=i % 50)
        price = None if i % 97 == 0 else (0.0 if i % 89 == 0 else 10.0 + (i % 13))
        rows.append((i + 1, "AAA" if i % 3 else "BBB", ts, price, None if i % 31 == 0 else 100 + i, ts))
    rows.append(rows[10])  # a replayed tick
    return spark.createDataFrame(rows, TICKS)


def test_clean_ticks(spark):
    good, bad = clean_ticks(_ticks(spark))
    assert good.count() + bad.count() == 400
    assert good.where("price is null or price <= 0").count() == 0


def _brute_bars(pdf, rule):
    out = {}
    for (sym, start), g in pdf.groupby(["symbol", rule]):
        g = g.sort_values(["ts", "tick_id"])
        out[(sym, start)] = (g.price.iloc[0], g.price.max(), g.price.min(), g.price.iloc[-1], int(g.volume.fillna(0).sum()))
    return out


def test_daily_bars_brute_force(spark):
    good, _ = clean_ticks(_ticks(spark))
    pdf = good.toPandas()
    pdf["day"] = pdf.ts.dt.floor("D")
    want = _brute_bars(pdf, "day")
    got = {(r.symbol, pd.Timestamp(r.bar_start)): (r.open, r.high, r.low, r.close, r.volume)
           for r in daily_bars(good).collect()}
    assert got == want


def test_history_bars_period_and_errors(spark):
    good, _ = clean_ticks(_ticks(spark))
    # invented log rows for the test
    calls = spark.createDataFrame([
        (1, "get_stock_history", '{"symbol": " aaa", "period": "5d", "interval": "1h"}'),
        (2, "get_stock_history", '{"symbol": "AAA", "period": "1mo", "interval_val": "1d"}'),
        (3, "get_stock_history", '{"symbol": "ZZZ", "period": "max", "interval": "1wk"}'),
        (4, "get_stock_history", '{"symbol": "AAA", "period": "7d", "interval": "1h"}'),
    ], "call_id bigint, tool string, arguments string")
    got = history_bars(validate_calls(calls), good).collect()
    by_call = {}
    for r in got:
        by_call.setdefault(r.call_id, []).append(r)
    assert by_call[3][0].error == "No historical data found for symbol: ZZZ"
    assert by_call[4][0].error == "Request failed"
    pdf = good.toPandas()
    a = pdf[pdf.symbol == "AAA"]
    as_of = a.ts.max()
    for call, (delta, rule) in {1: (pd.Timedelta(days=5), "h"), 2: (pd.DateOffset(months=1), "D")}.items():
        sel = a[(a.ts > as_of - delta) & (a.ts <= as_of)].copy()
        sel["b"] = sel.ts.dt.floor(rule)
        want = _brute_bars(sel, "b")
        have = {("AAA", pd.Timestamp(r.bar_start)): (r.open, r.high, r.low, r.close, r.volume) for r in by_call[call]}
        assert have == want, call
