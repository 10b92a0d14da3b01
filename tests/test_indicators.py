"""Indicators against plain-Python loops written straight from the definitions."""

import math
import os

import pandas as pd
import pytest

from compare import assert_frames_match

from barloom.plans import bars as P


def rsi_loop(close, n=14):
    out = [None] * len(close)
    if len(close) <= n:
        return out
    ch = [close[i] - close[i - 1] for i in range(1, len(close))]
    g = sum(max(c, 0) for c in ch[:n]) / n
    l_ = sum(max(-c, 0) for c in ch[:n]) / n
    out[n] = 0.0 if g + l_ == 0 else 100 * g / (g + l_)
    for i in range(n + 1, len(close)):
        c = ch[i - 1]
        g = (13 * g + max(c, 0)) / n
        l_ = (13 * l_ + max(-c, 0)) / n
        out[i] = 0.0 if g + l_ == 0 else 100 * g / (g + l_)
    return out


def adx_loop(high, low, close, n=14):
    out = [None] * len(close)
    if len(close) <= 2 * n - 1:
        return out
    pdm, mdm, tr = [None], [None], [None]
    for i in range(1, len(close)):
        up, down = high[i] - high[i - 1], low[i - 1] - low[i]
        pdm.append(up if up > down and up > 0 else 0.0)
        mdm.append(down if down > up and down > 0 else 0.0)
        tr.append(max(high[i] - low[i], abs(high[i] - close[i - 1]), abs(low[i] - close[i - 1])))
    sp, sm, st = sum(pdm[1:n]), sum(mdm[1:n]), sum(tr[1:n])
    dx = {}
    for i in range(n, len(close)):
        sp, sm, st = sp - sp / n + pdm[i], sm - sm / n + mdm[i], st - st / n + tr[i]
        dip, dim = 100 * sp / st, 100 * sm / st
        dx[i] = 0.0 if dip + dim == 0 else 100 * abs(dip - dim) / (dip + dim)
    adx = sum(dx[i] for i in range(n, 2 * n)) / n
    out[2 * n - 1] = adx
    for i in range(2 * n, len(close)):
        adx = (13 * adx + dx[i]) / n
        out[i] = adx
    return out


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return P.silver_daily_bars(spark, sf001).toPandas().sort_values(["symbol", "date"])


def test_rsi_and_adx_match_loops(spark, sf001, silver):
    exp = []
    for sym, g in silver.groupby("symbol"):
        r = rsi_loop(list(g.close))
        a = adx_loop(list(g.high), list(g.low), list(g.close))
        exp.append(pd.DataFrame({"symbol": sym, "date": g.date.values, "RSI": r, "ADX": a}))
    exp = pd.concat(exp).astype({"RSI": float, "ADX": float})
    got = P.rsi_14(spark, sf001).join(P.adx_14(spark, sf001), ["symbol", "date"]).toPandas()
    assert_frames_match(got, exp, key=["symbol", "date"], rtol=1e-9, atol=1e-7)


def test_indicator_warm_up_drop(spark, sf001, silver):
    got = P.indicator_features(spark, sf001).toPandas()
    per_symbol = silver.groupby("symbol").size()
    kept = got.groupby("symbol").size()
    for sym, n in kept.items():
        assert n == per_symbol[sym] - 49
    assert not got[["RSI", "ADX", "SMA_Long", "Range_high"]].isna().any().any()


def test_results_ignore_partition_count(spark, sf001):
    a = P.gap_signals(spark, sf001).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.gap_signals(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_frames_match(a, b, key=["symbol", "date"])
    assert set(a.Gap_Type) >= {"None", "Common Up", "Common Down"}
