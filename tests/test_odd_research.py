"""New research, forecast and setup jobs over the odd tables (nulls, repeats, repeated keys)."""

import numpy as np

from barloom.plans import forecast, research, setups


def test_gap_and_panel_jobs_keep_their_keys(spark, odd_dir):
    fills = research.gap_fill_events(spark, odd_dir).toPandas()
    assert not fills.duplicated(["symbol", "date"]).any()
    panel = research.align_panel(spark, odd_dir).toPandas()
    assert not panel.duplicated(["symbol", "date"]).any()
    assert (panel["volume"].notna()).all() and (panel["Gap_Type"].notna()).all()
    rets = research.bar_returns(spark, odd_dir).toPandas()
    assert rets["ret"].notna().all()
    dd = research.drawdown(spark, odd_dir).toPandas()
    assert (dd["drawdown"] <= 1e-12).all()


def test_trades_and_setups_never_overlap(spark, odd_dir):
    ledger = research.trade_ledger(spark, odd_dir).toPandas()
    for _, g in ledger.groupby(["symbol", "strategy"]):
        g = g.sort_values("entry_rn")
        assert (g["entry_rn"].iloc[1:].to_numpy() > g["close_rn"].iloc[:-1].to_numpy()).all()
    found = setups.detect_setups(spark, odd_dir).orderBy("symbol", "entry.time").collect()
    for before, after in zip(found, found[1:]):
        assert after.symbol != before.symbol or after.swings.dip.time > (before.exit.time or before.entry.time)
