"""Artifact and holder jobs against plain-Python readings of the same JSON."""

import json
import os

import pandas as pd
import pytest

from barloom.operators import artifacts as art

NAME_KEYS = ["organization", "holder", "Holder", "name", "Name"]
PCT_KEYS = ["pctHeld", "pct_held", "percentHeld", "Percent Held", "% Out", "% Shares Out",
            "sharesPercentSharesOut"]


def _py_records(content):
    try:
        v = json.loads(content)
    except ValueError:
        return []
    if isinstance(v, list):
        return [(i, k, x) for i, r in enumerate(v) for k, x in r.items()]
    if "columns" in v and "data" in v:
        return [(i, c, x) for i, row in enumerate(v["data"]) for c, x in zip(v["columns"], row)]
    lists = [x for x in v.values() if isinstance(x, list) and x and isinstance(x[0], dict)]
    if lists:
        return [(i, k, x) for recs in lists for i, r in enumerate(recs) for k, x in r.items()]
    return [(i, k, x) for k, col in v.items() for i, x in enumerate(col)]


def _expected_long(pdf):
    rows = []
    for r in pdf.drop_duplicates(["run_id", "artifact_path"]).itertuples():
        for i, f, x in _py_records(r.content):
            rows.append((r.run_id, r.artifact_path, i, f, None if x is None else x))
    return pd.DataFrame(rows, columns=["run_id", "artifact_path", "row_index", "field", "x"])


def test_four_layouts(spark):
    rows = [("r", "a", json.dumps({"columns": ["x", "y"], "data": [[1, "p"], [2, None]]})),
            ("r", "b", json.dumps({"records": [{"x": 1}, {"x": 2}]})),
            ("r", "c", json.dumps({"x": [1, 2], "y": ["p", "q"]})),
            ("r", "d", json.dumps([{"x": 1, "y": "p"}])),
            ("r", "e", "not json")]
    df = spark.createDataFrame(rows, ["run_id", "artifact_path", "content"])
    got = {(r.artifact_path, r.row_index, r.field): r.value
           for r in art.read_result_json(df).collect()}
    assert got == {("a", 0, "x"): "1", ("a", 0, "y"): '"p"', ("a", 1, "x"): "2",
                   ("a", 1, "y"): None, ("b", 0, "x"): "1", ("b", 1, "x"): "2",
                   ("c", 0, "x"): "1", ("c", 1, "x"): "2", ("c", 0, "y"): '"p"',
                   ("c", 1, "y"): '"q"', ("d", 0, "x"): "1", ("d", 0, "y"): '"p"'}


def _py_holders(pdf):
    out = []

    def walk(node, path, in_array, symbol):
        if isinstance(node, dict):
            if in_array:
                name = next((node[k] for k in NAME_KEYS if node.get(k) is not None), None)
                pct = next((node[k] for k in PCT_KEYS if node.get(k) is not None), None)
                out.append((symbol, path, name, None if pct is None else str(pct)))
            for k, v in node.items():
                walk(v, f"{path}.{k}", False, symbol)
        elif isinstance(node, list):
            for x in node:
                walk(x, path, True, symbol)

    for r in pdf.drop_duplicates(["symbol", "source"]).itertuples():
        if r.payload is None:
            continue
        v = json.loads(r.payload)
        if isinstance(v, dict) and r.symbol in v:
            v = v[r.symbol]
        walk(v, r.source, False, r.symbol)
    return pd.DataFrame(out, columns=["symbol", "source_path", "holder_name", "raw_pct"])
