"""Logged JSON result tables (loss curves, feature selections) read into long records.

Run artifacts hold small JSON tables in one of four layouts: ``{"columns":
[...], "data": [[...]]}``, an object holding one array of record objects,
an object of equal-length column arrays, or a bare array of records.  Each is
parsed once with ``try_parse_json`` into a VARIANT and exploded with built-in
array and map functions into ``(row_index, field, value)`` rows, so the work
stays in the JVM and splits across artifacts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["run_id", "artifact_path"]


def _get(col: Column | str, type_: str, path: str = "$") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.try_variant_get(c, path, type_)


def recs_of(x: Column) -> Column:
    """A non-empty VARIANT array of objects as ``array<map<string,variant>>``, else null.

    A failed element cast yields a null element rather than a null array, so
    every element is checked to be an object.
    """
    arr = F.try_variant_get(x, "$", "array<map<string,variant>>")
    ok = (F.size(arr) > 0) & F.forall(arr, lambda e: e.isNotNull())
    return F.when(ok, arr)


def _json_text(val: Column) -> Column:
    return F.when(~F.is_variant_null(val), F.to_json(val))


def records_long(artifacts: DataFrame) -> DataFrame:
    """One row per record and field: run_id, artifact_path, row_index, field, val (VARIANT)."""
    parsed = artifacts.dropDuplicates(KEY).select(*KEY, F.try_parse_json("content").alias("v"))
    obj = _get("v", "map<string,variant>")
    parsed = parsed.select(
        *KEY, "v", obj.alias("m"),
        F.exists(F.coalesce(F.map_values(obj), F.array()),
                 lambda x: F.size(F.coalesce(recs_of(x), F.array())) > 0).alias("has_records"))
    is_table = F.col("m").getItem("columns").isNotNull() & F.col("m").getItem("data").isNotNull()

    # columns + data
    table = parsed.where(is_table).select(
        *KEY, _get("v", "array<string>", "$.columns").alias("cols"),
        F.posexplode(_get("v", "array<array<variant>>", "$.data")).alias("row_index", "row"))
    table = table.select(*KEY, "row_index", "cols",
                         F.posexplode("row").alias("k", "val")).select(
        *KEY, "row_index", F.element_at("cols", F.col("k") + 1).alias("field"), "val")

    # object holding an array of records
    wrapped = parsed.where(~is_table & F.col("has_records")).select(
        *KEY, F.explode("m").alias("key", "x")).select(*KEY, recs_of(F.col("x")).alias("recs"))
    wrapped = wrapped.where(F.size(F.coalesce("recs", F.array())) > 0)

    # bare array of records
    bare = parsed.where(F.col("m").isNull()).select(*KEY, recs_of(F.col("v")).alias("recs"))
    rec_rows = wrapped.unionByName(bare).select(*KEY, F.posexplode("recs").alias("row_index", "r"))
    rec_rows = rec_rows.select(*KEY, "row_index", F.explode("r").alias("field", "val"))

    # object of column arrays
    columns = parsed.where(~is_table & ~F.col("has_records") & F.col("m").isNotNull()).select(
        *KEY, F.explode("m").alias("field", "x"))
    columns = columns.select(*KEY, "field", F.posexplode(_get("x", "array<variant>"))
                             .alias("row_index", "val"))

    out = table.unionByName(rec_rows).unionByName(columns.select(*KEY, "row_index", "field", "val"))
    return out.select(*KEY, F.col("row_index").cast("int").alias("row_index"), "field", "val")


def read_result_json(artifacts: DataFrame) -> DataFrame:
    """Long record table with each value as JSON text (JSON null as SQL null)."""
    long = records_long(artifacts)
    return long.select(*KEY, "row_index", "field", _json_text(F.col("val")).alias("value"))


def records_wide(long: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Typed columns for the named fields, one row per record."""
    aggs = [F.max(F.when(F.col("field") == name, F.try_variant_get("val", "$", type_)))
            .alias(name) for name, type_ in fields.items()]
    return long.groupBy(*KEY, "row_index").agg(*aggs)


LOSS_FIELDS = {"stage": "string", "iteration": "bigint", "loss": "double"}
SELECTION_FIELDS = {"ticker": "string", "tier": "string", "strategy": "string",
                    "selection_order": "bigint", "feature_index": "bigint",
                    "feature_name": "string", "reference_name": "string",
                    "correlation": "double", "abs_correlation": "double", "threshold": "double"}


def training_loss_summary(artifacts: DataFrame, path_suffix: str = "epoch_loss.json") -> DataFrame:
    """Per run and stage: distinct iterations, loss at the last iteration, lowest loss."""
    loss = artifacts.where(F.col("artifact_path").endswith(path_suffix))
    rows = records_wide(records_long(loss), LOSS_FIELDS).where(F.col("loss").isNotNull())
    return rows.groupBy("run_id", "stage").agg(
        F.count_distinct("iteration").alias("iterations"),
        F.max_by("loss", "iteration").alias("final_loss"),
        F.min("loss").alias("min_loss"))


def selection_table(artifacts: DataFrame, path_suffix: str = "feature_selection.json") -> DataFrame:
    sel = artifacts.where(F.col("artifact_path").endswith(path_suffix))
    return records_wide(records_long(sel), SELECTION_FIELDS)


def selection_matrix(artifacts: DataFrame) -> DataFrame:
    """Mean finite correlation and pick count per ticker and feature."""
    rows = selection_table(artifacts)
    c = F.col("correlation")
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return rows.groupBy("ticker", "feature_name").agg(
        F.avg(F.when(finite, c)).alias("mean_correlation"),
        F.count(F.lit(1)).alias("picks"))
