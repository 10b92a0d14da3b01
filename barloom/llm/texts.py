"""Shared steps of the text operators: reading a text column and mapping it in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from barloom.sources.landed import read_table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def map_rows(df: DataFrame, schema: str, columns: list[str],
             make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """Map each row's ``columns`` to one row of ``schema``, an Arrow batch at a time.

    ``make`` runs once per task and returns the row function, so whatever it builds
    (an automaton, a cache) is shared by the rows of the task and never pickled.
    """
    return map_batches(df, schema, columns,
                       lambda: lambda *values, _row=make(): map(_row, *values))


def map_batches(df: DataFrame, schema: str, columns: list[str],
                make: Callable[[], Callable[..., Iterable[tuple]]], size: int | None = None) -> DataFrame:
    """Like ``map_rows``, for functions from whole columns to any number of rows.

    With ``size``, batches are cut into parts of about so many bytes first.
    """
    spark_schema = _parse_datatype_string(schema)
    assert isinstance(spark_schema, StructType)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = make()
        for batch in (part for whole in batches for part in (parts_by_size(whole, size) if size else [whole])):
            rows = list(rows_of(*(column.to_pylist() for column in batch.columns)))
            values = zip(*rows) if rows else [[] for _ in arrow_schema]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(v), f.type) for v, f in zip(values, arrow_schema)],
                schema=arrow_schema)

    return df.select(*columns).mapInArrow(run, spark_schema)


def parts_by_size(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes, or of one row if that is larger."""
    start = 0
    while start < len(batch):
        rows = len(batch) - start
        while rows > 1 and batch.slice(start, rows).nbytes > size:
            rows = -(-rows // 2)
        yield batch.slice(start, rows)
        start += rows
