"""Keep the silver daily table current by merging new fetch batches into it.

The stored table lives under ``<root>/silver`` as numbered Parquet snapshots,
each row carrying the ``_ingested_at`` of the batch it came from.  A merge
takes the accepted rows of new batches (batch acceptance and standardisation
as for the silver table) and keeps, per ``(symbol, date)``, the row of the
latest batch among stored and new rows, then writes the next snapshot.
Because the winner is the latest batch, batches may arrive in any grouping
and order and the result equals the silver table built over all of them.

A batch may arrive in parts.  ``<root>/landed`` keeps the rows that each merge
brought, so that a batch is judged again as a whole when more of it arrives;
if that spoils the batch, the rows it had replaced come back.

``<root>/log`` records which batches each snapshot merged.  A merge skips
rows that logged merges have landed, and the log row is written only after its
snapshot, so a job stopped at any point restarts without losing or repeating
rows.  Rejected batches are written to ``<root>/quarantine``.

``start_merge_stream`` drives the same merge from a Structured Streaming file
source with ``foreachBatch``; Spark's checkpoint then also tracks which landed
files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barloom.operators import silver
from barloom.sources import store as st


class BarMergeStore:
    """A silver daily table maintained by incremental batch merges."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_root = f"{self.root}/silver"
        self.landed_root = f"{self.root}/landed"
        self.log_root = f"{self.root}/log"
        self.quarantine_root = f"{self.root}/quarantine"

    def table(self) -> DataFrame | None:
        version = self._logged_version()
        if version is None:
            return None
        return self.spark.read.parquet(st.snapshot_path(self.table_root, version))

    def merged_batches(self) -> DataFrame | None:
        return st.read_current(self.spark, self.log_root)

    def _logged_version(self) -> int | None:
        log = self.merged_batches()
        if log is None:
            return None
        row = log.agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def landed(self) -> DataFrame | None:
        """The standardised rows of all logged merges."""
        log = self.merged_batches()
        versions = [] if log is None else [r[0] for r in log.select("version").distinct().collect()]
        fs, _ = st.hadoop_fs(self.spark, self.landed_root)
        path_of = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        paths = [st.snapshot_path(self.landed_root, v) for v in sorted(versions)]
        paths = [p for p in paths if fs.exists(path_of(p))]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, fetches: DataFrame) -> int:
        """Merge the not-yet-merged rows of ``fetches``; return the rows written."""
        log, landed = self.merged_batches(), self.landed()
        std = silver.standardize_bars(fetches)
        new = std.distinct() if landed is None else std.subtract(
            landed.join(std.select(silver.BATCH).distinct(), silver.BATCH, "left_semi")
            .select(std.columns))
        new = new.persist()
        try:
            batches = new.select(silver.BATCH).distinct()
            if batches.limit(1).count() == 0:
                return 0
            whole, stored = new, self.table()
            judged = new
            if landed is not None:
                earlier = landed.join(batches, silver.BATCH, "left_semi")
                whole = judged = new.unionByName(earlier)
                if earlier.limit(1).count() > 0:
                    # What the first part of a batch replaced may have to come back.
                    reopened = earlier.select(*silver.KEY).distinct()
                    stored = stored.join(reopened, silver.KEY, "left_anti")
                    beside = landed.join(reopened, silver.KEY, "left_semi").select(silver.BATCH)
                    judged = new.unionByName(landed.join(
                        beside.union(batches).distinct(), silver.BATCH, "left_semi"))
            accepted = silver.accepted_rows(judged)
            quarantine, earlier_rejects = silver.validation_report(whole), st.read_current(self.spark, self.quarantine_root)
            if earlier_rejects is not None:  # a batch judged again counts as it stands now
                quarantine = quarantine.unionByName(earlier_rejects.join(batches, silver.BATCH, "left_anti"))
            rows = accepted if stored is None else stored.select(
                silver.BATCH, *silver.KEY, *silver.VALUES).unionByName(accepted)
            merged = silver.add_calendar_parts(silver.latest_per_key(rows)).select(
                *silver.BAR_COLUMNS, "year", "month", "day", silver.BATCH)
            version = self._next_version()
            merged.write.mode("errorifexists").parquet(st.snapshot_path(self.table_root, version))
            new.write.mode("errorifexists").parquet(st.snapshot_path(self.landed_root, version))
            if earlier_rejects is not None or quarantine.limit(1).count() > 0:
                st.write_snapshot(quarantine, self.quarantine_root)
            entries = batches.withColumn("version", F.lit(version))
            previous = log if log is not None else None
            all_entries = entries if previous is None else previous.unionByName(entries)
            st.write_snapshot(all_entries, self.log_root)
            return self.spark.read.parquet(st.snapshot_path(self.table_root, version)).count()
        finally:
            new.unpersist()

    def _next_version(self) -> int:
        versions = st.list_snapshots(self.spark, self.table_root)
        fs, _ = st.hadoop_fs(self.spark, self.table_root)
        # A snapshot written by a stopped merge has no log entry; skip its number.
        existing = versions[-1] if versions else 0
        jvm = self.spark.sparkContext._jvm
        n = existing + 1
        while fs.exists(jvm.org.apache.hadoop.fs.Path(st.snapshot_path(self.table_root, n))):
            n += 1
        return n


def incremental_silver(fetches: DataFrame, root: str, cutoff, groups: int = 3) -> DataFrame:
    """Build silver from batches up to ``cutoff``, then merge later batches in groups."""
    spark = fetches.sparkSession
    store = BarMergeStore(spark, root)
    store.merge(fetches.where(F.col(silver.BATCH) <= F.lit(cutoff)))
    later = fetches.where(F.col(silver.BATCH) > F.lit(cutoff))
    edges: list[int] = []
    if groups > 1:
        micros = later.select(F.unix_micros(silver.BATCH).alias("t")).distinct()
        q = micros.agg(F.percentile_approx("t", [i / groups for i in range(1, groups)])
                       .alias("q")).first()["q"]
        edges = sorted(set(q or []))
    lo = None
    for hi in edges + [None]:
        part = later
        if lo is not None:
            part = part.where(F.unix_micros(silver.BATCH) > lo)
        if hi is not None:
            part = part.where(F.unix_micros(silver.BATCH) <= hi)
        store.merge(part)
        lo = hi
    table = store.table()
    return silver.silver_bars(fetches, keep_batch=True) if table is None else table  # empty without batches


def start_merge_stream(spark: SparkSession, source_dir: str, schema, root: str,
                       checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Merge landed fetch files from ``source_dir`` as they arrive."""
    store = BarMergeStore(spark, root)
    stream = spark.readStream.schema(schema).parquet(source_dir)

    def merge_batch(batch: DataFrame, _epoch: int) -> None:
        store.merge(batch)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
