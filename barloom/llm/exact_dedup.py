"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of one row per distinct text, bucketed and sorted by digest.
A new batch is grouped by digest, anti-joined with the index by sort-merge (the index is
read in place, only the batch is shuffled) and what is new is appended. Which documents
stay is then read from the index, so a batch that is run again after a failure comes to
the same result.
"""

from __future__ import annotations

import uuid
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.texts import read_documents
from barloom.session import checkpoint_root, materialize

#: Groups holding at least one in so many documents of a batch are joined by broadcast; there
#: can be no more such groups than this number.
LARGE_GROUPS = 1000


def open_index(spark: SparkSession, location: str, buckets: int | None = None) -> str:
    """The name of the index table at ``location``, made if there is none.

    ``buckets`` counts for a new index only and is stored beside it, at ``location``-layout;
    an index that exists is read by its own number. It defaults to the number of shuffle
    partitions, for then a batch's groups are dealt out as the index is and every task
    appends one file.
    """
    name = f"digest_index_{md5(location.encode()).hexdigest()}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_layout (buckets INT) USING parquet "
              f"LOCATION '{location}-layout'")
    if stored := spark.table(f"{name}_layout").first():
        buckets = stored["buckets"]
    else:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.insertInto(f"{name}_layout")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, "
              f"group_size BIGINT) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
              f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def new_index(spark: SparkSession) -> str:
    """An empty index in the shared folder."""
    return open_index(spark, f"{checkpoint_root(spark)}/digest-index-{uuid.uuid4().hex}")


def with_digest(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


def append_new(digests: DataFrame, index: str) -> None:
    """Add the texts that the index lacks, each with its largest ``doc_id`` and its count."""
    spark = digests.sparkSession
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    known = spark.table(index).select("digest").hint("merge")
    groups.join(known, "digest", "left_anti").write.insertInto(index)


def large_groups(digests: DataFrame) -> DataFrame:
    """Digests of the texts that hold a large share of a batch, LARGE_GROUPS at most."""
    least = digests.count() / LARGE_GROUPS
    return materialize(digests.groupBy("digest").count().filter(F.col("count") >= least).select("digest"))


def find_duplicates(docs: DataFrame, index: str) -> DataFrame:
    """Add a batch to the index and say of each document whether it stays.

    Returns one row per row of ``docs``: ``doc_id``, ``digest``, ``keep_id`` (the document
    that stands for the text; the largest id of the batch that brought it), ``group_size``
    (copies in that batch) and ``kept``. Texts are compared unchanged, null as empty. Rows
    that repeat an id and a text are all marked as kept; ``drop_duplicates`` leaves one.
    A null id is kept only where all copies have one. No other columns are read.
    """
    digests = materialize(with_digest(docs))
    append_new(digests, index)
    groups = digests.sparkSession.table(index)
    large = F.broadcast(large_groups(digests))
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    known = groups.join(large, "digest", "left_semi")
    done = digests.join(F.broadcast(known), "digest").select(columns)
    rest = digests.join(large, "digest", "left_anti")
    return done.unionByName(rest.join(groups, "digest").select(columns)) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_duplicates(docs: DataFrame, index: str) -> DataFrame:
    """The documents that stay, one for each text, with all their columns."""
    append_new(with_digest(docs), index)
    stays = docs.sparkSession.table(index).select(
        F.struct(F.col("digest"), F.col("keep_id")).alias("key"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(F.unhex(F.sha2(text, 256)).alias("digest"),
                                F.col("doc_id").alias("keep_id")).alias("key"),
                       F.struct("*").alias("row"))
    return rows.join(stays, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Of each document: which copy of its text stays, and how many copies are there?"""
    found = find_duplicates(read_documents(spark, folder), new_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
