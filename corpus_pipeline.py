"""Turn documents into training data: STAGES in order, each written before the next one reads.

Every stage takes the session, the documents so far and the folder of the input tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.byte_bpe import default_ranks, encode_rows
from barloom.llm.exact_dedup import drop_duplicates, new_index
from barloom.llm.mixing import in_mixed_order
from barloom.llm.shingle_join import one_of_each_group
from barloom.llm.texts import read_documents
from barloom.llm.toxicity import drop_toxic
from barloom.session import checkpoint_root
from barloom.sources.landed import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go."""
    return drop_toxic(docs, read_table(spark, folder, "labels").select("doc_id", "toxic"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts one stays."""
    return drop_duplicates(docs, new_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar texts one stays."""
    return one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents, in an order that holds sources in their target weights throughout."""
    return in_mixed_order(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids beside each document's columns."""
    return encode_rows(docs, default_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("similarity_join", without_near_copies),
    ("mixing", mixed),
    ("byte_bpe", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is kept in the shared folder."""
    docs, root = read_documents(spark, folder), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
