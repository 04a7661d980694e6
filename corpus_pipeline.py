"""From raw documents to token ids, in five stages.

Each stage takes the documents its predecessor kept and the folder of the
tables, and returns documents again; the last returns their token ids.  Results
are written as Parquet between stages, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dayfold.llm import bpe, jaccard, mixing, quality, templates
from dayfold.session import scratch_path
from dayfold.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many documents share; documents that only repeat earlier ones go."""
    return templates.keep_own_text(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.keep_one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that good, plain and toxic text reach their target shares."""
    return mixing.repeat_to_targets(docs, read_table(spark, folder, "labels"))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document as token ids."""
    return bpe.tokenize(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("token ids", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the last one's rows."""
    docs = read_table(spark, folder, "documents")
    base = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
