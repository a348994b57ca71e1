"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, documents, tables folder) and returns documents; every result is
written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vulnscope.llm.decontamination import remove_leaks
from vulnscope.llm.mixture import mix_stored_documents
from vulnscope.llm.quality_cascade import keep_good_documents
from vulnscope.llm.shards import shard_stored_documents
from vulnscope.llm.similar_texts import keep_one_of_each
from vulnscope.session import work_folder
from vulnscope.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out, and drop documents that are mostly such passages."""
    return remove_leaks(docs, read_table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their weights, in training order."""
    return mix_stored_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the training order into shards of nearly equal size."""
    return shard_stored_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixture", source_mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the last one's result is returned."""
    docs, results = read_table(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            path = os.path.join(results, str(number))
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
