"""A training corpus from raw documents, in stages that each write their result before the next begins.

Toxic documents go first, then exact copies and near duplicates.  What is left is mixed to
the target weights of its sources, repeating documents where the mix asks for it, and packed
into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import mixing, packing, queries, toxicity
from rillet.llm.common import n_words
from rillet.llm.exact_dedup import drop_exact_duplicates
from rillet.llm.near_dedup import drop_near_duplicates
from rillet.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = queries.toxicity_model(spark, data_dir, docs)
    return docs.where(toxicity.toxicity(docs, model, F.col("text")) < 0.5)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    return mixing.mix(docs, F.col("source"), n_words(F.col("text")), F.col("doc_id"), queries.MIX_WEIGHTS,
                      queries.MIX_BUDGET, queries.MIX_EPOCHS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences; repetitions never share one."""
    return packing.pack(docs, F.col("doc_id"), n_words(F.col("text")), F.col("source"), F.xxhash64("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet and read again."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
