"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    bpe,
    embeddings,
    exact_dedup,
    fill_in_middle,
    html_text,
    language_model,
    mixing,
    near_dedup,
    packing,
    passages,
    token_counts,
    toxicity,
)
from rillet.llm.common import n_words, read_table, saved

MIX_WEIGHTS = [5.0, 2.0, 1.0]
MIX_BUDGET = 1.5
MIX_EPOCHS = 2.0


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, so that copies can be dropped."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that a mix of the sources takes from it."""
    docs = saved(read_table(spark, data_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size")))
    targets = mixing.source_targets(docs, F.col("source"), F.col("size"), MIX_WEIGHTS, MIX_BUDGET, MIX_EPOCHS)
    taken = mixing.repetitions(docs, targets, F.col("source"), F.col("size"), F.col("doc_id"))
    return taken.select("row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("times")).alias("taken"))


def _remainder(doc_id, parts: int):
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    labelled = docs.select("doc_id", "text").join(labels.where(_remainder(F.col("doc_id"), 5) != 0), "doc_id")
    return toxicity.fit(labelled.select(F.col("doc_id").alias("id"), "text", "label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the probability that it is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = toxicity.toxicity(docs, toxicity_model(spark, data_dir), F.col("text"))
    return docs.select("doc_id", F.coalesce(_remainder(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
                       score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near duplicates counted and the id that stays for them."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words; equal texts never share one."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, F.col("doc_id"), n_words(F.col("text")), F.col("source"), F.xxhash64("text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of the documents outside the held-out fold."""
    fold = F.coalesce(_remainder(F.col("doc_id"), 7), F.lit(0))
    part = F.when(fold == 2, language_model.SCORED).when(fold == 3, language_model.DELETED).otherwise(language_model.COUNTED)
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text", part.alias("part"))
    return language_model.score_texts(docs).select(
        F.col("id").alias("doc_id"), (F.col("part") == language_model.SCORED).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of words in passages that occur again, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return passages.remove_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding vector with the number of vectors of cosine 0.95 or more and the id that stays for them."""
    return embeddings.near_vectors(read_table(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of tokens, to budget training runs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = token_counts.read_vocabulary(token_counts.default_vocabulary())
    return docs.select("doc_id", token_counts.token_counts(docs, F.col("text"), vocabulary).alias("n_tokens"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page with its main text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def _sha256(text: Column) -> Column:
    """Digest of a text, lower-case and hexadecimal."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of tokens, and digests of its token ids and of the text they stand for."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    made = docs.select("doc_id", bpe.ids_and_texts(docs, F.col("text"), bpe.default_tokenizer()).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the form and digest of its fill-in-middle text, and a digest of the text restored from it."""
    docs = read_table(spark, data_dir, "documents")
    made = fill_in_middle.fill_in_middle(docs, F.col("doc_id"), F.col("text"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                       _sha256(F.col("output")).alias("output_sha256"), _sha256(back).alias("restored_sha256"))
