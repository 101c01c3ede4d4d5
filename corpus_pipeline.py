"""Prepares a corpus for training: filters, removes near copies and benchmark leaks, and tokenizes.

Each stage works on all documents that the one before kept, takes (spark, docs, source_dir) and returns
a DataFrame. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.llm import byte_bpe, decontamination, ngram_join, quality, toxicity
from fuelgrid.operators.relational import without
from fuelgrid.sources.store import run_store


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that a classifier fitted on the folder's labels scores as toxic."""
    model = toxicity.fit_from(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.score_documents(docs, model, to="__toxicity").where("__toxicity < 0.5").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects, repetitive ones included, and texts without words.

    Other short texts stay: many of them are sound.
    """
    rules = quality.prose_rules() | quality.repetition_rule()
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return docs.where(has_words & quality.passes(rules, quality.order_rules(docs, rules)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, that with the smallest id; null ids come last.

    Ids may be repeated or null, so rows are told apart by a number, which is stored to stay the same.
    """
    store = run_store(spark)
    rows = store.write(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "corpus", "numbered")
    key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row")
    groups = ngram_join.similar_documents(rows.select(key.alias("key"), "document.text"), id_col="key")
    others = store.write(groups.where("key != component_id").select("key.row"), "corpus", "copies")
    return without(rows, others, "row").select("document.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold items of the folder's benchmark.

    Ids may be repeated or null, so a row is known by its id and text.
    """
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row"), F.struct("*").alias("document"))
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    leaks = decontamination.contaminated(rows.select("row", "document.text"), benchmark, id_col="row")
    return without(rows, run_store(spark).write(leaks.select("row").distinct(), "corpus", "leaks"), "row").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encodes the texts with the vocabulary in the folder TOKENIZER_DIR."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_documents(docs.select("doc_id", "text"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table of a folder; each result is stored and read again."""
    store = run_store(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = store.write(stage(spark, docs, source_dir), "corpus", f"stage-{number}")
    return docs
