"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before kept and returns them with the same columns; the last returns
tokens.  ``run`` saves every stage's result, so a lost machine costs one stage at most.

Every row is judged by its own text.  Ids may be missing or repeated: they only join labels to documents and decide which of
several near-duplicates stays.  A null text is treated as an empty one and stays null.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.byte_pairs import BytePairs
from clickstream.llm.decontamination import benchmark_matches
from clickstream.llm.near_duplicates import near_duplicates
from clickstream.llm.quality import GOOD_SCORE, train_quality
from clickstream.llm.secret_scan import redact_secrets
from clickstream.workspace import new_work_dir


#: Rows handed to Python at a time.  Whole texts are long, and every task holds its batch several times over.
TEXTS_PER_BATCH = 1000


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let the session give Python small batches, so that a worker's memory doesn't grow with the length of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number each: (row, document).  They are saved, so that reading them again gives the same numbers."""
    folder = new_work_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")).write.parquet(folder)
    return spark.read.parquet(folder)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, accepts.  Rows with equal texts share their fate."""
    hand_over_few_texts(spark)
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest id, or any of those with it.

    Rows are told apart by a number, since ids may be null or repeated.  Rows without words are copies of each other if they
    have the same id or none.
    """
    hand_over_few_texts(spark)
    rows = numbered(spark, docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text")).withColumnRenamed("doc_id", "row")
    blank = F.col("n_shingles") == 0
    group = [F.when(~blank, F.col("component_id")).alias("group"), F.when(blank, F.col("doc_id")).alias("blank")]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "document.doc_id"), "row").groupBy(*group).agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat a benchmark item.  A leak without an id goes; a clean text that shares a leak's id stays."""
    hand_over_few_texts(spark)
    rows = numbered(spark, docs)
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    leaks = benchmark_matches(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(leaks, "row", "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked, whatever their ids."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document row, and whether decoding them gives its text back; a null text has no tokens."""
    hand_over_few_texts(spark)
    model = BytePairs.load(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = docs.select("doc_id", "text", model.encode_and_decode(F.col("text")).alias("tokens")).select("doc_id", "text", "tokens.*")
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", F.size("ids").alias("n_tokens"), F.col("ids").alias("token_ids"), restored.alias("restored"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
