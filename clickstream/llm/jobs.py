"""Jobs over a folder of tables, each one operator with its production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.byte_pairs import BytePairs
from clickstream.llm.decontamination import benchmark_matches
from clickstream.llm.filter_audit import filter_audit
from clickstream.llm.language import train_language
from clickstream.llm.license_scan import license_notices
from clickstream.llm.merkle_manifest import merkle_proofs, proof_digest, root_from, row_digest
from clickstream.llm.near_duplicates import near_duplicates
from clickstream.llm.quality import GOOD_SCORE, train_quality
from clickstream.llm.repeated_passages import RepeatIndex
from clickstream.llm.samples import is_held_out
from clickstream.llm.secret_scan import BASE_RULES, with_secrets
from clickstream.llm.token_counts import token_count
from clickstream.llm.toxicity import TOXIC_SCORE, train_toxicity
from clickstream.llm.vector_search import nearest_neighbours


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from a model that saw no held-out document."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train_quality(documents, labels.where(~is_held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that saw no held-out document."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train_toxicity(documents, labels.where(~is_held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model that saw no held-out document, and whether it is no more than a guess."""
    documents = table(spark, tables_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    found = train_language(documents.where(~held_out)).predict(F.col("text"))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 80 percent alike; the first of each is kept."""
    found = near_duplicates(table(spark, tables_dir, "documents"), words_per_shingle=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def byte_pair_tokens_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment variable TOKENIZER_DIR names it.
    """
    model = BytePairs.load(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = table(spark, tables_dir, "documents").select("doc_id", model.encode_and_decode(F.col("text")).alias("tokens")).select("doc_id", "tokens.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = with_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("document.doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth embedding."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order, with the matching passages."""
    return benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_notices(table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier, as sizes and a digest.

    The table is one delivery, so it is one batch of the index.
    """
    found = RepeatIndex().remove_repeats(table(spark, tables_dir, "documents"), keep=False)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def merkle_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof of belonging to the table, and whether it holds for a copy that lost its line breaks.

    The copy of every document whose id has an even crc32 comes without line breaks; the others come unchanged.
    """
    documents, columns = table(spark, tables_dir, "documents"), ("doc_id", "source", "lang", "n_chars")
    bare = F.translate("text", "\n", "")
    changed = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    digest = lambda text: row_digest(*[F.col(c) for c in columns], text)
    leaves = documents.select("doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(changed, digest(bare)).alias("changed_leaf"))
    proofs = merkle_proofs(leaves).withColumn("folded_root", root_from(F.coalesce("changed_leaf", "leaf"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and in tokens, and whether it is too long for a context of ``limit`` tokens."""
    model = BytePairs.load(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counted = table(spark, tables_dir, "documents").select("doc_id", size.alias("n_bytes"), token_count(model, F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order of applying them."""
    return filter_audit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
