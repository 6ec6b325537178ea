"""Runnable jobs ``job(spark, tables_dir)`` over a folder with the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.backoff_scores import backoff_scores
from basketry.llm.cap_filters import near_vectors
from basketry.llm.labels import fold
from basketry.llm.mixing import mixed_amounts
from basketry.llm.near_documents import Sketching, near_duplicates
from basketry.llm.packing import pack_documents
from basketry.llm.personal_data import find_personal_data
from basketry.llm.quality_density import quality_by_density
from basketry.llm.quality_rules import apply_quality_rules, train_quality_ngrams
from basketry.llm.repeated_passages import remove_repeats
from basketry.llm.source_divergence import source_divergence
from basketry.llm.toxicity import toxicity_scores
from basketry.llm.whitening import whitened_components


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def density_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids never serves learning and shows how well the score holds."""
    held_out = fold("doc_id", 5) == 0
    scores = quality_by_density(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def convolution_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids never serves learning."""
    held_out = fold("doc_id", 3) == 1
    scores = toxicity_scores(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, classifier probability and verdict of the quality rules for every document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_ngrams(docs, _read(spark, tables_dir, "labels"), F.lit(True))
    return apply_quality_rules(docs, model).select("doc_id", "quality.*")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the places of the four common kinds."""
    common = ["email", "ip", "card", "phone"]
    found = find_personal_data(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[of(kind).alias(f"n_{kind}") for kind in common],
                        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(common))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates(_read(spark, tables_dir, "documents"), Sketching(words=2, percent=80))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    left = remove_repeats(_read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return near_vectors(_read(spark, tables_dir, "embeddings"), cosine=0.9)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    return pack_documents(_read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the words of every document are taken when sources are mixed at weights 1, 2, 3."""
    return mixed_amounts(_read(spark, tables_dir, "documents"))


def corpus_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the word pairs of all other documents predict each document."""
    return backoff_scores(_read(spark, tables_dir, "documents"))


def source_vocabulary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of a language use other words than the rest, and which words those are."""
    return source_divergence(_read(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight directions in which vectors differ most, each scaled to variance one."""
    return whitened_components(_read(spark, tables_dir, "embeddings"))
