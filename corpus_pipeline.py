"""From raw documents to packed training sequences.

Five stages, each over everything the one before kept: quality rules, near
duplicates, personal data, mixing of sources, packing. ``run`` writes every
stage as a Parquet table in the shared checkpoint folder and goes on from
there. Stages take (spark, docs, tables_dir) and return documents with the same
columns, but for the last, which returns the place of every piece of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.mixing import mixed_documents
from basketry.llm.near_documents import near_duplicates
from basketry.llm.packing import pack_documents
from basketry.llm.personal_data import redact_personal_data
from basketry.llm.quality_rules import apply_quality_rules, train_quality_ngrams
from basketry.llm.staging import stage


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the classifier learns from the labels in the tables folder.

    NULL and empty texts have no words and go.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_quality_ngrams(docs, labels, F.lit(True))
    texts = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return apply_quality_rules(texts, model).where("quality.kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles, and one row for each id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    single = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return single.union(once).join(dropped, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents taken as often, and as far, as their source's target weight asks for; texts without words give nothing."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences; a NULL or empty text is its end token alone."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
