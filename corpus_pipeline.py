"""From raw documents to token shards: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm.decontamination import find_benchmark_text
from reelgrid.llm.language_id import identify_languages, train_language_model
from reelgrid.llm.mixing import mixed_documents
from reelgrid.llm.simhash import near_duplicates
from reelgrid.llm.text import stored
from reelgrid.llm.token_store import tokenized


def _key() -> Column:
    """Tells documents apart even if their ids are null or repeated; smaller ids come first, null last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or whose language is in doubt; null and empty texts have no letters."""
    model = train_language_model(docs)
    if model is None:  # nothing tells what the languages are, so none is in doubt
        return docs
    plain = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])  # no name can clash with the model's columns
    known = identify_languages(plain, model, text_col=plain.columns[docs.columns.index("text")]).where("accepted")
    return known.select(*plain.columns).toDF(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Repeated rows count as copies; null and empty texts form one group.
    """
    keyed = docs.withColumn("__key", _key())
    groups = near_duplicates(keyed, id_col="__key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item; null and empty texts hold none."""
    keyed = docs.withColumn("__key", _key())
    found = find_benchmark_text(keyed, spark.read.parquet(f"{root}/benchmark.parquet"), id_col="__key")
    leaks = found.where(F.size("items") > 0).select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(leaks, "__key", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target weight; documents of small heavy sources repeat.

    Null and empty texts have no words and follow the other documents of their block.
    """
    return mixed_documents(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the documents as token ids in the order of the mix; returns each one's place, length and checksum.

    Null and empty texts become a single end token; repeated rows are written as often as they come.
    """
    return tokenized(docs, keep_order=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_text),
    ("mix", mix),
    ("tokens", write_token_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
