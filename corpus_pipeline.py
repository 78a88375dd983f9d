"""From raw documents to packed training sequences, one stored table after each stage.

`run` applies the stages to the `documents` table of a folder. Every stage but the last
returns rows with the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcheck.llm import language, mixing, packing, quality, shingles
from loadcheck.llm.queries import SOURCE_WEIGHTS, table, vocabulary
from loadcheck.llm.staging import staged

#: The least share of a text's letters that its main language must have.
LEAST_LANGUAGE_SHARE = 0.5
#: The columns that stages work on. All others are only passed on.
WORKED_ON = ("doc_id", "text", "lang", "source")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_columns_on(stage: Stage) -> Stage:
    """Give a stage's other columns names of their own while it works, so that none is replaced."""

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in WORKED_ON else f"_passed_on_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(names).toDF(*docs.columns)

    return apart


@passing_columns_on
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in which no known language prevails.

    If no document has both a text and a language to learn from, only those without a letter go.
    """
    model = language.sample(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where(f"lang_pred != '{language.UNKNOWN}' and score >= {LEAST_LANGUAGE_SHARE}").select(docs.columns)


@passing_columns_on
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    model = quality.sample(docs, table(spark, sf_dir, "labels"))
    return quality.grade(docs, model).where("score >= 0.5").select(docs.columns)


@passing_columns_on
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest doc_id, null being the largest.

    A document is known by doc_id and text, so those without a doc_id are told apart.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    groups = shingles.similar_groups(docs.select(key.alias("doc_id"), "text"), width=5, percent=80)
    found = groups.groupBy("doc_id").agg(F.max(F.expr("component_id != doc_id")).alias("_copy"), F.count("*").alias("_rows"))
    special = staged(found.where("_copy or _rows > 1").withColumnRenamed("doc_id", "_key"))
    keyed = docs.withColumn("_key", key)
    single = keyed.join(special, "_key", "left_anti").select(docs.columns)
    repeated = keyed.join(special.where("not _copy"), "_key", "left_semi")
    return single.unionByName(repeated.groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))


@passing_columns_on
def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents as the mix of sources takes them."""
    return mixing.take_words(mixing.mix_sources(docs, SOURCE_WEIGHTS, whole_rows=True))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, each with its place in a sequence of 2048 tokens."""
    return packing.pack(packing.tokenized_pieces(docs, vocabulary()))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_copies", one_of_each_group),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents of a folder to packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
