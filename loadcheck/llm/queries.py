"""The corpus operators over a folder of Parquet tables.

Each function takes a session and the folder, applies one operator with production settings
to a whole table, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcheck.llm import centroids, language, licenses, mixing, neighbours, packing, quality, rules, shingles, urls, warc
from loadcheck.session import scratch_dir

#: Weights of the sources in a mix, in turn.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: Hosts and paths with a verdict of their own.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Phrases that declare a licence, counted wherever they stand word for word.
LICENSE_PHRASES = [
    licenses.Notice("mit", "under the mit license"),
    licenses.Notice("apache-2", "apache license version 2"),
    licenses.Notice("cc-by-nc", "cc by nc"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(count: int) -> Column:
    """A document's fold, from its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: Jaccard similarity of 4-word shingles from 0.85."""
    return shingles.similar_groups(table(spark, folder, "documents"), width=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = language.sample(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = quality.sample(docs, labels.where(~held_out))
    found = quality.grade(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2048 tokens."""
    return packing.pack(packing.tokenized_pieces(table(spark, folder, "documents"), vocabulary()))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back: what each capture holds or refers to."""
    archives = f"{scratch_dir(spark)}/archives"
    warc.write_pages(table(spark, folder, "pages"), archives)
    found = warc.captures(warc.read_records(spark, archives, payloads=False))
    known = F.col("metadata.fields")
    return found.select(
        known["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes",
        F.col("response.digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        known["stored-with-page-id"].cast("long").alias("refers_to"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, allowed or blocked by rule or by vocabulary."""
    judged = urls.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, and whether rules certified on labelled documents keep it."""
    judged = rules.apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster of 40, after five rounds of whole-number k-means."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"), count=40, rounds=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence notices: fixed phrases word for word, and others with a few errors."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs, [*LICENSE_PHRASES, *licenses.NOTICES])
    phrases = F.lit([phrase.words for phrase in LICENSE_PHRASES])
    # A phrase can also be found as a notice that is allowed errors; it counts once at each place.
    base = F.filter("notices", lambda n: (n["errors"] == 0) & F.array_contains(phrases, n["notice"]))
    base = F.array_distinct(F.transform(base, lambda n: F.struct(n["word"], n["label"])))
    sure = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["notice"]))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base")["word"].alias("first_word"),
        F.array_max("base")["word"].alias("last_word"),
        licenses.labels_of("base").alias("base_labels"),
        licenses.labels_of("notices").alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
    )
