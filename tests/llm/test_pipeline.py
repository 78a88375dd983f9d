"""Stages of the corpus pipeline on repeated rows, and on rows without a doc_id or a language."""

from collections import Counter

import corpus_pipeline
from loadcheck.llm import mixing

COLUMNS = "doc_id long, text string, lang string, source string"


def words(name, count=40):
    return " ".join(f"{name}{i}" for i in range(count))


def test_one_row_of_each_group_stays(spark):
    rows = [(1, words("a")), (1, words("a")), (2, words("a") + " end"), (3, words("b")), (None, words("c")), (None, words("c"))]
    rows += [(None, words("d")), (None, words("b")), (None, words("c") + " end"), (4, None), (4, None)]
    docs = spark.createDataFrame([(*r, "en", "web") for r in rows], COLUMNS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    got = Counter((r.doc_id, (r.text or "-")[0]) for r in kept.collect())
    assert got == Counter([(1, "a"), (3, "b"), (None, "c"), (None, "d"), (4, "-")])


def test_mix_takes_each_row_by_its_own_share(spark):
    rows = [(7, words("a"))] * 30 + [(None, words(f"n{i}x", 20 + i)) for i in range(20)]
    docs = spark.createDataFrame([(*r, "en", "web") for r in rows], COLUMNS)
    shares = mixing.mix_sources(docs, corpus_pipeline.SOURCE_WEIGHTS).collect()
    got = corpus_pipeline.mixed(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in got) == sum(r.taken for r in shares)
    assert {r.text.split()[0] for r in got} == {r[1].split()[0] for r in rows}


def test_unlabelled_documents_with_letters_stay(spark):
    texts = ["clean words", "été", "日本", "123 !!", "", None]
    docs = spark.createDataFrame([(i, t, None, "web") for i, t in enumerate(texts)], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 2}


def test_stages_pass_other_columns_on(spark, scratch_dir):
    # Made up for the test: documents with columns named like those that the stages add.
    added = ["score", "_key", "row", "lang_pred", "size", "a.b"]
    text = ["the cat sat on the mat and looked at the dog. ", "der hund lief durch den wald und sah die katze. "]
    rows = [(i, "\n".join(f"{text[i % 2]}{words(f'w{i}x', 12)}" for _ in range(1 + i % 4)), ["en", "de"][i % 2], f"s{i % 3}", *[i] * 6) for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[5]], f"{COLUMNS}, " + ", ".join(f"`{c}` long" for c in added))
    spark.createDataFrame([(i, int(i % 9 > 0)) for i in range(60)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        found = docs.collect()
        assert docs.columns == [*COLUMNS.replace(" long", "").replace(" string", "").split(", "), *added], name
        assert found and all(r[4:] == (r.doc_id,) * 6 for r in found), name
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in pieces} <= set(range(60)) and len(pieces) > 20


def test_no_documents_give_no_pieces(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
