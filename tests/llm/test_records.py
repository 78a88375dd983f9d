"""Mixing, neighbours, archives, URLs and conversations against plain versions."""

import gzip
import hashlib

import numpy as np
import pytest

from loadcheck.llm import chat, mixing, neighbours, urls, warc


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 40), None if i % 10 == 9 else f"s{i % 10 // 3}") for i in range(600)] + [(600, None, "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, [5, 2, 1]).toPandas()
    assert len(got) == 601 and (got["taken"] <= 2 * got["size"]).all()
    by_source = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), size=("size", "sum"), target=("target", "max"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    again = mixing.mix_sources(docs.repartition(5), [5, 2, 1]).toPandas()
    assert got.set_index("doc_id")["taken"].to_dict() == again.set_index("doc_id")["taken"].to_dict()
    taken = mixing.take_words(mixing.mix_sources(docs, [5, 2, 1], whole_rows=True))
    assert taken.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in taken.collect()) == got["taken"].sum()
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_neighbours_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a third are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, recall=1.0).toPandas()
    exact = vectors.astype(float)
    hits = 0
    for query, own in found.groupby("query_id"):
        score = (exact * exact[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(900), -score))[:5]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], score[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 45 and hits >= 0.95 * 5 * 45
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_searches_in_tiny_clusters_find_k_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = np.eye(8) * 10
    vectors = np.concatenate([centres[i % 7] + rng.normal(size=8) * 0.01 for i in range(2100)] + [centres[7] + rng.normal(size=8) * 0.01 for _ in range(3)]).reshape(-1, 8)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id >= 2100"), k=20, recall=0.5)
    assert {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()} == {2100: 20, 2101: 20, 2102: 20}


def test_archives_round_trip(spark, scratch_dir):
    long = "WARC/1.0\r\n\r\nWARC-Type: response\r\n\r\n" * 9  # made up for the test: a payload like a record
    pages = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "http://a", "short"), (4, "http://b", "short"), (5, "u", None), (6, "u", "é日" * 99)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w")
    found = warc.captures(warc.read_records(spark, f"{scratch_dir}/w")).collect()
    got = {int(r.metadata.fields["page-id"]): r for r in found}
    assert len(found) == 6 and {i for i, r in got.items() if r.response.kind == "revisit"} == {2}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].response.payload_bytes, got[i].response.digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[i].response.kind == "revisit" or bytes(got[i].response.payload) == data
        assert got[i].request is not None
    assert got[2].metadata.fields["stored-with-page-id"] == "1"
    assert got[2].response.refers_to == got[1].response.record_id


def test_records_of_other_writers():
    one = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [b for _, b in warc.parse_records(gzip.decompress(gzip.compress(one) + gzip.compress(one)))] == [b"abc", b"abc"]


def test_url_rules_and_vocabulary(spark):
    given = ["http://WWW.Example.com/en/1?x", "https://m.example.com/en/", "http://example.com", "http://x.net/es/1#a", "notexample.com", None, "http://spam-farm.example.org/", "http://ads-track.org/a", "http://spamalot.org/track", "http://example.com.org/en/"]
    docs = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    rows = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    got = [(r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(docs, rows).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("m.example.com", "/en/", "example.com/en/", "block"),
        ("example.com", "", None, "allow"),
        ("x.net", "/es/1", "net/es/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("spam-farm.example.org", "/", None, "block"),
        ("ads-track.org", "/a", None, "block"),
        ("spamalot.org", "/track", None, "allow"),
        ("example.com.org", "/en/", None, "allow"),
    ]


def test_conversations_round_trip(spark):
    # Made up for the test: turns that hold control strings, escaped or not.
    said = ["<|end|>\n", r"<\|text|> </s>", "[INST] a [/INST]", "", None, "<", "|turn|>", r"<\\|", "é\n"]
    turns = [(1, i, ["user", "assistant", "assistant", None][i % 4], t) for i, t in enumerate(said)]
    turns += [(2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (None, None, "user", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_conversations(table)
    got = {r.conv_id: r for r in chats.withColumn("turns", chat.read_turns(chats["formatted"])).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for _, _, r, t in turns[: len(said)]]
    assert [(t.role, t.text) for t in got[2].turns] == [("assistant", "x")] * 2
    assert got[1].formatted == "".join(s.text for s in got[1].segments)
    read = {r.conv_id: r for r in chat.read_back(chats).collect()}
    learned = "".join(t or "" for _, _, r, t in turns[: len(said)] if r == "assistant")
    assert read[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert read[None].n_turns == 1 and read[None].loss_chars == 0


def test_mix_of_whole_rows_stores_no_text(spark, monkeypatch):
    stored, staged = [], mixing.staged
    monkeypatch.setattr(mixing, "staged", lambda df: stored.append(df.columns) or staged(df))
    docs = spark.createDataFrame([(i, f"word {i} " * 9, "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, [5, 2, 1], whole_rows=True)
    assert {(r.row.doc_id, r.row.text) for r in mix.collect()} == {(r.doc_id, r.text) for r in docs.collect()}
    assert stored and not any({"row", "text"} & set(columns) for columns in stored)
