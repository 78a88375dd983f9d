"""Shared conversation beginnings, centroid clusters and licence notices against plain versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from loadcheck.llm import centroids, licenses, prefixes


def plain_trie(chats):
    """Nodes of a trie, by listing every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    own = {n: (len(m) - 1) * len(n[-1][1]) if n else 0 for n, m in members.items()}
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if len(m) > len(n))]
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.add((convs[0], len(node), parent, len(convs), len(children), len(leaves), sum(own[n] for n in below), digest))
    return rows


def test_trie_equals_a_listing_of_all_beginnings(spark):
    # Made up for the test: short chats that share their first turns, some of them in full.
    rng = random.Random(4)
    chats = {}
    for conv in range(160):
        length = rng.choice([0, 1, 2, 3, 5])
        chats[conv * 7 - 40] = tuple((rng.choice(["user", ""]), "aé日" * rng.randint(0, 1) + "x") for _ in range(length))
    chats |= {5000 + conv: (("user", "hello"), ("assistant", "hi")) for conv in range(1200)}  # a large group
    rows = [(conv, t, role or None, text, "extra") for conv, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "without a conversation", "extra")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(7)
    known = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    for shard_paths in (5_000, 100, 20):
        got = [tuple(r) for r in prefixes.prefix_trie(turns, known, shard_paths).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_trie(chats)


def test_trie_of_odd_turns(spark):
    columns = "conv_id long, turn long, role string, text string"
    assert prefixes.prefix_trie(spark.createDataFrame([], columns)).count() == 0
    rows = [(1, 2, "a", "last"), (1, None, None, None), (2, None, "", ""), (2, 5, "a", "last"), (2, 5, "a", "last")]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefixes.prefix_trie(spark.createDataFrame(rows, columns)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(700, 6)).astype(np.float32)
    values[200:420] = values[200]  # a third are equal
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [0.0] * 5, 1), (902, [float("nan")] + [0.0] * 5, 1), (903, [None] * 6, 1), (None, [0.0] * 6, 1), (904, [1e30] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int")
    got = centroids.cluster_vectors(table.repartition(5), count=9, rounds=4, length=6).toPandas().sort_values("vec_id")

    whole = np.floor(values.astype(float) * 256).astype(np.int64)
    order = sorted(range(700), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middle = whole[order[:9]]
    for step in range(5):
        distance = ((whole[:, None] - middle) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if step < 4:
            middle = np.array([whole[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else middle[k] for k in range(9)])
    nearest = distance.min(axis=1)
    assert got["vec_id"].tolist() == list(range(700)) and got["cluster"].tolist() == cluster.tolist()
    assert got["distance"].tolist() == nearest.tolist() and set(got["inertia"]) == {nearest.sum()}
    assert got["cluster_inertia"].tolist() == [nearest[cluster == k].sum() for k in cluster]
    assert np.array_equal(np.stack(got["centroid"]), middle[cluster])
    assert centroids.cluster_vectors(table.limit(0)).count() == 0


def test_cells_spare_distances_and_lose_none():
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(2000, 12)) * 90).astype(np.int64)
    vectors[5] = centroids.LARGEST - 1
    middle = vectors[:7]
    cells = centroids.Cells.fit(vectors[:300])
    found = centroids.nearest_centroids(cells.encode(vectors), vectors, cells.tables(), middle)
    assert found.tolist() == ((vectors[:, None] - middle) ** 2).sum(axis=2).argmin(axis=1).tolist()
    # Vectors that cells decide are not looked at.
    hidden = centroids.nearest_centroids(cells.encode(vectors), np.zeros_like(vectors), cells.tables(), middle)
    assert (hidden == found).mean() > 0.5


def test_notices_with_errors_are_found_where_they_stand():
    text = "Été.\nReleased under the MIT  Licence; see also (Apache License, Version 2.0)."
    count, hits = licenses.find_notices(text, licenses.NOTICES)
    assert count == 13
    assert [(h[0], h[2], text[h[3] : h[4]], h[5]) for h in hits] == [
        ("mit", 2, "under the MIT  Licence", 1),
        ("apache-2", 8, "Apache License, Version 2", 0),
    ]
    for clean in ("the mitt license plate", "under the bsd license", "apache license version 1.1", "", None, " .;"):
        assert licenses.find_notices(clean, licenses.NOTICES)[1] == []


def test_every_misspelling_within_the_bound_is_found():
    rng = random.Random(1)
    for notice in licenses.NOTICES:
        for _ in range(25):
            words = notice.words.split()
            loose = [i for i, w in enumerate(words) if w not in notice.exact and len(w) > 3]
            for _ in range(notice.errors):
                i = rng.choice(loose)
                at = rng.randrange(1, len(words[i]) - 1)
                words[i] = words[i][:at] + rng.choice(["", "q"]) + words[i][at + rng.randint(0, 1) :]
            _, hits = licenses.find_notices("so " * 30 + " ".join(words) + " so" * 9, [notice])
            assert [(h[2], h[5] <= notice.errors) for h in hits] == [(30, True)], words


def test_exact_phrases_are_found_at_all_places(spark):
    phrases = [licenses.Notice("x", "a b a")]
    rows = [(1, "A b a b a", 7), (1, "A b a b a", 7), (2, None, 7), (3, "", 7), (4, "b " * 200_000 + "a-b-a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    found = licenses.scan_licenses(docs, phrases).orderBy("doc_id").collect()
    assert [(r.n_words, [n.word for n in r.notices]) for r in found] == [(5, [0, 2]), (5, [0, 2]), (0, []), (0, []), (200_003, [200_000])]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
