"""Text operators against brute force: tokens, shingle groups, quality counts, languages."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcheck.llm import crf, language, packing, quality, rules, shingles, tokens
from loadcheck.llm.spans import text_slices
from loadcheck.llm.tokens import encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "One two", "a b c d", "A B C D", "a b c d", "é" * 50, "x " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=list("ast'rvel dm 1٣½!?_\n\t\r\x0b\x85\xa0é日\U0001f600")), max_size=5))
def test_piecewise_ids_equal_the_tokenizer(texts):
    own = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for part in text_slices(pa.array(texts, pa.string())):
        ids, offsets = own.encode(part)
        for k in range(len(part)):
            assert ids[offsets[k] : offsets[k + 1]].tolist() == own.tokenizer.encode(texts[part.first + k], add_special_tokens=False).ids


def test_every_token_is_packed_once(spark, vocabulary):
    own = encoder(vocabulary).tokenizer
    texts = ODD + ["word " * n for n in range(0, 5000, 250)]
    rows = packing.pack(packing.tokenized_pieces(documents(spark, texts), vocabulary, 256, keep_ids=True), 256).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        whole[r.doc_id] += r.ids
    assert whole == {i: [*own.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256
    assert len(by_sequence) * 256 <= 1.1 * sum(by_sequence.values())


def test_packing_nothing(spark, vocabulary):
    assert packing.pack(packing.tokenized_pieces(documents(spark, []), vocabulary)).count() == 0


def shingle_set(text, width):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if len(found) >= width else {tuple(found)} - {()}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rng, texts = random.Random(4), list(ODD)
    passage = [rng.choice("stone river cloud lamp".split()) + str(rng.randrange(99)) for _ in range(60)]
    for _ in range(12):  # families of copies with more and more changed words, some with a shared passage
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 9, 30, 150, 600]))] + passage * rng.randrange(2)
        for changes in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [shingle_set(t, width) for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.similar_groups(documents(spark, texts), width, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_groups_do_not_depend_on_which_entries_are_dealt_out(spark, monkeypatch):
    # Made up for the test: a large group of near copies, some exact copies, and other texts.
    rng = random.Random(6)
    base = [f"w{rng.randrange(500)}" for _ in range(90)]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(90)] * 2
    texts += [" ".join(f"v{rng.randrange(500)}" for _ in range(60)) for _ in range(20)]
    docs, looked_up = documents(spark, texts), []
    plain = set(map(tuple, shingles.similar_groups(docs).collect()))
    index = shingles._index
    monkeypatch.setattr(shingles, "_index", lambda *args: looked_up.append(len(args[-1])) or index(*args))
    monkeypatch.setattr(shingles, "HOT_SAMPLE", 1)
    monkeypatch.setattr(shingles, "HOT_FINDS", 50)
    assert set(map(tuple, shingles.similar_groups(docs).collect())) == plain
    assert looked_up[0] == 0 and looked_up[1] > 0
    assert len({component for _, _, component in plain}) == 21


def test_the_largest_sets_are_linked(spark):
    text = " ".join(f"w{i}" for i in range(554))  # 551 shingles of four words
    rows = shingles.similar_groups(documents(spark, [text, text + "x"]), width=4, percent=95).collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(551, 0)] * 2


def test_allocation_always_covers_the_difference():
    for sets, percent in itertools.product((1, 10**5, 10**9), (80, 85)):
        for band in shingles.allocate({n: sets for n in (3, 7, 20, 300, 9000)}, percent):
            assert band.plain - band.spared + 2 * band.double > (100 - percent) * band.high // percent
            assert band.plain >= band.spared >= 0


def counted(text):
    found, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [t for t in ODD if len(t or "") < 1000]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "\n", "#é ", "<| ", "\t"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    rows = rules.measure(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(0, 50), (1, 50), (3, 400), (7, 1000)]
    rows = spark.createDataFrame(cases, "x long, n long").select("x", "n", rules.binomial_tail("x", "n", 0.01)).collect()
    for x, n, got in rows:
        assert got == pytest.approx(sum(comb(n, k) * 0.01**k * 0.99 ** (n - k) for k in range(x + 1)), rel=1e-9)


def test_cutoffs_reject_bad_and_keep_good_documents(spark):
    good = "plain words of many kinds follow each other here without any noise number"
    texts = [f"{good} {i} {i * 7} {i * 13}" for i in range(3000)] + ["### $$$ %%% && ## $$ %% ### $$ && ** || a b " + str(i) for i in range(40)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(len(texts))], "doc_id long, quality int")
    kept = {r.doc_id for r in rules.apply_rules(docs, labels).where("kept").collect()}
    assert max(kept) < 3000 and len(kept) >= 0.99 * 3000
    assert rules.apply_rules(docs, labels.limit(0)).where("kept or base_failed").count() == len(texts)


def test_held_out_languages_and_quality(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    model = language.sample(docs.where("doc_id % 5 != 0"))
    found = language.identify(docs.where("doc_id % 5 = 0"), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    model = quality.sample(docs, labels.where("doc_id % 3 != 0"))
    graded = quality.grade(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert graded.where("int(score >= 0.5) = quality").count() >= 0.95 * graded.count()


def test_odd_texts_have_defined_scores(spark):
    docs = documents(spark, [*ODD, "123 !!"])
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    model = language.train(["the and of", "der die das"], ["en", "de"])
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, len(ODD))] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
    scores = quality.grade(docs, quality.train(["fine text.", "## ##"], [1, 0])).collect()
    assert len(scores) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in scores)
    assert quality.grade(docs, None).where("score = 0.5").count() == len(ODD) + 1


def test_training_reads_whole_distinct_texts(spark, monkeypatch):
    for module in (language, quality):
        monkeypatch.setattr(module, "train", lambda texts, labels: (texts, labels))
    monkeypatch.setattr(language, "SAMPLE_ROWS", 2)
    long = "\n".join(f"line{i} of a long text" for i in range(20_000))
    docs = spark.createDataFrame([(0, long, "en"), *[(i, long, "en") for i in range(1, 40)], (40, "kurz", "de")], "doc_id long, text string, lang string")
    texts, languages = language.sample(docs)
    assert sorted(languages) == ["de", "en"] and sorted(texts) == ["kurz", long]
    assert quality.sample(docs, spark.createDataFrame([(0, 1)], "doc_id long, quality int"))[0] == [long]


def test_forward_backward_equals_all_label_paths():
    rng = np.random.default_rng(5)
    scores, pairs = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    sequences = np.array([0, 4, 4, 5, 9])
    found, neighbours = crf.forward_backward(scores, sequences, pairs)
    expected = np.zeros((3, 3))
    for a, b in itertools.pairwise(sequences):
        own, total, joint = np.zeros((b - a, 3)), 0.0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=b - a):
            steps = list(itertools.pairwise(path))
            weight = np.exp(sum(scores[a + i, k] for i, k in enumerate(path)) + sum(pairs[s] for s in steps))
            total += weight
            for i, k in enumerate(path):
                own[i, k] += weight
            for s in steps:
                joint[s] += weight
        assert np.allclose(found[a:b], own / total)
        expected += joint / total
    assert np.allclose(neighbours, expected)


def test_windows_label_almost_as_whole_sequences_do():
    rng = np.random.default_rng(6)
    model = crf.ChainModel(["a", "b"], rng.normal(size=(50, 2)), np.array([[1.5, 0.0], [0.0, 1.5]]))
    items = crf.Items(rng.integers(0, 50, 900), np.arange(901), np.array([0, 0, 700, 701, 900]))
    assert np.allclose(model.probabilities(items), model.probabilities(items, window=40, margin=30), atol=1e-4)


def test_piece_cache_stays_small_and_right(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 4000)
    own = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k in range(30):
        text = " ".join(f"word{i}" for i in range(k, k + 12))
        ids, _ = own.encode(next(text_slices(pa.array([text]))))
        assert ids.tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(own.known) + len(own.older) < 60
