"""Spelling groups, fingerprints and ranked search against plain Python on small tables with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seaway.llm import fingerprints, search, spelling

ALPHABET = "abé"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_equal_brute_force(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices(ALPHABET, k=draw.choice((5, 6, 7, 8, 9)))) for _ in range(900)} | {"x" * 3000, "x" * 3001}
    vocabulary = spark.createDataFrame([(w, len(w)) for w in sorted(words)], "word string, n long")
    got = [tuple(r) for r in spelling.near_words(vocabulary).collect()]
    want = {(a, b, len(b)) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    assert len(got) == len(want) and set(got) == want


def test_comparing_in_parts_changes_nothing(spark, monkeypatch):
    words = sorted({"".join(random.Random(i).choices(ALPHABET, k=6)) for i in range(300)})
    codes = np.zeros((len(words), 8), np.uint32)
    codes[:, :6] = np.array(words).view(np.uint32).reshape(-1, 6)
    whole = spelling._one_edit_pairs(codes, np.full(len(words), 6), np.zeros(len(words)), np.arange(len(words)))
    parts = [spelling._one_edit_pairs(codes, np.full(len(words), 6), np.zeros(len(words)), np.array([i])) for i in range(len(words))]
    pairs = {(a, b) for x in parts for a, b in zip(*x, strict=True)}
    assert pairs == set(zip(*whole, strict=True)) == {
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b)}


def test_forms_lead_to_the_most_frequent_spelling(spark):
    # Made-up misspellings of one word, a word with two equally frequent neighbours, rare and short words.
    counts = {"harbour": 40, "harbor": 12, "habor": 3, "harbours": 21, "quayx": 4, "quayb": 9, "quaya": 9, "rare1": 2, "sea": 50}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_groups(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "harbour": (None, "harbour", 40, 2, None), "harbor": ("harbour", "harbour", 12, 2, 40),
        "habor": ("harbor", "harbour", 3, 1, 12), "harbours": (None, "harbours", 21, 1, None),
        "quayx": ("quaya", "quaya", 4, 2, 9), "quaya": (None, "quaya", 9, 2, None), "quayb": (None, "quayb", 9, 2, None)}


def test_no_words_give_no_groups(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string")).collect() == []


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_the_share_of_shingles(spark):
    draw, pairs = random.Random(5), []
    for n in (1, 4, 6, 20, 60, 300, 3000, 40_000):
        for kept in (1.0, 0.9, 0.5, 0.0):
            words = [f"w{draw.randrange(10**6)}" for _ in range(n)]
            cut = int(n * kept)
            pairs.append((" ".join(words), " \n".join(words[:cut] + [f"v{draw.randrange(10**6)}" for _ in range(n - cut)])))
    pairs += [(None, ""), (" \t", None), ("some words", None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    rows = df.select("a", "b", a.alias("fa"), b.alias("fb")).select("*", fingerprints.likeness(F.col("fa"), F.col("fb")).alias("like"))
    for r in rows.collect():
        x, y = shingles(r["a"]), shingles(r["b"])
        share = len(x & y) / len(x | y) if x | y else 1.0
        assert abs(r["like"] - share) < 0.16, (len(x), share, r["like"])
        assert len(r["fa"]) == (16 if x else 0)
        if x == y:
            assert r["fa"] == r["fb"] and r["like"] == 1.0


def test_fingerprints_need_no_python(spark):
    plan = spark.createDataFrame([("a b c",)], "t string").select(fingerprints.fingerprint(F.col("t")))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


# Made-up documents: NULL, empty, ties, repeated rows, no id, one very long text, terms beyond ASCII.
DOCS = [(1, None), (2, ""), (3, "Tide and harbour"), (4, "tide AND harbour"), (4, "tide AND harbour"), (None, "tide, and harbour"),
        (5, "é harbour-tide " * 4000), (6, "nothing of it"), (7, "tide_tide 3.5 é")]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, text, k):
    terms = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, (_, t) in enumerate(docs)}
    n = {i: c.total() for i, c in terms.items()}
    n_docs, n_terms = sum(v > 0 for v in n.values()), sum(n.values())
    holding, scores = Counter(t for c in terms.values() for t in c), []
    for i, c in terms.items():
        damping = 20 * (50 + 50 * n[i] * n_docs // max(n_terms, 1))
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + damping))
                    for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
        if score:
            scores.append((-score, docs[i][0] is None, docs[i][0]))
    return [(r + 1, d, -s) for r, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]


def test_ranking_equals_scoring_every_document(spark):
    draw = random.Random(8)
    vocabulary = [f"t{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    docs = DOCS + [(i, " ".join(draw.choices(vocabulary, weights, k=draw.randrange(1, 90)))) for i in range(10, 1500)]
    items = [("a", "harbour tide"), ("a", "É 3"), ("b", None), ("c", ""), (None, "tide unknown")]
    items += [(f"q{i}", " ".join(draw.choices(vocabulary, k=12))) for i in range(25)]
    got = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                spark.createDataFrame(items, "item_id string, text string"), 7)
    want = [(item, *r) for item, text in items for r in ranked(docs, text, 7)]
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_hopeless_blocks_stay_packed(monkeypatch):
    import pyarrow as pa

    # One rare term in the first documents decides; the common term of all others can't change the best.
    n = 6400
    terms = [[0, 1] if i < 5 else [1] for i in range(n)]
    rows = pa.table({"doc_id": range(n), "n": [2] * n, "terms": pa.array(terms, pa.list_(pa.int32())),
                     "counts": pa.array([[1] * len(t) for t in terms], pa.list_(pa.int64()))})
    shard = search.Shard(rows, np.array([9000, 10]), n, 2 * n)
    unpacked = []
    read = search.TermList.read
    monkeypatch.setattr(search.TermList, "read", lambda self, blocks=None: unpacked.append(
        len(self.last) if blocks is None else len(blocks)) or read(self, blocks))
    ids, _ = shard.best(np.array([0, 1]), 5)
    assert ids.tolist() == [0, 1, 2, 3, 4] and unpacked == [1, 1]


def test_searched_texts_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "SEARCHED_TOGETHER", 2)
    docs = spark.createDataFrame([(i, f"term{i} sea") for i in range(6)], "doc_id long, text string")
    items = docs.select(F.col("doc_id").alias("item_id"), F.concat(F.lit("term"), "doc_id").alias("text"))
    assert sorted((r["item_id"], r["doc_id"]) for r in search.rank_documents(docs, items).collect()) == [(i, i) for i in range(6)]


@pytest.mark.parametrize("docs, items", [([], [(1, "sea")]), ([(1, "sea")], []), ([], [])])
def test_empty_tables_find_nothing(spark, docs, items):
    found = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert found.collect() == []
