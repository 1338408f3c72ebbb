"""Source mixing, sequence packing and top-k search against plain computations."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seaway.llm import mixing, packing


def _targets(sizes: dict, total: float) -> dict:
    """Share by weight again and again until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        above = {s: 2.0 * sizes[s] for s, w in rest.items() if left * w / sum(rest.values()) > 2 * sizes[s]}
        if not above:
            return full | {s: left * w / sum(rest.values()) for s, w in rest.items()}
        full |= above


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 90))), ["a", "b", "é", None, "z"][int(rng.integers(0, 9)) % 5 if i % 3 else 0]) for i in range(3000)]
    rows += [(9000, None, "a"), (9001, "", None), (9002, "one", "only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    out = {r["doc_id"]: r for r in mixing.mix_plan(docs).collect()}
    assert len(out) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), 90
    for i, t, s in rows:
        n = len((t or "").split())
        assert out[i]["size"] == n and out[i]["taken"] in (0, n, 2 * n)
        sizes[s] += n
        taken[s] += out[i]["taken"]
    for s, target in _targets(sizes, 1.5 * sum(sizes.values())).items():
        assert abs(taken[s] - target) <= longest
        assert all(abs(out[i]["target"] - target) < 1e-6 * max(target, 1) and out[i]["source_size"] == sizes[s] for i, _, x in rows if x == s)
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_plan(docs.repartition(2)).collect()}
    assert again == {i: r["taken"] for i, r in out.items()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(copies.get(i, 0) * r["size"] == r["taken"] for i, r in out.items())


def test_mix_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_plan(empty).count() == mixing.mix_documents(empty).count() == 0


def test_packing_places_every_word_once(spark):
    rng = np.random.default_rng(3)
    sizes = [0, None, 4096, 4097, 20_000, *np.minimum(rng.pareto(1.2, 4000) * 80 + 1, 15_000).astype(int).tolist()]
    rows = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long").repartition(3)
    placed, words = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(rows).collect():
        words[r["doc_id"]].append((r["first"], r["size"]))
        if r["size"]:
            placed[r["sequence"], r["length"]].append((r["offset"], r["size"]))
        else:
            assert r["sequence"] is None
    for i, n in enumerate(sizes):
        at = 0
        for first, size in sorted(words[i]):
            assert first == at
            at += size
        assert at == (n or 0)
    assert len({s for s, _ in placed}) == len(placed)
    for (_, length), parts in placed.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length == min(x for x in packing.SEQUENCE_LENGTHS if x >= at)
    assert sum(length for _, length in placed) < 1.03 * sum(s or 0 for s in sizes)


def test_texts_are_packed_by_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts: long words, one without any space, one longer than a sequence, none.
    texts = ["incomprehensibilities " * 300, "数据处理" * 400, "a b c " * 2500, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = defaultdict(int)
    for r in packing.pack_texts(docs, path).collect():
        placed[r["doc_id"]] += r["size"]
        assert r["sequence"] is None or r["offset"] + r["size"] <= r["length"]
    tokens = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert placed == {i: n + 1 if n else 0 for i, n in enumerate(tokens)}
