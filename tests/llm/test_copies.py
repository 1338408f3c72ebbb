"""Near-copies and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest

from seaway.llm import passages, sharing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: originals, edited copies, chains of copies, a passage that many share, odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [None, "", " \n", "Two words", "two  WORDS", "one two three four five"]
    for _ in range(40):
        words = [word() for _ in range(rng.choice([12, 60, 150, 400]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 2, 12])):
            if rng.random() < 0.7:
                words = words.copy()
                for _ in range(max(1, len(words) // 60)):
                    words[rng.randrange(len(words))] = word()
            texts.append("\n".join([" ".join(words[:9]), " ".join(words[9:]).upper()]))
    texts += [" ".join(word() for _ in range(30)) + " " + passage + " " + " ".join(word() for _ in range(rng.randrange(40))) for _ in range(60)]
    return texts


def _shingles(text: str | None) -> set:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_repeated_passages_equal_brute_force(spark):
    texts = _texts() + ["x y " * 50, " ".join(map(str, range(35))), " ".join(map(str, range(35))), " ".join(map(str, range(34)))]
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    out = passages.remove_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "row", "n_words", "n_removed"]
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in out.collect()}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert found[i][:2] == (len(w), len(gone)) and WORD.findall(found[i][2]) == [x for j, x in enumerate(w) if j not in gone]
        if not gone:
            assert found[i][2] == (texts[i] or "")


def test_removed_passages_leave_the_layout(spark):
    passage = " \n".join(map(str, range(40)))
    rows = [(1, f"\tone\n\n  two\n{passage}  three\n"), (2, passage), (3, f"{passage}\n\nend ")]
    left = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: "\tone\n\n  two  three\n", 2: "", 3: "\n\nend "}


def test_passages_of_odd_tables(spark, tables_odd):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = passages.document_passages(spark, tables_odd).collect()
    assert len(rows) == spark.read.parquet(f"{tables_odd}/documents.parquet").count()
    assert {r["kept_sha256"] for r in rows if r["n_words"] == r["n_removed"]} == {hashlib.sha256(b"").hexdigest()}


def test_keys_shared_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = random.Random(2)
    rows = [(rng.randrange(60), rng.randrange(5), 0) for _ in range(150)] + [(99, n, 0) for n in range(20)]
    found = sharing.shared_keys(spark.createDataFrame(rows, "key long, node long, at long")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    nodes = {k: {n for x, n, _ in rows if x == k} for k, _, _ in rows}
    assert sorted((r["key"], r["node"]) for r in found) == sorted((k, n) for k, ns in nodes.items() if len(ns) > 1 for n in ns)
    assert all(len({r["centre"] for r in found if r["key"] == k}) <= 1 for k in nodes)
    assert all(r["centre"] in nodes[r["key"]] for r in found)
