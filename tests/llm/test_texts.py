"""Text operators against plain Python on small tables with odd rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from seaway.llm import bit_packing, language, licenses, quality, text, token_counts, token_files
from seaway.plans.workspace import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "one two three four five six seven eight nine ten"
# Made-up texts: empty, blank, repeated lines, wide white space, special strings, one very long text.
TEXTS = [None, "", " \n\t ", "One  two\n\nThree <|endoftext|> 3.5, it's fine. ", "a  b　\nc   d é. É",
         f"{LINE}\n{LINE}\nthe end of it " + LINE, "the of and " * 40, "x# y$ & | *" * 9, "naïve Straße \x1c z\x85 q" * 3,
         " ".join(f"w{i % 7919}" for i in range(60_000)), "the of and " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, id string")


def test_words_match_their_pattern():
    words = text.find_words(pa.array(TEXTS))
    for i, t in enumerate(TEXTS):
        a, b = words.rows[i : i + 2]
        found = [bytes(words.data[s:e]).decode() for s, e in zip(words.starts[a:b], words.ends[a:b], strict=True)]
        assert found == WORD.findall(t or "")
    everything = [w for t in TEXTS for w in WORD.findall(t or "")]
    assert len(set(zip(everything, words.hashes.tolist(), strict=True))) == len(set(everything)) == len(set(words.hashes.tolist()))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_tokenizer(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path).collect():
        t = TEXTS[r["doc_id"]] or ""
        n = len(tokenizer.encode(t, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(t.encode()), n, n > 2048)


@pytest.mark.parametrize("width", [1, 5, 16, 17, 31, 32])
def test_bit_packing_round_trip(width):
    values = np.random.default_rng(width).integers(0, 1 << width, 1000, np.uint64).astype(np.uint32)
    packed = bit_packing.pack(values, width)
    for a, b in ((0, 1000), (0, 0), (63, 65), (64, 128), (999, 1000)):
        assert (bit_packing.unpack(packed, width, a, b) == values[a:b]).all()


def test_token_files_round_trip(spark, docs):
    path, out = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), run_folder(spark, "test") + "/tokens"
    token_files.write_token_files(docs.repartition(3), out, path)
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = {r["doc_id"]: r for r in token_files.read_token_index(spark, out).collect()}
    for i, t in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    [third] = token_files.read_document(spark, out, 3)
    assert third.tolist() == [*tokenizer.encode(TEXTS[3], add_special_tokens=False).ids, 0]


def test_quality_counts_equal_a_plain_count(docs):
    for r in quality.judge_quality(docs).collect():
        t = TEXTS[r["doc_id"]] or ""
        words = WORD.findall(t)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected, t[:50]
        assert not (failed and r["kept"])


def test_languages_of_held_out_documents(spark, tables_sf001, tables_odd):
    for folder in (tables_sf001, tables_odd):
        known = {r["doc_id"]: (r["lang"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        found = language.document_languages(spark, folder).collect()
        assert len(found) == len(known)
        tested = [(r["lang_pred"], known[r["doc_id"]][0]) for r in found if r["held_out"] and known[r["doc_id"]][0] and known[r["doc_id"]][1]]
        assert np.mean([a == b for a, b in tested]) > 0.97
        assert all(0 <= r["score"] <= 1 and (r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", known[r["doc_id"]][1] or "")) for r in found)


def test_language_without_training_rows_is_undetermined(docs):
    assert language.learn_profiles(docs.selectExpr("doc_id id", "text", "cast(null as string) lang")) == {}
    out = language.identify_languages(docs, {})
    assert out.columns == ["doc_id", "text", "id", "lang_pred", "score"]
    assert {r["lang_pred"] for r in out.collect()} == {"und"}


def test_license_notices(spark, tables_sf001):
    rows = spark.read.parquet(f"{tables_sf001}/documents.parquet").select("doc_id", "text")
    # Made-up notices in wordings that no document of the table has.
    own = spark.createDataFrame([(-1, "Some words.\nThis library is licensed under the MIT License, see below."), (-2, None), (-3, ""),
                                 (-4, "You need a license to drive in the public park of the general."),
                                 (-5, "Code: Apache License, Version 2.0\nTexts: CC BY-NC 4.0")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(rows.union(own)).collect()}
    assert [found[-i]["licenses"] for i in range(1, 6)] == [["mit"], [], [], [], ["apache-2.0", "cc-by-nc"]]
    marks = {"Released under the MIT License": "mit", "GNU General Public License": "gpl", "CC BY-NC 4.0": "cc-by-nc", "Apache License": "apache-2.0"}
    for r in rows.collect():
        assert found[r["doc_id"]]["licenses"] == sorted(f for m, f in marks.items() if m in (r["text"] or ""))


def test_license_headers_and_bodies_wrapped_over_lines(spark, tables_sf001):
    rows = spark.read.parquet(f"{tables_sf001}/documents.parquet").select("doc_id", "text")
    texts = {
        "lgpl": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
                "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
        "mit": "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software and\n"
               "# associated documentation files (the \"Software\"), to deal\n# in the Software without restriction",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "gpl": "under the terms of the GNU General\nPublic License as published by the Free Software Foundation",
        "cc-by-sa": "This text is available under the Creative Commons\nAttribution-ShareAlike 4.0 International License.",
    }
    own = spark.createDataFrame([(-i, t) for i, t in enumerate(texts.values(), 1)], "doc_id long, text string")
    found = {r["doc_id"]: (r["licenses"], r["n_notices"]) for r in licenses.scan_licenses(rows.union(own)).where("doc_id < 0").collect()}
    assert found == {-i: ([family], 1) for i, family in enumerate(texts, 1)}
