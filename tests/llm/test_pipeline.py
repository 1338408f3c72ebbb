"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_sequences(spark, tables_odd, tmp_path):
    docs = spark.read.parquet(f"{tables_odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables_odd).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    known, single, cleaned = counts[1:4]
    assert counts[0] > known > single == cleaned > 0.8 * counts[0]
    assert docs.where("sequence IS NOT NULL AND offset + size > length").isEmpty()


def test_repeated_rows_and_rows_without_id_keep_one_text(spark, tmp_path):
    # Made-up texts of 60 different words each.
    a, b, c, d = (" ".join(f"{x}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)) for x in "abcd")
    a = f"  {a[:80]}\n\n\t{a[81:]}\n"
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, d), (3, a), (4, d + " more")]
    # No document has a label, and a column is named like those that jobs use.
    docs = spark.createDataFrame([(i, t, None, "web", len(t), 7) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, number int")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == [(0, c), (1, a), (2, b), (4, d + " more")]
    assert {r["number"] for r in docs.collect()} == {7}
