"""Token counts of whole texts under a published tokenizer.

Texts reach the tokenizer in Arrow batches cut by bytes, so one batch holds
many short texts or one long one.  Long texts are encoded as pieces split where
no token can span, and only lengths leave the function.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from seaway.llm.pieces import worker_encoder
from seaway.llm.text import byte_slices
from seaway.sources.tables import read_table

TOKEN_LIMIT = 2048


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the driver can read;
    its definition travels with the job.  No begin, end or other special token
    is added, and nothing is truncated.  NULL counts as empty text with no
    tokens.  Returns one row per input row, repeated and NULL ids included:
    the id, ``n_bytes``, ``n_tokens`` and ``over_limit``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        for batch in byte_slices(batches, "text"):
            texts = batch.column("text")
            tokens = encoder.lengths(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(tokens), pa.array(tokens > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word tokenizer in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
