"""Training-data operators over text corpora and embeddings.

Each module holds one operator: a general function over DataFrames and, below
it, the job that applies it to the ``documents`` or ``embeddings`` table of a
folder.  The modules ``text`` and ``pieces`` hold the byte-level helpers that
several operators share inside their tasks.
"""
