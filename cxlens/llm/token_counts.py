"""Token counts of whole texts, without keeping their tokens.

An Arrow function encodes texts in batches of about equal bytes and returns
lengths only, so a task holds the ids of one batch at most.  Long texts are
cut where no token can span the cut, and the counts of their parts add up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cxlens.llm.encoders import encode, load_encoding, safe_parts


def _balanced(texts: Iterable[str], batch_chars: int) -> Iterator[list[tuple[int, str]]]:
    """(row, part of its text) in batches of about ``batch_chars`` characters."""
    batch: list[tuple[int, str]] = []
    held = 0
    for row, text in enumerate(texts):
        for part in safe_parts(text, batch_chars):
            batch.append((row, part))
            held += len(part)
            if held >= batch_chars:
                yield batch
                batch, held = [], 0
    if batch:
        yield batch


def token_counts(docs: DataFrame, tokenizer: str, max_tokens: int = 1024,
                 batch_chars: int = 250_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    ``tokenizer`` is the path of a byte-level BPE vocabulary that every worker
    can read.  No begin or end tokens are added and nothing is truncated.  A
    null or empty text counts 0 bytes and 0 tokens; repeated rows are counted
    each; other columns of ``docs`` are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            n = np.zeros(batch.num_rows, dtype=np.int64)
            size = np.zeros(batch.num_rows, dtype=np.int64)
            texts = (t.as_py() or "" for t in batch.column("text"))
            for parts in _balanced(texts, batch_chars):
                for row, part in parts:
                    n[row] += len(encode(encoding, part))
                    size[row] += len(part.encode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(n), pa.array(n > max_tokens)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
