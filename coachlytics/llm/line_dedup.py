"""Removing lines that many documents repeat: menus, licence lines, share buttons.

Every line is normalised and hashed, the distinct documents of each hash
are counted, and lines over the threshold go from all documents but one.
Only hashes are shuffled for the count; each text meets the short list of
hashes it has to lose and is put together again from its other lines, in
their old order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm import textscan
from coachlytics.llm.line_spans import count_between, line_spans, solid_spans
from coachlytics.llm.textscan import Chunk
from coachlytics.llm.work import schema_text, store, without


def _line_keys(chunk: Chunk, starts: np.ndarray, ends: np.ndarray,
               min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lines' keys, and which lines are long enough to count."""
    left, right = solid_spans(chunk, starts, ends)
    chars = count_between((chunk.data & 0xC0) != 0x80, left, right)
    keys = textscan.SpanHasher(textscan.ascii_lower(chunk.data)).spans(left, right)
    return textscan.as_long(keys), chars >= min_chars


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            starts, ends, first = line_spans(chunk)
            keys, long_enough = _line_keys(chunk, starts, ends, min_chars)
            text = np.repeat(np.arange(len(chunk)), np.diff(first))[long_enough]
            ids = chunk.rows.column(0).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys[long_enough])],
                                             names=["doc_id", "line"])
    return run


def _drop_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            starts, ends, first = line_spans(chunk)
            lost = chunk.rows.column("lost_lines__")
            keys = long_enough = None
            texts, dropped = [], np.zeros(len(chunk), dtype=np.int64)
            for i in range(len(chunk)):
                if not lost[i].is_valid:
                    texts.append(chunk.text(i))
                    continue
                if keys is None:
                    keys, long_enough = _line_keys(chunk, starts, ends, min_chars)
                own = slice(first[i], first[i + 1])
                gone = long_enough[own] & np.isin(keys[own], lost[i].values.to_numpy())
                dropped[i] = gone.sum()
                texts.append(b"\n".join(
                    chunk.data[a:b].tobytes()
                    for a, b in zip(starts[own][~gone], ends[own][~gone], strict=True)))
            yield textscan.with_columns(
                chunk.rows.drop_columns(["lost_lines__"]),
                {"text": pa.array(texts, pa.binary()).cast(pa.string()),
                 "n_lines": pa.array(np.diff(first)), "n_dropped": pa.array(dropped)})
    return run


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines that ``min_docs`` or more documents share, except in the last of them.

    A line's key is the line without white space at its ends and with A-Z in
    lower case; keys under ``min_chars`` characters never count. The document
    with the largest ``doc_id`` keeps all its lines of a shared key.

    Returns ``docs`` with ``text`` rewritten, and ``n_lines`` (before) and
    ``n_dropped``. A null or empty text is one empty line and comes back as
    an empty text. Rows with one ``doc_id`` count as one document. A row
    without ``doc_id`` is no document: it adds nothing to a count and keeps
    its lines. Columns named like the two new ones are replaced.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = store(named.mapInArrow(_hash_lines(min_chars), f"doc_id {id_type}, line bigint")
                  .distinct(), "line_hashes")
    # Stored, so that the join below is broadcast or can split the rows of a very common line.
    shared = store(found.groupBy("line")
                   .agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
                   .where(F.col("n_docs") >= min_docs), "shared_lines")
    lost = (found.join(shared, "line").where(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_list("line").alias("lost_lines__")))
    rest = without(docs, "n_lines", "n_dropped")
    return (rest.join(lost, "doc_id", "left").select(*[f"`{c}`" for c in rest.columns],
                                                     "lost_lines__")
            .mapInArrow(_drop_lines(min_chars), f"{schema_text(rest)}, n_lines bigint, n_dropped bigint"))
