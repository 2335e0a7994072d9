"""Counting tokens of whole texts, however long.

Short texts are encoded in batches. A long one is encoded in overlapping
pieces, with offsets, and the pieces are spliced inside the overlap: at a
word's end that no token of either piece crosses, and after which both
pieces hold the same tokens up to the next such place. Where an overlap has
no such place (a long run without white space), it is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm import textscan
from coachlytics.llm.work import schema_text, without

_WORD_END = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n])")


class _Piece:
    """The tokens of ``text[start:end]``, placed in the whole text."""

    def __init__(self, encode: Callable, text: str, start: int, end: int) -> None:
        encoding = encode(text[start:end])
        spans = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2) + start
        self.end = end
        self.ids = np.array(encoding.ids)
        self.first, self.last = spans[:, 0], np.maximum.accumulate(spans[:, 1])

    def tokens_before(self, place: int) -> int | None:
        """How many tokens end by ``place``; None if one crosses it."""
        n = int(np.searchsorted(self.first, place, side="left"))
        return n if n == 0 or self.last[n - 1] <= place else None


def _splice(text: str, left: _Piece, right: _Piece, start: int) -> int | None:
    """The last place in the overlap where both pieces agree, or None."""
    stable = []
    for match in _WORD_END.finditer(text, start + 1, left.end - 1):
        a, b = left.tokens_before(match.start()), right.tokens_before(match.start())
        if a is not None and b is not None:
            stable.append((match.start(), a, b))
    for (place, a, b), (_, a2, b2) in zip(stable[-2::-1], stable[:0:-1], strict=True):
        if np.array_equal(left.ids[a:a2], right.ids[b:b2]):
            return place
    return None


def count_long_text(encode: Callable, text: str, piece: int = 1 << 16, overlap: int = 512) -> int:
    """Number of tokens of ``text``, encoding about ``piece`` characters at a time.

    ``encode`` returns an encoding with ``ids`` and ``offsets``. The result is
    that of encoding the whole text at once.
    """
    total, done, start = 0, 0, 0
    left = _Piece(encode, text, 0, min(piece, len(text)))
    while left.end < len(text):
        width, place = overlap, None
        while place is None and left.end - width > done:
            start_right = left.end - width
            right = _Piece(encode, text, start_right, min(start_right + max(piece, 2 * width),
                                                          len(text)))
            place = _splice(text, left, right, start_right)
            width *= 2
        if place is None:  # no stable place since the last one: read on
            left = _Piece(encode, text, start, min(left.end + (left.end - start), len(text)))
            continue
        total += left.tokens_before(place) - left.tokens_before(done)
        left, done, start = right, place, start_right
    return total + len(left.ids) - left.tokens_before(done)


def _count(tokenizer_json: str, piece: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str):
            return tokenizer.encode(text, add_special_tokens=False)

        for chunk in textscan.chunks(batches, "text"):
            texts = [chunk.text(i).decode() for i in range(len(chunk))]
            short = tokenizer.encode_batch_fast([t if len(t) <= piece else "" for t in texts],
                                                add_special_tokens=False)
            counts = [len(e.ids) if len(t) <= piece else count_long_text(encode, t, piece, overlap)
                      for t, e in zip(texts, short, strict=True)]
            yield textscan.with_columns(chunk.rows, {"n_tokens": pa.array(counts, pa.int64())})
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, piece: int = 1 << 16,
                 overlap: int = 512) -> DataFrame:
    """``docs`` with ``n_tokens``: the tokens of each whole text, none added around it.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read once and sent with
    the tasks. Null and empty texts have no tokens. Strings of special tokens
    inside a text count as the library treats them. An existing ``n_tokens``
    is replaced.
    """
    rest = without(docs, "n_tokens")
    return rest.mapInArrow(_count(Path(tokenizer_file).read_text(encoding="utf-8"), piece, overlap),
                           f"{schema_text(rest)}, n_tokens bigint")


def token_report(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    return count_tokens(docs.select("doc_id", "text"), tokenizer_file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
