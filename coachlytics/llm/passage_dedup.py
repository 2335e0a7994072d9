"""Removing passages of words that an earlier document already has.

Repeated windows are found level by level. Short windows come first, chosen
so that every full window holds one; only around those that repeat are
windows of twice the length looked at, until the full length is reached or
no candidates survive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm import repeats, textscan
from coachlytics.llm.textscan import SPACE_SEPARATED, Chunk, Words
from coachlytics.llm.work import schema_text, store, without


def level_lengths(width: int, shortest: int = 7) -> list[int]:
    """Window lengths from about ``shortest`` words, each at most twice the one before."""
    lengths = [width]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _words(chunk: Chunk) -> tuple[Words, np.ndarray]:
    words = textscan.find_words(chunk.data, chunk.offsets, SPACE_SEPARATED)
    return words, textscan.SpanHasher(chunk.data).spans(words.starts, words.ends)


def _places(chunk: Chunk, column: str, first: np.ndarray, length: int) -> np.ndarray:
    """Flags over the words of a chunk from each text's list of places."""
    flags = np.zeros(length, dtype=bool)
    lists = chunk.rows.column(column)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flags[lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], sizes)] = True
    return flags


def _chosen(hashes: np.ndarray, starts: np.ndarray, length: int, width: int) -> np.ndarray:
    """For full windows at ``starts``, the place of the window of ``length`` they stand for."""
    grams = textscan.window_hashes(hashes, length)
    return textscan.lowest_in_window(grams, width - length + 1)[starts]


def _level(length: int, before: int | None, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            words, hashes = _words(chunk)
            starts = np.flatnonzero(textscan.windows_within(words, width))
            if before is not None:
                alive = _places(chunk, "places", words.first, len(words.starts))
                starts = starts[alive[_chosen(hashes, starts, before, width)]]
            at = np.unique(_chosen(hashes, starts, length, width))
            half = (length + 1) // 2
            owner = words.text_of[at]
            yield repeats.rows(
                textscan.window_hashes(hashes, length)[at],
                textscan.window_hashes(hashes, half)[at] >> np.uint64(32),
                chunk.rows.column(0).take(pa.array(owner)), at - words.first[owner],
                np.zeros(len(at)))
    return run


def _remove(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            words = textscan.find_words(chunk.data, chunk.offsets, SPACE_SEPARATED)
            starts = np.flatnonzero(_places(chunk, "places", words.first, len(words.starts)))
            gone = textscan.cover(len(words.starts), starts, starts + width)
            texts = []
            for a, b in zip(words.first, words.first[1:], strict=False):
                own = np.flatnonzero(~gone[a:b]) + a
                texts.append(b" ".join([chunk.data[s:e].tobytes() for s, e in zip(
                    words.starts[own], words.ends[own], strict=True)]))
            removed = np.concatenate([[0], np.cumsum(gone)])
            yield textscan.with_columns(chunk.rows.drop_columns(["places"]), {
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": pa.array(words.counts),
                "n_removed": pa.array(removed[words.first[1:]] - removed[words.first[:-1]])})
    return run


def dedup_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove the words of every ``width``-word window that a smaller ``doc_id`` also has.

    Words are separated by ASCII white space and compared unchanged; windows
    are judged on the texts as given. Returns ``docs`` with ``text`` made of the
    words that stay, joined by single spaces, and ``n_words`` (before) and
    ``n_removed``. Null, empty and blank texts become empty. Rows without a
    ``doc_id``, or whose ``doc_id`` stands for several texts, lose nothing and
    count for no other. Columns named like the new ones are replaced.
    """
    texts = repeats.one_text_each(docs)
    found, before = None, None
    for length in level_lengths(width):
        source = texts if found is None else texts.join(found, "doc_id")
        suffixes = source.mapInArrow(_level(length, before, width), repeats.ROWS)
        places = (repeats.with_earlier_copy(suffixes, other_document=True) if length == width
                  else repeats.repeated(suffixes))
        found = store(places.groupBy("doc_id").agg(F.collect_set("start").alias("places")),
                      "passage_level")
        before = length
        if found.isEmpty():
            break
    found = found.withColumnRenamed("doc_id", "found_id__")
    rest = without(docs, "n_words", "n_removed", "places")
    return (rest.join(found, rest["doc_id"] == F.col("found_id__"), "left").drop("found_id__")
            .mapInArrow(_remove(width), f"{schema_text(rest)}, n_words bigint, n_removed bigint"))
