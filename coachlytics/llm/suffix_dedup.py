"""Removing byte strings that occur earlier in the corpus, by sorting suffixes.

A suffix array of every byte would be many times the corpus. Here only the
suffixes that can matter are sorted. Each window of the full length stands
for the k-gram in it with the smallest hash; where that k-gram occurs once,
the window is unique. Neighbouring windows with one k-gram form a region,
and equal regions are settled at once. Only regions that share their k-gram
but differ are compared suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm import repeats, textscan
from coachlytics.llm.textscan import Chunk
from coachlytics.llm.work import schema_text, store, without

# Longer k-grams are more rows at first, but fewer of them repeat by chance in common phrases.
_GRAM = 56


def _regions(chunk: Chunk, width: int):
    """Runs of window starts with one chosen k-gram: first start, last start, k-gram place."""
    hasher = textscan.SpanHasher(chunk.data)
    gram = min(_GRAM, width)
    grams = hasher.windows(gram)
    lowest = textscan.lowest_in_window(grams, width - gram + 1)
    last = np.repeat(chunk.offsets[1:], np.diff(chunk.offsets))[:len(lowest)] - width
    starts = np.flatnonzero(np.arange(len(lowest)) <= last)
    chosen = lowest[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    ends = starts[np.append(at[1:], len(starts)) - 1] if len(at) else starts
    return hasher, grams, starts[at], ends, chosen[at]


def _owners(chunk: Chunk, places: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    owner = np.searchsorted(chunk.offsets, places, side="right") - 1
    return owner, chunk.rows.column(0).take(pa.array(owner))


def _flags(chunk: Chunk, column: str) -> np.ndarray:
    """Flags over the bytes of a chunk from each text's list of places."""
    flags = np.zeros(len(chunk.data), dtype=bool)
    lists = chunk.rows.column(column)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flags[lists.flatten().to_numpy(zero_copy_only=False)
          + np.repeat(chunk.offsets[:-1], sizes)] = True
    return flags


def _region_suffixes(width: int, narrowed: bool):
    """One row per region; with ``narrowed`` only for those flagged, and named by their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            hasher, grams, first, last, chosen = _regions(chunk, width)
            if narrowed:
                keep = _flags(chunk, "places")[first]
                first, last, chosen = first[keep], last[keep], chosen[keep]
            owner, ids = _owners(chunk, first)
            name = hasher.spans(first, last + width) if narrowed else np.zeros(len(first), np.uint64)
            yield repeats.rows(grams[chosen], name, ids, first - chunk.offsets[owner],
                               last - first + 1)
    return run


def _window_suffixes(width: int):
    """Every window of the flagged regions: the hashes of its two halves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            hasher, _, first, last, _ = _regions(chunk, width)
            keep = _flags(chunk, "places")[first]
            starts = np.flatnonzero(textscan.cover(len(chunk.data), first[keep], last[keep] + 1))
            owner, ids = _owners(chunk, starts)
            middle = starts + width // 2
            yield repeats.rows(hasher.spans(starts, middle),
                               hasher.spans(middle, starts + width), ids,
                               starts - chunk.offsets[owner], np.zeros(len(starts)))
    return run


def _settle(table: dict, begins: list) -> dict:
    """Regions with an earlier equal one (``copy``), and first ones that others may overlap."""
    head = np.flatnonzero(begins[1])[np.cumsum(begins[1]) - 1]
    # A row given twice is no copy of itself.
    copy = ((table["doc_id"] != table["doc_id"][head]) | (table["start"] != table["start"][head]))
    kinds = np.add.reduceat(begins[1].astype(np.int64), np.flatnonzero(begins[0]))
    several = np.repeat(kinds > 1, np.diff(np.append(np.flatnonzero(begins[0]), len(copy))))
    keep = copy | several | repeats.at_edge(begins[0])
    return {"doc_id": table["doc_id"][keep], "start": table["start"][keep],
            "size": table["size"][keep], "copy": copy[keep]}


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            starts = np.flatnonzero(_flags(chunk, "places"))
            gone = textscan.cover(len(chunk.data), starts, starts + width)
            regions = chunk.rows.column("regions")
            sizes = regions.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            packed = regions.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            begin = (packed >> 16) + np.repeat(chunk.offsets[:-1], sizes)
            gone |= textscan.cover(len(chunk.data), begin, begin + (packed & 0xFFFF) + width - 1)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
            opens[inner] = gone[inner]
            total = np.concatenate([[0], np.cumsum(gone)])
            runs = np.concatenate([[0], np.cumsum(opens)])
            texts = [chunk.data[a:b][~gone[a:b]].tobytes()
                     for a, b in zip(chunk.offsets, chunk.offsets[1:], strict=False)]
            a, b = chunk.offsets[:-1], chunk.offsets[1:]
            yield textscan.with_columns(chunk.rows.drop_columns(["places", "regions", "text"]), {
                "kept": pa.array(texts, pa.binary()), "n_bytes": pa.array(b - a),
                "n_removed": pa.array(total[b] - total[a]), "n_spans": pa.array(runs[b] - runs[a])})
    return run


def dedup_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a smaller ``doc_id``, or further up in the same text;
    strings may overlap, never cross texts, and are judged on the texts as given.

    Returns ``docs`` without ``text`` and with ``kept`` (the bytes that stay; a
    cut can fall inside a character), ``n_bytes`` (before), ``n_removed`` and
    ``n_spans``, the number of stretches removed. Null and empty texts have no
    bytes. Rows without a ``doc_id``, or whose ``doc_id`` stands for several
    texts, lose nothing and count for no other. Columns named like the new ones
    are replaced.
    """
    texts = repeats.one_text_each(docs)

    def by_document(places: DataFrame, purpose: str) -> DataFrame:
        return store(places.groupBy("doc_id").agg(F.collect_list("start").alias("places")), purpose)

    alive = by_document(repeats.repeated(
        texts.mapInArrow(_region_suffixes(width, narrowed=False), repeats.ROWS)), "suffix_regions")
    settled = store(repeats.sorted_buckets(
        texts.join(alive, "doc_id").mapInArrow(_region_suffixes(width, narrowed=True), repeats.ROWS),
        _settle, "doc_id bigint, start int, size int, copy boolean"), "suffix_settled")
    unsettled = by_document(settled.where("NOT copy"), "suffix_unsettled")
    windows = by_document(repeats.with_earlier_copy(
        texts.join(unsettled, "doc_id").mapInArrow(_window_suffixes(width), repeats.ROWS),
        other_document=False), "suffix_windows")
    copies = (settled.where("copy").groupBy("doc_id").agg(F.collect_list(
        F.shiftleft(F.col("start").cast("long"), 16) + F.col("size")).alias("regions")))
    lost = windows.join(copies, "doc_id", "full").withColumnRenamed("doc_id", "found_id__")
    rest = without(docs, "kept", "n_bytes", "n_removed", "n_spans", "places", "regions")
    return (rest.join(lost, rest["doc_id"] == F.col("found_id__"), "left").drop("found_id__")
            .mapInArrow(_cut(width), f"{schema_text(rest.drop('text'))}, kept binary, "
                                     "n_bytes bigint, n_removed bigint, n_spans bigint"))
