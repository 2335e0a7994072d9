"""Similarity join of documents' shingle sets by parity sketches.

Each shingle flips one bit of a document's sketch, so two sketches differ in
no more bits than there are shingles that only one of the two documents has.
Similar documents of a size band have at most d of those. Cut into d + 1
blocks, their sketches agree in one block at least, and an equi-join on the
blocks finds every similar pair. The blocks are wide, so only the XOR of the
codes of their set bits is kept; a folded sketch of ``FOLDED`` bits serves to
rule out pairs before links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlytics.llm import textscan
from coachlytics.llm.near_groups import (
    label_documents, set_names, shingle_sets, similar_groups)
from coachlytics.llm.work import store, with_row_key, without

FOLDED = 1024
# Empty blocks say nothing. Up to this many blocks, all those without a difference could be empty
# by chance more than once in ten million pairs, so small sets are dealt into blocks again.
_FEW_BLOCKS = 20
_DEALS = 8
# Similar sets agree in over a third of their blocks. With this many, blocks of one or two
# shingles, which unrelated texts share, are left out: that loses a pair less than once in 10**12.
_MANY_BLOCKS = 60


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Where bands begin, up to the second after ``largest``.

    Similar sets lie in the same band or in neighbouring ones.
    """
    edges = [1, 2]
    while edges[-2] <= largest:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    return np.array(edges)


def _blocks(values: np.ndarray, owner: np.ndarray, band: np.ndarray, count: np.ndarray,
            deal: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks with a set bit, as one key each: keys, their texts, and filled blocks per text."""
    seed = np.uint64(deal * 0x9E3779B97F4A7C15 % (1 << 64))
    scrambled = textscan.mix(values.astype(np.uint64) + seed)
    first = np.concatenate([[0], np.cumsum(count)])
    place = ((scrambled >> np.uint64(32)) * count[owner].astype(np.uint64)) >> np.uint64(32)
    cell = first[owner] + place.astype(np.int64)
    bits = np.zeros(first[-1], dtype=np.uint64)
    np.bitwise_xor.at(bits, cell, textscan.mix(scrambled))
    held = np.bincount(cell, minlength=first[-1])
    filled = np.flatnonzero(held)
    text = np.searchsorted(first, filled, side="right") - 1
    telling = (held[filled] > 2) | (count[text] < _MANY_BLOCKS)
    filled, text = filled[telling], text[telling]
    block = (filled - first[text]) + (band[text] << 40) + (deal << 56)
    return (textscan.mix(bits[filled] ^ textscan.mix(block.astype(np.uint64))), text,
            np.bincount(text, minlength=len(count)))


def _all_blocks(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Block keys of every text in its own size band and the next, and the text of each key."""
    sizes = np.diff(first)
    edges = size_bands(int(sizes.max(initial=1)), percent)
    home = np.searchsorted(edges, np.maximum(sizes, 1), side="right") - 1
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    keys, texts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for band in (home, home + 1):
        differing = 2 * (edges[band + 1] - 1) * (100 - percent) // (100 + percent)
        left = np.flatnonzero(sizes)
        for deal in range(_DEALS):
            if not len(left):
                break
            owner = np.repeat(np.arange(len(left)), sizes[left])
            mine = np.isin(text_of, left) if deal else slice(None)
            found, text, filled = _blocks(values[mine], owner, band[left], differing[left] + 1, deal)
            keys.append(found)
            texts.append(left[text])
            left = left[(filled <= differing[left]) & (differing[left] < _FEW_BLOCKS)]
    return np.concatenate(keys), np.concatenate(texts)


def _folded(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sketches of ``FOLDED`` bits, in words of 64."""
    scrambled = textscan.mix(values.astype(np.uint64))
    words = FOLDED // 64
    sketch = np.zeros((len(first) - 1) * words, dtype=np.uint64)
    word = np.repeat(np.arange(len(first) - 1), np.diff(first)) * words
    word += ((scrambled >> np.uint64(8)) % np.uint64(words)).astype(np.int64)
    np.bitwise_xor.at(sketch, word, np.uint64(1) << (scrambled & np.uint64(63)))
    return sketch


def _sketches(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            values, first = shingle_sets(chunk, width)
            keys, texts = _all_blocks(values, first, percent)
            keys = keys[np.argsort(texts, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=len(chunk)))])
            folds = np.arange(len(chunk) + 1) * (FOLDED // 64)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0), chunk.rows.column(1), pa.array(np.diff(first)),
                 pa.array(set_names(values, first)),
                 pa.ListArray.from_arrays(pa.array(folds.astype(np.int32)),
                                          pa.array(textscan.as_long(_folded(values, first)))),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                          pa.array(textscan.as_long(keys)))],
                names=["doc_id", "text_key__", "n_shingles", "set_name", "bits", "blocks"])
    return run


def _likely(nodes: DataFrame, percent: int) -> Callable[[DataFrame], DataFrame]:
    """A filter of pairs (a, b) by size and by how many bits of their sketches differ."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col("bits").alias(f"bits_{name}"))

    def filtered(pairs: DataFrame) -> DataFrame:
        differing = F.aggregate(
            F.zip_with("bits_a", "bits_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
            F.lit(0), lambda total, bits: total + bits)
        return (pairs.join(side("a"), "a").join(side("b"), "b")
                .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                .where((100 + percent) * differing
                       <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                .select("a", "b"))
    return filtered


def join_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` it is linked to.

    Two documents are linked, directly or through others, if their distinct
    runs of ``shingle_words`` words, A-Z in lower case, have ``percent`` per
    cent of their joint set in common. A text with fewer words is one run.
    Null and blank texts have none and stand alone, as do rows without
    ``doc_id``, whose ``component_id`` is null. Rows that share a ``doc_id``
    are one document. Columns named like the new ones are replaced. A task
    needs about 60 times the bytes of its longest text.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rest = with_row_key(without(docs, "n_shingles", "component_id"))
    sketched = store(rest.select("doc_id", "text_key__", "text").mapInArrow(
        _sketches(shingle_words, percent),
        f"doc_id {id_type}, text_key__ bigint, n_shingles bigint, set_name bigint, "
        "bits array<bigint>, blocks array<bigint>"), "parity_sketches")
    # Documents with the same set are one node; their sketches are equal too.
    nodes = store(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
                  .groupBy("n_shingles", "set_name").agg(
                      F.min("doc_id").alias("node"), F.first("bits").alias("bits")), "parity_nodes")
    blocks = (sketched.select(F.col("doc_id").alias("node"), "set_name", "blocks")
              .join(nodes.select("node", "set_name"), ["node", "set_name"])
              .select("node", F.explode("blocks").alias("list")))
    shared = store(blocks.groupBy("list").agg(F.count("*").alias("holders"))
                   .where("holders > 1"), "shared_blocks")
    # The head of a list is the document with the most company in all its lists.
    members = store(blocks.join(shared, "list").select(
        "list", "node", F.sum("holders").over(Window.partitionBy("node")).alias("fame")), "members")
    heads = members.groupBy("list").agg(F.max(F.struct("fame", "node"))["node"].alias("a"))
    lists = store(members.join(heads, "list").where("a != node")
                  .select("list", "a", F.col("node").alias("b")), "headed_lists")
    groups = similar_groups(lists, docs, shingle_words, percent, _likely(nodes, percent))
    return label_documents(rest, sketched, nodes, groups)
