"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its
smallest hashes. Two similar documents retain long common runs of them, so
the inverted lists are kept per pair of neighbouring retained values: far
shorter than lists of single values, where common phrases would gather
everybody. In each list everyone meets its head, and ``near_groups`` finds the
pairs that this leaves open. Pairs are filtered by the similarity that their
joined sketches estimate, and links are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlytics.llm import textscan
from coachlytics.llm.near_groups import (
    label_documents, set_names, shingle_sets, similar_groups)
from coachlytics.llm.work import store, with_row_key, without

SKETCH = 48
# How often a pair just at the limit may be lost by what is left out before the comparison.
_RARE = 1e-7
# Two documents at the limit of 80 % share 30 of their 47 runs on average if one contains the
# other, and more otherwise. They share 6 or fewer, as many as this share lets each leave out,
# twice in a hundred million pairs.
_SURE_SHARE = 0.15
_EVERYTHING = (1 << 63) - 1


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            values, first = shingle_sets(chunk, width)
            count = np.diff(first)
            retained = np.minimum(count, SKETCH)
            at = np.repeat(first[:-1] - np.cumsum(retained) + retained, retained)
            sketch = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(retained)]).astype(np.int32)),
                pa.array(values[at + np.arange(retained.sum())]))
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0), chunk.rows.column(1), pa.array(count),
                 pa.array(set_names(values, first)), sketch],
                names=["doc_id", "text_key__", "n_shingles", "set_name", "sketch"])
    return run


def _estimate() -> Column:
    """Similarity of two sets from what both sketches retain below where the shorter one ends."""
    def reach(side: str) -> Column:
        return F.when(F.col(f"n_{side}") > SKETCH, F.array_max(f"sketch_{side}")).otherwise(
            F.lit(_EVERYTHING))
    end = F.least(reach("a"), reach("b"))
    common = F.size(F.array_intersect("sketch_a", "sketch_b"))
    below = [F.size(F.filter(f"sketch_{side}", lambda value: value <= F.col("end__")))
             for side in "ab"]
    return end, common / (below[0] + below[1] - common)


def _least_estimate(limit: float) -> float:
    """The estimate that two sets of similarity ``limit`` fall below less often than ``_RARE``."""
    below = 0.0
    for common in range(SKETCH):
        below += math.comb(SKETCH, common) * limit**common * (1 - limit)**(SKETCH - common)
        if below >= _RARE:
            return common / SKETCH
    return 1.0


def _likely(sets: DataFrame, percent: int) -> Callable[[DataFrame], DataFrame]:
    """A filter of pairs (a, b) by size and by the estimate from their sketches."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                           F.col("sketch").alias(f"sketch_{name}"))

    def filtered(pairs: DataFrame) -> DataFrame:
        end, estimate = _estimate()
        return (pairs.join(side("a"), "a").join(side("b"), "b")
                .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
                .withColumn("end__", end).where(estimate >= _least_estimate(percent / 100))
                .select("a", "b"))
    return filtered


def _rare_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """The inverted lists (``run``, ``node``, ``fame``) in which every similar pair still meets.

    Similar documents share many runs, so each can leave out its most common
    ones, as many as the pair is sure to share less one: the rarest shared run
    is never among them. That empties the lists of phrases that many unrelated
    documents hold. ``fame`` adds up the sizes of a document's lists: in a group
    of near copies it is highest for the text that the others depart from least.
    """
    runs = F.expr("transform(sequence(1, size(sketch) - 1), i -> xxhash64(sketch[i-1], sketch[i]))")
    lists = store(nodes.where("n_shingles > 1")
                  .select("node", F.size("sketch").alias("retained"), F.explode(runs).alias("run")),
                  "inverted_lists")
    counts = store(lists.groupBy("run").count().where("count > 1"), "list_sizes")
    by_size = Window.partitionBy("node").orderBy(F.desc("count"), F.desc("run"))
    spare = F.floor(F.col("retained") * (_SURE_SHARE if percent >= 80 else 0)) - 1
    return store(lists.join(counts, "run").withColumn("place", F.row_number().over(by_size))
                 .withColumn("fame", F.sum("count").over(Window.partitionBy("node")))
                 .where(F.col("place") > spare).select("run", "node", "fame"), "rare_lists")


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    A document's set holds its distinct runs of ``shingle_words`` words, A-Z in
    lower case, or all its words if it has fewer. Two documents are linked when
    at least ``percent`` per cent of their joint set is common to both.

    Returns ``docs`` with ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group. Null and blank texts have no shingles and stand
    alone, as do rows without ``doc_id``, whose ``component_id`` is null. Rows
    that share a ``doc_id`` are one document. Columns named like the new ones
    are replaced.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rest = with_row_key(without(docs, "n_shingles", "component_id"))
    sketched = store(rest.select("doc_id", "text_key__", "text").mapInArrow(
        _sketches(shingle_words), f"doc_id {id_type}, text_key__ bigint, n_shingles bigint, "
                                  "set_name bigint, sketch array<bigint>"), "sketches")
    # Documents with the same set are one node, so groups of copies weigh no more than one text.
    filled = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = store(filled.groupBy("n_shingles", "set_name").agg(
        F.min("doc_id").alias("node"), F.min("sketch").alias("sketch")), "shingle_nodes")

    shared = _rare_lists(nodes, percent)
    head = F.max(F.struct("fame", "node"))["node"]
    heads = store(shared.groupBy("run").agg(head.alias("a")), "list_heads")
    lists = store(shared.join(heads, "run").where("a != node")
                  .select(F.col("run").alias("list"), "a", F.col("node").alias("b")), "headed_lists")
    groups = similar_groups(lists, docs, shingle_words, percent, _likely(nodes, percent))

    return label_documents(rest, sketched, nodes, groups)
