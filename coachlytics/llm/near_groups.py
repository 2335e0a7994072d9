"""Groups of documents whose shingle sets are similar, without comparing a group's every pair.

An operator's own sketches say which documents *meet*: in each list of
documents with a sketch value in common, everybody meets the list's head.
Links confirmed there join most of a large group at once. What is left open
are pairs that met the same head and aren't joined yet. Both differ from the
head in known shingles, so they can only be alike if they share some of these
*deviations*; ordering them by how rare they are and looking at a bounded
first part of each finds every such pair, and hardly any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from coachlytics.llm import textscan
from coachlytics.llm.components import connected_components
from coachlytics.llm.textscan import SPACE_SEPARATED, Chunk
from coachlytics.llm.work import attach, store


def shingle_sets(chunk: Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending within each text, and where each text's begin."""
    data = textscan.ascii_lower(chunk.data)
    words = textscan.find_words(data, chunk.offsets, SPACE_SEPARATED)
    hashes = textscan.SpanHasher(data).spans(words.starts, words.ends)
    values, owners = [], []
    for length in range(1, width + 1):
        grams = textscan.window_hashes(hashes, length)
        at = np.flatnonzero(textscan.windows_within(words, length))
        if length < width:  # a text of fewer words is one shingle
            at = at[words.counts[words.text_of[at]] == length]
        values.append(grams[at] >> np.uint64(1))
        owners.append(words.text_of[at])
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value.astype(np.int64), np.searchsorted(owner, np.arange(len(chunk) + 1))


def set_names(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per set, the sum of its scrambled members, whatever their order."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(textscan.mix(values.astype(np.uint64) + np.uint64(1)), out=total[1:])
    return textscan.as_long(total[first[1:]] - total[first[:-1]])


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            values, first = shingle_sets(chunk, width)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))],
                names=["doc_id", "members"])
    return run


def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    """Members that two ascending sets share."""
    return pa.array([len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(),
                                        assume_unique=True)) for x, y in zip(a, b, strict=True)],
                    pa.int64())


def _sets_of(wanted: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The full shingle set, ``members``, of each document that ``wanted`` names."""
    wanted = store(wanted.distinct(), "wanted_documents")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return store(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        _full_sets(width), f"doc_id {id_type}, members array<bigint>"), "shingle_sets")


def _side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("doc_id").alias(name), F.col("members").alias(f"set_{name}"))


def _confirmed(likely: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full sets are similar enough."""
    likely = store(likely, "likely_pairs")
    sets = _sets_of(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")), docs, width)
    both = (likely.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
            .withColumn("common", F.arrow_udf(_common, LongType())("set_a", "set_b")))
    return store(both.where(100 * F.col("common")
                            >= percent * (F.size("set_a") + F.size("set_b") - F.col("common")))
                 .select("a", "b").distinct(), "near_links")


def _deviations(mates: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``mates`` with ``changes``, the members that only the head ``a`` or only ``b`` has."""
    sets = _sets_of(mates.select(F.col("a").alias("doc_id")).union(mates.select("b")), docs, width)
    changes = F.concat(F.array_except("set_b", "set_a"), F.array_except("set_a", "set_b"))
    return store(mates.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
                 .select(*mates.columns, changes.alias("changes"),
                         *[F.size(f"set_{name}").cast("long").alias(f"n_{name}") for name in "ab"])
                 .withColumn("n_changes", F.size("changes").cast("long")), "deviations")


def _open_pairs(lists: DataFrame, groups: DataFrame, docs: DataFrame, width: int,
                percent: int) -> DataFrame:
    """Pairs that share a list, are in different groups and may still be similar.

    With x and y two sets, p the head's and x/p the members in one of the two
    only, x and y are similar if x/y holds at most (100 - percent) / (100 +
    percent) of their added sizes. Since x/y is also what x/p and y/p don't
    share, that is a least number of shared deviations. If each set leaves out
    as many of its most common deviations as that number less one, the rarest
    shared one stays, and its place bounds how many more can follow.
    """
    for name in "ab":
        label = groups.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
        lists = lists.join(label, name, "left").withColumn(
            f"of_{name}", F.coalesce(f"of_{name}", name))
    lists = store(lists, "labelled_lists")
    unsettled = lists.groupBy("list").agg(F.min("of_b").alias("low"), F.max("of_b").alias("high"))
    mates = store(lists.join(unsettled.where("low != high").select("list"), "list")
                  .select("a", "b", "of_a", "of_b").distinct(), "unsettled_pairs")
    found = _deviations(mates, docs, width)

    # How many deviations count: at least one of two open documents is outside the head's group.
    apart, joint = 100 - percent, 100 + percent
    outside = F.expr(f"n_b * {apart} div {percent} + 1")
    inside = F.expr(f"n_changes - ({joint} * n_changes + {apart} * (n_a - n_b)) div {2 * joint}")
    found = found.withColumn("reach", F.when(F.col("of_a") != F.col("of_b"), outside)
                             .otherwise(F.least(outside, inside)))
    each = found.select("a", "b", "of_b", "n_b", "n_changes", "reach",
                        F.explode("changes").alias("change"))
    shared = store(each.groupBy("a", "change").agg(F.count("*").alias("holders"))
                   .where("holders > 1"), "shared_deviations")
    own = Window.partitionBy("a", "b")
    listed = store(each.join(shared, ["a", "change"])
                   .withColumn("place", F.col("n_changes") - F.count("*").over(own)
                               + F.row_number().over(own.orderBy("holders", "change")))
                   .where("place <= reach").drop("holders", "reach"), "listed_deviations")
    # The largest group in a list needs no comparison with itself.
    homes = store(listed.groupBy("a", "change").agg(
        F.mode("of_b").alias("home"), F.min("of_b").alias("low"), F.max("of_b").alias("high"))
        .where("low != high").select("a", "change", "home"), "deviation_homes")

    def side(name: str, *more: str) -> DataFrame:
        return listed.join(homes, ["a", "change"]).select(
            "a", "change", *more, *[F.col(c).alias(f"{c}_{name}")
                                    for c in ("b", "of_b", "n_b", "n_changes", "place")])
    still = F.least(F.col("n_changes_x") - F.col("place_x"), F.col("n_changes_y") - F.col("place_y"))
    needed = (joint * (F.col("n_changes_x") + F.col("n_changes_y"))
              - apart * (F.col("n_b_x") + F.col("n_b_y")))
    return (side("x", "home").where("of_b_x != home").join(side("y"), ["a", "change"])
            .where((F.col("of_b_x") != F.col("of_b_y")) & (2 * joint * (still + 1) >= needed)
                   & (100 * F.least("n_b_x", "n_b_y") >= percent * F.greatest("n_b_x", "n_b_y")))
            .select(F.least("b_x", "b_y").alias("a"), F.greatest("b_x", "b_y").alias("b"))
            .distinct())


def similar_groups(lists: DataFrame, docs: DataFrame, width: int, percent: int,
                   likely: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest node, for all nodes linked to another.

    ``lists`` pairs the head ``a`` of each ``list`` with every other member
    ``b``, both by ``doc_id`` in ``docs``. ``likely`` takes distinct pairs
    ``a``, ``b`` and returns those that the operator's sketches don't rule out.
    """
    links = _confirmed(likely(lists.select("a", "b").distinct()), docs, width, percent)
    groups = connected_components(links)
    more = _confirmed(likely(_open_pairs(lists, groups, docs, width, percent)),
                      docs, width, percent)
    return connected_components(links.union(more))


def label_documents(rows: DataFrame, sketched: DataFrame, nodes: DataFrame,
                    groups: DataFrame) -> DataFrame:
    """``rows`` with ``n_shingles`` and ``component_id``, less their ``text_key__``.

    ``sketched`` has a ``set_name`` per row, and ``nodes`` the one document,
    ``node``, that stands for all with the same set in ``groups``.
    """
    by_document = (sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
                   .select("doc_id", "n_shingles", "set_name")
                   .join(nodes.select("n_shingles", "set_name", "node"), ["n_shingles", "set_name"])
                   .join(groups, "node", "left").groupBy("doc_id")
                   .agg(F.min(F.coalesce("component", "node")).alias("component_id")))
    sizes = sketched.select("doc_id", "text_key__", "n_shingles").distinct()
    return (attach(rows, sizes).drop("text_key__").join(by_document, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))
