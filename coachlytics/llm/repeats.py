"""Finding equal stretches of text by sorting them across the cluster.

Suffixes are rows of their leading tokens (``lead``, ``next``: hashes of a
stretch's two halves) and their place (``doc_id``, ``start``). Spark samples
splitters and range-partitions the rows, so even the rows of one very common
stretch spread over several buckets. Each bucket is sorted on its own, and
neighbours are compared, across the buckets' boundaries too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm.work import store, with_row_key

ROWS = "lead bigint, next bigint, doc_id bigint, start int, size int"


def rows(lead, next_, ids, start, size) -> pa.RecordBatch:
    """A batch of suffixes in the layout of ``ROWS``."""
    return pa.RecordBatch.from_arrays(
        [pa.array(lead.view(np.int64)), pa.array(next_.view(np.int64)), ids,
         pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))],
        names=["lead", "next", "doc_id", "start", "size"])


def multikey_sort(columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted order of rows of tokens, and per column where a new prefix begins.

    Each column only reorders rows that are still tied in all columns before
    it, as multikey quicksort does.
    """
    order = np.argsort(columns[0], kind="quicksort")
    new = np.ones(len(order), dtype=bool)
    new[1:] = columns[0][order][1:] != columns[0][order][:-1]
    begins = [new]
    for column in columns[1:]:
        alone = new & np.append(new[1:], True)
        tied = np.flatnonzero(~alone)
        part = order[tied]
        order[tied] = part[np.lexsort((column[part], np.cumsum(new)[tied]))]
        values = column[order]
        new = new.copy()
        new[1:] |= values[1:] != values[:-1]
        begins.append(new)
    return order, begins


def group_sizes(begin: np.ndarray) -> np.ndarray:
    """For each sorted row, the number of rows in its group."""
    at = np.flatnonzero(begin)
    sizes = np.diff(np.append(at, len(begin)))
    return np.repeat(sizes, sizes)


def at_edge(begin: np.ndarray) -> np.ndarray:
    """True for rows of a bucket's first and last group, which may go on in other buckets."""
    group = np.cumsum(begin)
    return (group == 1) | (group == group[-1])


def sorted_buckets(suffixes: DataFrame, judge: Callable, schema: str = ROWS) -> DataFrame:
    """Range-partition ``suffixes`` and give each sorted bucket to ``judge``.

    ``judge(table, begins)`` gets the sorted rows as a dict of arrays and where
    new values of lead, next, doc_id and start begin, and returns the columns of
    ``schema``. A bucket is one shuffle partition and is held in memory, so
    ``spark.sql.shuffle.partitions`` has to grow with the input.
    """
    names = ["lead", "next", "doc_id", "start", "size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        columns = {n: table.column(n).to_numpy() for n in names}
        order, begins = multikey_sort([columns[n] for n in names[:4]])
        result = judge({n: c[order] for n, c in columns.items()}, begins)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in result.values()],
                                         names=list(result))

    return suffixes.repartitionByRange("lead", "next", "doc_id").mapInArrow(run, schema)


def repeated(suffixes: DataFrame) -> DataFrame:
    """Places of suffixes whose ``lead`` occurs more than once.

    Groups at a bucket's edge are kept unseen: this only narrows down what is
    compared exactly later.
    """
    def judge(table: dict, begins: list) -> dict:
        keep = (group_sizes(begins[0]) > 1) | at_edge(begins[0])
        return {n: table[n][keep] for n in ("doc_id", "start")}
    return sorted_buckets(suffixes, judge, "doc_id bigint, start int")


def with_earlier_copy(suffixes: DataFrame, other_document: bool) -> DataFrame:
    """Places of suffixes that also start earlier: in a smaller ``doc_id``, or, unless
    ``other_document``, further up in the same one.
    """
    def judge(table: dict, begins: list) -> dict:
        group, ids = begins[1], table["doc_id"]
        head = np.flatnonzero(group)[np.cumsum(group) - 1]
        later = ids > ids[head]
        if not other_document:
            later |= table["start"] > table["start"][head]
        kind = np.where(later, 0, 2)
        # Undecided: the bucket's first suffix may have copies in the bucket before.
        kind[~later & (np.cumsum(group) == 1)] = 1
        keep = kind < 2
        out = {n: table[n][keep] for n in ("lead", "next", "doc_id", "start")}
        out["kind"] = kind[keep].astype(np.int32)
        last = head[-1:]  # what the next bucket's first suffix is compared with
        out = {n: np.append(v, table[n][last] if n in table else np.int32(2)).astype(v.dtype)
               for n, v in out.items()}
        return out

    found = store(sorted_buckets(suffixes, judge, "lead bigint, next bigint, doc_id bigint, "
                                                  "start int, kind int"), "suffix_copies")
    ends = (found.where("kind = 2").groupBy("lead", "next")
            .agg(F.min("doc_id").alias("first_id")))
    crossing = (found.where("kind = 1").join(ends, ["lead", "next"])
                .where("first_id < doc_id").select("doc_id", "start"))
    return found.where("kind = 0").select("doc_id", "start").union(crossing)


def one_text_each(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that can be told apart by their ``doc_id``.

    Leaves out rows without an id or a text, and ids that stand for several texts.
    """
    keyed = with_row_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .where("doc_id IS NOT NULL AND text IS NOT NULL"))
    unclear = store(keyed.groupBy("doc_id").agg(F.min("text_key__").alias("a"),
                                                F.max("text_key__").alias("b"))
                    .where("a != b").select("doc_id"), "unclear_ids")
    return keyed.drop("text_key__").join(unclear, "doc_id", "left_anti")
