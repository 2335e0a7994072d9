"""How far the word use of sources departs from each other and from their language.

For every language, each source has a column of term probabilities over the
same vocabulary. Most terms are rare, so columns hold few distinct values:
the vocabulary is reordered to bring equal counts together, each column is
kept as runs, and two columns are compared run by run instead of term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlytics.llm import textscan
from coachlytics.llm.work import store

# Terms are runs of letters: anything but ASCII digits, punctuation, space and controls.
LETTERS = textscan.byte_class([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
# Distinct columns of the vocabulary that one task compares at a time.
CELLS = 20_000
_CHUNK_BYTES = 1 << 20
_HELD_ROWS = 1 << 19


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts per language, source and term, added up within the task."""
    held, rows = [], 0
    for counts in _counts_by_chunk(batches):
        held.append(counts)
        rows += len(counts)
        if rows > _HELD_ROWS:
            held = [_added_up(held)]
            rows = len(held[0])
            if rows > _HELD_ROWS // 2:
                yield from held.pop().to_batches()
                rows = 0
    if held:
        yield from _added_up(held).to_batches()


def _added_up(tables: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    found = pa.concat_tables(tables).group_by(keys).aggregate([("count", "sum"), ("texts", "sum")])
    return found.select([*keys, "count_sum", "texts_sum"]).rename_columns(tables[0].column_names)


def _counts_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for chunk in textscan.chunks(batches, "text", _CHUNK_BYTES):
        data = textscan.ascii_lower(chunk.data)
        words = textscan.find_words(data, chunk.offsets, LETTERS)
        names = chunk.rows.select(["lang", "source"])
        groups = {name: i for i, name in enumerate(
            dict.fromkeys(zip(*[c.to_pylist() for c in names.columns], strict=True)))}
        group = np.array([groups[name] for name in
                          zip(*[c.to_pylist() for c in names.columns], strict=True)])
        hashes = textscan.SpanHasher(data).spans(words.starts, words.ends)
        text = words.text_of
        # Once per text, then once per language and source.
        _, at, count = np.unique(textscan.mix(hashes + textscan.mix(text.astype(np.uint64))),
                                 return_index=True, return_counts=True)
        of = group[text[at]]
        _, first, term = np.unique(textscan.mix(hashes[at] + textscan.mix(of.astype(np.uint64))),
                                   return_index=True, return_inverse=True)
        owners = pa.array(of[first])
        langs, sources = zip(*groups, strict=True)
        yield pa.Table.from_arrays(
            [pa.array(langs, pa.string()).take(owners), pa.array(sources, pa.string()).take(owners),
             _cut_out(data, words.starts[at[first]], words.ends[at[first]]),
             pa.array(np.bincount(term, count, len(first)).astype(np.int64)),
             pa.array(np.bincount(term, minlength=len(first)))],
            names=["lang", "source", "term", "count", "texts"])


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings at these spans of ``data``."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])).cast(pa.string())


def _probability(count, total, divide):
    """Smoothed share of ``count`` in billionths, rounded down, plus one; for columns and arrays.

    ``total`` includes one for each term. Three decimals at a time keep the
    division exact in 64 bits for totals up to nine quadrillion.
    """
    rest, share = count + 1, 0
    for _ in range(3):
        rest = rest * 1000
        share = divide(rest, total) + share * 1000
        rest = rest % total
    return share + 1


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _runs(column: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))


def _compared(key: tuple, cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every ordered pair of sources over some distinct columns of the vocabulary."""
    names = sources["source"].to_pylist()
    row = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), len(cells)), dtype=np.int64)
    held = cells["held"].combine_chunks()
    entries = held.flatten()
    cell = np.repeat(np.arange(len(cells)), np.diff(held.offsets.to_numpy()))
    source = np.array([row[s] for s in entries.field("source").to_pylist()], dtype=np.int64)
    counts[source, cell] = entries.field("count").to_numpy()
    columns = _probability(counts, sources["total"].to_numpy()[:, None], np.floor_divide)
    # Sorting by the columns with the fewest values first leaves the fewest runs.
    varied = np.argsort([-len(np.unique(c)) for c in columns], kind="stable")
    order = np.lexsort(columns[varied]) if len(cells) else np.empty(0, dtype=np.int64)
    columns = columns[:, order]
    before = np.concatenate([[0], np.cumsum(cells["terms"].to_numpy()[order])])
    runs = [_runs(c) for c in columns] if len(cells) else [order] * len(names)
    found = []
    for i, one in enumerate(names):
        for j, other in enumerate(names):
            if i != j:
                starts = np.union1d(runs[i], runs[j])
                lengths = np.diff(before[np.append(starts, len(cells))])
                p, q = columns[i, starts], columns[j, starts]
                found.append((one, other, int(((p - q) ** 2 // q * lengths).sum())))
    ones, others, values = zip(*found, strict=True) if found else ((), (), ())
    lang = key[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(found), pa.string()),
                     "source": pa.array(ones, pa.string()), "item": pa.array(others, pa.string()),
                     "value": pa.array(values, pa.int64())})


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Ranked divergences of each (``lang``, ``source``) group of documents.

    A language's vocabulary are its terms (letters, A-Z in lower case) found
    in ``min_docs`` of its documents. With p and q in billionths, a term adds
    (p - q)^2 / q, rounded down. Rows of part ``pair`` compare the group with
    each other source of its language over all terms; rows of part ``term``
    name the ``top_terms`` terms it uses most above its language's average.
    ``rank`` counts from 1 per group and part, by falling ``value``, then item.

    Null texts, languages and sources count as empty. Without documents there
    are no rows; without vocabulary all pairs have value 0. A task holds the
    columns of ``CELLS`` terms for all sources of one language.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt by term, so that adding up, choosing the vocabulary and gathering its columns is one shuffle.
    counts = (docs.mapInArrow(
        _term_counts, "lang string, source string, term string, count bigint, texts bigint")
        .repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("texts").alias("texts")))
    kept = store(counts.groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "count"))).alias("held"),
        F.sum("count").alias("in_lang"), F.sum("texts").alias("texts"))
        .where(F.col("texts") >= min_docs).drop("texts"), "vocabulary")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    used = kept.select("lang", "term", "in_lang", F.inline("held"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = store(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
        .select("lang", "source", "terms", (F.col("total") + F.col("terms")).alias("total"),
                (F.col("lang_total") + F.col("terms")).alias("lang_total")), "source_groups")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _probability(F.col("count"), F.col("total"), _div).alias("p"),
        _probability(F.col("in_lang"), F.col("lang_total"), _div).alias("q"))

    # Terms with the same count in every source are one cell, however many they are.
    cells = store(kept.groupBy("lang", "held").agg(F.count("*").alias("terms")), "vocabulary_cells")
    blocks = cells.count() // CELLS + 1
    block = F.pmod(F.xxhash64("held"), F.lit(blocks)).alias("block")
    every = groups.where("terms > 0").select(
        "lang", "source", "total",
        F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    parts = (cells.select("lang", "held", "terms", block).groupBy("lang", "block")
             .cogroup(every.groupBy("lang", "block"))
             .applyInArrow(_compared, "lang string, source string, item string, value bigint"))
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])
             .withColumn("part", F.lit("pair")))
    excess = F.col("p") - F.col("q")
    terms = shares.where("p > q").select(
        "lang", "source", F.col("term").alias("item"),
        _div(excess * excess, F.col("q")).alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select(
        "lang", "source", "part", "item", "value", "rank")
