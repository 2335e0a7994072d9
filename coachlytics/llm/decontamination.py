"""Finding benchmark passages in training documents by winnowing.

Both sides are reduced to fingerprints: of each window's word k-grams only
the one with the smallest hash is kept, so a shared window always shares
its fingerprint, and few k-grams travel. Documents whose fingerprints meet
the benchmark's are read again; around each hit the whole windows are
compared word by word, which leaves no false matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from coachlytics.llm import textscan
from coachlytics.llm.textscan import Chunk, Words
from coachlytics.llm.work import attach, sha256, store, with_row_key, without

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
WORD_BYTES = textscan.byte_class([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def _words(chunk: Chunk) -> tuple[np.ndarray, Words, np.ndarray]:
    data = textscan.ascii_lower(chunk.data)
    words = textscan.find_words(data, chunk.offsets, WORD_BYTES)
    return data, words, textscan.SpanHasher(data).spans(words.starts, words.ends)


def _fingerprints(words: Words, hashes: np.ndarray, length: int):
    """For windows of ``length`` words: their starts, the place of their fingerprint, all hashes."""
    gram = (length + 1) // 2
    grams = textscan.window_hashes(hashes, gram)
    starts = np.flatnonzero(textscan.windows_within(words, length))
    lowest = textscan.lowest_in_window(grams, length - gram + 1)
    return starts, lowest[starts], grams


def _window_text(data: np.ndarray, words: Words, start: int, length: int) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(
        words.starts[start:start + length], words.ends[start:start + length], strict=True))


def _benchmark_windows(width: int):
    """Every window of every item: ``width`` words, or the whole item if it has fewer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            data, words, hashes = _words(chunk)
            texts, lengths, prints, items = [], [], [], []
            for length in sorted({min(width, int(n)) for n in words.counts if n}):
                starts, places, grams = _fingerprints(words, hashes, length)
                owner = words.text_of[starts]
                fits = np.minimum(words.counts, width)[owner] == length
                for start, place, item in zip(starts[fits], places[fits], owner[fits], strict=True):
                    texts.append(_window_text(data, words, start, length))
                    lengths.append(length)
                    prints.append(grams[place])
                    items.append(item)
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column(0).take(pa.array(items, pa.int64())),
                 pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lengths, pa.int32()),
                 pa.array(textscan.as_long(np.array(prints, dtype=np.uint64)))],
                names=["item_id", "window", "length", "print"])
    return run


def _document_prints(lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            _, words, hashes = _words(chunk)
            for length in lengths:
                _, places, grams = _fingerprints(words, hashes, length)
                places = np.unique(places)
                owner = pa.array(words.text_of[places])
                yield pa.RecordBatch.from_arrays(
                    [chunk.rows.column(0).take(owner), chunk.rows.column(1).take(owner),
                     pa.array((places - words.first[words.text_of[places]]).astype(np.int32)),
                     pa.array(textscan.as_long(grams[places]))],
                    names=["doc_id", "text_key__", "place", "print"])
    return run


def _windows_at_hits(lengths: list[int]):
    """The windows of each document whose fingerprint is among its hits, word for word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text", max_bytes=1 << 17):
            data, words, hashes = _words(chunk)
            hit = np.zeros(len(words.starts), dtype=bool)
            places = chunk.rows.column("places")
            hit[places.flatten().to_numpy(zero_copy_only=False)
                + np.repeat(words.first[:-1], places.value_lengths().to_numpy())] = True
            for length in lengths:
                starts, lowest, _ = _fingerprints(words, hashes, length)
                starts = starts[hit[lowest]]
                owner = words.text_of[starts]
                yield pa.RecordBatch.from_arrays(
                    [chunk.rows.column(0).take(pa.array(owner)),
                     chunk.rows.column(1).take(pa.array(owner)),
                     pa.array((starts - words.first[owner]).astype(np.int32)),
                     pa.array(np.full(len(starts), length, dtype=np.int32)),
                     pa.array([_window_text(data, words, s, length) for s in starts],
                              pa.binary()).cast(pa.string())],
                    names=["doc_id", "text_key__", "start", "length", "window"])
    return run


def _count_words(texts: pa.Array) -> pa.Array:
    rows = pa.RecordBatch.from_arrays([texts], names=["text"])
    return textscan.count_words(rows, WORD_BYTES, lower=True)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Mark the words of ``docs`` that lie in a passage of ``benchmark``.

    A passage is a window of ``width`` consecutive words of an item, or a
    whole item of fewer words; words are compared with A-Z in lower case and
    whatever punctuation stands between them. ``benchmark`` has ``item_id``
    and ``text``.

    Returns ``docs`` with ``n_words``, ``n_hit`` (words inside a passage) and
    ``items``, the ids of the items found, sorted as strings. Null and empty
    texts have no words and match nothing; an item without ``item_id`` marks
    words but is not listed. Rows that repeat an id are judged each by its own
    text. Columns named like the new ones are replaced.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = store(benchmark.select("item_id", "text").mapInArrow(
        _benchmark_windows(width),
        f"item_id {item_type}, window string, length int, print bigint").distinct(),
        "benchmark_windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # 1 to width
    rest = with_row_key(without(docs, "n_words", "n_hit", "items"))
    keyed = rest.select("doc_id", "text_key__", "text")
    key = f"doc_id {id_type}, text_key__ bigint"
    # Spark broadcasts the stored fingerprints if their size allows, and shuffles otherwise.
    prints = store(windows.select("print").distinct(), "benchmark_prints")
    hits = store(keyed.select("doc_id", "text_key__", "text")
                 .mapInArrow(_document_prints(lengths), f"{key}, place int, print bigint")
                 .join(prints, "print", "left_semi")
                 .groupBy("doc_id", "text_key__").agg(F.collect_set("place").alias("places")),
                 "benchmark_hits")
    near = (attach(keyed, hits).where(F.col("places").isNotNull())
            .dropDuplicates(["doc_id", "text_key__"])
            .mapInArrow(_windows_at_hits(lengths), f"{key}, start int, length int, window string"))
    texts = store(windows.select("window").distinct(), "benchmark_texts")
    found = store(near.join(texts, "window"), "benchmark_matches")

    # Spans in order of their start: each adds the words beyond the end of those before it.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["start"] + s["length"]
                                   - F.greatest(acc["end"], s["start"]))).alias("n"),
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end")),
        lambda acc: acc["n"].cast("long"))
    by_row = (found.groupBy("doc_id", "text_key__")
              .agg(F.collect_set(F.struct("start", "length")).alias("spans"))
              .select("doc_id", "text_key__", covered.alias("n_hit")))
    items = (found.select("doc_id", "text_key__", "window").distinct()
             .join(windows.select("window", "item_id"), "window")
             .groupBy("doc_id", "text_key__")
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (attach(attach(rest.withColumn("n_words", F.arrow_udf(_count_words, LongType())("text")), by_row), items)
            .drop("text_key__")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))))


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document: words, words inside a benchmark passage, and which items were found."""
    found = find_contamination(docs.select("doc_id", "text"), benchmark, width)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
