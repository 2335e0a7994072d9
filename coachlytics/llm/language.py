"""Language identification: naive Bayes over hashed character trigrams.

Trigrams are counted per language on Spark and summed into one table of
languages times buckets, whose size does not depend on the corpus. Its
log-probabilities go to all tasks, which score texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm import textscan
from coachlytics.llm.textscan import Chunk
from coachlytics.llm.work import schema_text, without

BUCKETS = 1 << 14
_LAST_LETTER = 0x323AF


def _letter_table() -> np.ndarray:
    """Lower-case code point for every letter, and a space for everything else."""
    table = np.full(_LAST_LETTER + 2, 32, dtype=np.uint32)
    for code in range(_LAST_LETTER + 1):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _trigrams(chunk: Chunk, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams around each letter, and where each text's begin."""
    codes = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    chars = np.zeros(len(chunk.data) + 1, dtype=np.int64)
    np.cumsum((chunk.data & 0xC0) != 0x80, out=chars[1:])
    bounds = chars[chunk.offsets]
    # A space before and after each text keeps trigrams inside it.
    spaced = np.full(len(codes) + len(chunk) + 1, 32, dtype=np.uint64)
    shift = np.repeat(np.arange(1, len(chunk) + 1), np.diff(bounds))
    spaced[np.arange(len(codes)) + shift] = letters[np.minimum(codes, _LAST_LETTER + 1)]
    at = np.flatnonzero(spaced != 32)
    packed = spaced[at - 1] | spaced[at] << np.uint64(21) | spaced[at + 1] << np.uint64(42)
    buckets = (textscan.mix(packed) >> np.uint64(50)).astype(np.int64)
    return buckets, np.searchsorted(at, bounds + np.arange(len(chunk) + 1))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, counts = _letter_table(), {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, row in counts.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(row[used])],
                names=["lang", "bucket", "n"])
        counts.clear()

    for chunk in textscan.chunks(batches, "text"):
        buckets, first = _trigrams(chunk, letters)
        langs = np.array(chunk.rows.column(1).to_pylist(), dtype=object)
        text = np.repeat(np.arange(len(chunk)), np.diff(first))
        for lang in set(langs):
            own = np.bincount(buckets[(langs == lang)[text]], minlength=BUCKETS)
            counts[lang] = counts.get(lang, 0) + own
        if len(counts) > 256:
            yield from flush()
    yield from flush()


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per bucket, from all rows with ``text`` and ``lang``.

    Every language weighs the same beforehand. Rows without a language or a
    text teach nothing.
    """
    rows = (labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(_count_trigrams, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(names), BUCKETS))
    index = {name: i for i, name in enumerate(names)}
    counts[[index[x] for x in rows.column("lang").to_pylist()],
           rows.column("bucket").to_numpy().astype(np.int64)] = rows.column("n").to_numpy()
    smoothed = counts + 0.5
    return names, np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _predict(names: list[str], log_probability: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letter_table()
        for chunk in textscan.chunks(batches, "text"):
            buckets, first = _trigrams(chunk, letters)
            totals = np.zeros((max(len(names), 1), len(chunk)))
            for i, row in enumerate(log_probability):
                sums = np.concatenate([[0.0], np.cumsum(row[buckets])])
                totals[i] = sums[first[1:]] - sums[first[:-1]]
            best = totals.argmax(axis=0)
            score = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
            known = (np.diff(first) > 0) & (len(names) > 0)
            yield textscan.with_columns(chunk.rows, {
                "lang_pred": pa.array([names[b] if k else "und"
                                       for b, k in zip(best, known, strict=True)], pa.string()),
                "score": pa.array(np.where(known, score, 0.0))})
    return run


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability among the known languages.

    Only ``text`` is looked at. A text without a letter, a null text, or a model
    that has seen no language gives ``und`` with score 0. Columns named like the
    new ones are replaced.
    """
    rest = without(docs, "lang_pred", "score")
    return rest.mapInArrow(_predict(*model),
                           f"{schema_text(rest)}, lang_pred string, score double")


def language_report(docs: DataFrame) -> DataFrame:
    """Per document its predicted language; a quarter of the documents is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2,
                          F.lit(True))
    model = train(docs.where(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
