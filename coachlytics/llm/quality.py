"""Quality rules on whole texts, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels the lines of a document:
each line's look (symbols, capitals, repetition, sentence ends...) speaks
for content or boilerplate, and neighbouring lines tend to agree. Viterbi
decoding finds the best sequence, and documents with too small a share of
content words go. The field is trained on documents labelled good or bad:
on their lines as they are, and on runs of lines from both kinds joined in one
sequence, from which it learns how boilerplate starts and ends inside a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm import textscan
from coachlytics.llm.line_spans import count_between, line_spans, solid_spans
from coachlytics.llm.textscan import SPACE_SEPARATED, Chunk
from coachlytics.llm.work import schema_text, store, without

MIN_WORDS = 50
TRAINING_DOCS = 2000
_SEGMENT = 32  # lines; training sequences are cut to this length
_SYMBOLS = b"#*$%&|<>"


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_IS_SYMBOL, _IS_UPPER = _flags(_SYMBOLS), _flags(bytes(range(65, 91)))
_IS_DIGIT, _IS_LETTER = _flags(b"0123456789"), _flags(
    bytes([*range(65, 91), *range(97, 123), *range(0xC2, 0xF5)]))  # or a character beyond ASCII
_IS_SHOUT, _IS_END = _flags(b"!?"), _flags(b".!?:;\"')")


@dataclass
class Measures:
    """Counts per text, and features and words per line."""

    counts: dict[str, np.ndarray]
    lines: np.ndarray
    line_words: np.ndarray
    first_line: np.ndarray


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True,
                                          return_counts=True)
    again = np.ones(len(keys), dtype=bool)
    again[first] = False
    return counts[inverse] > 1, again


def measure(chunk: Chunk) -> Measures:
    data, n = chunk.data, len(chunk)
    hasher = textscan.SpanHasher(data)
    words = textscan.find_words(data, chunk.offsets, SPACE_SEPARATED)
    text_salt = textscan.mix(np.arange(1, n + 1, dtype=np.uint64))

    # Words inside a three-word window that its text holds twice or more.
    whole = textscan.windows_within(words, 3)
    grams = textscan.window_hashes(hasher.spans(words.starts, words.ends), 3)[whole]
    starts3 = np.flatnonzero(whole)
    twice, _ = _repeats(grams ^ text_salt[words.text_of[starts3]])
    repeated = textscan.cover(len(words.starts), starts3[twice], starts3[twice] + 3)

    starts, ends, first = line_spans(chunk)
    text = np.repeat(np.arange(n), np.diff(first))
    word_at = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    line_words = word_at[1] - word_at[0]
    filled = np.flatnonzero(line_words)
    copies = np.zeros(len(starts), dtype=bool)
    copies[filled] = _repeats(hasher.spans(starts[filled], ends[filled])
                              ^ text_salt[text[filled]])[1]

    char = (data & 0xC0) != 0x80
    solid = char & SPACE_SEPARATED[data]
    per_text = chunk.offsets[:-1], chunk.offsets[1:]
    counts = {
        "n_words": words.counts,
        "word_chars": count_between(solid, *per_text),
        "n_symbols": count_between(_IS_SYMBOL[data], *per_text),
        "n_dup_lines": np.bincount(text[copies], minlength=n),
        "n_repeat_words": count_between(repeated, words.first[:-1], words.first[1:]),
    }

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        return count_between(flags, starts, ends) / np.maximum(of, 1)

    _, right = solid_spans(chunk, starts, ends)
    chars = count_between(solid, starts, ends)
    lines = np.stack([
        np.ones(len(starts)),
        line_words == 0,
        np.log1p(line_words) / 4,
        chars / np.maximum(line_words, 1) / 10,
        np.minimum(share(_IS_SYMBOL[data], line_words), 2),
        share(_IS_UPPER[data], count_between(_IS_LETTER[data], starts, ends)),
        share(_IS_DIGIT[data], chars),
        np.minimum(share(_IS_SHOUT[data], line_words), 2),
        _IS_END[data[right - 1]] & (line_words > 0) if len(data) else np.zeros(len(starts)),
        copies,
        count_between(repeated, *word_at) / np.maximum(line_words, 1),
    ], axis=1).astype(np.float64)
    return Measures(counts, lines, line_words, first)


def _pairwise(scores: np.ndarray, step: np.ndarray) -> np.ndarray:
    """log-sum-exp over the state before, for ``scores`` [n, 2] and transitions [2, 2]."""
    both = scores[:, :, None] + step[None]
    return np.logaddexp(both[:, 0], both[:, 1])


@dataclass
class LineField:
    """A two-label chain: 0 boilerplate, 1 content."""

    emit: np.ndarray   # features x 2
    step: np.ndarray   # label before x label after

    @classmethod
    def fit(cls, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 150,
            rate: float = 0.05, penalty: float = 1e-3) -> "LineField":
        """Maximum likelihood by gradient ascent; ``labels`` holds each sequence's label per line."""
        n, width = len(sequences), sequences[0].shape[1]
        x = np.zeros((n, _SEGMENT, width))
        there = np.zeros((n, _SEGMENT), dtype=bool)
        for i, seq in enumerate(sequences):
            x[i, :len(seq)], there[i, :len(seq)] = seq, True
        truth = np.zeros((n, _SEGMENT, 2))
        for i, of_lines in enumerate(labels):
            truth[i, np.arange(len(of_lines)), of_lines] = 1
        # Both labels weigh alike, whichever has more lines.
        lines = truth.sum(axis=1)
        weigh = (lines / np.maximum(lines.sum(axis=0), 1)).sum(axis=1) / lines.sum(axis=1) * lines.sum() / 2
        pairs = np.einsum("ntj,ntk,n->jk", truth[:, :-1], truth[:, 1:], weigh)
        total = (there * weigh[:, None]).sum()
        field = cls(np.zeros((width, 2)), np.zeros((2, 2)))
        momentum = [np.zeros_like(field.emit), np.zeros_like(field.step)]
        square = [np.zeros_like(field.emit), np.zeros_like(field.step)]
        for round_ in range(1, rounds + 1):
            score = x @ field.emit
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, _SEGMENT):
                new = _pairwise(ahead[:, t - 1], field.step) + score[:, t]
                ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
            for t in range(_SEGMENT - 2, -1, -1):
                new = _pairwise(behind[:, t + 1] + score[:, t + 1], field.step.T)
                behind[:, t] = np.where(there[:, t + 1, None], new, 0.0)
            norm = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
            one = np.exp(np.minimum(ahead + behind - norm[:, None, None], 0))
            one *= there[:, :, None]
            two = np.exp(np.minimum(
                ahead[:, :-1, :, None] + field.step + (score + behind)[:, 1:, None, :]
                - norm[:, None, None, None], 0)) * there[:, 1:, None, None]
            slopes = [np.einsum("ntf,ntk,n->fk", x, truth - one, weigh) / total
                      - penalty * field.emit,
                      (pairs - np.einsum("ntjk,n->jk", two, weigh)) / total - penalty * field.step]
            for value, slope, m, s in zip((field.emit, field.step), slopes, momentum, square,
                                          strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope ** 2 - s)
                value += (rate * (m / (1 - 0.9 ** round_))
                          / (np.sqrt(s / (1 - 0.99 ** round_)) + 1e-8))
        return field

    def decode(self, lines: np.ndarray) -> np.ndarray:
        """Viterbi: the best sequence of labels for one document's lines."""
        score = (lines @ self.emit).tolist()
        (stay0, to1), (to0, stay1) = self.step.tolist()
        a, b = score[0]
        from_one = []
        for s0, s1 in score[1:]:
            zero, one = a + stay0 >= b + to0, b + stay1 >= a + to1
            from_one.append((not zero, one))
            a, b = (s0 + (a + stay0 if zero else b + to0), s1 + (b + stay1 if one else a + to1))
        label = int(b >= a)
        out = [label]
        for before in reversed(from_one):
            label = int(before[label])
            out.append(label)
        return np.array(out[::-1], dtype=bool)


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in textscan.chunks(batches, "text"):
        m = measure(chunk)
        rows = [m.lines[a:b].ravel() for a, b in zip(m.first_line, m.first_line[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("quality"), pa.array(rows, pa.list_(pa.float64()))],
            names=["quality", "lines"])


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineField | None:
    """Fit the line labeller on at most ``max_docs`` labelled documents, drawn by hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Without both good
    and bad documents there is nothing to learn, and the result is None.
    """
    drawn = store(labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
                  .select("doc_id", F.col("quality").cast("int").alias("quality"))
                  .orderBy(F.xxhash64("doc_id"), "quality").limit(max_docs), "quality_sample")
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL").join(drawn, "doc_id")
            .select("quality", "text")
            .mapInArrow(_line_features, "quality int, lines array<double>").collect())
    runs: tuple[list, list] = ([], [])
    for row in sorted(rows, key=lambda r: (r["quality"], r["lines"])):
        lines = np.array(row["lines"]).reshape(-1, 11)
        runs[row["quality"]].extend(lines[at:at + _SEGMENT] for at in range(0, len(lines), _SEGMENT))
    if not all(runs):
        return None
    joined, labels = _joined(runs)
    for label in (0, 1):
        joined += runs[label]
        labels += [np.full(len(run), label) for run in runs[label]]
    return LineField.fit(joined, labels)


def _joined(runs: tuple[list, list]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sequences that change between runs of bad (0) and good (1) lines, and their labels.

    There are as many as runs; every reader gets the same ones.
    """
    draw = np.random.default_rng(0)
    sequences, labels = [], []
    for _ in range(len(runs[0]) + len(runs[1])):
        parts, of_lines, label = [], [], int(draw.integers(2))
        while len(of_lines) < _SEGMENT:
            run = runs[label][draw.integers(len(runs[label]))]
            length = min(len(run), int(draw.integers(1, _SEGMENT // 2)), _SEGMENT - len(of_lines))
            at = draw.integers(len(run) - length + 1)
            parts.append(run[at:at + length])
            of_lines += [label] * length
            label = 1 - label
        sequences.append(np.concatenate(parts))
        labels.append(np.array(of_lines))
    return sequences, labels


def _judge(field: LineField | None, min_content: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "text"):
            m = measure(chunk)
            content = np.ones(len(chunk))
            if field is not None:
                for i, (a, b) in enumerate(zip(m.first_line, m.first_line[1:], strict=False)):
                    words = m.line_words[a:b]
                    content[i] = (words * field.decode(m.lines[a:b])).sum() / max(words.sum(), 1)
            c = m.counts
            failed = (c["n_words"] < MIN_WORDS) | (2 * c["n_repeat_words"] > c["n_words"])
            yield textscan.with_columns(chunk.rows, {
                **{name: pa.array(values.astype(np.int64)) for name, values in c.items()},
                "content_share": pa.array(content), "base_failed": pa.array(failed),
                "kept": pa.array(~failed & (content >= min_content))})
    return run


def judge(docs: DataFrame, field: LineField | None, min_content: float = 0.5) -> DataFrame:
    """``docs`` with counts, the share of words in content lines, and the verdict ``kept``.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows that the text repeats), ``content_share``, ``base_failed``
    (under 50 words, or over half of them repeated) and ``kept``. Null and empty
    texts have no words and fail. With no ``field`` only the base rules decide.
    Columns named like the new ones are replaced.
    """
    new = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint",
           "n_dup_lines": "bigint", "n_repeat_words": "bigint", "content_share": "double",
           "base_failed": "boolean", "kept": "boolean"}
    rest = without(docs, *new)
    return rest.mapInArrow(_judge(field, min_content), ", ".join(
        [schema_text(rest), *[f"{name} {kind}" for name, kind in new.items()]]))
