"""Lines of a chunk of texts."""

from __future__ import annotations

import numpy as np

from coachlytics.llm.textscan import SPACE_SEPARATED, Chunk


def line_spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and the number of lines before each text.

    Texts are split at every line feed; an empty text is one empty line.
    """
    breaks = np.flatnonzero(chunk.data == 10)
    before = np.searchsorted(breaks, chunk.offsets)
    # A text's last line ends with the text, the others at their line feed.
    ends = np.insert(breaks, before[1:], chunk.offsets[1:])
    first = before + np.arange(len(before))
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first[:-1]] = chunk.offsets[:-1]
    return starts, ends, first


def count_between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of each span [start, end) have their flag set."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def solid_spans(chunk: Chunk, starts: np.ndarray, ends: np.ndarray):
    """The spans without white space at their ends; empty where there is nothing else."""
    solid = np.flatnonzero(SPACE_SEPARATED[chunk.data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    left, right = starts.copy(), starts.copy()
    filled = high > low
    left[filled], right[filled] = solid[low[filled]], solid[high[filled] - 1] + 1
    return left, right
