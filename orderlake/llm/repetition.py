"""Quality rules on repetition: maximal repeated passages found with suffix arrays.

Each text's suffixes are ordered by prefix doubling over its words. Neighbours in
that order share the longest prefixes, so their common prefix lengths give every
maximal repeat. A text is rejected when the union of its repeats covers too much
of it, or when one repeat is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.words import Words, hash_spans, hash_words, map_slices, mix, split_words

BASE_WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50
MIN_REPEAT = 8
MAX_COVERED = 0.5
MAX_REPEAT = 100

_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_covered_words long, longest_repeat long"
)


_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _covered(start: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """Which of size positions lie in one of the spans."""
    depth = np.bincount(start, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def repeat_lengths(symbols: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that its own text holds twice.

    symbols are 64-bit hashes, text numbers the text of each position in order.
    The two places may overlap. Runs of one symbol count as 0.
    """
    size = len(symbols)
    best = np.zeros(size, np.int64)
    if size < 2:
        return best
    end = np.searchsorted(text, text, "right")
    # Symbols of different texts never compare equal, so one suffix array serves all texts.
    key = mix(symbols + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    key = key[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    members = np.diff(np.append(begins, size))
    # A rank is where its group of equal runs begins in the suffix array.
    rank = np.empty(size, np.int64)
    rank[order] = np.repeat(begins, members)
    at, length, levels, repeated = order[np.repeat(members, members) > 1], 1, [], None
    while len(at):
        levels.append((length, rank))
        after = np.where(at + length < end[at], rank[np.minimum(at + length, size - 1)], -1)
        order = np.lexsort((after, rank[at]))
        at, after = at[order], after[order]
        old = rank[at]
        regroup = np.append(True, old[1:] != old[:-1])
        fresh = regroup | np.append(True, after[1:] != after[:-1])
        begins = np.flatnonzero(fresh)
        members = np.diff(np.append(begins, len(at)))
        groups = np.flatnonzero(regroup)
        inside = np.repeat(begins, members) - np.repeat(groups, np.diff(np.append(groups, len(at))))
        rank = rank.copy()
        rank[at] = old + inside
        at = at[np.repeat(members, members) > 1]
        length *= 2
        if repeated is None:
            repeated = at
    if repeated is None or not len(repeated):
        return best
    suffixes = repeated[np.argsort(rank[repeated])]
    one, two = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(one), np.int64)
    for length, rank in reversed(levels):
        a, b = one + common, two + common
        inside = (a < end[one]) & (b < end[two])
        a, b = np.minimum(a, size - 1), np.minimum(b, size - 1)
        common += length * (inside & (rank[a] == rank[b]))
    best[one] = common
    best[two] = np.maximum(best[two], common)
    best[best < 2] = 0
    return best


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each text's words."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[first])


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    text = np.searchsorted(words.offsets, start, "right") - 1
    stop = np.append(breaks, len(words.data))[np.searchsorted(breaks, start)]
    stop = np.minimum(stop, words.offsets[text + 1])
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, stop)
    start, stop, text = start[filled], stop[filled], text[filled]
    lines = mix(hash_spans(words.data, start, stop) + text.astype(np.uint64))
    _, one = np.unique(lines, return_index=True)
    texts = len(words.offsets) - 1
    return np.bincount(text, minlength=texts) - np.bincount(text[one], minlength=texts)


def _measures(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    count = np.diff(words.first)
    size = len(words.start)
    longest = repeat_lengths(hash_words(words), words.text)
    at = np.flatnonzero(longest >= BASE_WINDOW)
    in_windows = _covered(at, np.full(len(at), BASE_WINDOW), size)
    at = np.flatnonzero(longest >= MIN_REPEAT)
    covered = _covered(at, longest[at], size)
    characters = np.cumsum(np.append(0, (words.data & 0xC0) != 0x80))
    symbols = np.cumsum(np.append(0, _SYMBOL[words.data]))
    most = np.zeros(len(count), np.int64)
    np.maximum.at(most, words.text[at], longest[at])
    return {
        "n_words": count,
        "word_chars": _per_text(characters[words.end] - characters[words.start], words.first),
        "n_symbols": np.diff(symbols[words.offsets]),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": _per_text(in_windows, words.first),
        "repeat_covered_words": _per_text(covered, words.first),
        "longest_repeat": most,
    }


def repetition_rules(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeated_words_percent: int = MAX_REPEATED_WORDS_PERCENT,
    max_covered: float = MAX_COVERED,
    max_repeat: int = MAX_REPEAT,
) -> DataFrame:
    """Measures of each whole text, and whether it is kept.

    documents has doc_id and text; other columns are ignored. base_failed: fewer
    than min_words words, or more than max_repeated_words_percent of the words lie
    in three-word windows that the text holds twice. kept also asks that maximal
    repeats of MIN_REPEAT words or more cover at most max_covered of the words, and
    that none is longer than max_repeat words. A null text has no words and fails.
    """
    measured = map_slices(documents.select("doc_id", "text"), lambda part: _measures(part.column("text")), _COLUMNS)
    failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeated_words_percent} * n_words"
    repetitive = f"repeat_covered_words > {max_covered} * n_words OR longest_repeat > {max_repeat}"
    return measured.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"({failed}) AS base_failed", f"NOT ({failed} OR {repetitive}) AS kept",
        "repeat_covered_words", "longest_repeat",
    )
