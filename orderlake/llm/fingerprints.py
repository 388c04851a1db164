"""Document fingerprints from improbable features, kept in chained Bloom filters.

Each 32-byte window of a text has an entropy. Levels that few windows of the corpus
have are rare. A window becomes a feature when it is the rarest of its neighbourhood
for several positions in a row. Features enter Bloom filters of 2,048 bits, a new
filter after every 160 features. Two fingerprints are alike as far as the bits of
their filters overlap beyond what chance gives.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.words import hash_spans, map_slices, text_bytes

WINDOW = 32
NEIGHBOURS = 32
LEAST_WINS = 4
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
LEVELS = 256
SLICE_BYTES = 128 << 10  # so that a slice's arrays fit a core's cache

_COUNTS = np.arange(WINDOW + 1)
_WEIGHTS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1000).astype(np.int32)
_GAIN = np.append(np.diff(_WEIGHTS), 0)  # what one more of a byte adds to a window's sum
_ZERO = np.zeros(1, np.int32)
_SCALE = np.int32((LEVELS << 16) // (_WEIGHTS[WINDOW] + 1))
_SHIFTS = (np.arange(BITS_PER_FEATURE) * 11).astype(np.uint64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of WINDOW bytes, from 0 to LEVELS - 1."""
    size = len(data) - WINDOW + 1
    if size <= 0:
        return np.empty(0, np.int64)
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, WINDOW):
        same = (data[:-step] == data[step:]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    change = _GAIN[behind[WINDOW:]] - _GAIN[ahead[: size - 1]]
    # The byte that leaves no longer counts for the one that enters.
    total = _WEIGHTS[np.bincount(data[:WINDOW], minlength=256)].sum(dtype=np.int32) + np.concatenate([_ZERO, np.cumsum(change, dtype=np.int32)])
    return (LEVELS - 1) - ((total * _SCALE) >> 16)


def _inside(offsets: np.ndarray, size: int, width: int) -> np.ndarray:
    """Which of the first size positions begin a run of width positions inside one text."""
    crossing = np.zeros(size + 1, np.int64)
    edges = offsets[1:-1]
    np.add.at(crossing, np.clip(edges - width + 1, 0, size), 1)
    np.add.at(crossing, np.clip(edges, 0, size), -1)
    return np.cumsum(crossing[:-1]) == 0


def count_levels(documents: DataFrame) -> np.ndarray:
    """How many windows of all texts have each entropy level."""

    def transform(part: pa.RecordBatch) -> dict[str, object]:
        data, offsets = text_bytes(part.column("text"))
        levels = entropy_levels(data)
        levels = levels[_inside(offsets, len(levels), WINDOW)]
        counts = np.zeros((part.num_rows, LEVELS), np.int64)
        counts[0] = np.bincount(levels, minlength=LEVELS)
        return {"counts": [counts[0], *[None] * (part.num_rows - 1)]}

    counted = map_slices(documents.select("text"), transform, "counts array<long>", keys=(), max_bytes=SLICE_BYTES)
    rows = counted.where("counts IS NOT NULL").selectExpr("posexplode(counts) AS (level, n)").groupBy("level").sum("n")
    out = np.zeros(LEVELS, np.int64)
    for level, count in rows.collect():
        out[level] = count
    return out


def select_features(data: np.ndarray, offsets: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every feature, each once a text, in the order of their first places.

    A text without a window that wins often enough has one feature, its whole bytes; an empty text has none.
    """
    levels = entropy_levels(data)
    size = len(levels)
    start = np.empty(0, np.int64)
    if size >= NEIGHBOURS:
        place = np.arange(size, dtype=np.int64)
        key = (rank[levels].astype(np.int64) << 40) | place
        width = 1
        while width < NEIGHBOURS:
            key = np.minimum(key[:-width], key[width:])
            width *= 2
        winner = (key & ((1 << 40) - 1))[_inside(offsets, len(key), WINDOW + NEIGHBOURS - 1)]
        start = np.flatnonzero(np.bincount(winner, minlength=size) >= LEAST_WINS)
    text = np.searchsorted(offsets, start, "right") - 1
    lengths = np.diff(offsets)
    bare = np.flatnonzero((np.bincount(text, minlength=len(lengths)) == 0) & (lengths > 0))
    end = np.concatenate([start + WINDOW, offsets[bare + 1]])
    start = np.concatenate([start, offsets[bare]])
    text = np.concatenate([text, bare])
    features = hash_spans(data, start, end)
    order = np.lexsort((start, features, text))
    text, features, start = text[order], features[order], start[order]
    once = np.append(True, (text[1:] != text[:-1]) | (features[1:] != features[:-1]))[: len(text)]
    text, features, start = text[once], features[once], start[once]
    order = np.argsort(start, kind="stable")
    return features[order], text[order]


def make_fingerprints(texts: pa.Array, rank: np.ndarray) -> list[str]:
    """The filters of each text in base64; an empty or null text has an empty fingerprint."""
    data, offsets = text_bytes(texts)
    features, text = select_features(data, offsets, rank)
    count = np.bincount(text, minlength=len(texts))
    filters = -(-count // FILTER_FEATURES)
    first = np.concatenate([[0], np.cumsum(filters)])
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    bits = np.zeros((first[-1], FILTER_BITS), bool)
    spots = ((features[:, None] >> _SHIFTS) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    bits[(first[text] + within // FILTER_FEATURES)[:, None], spots] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(first, first[1:])]


def likeness(one: str, two: str) -> float:
    """From 0 to 1, how far the filters of the shorter fingerprint find their bits in the other's."""
    if one == two:
        return 1.0
    if not one or not two:
        return 0.0
    a, b = (
        np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32)
        for x in sorted((one, two), key=lambda x: (len(x), x))
    )
    set_a, set_b = a.sum(1), b.sum(1)
    score = 0.0
    for begin in range(0, len(a), 256):
        part = set_a[begin : begin + 256, None]
        chance = part * set_b / FILTER_BITS
        most = np.minimum(part, set_b)
        over = (a[begin : begin + 256] @ b.T - chance) / np.maximum(most - chance, 1e-9)
        score += float((np.clip(over, 0, 1).max(1) * part[:, 0]).sum())
    return min(1.0, score / float(set_a.sum()))


def fingerprint_columns(
    rows: DataFrame,
    texts: dict[str, str],
    compare: dict[str, tuple[str, str]],
    counts: np.ndarray,
    keys: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Fingerprints of several text columns, and likenesses between them.

    texts names a fingerprint column for each text column, compare a likeness column
    for each pair of text columns. counts is what count_levels returned for the corpus:
    fingerprints compare only if they were made with the same counts. Returns the
    keys and the named columns; other columns of rows are ignored.
    """
    rank = np.argsort(np.argsort(counts, kind="stable"))
    columns = list(dict.fromkeys([*texts, *(x for pair in compare.values() for x in pair)]))

    def transform(part: pa.RecordBatch) -> dict[str, object]:
        made = {x: make_fingerprints(part.column(x), rank) for x in columns}
        out: dict[str, object] = {name: made[column] for column, name in texts.items()}
        return out | {name: [*map(likeness, made[a], made[b])] for name, (a, b) in compare.items()}

    schema = ", ".join([f"{x} string" for x in texts.values()] + [f"{x} double" for x in compare])
    return map_slices(rows.select(*keys, *columns), transform, schema, keys, column=columns[0], max_bytes=SLICE_BYTES)


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every whole text."""
    return fingerprint_columns(documents, {"text": "fingerprint"}, {}, count_levels(documents))
