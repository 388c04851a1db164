"""Words of many texts at once, as numpy arrays over one shared byte buffer.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words never cross a text's end. Arrays of a slice of
texts keep Python work per word low; slices are bounded in bytes, so a batch of
long texts needs no more memory than one of short texts (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words in text order: word k is data[start[k]:end[k]] and belongs to text number text[k]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray  # first[t]:first[t + 1] are the words of text t


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch holding at most max_bytes of text each, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > max_bytes:
            yield batch.slice(begin, row - begin)
            total, begin = 0, row
        total += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte array of all texts, and where each begins and ends; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts; lower turns A-Z into a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, offsets, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def _eight_bytes(blocks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each position, from the buffer read as 64-bit blocks."""
    block, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
    return (blocks[block] >> shift) | ((blocks[block + 1] << (np.uint64(63) - shift)) << np.uint64(1))


def mix(value: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    value = (value ^ (value >> np.uint64(32))) * _FINAL
    value = (value ^ (value >> np.uint64(32))) * _FINAL
    return value ^ (value >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they lie."""
    padded = np.zeros((len(data) // 8 + 3) * 8, np.uint8)
    padded[: len(data)] = data
    blocks = padded.view(np.uint64)
    length = end - start
    out = length.astype(np.uint64) * _MULTIPLIER
    rows, step = np.arange(len(start)), 0
    while len(rows):
        left = length[rows] - step
        value = _eight_bytes(blocks, start[rows] + step)
        unused = (np.maximum(8 - left, 0) << 3).astype(np.uint64)
        value = (value << unused) >> unused
        out[rows] = mix((out[rows] ^ value) * _MULTIPLIER)
        step += 8
        rows = rows[left > 8]
    return out


def hash_words(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end)


def windows(values: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of size consecutive values inside one text, and where each run starts."""
    count = len(values) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    start = np.flatnonzero(text[:count] == text[size - 1 :])
    out = np.full(len(start), size, np.uint64)
    for step in range(size):
        out = (out ^ values[start + step]) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return mix(out), start


def map_slices(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], dict[str, object]],
    columns: str,
    keys: tuple[str, ...] = ("doc_id",),
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Each row's keys, then what transform computes for it.

    transform takes a slice of the rows, cut by the size of the text column, and
    returns one array per new column, in the order of columns (a DDL string).
    """
    fields = [rows.schema[key] for key in keys]
    schema = StructType([StructField(x.name, x.dataType, True) for x in [*fields, *StructType.fromDDL(columns)]])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, max_bytes):
                made = [pa.array(x, types.field(len(keys) + i).type) for i, x in enumerate(transform(part).values())]
                yield pa.RecordBatch.from_arrays([*(part.column(key) for key in keys), *made], names=types.names)

    return rows.mapInArrow(run, schema)
