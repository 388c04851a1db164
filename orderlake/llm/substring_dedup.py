"""Removal of word sequences that an earlier document already has.

Suffixes of all texts are split by variable-length prefixes: a prefix runs to the
suffix's first long word, so common short words don't gather in one group. Each
group holds the suffix tree below its prefixes, cut at the depth of a window, with
a 64-bit signature for each path. A node at that depth with leaves in several
documents is a repeat, and it belongs to the smallest doc_id among them. Repeats
that overlap in a text join to the maximal ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.blocks import NO_ID, pack_documents, unpack
from orderlake.llm.words import Words, hash_words, mix, split_words

WINDOW = 13
LONG_WORD = 8
GROUP_BYTES = 16 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def suffix_paths(words: Words, window: int, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each suffix of window words begins, its path's signature and its prefix's group."""
    size = len(words.start)
    starts = np.arange(max(0, size - window + 1))
    starts = starts[words.text[starts] == words.text[starts + window - 1]]
    # Sums of words times powers make the hash of any span one subtraction and one product.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hash_words(words) * _powers(_BASE, size), dtype=np.uint64)])
    back = _powers(_INVERSE, size)[starts]
    long = np.append(np.flatnonzero(words.end - words.start >= LONG_WORD), size)
    stop = np.minimum(long[np.searchsorted(long, starts)] + 1, starts + window)
    prefix = mix((sums[stop] - sums[starts]) * back)
    return starts, mix((sums[starts + window] - sums[starts]) * back), (prefix % np.uint64(groups)).astype(np.int64)


def _nodes(part: pa.RecordBatch, window: int, groups: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's own nodes at window depth, ordered by group and then by first place in the text.

    Also which node each suffix reaches, so that marks on nodes return to words.
    """
    words = split_words(part.column("text"))
    starts, path, group = suffix_paths(words, window, groups)
    node, first, member = np.unique(path, return_index=True, return_inverse=True)
    order = np.lexsort((first, group[first]))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return words, starts, node[order], first[order], group[first[order]], place[member]


def _split_nodes(blocks: DataFrame, window: int, groups: int) -> DataFrame:
    """Each block's nodes, one row for each group that it has nodes in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                part = unpack(texts.as_py())
                words, starts, node, first, group, _ = _nodes(part, window, groups)
                owner = part.column("doc_id").to_numpy()[words.text[starts[first]]]
                found, begin = np.unique(group, return_index=True)
                ends = np.append(begin[1:], len(group))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found, pa.int64()),
                        pa.array([block] * len(found), pa.int64()),
                        pa.array([node[a:b].tobytes() for a, b in zip(begin, ends)], pa.binary()),
                        pa.array([owner[a:b].tobytes() for a, b in zip(begin, ends)], pa.binary()),
                    ],
                    names=["group", "block", "nodes", "owners"],
                )

    return blocks.select("block", "texts").mapInArrow(run, "group long, block long, nodes binary, owners binary")


def _mark_repeats(group: pa.Table) -> pa.Table:
    """For each block's nodes in one group, a bit each: whether a smaller doc_id reaches the node."""
    nodes = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("nodes")]
    owners = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in group.column("owners")])
    path = np.concatenate(nodes)
    order = np.lexsort((owners, path))
    fresh = np.append(True, path[order][1:] != path[order][:-1])
    least = owners[order][fresh][np.cumsum(fresh) - 1]
    marks = np.empty(len(path), bool)
    marks[order] = least < owners[order]
    cuts = np.cumsum([len(x) for x in nodes])[:-1]
    bits = [np.packbits(x).tobytes() if x.any() else b"" for x in np.split(marks, cuts)]
    return pa.table({"group": group.column("group"), "marked": group.column("block"), "bits": pa.array(bits, pa.binary())})


def dedup_substrings(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of windows that a document with a smaller doc_id also has.

    documents has doc_id (a whole number) and text. Windows are runs of window words
    inside one text and are judged on the input. Returns doc_id, n_words, n_removed and
    text, the kept words joined by single spaces. A null text has no words. Of rows that
    share a doc_id none removes the other's words.
    """
    blocks = pack_documents(documents)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    nodes = _split_nodes(blocks, window, groups)
    marks = nodes.groupBy("group").applyInArrow(_mark_repeats, "group long, marked long, bits binary")
    found = marks.where("length(bits) > 0").groupBy("marked").agg(F.collect_list(F.struct("group", "bits")).alias("marks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, marked in zip(batch.column("texts"), batch.column("marks")):
                part = unpack(texts.as_py())
                yield _without_repeats(part, marked.as_py() or [], window, groups)

    joined = blocks.select("block", "texts").join(found, F.col("block") == F.col("marked"), "left").select("texts", "marks")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def _without_repeats(part: pa.RecordBatch, marked: list[dict], window: int, groups: int) -> pa.RecordBatch:
    words, starts, node, first, group, member = _nodes(part, window, groups)
    repeated = np.zeros(len(node), bool)
    for mark in marked:
        a, b = np.searchsorted(group, [mark["group"], mark["group"] + 1])
        repeated[a:b] = np.unpackbits(np.frombuffer(mark["bits"], np.uint8), count=b - a)
    ids = part.column("doc_id").to_numpy()
    owner = ids[words.text[starts[first]]]
    gone = starts[repeated[member] | (ids[words.text[starts]] > owner[member])]
    size = len(words.start)
    depth = np.bincount(gone, minlength=size + 1) - np.bincount(gone + window, minlength=size + 1)
    keep = np.cumsum(depth)[:size] == 0
    removed = np.diff(np.append(0, np.cumsum(~keep))[words.first])
    texts, flags = [], keep.tolist()
    for row, text in enumerate(part.column("text").to_pylist()):
        found = (text or "").encode().split()
        if removed[row]:
            found = [x for x, kept in zip(found, flags[words.first[row] : words.first[row + 1]]) if kept]
        texts.append(b" ".join(found).decode())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
        names=["doc_id", "n_words", "n_removed", "text"],
    )
