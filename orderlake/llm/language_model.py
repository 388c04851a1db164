"""Log-probabilities of texts under a word bigram model of the corpus.

The model is a weighted automaton. Each word is a state with arcs to the words seen
after it, and a failure arc to the root, which has an arc for every word. A text is
read once from left to right; the state is the word before.

Counts of the whole corpus don't fit one machine, and a text needs few of them. So
documents lie in blocks, blocks send the words and pairs that they hold to groups by
hash, groups add up the counts, and each block gets back those of its own arcs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.blocks import NO_ID, pack_documents, pack_sorted, unpack, unpack_sorted
from orderlake.llm.storage import checkpointed
from orderlake.llm.words import hash_words, mix, split_words

GROUP_BYTES = 12 << 20
_END = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def failure_weight(seen: np.ndarray) -> np.ndarray:
    """The share of a state's probability that goes to the root, by how often its word was seen.

    It falls slowly, as held-out texts of a few sizes of corpus ask for.
    """
    return np.where(seen > 0, 0.72 * (1.0 + seen) ** -0.07, 1.0)


def _arcs(part: pa.RecordBatch, groups: int) -> dict[str, np.ndarray]:
    """Tokens of a block and its distinct arcs, words (even) and pairs (odd), ordered by group and value."""
    words = split_words(part.column("text"), lower=True)
    ends = words.first[1:] + np.arange(part.num_rows)
    size = len(words.start) + part.num_rows
    token = np.full(size, _END, np.uint64)
    inside = np.ones(size, bool)
    inside[ends] = False
    token[inside] = hash_words(words)
    text = np.repeat(np.arange(part.num_rows), np.diff(np.append(-1, ends)))
    later = np.flatnonzero(np.append(False, text[1:] == text[:-1]))
    pair = mix(token[later - 1] * _PAIR + token[later]) | np.uint64(1)
    word, word_at = np.unique(token & ~np.uint64(1), return_inverse=True)
    pair, pair_at = np.unique(pair, return_inverse=True)
    arc = np.concatenate([word, pair])
    group = ((arc >> np.uint64(8)) % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((arc, group))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return {
        "text": text, "later": later, "arc": arc[order], "group": group[order],
        "word_at": place[word_at], "pair_at": place[len(word) + pair_at],
    }


def _split_arcs(blocks: DataFrame, groups: int, held_out: int, folds: int) -> DataFrame:
    """Each block's arcs and their counts in its training texts, one row for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                part = unpack(texts.as_py())
                found = _arcs(part, groups)
                used = training_rows(part, held_out, folds)[found["text"]]
                seen = np.bincount(found["word_at"][used], minlength=len(found["arc"]))
                seen += np.bincount(found["pair_at"][used[found["later"]]], minlength=len(found["arc"]))
                group, begin = np.unique(found["group"], return_index=True)
                cuts = [*zip(begin, np.append(begin[1:], len(found["group"])))]
                seen = seen.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(group, pa.int64()),
                        pa.array([block] * len(group), pa.int64()),
                        pa.array([pack_sorted(found["arc"][a:b]) for a, b in cuts], pa.binary()),
                        pa.array([zstandard.compress(seen[a:b].tobytes(), 1) for a, b in cuts], pa.binary()),
                    ],
                    names=["group", "block", "arcs", "seen"],
                )

    return blocks.select("block", "texts").mapInArrow(run, "group long, block long, arcs binary, seen binary")


def training_rows(part: pa.RecordBatch, held_out: int, folds: int) -> np.ndarray:
    """Which documents of a block are outside the held-out fold."""
    ids = part.column("doc_id").to_pylist()
    return np.array([zlib.crc32(str(x).encode()) % folds != held_out for x in ids], bool)


def _add_counts(group: pa.Table) -> pa.Table:
    """Counts of the whole corpus for each block's arcs, and the group's share of the corpus totals."""
    arcs = [unpack_sorted(x.as_py()) for x in group.column("arcs")]
    seen = np.concatenate([np.frombuffer(zstandard.decompress(x.as_py()), np.uint32) for x in group.column("seen")])
    arc, member = np.unique(np.concatenate(arcs), return_inverse=True)
    total = np.bincount(member, seen, len(arc)).astype(np.int64)
    words = total[(arc & np.uint64(1)) == 0]
    packer = zstandard.ZstdCompressor(level=1)
    counts = np.split(total[member], np.cumsum([len(x) for x in arcs])[:-1])
    once = np.zeros(len(arcs), np.int64)
    sums = {name: once.copy() for name in ("tokens", "types", "singles")}
    sums["tokens"][0], sums["types"][0], sums["singles"][0] = words.sum(), (words > 0).sum(), (words == 1).sum()
    return pa.table({
        "group": group.column("group"), "to": group.column("block"),
        "counts": pa.array([packer.compress(x.tobytes()) for x in counts], pa.binary()), **sums,
    })


def read_text(found: dict[str, np.ndarray], seen: np.ndarray, tokens: int, types: int, singles: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight of every token of a block from the state before it, and from unigram counts plus one."""
    count = seen[found["word_at"]]
    unseen = min(max(singles, 1) / max(tokens, 1), 0.5)
    root = np.where(count > 0, (1 - unseen) * count / max(tokens, 1), unseen / (types + 1))
    chance = root.copy()
    later = found["later"]
    before, pair = count[later - 1], seen[found["pair_at"]]
    failure = failure_weight(before)
    chance[later] = failure * root[later] + (1 - failure) * pair / np.maximum(before, 1)
    return np.log10(chance), np.log10((count + 1) / (tokens + types + 1))


def score_texts(documents: DataFrame, held_out: int = 2, folds: int = 7) -> DataFrame:
    """Each text's log10 probability, learned from documents outside one fold.

    documents has doc_id (a whole number) and text. A-Z count as a-z. Tokens are the
    words and one end; a null text has the end alone. Returns doc_id, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (unigram counts plus one) and
    score.
    """
    blocks = pack_documents(documents)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    counted = checkpointed(
        _split_arcs(blocks, groups, held_out, folds)
        .groupBy("group")
        .applyInArrow(_add_counts, "group long, to long, counts binary, tokens long, types long, singles long")
    )
    tokens, types, singles = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("types"), F.sum("singles")).first())
    returned = counted.groupBy("to").agg(F.array_sort(F.collect_list(F.struct("group", "counts"))).alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, counts in zip(batch.column("texts"), batch.column("counts")):
                part = unpack(texts.as_py())
                found = _arcs(part, groups)
                seen = np.concatenate([np.frombuffer(zstandard.decompress(x["counts"]), np.int64) for x in counts.as_py()])
                score, base = read_text(found, seen, tokens, types, singles)
                text, rows = found["text"], part.num_rows
                ids = part.column("doc_id").to_numpy()
                known = np.bincount(text[seen[found["word_at"]] > 0], minlength=rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, mask=ids == NO_ID), pa.array(np.bincount(text, minlength=rows)), pa.array(known),
                        pa.array(np.full(rows, tokens)), pa.array(np.bincount(text, base, rows)), pa.array(np.bincount(text, score, rows)),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    joined = blocks.join(returned, F.col("block") == F.col("to")).select("texts", "counts")
    return joined.mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
