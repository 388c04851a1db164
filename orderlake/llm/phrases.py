"""Collocations: phrases of two to four words that occur far more together than apart.

Phrases are found shard by shard. A phrase with the least count in the whole corpus
has at least its share of that count in one of so many shards, so what is frequent in
no shard is left out. The phrases frequent in some shard are then counted exactly over
all documents. A shard is mined level by level: longer phrases only where every pair of
words in them was found frequent.

Sets of phrases reach the tasks as bit maps of hashes, whose size has a fixed limit.
Phrases that share a bit with a frequent one are counted as well, and the exact count
drops them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import checkpointed
from orderlake.llm.words import hash_spans, mix, slices, text_bytes, windows

SHARDS = 8
LONGEST = 4
NO_LANG = "und"
# So many phrases wait in a task before they are counted together.
HELD = 6 << 20
HELD_TEXTS = 1 << 20
SENT_ROWS = 50_000
# Phrases that share the leading bits of their hash are counted as one until the exact count.
CODE_BITS = 32
BITS_EACH = 64
LEAST_BITS, MOST_BITS = 20, 30

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True


@dataclass
class Tokens:
    """Words in lower case: word k is data[start[k]:end[k]], in piece number piece[k] and text number text[k]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    code: np.ndarray  # a hash of the word and the text's language


def _lang_codes(langs: pa.Array) -> np.ndarray:
    """A hash of each language, other than that of a word spelt like it: "es" in "de" is not "de" in "es"."""
    data, ends = text_bytes(langs)
    return mix(~hash_spans(data, ends[:-1], ends[1:]))


def _tokens(part: pa.RecordBatch) -> Tokens:
    data, offsets = text_bytes(part.column("text"))
    # A line feed behind each text parts it from the next.
    count = len(offsets) - 1
    data = np.insert(_LOWER[data], offsets[1:], 10) if count else data
    offsets = offsets + np.arange(count + 1)
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = ~_GAP[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(offsets, start, "right") - 1
    piece = np.searchsorted(np.flatnonzero(_BREAK[data]), start)
    return Tokens(data, start, end, piece, text, hash_spans(data, start, end) ^ _lang_codes(part.column("lang"))[text])


def _places(codes: np.ndarray, bits: int) -> np.ndarray:
    return (codes >> np.uint64(64 - bits)).astype(np.int64)


def _within(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which codes the bit map holds."""
    place = _places(codes, int(len(known) * 8).bit_length() - 1)
    return (known[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _phrases(tokens: Tokens, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all phrases of so many words within pieces, and the word that each begins with."""
    if size == 1:
        return tokens.code, np.arange(len(tokens.code))
    return windows(tokens.code, tokens.piece, size)


def _counted(batches: Iterator[pa.RecordBatch], find: Callable[[Tokens], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The leading bits of codes and their counts, over as many slices as fit into memory."""

    def flush() -> Iterator[pa.RecordBatch]:
        codes = np.concatenate(held)
        held.clear()
        codes.sort()
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        for begin in range(0, len(first), SENT_ROWS):
            some = first[begin : begin + SENT_ROWS + 1]
            counts = np.diff(some, append=len(codes))[:SENT_ROWS]
            yield pa.RecordBatch.from_arrays([codes[some[:SENT_ROWS]].astype(np.int64), counts], names=["code", "n"])

    held, size = [], 0
    for part in (x for batch in batches for x in slices(batch)):
        for codes in find(_tokens(part)):
            held.append((codes >> np.uint64(64 - CODE_BITS)).astype(np.uint32))
            size += len(codes)
        if size > HELD:
            yield from flush()
            size = 0
    if size:
        yield from flush()


def _locally_frequent(documents: DataFrame, least: int, find: Callable[[Tokens], list[np.ndarray]]) -> DataFrame:
    """Codes that reach their share of the least count within a shard, and may reach it in all.

    Where a phrase is not frequent, it occurs less often than that share. So a phrase
    can only reach the least count if its surplus in the other shards makes up the rest.
    """
    share = math.ceil(least / SHARDS)
    dealt = documents.mapInArrow(lambda batches: _counted(batches, find), "code long, n long")
    shard = (F.spark_partition_id() % SHARDS).alias("shard")
    counts = dealt.select(shard, "code", "n").groupBy("shard", "code").agg(F.sum("n").alias("n"))
    surplus = counts.where(F.col("n") >= share).groupBy("code").agg(F.sum(F.col("n") - (share - 1)).alias("surplus"))
    return checkpointed(surplus.where(F.col("surplus") >= least - SHARDS * (share - 1)).select("code"))


def _bit_map(codes: DataFrame) -> np.ndarray:
    """A bit for each code; Spark sets them, and only the map, of 128 MB at most, comes to the driver."""
    bits = min(max((codes.count() * BITS_EACH).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.shiftright("code", CODE_BITS - bits)
    parts = codes.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg((place % (1 << 15)).cast("long")).alias("bits"))
    known = np.zeros(1 << (bits - 3), np.uint8)
    for part, found in parts.toLocalIterator():
        known[part << 12 : (part + 1) << 12] = np.frombuffer(found, np.uint8)
    return known


def _texts(tokens: Tokens, first: np.ndarray, size: int) -> pa.Array:
    """The words of phrases, joined by one space; first holds the word that each begins with."""
    begin, finish = tokens.start[first], tokens.end[first + size - 1]
    width = finish - begin
    ends = np.concatenate(([0], np.cumsum(width)))
    place = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], width)
    # Spaces and tabs between two words shrink to one space.
    data = tokens.data[place]
    blank = (data == 32) | (data == 9)
    kept = ~blank
    kept[1:] |= ~blank[:-1]
    data = np.where(blank, np.uint8(32), data)[kept]
    ends = np.concatenate(([0], np.cumsum(kept)))[ends]
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


class _Counts:
    """Counts of phrases by code, with the words of each kept from where it first occurred."""

    def __init__(self) -> None:
        self.codes, self.counts, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.texts: list[pa.Table] = []

    def add(self, codes: np.ndarray, counts: np.ndarray, text: Callable[[np.ndarray], pa.Table]) -> None:
        """Ascending codes and their counts; text makes the rows of those that are new."""
        place = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        inside = place < len(self.codes)
        new[inside] = self.codes[place[inside]] != codes[inside]
        self.counts[place[~new]] += counts[~new]
        rows = len(self.codes) + np.arange(np.count_nonzero(new))
        for name, values in (("codes", codes[new]), ("counts", counts[new]), ("rows", rows)):
            setattr(self, name, np.insert(getattr(self, name), place[new], values))
        self.texts.append(text(new))

    def batches(self) -> Iterator[pa.RecordBatch]:
        if self.texts:
            counts = np.empty_like(self.counts)
            counts[self.rows] = self.counts
            # Neighbours with a common beginning take less room in a shuffle.
            table = pa.concat_tables(self.texts).append_column("n", pa.array(counts)).sort_by("phrase")
            yield from table.combine_chunks().to_batches(max_chunksize=SENT_ROWS)


def _exact_counts(documents: DataFrame, known: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """lang, phrase, size and n of every phrase in the bit maps; the row of size 0 counts all words of a language.

    Within a task, phrases are told apart by 64-bit hashes, between tasks by their words.
    """
    shared = [documents.sparkSession.sparkContext.broadcast(x) for x in known]
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32())])

    def add(part: pa.RecordBatch, counts: _Counts) -> None:
        tokens, langs = _tokens(part), part.column("lang")

        def text(begin: np.ndarray, size: int) -> pa.Table:
            columns = [langs.take(pa.array(tokens.text[begin])), _texts(tokens, begin, size).cast(pa.string()), np.full(len(begin), size, np.int32)]
            return pa.table(columns, schema=schema)

        for size in range(1, LONGEST + 1):
            codes, begin = _phrases(tokens, size)
            kept = _within(codes, shared[size > 2].value)
            codes, first, found = np.unique(codes[kept], return_index=True, return_counts=True)
            begin = begin[kept][first]
            counts.add(codes, found, lambda new: text(begin[new], size))
        # All words of each language; their code is that of no word in it.
        codes, first, place = np.unique(_lang_codes(langs), return_index=True, return_inverse=True)
        words = np.bincount(place, np.bincount(tokens.text, minlength=part.num_rows)).astype(np.int64)
        counts.add(codes, words, lambda new: pa.table(
            [langs.take(pa.array(first[new])), [""] * np.count_nonzero(new), np.zeros(np.count_nonzero(new), np.int32)], schema=schema))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts()
        for part in (x for batch in batches for x in slices(batch)):
            add(part, counts)
            if len(counts.codes) > HELD_TEXTS:
                yield from counts.batches()
                counts = _Counts()
        yield from counts.batches()

    counts = documents.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size and n of all words and phrases that occur least times or more in a language.

    A row of size 0 for each language counts all its words.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.col("text"))
    short = _bit_map(_locally_frequent(texts, least, lambda tokens: [_phrases(tokens, size)[0] for size in (1, 2)]))
    pairs = texts.sparkSession.sparkContext.broadcast(short)

    def longer(tokens: Tokens) -> list[np.ndarray]:
        pair = np.zeros(len(tokens.code) + LONGEST, bool)
        codes, begin = _phrases(tokens, 2)
        pair[begin[_within(codes, pairs.value)]] = True
        out = []
        for size in range(3, LONGEST + 1):
            codes, begin = _phrases(tokens, size)
            out.append(codes[np.logical_and.reduce([pair[begin + i] for i in range(size - 1)])])
        return out

    counts = _exact_counts(texts, (short, _bit_map(_locally_frequent(texts, least, longer))))
    return checkpointed(counts.where((F.col("n") >= least) | (F.col("size") == 0)))


def _exact(value: Column) -> Column:
    return value.cast("decimal(28,0)")


def _part(begin: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", begin, size), " ")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """Each language's strongest phrases: lang, rank, phrase, a, l, r, n and score.

    Texts are cut into pieces at line ends and at . , ; : ! and ?, and pieces into
    words at spaces and tabs; A to Z count as small letters. a counts the phrase, which
    occurs least times or more, and n all words of the language. score is two million
    times a over the counts l and r of the phrase's two parts, for the cut where it is
    lowest, or the first such cut. A phrase goes if a longer one contains it and occurs
    at least absorbed percent as often. Ties in score go by a, then by the phrase.

    A null text is empty; a null lang is "und". Repeated rows count each time, other
    columns are ignored, and an empty table gives an empty one.
    """
    frequent = frequent_phrases(documents, least)
    counts = frequent.where(F.col("size") > 0).select("lang", "phrase", "n")
    phrases = frequent.where(F.col("size") > 1).withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("size")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole, part = _exact(F.col("a")) * 2_000_000, _exact(F.col("l") + F.col("r"))
    score = ((whole - whole % part) / part).cast("long")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    inner = phrases.where(F.col("size") > 2).withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    around = inner.groupBy("lang", _part(F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (_exact(F.col("around")) * 100 < _exact(F.col("a")) * absorbed))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = frequent.where(F.col("size") == 0).select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
