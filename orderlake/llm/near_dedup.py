"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its smallest values.
Inverted lists of retained values bring documents together. Where the smallest values
of a union are shared often enough, full shingle sets confirm the similarity. Within a list only those links are
kept that connect it, so a large group makes no more rows than it has members.
Documents with equal sets are one document throughout.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected
from orderlake.llm.storage import checkpointed
from orderlake.llm.words import hash_words, map_slices, mix, split_words, windows

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SKETCH = 32
MISSED = 5e-6  # the chance that sketches hide a pair whose similarity is just enough; it falls fast above that
LIST_ROWS = 1500
VALUES_AT_ONCE, ROWS_AT_ONCE = 1 << 19, 256  # bound what the comparison of a unit's members holds besides its result


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; A-Z count as a-z.

    A text with fewer than size words has one shingle, all its words; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = hash_words(words)
    shingles, start = windows(hashes, words.text, size)
    first = np.searchsorted(start, words.first)
    out = []
    for row, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
        if b > a:
            out.append(np.unique(shingles[a:b]))
        else:
            short = hashes[words.first[row] : words.first[row + 1]]
            out.append(windows(short, np.zeros(len(short), int), len(short))[0] if len(short) else shingles[:0])
    return out


def sketch_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's set size, two sums that identify its set, and its sketch."""

    def transform(part: pa.RecordBatch) -> dict[str, object]:
        sets = shingle_sets(part.column("text"), shingle_words)
        return {
            "n_shingles": [len(x) for x in sets],
            "one": [int(np.add.reduce(x).view(np.int64)) if len(x) else 0 for x in sets],
            "two": [int(np.add.reduce(mix(x)).view(np.int64)) if len(x) else 0 for x in sets],
            "sketch": [x[:SKETCH].view(np.int64) for x in sets],
            "packed": [x[:SKETCH].tobytes() for x in sets],
        }

    return map_slices(documents.select("doc_id", "text"), transform, "n_shingles long, one long, two long, sketch array<long>, packed binary")


def least_shared(percent: int) -> int:
    """How many of a union's SKETCH smallest values similar documents share, but for a chance of MISSED."""
    share, chance = percent / 100, 0.0
    for shared in range(SKETCH + 1):
        chance += comb(SKETCH, shared) * share**shared * (1 - share) ** (SKETCH - shared)
        if chance > MISSED:
            return shared
    return SKETCH


def _inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """Rows of list and id: the lists of retained values in which similar documents must meet.

    A sketch has few values that a similar document's lacks. So two sketches share one of
    the rarest values of either, one more than these, and lists of the others, which hold
    passages and phrases that many documents have, are not needed.
    """
    values = classes.select("id", F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = values.join(counts, "value").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"))
    single = "(size(sketch) - size(shared))"
    unshared = f"CAST(floor(n_shingles * {100 - percent} / {percent}) AS INT)"
    needed = f"least({SKETCH - least_shared(percent)}, {unshared}) + 1 - {single}"
    rare = classes.join(shared, "id").withColumn("needed", F.expr(needed)).where("needed > 0")
    return rare.select("id", F.explode(F.slice("shared", F.lit(1), F.col("needed"))).alias("one")).selectExpr("one.value AS list", "id")


def _split_lists(members: DataFrame) -> DataFrame:
    """Members with a bucket and a unit: a list, or two parts of a long list.

    Every two members of a list meet in a unit of at most 2 * LIST_ROWS rows; buckets
    gather units for one call.
    """
    counts = members.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).alias("parts"), F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    rows = members.join(counts, "list").withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    unit = F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other"))
    buckets = max(1, -(-rows.count() // (4 * LIST_ROWS)))
    return rows.select("id", unit.alias("unit"), F.pmod(unit, F.lit(buckets)).alias("bucket"))


def shared_values(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sorted sets share."""
    count = len(sets)
    shared = np.zeros((count, count), np.float32)
    if count == 2:
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
        return shared
    # Hashes spread evenly, so equal ranges of them hold about as many values each.
    ranges = -(-sum(map(len, sets)) // VALUES_AT_ONCE)
    edges = np.array([2**64 * x // ranges for x in range(1, ranges)], np.uint64)
    cuts = [[0, *np.searchsorted(x, edges).tolist(), len(x)] for x in sets]
    for number in range(ranges):
        _count_shared(shared, [x[cut[number] : cut[number + 1]] for x, cut in zip(sets, cuts)])
    for a in range(0, count, ROWS_AT_ONCE):
        b = a + ROWS_AT_ONCE
        corner = np.triu(shared[a:b, a:b], 1)
        shared[a:b, a:b] = corner + corner.T
        shared[b:, a:b] = shared[a:b, b:].T
    return shared


def _count_shared(shared: np.ndarray, sets: list[np.ndarray]) -> None:
    """Add the number of values that two sets share, right of the diagonal only."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begin = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    size = np.diff(np.append(begin, len(values)))
    # Values of few sets count pair by pair, those of many as columns of a matrix product.
    few = np.repeat((size > 1) & (size <= 32), size)
    step = 1
    while True:
        same = np.flatnonzero(few[:-step] & (values[step:] == values[:-step]))
        if not len(same):
            break
        np.add.at(shared, (owner[same], owner[same + step]), 1)
        step += 1
    many = np.flatnonzero(size > 32)
    for first in range(0, len(many), 1024):
        chosen = many[first : first + 1024]
        at = np.repeat(begin[chosen] - np.cumsum(size[chosen]) + size[chosen], size[chosen]) + np.arange(size[chosen].sum())
        held = np.zeros((count, len(chosen)), np.float32)
        held[owner[at], np.repeat(np.arange(len(chosen)), size[chosen])] = 1
        for a in range(0, count, ROWS_AT_ONCE):
            shared[a : a + ROWS_AT_ONCE, a:] += held[a : a + ROWS_AT_ONCE] @ held[a:].T


def similar_sets(sets: list[np.ndarray], percent: int, sketched: bool) -> np.ndarray:
    """Whether each two of the sorted sets are similar; of sketches, whether their documents may be."""
    shared, size = shared_values(sets), np.array([len(x) for x in sets])
    similar = np.empty(shared.shape, bool)
    for a in range(0, len(sets), ROWS_AT_ONCE):
        both, own = shared[a : a + ROWS_AT_ONCE].astype(np.int64), size[a : a + ROWS_AT_ONCE, None]
        if sketched:
            # A union's smallest values hold no more shared ones than both sketches do.
            similar[a : a + ROWS_AT_ONCE] = both >= least_shared(percent) / SKETCH * np.maximum(own, size)
        else:
            similar[a : a + ROWS_AT_ONCE] = 100 * both >= percent * (own + size - both)
    return similar


def union_shares(sketch: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """For each other sketch: the part of the union's smallest values that both documents have."""
    sizes = np.array([len(x) for x in others])
    none = np.iinfo(np.uint64).max
    held = np.full((len(others), SKETCH), none, np.uint64)
    held[np.arange(SKETCH) < sizes[:, None]] = np.concatenate(others)
    both = np.sort(np.hstack([held, np.broadcast_to(sketch, (len(others), len(sketch)))]), axis=1)
    again = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != none)
    place = np.arange(1, both.shape[1]) - np.cumsum(again, axis=1)  # among the union's values, from 0
    union = np.minimum(SKETCH, sizes + len(sketch) - again.sum(axis=1))
    return (again & (place < SKETCH)).sum(axis=1) / union


def _joined(similar: np.ndarray, confirm: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever the matrix connects, one for each member but the first of a group.

    confirm takes a member and those that may be similar to it, and returns those that are.
    """
    left, links = np.ones(len(similar), bool), []
    for root in range(len(similar)):
        queue = [root] if left[root] else []
        left[root] = False
        while queue:
            member = queue.pop()
            found = np.flatnonzero(similar[member] & left)
            found = confirm(member, found) if len(found) else found
            left[found] = False
            links += [(root, x) for x in found.tolist()]
            queue += found.tolist()
    return links


def _link_units(rows: DataFrame, percent: int, sketched: bool) -> DataFrame:
    """Links a and b that join all similar members of each unit; rows have bucket, unit, id and values."""
    least = least_shared(percent) / SKETCH

    def run(bucket: pa.Table) -> pa.Table:
        units, ids = bucket.column("unit").to_numpy(), bucket.column("id").to_numpy()
        order = np.lexsort((ids, units))
        units, ids = units[order], ids[order]
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in bucket.column("values")]
        sets = [sets[x] for x in order.tolist()]
        begin = np.append(np.flatnonzero(np.append(True, units[1:] != units[:-1])), len(units))
        one, two = [], []
        for a, b in zip(begin.tolist(), begin[1:].tolist()):
            if b - a > 1:

                def confirm(member: int, found: np.ndarray) -> np.ndarray:
                    return found[union_shares(sets[a + member], [sets[a + x] for x in found]) >= least] if sketched else found

                for x, y in _joined(similar_sets(sets[a:b], percent, sketched), confirm):
                    one.append(ids[a + x])
                    two.append(ids[a + y])
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(two, pa.int64())})

    return rows.groupBy("bucket").applyInArrow(run, "a long, b long").distinct()


def _confirmed(groups: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between members of a group whose full shingle sets are similar enough."""
    units = checkpointed(_split_lists(groups.selectExpr("component AS list", "member AS id")))
    ends = units.groupBy("id").agg(F.collect_list(F.struct("bucket", "unit")).alias("units"))
    texts = documents.select("doc_id", "text").join(ends, F.col("doc_id") == F.col("id"))

    def transform(part: pa.RecordBatch) -> dict[str, object]:
        return {"values": [x.tobytes() for x in shingle_sets(part.column("text"), shingle_words)]}

    sets = map_slices(texts.select("id", "units", "text"), transform, "values binary", keys=("id", "units"))
    rows = sets.select("id", "values", F.explode("units").alias("of")).select("id", "values", "of.bucket", "of.unit")
    return _link_units(rows, percent, sketched=False)


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    documents has doc_id (a whole number) and text. Two documents are linked if the
    intersection of their sets is at least percent of the union. Returns doc_id,
    n_shingles, component_id (the smallest doc_id that links reach) and kept (whether it
    is that one). A text without words is linked with nothing. Rows with one doc_id
    count as one document; a null doc_id stays alone.
    """
    sketches = checkpointed(sketch_documents(documents, shingle_words))
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = checkpointed(
        filled.groupBy("n_shingles", "one", "two").agg(
            F.min("doc_id").cast("long").alias("id"), F.first("sketch").alias("sketch"), F.first("packed").alias("packed")
        )
    )
    units = _split_lists(checkpointed(_inverted_lists(classes, percent)))
    rows = units.join(classes.select("id", "packed"), "id").withColumnRenamed("packed", "values")
    # Links between sketches only gather documents that may be similar; full sets decide.
    likely = connected(_link_units(rows, percent, sketched=True))
    groups = connected(_confirmed(likely, documents, shingle_words, percent))
    named = classes.join(groups, F.col("id") == F.col("member"), "left").select(
        F.col("n_shingles").alias("n"), F.col("one").alias("o"), F.col("two").alias("t"), F.coalesce("component", "id").alias("component")
    )
    same = (F.col("n_shingles") == F.col("n")) & (F.col("one") == F.col("o")) & (F.col("two") == F.col("t"))
    component = F.coalesce("component", F.col("doc_id").cast("long"))
    return sketches.join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """The documents that are the first of their group, with all their columns."""
    gone = near_duplicates(documents, **options).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return documents.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
