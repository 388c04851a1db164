"""Mixing sources to target weights by capped water-filling.

Each source asks for a share of the mix by its weight. A source can give at most
max_epochs times its own size; what it can't give goes to the others by weight. A
source then gives whole repetitions of all its documents, and a fractional one:
documents in a seeded order until its target is met, the last of them in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
BUCKETS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words each source gives, from rows of source and source_size.

    Sources in code point order, null last, take the weights in turn. Windows over
    all rows are fine here: there is one row a source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    asked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumns(
        {"most": F.col("source_size") * max_epochs, "all": F.sum("source_size").over(everything)}
    )
    # Sources fill up in the order of most / weight; each is full if the level at its turn is above that.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    levels = asked.withColumn(
        "level",
        (F.col("all") - F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)),
    ).withColumn("open", F.col("most") / F.col("weight") >= F.col("level"))
    last = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
        fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.when(F.col("open"), F.least(F.col("most"), F.col("weight") * last)).otherwise(F.col("most"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def plan_mix(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """What the mix takes of each document, for documents with doc_id, text and source.

    Returns the row itself as the struct document, then size (its words), source_size,
    target (its source's), copies (whole repetitions) and part (words of one more).
    A null text has no words. Rows with one doc_id and text count separately but may
    share a place in the seeded order. No row is lost; those not taken have no copies.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("place"),
        F.pmod(place, F.lit(BUCKETS)).cast("int").alias("bucket"),
    )
    # One row for each source and bucket, counted once and small: the steps below read it several times.
    buckets = checkpointed(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    wanted = F.round("target").cast("long")
    shares = targets.withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    ).withColumn("rest", wanted - F.col("copies") * F.col("source_size"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    cut = (
        buckets.withColumn("before", before)
        .join(shares.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where("before <= rest AND rest < before + words")
        .select("of", F.col("bucket").alias("cut"), (F.col("rest") - F.col("before")).alias("left"))
    )
    shares = checkpointed(
        shares.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "copies", F.coalesce("cut", F.lit(BUCKETS)).alias("cut"), "left"
        )
    )
    planned = rows.join(shares, F.col("source").eqNullSafe(F.col("of")))
    # Only the bucket in which a source reaches its target needs an order of single documents.
    sides = planned.where("bucket <> cut").withColumn("part", F.when(F.expr("bucket < cut AND target > 0"), F.col("size")).otherwise(0))
    earlier = F.sum("size").over(Window.partitionBy("source").orderBy("place", "document.doc_id").rowsBetween(Window.unboundedPreceding, 0))
    inside = planned.where("bucket = cut").withColumn("earlier", earlier - F.col("size"))
    inside = inside.withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("left") - F.col("earlier"))))
    columns = ["document", "size", "source_size", "target", "copies", F.col("part").cast("long").alias("part")]
    return sides.select(columns).unionByName(inside.select(columns))


def mix_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The mix itself: rows of documents, repeated as planned; a repetition in part holds its first words."""
    planned = plan_mix(documents, **options)
    whole = F.col("copies") + F.when(F.expr("part = size AND size > 0"), 1).otherwise(0)
    rows = planned.withColumn("copy", F.explode(F.sequence(F.lit(0), whole)))
    words = F.split(F.regexp_replace("document.text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    partial = F.array_join(F.slice(words, 1, F.greatest(F.lit(1), F.col("part").cast("int"))), " ")
    kept = rows.withColumn("whole", F.col("copy") < whole).where("whole OR (part > 0 AND part < size)")
    text = F.when(F.col("whole"), F.col("document.text")).otherwise(partial)
    return kept.select(*((text if x == "text" else F.col("document")[x]).alias(x) for x in documents.columns))
