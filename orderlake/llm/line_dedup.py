"""Removal of passages of several lines that occur earlier in a corpus.

Content alone sets the bounds of a chunk: from each line it runs on, and to each line
it runs up, until it has two lines and enough characters. So the same passage gives
the same chunks wherever it stands. A chunk is a repeat if an equal one stands in a
document with a smaller doc_id, or higher up in the same one. Together, a passage's
chunks cover it from its first line to its last. Closing braces, list entries and
other short runs that many texts share are no chunks by themselves and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a repeated passage has at least, without indentation: some 35 words of English.
LEAST_CHARACTERS = 200
NEARBY_LINES = 16


def _lines(text: str) -> Column:
    """The text's lines; blank ones belong to the line before, so that they neither part nor make a passage."""
    return F.split(text, r"\n(?=[^\S\n]*\S)", -1)


def _chunk_bounds(least: int) -> str:
    """SQL for the distinct chunks of an array of lines and their sizes, each as start * (least + 2) + number of lines."""

    def count(sizes: str, lines: int) -> str:
        full = f"(x.n >= 2 AND x.size >= {least})"
        return (
            f"aggregate(slice({sizes}, i + 1, {lines}), named_struct('size', 0L, 'n', 0), "
            f"(x, more) -> IF({full}, x, named_struct('size', x.size + more, 'n', x.n + 1)), x -> IF({full}, x.n, NULL))"
        )

    def chunks(sizes: str, start: str) -> str:
        # Most chunks end within a few lines; a line has one character at least.
        n = f"coalesce({count(sizes, NEARBY_LINES)}, {count(sizes, least + 1)})"
        return f"transform(transform(sequence(0, size(lines) - 1), i -> named_struct('i', i, 'n', {n})), c -> {start} * {least + 2}L + c.n)"

    both = f"array_union({chunks('sizes', 'c.i')}, {chunks('backwards', '(size(lines) - c.i - c.n)')})"
    return f"filter({both}, c -> c IS NOT NULL AND get(sizes, CAST(c DIV {least + 2} AS INT)) > 0)"


def _chunks(documents: DataFrame, least: int) -> DataFrame:
    """Rows of id, version, start, n (lines) and digest, one for each chunk."""
    lines = documents.where("text IS NOT NULL").select(
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("version"),
        F.transform(_lines("text"), lambda x: F.substring_index(x, "\n", 1)).alias("lines"),
    ).where("size(lines) > 1")
    sized = lines.withColumn("sizes", F.expr("transform(lines, x -> length(trim(BOTH ' \\t' FROM x)))"))
    bounds = sized.withColumn("backwards", F.reverse("sizes")).withColumn("bounds", F.expr(_chunk_bounds(least)))
    chunk = (
        f"transform(transform(bounds, c -> named_struct('start', CAST(c DIV {least + 2} AS INT), 'n', CAST(c % {least + 2} AS INT))), "
        "c -> named_struct('start', c.start, 'n', c.n, 'digest', unhex(sha2(array_join(slice(lines, c.start + 1, c.n), '\\n'), 256))))"
    )
    return bounds.select("id", "version", F.expr(f"inline({chunk})"))


def find_repeats(documents: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Rows of id, version, start and n: n lines from start on, counted from 0, that occur earlier.

    The version tells texts with the same doc_id apart. Chunks are equal if the SHA-256
    digests of their bytes are.
    """
    chunks = _chunks(documents, least_characters)
    first = F.min(F.struct("id", "version", "start")).alias("first")
    repeated = chunks.groupBy("digest").agg(F.count("*").alias("copies"), first).where("copies > 1")
    # Two chunks that share a line, as in three equal lines, are not two copies.
    return chunks.join(repeated, "digest").where(
        "NOT (id <=> first.id AND version = first.version AND start < first.start + n)"
    ).select("id", "version", "start", "n")


def drop_repeated_lines(documents: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Rows of documents as the struct document, with the text that is left, n_lines and n_removed.

    Passages of two lines or more go if they have least_characters and occur earlier.
    A null text stays null and has no lines. A text that repeats others in whole
    becomes empty. Rows that share doc_id and text lose the same lines. Texts without
    a doc_id stay as they are. No row is dropped.
    """
    repeats = find_repeats(documents, least_characters).groupBy("id", "version")
    removed = repeats.agg(F.collect_set(F.struct("start", "n")).alias("repeats")).select(
        "id", "version", F.expr("array_distinct(flatten(transform(repeats, x -> sequence(x.start, x.start + x.n - 1))))").alias("numbers")
    )
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    joined = rows.join(removed, ["id", "version"], "left")
    split = joined.withColumn("lines", F.when(F.col("numbers").isNotNull(), _lines("document.text")))
    kept = split.withColumn(
        "kept", F.expr("array_except(sequence(0, size(lines) - 1), numbers)")
    )
    left = kept.select(
        "document",
        F.expr("CASE WHEN numbers IS NULL THEN document.text ELSE array_join(transform(kept, x -> get(lines, x)), '\\n') END").alias("text"),
        F.expr("coalesce(regexp_count(document.text, '\\n') + 1, 0)").cast("long").alias("n_lines"),
        F.expr("numbers IS NOT NULL AND size(kept) = 0").alias("emptied"),
    )
    n_left = "CASE WHEN emptied OR text IS NULL THEN 0 ELSE regexp_count(text, '\\n') + 1 END"
    return left.select("document", "text", "n_lines", F.expr(f"n_lines - {n_left}").alias("n_removed"))


def dedup_lines(documents: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """The documents with their columns, less the passages that occur earlier."""
    rows = drop_repeated_lines(documents, least_characters)
    return rows.select(*(F.col("text") if x == "text" else F.col("document")[x].alias(x) for x in documents.columns))
