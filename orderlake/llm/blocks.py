"""Documents packed into blocks of a few megabytes, kept in the shared folder.

Operators that exchange facts about words, not texts, read blocks several times and
send only numbers back and forth. A block's rows are few and large, so the facts
that return to it travel by its number instead of by document.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import checkpointed
from orderlake.llm.words import slices

NO_ID = np.iinfo(np.int64).max


def pack_documents(documents: DataFrame) -> DataFrame:
    """Rows of block (a number), texts (compressed) and size (bytes of text).

    doc_id must be a whole number; a null one counts as the largest. Texts lie in the
    order of doc_id. One very long text is a block of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for part in slices(batch):
                part = part.take(pa.compute.sort_indices(part.column("doc_id")))
                sink = io.BytesIO()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_pydict({"block": [number], "texts": [packer.compress(sink.getvalue())], "size": [part.nbytes]})
                number += 1

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), F.col("text"))
    return checkpointed(rows.mapInArrow(run, "block long, texts binary, size long"))


def unpack(texts: bytes) -> pa.RecordBatch:
    """The doc_id and text columns of one block."""
    return pa.ipc.open_stream(zstandard.decompress(texts)).read_next_batch()


def pack_sorted(values: np.ndarray) -> bytes:
    """64-bit values in ascending order, as differences with like bytes side by side."""
    steps = np.diff(values, prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_sorted(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64)[:, 0], dtype=np.uint64)
