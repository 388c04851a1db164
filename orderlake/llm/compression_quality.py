"""A quality classifier that asks which dictionary compresses a text better.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts. Each text is compressed with both, block by block, so a long text is
judged by its vocabulary throughout and not by its own earlier blocks. The
difference of the two sizes, as a share of the text's size, becomes a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from orderlake.llm.labelled import fit_logistic, labelled_sample, predict_logistic
from orderlake.llm.words import map_slices, text_bytes

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 112 << 10
THRESHOLD = 0.3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=64, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b"no texts"


def compression_features(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    """Per text: how much smaller the good dictionary makes it, and its compressed size, both per byte."""
    good, bad = (
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(x), write_content_size=False, write_dict_id=False
        )
        for x in (model.good, model.bad)
    )
    out = np.zeros((len(texts), 2))
    for row, text in enumerate(texts):
        if text:
            blocks = _blocks(text)
            small = sum(len(good.compress(block)) for block in blocks)
            out[row] = (sum(len(bad.compress(block)) for block in blocks) - small) / len(text), small / len(text)
    return out


def _shaped(features: np.ndarray) -> np.ndarray:
    """Features on a scale where a logistic curve fits: differences beyond 0.1 tell no more."""
    difference = np.clip(features[:, 0], -0.1, 0.1) * 50
    size = np.clip(features[:, 1], 0, 0.5) * 10
    return np.column_stack([difference, size])


def fit_quality(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Dictionaries from every other text, the calibration from the rest."""
    data = [text.encode() for text in texts]
    learn = np.arange(len(data)) % 2 == 0
    model = QualityModel(
        *(_dictionary([data[i] for i in np.flatnonzero(learn & (labels == label))]) for label in (1, 0)), np.zeros(3)
    )
    rest = np.flatnonzero(~learn)
    if len(rest):
        features = compression_features(model, [data[i] for i in rest])
        model.weights = fit_logistic(_shaped(features), labels[rest])
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, the probability that a text is good; a null text scores as an empty one."""

    def transform(part: pa.RecordBatch) -> dict[str, object]:
        data, offsets = text_bytes(part.column("text"))
        data, offsets = data.tobytes(), offsets.tolist()
        features = compression_features(model, [data[a:b] for a, b in zip(offsets, offsets[1:])])
        return {"score": predict_logistic(model.weights, _shaped(features))}

    return map_slices(documents.select("doc_id", "text"), transform, "score double")


def quality_scores(documents: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Fit on a bounded sample of the labelled rows and score every text."""
    return score_quality(documents, fit_quality(*labelled_sample(documents, labels, label)))
