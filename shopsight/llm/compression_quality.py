"""Text quality by compression: which of two dictionaries fits a text better?

One Zstandard dictionary is built from texts labelled good, another from texts
labelled bad. A text is compressed with both, and the difference of the two
sizes over the text's own size becomes a probability by logistic calibration.
Texts are compressed in blocks, so that the dictionaries matter in all of a
long text and not only at its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.labelled import fold, labelled_sample

FOLDS, HELD_OUT = 3, 1
#: Labelled documents to learn from, at most. Every second one of each label builds a dictionary, the others calibrate.
SAMPLE = 8_000
DICTIONARY_BYTES, BLOCK_BYTES, LEVEL = 112_640, 2_048, 3


class Model(NamedTuple):
    """The dictionaries of good and bad text, and the calibration: log odds are ``slope * difference + offset``."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def size_difference(text: bytes, good: bytes, bad: bytes) -> float:
    """How much smaller ``text`` gets with the good dictionary than with the bad one, over its own size."""
    blocks = _blocks(text)
    sizes = [sum(len(_compressor(d).compress(x)) for x in blocks) for d in (bad, good)]
    return (sizes[0] - sizes[1]) / max(len(text), 1)


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of blocks from all texts; a plain one of their content if they are too few to train on."""
    blocks = [x for t in texts for x in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b" " * 8


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, with a weak pull to zero."""
    unit = max(float(np.abs(x).mean()), 1e-6)
    design, w = np.stack([x / unit, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.1
        w -= np.clip(np.linalg.solve(hessian, design.T @ (p - y) + 0.1 * w), -2, 2)
    return float(w[0] / unit), float(w[1])


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> Model:
    """Learn from at most ``limit`` labelled documents outside the held-out fold."""
    rows = labelled_sample(docs, labels.where(fold(FOLDS) != HELD_OUT), "quality", limit).toArrow()
    texts = {k: sorted((t or "").encode() for t, y in zip(rows["text"].to_pylist(), rows["label"].to_pylist(), strict=True) if y == k)
             for k in (0, 1)}
    good, bad = (_dictionary(texts[k][::2]) for k in (1, 0))
    rest = [(t, k) for k in (0, 1) for t in texts[k][1::2]]
    if not rest:
        return Model(good, bad, 0.0, 0.0)
    return Model(good, bad, *_calibrate(np.array([size_difference(t, good, bad) for t, _ in rest]), np.array([k for _, k in rest])))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            gain = np.array([size_difference((t.as_py() or "").encode(), model.good, model.bad) for t in batch["text"]], dtype=float)
            score = 1 / (1 + np.exp(-np.clip(model.slope * gain + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(gain), pa.array(score)], names=["doc_id", "gain", "score"])
    return run


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted`` and ``gain``, the size difference.

    Null and empty texts have no difference and get the score of one. Rows are
    scored one by one, so repeated rows and ids don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, gain double, score double")
            .select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "gain"))
