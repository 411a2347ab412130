"""Toxic documents and the sentences that make them so, from labels on whole documents.

Multiple-instance learning: a sentence is toxic with a probability that depends
on its words, and a document is toxic if any sentence is, so its probability is
the noisy-or over its sentences. Only documents have labels; the likelihood of
those labels trains the sentences' scores, which then name the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.labelled import fold, labelled_sample
from shopsight.llm.words import ALPHANUMERIC, word_groups

FOLDS, HELD_OUT = 5, 0
#: Labelled documents to learn from, at most.
SAMPLE = 12_000
FEATURES = 1 << 18
LEAST_DOCUMENTS = 5
STEPS, RATE, SHRINK = 200, 0.1, 3e-5
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


class Sentences(NamedTuple):
    """Distinct (sentence, feature) pairs, the row of each sentence, and its first and last byte."""

    feature: np.ndarray
    sentence: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def sentences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, Sentences]]:
    """The sentences of a column, group by group: (first row, end row, bytes, sentences)."""
    for low, high, data, words in word_groups(texts, ALPHANUMERIC):
        if not len(words.starts):
            none = np.zeros(0, dtype=np.int64)
            yield low, high, data, Sentences(none.astype(np.int32), none.astype(np.int32), none, none, none)
            continue
        base = words.starts[0]
        ends = np.cumsum(_SENTENCE_END[data[base:words.ends[-1]]])
        number, row = ends[words.starts - base], words.rows()
        new = np.concatenate([[True], (number[1:] != number[:-1]) | (row[1:] != row[:-1])])
        at = np.flatnonzero(new)
        pairs = np.unique((np.cumsum(new) - 1) * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64))
        yield low, high, data, Sentences(
            (pairs % FEATURES).astype(np.int32), (pairs // FEATURES).astype(np.int32), row[at], words.starts[at],
            words.ends[np.append(at[1:], len(new)) - 1])


def _sentence_scores(model: Model, found: Sentences) -> np.ndarray:
    return model.bias + np.bincount(found.sentence, model.weights[found.feature], minlength=len(found.row))


def _fit(examples: list[Sentences], labels: np.ndarray, n_rows: int) -> Model:
    """Maximise the likelihood of the documents' labels under the noisy-or, with weights drawn to zero.

    Features of few documents are left out. ``examples`` is used up, to save memory.
    """
    documents = np.zeros(FEATURES, dtype=np.int64)
    for x in examples:
        documents += np.bincount(np.unique(x.row[x.sentence] * FEATURES + x.feature) % FEATURES, minlength=FEATURES)
    used = np.flatnonzero(documents >= LEAST_DOCUMENTS)
    number = np.full(FEATURES, -1, dtype=np.int32)
    number[used] = np.arange(len(used))
    parts, rows, shift = [], [], 0
    while examples:
        x = examples.pop()
        feature = number[x.feature]
        keep = feature >= 0
        parts.append((x.sentence[keep] + np.int32(shift), feature[keep]))
        rows.append(x.row)
        shift += len(x.row)
    row = np.concatenate(rows)
    sentence, feature = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    del parts
    w, b = np.zeros(len(used)), -6.0
    squares, square, step, momentum = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0
    for k in range(1, STEPS + 1):
        z = b + np.bincount(sentence, w[feature], minlength=len(row))
        total = np.bincount(row, np.logaddexp(0, z), minlength=n_rows)
        slope = np.where(labels == 1, -1 / np.expm1(np.clip(total, 1e-9, 50)), 1.0)
        g = slope[row] / (1 + np.exp(-z)) / n_rows
        gw, gb = np.bincount(feature, g[sentence], minlength=len(w)), g.sum()
        step, momentum = 0.9 * step + 0.1 * gw, 0.9 * momentum + 0.1 * gb
        squares, square = 0.99 * squares + 0.01 * gw**2, 0.99 * square + 0.01 * gb**2
        scale = np.sqrt(squares / (1 - 0.99**k)) + 1e-6
        w -= RATE * step / (1 - 0.9**k) / scale
        w = np.sign(w) * np.maximum(np.abs(w) - RATE * SHRINK / scale, 0)
        b -= RATE * momentum / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
    weights = np.zeros(FEATURES, dtype=np.float32)
    weights[used] = w
    return Model(weights, float(b))


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> Model:
    """Learn from at most ``limit`` labelled documents outside the held-out fold.

    Without a toxic example every score is close to zero.
    """
    sample = labelled_sample(docs, labels.where(fold(FOLDS) != HELD_OUT), "toxic", limit)
    examples, n, known = [], 0, []
    for batch in sample.toArrow().to_batches():
        for low, high, _, found in sentences(batch["text"]):
            examples.append(found._replace(row=found.row + n))
            n += high - low
        known.append(batch["label"].to_numpy())
    if not n or not np.concatenate(known).any():
        return Model(np.zeros(FEATURES, dtype=np.float32), -20.0)
    return _fit(examples, np.concatenate(known), n)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, found in sentences(batch["text"]):
                z = _sentence_scores(model.value, found)
                score = -np.expm1(-np.bincount(found.row, np.logaddexp(0, z), minlength=high - low))
                bad = np.flatnonzero(z >= 0)
                texts = [bytes(data[a:b]).decode() for a, b in zip(found.start[bad], found.end[bad], strict=True)]
                offsets = np.searchsorted(found.row[bad], np.arange(high - low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(low, high - low), batch["text_key"].slice(low, high - low), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(texts, pa.string()))],
                    names=["doc_id", "text_key", "score", "offending"])
    return run


def _scored(docs: DataFrame, model: Model) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(_score(shared), "doc_id long, text_key long, score double, offending array<string>")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted`` and the ``offending`` sentences.

    A sentence runs from its first to its last word between full stops, question
    or exclamation marks and line ends; it offends if its own probability
    reaches one half. Null texts and texts without a word score 0. Rows are
    scored one by one, so repeated rows and ids don't matter.
    """
    return _scored(docs, model).select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted", "offending")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic, with all their columns.

    Each row is judged by its own text, also where a ``doc_id`` is missing or repeated.
    """
    toxic = (_scored(docs, train(docs, labels)).where("predicted = 1")
             .select(F.xxhash64("doc_id").alias("id_key"), "text_key").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
    return rows.join(toxic, ["id_key", "text_key"], "left_anti").select("row.*")
