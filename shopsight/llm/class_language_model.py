"""A class-based n-gram language model, after Brown, trained and applied at corpus size.

Words are sorted into classes, and a text's probability is that of each word's
class after the class before it, times that of the word within its class.

* All words of the training texts are counted. The most frequent ones are units
  of their own; the others form one unit for each ending.
* Exchange clustering sorts the units into classes. In each round all texts
  give the classes that stand before and after each unit, and half of the units
  move to the class that fits these neighbours best.
* A word's share of its unit comes from the counts of all words. Frequent words
  have theirs in a table of limited size; the rest are joined.

Words are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.labelled import fold
from shopsight.llm.words import VISIBLE, Words, mix, word_groups
from shopsight.session import run_dir

FOLDS, HELD_OUT = 5, 1
#: Words with units of their own, endings of the others, and words whose counts every task holds.
UNIT_WORDS, ENDINGS, TABLE_WORDS = 8192, 4096, 1 << 20
CLASSES, ROUNDS, SMOOTH = 64, 8, 0.5
BLOCK_UNITS = 128
END = np.uint64(0x5851F42D4C957F2D)


class Counts(NamedTuple):
    """Sorted hashes of frequent words, their counts, and for each ending the tokens and words of the others."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    tokens: int
    vocabulary: int


class Model(NamedTuple):
    counts: Counts
    classes: np.ndarray
    unit_log: np.ndarray
    transition_log: np.ndarray


def _tokens(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and row of all tokens, with an end after the words of each row."""
    n_rows = len(words.first) - 1
    last = data[words.ends - 1].astype(np.int64)
    last += np.where(words.ends - words.starts > 1, data[words.ends - 2], 0).astype(np.int64) << 8
    last = np.where((last & 255 >= 65) & (last & 255 <= 90), last + 32, last)
    last = np.where((last >> 8 >= 65) & (last >> 8 <= 90), last + (32 << 8), last)
    ending = (mix(last.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
    return (np.insert(words.hashes, words.first[1:], END), np.insert(ending, words.first[1:], 0),
            np.insert(words.rows(), words.first[1:], np.arange(n_rows)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, words in word_groups(batch["text"], VISIBLE):
            hashes, ending, _ = _tokens(words, data)
            order = np.argsort(hashes)
            hashes, ending = hashes[order], ending[order]
            at = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(ending[at]), pa.array(np.diff(np.append(at, len(hashes))))],
                names=["word", "ending", "n"])


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The words above the lowest frequency step that keeps them within ``limit``."""
    step = F.floor(F.log2("n") * 16)
    sizes = sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).toLocalIterator(), reverse=True)
    total, lowest = 0, 1 << 20
    for at, words in sizes:
        total += words
        if total > limit:
            break
        lowest = at
    return counts.where(step >= lowest)


def _frequent(counts: DataFrame) -> Counts:
    """Collect the table of frequent words and the totals; both have a fixed size limit."""
    end = int(END.astype(np.int64))
    top = {end, *(r["word"] for r in _most_frequent(counts, UNIT_WORDS - 1).select("word").toLocalIterator())}
    table = _most_frequent(counts, TABLE_WORDS).select("word", "n", "ending").toArrow()
    hashes = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    own = np.isin(hashes.view(np.int64), np.array(sorted(top), dtype=np.int64))
    units = UNIT_WORDS + table["ending"].to_numpy()[order]
    units[own] = np.arange(own.sum())
    n = table["n"].to_numpy()[order]
    ending_tokens, ending_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    total = vocabulary = 0
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toLocalIterator():
        ending_tokens[r["ending"]], ending_words[r["ending"]] = r["n"], r["v"]
        total, vocabulary = total + r["n"], vocabulary + r["v"]
    own_ending = table["ending"].to_numpy()[order][own]
    ending_tokens -= np.bincount(own_ending, n[own], minlength=ENDINGS)
    ending_words -= np.bincount(own_ending, minlength=ENDINGS)
    return Counts(hashes, n, units, ending_tokens, ending_words, total, vocabulary)


def _look_up(counts: Counts, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit and count of each token; the count is 0 for words outside the table."""
    if not len(counts.words):
        return UNIT_WORDS + ending, np.zeros(len(hashes), dtype=np.int64)
    different, back = np.unique(hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(counts.words, different), len(counts.words) - 1)
    at = np.where(counts.words[at] == different, at, -1)[back]
    return np.where(at >= 0, counts.units[at], UNIT_WORDS + ending), np.where(at >= 0, counts.counts[at], 0)


def _encode(shared):
    """All texts of a group as one sequence of units."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, words in word_groups(batch["text"], VISIBLE):
                hashes, ending, _ = _tokens(words, data)
                units = _look_up(shared.value, hashes, ending)[0].astype(np.uint16)
                yield pa.RecordBatch.from_arrays([pa.array([units.tobytes()], pa.binary())], names=["units"])
    return run


def _neighbours(shared):
    """How often each class stands before and after each unit, in blocks of units."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, end = shared.value
        total = np.zeros((2, len(classes) * CLASSES), dtype=np.int64)
        for batch in batches:
            for value in batch["units"]:
                units = np.frombuffer(value.as_buffer(), dtype=np.uint16).astype(np.int64)
                before = np.concatenate([[end], units[:-1]])
                total[0] += np.bincount(units * CLASSES + classes[before], minlength=total.shape[1])
                total[1] += np.bincount(before * CLASSES + classes[units], minlength=total.shape[1])
        blocks = total.reshape(2, -1, BLOCK_UNITS * CLASSES).transpose(1, 0, 2)
        some = np.flatnonzero(blocks.any(axis=(1, 2)))
        if len(some):
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([blocks[i].tobytes() for i in some], pa.binary())],
                                             names=["block", "counts"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), dtype=np.int64) for x in table["counts"])
    return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _contexts(sequences: DataFrame, classes: np.ndarray, end: int) -> np.ndarray:
    """Class counts before [0] and after [1] each unit over all sequences."""
    context = sequences.sparkSession.sparkContext
    shared = context.broadcast((classes, end))
    parts = (sequences.coalesce(max(1, context.defaultParallelism)).mapInArrow(_neighbours(shared), "block long, counts binary")
             .groupBy("block").applyInArrow(_add_up, "block long, counts binary"))
    out = np.zeros((2, len(classes), CLASSES))
    for r in parts.toLocalIterator():
        at = slice(r["block"] * BLOCK_UNITS, (r["block"] + 1) * BLOCK_UNITS)
        out[:, at] = np.frombuffer(r["counts"], dtype=np.int64).reshape(2, BLOCK_UNITS, CLASSES)
    return out


def _exchange(classes: np.ndarray, contexts: np.ndarray, moving: np.ndarray) -> np.ndarray:
    """Move the chosen units to the classes that raise the likelihood of their neighbours most."""
    joint = np.zeros((CLASSES, CLASSES))
    np.add.at(joint.T, classes, contexts[0])
    joint += 0.01
    gain = np.log(joint * joint.sum() / (joint.sum(axis=1, keepdims=True) * joint.sum(axis=0)))
    best = (contexts[0] @ gain + contexts[1] @ gain.T).argmax(axis=1)
    return np.where(moving & (contexts.sum(axis=(0, 2)) > 0), best, classes)


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from all ``docs``: the model of limited size, and the counts of all words."""
    spark = docs.sparkSession
    path = run_dir(spark, "language-model")
    texts = docs.select("text")
    (texts.mapInArrow(_count, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))
     .write.parquet(f"{path}/counts"))
    counts = spark.read.parquet(f"{path}/counts")
    frequent = _frequent(counts)
    texts.mapInArrow(_encode(spark.sparkContext.broadcast(frequent)), "units binary").write.parquet(f"{path}/sequences")
    sequences = spark.read.parquet(f"{path}/sequences")

    n_units = UNIT_WORDS + ENDINGS
    end = int(_look_up(frequent, np.array([END]), np.zeros(1, dtype=np.int64))[0][0])
    order = mix(np.arange(n_units, dtype=np.uint64))
    classes = (order % np.uint64(CLASSES)).astype(np.int64)
    for k in range(ROUNDS):
        moving = (order >> np.uint64(32)) % np.uint64(2) == k % 2
        classes = _exchange(classes, _contexts(sequences, classes, end), moving)
    contexts = _contexts(sequences, classes, end)
    joint = np.zeros((CLASSES, CLASSES))
    np.add.at(joint.T, classes, contexts[0])
    joint += SMOOTH
    unit = contexts[0].sum(axis=1) + SMOOTH
    return Model(frequent, classes, np.log10(unit / np.bincount(classes, unit, minlength=CLASSES)[classes]),
                 np.log10(joint / joint.sum(axis=1, keepdims=True))), counts


_PARTS = ("doc_id long, text_key long, n_tokens long, n_known long, base double, score double, "
          "rare array<struct<word: long, n: long, room: double>>")


def _score(shared):
    """Everything about a text but the counts of its words outside the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        counts = model.counts
        room = np.concatenate([np.zeros(UNIT_WORDS), counts.ending_tokens + SMOOTH * (counts.ending_words + 1)])
        all_room = counts.tokens + 0.5 * (counts.vocabulary + 1)
        end = int(_look_up(counts, np.array([END]), np.zeros(1, dtype=np.int64))[0][0])
        for batch in batches:
            for low, high, data, words in word_groups(batch["text"], VISIBLE):
                hashes, ending, row = _tokens(words, data)
                unit, n = _look_up(counts, hashes, ending)
                cls = model.classes[unit]
                score = model.transition_log[np.concatenate([[model.classes[end]], cls[:-1]]), cls] + model.unit_log[unit]
                known = n > 0
                shared_unit = known & (unit >= UNIT_WORDS)
                score[shared_unit] += np.log10((n[shared_unit] + SMOOTH) / room[unit[shared_unit]])
                rows = high - low
                base = np.bincount(row[known], np.log10((n[known] + 0.5) / all_room), minlength=rows).astype(np.float64)
                key, at, times = np.unique(hashes[~known] ^ mix(row[~known].astype(np.uint64)), return_index=True, return_counts=True)
                at = np.flatnonzero(~known)[at]
                order = np.argsort(row[at], kind="stable")
                at, times = at[order], times[order]
                rare = pa.StructArray.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(times), pa.array(room[unit[at]])],
                                                  names=["word", "n", "room"])
                offsets = np.searchsorted(row[at], np.arange(rows + 1)).astype(np.int32)
                part = batch.slice(low, rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(np.bincount(row, minlength=rows)),
                     pa.array(np.bincount(row[known], minlength=rows)), pa.array(base),
                     pa.array(np.bincount(row, score, minlength=rows)), pa.ListArray.from_arrays(pa.array(offsets), rare)],
                    names=["doc_id", "text_key", "n_tokens", "n_known", "base", "score", "rare"])
    return run


def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Per row of ``docs``: its log10 probability under the model, and under word frequencies alone.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score``, ``score`` and ``perplexity``
    (for each token). Tokens are runs of visible characters with A-Z read as
    a-z, and one end for each text, so null and empty texts have one token.
    Repeated rows are scored alike; other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'text-scores')}/parts"
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts.mapInArrow(_score(spark.sparkContext.broadcast(model)), _PARTS).write.parquet(path)
    parts = spark.read.parquet(path).withColumn("id_key", F.xxhash64("doc_id"))
    total = model.counts.tokens + 0.5 * (model.counts.vocabulary + 1)
    seen = F.coalesce(F.col("all_n"), F.lit(0))
    rare = (parts.select("id_key", "text_key", F.explode("rare").alias("r")).select("id_key", "text_key", "r.*").distinct()
            .join(counts.select("word", F.col("n").alias("all_n")), "word", "left")
            .groupBy("id_key", "text_key")
            .agg(F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("more_known"),
                 F.sum(F.col("n") * F.log10((seen + 0.5) / total)).alias("more_base"),
                 F.sum(F.col("n") * F.log10((seen + SMOOTH) / F.col("room"))).alias("more_score")))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return (parts.drop("rare").join(rare, ["id_key", "text_key"], "left")
            .select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), score.alias("score"),
                    F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity")))
