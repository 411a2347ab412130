"""Benchmark passages in documents, by a prefix-filtered set join.

A passage (window) is a run of ten words of a benchmark item; a shorter item is
one window. A document that contains a window contains all of its shingles, so
it is enough to look for one: the window's rarest, counted over the documents.

1. Count how often the items' three-word shingles occur in all documents.
2. Join each document's shingles with the rarest shingle of every window. A
   filter of constant size (``key_filter``) keeps the others out of the shuffle.
3. The shingle's position in both texts fixes where the window would have to
   start. Matches that would leave the text are dropped, the rest are compared
   word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.key_filter import key_filter, may_hold
from shopsight.llm.words import ALPHANUMERIC, word_groups, word_runs
from shopsight.session import run_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def _lists(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """The slices ``values[start:end]`` as a list column."""
    size = ends - starts
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values[at]))


def _windows(window_words: int):
    """Each window of each item, with its words and its shingles in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, _, words in word_groups(batch["text"], ALPHANUMERIC):
                length, rows = np.diff(words.first), words.rows()
                ends = np.minimum(np.arange(len(rows)) + window_words, words.first[1:][rows])
                full = ends - np.arange(len(rows)) == np.minimum(window_words, length[rows])
                starts, ends = np.flatnonzero(full), ends[full]
                size = np.minimum(SHINGLE_WORDS, ends - starts)
                hashes = np.zeros((SHINGLE_WORDS + 1, len(rows)), dtype=np.uint64)
                for k in np.unique(size):
                    found, at = word_runs(words, int(k))
                    hashes[k, at] = found
                flat = hashes.view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].take(pa.array(rows[starts] + low)),
                     _lists(words.hashes.view(np.int64), starts, ends),
                     _lists(flat, size * len(rows) + starts, size * len(rows) + ends - size + 1)],
                    names=["item_id", "words", "shingles"])
    return run


def _count(wanted: Broadcast):
    """How often wanted shingles occur in the documents of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, words in word_groups(batch["text"], ALPHANUMERIC):
                found = [word_runs(words, k)[0] for k in range(1, SHINGLE_WORDS + 1)]
                hashes = np.concatenate([x[may_hold(wanted.value, x)] for x in found])
                shingle, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(n)], names=["shingle", "n"])
    return run


def _candidates(wanted: Broadcast, window_words: int):
    """Each document with its number of words and the places where a wanted shingle may start.

    A place holds the shingle, the index of its first word, and the words around it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, _, words in word_groups(batch["text"], ALPHANUMERIC):
                found = [word_runs(words, k) for k in range(1, SHINGLE_WORDS + 1)]
                shingle, at = (np.concatenate(x) for x in zip(*found, strict=True))
                keep = may_hold(wanted.value, shingle)
                shingle, at = shingle[keep], at[keep]
                order = np.argsort(at, kind="stable")
                shingle, at = shingle[order], at[order]
                row = words.rows()[at]
                start = np.maximum(words.first[row], at - window_words + 1)
                end = np.minimum(words.first[row + 1], at + window_words)
                places = pa.StructArray.from_arrays(
                    [pa.array(shingle.view(np.int64)), pa.array(at - words.first[row]), pa.array(at - start),
                     _lists(words.hashes.view(np.int64), start, end)], names=["shingle", "at", "before", "around"])
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first).astype(np.int32)), places)],
                    names=["doc_id", "text_key", "n_words", "places"])
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: what it shares with the items of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage of an
    item), ``n_items`` (items with such a passage), ``items_sha256`` (of their
    ids, sorted as strings and joined by commas) and ``contaminated``.

    Words are runs of letters, digits and characters outside ASCII, with A-Z
    read as a-z; null texts have none, and items without a word match nothing.
    An item without an id counts for ``n_hit`` only. Repeated documents or
    items change no other row; further columns are ignored.
    """
    return _hits(docs, benchmark, window_words).drop("text_key")


def _hits(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """What ``benchmark_hits`` returns, with the ``text_key`` of each row."""
    spark = docs.sparkSession
    path = run_dir(spark, "benchmark-overlap")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    (items.mapInArrow(_windows(window_words), "item_id string, words array<long>, shingles array<long>")
     .groupBy("words", "shingles").agg(F.collect_set("item_id").alias("items")).write.parquet(f"{path}/windows"))
    windows = spark.read.parquet(f"{path}/windows")

    each = windows.select("words", "items", F.posexplode("shingles").alias("offset", "shingle"))
    counts = (texts.select("text").mapInArrow(_count(key_filter(each, "shingle")), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")
    (each.join(counts, "shingle", "left").groupBy("words").agg(rarest, F.first("items").alias("items"))
     .select("words", "items", "rarest.shingle", "rarest.offset").write.parquet(f"{path}/prefixes"))
    prefixes = spark.read.parquet(f"{path}/prefixes")

    (texts.mapInArrow(_candidates(key_filter(prefixes, "shingle"), window_words),
                      "doc_id long, text_key long, n_words long, "
                      "places array<struct<shingle: long, at: long, before: long, around: array<long>>>")
     .write.parquet(f"{path}/places"))
    rows = spark.read.parquet(f"{path}/places")

    first = (F.col("p.before") - F.col("offset") + 1).cast("int")
    same = F.slice("p.around", F.greatest(first, F.lit(1)), F.size("words")) == F.col("words")
    hits = (rows.select("doc_id", "text_key", F.explode("places").alias("p"))
            .join(prefixes, F.col("p.shingle") == F.col("shingle")).where((first >= 1) & same)
            .select("doc_id", "text_key", "items", (F.col("p.at") - F.col("offset")).alias("start"), F.size("words").alias("size")))
    inside = F.flatten(F.transform(F.collect_set(F.struct("start", "size")),
                                   lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1)))
    found = (hits.groupBy("doc_id", "text_key")
             .agg(F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
             .withColumnsRenamed({"doc_id": "id", "text_key": "key"}))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that contain no passage of a benchmark item, with all their columns.

    Each row is judged by its own text, also where a ``doc_id`` is missing or repeated.
    """
    bad = (_hits(docs, benchmark, window_words).where("contaminated")
           .select(F.xxhash64("doc_id").alias("id_key"), "text_key").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
    return rows.join(bad, ["id_key", "text_key"], "left_anti").select("row.*")
