"""Near-duplicate texts by weighted MinHash signatures and exact comparison.

1. Every text becomes a DartMinHash signature (``darts``) of its word shingles,
   weighted by how often each occurs, cut into bands.
2. Texts that share a band meet in a bucket. Buckets with the same members are
   compared once.
3. Within a bucket the weighted Jaccard similarity of all pairs is computed
   exactly, as one matrix product over the shingles that members share. Only
   links that connect the members are returned, at most one for each member,
   however many pairs are similar.
4. Linked texts form classes.

Exact copies share a text key, so they cost one comparison together. A large
bucket is split into blocks, and each pair of blocks is a group of its own, so
no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.darts import bands, signatures, weighted_elements
from shopsight.llm.key_filter import keep_held, key_filter
from shopsight.llm.words import ALPHANUMERIC, Words, cut_words, shingles, text_bytes, word_groups
from shopsight.operators.graph import component_roots
from shopsight.session import run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 darts miss a pair of similarity 0.8 once in 20,000 times.
DARTS, BAND_DARTS = 125, 5
BLOCK_TEXTS, BLOCK_WORDS = 1000, 1_000_000


def text_key():
    """The key that exact copies of a text share; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, _, words in word_groups(batch["text"], ALPHANUMERIC):
                elements, rows, weights = weighted_elements(*shingles(words, shingle_words))
                keys = bands(signatures(elements, rows, weights, high - low, DARTS), BAND_DARTS)
                some = np.diff(words.first) > 0
                keys = keys[some].view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(some * (DARTS // BAND_DARTS))]).astype(np.int32)
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                    names=["doc_id", "text_key", "n_words", "bands"])
    return run


def similar(words: Words, shingle_words: int, threshold: float) -> np.ndarray:
    """Which texts reach ``threshold`` with which others, by weighted Jaccard similarity of shingles."""
    n = len(words.first) - 1
    elements, rows, weights = weighted_elements(*shingles(words, shingle_words))
    total = np.bincount(rows, weights, minlength=n)
    # The n-th occurrence of a shingle is an element of its own, so that common weight is a count.
    times = weights.astype(np.int64)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    cells = np.repeat(elements, times) + nth.astype(np.uint64)
    rows = np.repeat(rows, times)
    order = np.argsort(cells)
    cells, rows = cells[order], rows[order]
    column = np.cumsum(np.concatenate([[0], cells[1:] != cells[:-1]])) if len(cells) else cells.astype(np.int64)
    shared = np.bincount(column, minlength=1)[column] > 1 if len(cells) else np.zeros(0, dtype=bool)
    _, column = np.unique(column[shared], return_inverse=True)
    rows, columns = rows[shared], int(column.max(initial=-1)) + 1
    # Most groups are a few texts that share some hundred shingles, so a matrix is never wider than that.
    width = max(1, min(columns, max(256, 4_000_000 // max(n, 1))))
    common = np.zeros((n, n))
    for low in range(0, columns, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[rows[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return (common >= threshold * (total[:, None] + total[None, :] - common) - 1e-9) & (common > 0)


def _link(shingle_words: int, threshold: float):
    def run(block: pa.Table) -> pa.Table:
        keys, first = np.unique(block["text_key"].to_numpy(), return_index=True)
        data, offsets = text_bytes(block["text"].take(pa.array(first)).combine_chunks())
        near = similar(cut_words(data, offsets, ALPHANUMERIC), shingle_words, threshold)
        np.fill_diagonal(near, True)
        label = np.arange(len(keys))
        while True:
            least = np.where(near, label[None, :], len(keys)).min(axis=1)
            least = least[least]
            if (least == label).all():
                break
            label = least
        linked = label != np.arange(len(keys))
        return pa.table({"a": keys[linked], "b": keys[label[linked]]})
    return run


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read again, so that joins with them are planned by their true size."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def text_links(docs: DataFrame, signed: DataFrame, path: str, shingle_words: int, threshold: float) -> DataFrame:
    """Links (a, b) between text keys that connect all similar texts.

    Most bands belong to one text and most texts to no bucket. So the buckets and
    their members are stored below ``path`` first: while the buckets are few, the
    bands aren't shuffled to meet them. One row of each text in a bucket is
    filtered out of all rows before the join. There it meets all its buckets at
    once, so a text is shuffled once for the join and once for each comparison.
    """
    texts = signed.where("n_words > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("bands").alias("bands"))
    members = (texts.select("text_key", "doc_id", "n_words", F.posexplode("bands").alias("band", "key"))
               .select("text_key", "doc_id", "n_words", F.xxhash64("band", "key").alias("bucket")))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("words") / BLOCK_WORDS)).cast("int")
    buckets = (members.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("words"), F.bit_xor("text_key").alias("x"))
               .where("n > 1").groupBy("n", "words", "x").agg(F.min("bucket").alias("bucket"))
               .select("bucket", blocks.alias("blocks")))
    buckets = _stored(buckets, f"{path}/buckets")
    found = _stored(members.join(buckets, "bucket").select("text_key", "doc_id", "bucket", "blocks"), f"{path}/members")
    needed = _stored(found.groupBy("text_key", "doc_id").agg(F.collect_list(F.struct("bucket", "blocks")).alias("buckets")), f"{path}/needed")
    held = key_filter(needed.select(F.xxhash64("text_key", "doc_id").alias("row_key")), "row_key")
    rows = (docs.select(F.col("doc_id").alias("id"), text_key().alias("k"), F.xxhash64(text_key(), "doc_id").alias("row_key"), "text")
            .mapInArrow(keep_held(held, "row_key"), "id long, k long, row_key long, text string"))
    own = F.pmod(F.hash("text_key"), F.col("b.blocks"))
    compared = (rows.join(needed, (F.col("k") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))
                .select("text_key", "text", F.explode("buckets").alias("b"))
                .select("text_key", "text", "b.bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("b.blocks") - 1)).alias("other"))
                .select("text_key", "text", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return compared.groupBy("bucket", "i", "j").applyInArrow(_link(shingle_words, threshold), "a long, b long")


def _signed_and_roots(docs: DataFrame, shingle_words: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The stored signature of each row, and the key that the class of a text shares where it isn't the text's own."""
    spark = docs.sparkSession
    path = run_dir(spark, "near-duplicates")
    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    rows.mapInArrow(_sign(shingle_words), "doc_id long, text_key long, n_words long, bands array<long>").write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    return signed, component_roots(spark, text_links(docs, signed, path, shingle_words, threshold), "a", "b")


def _classes(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Per row: ``doc_id``, ``text_key`` and ``root``, the key that its class shares."""
    signed, roots = _signed_and_roots(docs, shingle_words, threshold)
    return (signed.select("doc_id", "text_key").join(roots, F.col("text_key") == F.col("node"), "left")
            .select("doc_id", "text_key", F.coalesce("root", "text_key").alias("root")))


def text_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = SIMILARITY) -> DataFrame:
    """Each different text of ``docs``: its ``text_key``, the ``root`` that its class shares, and its number of ``rows``."""
    signed, roots = _signed_and_roots(docs, shingle_words, threshold)
    return (signed.groupBy("text_key").agg(F.count(F.lit(1)).alias("rows"))
            .join(roots, F.col("text_key") == F.col("node"), "left")
            .select("text_key", F.coalesce("root", "text_key").alias("root"), "rows"))


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           threshold: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``class_id``, the least ``doc_id`` of its class.

    Two texts are linked when the weighted Jaccard similarity of their word
    shingles reaches ``threshold``; a class holds all texts that links connect.
    Words are runs of letters, digits and characters outside ASCII, in any
    case; a text of fewer words than a shingle is one shingle. Texts without a
    word are only linked with exact copies, and null counts as empty.
    ``class_id`` is null where no row of a class has a ``doc_id``. Repeated rows
    come back as often as they are given; other columns are ignored.
    """
    rows = _classes(docs, shingle_words, threshold)
    names = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "root").select("doc_id", "class_id")


def keep_one_per_class(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without near duplicates: one row of each class stays, with all its columns.

    It is the row with the least ``doc_id``; rows without one come last.
    """
    id_key = F.xxhash64("doc_id").alias("id_key")
    winners = (_classes(docs, shingle_words, threshold).groupBy("root")
               .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("w"))
               .select("w.text_key", F.xxhash64("w.doc_id").alias("id_key")))
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"), id_key)
    return rows.join(winners, ["text_key", "id_key"]).dropDuplicates(["text_key", "id_key"]).select("row.*")
