"""Removes passages that occur earlier in the corpus, however little the documents around them share.

A passage is a window of ``size`` consecutive words. Windows of all documents
are compared level by level, at lengths that double up to ``size``:

1. Each window is represented by the part of it, of the level's length, with the
   least hash. Equal windows have equal parts, and neighbouring windows mostly
   share theirs, so a level looks at a fraction of all parts.
2. Spark finds the parts that occur again anywhere.
3. Only windows whose part does are extended to twice the length. When none are
   left, or the length is ``size``, the search ends.

At the last level every surviving window stands for itself, and the first
document that holds it keeps it. Longer repeats are runs of such windows.

Documents are dealt by id into shards of a few megabytes. A shard reports every
part at most twice, so a passage that fills a third of the corpus is a few rows
for each shard, never a row for each copy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.words import AS_WRITTEN, Words, cut_words, mix, text_bytes

PASSAGE_WORDS = 20
SHARD_BYTES = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def level_lengths(size: int) -> list[int]:
    """``size`` halved as long as it is even and more than five words, ascending."""
    lengths = [size]
    while lengths[0] % 2 == 0 and lengths[0] > 5:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def _after(values: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` places further on; 0 beyond the end."""
    return np.concatenate([values[n:], np.zeros(min(n, len(values)), dtype=values.dtype)])


def part_hashes(words: Words, length: int) -> np.ndarray:
    """For each word the hash of the ``length`` words from there on.

    The hash of an even length is made of those of its halves. Where a text
    ends earlier, the value means nothing.
    """
    first = level_lengths(length)[0]
    hashes = np.zeros(len(words.hashes), dtype=np.uint64)
    for n in range(first):
        hashes = mix(hashes * _FACTOR + _after(words.hashes, n))
    while first < length:
        hashes, first = mix(hashes * _FACTOR + _after(hashes, first)), 2 * first
    return hashes


def representatives(hashes: np.ndarray, count: int) -> np.ndarray:
    """For each place that of the least hash among ``count`` places from there on, the first one of equals."""
    def least(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        b = np.minimum(b, len(hashes) - 1)
        return np.where(hashes[b] < hashes[a], b, a)

    places, width = np.arange(len(hashes)), 1
    while width < count:
        step = min(width, count - width)
        places, width = least(places, np.concatenate([places[step:], np.full(min(step, len(places)), len(hashes) - 1)])), width + step
    return places


def _in_order(texts: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The different rows of a shard in document order, and for each row of the shard which of them it is."""
    order = pc.sort_indices(texts, sort_keys=[("doc_id", "ascending"), ("tie", "ascending")], null_placement="at_end")
    texts = texts.take(order)
    new = np.ones(len(texts), dtype=bool)
    if len(texts):
        ids, ties = texts["doc_id"], texts["tie"].to_numpy()
        values, null = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy()
        new[1:] = (values[1:] != values[:-1]) | (null[1:] != null[:-1]) | (ties[1:] != ties[:-1])
    return texts.filter(pa.array(new)), np.cumsum(new) - 1


def _windows(texts: pa.Table, size: int, length: int, found: pa.Table | None) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of ordered texts, the starts of the windows that the level below left over, and the hashes of all parts of ``length``.

    ``found`` holds that level's repeated parts in one list; it is ``None`` on the first level.
    """
    words = cut_words(*text_bytes(texts["text"].combine_chunks()), AS_WRITTEN)
    n = len(words.hashes)
    starts = np.flatnonzero(np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n) >= size)
    if found is not None and n:
        shorter = part_hashes(words, length // 2)
        again = np.isin(shorter, _hashes(found))
        starts = starts[again[representatives(shorter, size - length // 2 + 1)[starts]]]
    hashes = part_hashes(words, length)
    return words, starts, hashes


def _hashes(found: pa.Table) -> np.ndarray:
    lists = found["hashes"].combine_chunks()
    return lists.flatten().to_numpy().view(np.uint64)


def _report(size: int, length: int) -> Callable:
    """The parts of ``length`` that stand for a shard's remaining windows: each once, or twice if it occurs again here."""
    def report(texts: pa.Table, found: pa.Table | None) -> pa.Table:
        texts, _ = _in_order(texts)
        words, starts, hashes = _windows(texts, size, length, found)
        places = np.unique(representatives(hashes, size - length + 1)[starts]) if len(starts) else starts
        parts, first, times = np.unique(hashes[places], return_index=True, return_counts=True)
        if length < size:
            parts, first = (np.repeat(x, np.minimum(times, 2)) for x in (parts, first))
        order = np.argsort(first, kind="stable")
        rows = pa.array(np.searchsorted(words.first, places[first[order]], side="right") - 1)
        return pa.table({"hash": parts[order].view(np.int64), "doc_id": texts["doc_id"].take(rows), "tie": texts["tie"].take(rows)})

    def first_report(texts: pa.Table) -> pa.Table:
        return report(texts, None)

    return first_report if length == level_lengths(size)[0] else report


def _cut(size: int) -> Callable:
    """The texts of a shard without the windows that occur earlier."""
    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts, which = _in_order(texts)
        data, offsets = text_bytes(texts["text"].combine_chunks())
        words, starts, hashes = _windows(texts, size, size, None)
        _, first = np.unique(hashes[starts], return_index=True)
        earlier = np.ones(len(starts), dtype=bool)
        earlier[first] = np.isin(hashes[starts[first]], _hashes(found))
        return _without(texts, data, offsets, words, _covered(starts[earlier], size, len(words.hashes))).take(pa.array(which))
    return run


def _covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``size`` from one of ``starts``."""
    edges = np.bincount(starts, minlength=n + size + 1) - np.bincount(starts + size, minlength=n + size + 1)
    return np.cumsum(edges)[:n] > 0


def _without(texts: pa.Table, data: np.ndarray, offsets: np.ndarray, words: Words, removed: np.ndarray) -> pa.Table:
    """The rows of ``texts`` with their words but the ``removed`` ones, joined by single blanks."""
    rows = words.rows()
    kept = np.flatnonzero(~removed)
    last = np.ones(len(kept), dtype=bool)
    last[:-1] = rows[kept[1:]] != rows[kept[:-1]]
    base = int(offsets[0])
    text = data[base:int(offsets[-1])].copy()
    starts, ends = words.starts[kept] - base, words.ends[kept] - base
    # The separator after each kept word but a text's last one becomes a blank and stays.
    text[ends[~last]] = 32
    edges = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends + ~last, minlength=len(text) + 1)
    stays = np.cumsum(edges)[:len(text)] > 0
    lengths = np.concatenate([[0], np.cumsum(stays)])[offsets - base]
    joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(text[stays].tobytes()))
    return pa.table({"doc_id": texts["doc_id"], "n_words": np.diff(words.first),
                     "n_removed": np.bincount(rows[removed], minlength=len(texts)), "text": joined.cast(pa.string())})


def _repeated(parts: DataFrame, shard: Callable, earlier_only: bool) -> DataFrame:
    """For each shard the reported parts that occur again (or only those that occur earlier) elsewhere, in a list."""
    by_part = Window.partitionBy("hash").orderBy(F.col("doc_id").asc_nulls_last(), "tie")
    again = F.row_number().over(by_part) > 1
    if not earlier_only:
        again |= F.lead("hash").over(by_part).isNotNull()
    return (parts.withColumn("again", again).where("again").groupBy(shard().alias("shard"))
            .agg(F.collect_list("hash").alias("hashes")))


def remove_repeated_passages(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay, joined by blanks.

    Words are runs of anything but blanks, tabs and line ends, compared as
    written. A word goes when a window of ``size`` words around it also starts
    earlier: in a document with a smaller ``doc_id``, or further up in the same
    one. Texts shorter than a window stay as they are; null counts as empty.
    Documents without an id come last, in an order that their text decides, as
    it does for different texts with the same id. Rows that repeat both are one
    document and get the same result. Other columns are ignored.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    shards = 1 + n_bytes // SHARD_BYTES

    def shard():
        return F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("tie"))), F.lit(shards))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")
    texts = texts.select(shard().alias("shard"), "doc_id", "tie", "text")
    found = None
    for length in level_lengths(size):
        groups = texts.groupBy("shard")
        groups = groups if found is None else groups.cogroup(found.groupBy("shard"))
        parts = groups.applyInArrow(_report(size, length), "hash long, doc_id long, tie long")
        found = _repeated(parts, shard, earlier_only=length == size)
    return texts.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(
        _cut(size), "doc_id long, n_words long, n_removed long, text string")
