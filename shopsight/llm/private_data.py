"""Personal data in texts, and the words that would give it away once it is gone.

Addresses, network addresses, card and phone numbers are found by their form.
They are the protected entities. A word can reveal one of them even where the
entity itself has been removed: how strongly is estimated from the corpus, as
the share of the word's documents that hold that entity anywhere, and as the
information (in bits) that the word gives about it. Words above both
thresholds are marked as well.

Most entities occur in a text or two, too few to judge words by. The evidence is
therefore also pooled over all entities of a kind: a word that mostly comes with
phone numbers, whichever they are, reveals that one stood there. Such a word must
do so more often than chance would let any of the compared words.

Counts cover all documents. A text and its near copies count once everywhere, so
copies neither make the words of a text revealing nor hide that they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.key_filter import keep_held, key_filter, may_hold
from shopsight.llm.near_duplicates import text_classes, text_key
from shopsight.llm.words import ALPHANUMERIC, Words, cut_words, mix, text_bytes, word_groups
from shopsight.session import run_dir

KINDS = ["email", "ip", "card", "phone", "term"]
LEAST_TEXTS, LEAST_SHARE, LEAST_BITS = 3, 0.5, 6.0
#: A kind is in far more texts than one entity, so a word can't give as many bits about it. One bit: twice as likely.
LEAST_KIND_BITS = 1.0
#: Pairs of a word and an entity that a task hands on at once.
MEETINGS = 1 << 18

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# No match begins inside a run of digits, because one that fails at its start fails everywhere in it.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, an at sign and a domain, found from the at sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all entities, by start and then kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _entities(text: str, found: list[tuple[int, int, int]]) -> np.ndarray:
    """A hash for each entity, the same however it is punctuated, and then the kind of each."""
    names = [re.sub("[^0-9a-z@]", "", text[start:end].lower()) for start, _, end in found]
    hashes = cut_words(*text_bytes(pa.array(names, pa.string())), np.maximum(ALPHANUMERIC, 1)).hashes
    return np.concatenate([hashes, np.array([kind for _, kind, _ in found], dtype=np.uint64)])


_FOUND = "doc_id long, text_key long, spans array<struct<start: long, kind: long, end: long>>, entities array<long>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts = [t.as_py() or "" for t in batch["text"]]
        spans = [personal_data(t) for t in texts]
        entities = [np.unique(_entities(t, x)).view(np.int64) if x else [] for t, x in zip(texts, spans, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"],
             pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in x] for x in spans], span),
             pa.array(entities, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "spans", "entities"])


#: Rows of a batch, and a word and an entity that meet in each. No triple comes twice.
Meetings = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _words_with(private: Broadcast, wanted: Broadcast) -> Callable[[pa.RecordBatch], Meetings]:
    """All words of the texts that hold a wanted entity or kind of entity, but those inside an entity."""
    def run(batch: pa.RecordBatch) -> Meetings:
        parts, size = [], 0
        for row in np.flatnonzero(may_hold(private.value, batch["text_key"].to_numpy().view(np.uint64))):
            text = batch["text"][int(row)].as_py() or ""
            found = personal_data(text)
            if not found:
                continue
            entities = _entities(text, found)
            data, offsets = text_bytes(pa.array([text]))
            words = cut_words(data, offsets, ALPHANUMERIC)
            place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            first = np.searchsorted(place[words.ends], [start for start, _, _ in found], "right")
            last = np.searchsorted(place[words.starts], [end for _, _, end in found])
            change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, last, -1)
            term = np.unique(words.hashes[np.cumsum(change)[:-1] == 0])
            for entity in np.unique(entities[may_hold(wanted.value, entities)]):
                parts.append((np.full(len(term), row), term, np.full(len(term), entity)))
                size += len(term)
                if size >= MEETINGS:
                    yield tuple(map(np.concatenate, zip(*parts, strict=True)))
                    parts, size = [], 0
        if parts:
            yield tuple(map(np.concatenate, zip(*parts, strict=True)))
    return run


def _words_of(wanted: Broadcast) -> Callable[[pa.RecordBatch], Meetings]:
    """The wanted words of each text, with 0 in place of an entity."""
    def run(batch: pa.RecordBatch) -> Meetings:
        for low, _, _, words in word_groups(batch["text"], ALPHANUMERIC):
            at = np.flatnonzero(may_hold(wanted.value, words.hashes))
            row = words.rows()[at]
            _, first = np.unique(words.hashes[at] ^ mix(row), return_index=True)
            yield row[first] + low, words.hashes[at[first]], np.zeros(len(first), dtype=np.uint64)
    return run


def _tally(meetings: Callable[[pa.RecordBatch], Meetings], copied: Broadcast):
    """In how many texts of a batch a word and an entity meet, without texts that may have copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy().view(np.uint64)
            for _, term, entity in meetings(batch.filter(pa.array(~may_hold(copied.value, keys)))):
                _, at, n = np.unique(term ^ mix(entity), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term[at].view(np.int64)), pa.array(entity[at].view(np.int64)), pa.array(n)],
                                                 names=["term", "entity", "n"])
    return run


def _meet_in_classes(meetings: Callable[[pa.RecordBatch], Meetings]):
    """In which classes of near copies a word and an entity meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = batch["root"].to_numpy()
            for row, term, entity in meetings(batch):
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(entity.view(np.int64)), pa.array(roots[row])],
                                                 names=["term", "entity", "root"])
    return run


def _count(texts: DataFrame, copies: DataFrame, copied: Broadcast, meetings: Callable[[pa.RecordBatch], Meetings]) -> DataFrame:
    """In how many texts each word and entity meet (``n``); a text and its near copies count once."""
    alone = texts.mapInArrow(_tally(meetings, copied), "term long, entity long, n long")
    many = (copies.mapInArrow(_meet_in_classes(meetings), "term long, entity long, root long").distinct()
            .select("term", "entity", F.lit(1).cast("long").alias("n")))
    return alone.unionByName(many).groupBy("term", "entity").agg(F.sum("n").alias("n"))


def _places(words: Words, data: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, hash, and first and end character of the words that may be wanted."""
    at = np.flatnonzero(may_hold(wanted, words.hashes))
    row = words.rows()[at]
    if not len(at):
        return row, at.astype(np.uint64), at, at
    base = int(words.starts[0])
    place = np.concatenate([[0], np.cumsum((data[base:words.ends[-1]] & 0xC0) != 0x80)])
    # The first word of a row may follow other characters; count them from the row's start.
    return row, words.hashes[at], place[words.starts[at] - base], place[words.ends[at] - base]


def _locate(wanted: Broadcast):
    """Where the wanted words stand, in characters from the start of their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for low, high, data, words in word_groups(batch["text"], ALPHANUMERIC):
                row, term, start, end = _places(words, data, wanted.value)
                if not len(row):
                    continue
                base = int(words.starts[0])
                first = offsets[low:high]
                leads = np.concatenate([[0], np.cumsum((data[first[0]:offsets[high]] & 0xC0) != 0x80)])
                shift = (leads[base - first[0]] - leads[first - first[0]])[row]
                part = pa.array(row + low)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(part), batch["text_key"].take(part), pa.array(term.view(np.int64)),
                     pa.array(start + shift), pa.array(end + shift)], names=["doc_id", "text_key", "term", "start", "end"])
    return run


def _store_classes(docs: DataFrame, near_copies: bool, path: str) -> DataFrame:
    """Stored table: each different text, the ``root`` that it shares with its near copies, and if it is ``copied``."""
    if near_copies:
        classes = text_classes(docs)
    else:
        classes = docs.groupBy(text_key().alias("text_key")).agg(F.count(F.lit(1)).alias("rows")).withColumn("root", F.col("text_key"))
    classes.write.parquet(f"{path}/classes")
    classes = docs.sparkSession.read.parquet(f"{path}/classes")
    shared = classes.where("root != text_key").select(F.col("root").alias("head")).distinct()
    copied = (F.col("rows") > 1) | (F.col("root") != F.col("text_key")) | F.col("head").isNotNull()
    return classes.join(shared, F.col("text_key") == F.col("head"), "left").select("text_key", "root", copied.alias("copied"))


def revealing_terms(texts: DataFrame, found: DataFrame, classes: DataFrame, path: str) -> DataFrame:
    """Words that reveal an entity or its kind: ``term`` (hash), the ``share`` of its texts that hold one, and the ``bits`` it gives."""
    spark = texts.sparkSession
    texts = texts.select("text_key", "text")
    copied = key_filter(classes.where("copied"), "text_key")
    # Texts that may have copies, each once and with its class: far smaller to shuffle than their words.
    (texts.mapInArrow(keep_held(copied, "text_key"), "text_key long, text string").groupBy("text_key").agg(F.first("text").alias("text"))
     .join(classes, "text_key").select("text_key", "root", "text").write.parquet(f"{path}/copies"))
    copies = spark.read.parquet(f"{path}/copies")
    private = found.where(F.size("spans") > 0).select("text_key", "entities")
    entities = (private.select("text_key", F.explode("entities").alias("entity")).distinct().join(classes, "text_key")
                .select("entity", "root").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("entity_texts"))
                .where(F.col("entity_texts") >= LEAST_TEXTS))
    entities.write.parquet(f"{path}/frequent")
    entities = spark.read.parquet(f"{path}/frequent")
    meetings = _words_with(key_filter(private, "text_key"), key_filter(entities, "entity"))
    _count(texts, copies, copied, meetings).withColumnRenamed("n", "both").write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    compared = pairs.groupBy("entity").agg(F.count(F.lit(1)).alias("compared"))
    pairs = pairs.where(F.col("both") >= LEAST_TEXTS)
    counts = _count(texts, copies, copied, _words_of(key_filter(pairs, "term"))).select("term", F.col("n").alias("term_texts"))
    total = classes.where("root = text_key").agg(F.count(F.lit(1)).alias("total"))
    share, usual = F.col("both") / F.col("term_texts"), F.col("entity_texts") / F.col("total")
    bits = F.log2(share / usual)
    # By the Chernoff bound, a word without any tie to the kind reaches its share with a chance of 2 ** -surprise.
    surprise = F.col("both") * bits + F.when(share < 1, (F.col("term_texts") - F.col("both")) * F.log2((1 - share) / (1 - usual))).otherwise(0)
    of_kind = (bits >= LEAST_KIND_BITS) & (surprise >= F.log2("compared"))
    return (pairs.join(entities.join(compared, "entity"), "entity").join(counts, "term").join(F.broadcast(total))
            .where((share >= LEAST_SHARE) & F.when(F.col("entity").between(0, 3), of_kind).otherwise(bits >= LEAST_BITS))
            .select("term", share.alias("share"), bits.alias("bits"))
            .groupBy("term").agg(F.max("share").alias("share"), F.max("bits").alias("bits")))


def _spans(docs: DataFrame, near_copies: bool) -> tuple[DataFrame, DataFrame]:
    """Stored tables: the entities of each row, and the revealing words of each different (id, text) that has any."""
    spark = docs.sparkSession
    path = run_dir(spark, "private-data")
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    texts.mapInArrow(_find, _FOUND).write.parquet(f"{path}/entities")
    found = spark.read.parquet(f"{path}/entities")
    revealing_terms(texts, found, _store_classes(docs, near_copies, path), path).write.parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")
    (texts.mapInArrow(_locate(key_filter(terms, "term")), "doc_id long, text_key long, term long, start long, end long")
     .join(terms.select("term"), "term").groupBy("doc_id", "text_key")
     .agg(F.collect_set(F.struct("start", F.lit(4).cast("long").alias("kind"), "end")).alias("words"))
     .select(F.xxhash64("doc_id").alias("id_key"), "text_key", "words").write.parquet(f"{path}/places"))
    return found, spark.read.parquet(f"{path}/places")


def find_private_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and its ``spans``, sorted by start and kind.

    A span has a ``start`` and an ``end`` (exclusive) in characters and a
    ``kind``, an index of ``KINDS``. Null texts count as empty. Repeated rows
    come back as often as they are given; further columns are ignored.
    """
    found, places = _spans(docs, near_copies=True)
    words = F.filter(F.coalesce("words", F.array().cast("array<struct<start: long, kind: long, end: long>>")),
                     lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"])))
    return (found.withColumn("id_key", F.xxhash64("doc_id")).join(places, ["id_key", "text_key"], "left")
            .select("doc_id", F.array_sort(F.concat("spans", words)).alias("spans")))


def span_summary(found: DataFrame) -> DataFrame:
    """Counts by kind, all spans as text, and a SHA-256 digest of those that their form gives away."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"].cast("int")], s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *map(count, range(4)), F.sha2(text(base), 256).alias("base_sha256"), text("spans").alias("spans"), count(4))


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, words in zip(batch["text"].to_pylist(), batch["words"].to_pylist(), strict=True):
            base = personal_data(text) if text else []
            spans = sorted([*base, *((w["start"], w["kind"], w["end"]) for w in words or [])])
            parts, at = [], 0
            for start, kind, end in spans:
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if spans else text)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(out, pa.string())], names=["row", "masked"])


def mask_private_data(docs: DataFrame, near_copies: bool = True) -> DataFrame:
    """``docs`` with every entity and revealing word in ``text`` replaced by its kind in brackets.

    Spans that overlap become one. All rows and other columns stay as they are;
    so do texts without such a span. Without ``near_copies``, only exact copies
    are looked for, which gives the same result where no others are left.
    """
    places = _spans(docs, near_copies)[1]
    rows = docs.select(F.struct("*").alias("row"), "text", text_key().alias("text_key"), F.xxhash64("doc_id").alias("id_key"))
    joined = rows.join(places, ["id_key", "text_key"], "left").select("row", "text", "words")
    schema = f"row {docs.schema.simpleString()}, masked string"
    return joined.mapInArrow(_mask, schema).select(F.col("row").withField("text", F.col("masked")).alias("row")).select("row.*")
