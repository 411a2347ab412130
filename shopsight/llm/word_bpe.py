"""Byte-pair encoding and decoding with a word-level vocabulary file.

The file is a ``tokenizers`` JSON with byte-level BPE and a word-end suffix.
A word's merges are found with a segment tree over the ranks of its adjacent
pairs: the root names the leftmost pair of lowest rank, and a merge changes
three leaves. So a word of ``n`` bytes takes ``n log n`` steps, however long it
is. Words repeat, so each task keeps the ids of the words it has seen, up to a
fixed number.
"""

from __future__ import annotations

import ctypes
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, normalizers, pre_tokenizers

NO_PAIR = 1 << 62
WORDS_KEPT = 500_000
PART_BYTES = 1 << 21


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def merge_pairs(ids: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost pair of lowest rank until no pair has one.

    ``ranks`` gives the rank of a pair and the id that replaces it.
    """
    n, rank_of = len(ids), ranks.get
    # Leaf i is the pair that begins at i, as rank * n + i, so that the least leaf is the leftmost of its rank.
    tree = [NO_PAIR] * n
    tree += [found[0] * n + i if (found := rank_of(pair)) else NO_PAIR for i, pair in enumerate(zip(ids, ids[1:], strict=False))]
    tree.append(NO_PAIR)
    for i in range(n - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    ids = [*ids, -1]
    after, before = list(range(1, n + 1)), list(range(-1, n))
    while n > 1 and tree[1] != NO_PAIR:
        left = tree[1] % n
        right = after[left]
        end, start = after[right], before[left]
        ids[left] = ranks[ids[left], ids[right]][1]
        ids[right] = -1
        after[left] = end
        before[end] = left
        for i, pair in ((right, None), (left, (ids[left], ids[end])), (start, (ids[start], ids[left]))):
            if i < 0:
                continue
            found = rank_of(pair)
            value = found[0] * n + i if found else NO_PAIR
            i += n
            while tree[i] != value:
                tree[i] = value
                if i == 1:
                    break
                other = tree[i ^ 1]
                value = value if value < other else other
                i >>= 1
    return [x for x in ids if x >= 0]


class Memo(dict):
    """Keeps what ``make`` returns for each key."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self.make(key)
        return value


class WordBpe:
    """Encodes and decodes as the ``tokenizers`` library does with the same file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError(f"{path} isn't a lower-casing word BPE vocabulary without a decoder")
        vocab = model["vocab"]
        self.ranks = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = pa.array([t for t, _ in sorted({**vocab, **self.special}.items(), key=lambda x: x[1])])
        symbols, end = _byte_symbols(), model["end_of_word_suffix"]
        self.inner, self.last = ([vocab[s + tail] for s in symbols] for tail in ("", end))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(pattern)
        self.newer_case = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.newer_word = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words, self.chunks = Memo(self._word), Memo(self._chunk)

    def _word(self, word: str) -> bytes:
        data = word.encode()
        return array("i", merge_pairs([*(self.inner[b] for b in data[:-1]), self.last[data[-1]]], self.ranks)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        # Unicode versions differ in the characters that this Python doesn't know, so there the library's own tables count.
        if not chunk.isascii() and any(unicodedata.category(c) == "Cn" for c in set(chunk)):
            found = [x for x, _ in self.newer_word.pre_tokenize_str(self.newer_case.normalize_str(chunk))]
        else:
            found = self.word.findall(chunk)
        return b"".join([self.words[x] for x in found])

    def _encode_plain(self, text: str) -> bytes:
        # Each character is lowered by itself, so a sigma at a word's end stays the usual one.
        text = unicodedata.normalize("NFC", text).replace("\n", " ").replace("Σ", "σ").lower()
        return b"".join(map(self.chunks.__getitem__, text.split(" ")))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without added ones."""
        parts = self.split.split(text) if "<" in text else [text]
        ids = b"".join(np.int32(self.special[x]).tobytes() if i % 2 else self._encode_plain(x) for i, x in enumerate(parts))
        if max(len(self.words), len(self.chunks)) > WORDS_KEPT:
            self.forget()
        return np.frombuffer(ids, dtype=np.int32)

    def forget(self) -> None:
        """Drop the encoded words kept so far."""
        self.words.clear()
        self.chunks.clear()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list of ids, joined by one space."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


def release_memory() -> None:
    """Hand freed memory back to the system; without this a reused Python worker stays as large as it ever was."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@lru_cache(maxsize=1)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def _encode(path: str, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            low = size = 0
            found: list[np.ndarray] = []
            for i, text in enumerate(batch[width]):
                found.append(bpe.encode(text.as_py() or ""))
                size += found[-1].nbytes
                if size > PART_BYTES or i + 1 == len(batch):
                    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                    part = batch.slice(low, len(found))
                    yield pa.RecordBatch.from_arrays([*part.columns[:width], ids, bpe.decode(ids)],
                                                     names=[f"c{k}" for k in range(width + 2)])
                    low, size, found = i + 1, 0, []
        # The worker may live on for other stages.
        bpe.forget()
        release_memory()
    return run


def encode_texts(docs: DataFrame, path: str, columns: list[str], text: str = "text") -> DataFrame:
    """Chosen ``columns`` of ``docs`` with the ``ids`` of each text and the text ``decoded`` from them.

    ``path`` names the vocabulary file, which every executor must be able to
    read. Strings of special tokens inside a text become those tokens. Null and
    empty texts have no ids and decode to an empty text. Every row is encoded
    by itself, so repeated rows and ids don't matter.
    """
    kept = [docs.schema[c] for c in columns]
    schema = StructType([*(StructField(f"c{k}", f.dataType) for k, f in enumerate(kept)),
                         StructField(f"c{len(kept)}", ArrayType(IntegerType())), StructField(f"c{len(kept) + 1}", StringType())])
    return (docs.select(*columns, text).toDF(*[f"c{k}" for k in range(len(kept) + 1)])
            .mapInArrow(_encode(path, len(kept)), schema).toDF(*columns, "ids", "decoded"))


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Per encoded text: ``doc_id``, its number of tokens, and SHA-256 digests of the ids and the decoded text."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
