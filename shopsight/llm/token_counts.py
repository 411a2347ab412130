"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A SentencePiece model keeps a text's every character in memory several times
while it encodes it. Texts above a fixed length are therefore encoded in chunks
that overlap, and the chunks' tokens are spliced where both encodings have a
token boundary that no other text around it could move. Such a boundary lies
between two characters that no piece of the vocabulary holds side by side; with
byte-pair merges, nothing then reaches across. An overlap that has no such
boundary is doubled until it has one or the text ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 256
TOKEN_LIMIT = 4096
BATCH_CHARS = 1 << 20


class PieceCounter:
    """Counts the tokens of texts as the ``sentencepiece`` library does, without begin and end."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # Characters of each piece. A character that no piece has is spelt in bytes; its first byte counts.
        self.lengths = [len(p) if not self.model.is_byte(i) else int(int(p[1:-1], 16) & 0xC0 != 0x80)
                        for i, p in enumerate(pieces)]
        self.neighbours = {a + b for piece in pieces for a, b in zip(piece, piece[1:], strict=False)}

    def _encode(self, text: str, low: int, high: int) -> tuple[int, dict[int, int]]:
        """The number of tokens of ``text[low:high]``, and how many lie before each stable boundary inside."""
        found, at = {}, low - 1  # the library puts a space before the first character
        ids = self.model.encode(text[low:high])
        for n, x in enumerate(ids):
            if at > low and text[at - 1:at + 1].replace(" ", SPACE) not in self.neighbours:
                found[at] = n
            at += self.lengths[x]
        return len(ids), found

    def _count_huge(self, text: str) -> int:
        total = before = low = 0
        high = self.chunk
        tokens, old = self._encode(text, low, high)
        while high < len(text):
            ahead, overlap, cut = min(len(text), high + self.chunk), self.overlap, None
            while cut is None and overlap < high - low:
                back = high - overlap
                more, new = self._encode(text, back, ahead)
                cut = next((x for x in new if x in old), None)
                overlap *= 2
            if cut is None:  # nothing to splice at in the whole chunk
                high = min(len(text), 2 * high - low)
                tokens, old = self._encode(text, low, high)
            else:
                total += old[cut] - before
                tokens, old, before, low, high = more, new, new[cut], back, ahead
        return total + tokens - before

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        short = iter(self.model.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else self._count_huge(t) for t in texts]


@lru_cache(maxsize=1)
def load(path: str) -> PieceCounter:
    return PieceCounter(path)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(path)
        for batch in batches:
            texts = batch["text"].fill_null("")
            counts, part, size = [], [], 0
            for text in texts:
                part.append(text.as_py())
                size += len(part[-1])
                if size > BATCH_CHARS:
                    counts += counter.count(part)
                    part, size = [], 0
            counts += counter.count(part)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, and ``over_limit`` (more than ``limit`` tokens).

    ``path`` names a SentencePiece model that every executor can read. Begin
    and end tokens aren't counted. Null and empty texts have no tokens. Rows
    are counted one by one, so repeated rows and ids don't matter.
    """
    return (docs.select("doc_id", "text").mapInArrow(_count(path), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
