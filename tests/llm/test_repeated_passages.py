import random
import re

import numpy as np
import pytest
from odd_rows import odd_texts, prose, table

from shopsight.llm import repeated_passages
from shopsight.llm.repeated_passages import remove_repeated_passages

SEPARATORS = [" ", "  ", "\n", "\t\r\n"]


def plain(texts, size):
    """What stays of each text, comparing every window with all earlier ones."""
    seen, result = set(), []
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone |= set(range(i, i + size))
            seen.add(window)
        result.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return result


def passages(seed, n_texts, size):
    """Random texts that share runs of words around ``size``, with copies and words that repeat within a text."""
    r = random.Random(seed)
    shared = [prose(seed + i, size + r.randint(-2, 12)).split() for i in range(6)]
    texts = []
    for i in range(n_texts):
        words = []
        for _ in range(r.randint(0, 5)):
            words += r.choice(shared) if r.random() < 0.6 else prose(r.random(), r.randint(1, 2 * size)).split()
        words += ["again"] * r.choice([0, 0, 0, size + 5]) + ["to", "and", "fro"] * r.choice([0, 0, size])
        texts.append((i, "".join(w + r.choice(SEPARATORS) for w in words)))
    return texts + [(n_texts + i, texts[i][1]) for i in range(5)]


@pytest.mark.parametrize("size", [20, 7, 1])
def test_what_stays_equals_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 4000)
    texts = passages(size, 80, size)
    got = [tuple(r) for r in remove_repeated_passages(table(spark, texts).repartition(4), size).collect()]
    assert sorted(got) == plain(texts, size)


def test_odd_rows(spark):
    copy = odd_texts()[3][1]
    texts = [(i, t) for i, t in odd_texts() if i != "none"] + [(10, copy[100:]), (11, copy.upper()), ("none", copy)]
    got = [tuple(r) for r in remove_repeated_passages(table(spark, texts)).collect()]
    # The repeated row 4 is one document, and the row without an id comes last.
    expected = plain(texts[:5] + texts[6:], 20)
    expected = [(None if d == "none" else d, *rest) for d, *rest in [*expected, expected[4]]]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert remove_repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_representatives_are_the_first_least_hashes():
    hashes = np.random.default_rng(1).integers(0, 9, 200).astype(np.uint64)
    for count in (1, 2, 5, 11, 16):
        expected = [i + int(np.argmin(hashes[i:i + count])) for i in range(200 - count + 1)]
        assert repeated_passages.representatives(hashes, count)[:len(expected)].tolist() == expected
