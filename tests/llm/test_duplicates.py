import random
import tracemalloc

import numpy as np
import pyarrow as pa
from odd_rows import odd_texts, prose, table

from shopsight.llm import darts, embedding_duplicates, near_duplicates
from shopsight.llm.words import ALPHANUMERIC, cut_words, mix, text_bytes


def _components(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_dart_signatures_estimate_weighted_jaccard():
    r = np.random.default_rng(1)
    elements = mix(np.arange(300, dtype=np.uint64))
    a, b = r.uniform(0.1, 4, 300), r.uniform(0.1, 4, 300)
    s = darts.signatures(np.tile(elements, 2), np.repeat([0, 1], 300), np.concatenate([a, b]), 2, 4000)
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_a_signature_does_not_depend_on_other_rows():
    elements = mix(np.arange(40, dtype=np.uint64))
    rows, weights = np.repeat([0, 1], [3, 37]), np.ones(40)
    both = darts.signatures(elements, rows, weights, 2, 64)
    assert (both[:1] == darts.signatures(elements[:3], rows[:3], weights[:3], 1, 64)).all()


def _similarity(a, b):
    def count(text):
        words = [w.strip(".") for w in text.split()]
        return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
    a, b = set(count(a)), set(count(b))
    return len(a & b) / len(a | b)


def test_classes_equal_those_of_all_pairs(spark):
    r = random.Random(2)
    texts = []
    for group in range(12):
        words = prose(group, 120).split()
        for _ in range(8):  # each copy changes the last one, so the ends of a group differ
            words[r.randrange(len(words))] = "new" + str(r.random())[2:]
            texts.append(" ".join(words))
    texts += texts[:5]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if _similarity(texts[i], texts[j]) >= 0.8]
    rows = near_duplicates.near_duplicate_classes(table(spark, list(enumerate(texts)))).collect()
    assert [c for _, c in sorted((r["doc_id"], r["class_id"]) for r in rows)] == _components(len(texts), linked)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    words = prose(1, 200).split()
    texts = [" ".join([*words, "end" + str(i)]) for i in range(30)]
    rows = near_duplicates.near_duplicate_classes(table(spark, list(enumerate(texts)))).collect()
    assert {r["class_id"] for r in rows} == {0}


def test_comparing_two_short_texts_takes_little_memory():
    text = prose(3, 100)
    words = cut_words(*text_bytes(pa.array([text, text + " end"])), ALPHANUMERIC)
    near_duplicates.similar(words, 5, 0.8)  # fills lasting tables
    tracemalloc.start()
    try:
        assert near_duplicates.similar(words, 5, 0.8).all()
        assert tracemalloc.get_traced_memory()[1] < 1 << 20
    finally:
        tracemalloc.stop()


def test_one_row_of_each_class_stays(spark):
    docs = table(spark, odd_texts())
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    # Null counts as empty; of the four texts without content the least id stays.
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "2", "3", "4", "7", "8", "None"]
    assert near_duplicates.keep_one_per_class(docs.limit(0)).count() == 0


def test_embedding_classes_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 40)
    r = np.random.default_rng(3)
    centres = r.normal(size=(30, 16))
    vectors = [*(centres[r.integers(30, size=150)] + 0.25 * r.normal(size=(150, 16))), *centres[:5], *centres[:5]]
    unit = np.array([np.float32(v).astype(float) for v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    n = len(vectors)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, [float(x) for x in v], 1, "k") for i, v in enumerate(vectors)] + [(n + i, v, 1, "k") for i, v in enumerate(odd)]
    table_ = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, key string")
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_duplicates.embedding_classes(table_).collect()}
    label = _components(n, np.argwhere(near))
    assert got == {i: (int(near[i].sum()) if i < n else 0, c, c == i) for i, c in enumerate([*label, *range(n, n + len(odd))])}
    assert embedding_duplicates.embedding_classes(table_.limit(0)).count() == 0


def test_the_quantised_bound_misses_no_pair():
    r = np.random.default_rng(4)
    a, b = r.normal(size=(200, 8)), r.normal(size=(300, 8))
    a, b = a / np.linalg.norm(a, axis=1, keepdims=True), b / np.linalg.norm(b, axis=1, keepdims=True)
    assert set(zip(*embedding_duplicates.close_pairs(a, b, 0.6), strict=True)) == set(map(tuple, np.argwhere(a @ b.T >= 0.6)))
