import hashlib

import pytest
from odd_rows import odd_texts, prose
from pyspark.sql import functions as F

from shopsight.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """The root over ``leaves``, and for each of them its siblings as (left, right) from the bottom up."""
    steps, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for at in runs:
            run = nodes[at:at + 16]
            for i in range(len(run)):
                for m in members[at + i]:
                    steps[m].append(("".join(run[:i]), "".join(run[i + 1:])))
        members = [sum(members[at:at + 16], []) for at in runs]
        nodes = [sha(*nodes[at:at + 16]) for at in runs]
    return nodes[0], steps


@pytest.mark.parametrize("sizes", [[17, 1, 300], [16, 2, 33, 1] + [1] * 16])
def test_manifest_equals_a_plain_tree(spark, sizes):
    names = [None, *sorted(["", "Z", "a", "é", *(f"s{i}" for i in range(20))], key=str.encode)]
    rows = [(1000 * g + i, names[g], "en", None if i % 7 == 0 else i, prose(i, 6) if i % 5 else None, "x")
            for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, digest string")
    lower = F.struct(*[F.lower("text").alias("text") if f == "text" else F.col(f) for f in manifest.FIELDS])
    got = manifest.build_manifest(docs.withColumn("size", lower).repartition(5), found="size")
    got = {r["doc_id"]: r for r in got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("steps"))).collect()}
    groups = [[r[:5] for r in rows if r[1] == name] for name in names[:len(sizes)]]
    trees = [plain_tree([leaf(r) for r in group]) for group in groups]
    root, above = plain_tree([top for top, _ in trees])
    for group, (top, steps), over in zip(groups, trees, above, strict=True):
        for row, own in zip(group, steps, strict=True):
            r = got.pop(row[0])
            assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf(row), top, root, root)
            assert [tuple(s) for s in r["steps"]] == own + over
            assert r["found_leaf"] == leaf((*row[:4], row[4] and row[4].lower()))
    assert not got


def test_odd_rows_and_an_empty_table(spark):
    rows = [(i if isinstance(i, int) else None, None, "en", 1, t) for i, t in odd_texts()]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    got = manifest.build_manifest(docs)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "steps"]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r)))
    found = got.collect()
    assert {r["root"] for r in found} == {plain_tree([leaf(r) for r in ordered])[0]}
    assert sorted(r["leaf"] for r in found) == sorted(map(leaf, rows))
    assert {r["root"] for r in manifest.build_manifest(docs.repartition(3)).collect()} == {found[0]["root"]}
    assert manifest.build_manifest(docs.limit(0)).count() == 0
