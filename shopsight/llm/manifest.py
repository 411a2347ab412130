"""A manifest that proves, document by document, what a dataset holds.

Every document gets a digest of its fields, its leaf. The leaves of a group (by
default a source) are hashed in runs of 16, the results again, and so on, up to
one digest for the group; the groups' digests are joined to one root likewise.
Whoever knows the root can check a single document by hashing it and folding the
digests beside its way up: about 15 for each power of 16 in the number of rows.

Each level is one pass of window functions: lag and lead columns at fixed
offsets, masked by a node's slot in its run and by the run's length, give the
siblings, and the first row of each run hashes the run to its parent. A window
covers a single run, so a group with most of the rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.session import run_dir

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left:string,right:string>>"


def digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values as lowercase hex: of each its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings on the way up, level by level, left to right."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda step: F.concat(step["left"], step["right"]))), 256)


def _number(nodes: DataFrame, order: Sequence[Column], path: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree and its ``size``.

    Rows are sorted over all tasks at once and stored; a node's place is its
    place within its task's part of the tree plus the sizes of the parts before.
    """
    (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``run``, and the digests to the ``left`` and ``right`` of each in its run."""
    nodes = nodes.withColumn("run", F.floor(F.col("place") / FANOUT))
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    run = Window.partitionBy("tree", "run").orderBy("place")
    left = [F.when(slot >= k, F.lag("digest", k).over(run)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(run)) for k in range(1, FANOUT)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The nodes of all trees, level by level: each level above the leaves is stored."""
    levels, longest = [leaves], leaves.agg(F.max("size")).head()[0] or 0
    while longest > 1:
        first = _with_siblings(levels[-1].select("tree", "place", "size", "digest")).where(f"size > 1 and place % {FANOUT} = 0")
        (first.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"),
                      F.sha2(F.concat("digest", "right"), 256).alias("digest"))
         .write.parquet(f"{path}-{len(levels)}"))
        levels.append(leaves.sparkSession.read.parquet(f"{path}-{len(levels)}"))
        longest = -(-longest // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree, and its level."""
    return reduce(DataFrame.unionByName, [
        nodes.where("size = 1").select("tree", "digest", F.lit(level).alias("level")) for level, nodes in enumerate(levels)])


def _prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with what ``tops`` knows of their tree, and the siblings up to the root in ``steps``.

    A tree's top passes its columns down to its children, theirs to their own.
    """
    known = [c for c in tops.columns if c not in ("tree", "level", "steps")]
    for level in range(len(levels) - 1, -1, -1):
        own = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("run"), *known, F.col("steps").alias("above"))
        if level < len(levels) - 1:
            own = own.unionByName(nodes.select("tree", F.col("place").alias("run"), *known, F.col("steps").alias("above")))
        here = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(STEPS))
        nodes = (_with_siblings(levels[level]).join(own, ["tree", "run"])
                 .withColumn("steps", F.concat(here, "above")).drop("above", "left", "right", "run"))
    return nodes


def build_manifest(docs: DataFrame, group: str = "source", key: str = "doc_id", fields: Sequence[str] = FIELDS,
                   found: str | None = None) -> DataFrame:
    """Per row of ``docs``: its ``leaf``, its group's ``subroot``, the dataset's ``root`` and the ``steps`` between.

    ``steps`` holds the siblings to the left and right on each level; ``fold``
    leads from a leaf over them to the root. Groups are ordered by the bytes of
    their name and rows within one by ``key``, in both nulls first; rows with
    the same key by their leaf, so the root doesn't depend on the order in which
    rows are read. Repeated rows are leaves of their own. A group of one row has
    its leaf as subroot. Columns other than ``fields`` are ignored.

    ``found`` names a struct column with the same fields as they were met
    elsewhere, say in a copy to be checked; their digest comes back as
    ``found_leaf``. An empty table gives an empty manifest.
    """
    path = run_dir(docs.sparkSession, "manifest")
    # A prefix keeps the group without a name apart from one with an empty name, and before it.
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
                       digest([F.col(f) for f in fields]).alias("digest"),
                       digest([F.col(found)[f] for f in fields] if found else [F.lit(None)]).alias("found_leaf"))
    rows.write.parquet(f"{path}/digests")
    rows = docs.sparkSession.read.parquet(f"{path}/digests")
    levels = _levels(_number(rows, [F.col("key"), F.col("digest")], f"{path}/leaves"), f"{path}/level")

    groups = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("level").alias("own_level"))
    above = _levels(_number(groups, [F.col("name")], f"{path}/groups"), f"{path}/group-level")
    root = _tops(above).select("tree", "level", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
    tops = _prove(above, root).select(F.col("name").alias("tree"), F.col("own_level").alias("level"), F.col("digest").alias("subroot"), "root", "steps")
    # Every level of the groups reads the tops, so they are stored.
    tops.write.parquet(f"{path}/tops")
    leaves = _prove(levels, docs.sparkSession.read.parquet(f"{path}/tops")).select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "steps", "found_leaf")
    return leaves if found else leaves.drop("found_leaf")
