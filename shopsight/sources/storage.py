"""Stored tables on plain Parquet: keyed upsert, insert-if-absent, key indexes, day scans.

Parquet has no row-level MERGE, so an upsert first finds what a batch changes:
its rows meet the stored rows of the same keys, and one row per key stays by the
table's winner rule. Rows with new keys are appended, and only partitions in
which a stored row changes are rewritten; a batch that was merged before writes
nothing. Rewritten partitions are first written in full to the table's
``_merged`` folder, then copied over the old ones. A job that dies between the
two leaves a complete copy behind, and the next merge into the table finishes
the step, so no stored row is lost.

The winner rules are order-free (least or greatest of a total order), so
replaying a batch, or splitting the input differently, leaves the table
unchanged. A table format with MERGE (Delta, Iceberg) can replace this step
one-for-one; it assumes a single writer per table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files below ``path``."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS") or _has_data_folders(spark, path)


def _has_data_folders(spark: SparkSession, path: str) -> bool:
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs(spark, path)
    return any(not st.getPath().getName().startswith(("_", "."))
               for st in fs.listStatus(hpath))


def touched_partitions(batch: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch.

    The values are calendar days, so the list is bounded by the days a batch
    spans, not by its row count.
    """
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def _replace_partitions(spark: SparkSession, path: str, partition_col: str) -> None:
    """Copy the partitions in ``_merged`` over those of the table, and note that it is done."""
    merged = f"{path}/_merged"
    (spark.read.parquet(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    fs, done = _fs(spark, f"{merged}/_COPIED")
    fs.create(done, True).close()


def finish_merge(spark: SparkSession, path: str, partition_col: str) -> None:
    """Complete a merge into the table at ``path`` that was interrupted after its rows were written."""
    merged = f"{path}/_merged"
    if path_exists(spark, f"{merged}/_SUCCESS") and not path_exists(spark, f"{merged}/_COPIED"):
        _replace_partitions(spark, path, partition_col)


def keep_winner(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def _match(rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """``rows`` whose keys occur in ``others`` (``left_semi``) or don't (``left_anti``); nulls are equal."""
    others = others.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return rows.join(others, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), how)


def _stored(spark: SparkSession, path: str, like: DataFrame, partition_col: str, values: Sequence) -> DataFrame:
    """Some partitions of the table at ``path``, which has the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(path).where(F.col(partition_col).isin(list(values))).select(*like.columns)


#: A partition with more files than this is written anew, in fewer files, when it gets rows.
MANY_FILES = 200


def _crowded(spark: SparkSession, path: str, partition_col: str, values: Sequence) -> set:
    """Those of the given partitions that have too many files to append another."""
    fs, _ = _fs(spark, path)
    folders = {v: _fs(spark, f"{path}/{partition_col}={v}")[1] for v in values}
    return {v for v, folder in folders.items() if fs.exists(folder) and len(fs.listStatus(folder)) > MANY_FILES}


def keyed_merge(spark: SparkSession, batch: DataFrame, path: str, partition_col: str, keys: Sequence[str],
                merge: Callable[[DataFrame], DataFrame], together: Sequence[str] | None = None,
                held: Sequence | None = None) -> list:
    """Merge ``batch`` into the Parquet table at ``path`` with ``merge``.

    ``merge`` gets rows of the batch and the stored rows that share their
    ``together`` columns (by default the table's ``keys``), and turns them into
    the new rows, one per key. It must be order-free and idempotent, so that
    replays change nothing, and must not lose a key or move it to another
    partition. Stored rows are searched for in the partitions that the batch
    names, or in those that ``held`` lists. Returns the values of the partitions
    in which a row changed; only those are written.
    """
    finish_merge(spark, path, partition_col)
    # The batch feeds several actions; keep it so its upstream plan runs once.
    kept = batch.storageLevel.useMemory or batch.storageLevel.useDisk
    batch = batch if kept else batch.persist()
    cached = []
    try:
        touched = touched_partitions(batch, partition_col)
        if not touched:
            return []
        if not _has_data_folders(spark, path):
            (merge(batch).select(*batch.columns).hint("rebalance", partition_col)
             .write.mode("append").partitionBy(partition_col).parquet(path))
            return touched
        group = together or keys
        stored = _stored(spark, path, batch, partition_col, touched if held is None else held)
        # Most rows of a batch are new. Reading the stored keys alone shows which aren't.
        known = _match(stored.select(*group), batch, group, "left_semi").distinct().persist()
        cached.append(known)
        replaced: set = set()
        if known.count():
            met = _match(stored, known, group, "left_semi").persist()
            again = merge(met.unionByName(_match(batch, known, group, "left_semi"))).select(*batch.columns)
            again = _match(again, met, batch.columns, "left_anti").persist()
            cached += [met, again]
            new = _match(batch, known, group, "left_anti")
            touched = touched_partitions(again, partition_col)
            if touched:
                replaced = set(touched_partitions(_match(again, met, keys, "left_semi"), partition_col))
            touched = list({*touched, *touched_partitions(new, partition_col)})
            changed = merge(new).select(*batch.columns).unionByName(again)
        else:
            changed = merge(batch).select(*batch.columns)
        rewritten = replaced | _crowded(spark, path, partition_col, touched)
        inside = F.coalesce(F.col(partition_col).isin(list(rewritten)), F.lit(False))
        # What is cached of this table is lost as soon as it gets rows, so those to rewrite come first.
        if rewritten:
            rest = _stored(spark, path, batch, partition_col, rewritten)
            if replaced:
                rest = _match(rest, again, keys, "left_anti")
            (rest.unionByName(changed.where(inside)).hint("rebalance", partition_col)
             .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(f"{path}/_merged"))
        if set(touched) - rewritten:
            (changed.where(~inside).hint("rebalance", partition_col)
             .write.mode("append").partitionBy(partition_col).parquet(path))
        for rows in cached:
            rows.unpersist()
        if rewritten:
            _replace_partitions(spark, path, partition_col)
        return touched
    finally:
        for rows in cached:
            rows.unpersist()
        if not kept:
            batch.unpersist()


def keyed_upsert(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                 partition_col: str, order: Sequence[Column]) -> list:
    """Upsert ``batch`` into the table at ``path``: per key, the first row
    under ``order`` (over stored and new rows) wins. A key's rows all lie in one partition."""
    return keyed_merge(spark, batch, path, partition_col, keys, lambda rows: keep_winner(rows, keys, order))


def insert_if_absent(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                     partition_col: str) -> list:
    """Add the keys of ``batch`` that the table lacks (a set insert).

    New rows are appended, so no stored row is read twice or rewritten. Returns
    the values of the partitions that got rows.
    """
    rows = batch.select(*keys).distinct().persist()
    new = None
    try:
        touched = touched_partitions(rows, partition_col)
        new = rows
        if touched and _has_data_folders(spark, path):
            new = _match(rows, _stored(spark, path, rows, partition_col, touched), keys, "left_anti").persist()
            touched = touched_partitions(new, partition_col)
        if touched:
            new.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
        return touched
    finally:
        if new is not None and new is not rows:
            new.unpersist()
        rows.unpersist()


def index_partitions(spark: SparkSession, index: str, rows: DataFrame, key: str, block: str, partition_col: str) -> list:
    """The partitions of a table in which the ``index`` at that path has seen the keys of ``rows``; then adds ``rows`` to it.

    The index is a set of (``key``, ``partition_col``) in partitions by
    ``block``, a column of ``rows`` that follows from the key. Only the blocks of
    the given keys are read. No two of ``rows`` are equal.
    """
    places, held = rows.select(key, partition_col, block), []
    entries = None
    try:
        if _has_data_folders(spark, index):
            entries = _match(_stored(spark, index, places, block, touched_partitions(places, block)), places, [key], "left_semi").persist()
            held = touched_partitions(entries, partition_col)
        new = _match(places, entries, places.columns, "left_anti") if held else places
        new.hint("rebalance", block).write.mode("append").partitionBy(block).parquet(index)
        return held
    finally:
        if entries is not None:
            entries.unpersist()


def read_stored(spark: SparkSession, path: str, columns: Sequence[str],
                like: DataFrame | None = None) -> DataFrame:
    """A stored table with its columns in the given order.

    Nothing is written for an empty table; ``like``, a DataFrame of the same
    columns, then gives the types of the empty result.
    """
    if like is not None and not _has_data_folders(spark, path):
        return spark.createDataFrame([], like.schema).select(*columns)
    return spark.read.parquet(path).select(*columns)


def remove_partitions(spark: SparkSession, path: str, partition_col: str, values: Sequence) -> None:
    """Delete partitions of the table at ``path``. Only for those that the caller created in the same run."""
    for value in values:
        fs, folder = _fs(spark, f"{path}/{partition_col}={value}")
        fs.delete(folder, True)


def scan_day(spark: SparkSession, path: str, date_col: str, day) -> DataFrame:
    """One day of a date-partitioned table; the filter prunes partitions."""
    return spark.read.parquet(path).where(F.col(date_col) == F.lit(day).cast("date"))
