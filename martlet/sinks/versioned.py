"""Stored tables that change all at once.

A plain Parquet folder shows readers half of a rewrite, and a stopped job leaves
it so. Here every write goes to a folder of its own, and a small file then names
all folders that make up the table::

    <path>/data/written=<id>/<partition column>=<value>/part-*.parquet
    <path>/commits/<number>

The last complete file under ``commits`` is the table. A job that stops before
writing it has changed nothing, and readers keep the version they opened. A
change made meanwhile by another writer raises :class:`ChangedMeanwhile`.

Folders of earlier versions stay, so that running readers can finish;
:func:`unused_folders` lists those that may be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sinks.storage import fresh_dir, fs_path, list_names, remove_own

_WRITTEN = "written"
_MEMBER = "table"
_END = "end"


class ChangedMeanwhile(RuntimeError):
    """Another writer changed the table since this job read it."""


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _current(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The number of the last commit file, complete or not, and the folders of the last complete one."""
    numbers = sorted((int(n) for n in list_names(spark, f"{path}/commits") if n.isdigit()), reverse=True)
    for number in numbers:
        *folders, end = _read_text(spark, f"{path}/commits/{number:09d}").split("\n")
        if end == _END:
            return numbers[0], folders
    return (numbers[0] if numbers else 0), []


def _commit(spark: SparkSession, path: str, after: int, folders: Sequence[str]) -> None:
    fs, hpath = fs_path(spark, f"{path}/commits/{after + 1:09d}")
    try:
        stream = fs.create(hpath, False)
    except Exception as error:
        if fs.exists(hpath):
            raise ChangedMeanwhile(f"{path} was changed by another job") from error
        raise
    stream.write(bytearray("\n".join([*folders, _END]).encode()))
    stream.close()


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was ever stored at ``path``."""
    return _current(spark, path.rstrip("/"))[0] > 0


def _read(spark: SparkSession, path: str, folders: Sequence[str], schema: T.StructType, partition: T.StructField | None) -> DataFrame:
    fields = [*schema.fields, *([partition] if partition and partition.name not in schema.fieldNames() else [])]
    if not folders:
        return spark.createDataFrame([], T.StructType(fields))
    stored = spark.read.schema(T.StructType([*fields, T.StructField(_WRITTEN, T.StringType())])).option("basePath", f"{path}/data")
    return stored.parquet(*[f"{path}/data/{f}" for f in folders]).select(*[f.name for f in fields])


def data_paths(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the table as of now."""
    path = path.rstrip("/")
    return [f"{path}/data/{folder}" for folder in _current(spark, path)[1]]


def read(spark: SparkSession, path: str, schema: T.StructType, partition: T.StructField | None = None) -> DataFrame:
    """The table at ``path`` as of now; a filter on its partition column skips folders."""
    path = path.rstrip("/")
    return _read(spark, path, _current(spark, path)[1], schema, partition)


def _write(rows: DataFrame, path: str, partition: T.StructField | None) -> list[str]:
    spark = rows.sparkSession
    folder = f"{_WRITTEN}={uuid.uuid4().hex}"
    writer = rows.write.partitionBy(partition.name) if partition else rows.write
    writer.parquet(f"{path}/data/{folder}")
    if not partition:
        return [folder]
    return sorted(f"{folder}/{name}" for name in list_names(spark, f"{path}/data/{folder}") if "=" in name)


def replace(rows: DataFrame, path: str, partition: T.StructField | None = None,
            check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Make ``rows`` the whole table. ``check`` sees them as written and may raise to keep the earlier table."""
    spark, path = rows.sparkSession, path.rstrip("/")
    number, _ = _current(spark, path)
    folders = _write(rows, path, partition)
    written = _read(spark, path, folders, rows.schema, None)
    if check:
        check(written)
    _commit(spark, path, number, folders)
    return written


def replace_together(tables: dict[str, DataFrame], path: str) -> None:
    """Make ``tables``, by name, the whole content of ``path``; all of them change in one step. :func:`read_member` reads one."""
    path, folder = path.rstrip("/"), f"{_WRITTEN}={uuid.uuid4().hex}"
    spark = next(iter(tables.values())).sparkSession
    number, _ = _current(spark, path)
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/data/{folder}/{_MEMBER}={name}")
    _commit(spark, path, number, [f"{folder}/{_MEMBER}={name}" for name in tables])


def read_member(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """The table ``name`` of those stored together at ``path``."""
    path = path.rstrip("/")
    return _read(spark, path, [f for f in _current(spark, path)[1] if _partition_of(f) == f"{_MEMBER}={name}"], schema, None)


def append(rows: DataFrame, path: str, partition: T.StructField | None = None) -> None:
    """Add ``rows`` to the table."""
    spark, path = rows.sparkSession, path.rstrip("/")
    number, folders = _current(spark, path)
    _commit(spark, path, number, [*folders, *_write(rows, path, partition)])


def rewrite(spark: SparkSession, path: str, schema: T.StructType, partition: T.StructField, values: DataFrame,
            change: Callable[[DataFrame], DataFrame], check: Callable[[DataFrame], None] | None = None) -> None:
    """Replace the rows of some partitions by what ``change`` makes of them, in one step; the others stay untouched.

    ``values`` holds the partition values concerned, one column named as the
    partition column; they are few enough for the driver, as the table's folders
    are. ``change`` must return rows of these partitions alone. ``check`` sees
    these as written, before they count.
    """
    path = path.rstrip("/")
    number, folders = _current(spark, path)
    names = {f"{partition.name}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for (v,) in values.select(partition.name).distinct().collect()}
    old = [f for f in folders if _partition_of(f) in names]
    changed = change(_read(spark, path, old, schema, partition))
    new = _write(changed, path, partition)
    if strays := {_partition_of(f) for f in new} - names:
        raise ValueError(f"changed rows belong to other partitions: {sorted(strays)[:5]}")
    if check:
        check(_read(spark, path, new, schema, partition))
    _commit(spark, path, number, [*[f for f in folders if _partition_of(f) not in names], *new])


class DuplicateKeys(ValueError):
    """Updates repeat or omit a key, so an upsert could not say which row wins."""


def upsert(updates: DataFrame, path: str, schema: T.StructType, keys: Sequence[str], replace_stored: bool = True) -> DataFrame:
    """Insert ``updates`` by ``keys`` into an unpartitioned table, in one step; returns the table.

    Stored rows of the same key are replaced in every column or, without
    ``replace_stored``, kept. Repeated or NULL keys among the updates are rejected.
    The table is written whole: this suits small ones, such as a row per day.
    """
    spark, path = updates.sparkSession, path.rstrip("/")
    number, folders = _current(spark, path)
    # computed once: they are checked, matched and written
    stage = fresh_dir(spark, "upsert")
    updates.select(*schema.fieldNames()).write.parquet(stage)
    try:
        new, stored = spark.read.schema(schema).parquet(stage), _read(spark, path, folders, schema, None)
        omitted = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        bad = new.groupBy(*keys).agg(F.count("*").alias("_n")).where(omitted | (F.col("_n") > 1)).first()
        if bad:
            raise DuplicateKeys(f"updates repeat or omit key {bad.asDict()}")
        if replace_stored:
            stored = stored.join(new.select(*keys), list(keys), "left_anti")
        else:
            new = new.join(stored.select(*keys), list(keys), "left_anti")
        merged = _write(stored.select(*schema.fieldNames()).unionByName(new.select(*schema.fieldNames())).coalesce(1), path, None)
        _commit(spark, path, number, merged)
    finally:
        remove_own(spark, stage)
    return _read(spark, path, merged, schema, None)


def partition_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Number of files and their bytes in each partition (``column=value``) of the table."""
    path, sizes = path.rstrip("/"), {}
    for folder in _current(spark, path)[1]:
        fs, hpath = fs_path(spark, f"{path}/data/{folder}")
        files = [s.getLen() for s in fs.listStatus(hpath) if s.getPath().getName().endswith(".parquet")]
        n, size = sizes.get(_partition_of(folder), (0, 0))
        sizes[_partition_of(folder)] = n + len(files), size + sum(files)
    return sizes


def compact(spark: SparkSession, path: str, schema: T.StructType, partition: T.StructField, spread: str,
            file_bytes: int = 128 << 20, partitions_at_once: int = 100) -> int:
    """Merge each partition's small files into files of about ``file_bytes``; returns the number of partitions merged.

    Rows are dealt to a partition's files by the hash of ``spread``, a column of
    many values. Every ``partitions_at_once`` partitions are swapped in together,
    so a stopped run keeps what it finished, and the next one goes on with the
    rest. A partition that needs no fewer files is left alone.
    """
    wanted = {}
    for name, (files, size) in partition_files(spark, path).items():
        if files > (target := max(1, -(-size // file_bytes))):
            wanted[name.partition("=")[2]] = target
    names = sorted(wanted)
    kind = partition.dataType.simpleString()
    for at in range(0, len(names), partitions_at_once):
        # one row per partition
        some = spark.createDataFrame([(n, wanted[n]) for n in names[at : at + partitions_at_once]], "value string, files int")
        value = F.when(F.col("value") != "__HIVE_DEFAULT_PARTITION__", F.col("value")).cast(kind)
        targets = some.select(value.alias("_value"), "files")

        def merged(rows: DataFrame) -> DataFrame:
            sized = rows.join(F.broadcast(targets), F.col(partition.name).eqNullSafe(F.col("_value")))
            file = F.pmod(F.xxhash64(spread), F.col("files"))
            tasks = sum(wanted[n] for n in names[at : at + partitions_at_once])
            return sized.repartition(tasks, partition.name, file).drop("_value", "files")

        rewrite(spark, path, schema, partition, targets.withColumnRenamed("_value", partition.name), merged)
    return len(names)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Data folders that the current version does not use, for whoever cleans up the storage."""
    path = path.rstrip("/")
    used = set(_current(spark, path)[1])
    written = [f"{w}" for w in list_names(spark, f"{path}/data") if w.startswith(f"{_WRITTEN}=")]
    found = []
    for folder in written:
        inner = [f"{folder}/{n}" for n in list_names(spark, f"{path}/data/{folder}") if "=" in n]
        found += [f for f in (inner or [folder]) if f not in used]
    return [f"{path}/data/{f}" for f in sorted(found)]
