"""Versioned tables: whole changes, stopped jobs, and files merged without losing a row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sinks import versioned

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
DAY = T.StructField("day", T.DateType())
D = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(5)]


def rows_of(spark, rows):
    return spark.createDataFrame(rows, T.StructType([*SCHEMA.fields, DAY]))


def stored(spark, path):
    return sorted(map(tuple, versioned.read(spark, path, SCHEMA, DAY).collect()), key=str)


def test_replace_append_and_rewrite(spark, tmp_path):
    path = str(tmp_path / "table")
    assert not versioned.exists(spark, path) and stored(spark, path) == []
    versioned.replace(rows_of(spark, [(1, "a", D[0]), (2, None, D[1]), (3, "", None)]), path, DAY)
    versioned.append(rows_of(spark, [(4, " d ", D[0])]), path, DAY)
    assert stored(spark, path) == sorted([(1, "a", D[0]), (2, None, D[1]), (3, "", None), (4, " d ", D[0])], key=str)
    days = rows_of(spark, [(0, "", D[0]), (0, "", None)]).select("day")
    versioned.rewrite(spark, path, SCHEMA, DAY, days, lambda rows: rows.where("id <> 1").withColumn("note", F.lit("new")))
    assert stored(spark, path) == sorted([(2, None, D[1]), (3, "new", None), (4, "new", D[0])], key=str)
    assert len(versioned.unused_folders(spark, path)) == 3
    with pytest.raises(ValueError, match="other partitions"):
        versioned.rewrite(spark, path, SCHEMA, DAY, days, lambda rows: rows.withColumn("day", F.lit(D[3])))
    versioned.replace(rows_of(spark, []), path, DAY)
    assert stored(spark, path) == [] and versioned.exists(spark, path)


def test_a_failed_check_or_a_stopped_commit_keeps_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "table")
    versioned.replace(rows_of(spark, [(1, "a", D[0])]), path, DAY)

    def refuse(written):
        assert written.count() == 2
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        versioned.replace(rows_of(spark, [(2, "b", D[0]), (3, "c", D[1])]), path, DAY, refuse)
    assert stored(spark, path) == [(1, "a", D[0])]
    # a writer that stopped inside its commit file leaves it without an end
    (tmp_path / "table" / "commits" / "000000002").write_text("written=gone/day=2025-01-01")
    assert stored(spark, path) == [(1, "a", D[0])]
    versioned.append(rows_of(spark, [(5, "e", D[4])]), path, DAY)
    assert stored(spark, path) == [(1, "a", D[0]), (5, "e", D[4])]


def test_two_writers_do_not_undo_each_other(spark, tmp_path):
    path = str(tmp_path / "table")
    versioned.replace(rows_of(spark, [(1, "a", D[0])]), path, DAY)

    def meanwhile(written):
        versioned.append(rows_of(spark, [(2, "b", D[1])]), path, DAY)

    with pytest.raises(versioned.ChangedMeanwhile):
        versioned.replace(rows_of(spark, [(3, "c", D[0])]), path, DAY, meanwhile)
    assert stored(spark, path) == [(1, "a", D[0]), (2, "b", D[1])]


def test_compaction_can_stop_and_go_on(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = [(i, f"note {i}" if i % 7 else None, D[i % 5] if i % 11 else None) for i in range(300)]
    for i in range(3):
        versioned.append(rows_of(spark, rows[i::3]).repartition(4), path, DAY)
    before, files = stored(spark, path), versioned.partition_files(spark, path)
    rewrite, calls = versioned.rewrite, []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return rewrite(*args)

    monkeypatch.setattr(versioned, "rewrite", stopped)
    with pytest.raises(KeyboardInterrupt):
        versioned.compact(spark, path, SCHEMA, DAY, "id", partitions_at_once=2)
    assert stored(spark, path) == before
    monkeypatch.setattr(versioned, "rewrite", rewrite)
    assert versioned.compact(spark, path, SCHEMA, DAY, "id", partitions_at_once=2) == len(files) - 2
    assert stored(spark, path) == before
    assert all(n == 1 for n, _ in versioned.partition_files(spark, path).values()) and min(n for n, _ in files.values()) > 3
    assert versioned.compact(spark, path, SCHEMA, DAY, "id") == 0
    # files may also be split, where a partition is larger than one should be
    versioned.append(rows_of(spark, rows).repartition(30), path, DAY)
    versioned.compact(spark, path, SCHEMA, DAY, "id", file_bytes=12_000)
    assert all(n >= 2 for n, _ in versioned.partition_files(spark, path).values()) and len(stored(spark, path)) == 600
