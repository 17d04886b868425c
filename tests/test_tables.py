from __future__ import annotations

import random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staycast.sources.folders import Folder
from staycast.sources.tables import (
    KeyedTable,
    VersionedTable,
    open_table,
    create_small_df,
    stage,
)


def test_write_overwrites_table_atomically(spark, output):
    table = VersionedTable(output)
    with pytest.raises(FileNotFoundError, match="No finished table"):
        table.read()
    table.write(spark.range(5))
    table.write(spark.range(3), "second")
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df, "third")
    assert VersionedTable(output).read().count() == 3
    assert table.has("second") and not table.has("third")
    assert (
        table.write(spark.range(7), "third").count()
        == VersionedTable(output).read().count()
        == 7
    )


def test_upserts_match_reference_dict_across_snapshots(spark, output, as_if_large):
    rng, expected = random.Random(0), {}
    for step in range(6):
        changes = {key: step for key in rng.sample([None, *range(6)], 3)}
        KeyedTable(output, ["key"]).upsert(
            create_small_df(spark, changes.items(), "key int, step int")
        )
        expected |= changes
        rows = open_table(output).read().collect()
        assert len(rows) == len(expected) and dict(rows) == expected
    kinds = [version.kind for version in VersionedTable(output).versions()]
    assert kinds == ["full", "changes", "changes"] * 2 + ["full", "changes"]


def test_key_lookup_prunes_partitions(spark, output, tmp_path):
    table = KeyedTable(output, ["id"], parts=8)
    table.upsert(spark.range(0).withColumn("step", F.lit(0)))
    assert open_table(output).read().collect() == []
    for step in (1, 2):
        table.upsert(spark.range(0, 100, step).withColumn("step", F.lit(step)))
    assert sorted(open_table(output).read().collect()) == [
        (n, 2 - n % 2) for n in range(100)
    ]

    # Corrupt every file that contains neither key, so reading one would fail.
    for path in tmp_path.glob("output/v000002*/*/*.parquet"):
        if not {7, 8} & set(pq.read_table(path)["id"].to_pylist()):
            path.write_bytes(b"not Parquet")
    keys_df = stage(spark.range(7, 9))
    assert sorted(KeyedTable(output, ["id"]).read_keys(keys_df).collect()) == [
        (7, 1),
        (8, 2),
    ]


def test_cached_versions_are_not_listed_again(spark, output, monkeypatch):
    table = VersionedTable(output)
    other_table = VersionedTable(output)
    for writer in (table, other_table, table):
        writer.write(spark.range(1))
    patterns, original_find = [], Folder.find
    monkeypatch.setattr(
        Folder, "find", lambda *args: patterns.append(args[1]) or original_find(*args)
    )
    assert [path[-12:] for path in table.expired(keep=2)] == ["v000001-full"]
    assert patterns == ["v000003-*", "v000004-*"]


def test_temporary_folder_is_deleted_on_context_exit(spark):
    with Folder.temporary(spark, "test") as folder:
        assert stage(spark.range(3), folder).count() == 3
    assert not folder.exists()


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Folder.scratch(SimpleNamespace(conf={}, sparkContext=context), "anything")
