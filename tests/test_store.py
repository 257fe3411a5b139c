from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from arpent.errors import ArpentError, ConcurrentWriteError, MissingInputError
from arpent.frames import create_small_df
from arpent.sources import scratch
from arpent.sources import store as store_module
from arpent.sources.store import Store
from tests.support import rows


def pairs(spark, *records):
    return create_small_df(spark, records, "key string, value bigint")


def test_writes_are_invisible_until_commit(spark, out):
    store = Store(spark, out)
    store.write_all({"a": spark.range(1), "b": spark.range(2)})
    assert Store(spark, out).names() == []
    store.commit(step=1)
    reader = Store(spark, out)
    assert (reader.names(), reader.read("b").count(), reader.notes) == (
        ["a", "b"],
        2,
        {"step": 1},
    )
    with pytest.raises(MissingInputError):
        reader.read("c")


def test_all_versions_remain_readable(spark, out):
    store = Store(spark, out)
    for row_count, append in ((1, False), (2, True), (5, False)):
        store.write("a", spark.range(row_count), append)
        store.commit()
    assert [
        Store(spark, out, version).read("a").count() for version in (1, 2, None)
    ] == [1, 3, 5]


def test_store_opens_latest_version_by_default(spark, out):
    store = Store(spark, out)
    for version in range(1, 20):
        store.commit()
        assert Store(spark, out).version == version


def test_conflicting_commit_raises_concurrent_write_error(spark, out):
    first = Store(spark, out)
    second = Store(spark, out)
    first.commit(writer="first")
    with pytest.raises(ConcurrentWriteError):
        second.commit(writer="second")
    assert Store(spark, out).notes == {"writer": "first"}


def test_write_routed_selects_rows_and_columns_per_table(spark, out):
    store = Store(spark, out)
    columns_by_table = {"a": ["value"], "b": ["key", "value"], "unused": ["key"]}
    store.write_routed(
        pairs(spark, ("a", 1), ("b", 2), ("a", 3)), col("key"), columns_by_table
    )
    assert [rows(store.read(name)) for name in columns_by_table] == [
        [(1,), (3,)],
        [("b", 2)],
        [],
    ]


def test_upserts_replace_by_key_and_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(store_module, "_MAX_UPSERT_PIECES", 2)
    store = Store(spark, out)
    store.upsert("t", pairs(spark, ("a", 1), (None, 1)), ["key"])
    store.upsert("t", pairs(spark, ("b", 2), (None, None)), ["key"])
    assert rows(store.read("t")) == [(None, None), ("a", 1), ("b", 2)]
    store.upsert("t", pairs(spark, ("a", 3)), ["key"])
    assert (len(store.paths("t")), rows(store.read("t"))) == (
        1,
        [(None, None), ("a", 3), ("b", 2)],
    )


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    (file,) = scratch.materialise(spark.range(1).coalesce(1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ArpentError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)


def test_delete_rewrites_only_paths_with_matching_keys(spark, out):
    store = Store(spark, out)
    store.write("t", pairs(spark, ("a", 1)))
    store.write("t", pairs(spark, ("b", 2), ("c", 3), ("b", 4)), append=True)
    unaffected_path, affected_path = store.paths("t")
    store.delete("t", pairs(spark, ("b", 0), ("z", 0)).select("key"))
    assert rows(store.read("t")) == [("a", 1), ("c", 3)]
    assert store.paths("t")[0] == unaffected_path
    assert spark.read.parquet(affected_path).count() == 3


def test_compaction_merges_appends_by_generation_and_preserves_old_versions(
    spark, out, monkeypatch
):
    monkeypatch.setattr(store_module, "_PIECES_PER_MERGE", 3)
    path_counts = []
    for index in range(10):
        store = Store(spark, out)
        store.write("vente", pairs(spark, ("same", index // 2)), append=True)
        store.compact("vente")
        store.commit()
        path_counts.append(len(store.paths("vente")))
    assert path_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert rows(Store(spark, out).read("vente")) == [
        ("same", index // 2) for index in range(10)
    ]
    assert Store(spark, out, 8).read("vente").count() == 8
