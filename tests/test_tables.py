import pytest
from pyspark.sql import functions as F

from braidlog.sources import scratch
from braidlog.sources.folder import Folder
from braidlog.sources.scratch import (
    get_shared_folder,
    stage,
    stage_with_metrics,
    staging_scope,
)
from braidlog.sources.tables import BatchTable, KeyedTable


def ids(table):
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("rival_is_noticed", [True, False])
def test_folder_commit_is_atomic_and_exclusive(
    spark, tmp_path, monkeypatch, rival_is_noticed
):
    target = Folder(spark, tmp_path) / "table"
    with pytest.raises(FileExistsError), target.draft() as slow_draft:
        slow_draft.write_note("from", "slow")
        assert not target.exists()
        with target.draft() as fast_draft:
            fast_draft.write_note("from", "fast")
        monkeypatch.setattr(target, "exists", iter([rival_is_noticed, True]).__next__)
    assert target.read_note("from") == "fast"
    assert [path.name for path in tmp_path.rglob("*") if path.is_dir()] == ["table"]


def test_batch_table_skips_replays_and_removes_only_its_own_old_versions(
    spark, tmp_path
):
    folder = Folder(spark, tmp_path)
    BatchTable(folder, "id long").append(spark.range(1), 0)
    table = BatchTable(folder, "id long")
    table.append(spark.range(9), 0)
    table.append(spark.range(1, 3), 1)
    assert ids(table) == [0, 1, 2]
    for version in (2, 3, 4):
        table.replace(spark.range(version, version + 1))
    assert ids(table) == [4] and folder.numbers() == [0, 3, 4]


def test_keyed_table_keeps_latest_version_after_out_of_order_upserts(
    spark, tmp_path, any_scale
):
    def build_updates(num_keys, version):
        return spark.range(num_keys, numPartitions=1).withColumn(
            "version", F.lit(version)
        )

    table = KeyedTable(
        Folder(spark, tmp_path), build_updates(0, 0).schema, ["id"], ["version"]
    )
    for batch_id, (num_keys, version) in enumerate(
        [(2, 5), (3, 1), (1, 7), (4, 0), (1, 6)]
    ):
        table.merge(build_updates(num_keys, version), batch_id)
    assert sorted(table.read().collect()) == [(0, 7), (1, 5), (2, 1), (3, 0)]


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with staging_scope():
        (path,) = stage(spark.range(1, numPartitions=1)).inputFiles()
        assert get_shared_folder(spark).path.removeprefix("file:") in path
    assert not Folder(spark, path).exists()


@pytest.mark.parametrize("reported", [True, False])
@pytest.mark.parametrize(("below", "totals"), [(4, (4, 6)), (0, (0, None))])
def test_staging_returns_metrics_even_if_listener_event_is_lost(
    spark, monkeypatch, reported, below, totals
):
    if not reported:
        monkeypatch.setattr(scratch, "_reports", lambda _: False)
    df = (
        spark.range(100)
        .select((F.col("id") % 10).alias("id"))
        .where(f"id < {below}")
        .distinct()
    )
    staged_df, metrics = stage_with_metrics(df, rows=F.count("*"), total=F.sum("id"))
    assert (metrics.rows, metrics.total) == totals and staged_df.count() == below
