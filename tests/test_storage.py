"""Test snapshot publishing, monthly partitions, file rewrites and scratch storage."""

import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tillroll.operators.components import connected_components
from tillroll.session import run_concurrently
from tillroll.sources import monthly, scratch
from tillroll.sources.rewrite import delete_keys
from tillroll.sources.snapshots import Snapshot, publish_table
from tillroll.sources.tables import read_model


def get_input_files(df) -> set[Path]:
    return {Path(unquote(urlparse(url).path)) for url in df.inputFiles()}


def test_writes_are_invisible_until_published_and_old_snapshot_stays_readable(
    spark, location
):
    old_df = publish_table(spark.range(2), location, "numbers")
    snapshot = Snapshot.latest(spark, location)
    snapshot.replace_all({"numbers": spark.range(5), "others": spark.range(1)})
    assert Snapshot.latest(spark, location).read("numbers").count() == 2
    assert "others" not in Snapshot.latest(spark, location)

    snapshot.publish()
    assert [
        Snapshot.latest(spark, location).read(table).count()
        for table in ("numbers", "others")
    ] == [5, 1]
    assert old_df.count() == 2
    assert set(map(Path, snapshot.stale_folders())) == {
        file.parent for file in get_input_files(old_df)
    }


def test_conflicting_publish_is_rejected(spark, location):
    stale_snapshot = Snapshot.latest(spark, location)
    stale_snapshot.replace("numbers", spark.range(5))
    publish_table(spark.range(2), location, "numbers")
    with pytest.raises(FileExistsError):
        stale_snapshot.publish()
    assert Snapshot.latest(spark, location).read("numbers").count() == 2


def test_delete_keys_rewrites_only_affected_files(spark, location, tmp_path):
    original_df = publish_table(
        spark.range(0, 40, numPartitions=4), location, "numbers"
    )
    snapshot = Snapshot.latest(spark, location)
    for key in (3, 15, 99):
        delete_keys(snapshot, {"numbers": spark.range(key, key + 1)})
    snapshot.publish()
    assert (
        len(get_input_files(original_df) & get_input_files(snapshot.read("numbers")))
        == 2
    )
    assert not snapshot.stale_folders()

    copied_df = Snapshot.latest(
        spark, str(shutil.copytree(location, tmp_path / "copy"))
    ).read("numbers")
    assert all(
        file.is_relative_to(tmp_path / "copy") for file in get_input_files(copied_df)
    )
    assert_same_rows(copied_df, [(i,) for i in range(40) if i not in (3, 15)])


def test_monthly_partition_writes_are_complete_and_idempotent(
    spark, awkward_dir, location
):
    model = read_model(spark, awkward_dir)
    for _ in range(2):
        monthly.write_by_month(model.invoices, model.invoice_lines, location)
    for table in ("invoices", "invoice_lines"):
        assert_same_rows(
            monthly.read_months(spark, location, table).drop("month"),
            model.tables()[table],
        )
    orphans_df = monthly.read_months(
        spark, location, "invoice_lines", [monthly.UNKNOWN_MONTH]
    )
    assert_same_rows(orphans_df.select("invoice_no"), [("900",), ("ORPHAN",)])


def test_single_month_read_and_overwrite_touch_only_that_partition(
    spark, awkward_dir, location
):
    model = read_model(spark, awkward_dir)
    month = "2023-08"
    monthly.write_by_month(model.invoices, model.invoice_lines, location)
    all_months_df, month_df = (
        monthly.read_months(spark, location, "invoices", months)
        for months in (None, [month])
    )
    assert len({file.parent for file in get_input_files(month_df)}) == 1

    monthly.write_by_month(model.sales(), model.invoice_lines, location, months=[month])
    updated_df = monthly.read_months(spark, location, "invoices")
    assert get_input_files(all_months_df) - get_input_files(
        updated_df
    ) == get_input_files(month_df)
    assert_same_rows(
        updated_df,
        all_months_df.filter((F.col("month") != month) | (F.col("is_cancelled") == 0)),
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scope():
        inner_df = run_concurrently(
            spark, {"rows": lambda: scratch.materialize(spark.range(3))}
        )["rows"]
        assert all(file.exists() for file in get_input_files(inner_df))
    assert not any(file.exists() for file in get_input_files(inner_df))
    assert collect_rows(outer_df) == [(0,)]


def test_scratch_dir_must_be_configured_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session, "rows")


def test_drop_scratch_tables_ignores_published_tables(spark, location):
    scratch_df = scratch.materialize(spark.range(1))
    published_df = publish_table(spark.range(1), location, "numbers")
    scratch.drop_scratch_tables(scratch_df, published_df, scratch_df)
    assert not any(
        file.exists() for file in get_input_files(scratch_df)
    ) and collect_rows(published_df) == [(0,)]


def test_scratch_cleanup_keeps_only_last_iteration_and_job_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    edges_df = spark.range(20).select(
        F.col("id").alias("low"), (F.col("id") + 1).alias("high")
    )
    connected_components(edges_df)
    assert len(list(tmp_path.iterdir())) == 1
    result_df = scratch.materialize_and_clean_up(
        spark, lambda: connected_components(scratch.materialize(edges_df))
    )
    assert len(list(tmp_path.iterdir())) == 2 and result_df.count() == 21
