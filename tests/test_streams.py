"""Test streaming queries against batch SQL, with multiple micro-batches, out-of-order data and restarts."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import shop
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.stops import stopped
from tillroll import plain_sql
from tillroll.cli import main
from tillroll.presentation import format_output
from tillroll.sources.snapshots import Snapshot
from tillroll.sources.tables import read_model, stream_table
from tillroll.streaming import activity, alerts, intake, queries, revenue
from tillroll.streaming.keyed import KeyedTable
from tillroll.streaming.runner import ForeignProgressError, run_stream

STREAMED_TABLES = {
    queries.stream_clean_lines: "raw_export",
    queries.stream_upsert_model: "raw_export",
    queries.stream_daily_revenue: "raw_export",
    queries.stream_large_order_alerts: "raw_export",
    queries.stream_quality_monitor: "invoice_lines",
    queries.stream_cancellation_alerts: "invoices",
    queries.stream_order_sessions: "invoices",
    queries.stream_lapse_events: "invoices",
    queries.stream_quick_cancellations: "invoices",
}


class IncrementalSource:
    """A directory of edge-case tables in which one table's rows are written incrementally."""

    def __init__(self, data_dir: Path, table: str):
        tables = shop.generate_edge_case_tables()
        self.table = table
        self.rows = tables.pop(table)
        self.data_dir = str(data_dir)
        for name, rows in tables.items():
            pq.write_table(
                shop.create_arrow_table(name, rows), data_dir / f"{name}.parquet"
            )
        self.inbox = data_dir / f"{table}.parquet"
        self.inbox.mkdir()

    def deliver(self, rows: list[tuple]) -> None:
        pq.write_table(
            shop.create_arrow_table(self.table, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )

    def run(self, spark, location: str, process_batch, rows: list[tuple]) -> Snapshot:
        self.deliver(rows)
        return run_stream(
            stream_table(spark, self.data_dir, self.table), location, process_batch
        )


def invoices(*rows: tuple) -> list[tuple]:
    return shop.build_tables([(*row, []) for row in rows])["invoices"]


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_result_is_unaffected_by_batching_and_restarts(
    spark, tmp_path, location, query
):
    source = IncrementalSource(tmp_path, STREAMED_TABLES[query])
    random.Random(1).shuffle(source.rows)
    run_query = partial(query, spark, source.data_dir, location)

    source.deliver([])
    run_query()
    source.deliver(source.rows[0::3])
    with stopped():
        run_query()
    source.deliver(source.rows[1::3])
    with stopped(after_publishing=True):
        run_query()
    run_query()
    source.deliver(source.rows[2::3])
    assert_matches_sql(run_query(), source.data_dir, query.__name__)
    assert Snapshot.latest(spark, location).version == 4


@pytest.mark.parametrize("latest_first", [False, True])
@pytest.mark.parametrize(
    "query",
    [
        queries.stream_order_sessions,
        queries.stream_lapse_events,
        queries.stream_quick_cancellations,
    ],
)
def test_handles_invoices_in_ascending_or_descending_event_time(
    spark, tmp_path, location, query, latest_first
):
    source = IncrementalSource(tmp_path, "invoices")
    source.rows.sort(key=lambda invoice: invoice[2], reverse=latest_first)
    for start in range(0, len(source.rows), 77):
        source.deliver(source.rows[start : start + 77])
        assert_matches_sql(
            query(spark, source.data_dir, location), source.data_dir, query.__name__
        )


def test_live_model_matches_full_load_when_rows_arrive_in_reverse_order(
    spark, tmp_path, location
):
    source = IncrementalSource(tmp_path, "raw_export")
    source.rows.sort(key=lambda row: -row[0])
    for start in range(0, len(source.rows), 400):
        snapshot = source.run(
            spark, location, intake.upsert_model, source.rows[start : start + 400]
        )

    model = intake.read_live_model(snapshot)
    for table in ("customers", "products", "invoices"):
        assert_matches_sql(
            format_output(model.tables()[table]), source.data_dir, f"load_{table}"
        )
    lines = collect_rows(format_output(model.invoice_lines))
    expected = fetch_sql_rows(
        source.data_dir, plain_sql.statement("load_invoice_lines")
    )
    assert_same_rows([line[1:] for line in lines], [line[1:] for line in expected])
    assert len({line[0] for line in lines}) == len(lines)
    quarantined_count = sum(row.copies for row in snapshot.read("quarantine").collect())
    assert quarantined_count == len(
        fetch_sql_rows(
            source.data_dir, plain_sql.statement("quarantine_malformed_rows")
        )
    )


def test_backlog_is_split_into_micro_batches(spark, tmp_path, location):
    source = IncrementalSource(tmp_path, "invoices")
    for offset in range(3):
        source.deliver(source.rows[offset::3])
    stream_df = stream_table(spark, source.data_dir, "invoices", batch_bytes=1)
    snapshot = run_stream(stream_df, location, activity.track_sessions)
    assert snapshot.version == 3
    assert_matches_sql(
        format_output(activity.read_multi_order_sessions(snapshot)),
        source.data_dir,
        "stream_order_sessions",
    )


def test_scheduled_run_resumes_from_continuous_run_checkpoint(
    spark, awkward_dir, location
):
    with stopped(after_publishing=True):
        run_stream(
            stream_table(spark, awkward_dir, "invoices"),
            location,
            activity.track_sessions,
            interval="1 second",
        )
    sessions_df = queries.stream_order_sessions(spark, awkward_dir, location)
    assert_matches_sql(sessions_df, awkward_dir, "stream_order_sessions")


def test_late_order_merges_two_sessions(spark, tmp_path, location):
    run_batch = partial(
        IncrementalSource(tmp_path, "invoices").run,
        spark,
        location,
        activity.track_sessions,
    )
    run_batch(
        invoices(
            ("1", 1, "2023-03-26 00:40"),
            ("2", 1, "2023-03-26 01:40"),
            ("3", 1, "2023-03-26 01:40"),
        )
    )
    sessions_df = activity.read_multi_order_sessions(
        run_batch(invoices(("4", 1, "2023-03-26 01:10")))
    )
    assert collect_rows(format_output(sessions_df)) == [
        (1, "2023-03-26 00:40", "2023-03-26 01:40", 4)
    ]


def test_lapse_is_emitted_as_event_time_advances_and_retracted_by_late_order(
    spark, tmp_path, location
):
    source = IncrementalSource(tmp_path, "invoices")

    def ingest_and_get_lapses(*rows: tuple) -> list[tuple]:
        snapshot = source.run(spark, location, activity.track_lapses, invoices(*rows))
        return collect_rows(format_output(activity.LAPSES.read(snapshot)))

    assert (
        ingest_and_get_lapses(
            ("1", 1, "2023-01-01 10:00"), ("2", -1, "2023-04-01 10:00")
        )
        == []
    )
    assert ingest_and_get_lapses(("C3", 2, "2023-04-01 10:01")) == [
        (1, "2023-01-01 10:00", "2023-04-01 10:00", None)
    ]
    assert ingest_and_get_lapses(("4", 1, "2023-02-01 10:00")) == []


def test_later_line_retracts_large_order_alert(spark, tmp_path, location):
    source = IncrementalSource(tmp_path, "raw_export")
    process_batch = partial(
        alerts.watch_large_orders, stored=read_model(spark, source.data_dir)
    )
    run_batch = partial(source.run, spark, location, process_batch)
    assert (
        alerts.LARGE_ORDERS.read(
            run_batch([(1, *shop.row(invoice_no="7", quantity="9000"))])
        ).count()
        == 1
    )
    assert (
        alerts.LARGE_ORDERS.read(
            run_batch([(2, *shop.row(invoice_no="7", quantity="-9000"))])
        ).count()
        == 0
    )


def test_closed_day_is_immutable_and_late_lines_are_diverted(spark, tmp_path, location):
    source = IncrementalSource(tmp_path, "raw_export")

    def ingest_and_get_closed_days(*events: tuple[int, str]) -> list[tuple]:
        rows = [(src_seq, *shop.row(invoice_date=date)) for src_seq, date in events]
        return collect_rows(
            format_output(
                source.run(spark, location, revenue.close_days, rows).read(
                    "closed_days"
                )
            )
        )

    assert ingest_and_get_closed_days((1, "1/1/2024 9:00"), (2, "1/8/2024 23:59")) == []
    assert ingest_and_get_closed_days((3, "1/1/2024 10:00"), (4, "1/9/2024 0:00")) == [
        ("2024-01-01", 2, 10)
    ]
    assert ingest_and_get_closed_days(
        (5, "1/1/2024 11:00"), (6, "1/1/2024 9:00"), (7, "12/1/2023 9:00")
    ) == [("2024-01-01", 2, 10)]
    snapshot = Snapshot.latest(spark, location)
    for _ in range(2):
        revenue.close_remaining_days(snapshot)
    assert_same_rows(
        format_output(revenue.closed_day_totals(snapshot)),
        [
            ("2023-12-01", 1, 5.0, 1, 5.0),
            ("2024-01-01", 3, 15.0, 1, 5.0),
            ("2024-01-08", 1, 5.0, 0, 0.0),
            ("2024-01-09", 1, 5.0, 0, 0.0),
        ],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_replay_preserves_all_lines_and_diverts_only_late_lines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    closed_days_df = queries.stream_closed_days(spark, data_dir)
    assert_matches_sql(
        closed_days_df.select("invoice_day", "line_count", "revenue"),
        data_dir,
        "day_totals",
    )
    late_lines_sql = f"""
        SELECT invoice_date::DATE::TEXT FROM ({plain_sql.statement("clean_lines")})
        QUALIFY max(invoice_date) OVER (ORDER BY src_seq) >= invoice_date::DATE + 8
    """
    late_line_days = [day for (day,) in fetch_sql_rows(data_dir, late_lines_sql)]
    diverted_by_day = dict(
        collect_rows(closed_days_df.select("invoice_day", "diverted_lines"))
    )
    assert any(diverted_by_day.values()) and all(
        count <= late_line_days.count(day) for day, count in diverted_by_day.items()
    )


def test_replay_with_custom_batch_size_resumes_after_interruptions(
    spark, awkward_dir, location
):
    part_bytes = Path(awkward_dir, "raw_export.parquet").stat().st_size // 4 + 1
    run_query = partial(
        queries.stream_closed_days, spark, awkward_dir, part_bytes=part_bytes
    )
    for after_publishing in (False, True, False, True, True):
        with stopped(after_publishing):
            run_query(location)
    assert main(["stream", "stream_closed_days", awkward_dir, location]) == 0
    assert Snapshot.latest(spark, location).notes["batch_no"] == 3
    resumed_df = run_query(location)
    assert_matches_sql(
        resumed_df.select("invoice_day", "line_count", "revenue"),
        awkward_dir,
        "day_totals",
    )
    assert_same_rows(resumed_df, run_query())


@pytest.mark.parametrize("lost", ["_progress", "_versions"])
def test_stream_rejects_mismatched_checkpoint(
    spark, awkward_dir, tmp_path, location, lost
):
    queries.stream_order_sessions(spark, awkward_dir, location)
    copy_dir = shutil.copytree(
        location, tmp_path / "copy", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(ForeignProgressError):
        queries.stream_order_sessions(spark, awkward_dir, str(copy_dir))


def test_keyed_table_compaction_preserves_rows_and_limits_folder_count(
    spark, location, monkeypatch
):
    monkeypatch.setattr("tillroll.streaming.keyed.FOLD_EVERY", 2)
    table, snapshot, expected = (
        KeyedTable("numbers", ("id",)),
        Snapshot.latest(spark, location),
        {},
    )
    for step in range(1, 9):
        upserts_df, deletes_df = (
            spark.range(key, key + 2).selectExpr("id", f"{step} AS step")
            for key in (step % 5, step % 3)
        )
        table.upsert(snapshot, upserts_df, instead_of=deletes_df)
        snapshot.publish()
        expected = {
            key: value
            for key, value in expected.items()
            if key not in dict(collect_rows(deletes_df))
        }
        expected.update(collect_rows(upserts_df))
        assert_same_rows(table.read(snapshot), expected.items())
        assert len(snapshot.folders[table.log]) == step.bit_count()
