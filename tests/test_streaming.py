"""Tests for streaming jobs restarted between micro-batches of late and duplicate rows."""

import os
from datetime import datetime, time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from stockflow.schemas import EVENTS, LEDGER, SKUS, Table, build_schema
from stockflow.sources import change_log
from stockflow.sources.change_log import ChangeLog
from stockflow.streaming import alerts, demand, demand_files, exposure, feeds, jobs
from stockflow.streaming.events import extract_unique_requests
from tests.support import (
    day,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    write_parquet,
)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def folders(tmp_path):
    """Return the landing, data and output directories, with the data seeded with SKUs A and B."""
    write_parquet(tmp_path / "data", SKUS, [("A", None, "Pump"), ("B", None, None)])
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing", tmp_path / "data", tmp_path / "output"


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that fails a job after a batch is written but before it is checkpointed."""
    original_for_each_batch = feeds.for_each_batch

    def failing_for_each_batch(stream_df, batch_handler, *args, **kwargs):
        def process_batch_and_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise OSError("the cluster went away")

        return original_for_each_batch(
            stream_df, process_batch_and_fail, *args, **kwargs
        )

    def run_with_failure(job):
        with monkeypatch.context() as patch:
            for module in (feeds, alerts, demand_files, exposure):
                patch.setattr(module, "for_each_batch", failing_for_each_batch)
            with pytest.raises(StreamingQueryException, match="went away"):
                job()

    return run_with_failure


def make_event(event_id, sku, day_number, units, account=None):
    """Build a request event for ``day_number`` that arrives much later, in event ID order."""
    received_at = datetime.combine(day(500 + event_id), time())
    return (
        event_id,
        sku,
        datetime.combine(day(day_number), time(23, 59)),
        units,
        account,
        received_at,
    )


def test_daily_demand_counts_late_requests_and_drops_duplicates(
    spark, folders, crash_after_writing
):
    landing_dir, _, output_dir = folders

    def run_job():
        return collect_sorted_rows(
            jobs.stream_daily_demand(spark, str(landing_dir), str(output_dir))
        )

    assert run_job() == []
    write_parquet(
        landing_dir,
        EVENTS,
        [
            make_event(1, "A", 1, 3),
            make_event(2, "A", 400, 1),
            make_event(3, "A", 1, -1),
        ],
        "a",
    )
    assert run_job() == [("A", day(1), 1, 3, 3), ("A", day(400), 1, 1, 1)]
    write_parquet(
        landing_dir,
        EVENTS,
        [make_event(1, "A", 1, 3), make_event(4, "A", 1, 2), make_event(5, None, 1, 2)],
        "b",
    )
    crash_after_writing(run_job)
    assert run_job() == [("A", day(1), 2, 5, 3), ("A", day(400), 1, 1, 1)]


@pytest.mark.parametrize("heap_chosen", [False, True])
def test_state_store_uses_rocksdb_unless_stream_started_on_heap(
    spark, folders, configure, heap_chosen
):
    landing_dir, _, output_dir = folders
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure(
        provider_key, spark.conf.get(provider_key).replace("RocksDB", "HDFSBacked")
    )
    if not heap_chosen:
        spark.conf.unset(provider_key)
    for event_id in (1, 2):
        write_parquet(
            landing_dir,
            EVENTS,
            [make_event(1, "A", 1, 2), make_event(event_id, "A", 1, 2)],
            str(event_id),
        )
        original_provider = spark.conf.get(provider_key, None)
        requests_df = extract_unique_requests(
            feeds.read_parquet_stream(spark, str(landing_dir), EVENTS)
        )
        query = demand.start_daily_demand_query(requests_df, str(output_dir))
        query.awaitTermination()
        state_operators = query.lastProgress.stateOperators
        assert ["rocksdbPutCount" in op.customMetrics for op in state_operators] == [
            not heap_chosen
        ] * 2
        assert spark.conf.get(provider_key, None) == original_provider
        spark.conf.unset(provider_key)
    daily_df = ChangeLog(spark, str(output_dir), demand.DAILY_DEMAND).read()
    assert collect_sorted_rows(daily_df) == [("A", day(1), 2, 4, 2)]


def test_processing_time_trigger_picks_up_new_files(spark, folders):
    landing_dir, data_dir, output_dir = folders
    requests_df = extract_unique_requests(
        feeds.read_parquet_stream(spark, str(landing_dir), EVENTS)
    )
    query = demand.start_daily_demand_query(
        requests_df, str(output_dir), interval="1 second"
    )
    try:
        for event_id in (1, 2):
            write_parquet(data_dir, EVENTS, [make_event(event_id, "A", 1, 2)], "next")
            (data_dir / "next.parquet").rename(landing_dir / f"{event_id}.parquet")
            query.processAllAvailable()
            daily_df = ChangeLog(spark, str(output_dir), demand.DAILY_DEMAND).read()
            assert collect_sorted_rows(daily_df, "request_count") == [(event_id,)]
    finally:
        query.stop()


def test_files_are_ingested_regardless_of_modification_time(spark, folders):
    landing_dir, data_dir, output_dir = folders
    (data_dir / "csv").mkdir()
    for file_no, mtime in enumerate([2e9, 1e9], start=1):
        write_parquet(
            landing_dir,
            EVENTS,
            [make_event(file_no, "A", 1, 10**file_no)],
            str(file_no),
        )
        csv_path = data_dir / "csv" / f"{file_no}.csv"
        csv_path.write_text(
            f"line_no,sku_id,date,demand_units\n{file_no},A,{day(file_no)},1"
        )
        for path in (landing_dir / f"{file_no}.parquet", csv_path):
            os.utime(path, (mtime, mtime))
        daily_df = jobs.stream_daily_demand(spark, str(landing_dir), str(output_dir))
        loaded_df = jobs.stream_load_demand(
            spark, str(data_dir / "csv"), str(data_dir), str(output_dir)
        )
    assert (
        collect_sorted_rows(daily_df, "demand_units") == [(110,)]
        and loaded_df.count() == 2
    )


def test_change_log_compacts_batches_and_appends_idempotently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "FAN_IN", 2)
    totals_table = Table(
        "totals", build_schema(sku_id=StringType(), units=LongType()), ("sku_id",)
    )
    log = ChangeLog(spark, str(tmp_path), totals_table, fold=F.sum)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5):
        log.append(make_df(spark, totals_table, [("A", 1), (None, batch_id)]), batch_id)
        assert collect_sorted_rows(log.read()) == [
            (None, sum(range(batch_id + 1))),
            ("A", batch_id + 1),
        ]
    assert len(list((tmp_path / "totals.changes").iterdir())) == 3


def test_request_falls_in_four_sliding_windows_starting_on_mondays(spark, folders):
    landing_dir, _, output_dir = folders
    write_parquet(
        landing_dir, EVENTS, [make_event(1, "A", 28, 14), make_event(2, "A", 29, 28)]
    )
    assert collect_sorted_rows(
        jobs.stream_recent_demand(spark, str(landing_dir), str(output_dir))
    ) == [
        ("A", day(1), 1, 14, 0.5),
        *(("A", day(monday), 2, 42, 1.5) for monday in (8, 15, 22)),
        ("A", day(29), 1, 28, 1.0),
    ]


def test_action_list_reflects_latest_row_per_sku(spark, folders):
    def ingest_batch(file_name, *rows):
        ledger_rows = [
            {
                "sku_id": sku,
                "date": day(day_number),
                "is_stockout": is_stockout,
                "lost_sales_value": 1.25,
            }
            for sku, day_number, is_stockout in rows
        ]
        write_parquet(folders[0], LEDGER, ledger_rows, file_name)
        actions_df = jobs.stream_action_list(spark, *map(str, folders))
        return collect_sorted_rows(actions_df, "sku_id", "as_of", "impact_value")

    assert ingest_batch("a", ("A", 5, 1), ("B", 5, 0), ("Z", 5, 1)) == [
        ("A", day(5), 1)
    ]
    assert ingest_batch("b", ("A", 2, 0), ("B", 2, 1)) == [("A", day(5), 3)]
    changes_dir = folders[2] / "current_action_list.changes"
    mtimes_before = get_file_mtimes(changes_dir)
    assert ingest_batch("c", ("A", 6, 0)) == []
    assert mtimes_before.items() <= get_file_mtimes(changes_dir).items()
    assert collect_sorted_rows(
        spark.read.parquet(str(changes_dir / "level0-02")), "sku_id"
    ) == [("A",)]


def test_weekly_service_level_upserts_null_category(spark, folders):
    write_parquet(
        folders[0], LEDGER, [("B", day(7), 4, 1), ("A", day(8), 0, None)], "a"
    )
    jobs.stream_service_level(spark, *map(str, folders))
    write_parquet(folders[0], LEDGER, [("B", day(1), 4, 3), ("Z", day(1), 9, 9)], "b")
    assert collect_sorted_rows(
        jobs.stream_service_level(spark, *map(str, folders))
    ) == [
        (day(1), None, 2, 8, 4, 0, 50.0),
        (day(8), "Pump", 1, 0, 0, 0, None),
    ]


def test_each_alert_is_emitted_exactly_once(spark, folders, crash_after_writing):
    landing_dir, data_dir, _ = folders
    stock_rows = [
        {"sku_id": sku, "date": day(1), "on_hand_units": units, "reorder_point": 6}
        for sku, units in (("A", 10), ("B", 1), ("C", None))
    ]
    write_parquet(data_dir, LEDGER, stock_rows)

    def run_job():
        alerts_df = jobs.stream_reorder_alerts(spark, *map(str, folders))
        return collect_sorted_rows(
            alerts_df, "sku_id", "alert", "event_id", "balance_units"
        )

    write_parquet(
        landing_dir,
        EVENTS,
        [make_event(2, "A", 1, 1), make_event(1, "A", 1, 3), make_event(3, "A", 1, 6)],
        "a",
    )
    assert run_job() == [("A", "reorder", 2, 6)]
    second_batch = [
        make_event(1, "A", 1, 3),
        make_event(4, "A", 1, 2),
        make_event(5, "B", 1, 2),
        make_event(6, "C", 1, 9),
    ]
    write_parquet(landing_dir, EVENTS, second_batch, "b")
    crash_after_writing(run_job)
    assert run_job() == [
        ("A", "reorder", 2, 6),
        ("A", "stockout", 4, -2),
        ("B", "reorder", 5, -1),
        ("B", "stockout", 5, -1),
    ]
    write_parquet(landing_dir, EVENTS, [make_event(0, "A", 1, 1)], "c")
    with pytest.raises(StreamingQueryException, match="event 0 of A came out of order"):
        run_job()


def test_exposure_join_matches_regardless_of_arrival_order(
    spark, folders, crash_after_writing
):
    landing_dir, data_dir, output_dir = folders
    lines_dir = data_dir / "lines"

    def make_stockout_line(line_no, raw_date, raw_flag):
        return {
            "line_no": line_no,
            "sku_id": "A",
            "date": raw_date,
            "is_stockout": raw_flag,
        }

    def run_job():
        return collect_sorted_rows(
            jobs.stream_stockout_exposure(
                spark, str(landing_dir), str(lines_dir), str(output_dir)
            )
        )

    write_parquet(
        landing_dir,
        EVENTS,
        [
            make_event(1, "A", 1, 3, 7),
            make_event(2, "A", 2, 1),
            make_event(3, "A", 3, 1),
        ],
        "a",
    )
    first_lines = [
        make_stockout_line(1, "2024-01-01", " 1 "),
        make_stockout_line(2, "2024-01-03", "1.0"),
    ]
    write_parquet(lines_dir, LEDGER.raw, first_lines, "a")
    assert run_job() == [("A", day(1), 1, 3, 1)]
    write_parquet(
        landing_dir,
        EVENTS,
        [make_event(1, "A", 1, 3, 7), make_event(4, "A", 1, 2, 7)],
        "b",
    )
    write_parquet(
        lines_dir,
        LEDGER.raw,
        [
            make_stockout_line(3, "01.01.2024", "1"),
            make_stockout_line(4, "2024-01-02", "1"),
        ],
        "b",
    )
    crash_after_writing(run_job)
    assert run_job() == [("A", day(1), 2, 5, 1), ("A", day(2), 1, 1, 0)]


def test_deduplication_prefers_lowest_line_no_even_if_late_and_malformed(
    spark, folders, crash_after_writing
):
    # The malformed lines are synthetic test data.
    def write_csv(file_name, *lines):
        text = "\n".join(["line_no,sku_id,date,demand_units", *lines])
        (folders[0] / f"{file_name}.csv").write_text(text)

    def run_job():
        return collect_sorted_rows(jobs.stream_load_demand(spark, *map(str, folders)))

    first_lines = [
        "10,A,2024-01-01,4\r",
        " ",
        "11,A,2024-02-01,5",
        "12,Z,2024-01-01,1",
        '13,A,"a\nb",1',
    ]
    write_csv("a", *first_lines)
    assert run_job() == [("A", day(1), 4, 10), ("A", day(32), 5, 11)]
    write_csv("b", "9,A,01.01.2024,-2", "2,A,2024-02-01,1,250.00")
    crash_after_writing(run_job)
    write_csv("a-again", *first_lines)
    assert run_job() == [("A", day(1), 0, 9)]
    quarantined_df = ChangeLog(
        spark, str(folders[2]), demand_files.QUARANTINED_LINES
    ).read()
    assert collect_sorted_rows(quarantined_df, "line_no", "reason") == [
        (2, "bad_demand"),
        (13, "bad_date"),
    ]
