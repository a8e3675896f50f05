"""Tests for CSV I/O, full loads, monthly loads and upserts. All invalid input is synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, monotonically_increasing_id, raise_error

from stockflow.functions.dates import DateSpan
from stockflow.operators import cleaning
from stockflow.plans.loading import exports, full_load, merges, refresh
from stockflow.plans.loading.month_totals import MonthlyTotalsCache
from stockflow.plans.loading.monthly_load import (
    MonthlyLedgerLoader,
    load_ledger_by_month,
)
from stockflow.plans.reports import queries as reports
from stockflow.schemas import DEMAND, LEDGER, SKUS, STAR_TABLES
from stockflow.sources import csv_files
from stockflow.sources.csv_records import DeliveryError
from stockflow.sources.paths import Location
from stockflow.sources.stored_table import StoredTable
from stockflow.sources.warehouse import Warehouse
from tests.support import (
    day,
    get_file_mtimes,
    make_df,
    collect_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_parquet,
)

SOURCE_FILES = {
    "skus.csv": """unit_price,sku_id,category,tracking_type,unit_cost,lead_time_days
15,A,"Probe, ""pH""
and flow",non-serialised,10,4
99,A,Pump,serialised,50,9
""",
    "daily_demand.csv": """sku_id,date,demand_units
A,2024-01-01 17:00:00,5
A,2024-01-01 08:00:00,9
A,02.01.2024,-3
A,2024-01-03,2.9
A,2024-01-04,n/a
A,2024-01-04,6
A,1/5/2024,8
Z,2024-01-01,7
,2024-01-01,7
""",
    "inventory_ledger.csv": """sku_id,date,on_hand_units,stockout_units,on_hand_value,is_stockout
A,2024-01-01,-2,-1,-20,0
A,2024-01-02,,3,,1
""",
}


def write_source_files(folder, **overrides):
    folder.mkdir()
    for name, text in (
        SOURCE_FILES | {f"{stem}.csv": text for stem, text in overrides.items()}
    ).items():
        if text is not None:
            (folder / name).write_bytes(text.encode())
    return str(folder)


def test_full_load_cleans_data_and_quarantines_invalid_rows(spark, tmp_path):
    csv_dir = write_source_files(tmp_path / "csv")
    output_dir = str(tmp_path / "star")
    for _ in range(2):
        assert collect_sorted_rows(
            full_load.clean_and_load(spark, csv_dir, output_dir)
        ) == [
            ("dim_sku", 1, 1, None),
            ("fact_daily_demand", 3, 1, 7),
            ("fact_inventory", 2, 1, 0),
        ]
    skus_df, demand_df, ledger_df = Warehouse(spark, output_dir).star
    sku_rows = collect_rows(skus_df, "sku_name", "category", "unit_price")
    assert sku_rows == [(None, 'Probe, "pH"\nand flow', 15)]
    assert collect_sorted_rows(demand_df) == [
        ("A", day(1), 5),
        ("A", day(2), 0),
        ("A", day(3), 2),
    ]
    ledger_rows = collect_sorted_rows(
        ledger_df, "on_hand_units", "stockout_units", "on_hand_value", "units_sold"
    )
    assert ledger_rows == [(None, 3, None, None), (0, 0, -20, None)]
    quarantined_df = spark.read.parquet(
        f"{output_dir}/quarantine/raw_daily_demand.parquet"
    )
    assert collect_rows(
        quarantined_df.orderBy("line_no"), "demand_units", "reason"
    ) == [
        ("9", "duplicate"),
        ("n/a", "bad_demand"),
        ("6", "duplicate"),
        ("8", "bad_date"),
        ("7", "unknown_sku"),
        ("7", "null_sku"),
    ]


def test_upserts_landed_data_into_existing_warehouse_in_place(spark, tmp_path):
    warehouse_dir = str(tmp_path / "star")
    full_load.clean_and_load(
        spark, write_source_files(tmp_path / "first"), warehouse_dir
    )
    updates_csv = (
        "sku_id,date,demand_units\nA,2024-01-02,4\nA,2024-01-02,5\nA,2024-02-01,6\n"
    )
    full_load.land_delivery(
        spark,
        write_source_files(tmp_path / "next", daily_demand=updates_csv),
        warehouse_dir,
    )
    merges.upsert_demand(spark, warehouse_dir, warehouse_dir)
    merged_rows = collect_sorted_rows(
        Warehouse(spark, warehouse_dir).demand, "date", "demand_units"
    )
    assert merged_rows == [(day(1), 5), (day(2), 4), (day(3), 2), (day(32), 6)]


def test_loads_spreadsheet_export_with_custom_date_format(spark, tmp_path):
    ledger_csv = "\ufeffsku_id,date,on_hand_units,stockout_units,is_stockout,lost_sales_value\r\n"
    ledger_csv += "A,1/5/2024,0,2,1,10.5\r\nA,2024-01-04,3,0,0,1\r\n"
    csv_dir = write_source_files(
        tmp_path / "csv", inventory_ledger=ledger_csv, daily_demand=None
    )
    actions_df = full_load.files_to_action_list(
        spark, csv_dir, str(tmp_path / "star"), ["M/d/yyyy"]
    )
    assert collect_rows(actions_df, "sku_id", "impact_value") == [("A", 12)]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"inventory_ledger": None}, "missing file"),
        ({"daily_demand": "sku_id\nA\n"}, "missing columns date, demand_units"),
        ({"daily_demand": "SKU_ID,date,demand_units\n"}, "missing columns sku_id"),
        ({"daily_demand": "sku_id,date,demand_units,bin\n"}, "unknown columns bin"),
        ({"skus": ""}, "missing columns"),
        (
            {
                "daily_demand": 'sku_id,date,demand_units\nA,2024-01-01,"1\nA,2024-01-02,2'
            },
            "quoted",
        ),
    ],
)
def test_invalid_file_fails_load_before_writing(spark, tmp_path, change, message):
    with pytest.raises(DeliveryError, match=message):
        full_load.clean_and_load(
            spark,
            write_source_files(tmp_path / "csv", **change),
            str(tmp_path / "star"),
        )
    assert not (tmp_path / "star").exists()


def test_record_with_extra_field_fails_load_before_writing(spark, tmp_path):
    csv_dir = write_source_files(
        tmp_path / "csv", daily_demand="sku_id,date,demand_units\nA,2024-01-01,1,250"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        full_load.clean_and_load(spark, csv_dir, str(tmp_path / "star"))
    assert not (tmp_path / "star").exists()


def test_error_lists_all_constraint_violations(spark):
    demand_rows = [("A", day(day_num), 1) for day_num in (*range(200), *range(200), 7)]
    tables = {
        SKUS: make_df(spark, SKUS, [("A",), ("A",), (None,)]),
        DEMAND: make_df(
            spark, DEMAND, [("A", None, 1), ("Z", day(1), None), *demand_rows]
        ),
    }
    with pytest.raises(DeliveryError) as exc_info:
        full_load.enforce_constraints(tables)
    assert sorted(str(exc_info.value).split("; ")) == [
        "dim_sku: duplicate_key in 1 rows",
        "dim_sku: null_sku_id in 1 rows",
        "fact_daily_demand: duplicate_key in 201 rows",
        "fact_daily_demand: null_date in 1 rows",
        "fact_daily_demand: null_demand_units in 1 rows",
        "fact_daily_demand: unknown_sku in 1 rows",
    ]


@pytest.mark.parametrize("odd_id", ['"one, line"', '"two\nlines"', 'pipe 3/4" long'])
def test_deduplication_keeps_first_record_across_file_splits(
    spark, tmp_path, configure, odd_id
):
    lines = [f"A,{day(1 + i % 300)},{i}" for i in range(6000)]
    text = "\n".join(["sku_id,date,demand_units", *lines, f"{odd_id},2024-01-01,1"])
    configure("spark.sql.files.maxPartitionBytes", 4096)
    (raw_df,) = csv_files.read_delivery(
        spark, write_source_files(tmp_path / "csv", daily_demand=text), DEMAND
    )
    num_splits = raw_df.select("line_no.split").distinct().count()
    assert num_splits > 20
    numbered_rows = collect_sorted_rows(
        csv_files.with_sequential_line_numbers(raw_df), "line_no", "demand_units"
    )
    assert numbered_rows[:-1] == [(i + 1, str(i)) for i in range(6000)]
    expected = [("A", day(1 + i), i) for i in range(300)]
    assert collect_sorted_rows(cleaning.clean_demand(raw_df, raw_df)) == [
        *expected,
        (odd_id.strip('"'), day(1), 1),
    ]


@pytest.mark.parametrize("split_bytes", [97, 1000, 10**8])
def test_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    rng = random.Random(split_bytes)
    unquoted_values = ["a", '3/4"', 'x"y"z', " b "]
    quoted_tokens = ["a", ",", '""', "\n", "\r\n", "\n\n", " \n", "long\n" * 60]

    def generate_field():
        content = "".join(
            rng.choices(quoted_tokens, [9, 9, 9, 4, 4, 2, 2, 0.3], k=rng.randint(1, 4))
        )
        return rng.choice([f'"{content}"', rng.choice(unquoted_values)])

    line_endings = rng.choices(["\n", "\r\n", "\n\n", "\r\n  \r\n"], k=300)
    body = "".join(
        f"{generate_field()},{generate_field()},{generate_field()}{ending}"
        for ending in line_endings
    )
    expected = [
        tuple(row) for row in csv.reader(io.StringIO(body, newline="")) if len(row) == 3
    ]
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    csv_dir = write_source_files(
        tmp_path / "csv", daily_demand=f"\nsku_id,date,demand_units\r\n{body}"
    )
    (raw_df,) = csv_files.read_delivery(spark, csv_dir, DEMAND)
    assert (
        len(expected) == 300
        and collect_rows(raw_df.orderBy("line_no").drop("line_no")) == expected
    )


def test_rejects_part_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "daily_demand.csv").mkdir()
    (tmp_path / "daily_demand.csv/a.csv").write_text(
        "sku_id,date,demand_units\nA,2024-01-01,100"
    )
    (tmp_path / "daily_demand.csv/b.csv").write_text(
        "date,sku_id,demand_units\n2024-01-02,A,1"
    )
    with pytest.raises(DeliveryError, match="the header is not"):
        csv_files.read_delivery(spark, str(tmp_path), DEMAND)


@pytest.mark.parametrize("table", STAR_TABLES, ids=lambda table: table.name)
def test_export_round_trip_preserves_values(spark, awkward, tmp_path, table):
    df = Warehouse(spark, awkward).read(table)
    csv_files.export_table(df.limit(3), str(tmp_path), table)
    csv_files.export_table(df, str(tmp_path), table)
    assert collect_sorted_rows(
        csv_files.read_export(spark, str(tmp_path), table)
    ) == collect_sorted_rows(df)


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        csv_files.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("line_breaks", [[], ["\r", "\n", "\r\n", "a\n\n", '"\n"']])
def test_export_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    values = ["", " ", '"', '""', ",", "\\", '\\"', "#", "null"]
    values += ["\t", "\0", "a\0b", "\ufeff", "\u2028"]
    df = make_df(
        spark, SKUS, [(value, value, None, value) for value in values + line_breaks]
    )
    csv_files.export_table(df.coalesce(1), str(tmp_path), SKUS)
    assert collect_sorted_rows(
        csv_files.read_export(spark, str(tmp_path), SKUS)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("table", STAR_TABLES, ids=lambda table: table.name)
def test_cleaning_accepts_or_rejects_every_row_and_is_idempotent(spark, awkward, table):
    warehouse = Warehouse(spark, awkward)
    raw_df = warehouse.read(table.raw)
    validated_df = cleaning.validate_keys(raw_df, table, warehouse.sku_lines)
    cleaned_df = make_df(
        spark, table, map(tuple, cleaning.accepted_rows(validated_df, table).collect())
    )
    assert (
        cleaned_df.count()
        + cleaning.rejected_lines(raw_df, validated_df, table).count()
        == raw_df.count()
    )
    renumbered_df = cleaned_df.select(
        monotonically_increasing_id().alias("line_no"), "*"
    )
    recleaned_df = cleaning.accepted_rows(
        cleaning.validate_keys(renumbered_df, table, warehouse.sku_lines), table
    )
    assert collect_sorted_rows(recleaned_df) == collect_sorted_rows(cleaned_df)


def test_strict_load_writes_valid_batch_and_preserves_it_when_next_batch_fails(
    spark, awkward, tmp_path
):
    valid_dir = tmp_path / "sound"
    output_dir = tmp_path / "star"
    write_parquet(valid_dir, SKUS.raw, [(1, "A"), (2, "A")])
    write_parquet(
        valid_dir,
        DEMAND.raw,
        [(1, "A", "2024-01-01", "4"), (2, "Z", "2024-01-01", "n/a")],
    )
    write_parquet(valid_dir, LEDGER.raw, [(1, None, "2024-01-01")])
    report_df = full_load.strict_load_gate(spark, str(valid_dir), str(output_dir))
    assert collect_rows(report_df.agg(F.sum("violations"), bool_or("blocks_load"))) == [
        (3, False)
    ]
    mtimes_before = get_file_mtimes(output_dir / "fact_daily_demand.parquet")

    report_df = full_load.strict_load_gate(spark, awkward, str(output_dir))
    assert report_df.filter("blocks_load").count() == 4
    assert get_file_mtimes(output_dir / "fact_daily_demand.parquet") == mtimes_before
    assert collect_rows(Warehouse(spark, str(output_dir)).demand) == [("A", day(1), 4)]


@pytest.mark.parametrize("step", ["move_to", "write_text"])
def test_monthly_load_resumes_after_failure_in_second_month(
    spark, tmp_path, monkeypatch, step
):
    ledger_df = make_df(
        spark,
        LEDGER,
        [(sku, day(day_num), 1) for sku in "AB" for day_num in (1, 40, 70)],
    )
    original_method = getattr(Location, step)

    def fail_on_february(location, arg):
        if location.path.endswith(("2024-02-01", "2024-02-01.finished")):
            raise OSError("the file system went away")
        original_method(location, arg)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, step, fail_on_february)
        MonthlyLedgerLoader(spark, str(tmp_path)).run(ledger_df)
    loader = MonthlyLedgerLoader(spark, str(tmp_path))
    assert collect_sorted_rows(loader.read()) == collect_sorted_rows(
        ledger_df.filter(col("date") == day(1))
    )
    january_dir = tmp_path / "fact_inventory.parquet" / "month=2024-01-01"
    january_mtimes = get_file_mtimes(january_dir)

    assert loader.run(ledger_df) == [date(2024, 2, 1), date(2024, 3, 1)]
    assert loader.run(ledger_df) == []
    assert get_file_mtimes(january_dir) == january_mtimes
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).ledger
    ) == collect_sorted_rows(ledger_df)


def test_reports_ignore_uncommitted_partition(spark, tmp_path, monkeypatch):
    ledger_df = make_df(
        spark, LEDGER, [("A", day(1), 4, 4), ("A", day(40), 4, 0), ("B", day(40), 2, 1)]
    )
    write_parquet(tmp_path, SKUS, [])
    write_parquet(tmp_path, DEMAND, [])
    (tmp_path / "count.sql").write_text("SELECT count(*) FROM fact_inventory")
    original_move = Location.move_to
    original_write = Location.write_text

    def get_report_metrics():
        count_df = reports.run_sql_file(
            spark, str(tmp_path), str(tmp_path / "count.sql")
        )
        return (
            count_df.first()[0],
            reports.service_level(spark, str(tmp_path)).first()[0],
        )

    def fail_during_move(location, target):
        if "2024-02-01" not in location.path:
            return original_move(location, target)
        write_parquet(tmp_path / target.path, LEDGER, [("A", day(40), 4, 0)], "half")
        raise OSError("the file system went away")

    def check_reports_before_commit(location, text):
        assert get_report_metrics() == (1, 100)
        original_write(location, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_during_move)
        MonthlyLedgerLoader(spark, str(tmp_path)).run(ledger_df)
    with pytest.raises(ValueError, match="unfinished load"):
        StoredTable(spark, str(tmp_path), LEDGER).upsert(ledger_df)
    monkeypatch.setattr(Location, "write_text", check_reports_before_commit)
    MonthlyLedgerLoader(spark, str(tmp_path)).run(ledger_df)
    assert get_report_metrics() == (3, 50)


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "merged"
    write_parquet(source_dir, SKUS, [("A",)])
    write_parquet(source_dir, SKUS.raw, [(1, "B")])
    write_parquet(
        source_dir, DEMAND, [("A", day(1), 1), ("A", day(40), 2), ("A", day(41), 3)]
    )
    write_parquet(
        source_dir,
        DEMAND.raw,
        [(1, "A", str(day(40)), "7"), (2, "B", str(day(70)), "8")],
    )
    expected = [
        ("A", day(1), 1),
        ("A", day(40), 7),
        ("A", day(41), 3),
        ("B", day(70), 8),
    ]

    first_run = collect_sorted_rows(
        merges.upsert_demand(spark, str(source_dir), str(output_dir))
    )
    january_mtimes = get_file_mtimes(
        output_dir / "fact_daily_demand.parquet" / "month=2024-01-01"
    )
    second_run = collect_sorted_rows(
        merges.upsert_demand(spark, str(source_dir), str(output_dir))
    )
    assert [row[:3] for row in first_run] == [row[:3] for row in second_run] == expected
    assert [row[3] for row in first_run] == ["kept", "updated", "kept", "inserted"]
    assert [row[3] for row in second_run] == ["kept", "unchanged", "kept", "unchanged"]
    assert (
        get_file_mtimes(output_dir / "fact_daily_demand.parquet" / "month=2024-01-01")
        == january_mtimes
    )


def test_cached_totals_stay_correct_after_upserts_failure_and_reload(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "merged")
    write_parquet(source_dir, SKUS, [("A",)])
    write_parquet(source_dir, SKUS.raw, [])
    write_parquet(source_dir, LEDGER, [("A", day(1), 1), ("A", day(40), 10)])

    def upsert_row(day_num, units):
        write_parquet(source_dir, LEDGER.raw, [(1, "A", str(day(day_num)), units)])
        totals_df = merges.upsert_ledger(spark, str(source_dir), output_dir)
        return collect_rows(
            totals_df, "row_count", "inserted_rows", "last_date", "total_demand"
        )

    assert upsert_row(41, "100") == [(3, 1, day(41), 111)]
    assert upsert_row(40, None) == [(3, 0, day(41), 101)]

    def fail_refresh(_):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MonthlyTotalsCache, "refreshed", fail_refresh)
        upsert_row(2, "1000")
    assert upsert_row(70, "2") == [(5, 1, day(70), 1103)]
    StoredTable(spark, output_dir, LEDGER).replace(
        make_df(spark, LEDGER, [("A", day(2), 7)])
    )
    assert upsert_row(70, "1") == [(2, 1, day(70), 8)]


def test_monthly_load_reports_all_completed_months(spark, awkward, tmp_path):
    def load_months(end_date):
        return collect_sorted_rows(
            load_ledger_by_month(spark, awkward, str(tmp_path), end_date)
        )

    through_march = load_months(date(2026, 3, 31))
    all_months = load_months(None)
    assert [row[0] for row in all_months[1:3]] == [date(2026, 3, 1), date(2026, 4, 1)]
    assert len(all_months) == 5 and all_months[:2] == through_march


def test_unpartitioned_table_is_not_modified_in_place(spark, tmp_path):
    write_parquet(tmp_path, DEMAND, [("A", day(1), 1)])
    mtimes_before = get_file_mtimes(tmp_path)
    stored_table = StoredTable(spark, f"file://{tmp_path}/", DEMAND)
    with pytest.raises(ValueError, match="onto itself"):
        stored_table.copy_from(Warehouse(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="not laid out by period"):
        stored_table.upsert(make_df(spark, DEMAND, [("A", day(1), 2)]))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failed_overwrite_is_not_marked_as_written(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), DEMAND)
    df = make_df(spark, DEMAND, [("A", day(1), 1)])
    stored_table.replace(df)
    assert stored_table.is_written()
    with pytest.raises(SparkRuntimeException, match="the disk went away"):
        stored_table.replace(
            df.repartition(2).withColumn("date", raise_error("the disk went away"))
        )
    assert not stored_table.is_written()


def test_upsert_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    stored_table = StoredTable(spark, str(tmp_path), DEMAND)
    stored_table.replace(make_df(spark, DEMAND, [("A", day(1), 1), ("B", day(1), 2)]))

    def truncate_partition_and_fail(table, df):
        df.limit(0).write.mode("overwrite").parquet(table.period_folder(day(1)).path)
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace_periods", truncate_partition_and_fail)
        stored_table.upsert(make_df(spark, DEMAND, [("B", day(1), 5)]))
    assert stored_table.read().isEmpty()
    stored_table.upsert(make_df(spark, DEMAND, [("C", day(1), 9)]))
    assert collect_sorted_rows(stored_table.read()) == [
        ("A", day(1), 1),
        ("B", day(1), 5),
        ("C", day(1), 9),
    ]


def test_read_slice_prunes_partitions(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), DEMAND)
    rows = [(sku, day(day_num), day_num) for sku in "AB" for day_num in (1, 35, 40, 70)]
    stored_table.replace(make_df(spark, DEMAND, rows))
    for month in ("2024-01-01", "2024-03-01"):
        (tmp_path / f"fact_daily_demand.parquet/month={month}/bad.parquet").write_text(
            "junk"
        )
    slice_df = stored_table.read_slice(DateSpan(day(38), day(45)), ["B"])
    assert collect_rows(slice_df) == [("B", day(40), 40)]
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(slice_df)
    history_df = exports.lookup_sku_history(
        spark, str(tmp_path), ["B", "B", "a"], [DEMAND.name], day(35), day(40)
    )
    assert collect_sorted_rows(history_df) == [
        (DEMAND.name, "B", day(day_num), day_num) for day_num in (35, 40)
    ]


def test_lookup_reads_unpartitioned_files_in_place(spark, tmp_path):
    write_parquet(
        tmp_path, DEMAND, [("A", day(1), 1), ("A", day(2), 2), ("B", day(2), 3)]
    )
    write_parquet(tmp_path, LEDGER, [("A", day(2), 5, 4)])
    mtimes_before = get_file_mtimes(tmp_path)
    history_df = exports.lookup_sku_history(
        spark, str(tmp_path), ["A", "B "], start=day(2)
    )
    assert collect_sorted_rows(
        history_df, "table_name", "demand_units", "units_sold"
    ) == [
        (DEMAND.name, 2, None),
        (LEDGER.name, 5, 4),
    ]
    assert exports.lookup_sku_history(spark, str(tmp_path), [], end=day(2)).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failed_refresh_keeps_previous_reports_published(spark, tmp_path, monkeypatch):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "published")
    write_parquet(source_dir, SKUS, [("A",)])
    write_parquet(source_dir, LEDGER, [("A", day(1), 4, 4)])
    for table in (DEMAND, SKUS.raw, DEMAND.raw, LEDGER.raw):
        write_parquet(source_dir, table, [])

    def read_service_level():
        return refresh.read_published_report(
            spark, output_dir, "service_level"
        ).first()[0]

    def fail_on_action_list(df, root, name, original_write=refresh.write_report):
        if name == "action_list":
            raise OSError("the cluster went away")
        return original_write(df, root, name)

    refresh.refresh_and_publish(spark, str(source_dir), output_dir)
    write_parquet(source_dir, LEDGER.raw, [(1, "A", str(day(2)), "4", "0")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "write_report", fail_on_action_list)
        refresh.refresh_and_publish(spark, str(source_dir), output_dir)
    assert read_service_level() == 100
    refresh.refresh_and_publish(spark, str(source_dir), output_dir)
    assert read_service_level() == 50


def test_validates_ledger_file_headers(spark, tmp_path):
    file_stems = ["inventory_ledger", "daily_demand", "x"]
    report_df = full_load.screen_ledger_files(
        spark, write_source_files(tmp_path / "csv"), file_stems
    )
    assert collect_sorted_rows(report_df) == [
        (
            "daily_demand",
            "missing_columns",
            "on_hand_units,stockout_units",
            None,
            None,
            None,
        ),
        ("inventory_ledger", "accepted", None, 2, 1, 0),
        ("x", "missing_file", None, None, None, None),
    ]
