"""Tests for stored datasets under replayed, late-arriving and interrupted updates."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderloom.operators.changes import split_by_receipt_time
from orderloom.plans import changes as change_jobs
from orderloom.plans import datasets
from orderloom.schemas import ORDER_CHANGES, ORDER_LINES, record
from orderloom.sources.batch_table import NO_BATCH, BatchTable
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.tables import read_lines, read_orders, read_table
from orderloom.upkeep.city_report import CityReport
from orderloom.upkeep.order_table import OrderTable
from orderloom.upkeep.ship_months import ShipMonthDataset
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    make_df,
    make_lines_df,
    make_orders_df,
    write_parquet,
    write_tables,
)


def make_change(change_id, order_id, hour, city=None):
    change_type = "upsert" if city else "delete"
    changed_at = datetime(2024, 1, 1, hour)
    return dict(
        change_id=change_id,
        order_id=order_id,
        change_type=change_type,
        changed_at=changed_at,
        city=city,
    )


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), record(id=LongType()))
    assert table.last_batch() == NO_BATCH
    assert table.read().isEmpty()
    table.add(0, spark.range(2))
    table.add(0, spark.range(2))
    failing_df = spark.range(10, 18, 1, 8).filter(
        F.assert_true(F.col("id") < 17).isNull()
    )
    with pytest.raises(Exception, match="not true"):
        table.add(1, failing_df)
    assert table.last_batch() == 0
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.add(1, spark.range(5, 6))
    assert_rows_equal(table.read(), [(0,), (1,), (5,)])


def test_add_raises_if_batch_is_not_visible_to_readers(spark, tmp_path):
    path_with_glob_chars = str(tmp_path / "table[1]")
    with pytest.raises(OSError, match="cannot find"):
        BatchTable(spark, path_with_glob_chars, record(id=LongType())).add(
            0, spark.range(1)
        )


def test_compaction_bounds_files_read_and_preserves_earlier_versions(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        record(id=LongType()),
        lambda df: df.agg(F.sum("id").alias("id")),
        2,
    )
    for batch_id in range(5):
        table.add(batch_id, spark.range(10**batch_id, 10**batch_id + 1, 1, 1))
    assert [table.read(as_of=batch_id).first().id for batch_id in range(5)] == [
        1,
        11,
        111,
        1111,
        11111,
    ]
    assert len(table.read().inputFiles()) == 2
    assert_rows_equal(table.read_added(1, 2), [(10,), (100,)])


def test_directory_listings_and_reads_scale_logarithmically_with_batch_count(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), record(id=LongType()), compact_after=3)
    for batch_id in range(28):
        table.add(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
    listed_batches = []
    list_runs = BatchTable._runs_ending
    monkeypatch.setattr(
        BatchTable,
        "_runs_ending",
        lambda self, batch: listed_batches.append(batch) or list_runs(self, batch),
    )
    assert [(run.first, run.last) for run in table.runs()] == [(0, 26), (27, 27)]
    assert len(listed_batches) <= 12
    assert_rows_equal(table.read(as_of=25), zip(range(26)))


def test_lookup_with_old_and_null_keys_reads_only_matching_files(
    spark, as_if_large, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), record(id=LongType()), key="id")
    for batch_id in range(3):
        table.add(
            batch_id,
            spark.range(batch_id * 800, (batch_id + 1) * 800).selectExpr(
                "nullif(id, 5) AS id"
            ),
        )
    matched_df = table.matching(
        make_df(
            spark, table.schema, [{"id": 450}, {"id": None}, {"id": 2399}, {"id": 9999}]
        ),
        as_of=2,
    )
    assert (len(table.read().inputFiles()), len(matched_df.inputFiles())) == (24, 3)
    assert {450, None, 2399} <= {row.id for row in matched_df.collect()}


def test_late_and_replayed_changes_do_not_overwrite_newer_changes(spark, tmp_path):
    initial_orders = [
        {"order_id": order_id, "city": "Loaded"} for order_id in (1, 1, 2, 3, 3, None)
    ]
    newer_df = make_df(
        spark,
        ORDER_CHANGES,
        [
            make_change(1, 1, 9, "Tied"),
            make_change(2, 1, 9, "New"),
            make_change(3, 2, 9),
        ],
    )
    late_df = make_df(
        spark,
        ORDER_CHANGES,
        [
            make_change(4, 1, 5, "Old"),
            make_change(5, 2, 5, "Revived"),
            make_change(6, 7, 5, "Added"),
        ],
    )
    for batch_df in (newer_df, late_df, late_df, newer_df):
        table = OrderTable(spark, str(tmp_path), compact_after=1)
        table.load(make_orders_df(spark, *initial_orders))
        table.apply(batch_df)
    expected = [
        (1, "New"),
        (3, "Loaded"),
        (3, "Loaded"),
        (None, "Loaded"),
        (7, "Added"),
    ]
    assert_rows_equal(table.read().select("order_id", "city"), expected)


def test_merge_is_idempotent_across_batch_counts(spark, odd_dir, tmp_path):
    change_jobs.merge_order_changes(spark, odd_dir, str(tmp_path), batches=1)
    files = set(tmp_path.rglob("*"))
    rerun_df = change_jobs.merge_order_changes(spark, odd_dir, str(tmp_path), batches=4)
    assert_matches_sql(rerun_df, odd_dir, change_jobs.MERGE_ORDER_CHANGES_SQL)
    assert set(tmp_path.rglob("*")) == files


def test_incremental_report_refresh_matches_full_recompute(
    spark, odd_dir, tmp_path, monkeypatch
):
    report = CityReport(
        read_lines(spark, odd_dir), read_orders(spark, odd_dir), str(tmp_path)
    )
    first_batch, second_batch, third_batch = split_by_receipt_time(
        read_table(spark, odd_dir, "order_changes"), 3
    )
    report.refresh(third_batch)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(BatchTable, "replace", lambda *_: 1 / 0)
        report.refresh(first_batch)
    report.refresh(second_batch)
    report.refresh(second_batch)
    recompute_sql = f"""
        SELECT city, CAST(round(coalesce(sum(CAST(l.total_price AS DECIMAL(30, 6))), 0), 2) AS DOUBLE)
        FROM order_lines l JOIN ({change_jobs.MERGE_ORDER_CHANGES_SQL}) USING (order_id) GROUP BY city
    """
    assert_rows_equal(
        report.read(), connect_duckdb(odd_dir).sql(recompute_sql).fetchall()
    )


NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)


@pytest.fixture
def months(spark, tmp_path):
    ship_dates = [date(2023, 11, 30), date(2023, 12, 1), date(2023, 12, 31), None]
    tables = {
        "order_lines": [
            {"ship_date": ship_date, "total_price": 1.0} for ship_date in ship_dates
        ]
    }
    datasets.store_ship_months(
        spark, write_tables(tmp_path / "data", tables), f"{tmp_path}/months"
    )
    return ShipMonthDataset(spark, f"{tmp_path}/months")


def test_backfill_overwrites_only_target_partition(spark, tmp_path, months):
    def get_other_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("months/*/*")
            if "2023-12" not in str(path)
        }

    mtimes_before = get_other_partition_mtimes()
    write_parquet(
        tmp_path / "correction.parquet",
        ORDER_LINES,
        [{"ship_date": date(2023, 12, 9), "total_price": 7.0}],
    )
    for _ in range(2):
        totals_df = datasets.replace_ship_month(
            spark, f"{tmp_path}/months", DECEMBER, f"{tmp_path}/correction.parquet"
        )
    assert_rows_equal(
        totals_df, [(NOVEMBER, 1, 1.0), (DECEMBER, 1, 7.0), (None, 1, 1.0)]
    )
    assert get_other_partition_mtimes() == mtimes_before


def test_correction_with_out_of_month_lines_fails_without_modifying_data(spark, months):
    correction_df = make_lines_df(
        spark, {"ship_date": DECEMBER}, {"ship_date": NOVEMBER}
    ).repartition(2)
    with pytest.raises(Exception, match="not shipped in 2023-12"):
        months.replace_month(DECEMBER, correction_df)
    assert_rows_equal(
        months.totals(), [(NOVEMBER, 1, 1.0), (DECEMBER, 2, 2.0), (None, 1, 1.0)]
    )


def test_empty_correction_clears_partition(spark, months):
    months.replace_month(DECEMBER, make_lines_df(spark))
    assert_rows_equal(months.totals(), [(NOVEMBER, 1, 1.0), (None, 1, 1.0)])


def append_file(dataset_dir, month, file_stem, line_ids):
    rows = [{"order_line": line_id, "ship_date": month} for line_id in line_ids]
    write_parquet(
        dataset_dir
        / f"ship_month={month or '__HIVE_DEFAULT_PARTITION__'}"
        / f"{file_stem}.parquet",
        ORDER_LINES,
        rows,
    )
    return [(line_id, month) for line_id in line_ids]


@pytest.fixture
def fragments(tmp_path):
    """Write three partitions and return their rows.

    December has many small files with duplicate rows, the null partition has one oversized file
    of unshipped lines, and November needs no compaction.
    """
    rows = append_file(tmp_path, NOVEMBER, 0, range(9)) + append_file(
        tmp_path, None, 0, [7] * 35
    )
    return rows + [
        row
        for file_index in range(13)
        for row in append_file(tmp_path, DECEMBER, file_index, [1, file_index])
    ]


def test_compaction_bounds_file_count_and_size_and_skips_compact_partitions(
    spark, tmp_path, fragments
):
    layout = datasets.compact_line_dataset(spark, str(tmp_path), max_rows=10).collect()
    assert all(
        row.file_count <= 1 + row.line_count // 5 and row.largest_file_rows <= 10
        for row in layout
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("order_line", "ship_month"), fragments
    )
    files = set(tmp_path.rglob("*.parquet"))
    assert len(files) == sum(row.file_count for row in layout)
    assert tmp_path / f"ship_month={NOVEMBER}/0.parquet" in files
    assert_rows_equal(
        datasets.compact_line_dataset(spark, str(tmp_path), max_rows=10), layout
    )
    assert set(tmp_path.rglob("*.parquet")) == files


@pytest.mark.parametrize(
    "stop", ["before the swap", "within the swap", "after the swap"]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, fragments, monkeypatch, stop
):
    dataset = ShipMonthDataset(spark, str(tmp_path))
    original_swap_in = ShipMonthDataset._swap_in

    def failing_swap_in(*args):
        if stop != "before the swap":
            original_swap_in(*args)
        if stop == "within the swap":
            shutil.rmtree(tmp_path / f"ship_month={DECEMBER}")
        raise OSError("simulated crash")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="simulated"):
        patched.setattr(ShipMonthDataset, "_swap_in", failing_swap_in)
        dataset.compact(10)
    expected = fragments + append_file(tmp_path, DECEMBER, "meanwhile", [99])
    assert_rows_equal(dataset.read().select("order_line", "ship_month"), expected)
    with pytest.raises(ValueError, match="Run it again"):
        dataset.replace_month(DECEMBER, make_lines_df(spark))
    dataset.compact(10)
    for df in (dataset.read(), spark.read.parquet(str(tmp_path))):
        assert_rows_equal(df.select("order_line", "ship_month"), expected)
