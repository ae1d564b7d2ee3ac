"""Tests for streaming jobs, with restarts between file arrivals and injected mid-batch failures."""

import os
import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderloom.plans import streams
from orderloom.schemas import ORDER_CHANGES, ORDER_HEADERS, ORDER_LINES
from orderloom.session import BATCH_BYTES, scoped_settings
from orderloom.sources.batch_table import BatchTable
from orderloom.streaming.job import read_parquet_stream
from orderloom.streaming.lines import DistinctLines, OrderShipments
from orderloom.streaming.ship_days import ClosedShipDays, advance_event_day
from tests.support import assert_rows_equal, write_parquet, write_tables, write_text

MONDAY = date(2024, 1, 1)


def day(offset):
    return MONDAY + timedelta(offset)


class StreamInputDir:
    def __init__(self, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)
        self.schema = schema

    def deliver(self, *rows):
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.schema,
            rows,
        )


@pytest.fixture(params=["small batch", "large batch"])
def any_batch_size(request):
    """Cover both ways of filtering stored rows: broadcast keys for small batches, key range only for large ones."""
    if request.param == "large batch":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def lines(tmp_path):
    return StreamInputDir(tmp_path / "lines", ORDER_LINES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def despite_crashes(monkeypatch):
    """Return a runner that injects a failure after each write and restarts the job until it succeeds."""
    original_write = BatchTable._write

    def write_then_fail(table, df, folder):
        original_write(table, df, folder)
        raise OSError("simulated crash")

    def run_with_retries(job, *args, **kwargs):
        for crash_count in range(9):
            try:
                with monkeypatch.context() as patched:
                    patched.setattr(BatchTable, "_write", write_then_fail)
                    result = job(*args, **kwargs)
                assert crash_count > 0
                return result
            except StreamingQueryException as exc:
                assert "simulated crash" in str(exc)
        pytest.fail("The job never got through.")

    return run_with_retries


def test_priced_files_are_appended_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    write_text(input_dir / "a.txt", "header", *["1\t5\t7\t2024-01-01\t\t\t\t100"] * 2)
    streams.stream_priced_files(spark, str(input_dir), output)
    write_text(input_dir / "b.txt", "header", "", "2\t6")
    streams.stream_priced_files(spark, str(input_dir), output)
    expected = [
        *[(1, 5, MONDAY, 100.0, 0.07, 111.0)] * 2,
        (2, 6, None, None, 0.07, None),
    ]
    assert_rows_equal(
        streams.stream_priced_files(spark, str(input_dir), output), expected
    )


def test_skips_only_first_line_of_each_input_file(spark, tmp_path, output):
    for line_id in range(100):
        write_text(
            tmp_path / "inbox" / f"{line_id}.txt",
            "header" if line_id % 2 else "",
            str(line_id),
        )
    priced_df = streams.stream_priced_files(spark, str(tmp_path / "inbox"), output)
    assert_rows_equal(priced_df.select("order_line"), zip(range(100)))


def test_city_revenue_rounds_only_the_total(
    spark, tmp_path, lines, output, despite_crashes
):
    cities = [(1, "Ostby"), (2, None), (2, None), (3, "Holt")]
    data_dir = write_tables(
        tmp_path / "data",
        {"order_headers": [dict(order_id=i, city=city) for i, city in cities]},
    )
    job_args = (spark, lines.path, output, data_dir)
    lines.deliver(
        *[dict(order_id=1, total_price=0.504)] * 2, dict(order_id=2), dict(order_id=3)
    )
    assert_rows_equal(
        streams.stream_city_revenue(*job_args),
        [("Ostby", 2, 1.01), (None, 2, None), ("Holt", 1, None)],
    )
    lines.deliver(
        dict(order_id=1, total_price=0.506),
        dict(order_id=2, total_price=1.0),
        dict(total_price=9.0),
    )
    result = despite_crashes(streams.stream_city_revenue, *job_args)
    assert_rows_equal(result, [("Ostby", 3, 1.51), (None, 4, 2.0), ("Holt", 1, None)])


def test_late_lines_update_their_ship_week(spark, lines, output, despite_crashes):
    lines.deliver(
        dict(ship_date=day(0), product_id=1, total_price=5.0),
        dict(ship_date=day(700)),
        dict(product_id=1),
    )
    streams.stream_weekly_product_revenue(spark, lines.path, output)
    for _ in range(2):
        lines.deliver(dict(ship_date=day(6), product_id=1, total_price=-2.0))
        result = despite_crashes(
            streams.stream_weekly_product_revenue, spark, lines.path, output
        )
    assert_rows_equal(result, [(MONDAY, 1, 3, 1.0), (day(700), None, 1, 0.0)])


def test_deduplication_drops_late_duplicates_and_keeps_corrections(
    spark, any_batch_size, lines, output, despite_crashes
):
    original = dict(order_line=1, ship_date=day(0))
    correction = dict(order_line=1, ship_date=day(0), num_units=2)
    lines.deliver(original, original, {}, dict(order_line=2, ship_date=day(900)))
    streams.stream_distinct_lines(spark, lines.path, output)
    lines.deliver(original, correction, {})
    result = despite_crashes(streams.stream_distinct_lines, spark, lines.path, output)
    assert_rows_equal(
        result.select("order_line", "num_units"),
        [(1, None), (1, 2), (2, None), (None, None)],
    )


def test_processes_files_with_old_modification_times(spark, tmp_path, lines, output):
    for line_id in range(2):
        lines.deliver(dict(order_line=line_id))
        text_file = write_text(
            tmp_path / "texts" / f"{line_id}.txt", "header", str(line_id)
        )
        if line_id:
            os.utime(lines.folder / "1.parquet", (1e9, 1e9))
            os.utime(text_file, (1e9, 1e9))
        distinct_df = streams.stream_distinct_lines(spark, lines.path, output)
        priced_df = streams.stream_priced_files(
            spark, str(tmp_path / "texts"), str(tmp_path / "priced")
        )
    assert (distinct_df.count(), priced_df.count()) == (2, 2)


def test_rejects_existing_tables_without_checkpoint(spark, tmp_path, lines, output):
    lines.deliver(dict(order_line=1))
    streams.stream_distinct_lines(spark, lines.path, output)
    output_copy = shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="no checkpoint"):
        streams.stream_distinct_lines(spark, lines.path, str(output_copy))


def test_running_job_processes_backlog_in_bounded_batches(spark, lines, output):
    for line_id in (1, 2, 1):
        lines.deliver(dict(order_line=line_id))
    with scoped_settings(spark, {BATCH_BYTES.name: 1}):
        job = DistinctLines(read_parquet_stream(spark, lines.path, ORDER_LINES), output)
    query = job.start(every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert (
        len([progress for progress in query.recentProgress if progress.numInputRows])
        == 3
    )
    assert_rows_equal(job.result().select("order_line"), [(1,), (2,)])


def test_shipments_join_regardless_of_arrival_order(
    spark, any_batch_size, tmp_path, lines, output, despite_crashes
):
    orders = StreamInputDir(tmp_path / "orders", ORDER_HEADERS)
    job_args = (spark, lines.path, orders.path, output)
    orders.deliver(
        dict(order_id=1, order_date=day(0)), dict(order_id=3), dict(order_date=day(0))
    )
    lines.deliver(
        dict(order_id=2, order_line=20, ship_date=day(430)), dict(ship_date=day(0))
    )
    assert streams.stream_order_shipments(*job_args).isEmpty()
    orders.deliver(*[dict(order_id=2, order_date=day(400))] * 2)
    lines.deliver(dict(order_id=1, order_line=30, ship_date=day(30)))
    lines.deliver(dict(order_id=2, order_line=0, ship_date=day(400)))
    despite_crashes(streams.stream_order_shipments, *job_args)
    lines.deliver(
        *(
            dict(order_id=1, order_line=offset, ship_date=day(offset))
            for offset in (-1, 0, 31)
        )
    )
    result = streams.stream_order_shipments(*job_args).select("order_id", "order_line")
    assert_rows_equal(result, [(1, 0), (1, 30), (2, 0), (2, 0), (2, 20), (2, 20)])


def test_small_batch_does_not_self_join_order_history(spark, output):
    history_df = spark.range(400_000).selectExpr(
        "1L AS order_id",
        "id AS order_line",
        "'Ostby' AS city",
        "if(id % 2 = 0, DATE '2024-06-01', NULL) AS order_date",
        "if(id % 2 = 1, DATE '2024-01-01', NULL) AS ship_date",
        "1D AS total_price",
    )
    job = OrderShipments(history_df, history_df, output)
    job._arrived.add(0, history_df)
    job._process(
        history_df.filter("order_line = 1").withColumn(
            "ship_date", F.lit(date(2024, 6, 2))
        ),
        1,
    )
    assert job.result().count() == 200_000


def test_order_state_reflects_latest_change(spark, tmp_path, output, despite_crashes):
    def make_change(change_id, order_id, hour, change_type):
        return dict(
            change_id=change_id,
            order_id=order_id,
            change_type=change_type,
            changed_at=datetime(2024, 1, 1, hour),
        )

    changes = StreamInputDir(tmp_path / "changes", ORDER_CHANGES)
    changes.deliver(
        make_change(1, 1, 5, "upsert"),
        make_change(2, 2, 5, "delete"),
        make_change(3, 3, 5, "delete"),
    )
    streams.stream_order_state(spark, changes.path, output)
    changes.deliver(
        make_change(4, 1, 4, "delete"),
        make_change(5, 2, 4, "upsert"),
        make_change(6, 3, 5, "upsert"),
    )
    result = despite_crashes(streams.stream_order_state, spark, changes.path, output)
    assert_rows_equal(result.select("order_id", "change_id"), [(1, 1), (3, 6)])


def test_completion_counts_each_line_id_once(
    spark, tmp_path, lines, output, despite_crashes
):
    order_headers = [
        dict(order_id=1, num_order_lines=count) for count in (1, 2, None)
    ] + [dict(order_id=2)]
    job_args = (
        spark,
        lines.path,
        output,
        write_tables(tmp_path / "data", {"order_headers": order_headers}),
    )
    lines.deliver(
        *(
            dict(order_id=order_id, order_line=1, ship_date=day(1))
            for order_id in (1, 1, 2, 3)
        )
    )
    streams.stream_order_completion(*job_args)
    lines.deliver(
        dict(order_id=1, order_line=1, ship_date=day(9)), dict(order_id=1, order_line=2)
    )
    assert_rows_equal(
        streams.stream_order_completion(*job_args), [(1, 2, 1, day(9), False)]
    )
    lines.deliver(dict(order_id=1, order_line=2, ship_date=day(3)))
    assert_rows_equal(
        despite_crashes(streams.stream_order_completion, *job_args),
        [(1, 2, 2, day(9), True)],
    )


def test_closed_day_is_published_once_and_late_lines_are_quarantined(
    spark, lines, output, despite_crashes
):
    def make_lines(*ship_dates):
        return [dict(ship_date=ship_date, total_price=1.0) for ship_date in ship_dates]

    mistyped_date = date(2204, 1, 1)
    job = ClosedShipDays(
        read_parquet_stream(spark, lines.path, ORDER_LINES), output, grace_days=3
    )
    lines.deliver(*make_lines(day(0), day(3), mistyped_date, None))
    job.run()
    assert job.published().isEmpty()

    lines.deliver(*make_lines(day(0), day(5)))
    despite_crashes(job.run)
    assert_rows_equal(job.published(), [(day(0), 2, 2.0)])

    lines.deliver(*make_lines(day(0), day(1), day(2)))
    result = streams.stream_closed_ship_days(spark, lines.path, output, grace_days=3)
    assert_rows_equal(job.published(), [(day(0), 2, 2.0)])
    expected_quarantined = [
        (day(0), "late"),
        (day(1), "late"),
        (mistyped_date, "future"),
        (None, "undated"),
    ]
    assert_rows_equal(
        job.set_aside().select("ship_date", "reason"), expected_quarantined
    )
    assert_rows_equal(
        result.filter("status = 'open'").select("ship_date"),
        [(day(2),), (day(3),), (day(5),)],
    )
    assert sum(row.line_count for row in result.collect()) == 9


def test_outlier_date_in_backlog_is_quarantined_without_closing_days(
    spark, lines, output
):
    lines.deliver(*(dict(ship_date=day(offset)) for offset in (0, 1, 2, 400)))
    streams.stream_closed_ship_days(spark, lines.path, output)
    lines.deliver(dict(ship_date=day(300)))
    streams.stream_closed_ship_days(spark, lines.path, output)
    lines.deliver(dict(ship_date=day(3)))
    result = streams.stream_closed_ship_days(spark, lines.path, output).select(
        "ship_date", "status"
    )
    assert_rows_equal(
        result,
        [
            *((day(offset), "open") for offset in range(4)),
            (day(300), "ahead"),
            (day(400), "ahead"),
        ],
    )


@pytest.mark.parametrize(
    ("before", "lines_by_day", "expected"),
    [
        (None, {}, None),
        (None, {0: 1, 400: 1}, 0),
        (100, {5: 9}, 100),
        (100, {130: 1, 160: 1, 191: 1}, 160),
        (100, {300: 2}, 100),
        (100, {100: 2, 300: 2}, 100),
        (100, {100: 1, 300: 2}, 300),
    ],
)
def test_event_day_advances_past_large_gap_only_with_batch_majority(
    before, lines_by_day, expected
):
    assert advance_event_day(before, lines_by_day, 30) == expected
