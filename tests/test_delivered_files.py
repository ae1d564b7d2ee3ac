"""Tests for jobs that ingest delivered files. The corrupted lines are synthetic test data."""

import gzip
import logging
from datetime import date, datetime

import pytest

from orderloom.plans import deliveries, exports, notes, pricing, revenue, warehouse
from orderloom.schemas import ORDER_HEADERS, ORDER_LINES
from orderloom.session import scoped_settings
from orderloom.sources.delivered import read_delivered, read_numbered_lines
from orderloom.sources.tables import read_lines, read_orders
from tests.support import assert_rows_equal, write_text

LINE_HEADER = "\t".join(ORDER_LINES.names)
ORDER_HEADER = "\t".join(ORDER_HEADERS.names)


def make_raw_line(order_id, price, units=3, shipped="2024-03-15"):
    return f"1\t{order_id}\t7\t{shipped}\t2024-03-16\t1.00\t{units}\t{price}"


def order(order_id, city):
    return f"{order_id}\t5\t2\t2024-03-01\t{city}\tQK\t00501\tCARD\t999.00\t1\t3"


def deliver(base_dir, lines, orders):
    write_text(base_dir / "lines" / "lines.txt", LINE_HEADER, *lines)
    write_text(base_dir / "orders" / "orders.txt", ORDER_HEADER, *orders)
    return str(base_dir / "lines"), str(base_dir / "orders")


def test_malformed_fields_become_null_without_dropping_rows(spark, tmp_path):
    write_text(
        tmp_path / "a.txt",
        "any\tnames",
        make_raw_line(1, "2.50") + "\textra",
        "",
        " \t ",
        "4\tN/A\t8",
        LINE_HEADER,
    )
    write_text(tmp_path / "march" / "headless.txt", make_raw_line(2, "lost"), '"5\t6')
    write_text(tmp_path / "header_only.txt", LINE_HEADER)
    assert_rows_equal(
        read_delivered(spark, str(tmp_path), ORDER_LINES),
        [
            (1, 1, 7, date(2024, 3, 15), date(2024, 3, 16), 1.0, 3, 2.5),
            (4, None, 8, *[None] * 5),
            (None, 6, *[None] * 6),
            [None] * 8,
        ],
    )


@pytest.mark.parametrize("block_bytes", [150, 2**27])
def test_skips_only_first_line_even_if_blank(spark, tmp_path, block_bytes):
    for order_id, first_line in enumerate(["", " \t", LINE_HEADER]):
        write_text(
            tmp_path / f"{order_id}.txt",
            first_line,
            *(make_raw_line(order_id, price) for price in range(12)),
        )
    settings = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.minPartitionNum": 1,
    }
    with scoped_settings(spark, settings):
        df = read_delivered(spark, str(tmp_path), ORDER_LINES).select(
            "order_id", "total_price"
        )
        assert_rows_equal(
            df, [(order_id, price) for order_id in range(3) for price in range(12)]
        )
        assert_rows_equal(
            df.filter("total_price = 5").coalesce(1),
            [(order_id, 5) for order_id in range(3)],
        )


def test_drops_any_number_of_extra_fields(spark, tmp_path):
    lines_path, _ = deliver(tmp_path, [make_raw_line(1, "2.50") + "\tx" * 300_000], [])
    assert_rows_equal(
        read_delivered(spark, lines_path, ORDER_LINES).select(
            "order_id", "total_price"
        ),
        [(1, 2.5)],
    )


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "lines.txt.gz").write_bytes(
        gzip.compress(f"{LINE_HEADER}\r\n{make_raw_line(1, '2.50')}\r\n".encode())
    )
    assert_rows_equal(
        read_delivered(spark, str(tmp_path), ORDER_LINES).select(
            "order_id", "total_price"
        ),
        [(1, 2.5)],
    )
    assert_rows_equal(
        read_numbered_lines(spark, str(tmp_path)).drop("file_name"),
        [(1, LINE_HEADER), (2, make_raw_line(1, "2.50"))],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {i}" if i % 7 else "" for i in range(900)]
        for name in ("a", "b")
    }
    for name, lines in files.items():
        write_text(tmp_path / name, *lines)
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = [
            (path[-1], *rest)
            for path, *rest in read_numbered_lines(spark, str(tmp_path)).collect()
        ]
    assert_rows_equal(
        actual,
        [
            (name, *entry)
            for name, lines in files.items()
            for entry in enumerate(lines, start=1)
        ],
    )


def test_price_sheet_rounds_output_but_prices_unrounded_amount(spark, tmp_path):
    lines_path, _ = deliver(tmp_path, [make_raw_line(4, "19.996")], [])
    assert_rows_equal(
        pricing.priced_delivered_lines(spark, lines_path),
        [(4, 1.0, 3, 20.0, "1", 15, 0.0, 0.0, 23.0)],
    )


def test_city_revenue_sums_all_joined_rows_before_rounding(spark, tmp_path):
    lines = [
        *[make_raw_line(1, "0.504")] * 3,
        make_raw_line(2, "10.00"),
        make_raw_line(3, ""),
        make_raw_line(4, "5"),
        make_raw_line(9, "1"),
        make_raw_line("", "1"),
    ]
    orders = [
        order(1, "Ostby"),
        *[order(2, "Ostby ")] * 2,
        order(3, "Holt"),
        order(4, ""),
    ]
    orders += [order(8, "Without lines"), order("", "Without id")]
    result = revenue.city_revenue(spark, *deliver(tmp_path, lines, orders))
    assert_rows_equal(
        result, [("Ostby", 1.51), ("Ostby ", 20.0), ("Holt", None), (None, 5.0)]
    )


def test_second_report_replaces_views_without_affecting_first(spark, tmp_path):
    first = revenue.city_revenue(
        spark,
        *deliver(tmp_path / "first", [make_raw_line(1, "1")], [order(1, "Ostby")]),
    )
    second = revenue.city_revenue(
        spark,
        *deliver(tmp_path / "second", [make_raw_line(2, "2")], [order(2, "Holt")]),
    )
    assert_rows_equal(first, [("Ostby", 1.0)])
    assert_rows_equal(second, [("Holt", 2.0)])
    assert_rows_equal(spark.table("revenue_orders"), [(2, "Holt")])


def test_filtered_revenue_rounds_each_line_before_summing(spark, tmp_path):
    excluded_lines = [
        make_raw_line(1, "100", units=2),
        make_raw_line(1, "200", shipped="2024-03-31"),
        make_raw_line(1, "400", units=""),
    ]
    paths = deliver(
        tmp_path,
        [*[make_raw_line(1, "0.504")] * 3, *excluded_lines],
        [order(1, "Ostby")],
    )
    assert_rows_equal(revenue.filtered_city_revenue(spark, *paths), [("Ostby", 1.5)])
    assert_rows_equal(
        revenue.filtered_city_revenue(spark, *paths, unit_limit=1, ship_days=[15, 31]),
        [("Ostby", 301.5)],
    )


def test_selected_price_sheet_includes_city(spark, tmp_path):
    paths = deliver(
        tmp_path,
        [
            make_raw_line(1, "100"),
            make_raw_line(1, "100", units=2),
            make_raw_line(2, "100"),
        ],
        [order(1, "Ostby")],
    )
    assert_rows_equal(
        pricing.selected_price_sheet(spark, *paths),
        [(1, 1.0, 3, 100.0, "1", 15, 0.07, 7.0, 111.0, "Ostby")],
    )


def test_exports_use_expected_layout_and_overwrite_previous_output(spark, tmp_path):
    target = tmp_path / "exports"
    previous_paths = deliver(
        tmp_path / "earlier", [make_raw_line(1, "9")] * 9, [order(1, "Stale")]
    )
    exports.export_datasets(spark, *previous_paths, str(target), files=3)
    assert len(list(target.glob("orc/*.orc"))) == 3

    lines = [
        make_raw_line(1, "1.25"),
        make_raw_line(2, ""),
        make_raw_line(3, "2"),
        make_raw_line(9, "4"),
    ]
    paths = deliver(tmp_path, lines, [order(1, "0042"), order(2, "A/B"), order(3, "")])
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        result = exports.export_datasets(spark, *paths, str(target))
    expected_csv_rows = [
        ("csv", "0042", 1, 1.25),
        ("csv", "A/B", 1, None),
        ("csv", None, 1, 2.0),
    ]
    assert_rows_equal(
        result, [*expected_csv_rows, ("orc", None, 4, 7.25), ("parquet", None, 4, 7.25)]
    )
    assert [path.read_text() for path in target.glob("csv/City=0042/*.csv")] == [
        "TotalPrice\n1.25\n"
    ]
    assert (
        len(list(target.glob("orc/*.orc")))
        == len(list(target.glob("parquet/*.parquet")))
        == 2
    )
    assert spark.read.orc(str(target / "orc")).schema == ORDER_LINES


def test_load_overwrites_table_and_logs_row_count(spark, tmp_path, caplog):
    five_rows_path, _ = deliver(tmp_path / "five", [make_raw_line(1, "1")] * 5, [])
    three_rows_path, _ = deliver(tmp_path / "three", [make_raw_line(2, "2")] * 3, [])
    with caplog.at_level(logging.INFO, "orderloom"):
        warehouse.load_order_lines_table(spark, five_rows_path, "reloaded_lines")
        warehouse.load_order_lines_table(spark, three_rows_path, "reloaded_lines")
    assert [record.args for record in caplog.records] == [
        ("reloaded_lines", 5),
        ("reloaded_lines", 3),
    ]
    assert not spark.catalog.getTable("reloaded_lines").isTemporary
    expected_row = (1, 2, 7, datetime(2024, 3, 15), datetime(2024, 3, 16), 1.0, 3, 2.0)
    assert_rows_equal(spark.table("reloaded_lines"), [expected_row] * 3)


def test_failed_reload_preserves_existing_table(spark, tmp_path):
    lines_path, _ = deliver(tmp_path, [make_raw_line(1, "1")], [])
    warehouse.load_order_lines_table(spark, lines_path, "kept_lines")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.load_order_lines_table(
            spark, write_text(tmp_path / "broken.gz", "not compressed"), "kept_lines"
        )
    assert_rows_equal(spark.table("kept_lines").select("order_id"), [(1,)])


def test_load_rejects_overwriting_its_input(spark, tmp_path):
    lines_path, _ = deliver(tmp_path, [make_raw_line(1, "1")], [])
    with pytest.raises(ValueError, match="cannot be replaced"):
        warehouse.load_order_lines_table(
            spark, lines_path, "misplaced_lines", location=lines_path
        )
    assert read_delivered(spark, lines_path, ORDER_LINES).count() == 1


def test_load_orders_preserves_string_values(spark, tmp_path):
    _, orders_path = deliver(tmp_path, [], [order(1, ' "Ré" '), ORDER_HEADER])
    table = warehouse.load_orders_table(
        spark, orders_path, "text_orders", str(tmp_path / "table")
    )
    assert_rows_equal(
        table.select("order_id", "city", "zip_code"),
        [(1, ' "Ré" ', "00501"), (None, "city", "zip_code")],
    )


def test_every_data_line_is_accepted_or_quarantined(spark, tmp_path):
    invalid_lines = [
        make_raw_line(1, "1") + "\t",
        make_raw_line("x", ""),
        make_raw_line(1, "1", units=2**31),
        LINE_HEADER,
    ]
    paths = deliver(
        tmp_path,
        [make_raw_line(1, "1"), "", *invalid_lines, make_raw_line(1, "1")],
        [order(1, " "), order(2, "")],
    )
    output_dir = str(tmp_path / "checked")
    deliveries.quarantine_delivered_files(spark, *paths, output_dir)
    quarantine = deliveries.quarantine_delivered_files(spark, *paths, output_dir)
    assert_rows_equal(
        quarantine.select("source", "line_no", "reason", "column_name"),
        [
            ("order_line_files", 4, "field_count", None),
            ("order_line_files", 5, "missing", "total_price"),
            ("order_line_files", 6, "unparsable", "num_units"),
            ("order_line_files", 7, "unparsable", "order_line"),
            ("order_files", 3, "missing", "city"),
        ],
    )
    assert_rows_equal(
        read_lines(spark, output_dir),
        [(1, 1, 7, date(2024, 3, 15), date(2024, 3, 16), 1.0, 3, 1.0)] * 2,
    )
    assert_rows_equal(
        read_orders(spark, output_dir).select("order_id", "city"), [(1, " ")]
    )


def test_audit_reports_raw_file_statistics(spark, tmp_path):
    paths = deliver(
        tmp_path,
        [
            make_raw_line(1, "1"),
            make_raw_line(1, "1"),
            " ",
            "1\t2",
            make_raw_line(1, "1") + "\t",
        ],
        [],
    )
    write_text(tmp_path / "orders" / "orders.txt", "renamed")
    assert_rows_equal(
        deliveries.audit_delivered_files(spark, *paths).drop("file_name"),
        [
            ("order_line_files", True, 4, 1, 1, 1, 1),
            ("order_files", False, 0, 0, 0, 0, 0),
        ],
    )


def test_counts_tokens_across_all_files(spark, tmp_path):
    write_text(tmp_path / "a.txt", " a  b  ", "", "   ")
    write_text(tmp_path / "b.txt", "a\tb a")
    assert_rows_equal(notes.token_count(spark, str(tmp_path)), [(7,)])
    assert_rows_equal(
        notes.tokens_to_table(spark, path=str(tmp_path)),
        zip(["", "a", "", "b", "", "a\tb", "a"]),
    )


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        revenue.city_revenue(spark, str(tmp_path / "lines"), str(tmp_path / "orders"))
