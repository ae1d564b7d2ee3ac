"""Tests for glob scans, table exports, previews and sampling."""

import math
import shutil
from collections import Counter

import pytest

from orderloom.plans import changes, datasets, estimates, exports, extracts, invoices
from orderloom.schemas import BILLING_ORDERS, ORDER_LINES, project_schema
from orderloom.sources.tables import from_values, read_lines, read_orders
from tests.support import assert_rows_equal, get_test_data_dir, write_tables


@pytest.mark.parametrize(
    ("file_format", "scan"),
    [("orc", datasets.scan_orc), ("parquet", datasets.scan_parquet)],
)
def test_scan_reads_only_files_matching_glob(
    spark, odd_dir, tmp_path, file_format, scan
):
    orders = read_orders(spark, odd_dir)
    input_dir = tmp_path / "files"
    orders.repartition(3).write.save(str(input_dir), file_format)
    first_file = next(input_dir.glob(f"*.{file_format}"))
    shutil.copy(first_file, f"{first_file}.bak")
    result = scan(spark, f"{input_dir}/*.{file_format}")
    assert result.schema == orders.schema
    assert_rows_equal(result, orders.collect())


def test_city_export_stores_city_only_in_partition_path(spark, tmp_path):
    target = tmp_path / "export"
    for city in ("Stale", "A/B; C"):
        line = {"order_id": 1, "total_price": 1.5}
        order = {"order_id": 1, "city": city}
        tables = {"order_lines": [line], "order_headers": [order]}
        exports.export_lines_by_city(
            spark, write_tables(tmp_path / city[0], tables), str(target)
        )
    csv_by_partition = {
        path.parent.name: path.read_text() for path in target.glob("*/*.csv")
    }
    assert csv_by_partition == {
        "city=A%2FB; C": ";".join(ORDER_LINES.names) + "\n;1;;;;;;1.5\n"
    }


def test_city_export_round_trips_unsafe_partition_values(spark, tmp_path):
    cities = [
        "x" * 250,
        "x" * 251,
        "x" * 251 + "\n;",
        "東" * 90,
        "/" * 84,
        "a\0b",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    cities += ["~sha256-0", "%41", None]
    orders = [
        {"order_id": order_id, "city": city} for order_id, city in enumerate(cities)
    ]
    data_dir = write_tables(
        tmp_path / "data", {"order_lines": orders, "order_headers": orders}
    )
    for _ in range(2):
        result = exports.export_lines_by_city(spark, data_dir, str(tmp_path / "export"))
        assert_rows_equal(result.select("order_id", "city"), enumerate(cities))
    partition_dirs = [path.name for path in tmp_path.glob("export/city=*")]
    assert len(partition_dirs) == len(cities) and f"city={cities[0]}" in partition_dirs


@pytest.mark.parametrize(
    "export", [exports.export_lines_as_orc, exports.export_city_revenue]
)
def test_failed_export_preserves_previous_output(spark, tmp_path, export):
    tables = {"order_lines": [{"order_id": 1}], "order_headers": [{"order_id": 1}]}
    data_dir = write_tables(tmp_path / "data", tables)
    target = tmp_path / "export"
    export(spark, data_dir, str(target))
    previous_paths = set(target.rglob("*"))
    # Simulate a corrupted input file.
    (tmp_path / "data" / "order_lines.parquet" / "1.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        export(spark, data_dir, str(target))
    assert set(target.rglob("*")) == previous_paths


@pytest.mark.parametrize(
    "job",
    [
        invoices.billing_records,
        changes.order_version_history,
        estimates.approx_rolling_customers,
    ],
)
def test_replacing_existing_table_requires_overwrite(spark, odd_dir, tmp_path, job):
    target = str(tmp_path / "table")
    original_rows = job(spark, odd_dir, target).collect()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        job(spark, odd_dir, target)
    assert_rows_equal(job(spark, odd_dir, target, overwrite=True), original_rows)


def test_from_values_creates_dataframe_from_strings(spark):
    values = ["a", "", None, "a", "é 📦"]
    assert_rows_equal(from_values(spark, values, "string"), zip(values))


@pytest.mark.parametrize(
    "export", [exports.export_lines_as_parquet, exports.export_lines_by_city]
)
def test_export_rejects_overwriting_its_input(spark, tmp_path, export):
    tables = {"order_lines": [{"order_id": 1}], "order_headers": [{"order_id": 1}]}
    data_dir = write_tables(tmp_path / "the data", tables)
    with pytest.raises(ValueError, match="cannot be replaced"):
        export(spark, data_dir, data_dir)
    (tmp_path / "the").mkdir()
    assert export(spark, data_dir, str(tmp_path / "the")).count() == 1


def test_export_distributes_rows_evenly_across_files(spark):
    data_dir = get_test_data_dir("sf0.01")
    row_counts = [
        row.row_count
        for row in exports.export_lines_in_even_files(
            spark, data_dir, files=3
        ).collect()
    ]
    assert len(row_counts) == 3
    assert sum(row_counts) == read_lines(spark, data_dir).count()
    assert max(row_counts) < 1.01 * min(row_counts)


def test_billing_records_are_written_with_nested_schema(spark, odd_dir, tmp_path):
    invoices.billing_records(spark, odd_dir, str(tmp_path / "records"))
    records = spark.read.parquet(str(tmp_path / "records"))
    assert records.schema == project_schema(BILLING_ORDERS, "invoice", "product")
    assert (
        records.filter("invoice <=> product.billing_schema").count()
        == records.count()
        > 0
    )


@pytest.mark.parametrize("rows", [5, 20, 10**6])
def test_preview_returns_source_rows_up_to_limit(spark, odd_dir, rows):
    source_counts = Counter(read_lines(spark, odd_dir).collect())
    preview_counts = Counter(extracts.preview_lines(spark, odd_dir, rows).collect())
    assert preview_counts <= source_counts
    assert preview_counts.total() == min(rows, source_counts.total())


def test_samples_ten_percent_of_orders_with_all_their_lines(spark):
    data_dir = get_test_data_dir("sf0.01")
    lines = read_lines(spark, data_dir).collect()
    sample = extracts.sample_whole_orders(spark, data_dir).collect()
    sampled_ids = {row.order_id for row in sample}
    assert None not in sampled_ids
    assert_rows_equal(sample, [row for row in lines if row.order_id in sampled_ids])
    ids = sorted({row.order_id for row in lines} - {None})
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert abs(
            len(sampled_ids.intersection(subset)) - len(subset) / 10
        ) <= 1.5 * math.sqrt(len(subset))


def test_sample_depends_on_seed_not_file_layout(spark, tmp_path):
    lines = [{"order_id": order_id} for order_id in range(500)]
    single_file_dir = write_tables(tmp_path / "one", {"order_lines": lines})
    multi_file_dir = write_tables(
        tmp_path / "other", {"order_lines": lines[::-1]}, files=4
    )
    sample = set(extracts.sample_whole_orders(spark, single_file_dir, seed=1).collect())
    assert sample == set(
        extracts.sample_whole_orders(spark, multi_file_dir, seed=1).collect()
    )
    assert sample != set(
        extracts.sample_whole_orders(spark, single_file_dir, seed=2).collect()
    )
