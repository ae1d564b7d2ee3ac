"""Tests for the sales mart and warehouse table persistence across Spark applications."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import orderloom
from orderloom.plans import warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_test_data_dir,
    write_tables,
    write_text,
)

SECOND_APPLICATION_SCRIPT = """
import sys

from orderloom.plans import warehouse
from orderloom.session import build_session

folder, new_orders, data_dir, answer = sys.argv[1:]
settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": 2, "spark.sql.warehouse.dir": folder}
spark = build_session("local[2]", settings=settings)
warehouse.load_orders_table(spark, new_orders, "lasting_orders")
warehouse.build_sales_mart(spark, data_dir, "lasting")
text = '''
    SELECT order_id, customer_key, place_key,
           (SELECT count(*) FROM lasting_orders) AS orders, (SELECT count(*) FROM lasting_facts) AS facts
    FROM lasting_facts JOIN lasting_lines USING (order_id) JOIN lasting_orders USING (order_id)
'''
warehouse.run_sql(spark, text).write.parquet(answer)
"""


@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
def test_mart_has_all_lines_and_one_surrogate_key_per_dimension_member(
    spark, as_if_large, request, tables
):
    data_dir = (
        get_test_data_dir("sf0.01")
        if tables == "given"
        else request.getfixturevalue(f"{tables}_dir")
    )
    mart_df = warehouse.build_sales_mart(spark, data_dir, tables)
    assert_matches_sql(
        mart_df.drop("customer_key", "place_key"),
        data_dir,
        warehouse.SALES_WITHOUT_KEYS_SQL,
    )
    for columns in (
        ["customer_key", "customer_id"],
        ["place_key", "state", "city", "zip_code"],
    ):
        members = mart_df.select(columns).distinct().collect()
        assert (
            len({row[0] for row in members} - {None})
            == len({row[1:] for row in members})
            == len(members)
        )


def test_second_application_reloads_tables_resolves_names_and_preserves_surrogate_keys(
    spark, tmp_path
):
    def make_data_dir(*customer_ids):
        orders = [
            {"order_id": i, "customer_id": i, "city": f"City {i}"} for i in customer_ids
        ]
        return write_tables(
            tmp_path / str(len(customer_ids)),
            {"order_lines": orders, "order_headers": orders},
        )

    warehouse.load_orders_table(
        spark, write_text(tmp_path / "old.txt", "header", "1", "2"), "lasting_orders"
    )
    warehouse.load_order_lines_table(
        spark, write_text(tmp_path / "lines.txt", "header", "1\t5"), "lasting_lines"
    )
    original_keys = (
        warehouse.build_sales_mart(spark, make_data_dir(5, 9), "lasting")
        .filter("customer_id = 5")
        .first()
    )

    script_path = write_text(tmp_path / "later.py", SECOND_APPLICATION_SCRIPT)
    new_orders_path = write_text(tmp_path / "new.txt", "header", "5")
    result_path = str(tmp_path / "answer")
    args = [
        spark.conf.get("spark.sql.warehouse.dir"),
        new_orders_path,
        make_data_dir(1, 2, 5),
        result_path,
    ]
    env = os.environ | {"PYTHONPATH": str(Path(orderloom.__file__).parents[1])}
    subprocess.run(
        [sys.executable, script_path, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    assert_rows_equal(
        spark.read.parquet(result_path),
        [(5, original_keys.customer_key, original_keys.place_key, 1, 3)],
    )
