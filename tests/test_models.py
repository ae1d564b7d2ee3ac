"""Test the models for holdout accuracy, temporal data leakage and edge-case handling."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import chain, islice, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderloom.models import late_shipments, recommendations
from orderloom.models.forecast import forecast_orders
from orderloom.models.repeat_purchases import predict_repeat_purchases
from orderloom.models.segments import segment_customers
from orderloom.models.unusual_orders import score_orders
from orderloom.plans import definitions as sql
from orderloom.plans import predictions
from orderloom.plans.predictions import CUTOFF_DATE, FORECAST_START
from orderloom.sources.tables import read_lines, read_orders
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_test_data_dir,
    make_lines_df,
    make_orders_df,
)


def compute_roc_auc(predictions_df, label_col, probability_col):
    scored = pd.DataFrame(
        predictions_df.select(label_col, probability_col).collect(),
        columns=["yes", "score"],
    )
    assert scored.score.between(0, 1).all()
    n_pos = scored.yes.sum()
    n_neg = (~scored.yes).sum()
    return (scored.score.rank()[scored.yes].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def purchases(data_dir, condition):
    query = f"""
        SELECT customer_id, list(DISTINCT product_id) FROM {sql.ORDER_LINES_JOIN}
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {condition} GROUP BY 1
    """
    return defaultdict(
        set,
        {
            customer: set(products)
            for customer, products in connect_duckdb(data_dir).sql(query).fetchall()
        },
    )


def test_late_shipment_model_meets_auc_threshold(spark):
    result = predictions.late_shipment_model(spark, get_test_data_dir("sf0.01"))
    assert compute_roc_auc(result, "is_late", "late_probability") >= 0.8


def test_saved_late_shipment_model_scores_edge_case_and_unseen_rows(
    spark, odd_dir, tmp_path
):
    result = predictions.late_shipment_model(
        spark, odd_dir, model_dir=str(tmp_path / "model")
    )
    expected_sql = f"""
        SELECT order_line, order_id, ship_date - order_date > 7 AS is_late, true AS is_probability
        FROM {sql.ORDER_LINES_JOIN} WHERE order_date >= '{CUTOFF_DATE}' AND ship_date IS NOT NULL
    """
    actual_df = result.withColumn(
        "is_probability", F.col("late_probability").between(0, 1)
    ).drop("late_probability")
    assert_matches_sql(actual_df, odd_dir, expected_sql, expect_rows=True)

    unseen_df = make_orders_df(spark, {}, {"state": "??"}).withColumn(
        "product_id", F.lit(10**15)
    )
    scored_df = late_shipments.score(
        PipelineModel.load(str(tmp_path / "model")), unseen_df
    )
    assert [0 < row.late_probability < 1 for row in scored_df.collect()] == [True, True]


def test_repeat_purchase_model_meets_auc_threshold(spark):
    result = predictions.repeat_purchase_model(spark, get_test_data_dir("sf0.01"))
    assert compute_roc_auc(result, "ordered_again", "repeat_probability") >= 0.85


def test_repeat_probabilities_have_no_temporal_leakage(spark, odd_dir):
    orders = read_orders(spark, odd_dir)
    result = predict_repeat_purchases(orders, CUTOFF_DATE)
    expected_sql = f"""
        SELECT customer_id, bool_or(order_date BETWEEN '{CUTOFF_DATE}' AND '2024-12-31') AS ordered_again
        FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(order_date) < '{CUTOFF_DATE}'
    """
    assert_matches_sql(
        result.drop("repeat_probability"), odd_dir, expected_sql, expect_rows=True
    )
    history_only_result = predict_repeat_purchases(
        orders.where(F.col("order_date") < CUTOFF_DATE).repartition(5), CUTOFF_DATE
    )
    assert_rows_equal(
        history_only_result.drop("ordered_again"),
        result.drop("ordered_again").collect(),
    )


def test_segments_are_compact_and_converged(spark):
    result = predictions.customer_segments(spark, get_test_data_dir("sf0.01"))
    data = np.array(result.drop("customer_id").collect())
    features, labels = np.log1p(data[:, :3]), data[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.33 * (features**2).sum()


def test_segments_cover_all_customers_in_edge_case_data(spark, odd_dir):
    expected_sql = f"""
        SELECT customer_id, CAST(max(max(order_date)) OVER () - max(order_date) AS INT) AS recency_days,
               count(*) AS order_rows, greatest({sql.revenue("total_price")}, 0) AS spend, true AS segment
        FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
    """
    result = predictions.customer_segments(spark, odd_dir).withColumn(
        "segment", F.col("segment").between(0, 4)
    )
    assert_matches_sql(result, odd_dir, expected_sql, expect_rows=True)


def test_two_dense_clusters_still_yield_five_converged_segments(spark):
    prices = [base + cents / 100 for base in (50, 900) for cents in range(100)]
    rows = (
        {"customer_id": i, "order_date": CUTOFF_DATE, "total_price": price}
        for i, price in enumerate(prices)
    )
    spend, labels = np.array(
        segment_customers(make_orders_df(spark, *rows))
        .select("spend", "segment")
        .collect()
    ).T
    assert set(labels) == set(range(5))
    centroids = np.array(
        [np.log1p(spend[labels == label]).mean() for label in range(5)]
    )
    assert (
        abs(np.log1p(spend)[:, None] - centroids).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_customers_with_identical_features_share_one_segment(spark):
    orders = make_orders_df(
        spark,
        *({"customer_id": customer, "order_date": CUTOFF_DATE} for customer in (1, 2)),
    )
    assert_rows_equal(segment_customers(orders), [(1, 0, 1, 0.0, 0), (2, 0, 1, 0.0, 0)])


def test_recommendations_outperform_popularity_baseline(spark):
    data_dir = get_test_data_dir("sf0.1")
    train = purchases(data_dir, f"order_date < '{CUTOFF_DATE}'")
    holdout = purchases(data_dir, f"order_date >= '{CUTOFF_DATE}'")
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                islice(
                    (product for product in best_sellers if product not in purchased),
                    10,
                )
            )
        )
        for customer, purchased in train.items()
    )
    result = predictions.product_recommendations(spark, data_dir).collect()
    assert len(result) == 10 * len(train)
    assert (
        sum(product in holdout[customer] for customer, _, product in result)
        >= 1.2 * baseline_hits
    )


def test_recommendations_match_brute_force_ranking(spark, as_if_large, odd_dir):
    history = purchases(odd_dir, "true")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    rule_scores = {
        (antecedent, consequent): round(
            pair_count / buyer_counts[antecedent] * recommendations.SCORE_SCALE
        )
        for (antecedent, consequent), pair_count in Counter(
            chain(*(permutations(products, 2) for products in history.values()))
        ).items()
        if pair_count >= 3
        and pair_count / buyer_counts[antecedent]
        - buyer_counts[consequent] / len(history)
        >= 0.1
    }

    def rank_candidates(products):
        scores = {
            candidate: sum(
                rule_scores.get((product, candidate), 0) for product in products
            )
            for candidate in buyer_counts
        }
        return sorted(
            buyer_counts.keys() - products,
            key=lambda candidate: (
                -scores[candidate],
                -buyer_counts[candidate],
                candidate,
            ),
        )[:4]

    expected = [
        (customer, *entry)
        for customer, products in history.items()
        for entry in enumerate(rank_candidates(products), 1)
    ]
    assert rule_scores
    purchases_df = recommendations.get_distinct_purchases(
        read_lines(spark, odd_dir), read_orders(spark, odd_dir)
    )
    assert_rows_equal(
        recommendations.recommend(
            purchases_df, recommendations.mine_association_rules(purchases_df), count=4
        ),
        expected,
    )


def test_forecast_outperforms_trailing_four_week_mean(spark):
    data_dir = get_test_data_dir("sf0.1")
    query = f"SELECT state, count(*) / 28 FROM order_headers WHERE DATE '{FORECAST_START}' - order_date BETWEEN 1 AND 28"
    baseline_by_state = dict(
        connect_duckdb(data_dir).sql(f"{query} GROUP BY 1").fetchall()
    )
    result = predictions.daily_order_forecast(spark, data_dir).collect()
    total_abs_error = sum(
        abs(row.actual_orders - row.forecast_orders) for row in result
    )
    assert total_abs_error <= 0.7 * sum(
        abs(row.actual_orders - baseline_by_state.get(row.state, 0)) for row in result
    )


def test_forecast_covers_all_states_without_temporal_leakage(spark, odd_dir):
    orders = read_orders(spark, odd_dir)
    result = forecast_orders(orders, FORECAST_START, 31)
    expected_sql = f"""
        SELECT s.state, day, count(order_date) AS actual_orders
        FROM (SELECT state, DATE '{FORECAST_START}' + CAST(unnest(range(31)) AS INT) AS day
              FROM order_headers WHERE order_date < '{FORECAST_START}' GROUP BY state) s
        LEFT JOIN order_headers o ON o.state IS NOT DISTINCT FROM s.state AND order_date = day GROUP BY 1, 2
    """
    assert_matches_sql(
        result.where("forecast_orders >= 0").drop("forecast_orders"),
        odd_dir,
        expected_sql,
        expect_rows=True,
    )
    history_only_result = forecast_orders(
        orders.where(F.col("order_date") < FORECAST_START), FORECAST_START, 31
    )
    assert_rows_equal(
        history_only_result.drop("actual_orders"),
        result.drop("actual_orders").collect(),
    )


@pytest.mark.parametrize("days_of_history", [14, 70, 800])
def test_constant_history_yields_constant_forecast(spark, days_of_history):
    days = [
        FORECAST_START - timedelta(offset) for offset in range(1, days_of_history + 1)
    ]
    orders = make_orders_df(
        spark, *({"state": "QK", "order_date": day} for day in days * 2)
    )
    forecasts = [
        row.forecast_orders
        for row in forecast_orders(orders, FORECAST_START, 10).collect()
    ]
    assert forecasts == pytest.approx([2] * 10, rel=0.02)


def test_forecast_handles_sentinel_date(spark):
    orders = make_orders_df(spark, {"state": "QK", "order_date": date.min})
    assert_rows_equal(
        forecast_orders(orders, FORECAST_START, 1), [("QK", FORECAST_START, 0, 0.0)]
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    defaults = {
        "city": "Ostby",
        "state": "QK",
        "payment_type": "CARD",
        "num_units": 2,
        "order_date": date(2024, 1, 1),
    }
    orders = [
        defaults
        | {
            "order_id": 100 * customer + i,
            "customer_id": customer,
            "total_price": 10.0**customer + i,
        }
        for customer in (2, 3, 4)
        for i in range(40)
    ]
    anomalies = {
        1: ("value", {"total_price": 50_000.0}),
        2: ("size", {}),
        3: ("address", {"city": "Elsewhere"}),
        4: ("payment", {"payment_type": "VOUCHER"}),
    }
    orders += [
        orders[0] | {"order_id": order_id} | overrides
        for order_id, (_, overrides) in anomalies.items()
    ]
    orders += [
        orders[0] | {"order_id": 5, "city": " OSTBY "},
        orders[50] | {"order_id": 6, "customer_id": None},
    ]
    lines = make_lines_df(
        spark, {"order_id": 2, "num_units": 900, "total_price": 100.0}
    )
    ranked = (
        score_orders(lines, make_orders_df(spark, *orders, orders[0], {}))
        .orderBy(F.desc("score"))
        .collect()
    )
    assert len(ranked) == len(orders)
    assert {row.order_id: row.main_reason for row in ranked[:4]} == {
        order_id: reason for order_id, (reason, _) in anomalies.items()
    }
    assert ranked[4].score < ranked[3].score / 3


def test_all_edge_case_orders_have_finite_anomaly_scores(spark, as_if_large, odd_dir):
    scores = predictions.unusual_order_scores(spark, odd_dir).collect()
    assert {row.order_id for row in scores} == {
        row.order_id for row in read_orders(spark, odd_dir).collect()
    } - {None}
    assert all(0 <= row.score < float("inf") for row in scores)


@pytest.mark.parametrize(
    "job",
    [
        predictions.late_shipment_model,
        predictions.repeat_purchase_model,
        predictions.customer_segments,
        predictions.product_recommendations,
        predictions.daily_order_forecast,
        predictions.unusual_order_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
