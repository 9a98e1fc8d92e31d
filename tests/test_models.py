"""Evaluate the models against held-out orders and simple baselines, and check for data leakage."""

from collections import Counter
from datetime import date, datetime
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest

from starloom.catalog import MODELS
from starloom.models import DEFAULT_CUTOFF
from starloom.models.categories import predict_product_type
from starloom.models.completion import predict_completion_days
from starloom.models.loyalty import predict_repeat_order
from starloom.models.recommendations import PRIOR_PURCHASES, recommend_craftsmen
from starloom.models.segments import customer_segments
from tests.builders import (
    FRESH,
    customer,
    make_dirty_tables,
    make_order,
    product,
    make_minimal_star,
    write_tables,
)
from tests.comparing import query_joined_orders, rows_of

BEFORE = f"order_created_date < '{DEFAULT_CUTOFF}'"
AFTER = f"order_created_date >= '{DEFAULT_CUTOFF}'"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, sample_dir) -> str:
    return str(sample_dir / request.param)


def test_completion_days_mae_beats_median_baseline(spark, sample):
    median_days = median(
        days
        for (days,) in query_joined_orders(
            sample, "days", f"{BEFORE} AND days BETWEEN 0 AND 365"
        )
    )
    predictions = rows_of(predict_completion_days(spark, sample))
    assert [row[:2] for row in predictions] == sorted(
        query_joined_orders(sample, "order_id, days", AFTER)
    )
    valid_pairs = [
        (days, predicted)
        for _, days, predicted in predictions
        if days is not None and 0 <= days <= 365
    ]
    mae = mean(abs(days - predicted) for days, predicted in valid_pairs)
    assert mae <= 0.8 * mean(abs(days - median_days) for days, _ in valid_pairs)


def test_product_type_holdout_accuracy_meets_threshold(spark, sample):
    labeled_rows = rows_of(
        predict_product_type(spark, sample).where("product_type IS NOT NULL")
    )
    assert mean(actual == predicted for _, actual, predicted in labeled_rows) >= 0.7


def test_repeat_order_auc_meets_threshold(spark, sample):
    predictions = (
        predict_repeat_order(spark, sample).toPandas().set_index("customer_id")
    )
    assert predictions.earlier_orders.to_dict() == Counter(
        customer_id
        for (customer_id,) in query_joined_orders(sample, "customer_id", BEFORE)
    )
    returning_ids = {
        customer_id
        for (customer_id,) in query_joined_orders(
            sample, "customer_id", f"{AFTER} AND report_period <= '2024-03'"
        )
    }
    assert set(predictions.index[predictions.ordered_again]) == returning_ids & set(
        predictions.index
    )
    positive_ranks = predictions.probability.rank()[predictions.ordered_again]
    assert (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    ) >= 0.8


def test_segment_clusters_are_compact_and_converged(spark, sample):
    segments = customer_segments(spark, sample).toPandas()
    spend = segments.customer_money.astype(float).clip(lower=0)
    features = pd.concat(
        [np.log(segments.count_order), np.log1p(spend), segments.idle_days], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(segments)), segments.segment].sum()
        <= 0.45 * (features.to_numpy() ** 2).sum()
    )


def test_segment_rfm_features_are_correct_on_dirty_data(spark, messy):
    orders = query_joined_orders(
        messy,
        "customer_id, product_price, order_created_date",
        "order_created_date IS NOT NULL",
    )
    expected = []
    for customer_id in sorted({row[0] for row in orders}):
        _, prices, order_dates = zip(*(row for row in orders if row[0] == customer_id))
        expected.append(
            (
                customer_id,
                len(order_dates),
                sum(filter(None, prices)),
                (date(2024, 7, 1) - max(order_dates)).days,
            )
        )
    actual = rows_of(customer_segments(spark, messy))
    assert [row[:4] for row in actual] == expected
    assert {row[4] for row in actual} == {0, 1, 2, 3, 4}


def test_segmentation_with_fewer_distinct_points_than_clusters(spark, tmp_path):
    facts = [
        make_order(order_id, customer_id=customer_id)
        for order_id, customer_id in enumerate([1, 2, 3, 3])
    ]
    tables = write_tables(
        tmp_path,
        **make_minimal_star(
            f_order=facts,
            d_customer=[customer(customer_id) for customer_id in (1, 2, 3)],
        ),
    )
    first, second, third = (
        row[-1] for row in rows_of(customer_segments(spark, tables))
    )
    assert first == second != third


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_pairs, holdout_pairs = (
        set(query_joined_orders(sample, "customer_id, craftsman_id", predicate))
        for predicate in (BEFORE, AFTER)
    )
    popularity = Counter(craftsman_id for _, craftsman_id in train_pairs)
    ranking = sorted(
        popularity, key=lambda craftsman_id: (-popularity[craftsman_id], craftsman_id)
    )
    baseline = {
        (customer_id, craftsman_id)
        for customer_id, seen_count in Counter(
            customer_id for customer_id, _ in train_pairs
        ).items()
        for craftsman_id in [
            craftsman_id
            for craftsman_id in ranking[: seen_count + 5]
            if (customer_id, craftsman_id) not in train_pairs
        ][:5]
    }
    recommended = set(
        rows_of(recommend_craftsmen(spark, sample), "customer_id", "craftsman_id")
    )
    assert len(recommended) == len(baseline) and not recommended & train_pairs
    assert len(recommended & holdout_pairs) >= 1.2 * len(baseline & holdout_pairs)


def test_recommendations_match_brute_force_scoring(spark, messy):
    purchases = set(
        query_joined_orders(
            messy,
            "customer_id, craftsman_id, coalesce(product_type, 'unknown')",
            BEFORE,
        )
    )
    sales = Counter(row[1] for row in purchases)
    sales_by_category = Counter(row[1:] for row in purchases)
    top_category = {
        craftsman_id: min(
            (-count, category)
            for (seller_id, category), count in sales_by_category.items()
            if seller_id == craftsman_id
        )[1]
        for craftsman_id in sales
    }
    top_category_sales = Counter(
        top_category[craftsman_id] for _, craftsman_id, _ in purchases
    )
    customer_category_counts = Counter(
        (customer_id, top_category[craftsman_id])
        for customer_id, craftsman_id, _ in purchases
    )
    train_pairs = {row[:2] for row in purchases}

    def score(customer_id, craftsman_id):
        affinity = (
            customer_category_counts[customer_id, top_category[craftsman_id]]
            / top_category_sales[top_category[craftsman_id]]
        )
        return sales[craftsman_id] * (affinity + PRIOR_PURCHASES / len(purchases))

    expected = [
        (customer_id, position, pytest.approx(expected_score))
        for customer_id in sorted({customer_id for customer_id, _ in train_pairs})
        for scores in [
            sorted(
                (
                    score(customer_id, craftsman_id)
                    for craftsman_id in sales
                    if (customer_id, craftsman_id) not in train_pairs
                ),
                reverse=True,
            )
        ]
        for position, expected_score in enumerate(scores[:5], start=1)
    ]
    actual = rows_of(recommend_craftsmen(spark, messy))
    assert [
        (customer_id, position, score(customer_id, craftsman_id))
        for customer_id, position, craftsman_id, _ in actual
    ] == expected
    assert [
        (customer_id, position, actual_score)
        for customer_id, position, _, actual_score in actual
    ] == expected
    assert (
        not {(customer_id, craftsman_id) for customer_id, _, craftsman_id, _ in actual}
        & train_pairs
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (predict_completion_days, ["order_id", "predicted_days"]),
        (predict_repeat_order, ["customer_id", "probability"]),
        (recommend_craftsmen, ["customer_id", "position", "craftsman_id", "score"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, messy, tmp_path, model, columns
):
    tables = make_dirty_tables(seed=1)
    post_cutoff_overrides = {
        "order_created_date": date(2024, 5, 1),
        "order_completion_date": date(2024, 5, 20),
        "order_status": "delivery",
        "load_dttm": FRESH,
    }
    for fact in tables["f_order"]:
        if fact["order_created_date"] and fact["order_created_date"] >= DEFAULT_CUTOFF:
            fact.update(post_cutoff_overrides)
    predictions = rows_of(model(spark, messy), *columns)
    assert predictions and all(
        np.isfinite(row[-1]) and row[-1] >= 0 for row in predictions
    )
    assert (
        rows_of(model(spark, write_tables(tmp_path, **tables)), *columns) == predictions
    )


def test_product_type_prediction_ignores_case_and_handles_null_text(spark, tmp_path):
    pre_cutoff_fields = {"load_dttm": datetime(2023, 1, 1)}
    products = [
        *(
            product(product_id, product_name="wooden top", **pre_cutoff_fields)
            for product_id in (1, 2)
        ),
        product(
            3, product_name="knitted scarf", product_type="wool", **pre_cutoff_fields
        ),
        product(
            4, product_name="Knitted SCARF", product_type=None, **pre_cutoff_fields
        ),
        product(
            5, product_name=None, product_description=None, product_type="never learned"
        ),
    ]
    predictions = rows_of(
        predict_product_type(spark, write_tables(tmp_path, d_product=products))
    )
    assert predictions == [(4, None, "wool"), (5, "never learned", "toys")]


def test_models_handle_insufficient_training_data(spark, tmp_path):
    facts = [
        make_order(1, order_completion_date=None),
        make_order(2, order_created_date=DEFAULT_CUTOFF),
    ]
    tables = write_tables(tmp_path, **make_minimal_star(f_order=facts))
    assert rows_of(predict_completion_days(spark, tables), "predicted_days") == [(0.0,)]
    assert rows_of(predict_product_type(spark, tables), "predicted_type") == [(None,)]
    assert 0 < predict_repeat_order(spark, tables).first().probability < 1
    assert rows_of(customer_segments(spark, tables), "segment") == [(0,)]
    assert recommend_craftsmen(spark, tables).isEmpty()


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_input(spark, empty, model):
    assert model(spark, empty).isEmpty()
