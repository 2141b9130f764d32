"""Tests for models on held-out data. The accounts and products defined here are synthetic."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from starwright.models.text_classifier import TextClassifier, tokenize_columns
from starwright.models.volume_forecast import forecast_volumes
from starwright.plans.learning.categories import (
    FEATURE_COLUMNS,
    predict_product_category,
    load_category_model,
)
from starwright.plans.learning.twins import match_duplicate_accounts
from starwright.plans.learning.volumes import forecast_load_volume
from starwright.sources.literals import create_literal_df
from starwright.sources.store import Store
from starwright.sources.tables import PRODUCTS
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted
from tests.warehouses import day, write_warehouse


@pytest.mark.parametrize(
    "job", [predict_product_category, match_duplicate_accounts, forecast_load_volume]
)
def test_output_is_deterministic_for_edge_cases_and_empty_for_empty_input(
    spark, awkward, empty, job
):
    assert (
        collect_sorted(job(spark, awkward)) == collect_sorted(job(spark, awkward)) != []
    )
    assert job(spark, empty).isEmpty()


@pytest.mark.parametrize("sample", ["medium_sample", "large_sample"])
def test_category_model_beats_majority_class_baseline(spark, request, output, sample):
    source = request.getfixturevalue(sample)
    predictions = predict_product_category(spark, source, output)
    labelled = predictions.dropna(subset="category").collect()
    accuracy = sum(row.category == row.predicted_category for row in labelled) / len(
        labelled
    )
    majority_count = max(
        count
        for _, count in collect_sorted(
            predictions.dropna(subset="category").groupBy("category").count()
        )
    )
    assert all(0 <= row.confidence <= 1 for row in labelled)
    assert accuracy >= majority_count / len(labelled) + 0.5
    assert_rows_equal(
        Store(spark, output).read("accuracy"), [(len(labelled), accuracy)]
    )

    unlabelled = (
        PRODUCTS.read(spark, source)
        .where("category IS NULL")
        .withColumn("words", tokenize_columns(FEATURE_COLUMNS))
    )
    saved_model_predictions = (
        load_category_model(spark, output)
        .predict(unlabelled, "product_id")
        .select("product_id", "predicted")
    )
    assert_rows_equal(
        saved_model_predictions,
        collect_sorted(
            predictions.where("category IS NULL").select(
                "product_id", "filled_category"
            )
        ),
    )


def test_product_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    products = [
        {"product_id": n, "name": f"word{n}", "category": f"label{n}"} for n in range(2)
    ]
    predictions = predict_product_category(
        spark, write_warehouse(tmp_path / "source", products=products)
    )
    assert_rows_equal(
        predictions.select("category", "predicted_category"),
        [("label0", "label1"), ("label1", "label0")],
    )
    assert_rows_equal(predictions.select("confidence"), [(1.0,), (1.0,)])


def test_classifier_has_no_token_collisions_with_many_labels(spark):
    unique_token, label = (
        F.concat(F.lit(prefix), "id") for prefix in ("word", "label")
    )
    df = spark.range(20_000).select(
        "id", F.array(unique_token).alias("words"), label.alias("label")
    )
    predictions = TextClassifier.fit(df, "label").predict(df, "id")
    assert predictions.where("predicted = label").count() == 20_000


def test_duplicate_matching_has_high_recall_on_held_out_merges(
    spark, large_sample, output
):
    matches = match_duplicate_accounts(spark, large_sample, output).collect()
    query = "SELECT account_id, merged_into FROM accounts WHERE merged_into IN (SELECT account_id FROM accounts)"
    merges = {
        source_id: target_id
        for source_id, target_id in connect_duckdb(large_sample)
        .execute(query)
        .fetchall()
        if source_id != target_id
    }
    clusters = {}
    for pair in merges.items():
        cluster = set(pair).union(
            *(clusters.get(account_id, ()) for account_id in pair)
        )
        clusters.update(dict.fromkeys(cluster, cluster))

    assert {row.account_id for row in matches if row.is_labelled} == set(merges)
    assert all(
        (row.score is None) == (row.match_id is None) and row.match_id != row.account_id
        for row in matches
    )
    is_correct = [
        row.match_id in clusters[row.account_id] for row in matches if row.is_labelled
    ]
    has_new_match = [
        row.match_id is not None for row in matches if row.account_id not in clusters
    ]
    metrics = (
        len(is_correct),
        sum(is_correct) / len(is_correct),
        len(has_new_match),
        sum(has_new_match) / len(has_new_match),
    )
    assert metrics[1] >= 0.85 and metrics[3] <= 0.1
    store = Store(spark, output)
    assert_rows_equal(store.read("quality"), [metrics])
    unconfirmed = [
        row
        for row in matches
        if row.match_id not in (None, *clusters.get(row.account_id, ()))
    ]
    assert_rows_equal(
        store.read("review"),
        [(row.account_id, row.match_id, row.score) for row in unconfirmed],
    )


def test_missing_and_placeholder_values_do_not_match(spark, tmp_path):
    duplicate = {"name": "Elm Row Stores", "email": "desk@elm.example"}
    placeholder = {"email": "n/a", "phone": "000-000-0000", "street": "-"}
    accounts = [
        {"account_id": account_id, **values}
        for account_id, values in enumerate(
            [duplicate, duplicate, placeholder, placeholder]
        )
    ]
    matches = match_duplicate_accounts(
        spark, write_warehouse(tmp_path / "source", accounts=accounts)
    )
    assert_rows_equal(
        matches.select("account_id", "match_id"), [(0, 1), (1, 0), (2, None), (3, None)]
    )


def test_matches_duplicates_not_adjacent_in_any_sort_order(
    spark, tiny_slices, tmp_path
):
    original = {
        "name": "aelm row storesa",
        "street": "1 Elm Rd",
        "city": "Oslo",
        "email": "a@elm.example",
    }
    duplicate = {
        "name": "zelm row storesz",
        "street": "1 Elm Road",
        "city": "Oslo",
        "email": "z@elm.example",
    }
    non_matches = [
        {"name": "market hall"},
        {"name": "m", "city": "Oslo"},
        {"name": "mill", "street": "1 Elm St"},
    ]
    non_matches += [{"email": "m@elm.example"}]
    accounts = [
        {"account_id": account_id, **values}
        for account_id, values in enumerate([original, duplicate, *non_matches])
    ]
    matches = match_duplicate_accounts(
        spark, write_warehouse(tmp_path / "source", accounts=accounts)
    )
    assert_rows_equal(
        matches.where("account_id < 2").select("account_id", "match_id"),
        [(0, 1), (1, 0)],
    )


def test_oldest_of_three_years_affects_forecast(spark):
    def forecast_peak_day(first_year_peak: int) -> float:
        rows = [
            (
                day(1).date() + timedelta(n),
                first_year_peak if n < 364 and n % 7 == 0 else 100,
            )
            for n in range(1092)
        ]
        daily_volumes = create_literal_df(
            spark, rows, "day date, volume long"
        ).withColumn("s", F.lit(1))
        return (
            forecast_volumes(daily_volumes, "s", 28)
            .where(F.weekday("day") == 0)
            .first()
            .expected
        )

    assert (
        forecast_peak_day(100) == pytest.approx(100)
        and 110 < forecast_peak_day(300) < 167
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample):
    forecasts = forecast_load_volume(spark, large_sample).collect()
    query = "SELECT (depot_code, sold_at::DATE), count(DISTINCT line_id) FROM invoice_lines GROUP BY 1"
    actual = dict(connect_duckdb(large_sample).execute(query).fetchall())
    start_date = min(row.sale_date for row in forecasts)

    def predict_seasonal_naive(row) -> int:
        return actual.get(
            (
                row.depot_code,
                start_date + timedelta((row.sale_date - start_date).days % 7 - 7),
            ),
            0,
        )

    errors = [row.actual_lines - row.expected_lines for row in forecasts]
    assert len(forecasts) == 24 * 28
    assert all(
        row.actual_lines == actual.get((row.depot_code, row.sale_date), 0)
        for row in forecasts
    )
    assert sum(map(abs, errors)) < sum(
        abs(row.actual_lines - predict_seasonal_naive(row)) for row in forecasts
    )
    assert sum(row.is_suspect for row in forecasts) <= 0.1 * len(forecasts)
    assert sum(row.high_lines - row.low_lines for row in forecasts) <= 5 * math.hypot(
        *errors
    ) * math.sqrt(len(forecasts))


def test_anomalous_days_fall_outside_prediction_interval_without_shifting_it(spark):
    rng = random.Random(9)
    normal_volumes = {
        day(1).date() + timedelta(n): rng.randint(95, 105) * (2 if n % 7 > 4 else 10)
        for n in range(200)
    }
    *_, missing_day, doubled_day, _ = normal_volumes
    anomalous_volumes = {
        **normal_volumes,
        missing_day: 0,
        doubled_day: 2 * normal_volumes[doubled_day],
    }
    normal_forecast, anomalous_forecast = (
        forecast_volumes(
            create_literal_df(
                spark, volumes.items(), "day date, volume long"
            ).withColumn("s", F.lit(1)),
            "s",
            28,
        )
        for volumes in (normal_volumes, anomalous_volumes)
    )
    assert_rows_equal(
        anomalous_forecast.drop("volume"),
        collect_sorted(normal_forecast.drop("volume")),
    )
    assert_rows_equal(
        anomalous_forecast.where("volume NOT BETWEEN low AND high").select("day"),
        [(missing_day,), (doubled_day,)],
    )
