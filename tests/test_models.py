"""Tests that the models beat simple baselines on held-out orders and have no target leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.models import orders, queries, segments
from orderloom.models.forecast import forecast_monthly_volume
from orderloom.reports.queries import read_staged_orders
from orderloom.sources.tables import read_tables
from tests.builders import at, frame
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql, to_tuples

CUTOFF = date(2024, 1, 1)


def test_non_delivery_risk_meets_auc_threshold(spark, medium_tables):
    scored = queries.predict_non_delivery(spark, medium_tables).toArrow().to_pandas()
    positives = scored.undelivered.sum()
    negatives = (~scored.undelivered).sum()
    auc = (
        (scored.risk.rank()[scored.undelivered].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
    assert auc >= 0.62
    assert abs(scored.risk.mean() - scored.undelivered.mean()) < 0.05


def test_lead_time_model_beats_training_median_baseline(spark, medium_tables):
    [(median,)] = to_tuples(run_sql(queries.PAST_MEDIAN_LEAD_TIME_SQL, medium_tables))
    scored = (
        queries.predict_lead_time(spark, medium_tables).toArrow().to_pandas().dropna()
    )
    assert (scored.predicted_days - scored.actual_days).abs().mean() <= 0.9 * (
        median - scored.actual_days
    ).abs().mean()


def test_employee_suggestions_meet_accuracy_threshold(spark, medium_tables):
    scored = (
        queries.suggest_employee(spark, medium_tables)
        .toArrow()
        .to_pandas()
        .dropna(subset="employee_id")
    )
    assert (scored.employee_id == scored.suggested_employee_id).mean() >= 0.5


@pytest.mark.usefixtures("as_if_large")
def test_scores_every_new_order_including_edge_case_keys(spark, awkward_tables):
    for query, actuals_sql, lower_bound, upper_bound in [
        (queries.predict_non_delivery, queries.DELIVERY_OUTCOMES_SQL, 0, 1),
        (queries.predict_lead_time, queries.ACTUAL_LEAD_TIMES_SQL, 0, 1e6),
        (queries.suggest_employee, queries.ACTUAL_EMPLOYEES_SQL, -1, 10),
    ]:
        scored_df = query(spark, awkward_tables)
        assert_matches_sql(
            scored_df.drop(scored_df.columns[-1]), actuals_sql, awkward_tables
        )
        assert all(
            lower_bound <= prediction <= upper_bound
            for *_, prediction in to_tuples(scored_df)
        )


def test_predictions_have_no_target_leakage(spark, small_tables):
    history_df, employees_df = read_tables(
        spark, small_tables, "db_orders", "db_employees"
    )
    for predict, target_col in [
        (orders.predict_non_delivery, "shipped_date"),
        (orders.predict_lead_time, "shipped_date"),
        (
            lambda df, cutoff: orders.suggest_employee(df, employees_df, cutoff),
            "employee_id",
        ),
    ]:
        masked_df = history_df.withColumn(
            target_col, F.when(F.year("order_date") < CUTOFF.year, F.col(target_col))
        )
        scored_df, masked_scored_df = (
            predict(df, CUTOFF) for df in (history_df, masked_df)
        )
        assert_same_rows(
            scored_df.drop(scored_df.columns[1]),
            masked_scored_df.drop(masked_scored_df.columns[1]),
        )


def test_scores_orders_without_training_data(spark):
    df = frame(spark, schema.HISTORY, [(1, "A", 1, at("2024-01-01"))])
    assert to_tuples(orders.predict_non_delivery(df, CUTOFF)) == [(1, True, 0.5)]
    assert to_tuples(orders.predict_lead_time(df, CUTOFF)) == [(1, None, 0.0)]
    assert to_tuples(
        orders.suggest_employee(df, frame(spark, schema.EMPLOYEES, [(1,)]), CUTOFF)
    ) == [(1, 1, None)]


def test_forecast_beats_prior_year_monthly_average(spark, large_tables):
    baseline = dict(to_tuples(run_sql(queries.FLAT_FORECAST_SQL, large_tables)))
    rows = to_tuples(queries.forecast_monthly_volume(spark, large_tables))
    error = sum(abs(forecast - volume) for *_, volume, forecast in rows)
    assert error < 0.9 * sum(
        abs(baseline.get(name, 0) - volume) for name, _, volume, _ in rows
    )


def test_forecast_covers_every_month_and_ignores_target_year_data(
    spark, awkward_tables
):
    staged_df = read_staged_orders(spark, awkward_tables)
    forecast_df = forecast_monthly_volume(staged_df, 2025)
    assert_matches_sql(
        forecast_df.drop("forecast"), queries.ACTUAL_MONTHLY_VOLUME_SQL, awkward_tables
    )
    assert all(0 <= value < math.inf for *_, value in to_tuples(forecast_df))
    masked_forecast_df = forecast_monthly_volume(
        staged_df.where(F.year("order_date") < 2025), 2025
    )
    assert_same_rows(masked_forecast_df.drop("volume"), forecast_df.drop("volume"))


def test_forecast_extrapolates_linear_trend(spark):
    rows = [
        ("Ana", at(f"{2020 + year}-06-15"))
        for year in range(5)
        for _ in range(10 + 2 * year)
    ]
    forecast_df = forecast_monthly_volume(
        frame(spark, "employee_name string, order_date timestamp_ntz", rows), 2025
    )
    assert_same_rows(
        forecast_df.where("forecast > 0"), [("Ana", date(2025, 6, 30), 0, 20.0)]
    )


def test_segments_explain_most_of_the_variance(spark, medium_tables):
    segmented_df = queries.segment_customers(spark, medium_tables)
    assert_matches_sql(
        segmented_df.drop("segment"), queries.CUSTOMER_PROFILES_SQL, medium_tables
    )
    customers = segmented_df.toArrow().to_pandas()
    features = np.log1p(customers[["volume", "days_idle"]]).assign(
        share=customers.delivered_share
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == {1, 2, 3, 4, 5}
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_segment_count_matches_distinct_profile_count(spark, profiles):
    volumes = [1] * 200 + list(range(1, profiles + 1))
    rows = [
        (None, str(customer), None, at("2024-01-01"))
        for customer, count in enumerate(volumes)
        for _ in range(count)
    ]
    segmented_df = segments.segment_customers(frame(spark, schema.HISTORY, rows))
    pairs = to_tuples(segmented_df.select("volume", "segment").distinct())
    assert sorted(segment for _, segment in pairs) == list(range(1, profiles + 1))


def test_fills_segments_left_empty_by_kmeans(spark, small_tables, monkeypatch):
    monkeypatch.setattr(
        segments, "KMeans", lambda k, **options: KMeans(k=k - 3, **options)
    )
    segments_df = (
        queries.segment_customers(spark, small_tables).select("segment").distinct()
    )
    assert_same_rows(segments_df, [(1,), (2,), (3,), (4,), (5,)])
