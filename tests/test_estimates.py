"""Tests that sketches and samples match the exact results within their documented error bounds."""

import math
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom.analytics import queries
from orderloom.analytics.estimates import frequent_customers
from orderloom.reports.queries import (
    EXACT_ACTIVE_CUSTOMERS_SQL,
    OLAP_VOLUME_SQL,
    approx_active_customers,
)
from tests.comparison import run_sql, to_tuples


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request):
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_approx_active_customers_is_within_five_percent(spark, tables):
    approx_rows = sorted(to_tuples(approx_active_customers(spark, tables)))
    exact_rows = sorted(to_tuples(run_sql(EXACT_ACTIVE_CUSTOMERS_SQL, tables)))
    for (*actual, estimate), (*expected, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        key for key, *_ in estimates
    }
    for key, estimate, total_orders in estimates:
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total
        assert total_orders == total


def test_finds_all_frequent_customers(spark, tables):
    exact_counts = dict(to_tuples(run_sql(queries.EXACT_CUSTOMER_ORDERS_SQL, tables)))
    assert_frequency_estimates(
        to_tuples(queries.approx_frequent_customers(spark, tables)), exact_counts
    )


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    customer = (
        F.when(row_id % 200 == 0, "just in")
        .when(row_id % 260 == 1, "just out")
        .when(row_id < 2100, "early")
    )
    df = spark.range(400_000, numPartitions=5).withColumn(
        "customer_id", customer.otherwise(row_id.cast("string"))
    )
    assert_frequency_estimates(
        to_tuples(frequent_customers(df)),
        dict(to_tuples(df.groupBy("customer_id").count())),
    )


def test_lead_time_quantile_rank_error_is_within_half_a_percent(spark, tables):
    lead_times = dict(to_tuples(run_sql(queries.SORTED_LEAD_TIMES_SQL, tables)))
    for employee, count, *estimates in to_tuples(
        queries.approx_lead_time_quantiles(spark, tables)
    ):
        seconds = lead_times.pop(employee)
        assert count == len(seconds)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert seconds[min_rank - 1] <= estimate <= seconds[max_rank - 1]
    assert not lead_times


def test_stratified_sample_covers_each_year_and_status_evenly(spark, tables):
    def group_by_stratum(points):
        strata = defaultdict(list)
        for point in sorted(points):
            strata[point[0].year, point[3]].append(point)
        return strata

    population = group_by_stratum(to_tuples(run_sql(OLAP_VOLUME_SQL, tables)))
    sample = group_by_stratum(to_tuples(queries.sample_olap_points(spark, tables)))
    assert sample == group_by_stratum(
        to_tuples(queries.sample_olap_points(spark, tables))
    )
    assert sample.keys() == population.keys()
    for stratum, points in population.items():
        sampled = sample[stratum]
        assert (
            len({point[:5] for point in sampled} & set(points))
            == len(sampled)
            == min(200, len(points))
        )
        assert {point[5] for point in sampled} == {len(points) / len(sampled)}
        for timestamp, *_ in points:
            cdfs = [
                bisect_right(rows, timestamp, key=lambda point: point[0]) / len(rows)
                for rows in (sampled, points)
            ]
            assert abs(cdfs[0] - cdfs[1]) <= 0.2
