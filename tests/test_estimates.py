"""Tests for the error bounds of approximate reports and prediction intervals."""

import random

import pytest
from railtide.plans import reports
from railtide.plans.shared_sql import COUNTS_WITH_VALID_KEYS
from tests.support import connect_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    with connect_duckdb(
        data_dir, estimates=reports.approx_demand_quantiles(spark, data_dir)
    ) as connection:
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            checks = connection.execute(f"""
                SELECT count(*) = any_value(count_rows) AND bool_or(ridership = {column})
                   AND count(*) FILTER (ridership <= {column}) >= ({quantile} - 0.01) * count(*) - 1
                   AND count(*) FILTER (ridership < {column}) <= ({quantile} + 0.01) * count(*) + 1
                FROM (FROM ridership r
                      WHERE origin IS NOT NULL AND hour IS NOT NULL AND r.ridership IS NOT NULL)
                FULL JOIN estimates USING (origin, hour) GROUP BY origin, hour""")
            assert set(checks.fetchall()) == {(True,)}


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    pair_keys = "origin, destination"
    grains = {"origins": "origin", "pairs": pair_keys, "series": f"{pair_keys}, hour"}
    with connect_duckdb(
        data_dir, estimates=reports.approx_daily_coverage(spark, data_dir)
    ) as connection:
        for column, keys in grains.items():
            exact_count = f"count(DISTINCT ({keys}))"
            checks = connection.execute(
                f"""
                SELECT count(*) = any_value(count_rows)
                       AND abs(any_value({column}) - {exact_count}) <= greatest(3, 0.05 * {exact_count})
                FROM {COUNTS_WITH_VALID_KEYS} FULL JOIN estimates USING (date) GROUP BY date"""
            )
            assert set(checks.fetchall()) == {(True,)}
