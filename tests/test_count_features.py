"""Tests for the efficiency and completeness of feature preparation from raw counts."""

from threading import Barrier

from railtide.model import features
from railtide.model.features import CountFeatures
from railtide.operators.counts import build_station_name_lookup, filter_usable_counts
from railtide.operators.features import Network
from railtide.operators.statistics import DemandStatistics
from railtide.operators.timeline import Timeline
from railtide.sources.tables import Tables
from railtide.sources.workspace import stage
from tests.support import make_df, collect_sorted_tuples


def test_series_aggregation_avoids_sort_and_dates_exclude_unknown_stations(
    spark, odd_dir, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(features, "stage", explain_and_stage)
    stations = build_station_name_lookup(Tables(spark, odd_dir).stations)
    (origin,), (dest,) = collect_sorted_tuples(stations.table, "station")[:2]
    rows = [
        (origin, dest, 1, 5),
        (origin, dest, 1, 2),
        (origin, dest, 4, 9),
        (origin, "Unlisted", 2, 1),
    ]
    counts = make_df(
        spark, rows, "origin string, destination string, day int, ridership long"
    )
    counts = counts.selectExpr("*", "8 AS hour", "date_from_unix_date(day) AS date")
    sums, dates = features._compute_sums_and_dates(counts, stations)
    actual = collect_sorted_tuples(
        sums, "rows", "passengers", "squares", "lowest", "highest"
    )
    assert (actual, dates.days) == ([(3, 16, 130, 2, 9)], [1, 4])
    plan = capsys.readouterr().out
    assert (
        "HashAggregate" in plan
        and "ObjectHashAggregate" not in plan
        and "Sort" not in plan
    )


def test_pair_features_statistics_and_lags_run_concurrently(
    spark, odd_dir, monkeypatch
):
    start_barrier = Barrier(3, timeout=120)

    def patch_with_barrier(cls, method_name):
        original = getattr(cls, method_name)

        def wait_then_call(*args):
            start_barrier.wait()
            return original(*args)

        monkeypatch.setattr(cls, method_name, wait_then_call)

    patch_with_barrier(Network, "pair_features")
    patch_with_barrier(DemandStatistics, "fit")
    patch_with_barrier(Timeline, "of")
    tables = Tables(spark, odd_dir)
    count_features = CountFeatures.of(tables, tables.ridership)
    assert (
        count_features.table().count()
        == filter_usable_counts(
            tables.ridership, count_features.network.stations
        ).count()
    )
