"""Tests for features, encoders and requests against hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from railtide.defaults import CUTOFF_DATE
from railtide.functions.text import line_peak_combo
from railtide.operators import encoding
from railtide.operators.encoding import ONE_HOT_FEATURES, OneHotEncoder, TargetEncoder
from railtide.operators.spelling import suggest_stations
from railtide.operators.statistics import aggregate_pairs
from railtide.plans import calendar, history, network, quality, requests
from railtide.plans.encoding import assemble_features
from railtide.sources.published import read_published
from tests.support import make_df, collect_sorted_tuples, write_tables

STATIONS = [(1, "A", 3.0, 101.5), (2, "B", 3.1, 101.5), (3, "C", 3.0, 101.5)]

# Four distinct dates, with a gap on 2 January. Rows 5 and 6 share a station pair, date and hour.
COUNTS = [
    (1, "A", "B", date(2024, 12, 30), 8, 10),
    (2, "A", "B", date(2024, 12, 30), 9, 4),
    (3, "A", "B", date(2024, 12, 31), 8, 20),
    (4, "A", "B", date(2025, 1, 3), 8, 30),
    (5, "A", "C", date(2025, 1, 1), 8, 6),
    (6, "A", "C", date(2025, 1, 1), 8, 2),
    (7, "A", "C", date(2025, 1, 3), 8, 12),
]


@pytest.fixture(scope="module")
def bare_dir(tmp_path_factory):
    """Write input tables for a minimal network without lines, interchanges or a central corridor."""
    return write_tables(
        tmp_path_factory.mktemp("bare"),
        ridership=COUNTS,
        ridership_history=[
            (1, "A", "B", datetime(2025, 5, 12, 23, 59), 8, 30),
            (2, "B", "A", datetime(2025, 5, 10), 8, 5),
            (3, "A", "B", datetime(2025, 5, 13), 0, 999),
        ],
        series_requests=[
            (1, "A", "B", CUTOFF_DATE + timedelta(3), 12),
            (2, "A", "B", CUTOFF_DATE, 12),
        ],
        trip_requests=[
            (1, "A", "B", date(2025, 5, 13), 0),
            (2, "A", "B", date(2025, 5, 14), 0),
        ],
        stations=STATIONS,
        rail_lines=[],
        station_connections=[],
        central_stations=[],
        holidays=[(date(2025, 1, 1), None), (date(2025, 1, 4), None)],
    )


def test_assembles_features_for_minimal_network(spark, bare_dir, tmp_path):
    rows = collect_sorted_tuples(
        assemble_features(spark, bare_dir, output_dir=str(tmp_path))
    )
    feature_names = [
        name
        for _, name, _ in collect_sorted_tuples(
            read_published(spark, f"{tmp_path}/input_names")
        )
    ]
    actual = dict(
        zip(feature_names, zip(*(features for _, _, features in rows)), strict=True)
    )
    expected = {
        "time_diff_hours": [0, 1, 23, 72, 0, 0, 48],
        "is_first_record": [1, 0, 0, 0, 1, 1, 0],
        "lag1_ridership": [0, 10, 4, 20, 0, 6, 2],
        "roll7_mean_od": [0, 0, 10, 10, 0, 0, 8 / 3],
        "weekly_pattern_std": [
            11.180340,
            1.732051,
            11.180340,
            11.180340,
            *[5.196152] * 3,
        ],
        "avg_ridership_origin_hour": [20, 1, 20, 20, 20, 20, 20],
        "pair_freq": [4 / 7] * 4 + [3 / 7] * 3,
        "days_to_next_holiday": [2, 2, 1, 1, 0, 0, 1],
        "straight_line_distance_km": [11.057742] * 4 + [0] * 3,
        "dest_station_density": [0] * 4 + [1] * 3,
        "dist_orig_center": [-1] * 7,
        "dest_dist_to_interchange": [-1] * 7,
        "line=unknown": [1] * 7,
        "origin_state is null": [1] * 7,
    }
    for name, values in expected.items():
        assert list(actual[name]) == pytest.approx(values, abs=1e-6), name
    assert not {"ridership", "delta_vs_yday", "destination_lat"} & set(feature_names)


def test_next_holiday_asof_ignores_holidays_without_counts(spark, bare_dir):
    actual = collect_sorted_tuples(
        calendar.next_holiday_asof(spark, bare_dir), "row_id", "days_to_next_holiday"
    )
    assert [days for _, days in actual] == [2, 2, 1, 999, 0, 0, 999]


def test_daily_matrix_is_null_for_unobserved_dates(spark, bare_dir):
    assert collect_sorted_tuples(history.recent_daily_matrix(spark, bare_dir)) == [
        ("A", "B", 8, 30, 0, *[None] * 5),
        ("B", "A", 8, 0, 5, *[None] * 5),
    ]


def test_requests_after_last_date_are_rejected(spark, bare_dir):
    validated_df = requests.validate_requests(
        spark, bare_dir, last_date=date(2025, 5, 13)
    )
    assert collect_sorted_tuples(validated_df, "request_id", "reject_reason") == [
        (1, None),
        (2, "too_late"),
    ]


def test_strict_coordinate_lookup_raises_on_unknown_station(spark, bare_dir, tmp_path):
    assert network.station_coordinates(spark, bare_dir, strict=True).count() == len(
        COUNTS
    )
    missing_station_dir = write_tables(
        tmp_path, ridership=COUNTS, stations=STATIONS[:2]
    )
    with pytest.raises(ValueError, match="Unknown station: 'C'"):
        network.station_coordinates(spark, missing_station_dir, strict=True)


def test_duplicate_station_name_does_not_cause_join_fanout(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ridership=COUNTS, stations=[(9, "A", 50.0, 8.0), *STATIONS]
    )
    coordinates_df = network.station_coordinates(spark, data_dir)
    assert collect_sorted_tuples(coordinates_df, "origin_lat") == [(3.0,)] * len(COUNTS)


def test_station_suggestion_requires_unique_best_match(spark):
    known_df = make_df(
        spark, [("Pier",), ("Piers",), ("Gate 1",), ("Gate 2",)], "station string"
    )
    # Synthetic names with deliberate misspellings.
    expected = [
        (" PIER ", "same_letters", "Pier"),
        ("Gat 1", "one_edit", "Gate 1"),
        ("Gate 3", "ambiguous", None),
        ("Gatte 2", "one_edit", "Gate 2"),
        ("Peir", "no_match", None),
        ("Pièr", "one_edit", "Pier"),
    ]
    unknown_df = make_df(spark, [row[:1] for row in expected], "station string")
    assert collect_sorted_tuples(suggest_stations(unknown_df, known_df)) == expected


def test_target_encoding_shrinks_rare_categories_toward_global_mean(spark):
    schema = "origin string, destination string, ridership long"
    train_df = make_df(
        spark, [("a", "z", 20), ("a", "z", 40), ("b", "z", 10), ("c", "z", 50)], schema
    )
    test_df = make_df(
        spark, [(name, "z", 0) for name in (None, "a", "b", "c", "unseen")], schema
    )
    encoder = TargetEncoder.fit(aggregate_pairs(train_df))
    actual = collect_sorted_tuples(
        encoder.transform(test_df), "origin", "origin_encoded"
    )
    assert [value for _, value in actual] == pytest.approx(
        [30, 30, 29.852169, 30.147831, 30]
    )


def with_all_features(spark, values):
    schema = "value string, rows long, is_peak boolean"
    df = make_df(spark, [(value, 1, True) for value in values], schema)
    df = df.withColumns(dict.fromkeys(ONE_HOT_FEATURES, col("value")))
    return df.withColumn("line_peak_combo", line_peak_combo(col("is_peak")))


def test_one_hot_encodes_null_as_category_and_unseen_value_as_zeros(spark):
    train_df = with_all_features(spark, ["a", None, "B"])
    encoder = OneHotEncoder.fit(encoding.count_categories(train_df))
    encoded_df = encoder.transform(with_all_features(spark, ["B", "a", None, "unseen"]))
    assert collect_sorted_tuples(
        encoded_df,
        "value",
        encoding.build_indicator_array(encoder.width),
        encoding.get_active_indices(),
    ) == [
        (None, [0, 0, 1] * 6, list(range(2, 18, 3))),
        ("B", [1, 0, 0] * 6, list(range(0, 18, 3))),
        ("a", [0, 1, 0] * 6, list(range(1, 18, 3))),
        ("unseen", [0, 0, 0] * 6, []),
    ]


def test_one_hot_encoder_supports_high_cardinality(spark, as_if_large):
    df = with_all_features(spark, [f"{n:05}" for n in range(11_000)])
    encoder = OneHotEncoder.fit(encoding.count_categories(df))
    assert encoder.width == 66_000
    actual = collect_sorted_tuples(
        encoder.transform(df), "value", encoding.get_active_indices()
    )
    assert [indices for _, indices in actual] == [
        list(range(n, 66_000, 11_000)) for n in range(11_000)
    ]


def test_detects_leading_interior_and_trailing_reporting_gaps(spark, tmp_path):
    days = [date(2025, 5, day) for day in (1, 2, 3, 5, 6, 7)]
    reports = [
        *(("A", day, 1) for day in days),
        ("Hub", days[1], 10),
        ("Hub", days[3], 30),
    ]
    rows = [
        (row_id, origin, "B", day, 8, count)
        for row_id, (origin, day, count) in enumerate(reports)
    ]
    assert collect_sorted_tuples(
        quality.reporting_gaps(spark, write_tables(tmp_path, ridership=rows))
    ) == [
        ("Hub", None, days[1], 1, 20),
        ("Hub", days[1], days[3], 1, 20),
        ("Hub", days[3], None, 2, 20),
    ]
