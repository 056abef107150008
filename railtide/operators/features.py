"""Features that do not depend on counts, each computed at its own grain: station, pair or day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame

from railtide.concurrency import run_concurrently
from railtide.defaults import OD_PAIR_KEY, TRANSPORT_MODES
from railtide.functions.calendar import (
    calendar_parts,
    cyclic_encoding,
    is_peak,
    weekend_hour,
)
from railtide.functions.text import line_peak_combo
from railtide.operators import network, spatial
from railtide.operators.holidays import (
    build_holiday_lookup,
    with_holiday_flags,
    with_next_holiday,
)
from railtide.operators.lookup import Lookup
from railtide.operators.panel import ObservedDates
from railtide.sources.tables import Tables
from railtide.sources.workspace import checkpoint

# Intermediate columns used to derive features; they must not be passed to a model.
WORKING_COLUMNS = (
    *network.COORDINATE_COLUMNS,
    "ts",
    "trip_duration_estimate_min",
    "next_hol",
)


@dataclass(frozen=True)
class Network:
    """Reference data for feature engineering: stations, lines and holidays."""

    stations: Lookup
    stops: Lookup
    holidays: Lookup
    holiday_dates: ObservedDates
    modes: list[str]

    @classmethod
    def of(cls, tables: Tables, modes: Sequence[str] = TRANSPORT_MODES) -> Network:
        points = network.select_station_points(tables.stations)
        lines = tables.lines
        connections = tables.connections
        central = tables.central

        def checkpoint_metrics(metrics: DataFrame) -> DataFrame:
            return checkpoint(metrics.drop("station", "lat", "lon"))

        def build_station_profiles() -> DataFrame:
            station_dim = network.build_station_dimension(
                tables.stations, lines, connections, central, modes
            )
            centroid = spatial.compute_centroid(points, central)
            return checkpoint(spatial.with_center_distance(station_dim, centroid))

        stops, holidays, holiday_dates, profiles, interchange_distances, density = (
            run_concurrently(
                tables.spark,
                lambda: network.build_line_stop_lookup(lines),
                lambda: build_holiday_lookup(tables.holidays),
                lambda: ObservedDates.of(tables.holidays),
                build_station_profiles,
                lambda: checkpoint_metrics(
                    spatial.with_interchange_distance(points, connections)
                ),
                lambda: checkpoint_metrics(spatial.with_density(points)),
            )
        )
        profiles = profiles.join(interchange_distances, "stop_id").join(
            density, "stop_id"
        )
        stations = Lookup.of(
            network.deduplicate_by_name(profiles.drop("line_count")), "station"
        )
        return cls(stations, stops, holidays, holiday_dates, list(modes))

    def pair_features(self, df: DataFrame) -> DataFrame:
        """Return each distinct pair in ``df`` with features that depend only on its endpoints."""
        pair_lines = network.assign_line(df.select(*OD_PAIR_KEY).distinct(), self.stops)
        enriched_df = network.join_endpoint_attributes(
            pair_lines, self.stations
        ).withColumns(network.build_interaction_flags())
        return drop_working_columns(
            spatial.with_distance(spatial.with_bearing(enriched_df))
        )

    def with_day_features(self, df: DataFrame) -> DataFrame:
        """Add calendar and holiday features to dated rows that already have pair features."""
        enriched_df = with_holiday_flags(
            with_next_holiday(df, self.holiday_dates), self.holidays
        )
        return drop_working_columns(enriched_df.withColumns(self._calendar_features))

    @cached_property
    def _calendar_features(self) -> dict[str, Column]:
        peak_flag = is_peak()
        return {
            **calendar_parts(),
            **cyclic_encoding(),
            "is_peak": peak_flag,
            "hour_weekend": weekend_hour(),
            "line_peak_combo": line_peak_combo(peak_flag),
        }


def drop_working_columns(df: DataFrame) -> DataFrame:
    return df.drop(*WORKING_COLUMNS)
