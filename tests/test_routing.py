"""Routing tests on networks with closed-form solutions."""

from datetime import date
from math import comb

import pytest

from railtide.operators import routing
from railtide.plans.capacity import segment_loads
from railtide.sources.published import read_published
from railtide.sources.workspace import stage
from tests.support import make_df, collect_sorted_tuples, write_tables

SIDE, LINE = 19, 70
MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a square grid with billions of corner-to-corner routes and a long, disconnected line."""
    rail_lines = [[f"{x},{y}" for x in range(SIDE)] for y in range(SIDE)]
    rail_lines += [*zip(*rail_lines), [None, *(f"L{n}" for n in range(LINE + 1))]]
    trips = [
        ("0,0", f"{SIDE - 1},{SIDE - 1}", MAY_1, 8, 1000),
        (f"L{LINE}", "L0", MAY_1, 9, 10),
        ("L2", "L1", MAY_2, 9, 4),
        ("L2", "L2", MAY_2, 9, 500),
        ("L0", "0,0", MAY_1, 9, 3),
        ("L0", "Nowhere", MAY_1, 9, 5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("grid"),
        rail_lines=[
            (n, "R", [(name, None) for name in line])
            for n, line in enumerate(rail_lines)
        ],
        ridership=[(n, *trip) for n, trip in enumerate(trips)],
    )


@pytest.fixture(scope="module")
def loads(spark, folder):
    return {
        row[:3]: row[3:]
        for row in segment_loads(spark, folder, output_dir=folder).collect()
    }


def test_grid_trip_is_split_evenly_across_shortest_paths(loads):
    max_index, expected = SIDE - 1, {}
    for x in range(max_index):
        for y in range(SIDE):
            num_paths = comb(x + y, x) * comb(2 * max_index - x - 1 - y, max_index - y)
            load = 1000 * num_paths / comb(2 * max_index, max_index)
            expected[f"{x},{y}", f"{x + 1},{y}", 8] = expected[
                f"{y},{x}", f"{y},{x + 1}", 8
            ] = load
    assert {
        key: metrics[0] for key, metrics in loads.items() if key[2] == 8
    } == pytest.approx(expected)


def test_long_trip_loads_every_segment_in_travel_direction(loads):
    expected = {(f"L{n + 1}", f"L{n}", 9): (10, 5, 10) for n in range(LINE)}
    expected["L2", "L1", 9] = (14, 7, 10)
    assert {key: metrics for key, metrics in loads.items() if key[2] == 9} == expected


def test_unrouted_pairs_are_reported(spark, folder, loads):
    unrouted_df = read_published(spark, f"{folder}/unrouted_pairs")
    assert collect_sorted_tuples(unrouted_df) == [
        ("L0", "0,0", 3),
        ("L0", "Nowhere", 5),
    ]


@pytest.mark.parametrize("travelled", [1, 1999])
def test_hub_routing_staged_rows_scale_linearly(
    spark, monkeypatch, as_if_large, travelled
):
    def stage_and_record(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    leaves = [f"leaf {n}" for n in range(2000)]
    staged_dfs = []
    monkeypatch.setattr(routing, "stage", stage_and_record)
    edges = [edge for leaf in leaves for edge in ((leaf, "hub"), ("hub", leaf))]
    pairs = list(zip(leaves[:travelled], leaves[1:]))
    shares_df = routing.compute_segment_shares(
        make_df(spark, pairs, "origin string, destination string"),
        make_df(spark, edges, "from_station string, to_station string"),
    )
    expected = [
        (a, b, *segment, 1) for a, b in pairs for segment in ((a, "hub"), ("hub", b))
    ]
    assert collect_sorted_tuples(
        shares_df, "origin", "destination", *routing.SEGMENT_KEYS, "share"
    ) == sorted(expected)
    assert sum(df.count() for df in staged_dfs) <= 4 * travelled
