"""A small synthetic rail network covering the data quality issues the jobs must handle.

The data is skewed: one origin-destination pair has a third of all rows, and half of those
share a single date and hour.
"""

import random
from datetime import date, datetime, time, timedelta

from railtide.defaults import CUTOFF_DATE

STATIONS = [
    (1, "Hub", 3.0, 101.5),
    (2, "North", 3.03, 101.5),
    (3, "North_Gate", 3.03, 101.5),
    (4, "Gate_Pier", 3.1, 101.56),
    (5, "Pier", 2.99, 101.47),
    (6, 'Old "Mill", Upper', 3.4, 101.9),
    (7, "北口", 3.02, 101.53),
    (8, "Far Halt", 12.0, 95.0),
    (9, "", 3.01, 101.51),
]

RAIL_LINES = [
    (
        3,
        "R1",
        [("Hub", "Coast"), ("Pier", "unknown"), ("北口", "Hills"), ("Hub", "Capital")],
    ),
    (
        1,
        "R1",
        [
            ("Hub", "Coast"),
            ("North", "Hills"),
            None,
            (None, "Hills"),
            ("Depot", "Coast"),
        ],
    ),
    (
        2,
        "X",
        [
            ("North", None),
            ("Hub", "Coast"),
            ("North_Gate", "Ünter"),
            ("Gate_Pier", "Hills"),
        ],
    ),
    (4, "Planned", []),
]

CONNECTIONS = [
    ("Hub", "concourse", ["bus", "metro", "bus"]),
    ("North", None, None),
    ("Gate_Pier", "pier", ["Bus", None, "ferry"]),
    ("Depot", "walkway", []),
]

HOLIDAYS = [
    (date(2025, 4, 25), None),
    (date(2025, 4, 25), None),
    (date(2025, 4, 25), "Hills"),
    (date(2025, 4, 29), "Nowhere"),
    (date(2025, 5, 2), "Hills"),
    (date(2025, 5, 9), None),
    (date(2025, 5, 15), "Capital"),
]

_KNOWN_STATIONS = [name for _, name, _, _ in STATIONS]
_UNKNOWN_STATIONS = [None, "hub", " Hub", "Depot", "\U0001f686", "ｈub", "x" * 300]
_COLLIDING_PAIRS = [("North_Gate", "Pier"), ("North", "Gate_Pier")]
_PAST_DAYS = [CUTOFF_DATE - timedelta(n) for n in range(21) if n != 3]

# Synthetic field values that are deliberately malformed.
_BAD_DATES = [
    None,
    "",
    "2025-02-29",
    "2025-5-3",
    "2025-05-03x",
    "2025-05-03\n",
    "0000-01-01",
]
_BAD_NUMBERS = [
    None,
    "",
    "-1",
    "+1",
    "1.0",
    "1,204",
    "８",
    "1e3",
    "7\n",
    "\t7",
    "1234567890",
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_corrupt(value, bad_values):
        return rng.choice(bad_values) if rng.random() < 0.06 else value

    def sample_key(days):
        skew_sample = rng.random()
        if skew_sample < 1 / 6:
            return "Hub", "North", days[1], 8
        pair = rng.choice([*_COLLIDING_PAIRS, *[rng.choices(_KNOWN_STATIONS, k=2)] * 6])
        endpoints = (
            ("Hub", "North")
            if skew_sample < 1 / 3
            else [maybe_corrupt(station, _UNKNOWN_STATIONS) for station in pair]
        )
        day = maybe_corrupt(
            rng.choice(days), [None, date(2020, 1, 1), CUTOFF_DATE + timedelta(2)]
        )
        return (
            *endpoints,
            day,
            maybe_corrupt(rng.choice([0, 7, 8, 23]), [None, -1, 24, 99]),
        )

    def sample_count():
        return maybe_corrupt(rng.randrange(40), [None, -3, 0, 900])

    def with_time_of_day(origin, destination, day, hour):
        timestamp = day and datetime.combine(day, rng.choice([time.min, time.max]))
        return origin, destination, timestamp, hour

    def make_feed_record(record_id):
        origin, destination, day, hour = sample_key(days_around_cutoff)
        return (
            record_id,
            datetime(2025, 5, 27 + rng.randrange(2), rng.randrange(2)),
            origin,
            destination,
            maybe_corrupt(
                rng.choice(["{}", " {} ", "{}T08:00", "{} noon\n"]).format(day),
                _BAD_DATES,
            ),
            maybe_corrupt(rng.choice(["{}", " 00{}"]).format(hour), _BAD_NUMBERS),
            maybe_corrupt(f"{sample_count()} ", [*_BAD_NUMBERS, "999999999"]),
        )

    days_around_cutoff = [CUTOFF_DATE + timedelta(n) for n in range(-4, 4)]
    request_days = [CUTOFF_DATE + timedelta(n) for n in (1, 2, 3, 14, 15, 0)]
    history_days = [*_PAST_DAYS[:12], *request_days[:3]]
    feed = [make_feed_record(record_id) for record_id in range(500)]
    history = [
        (n, *with_time_of_day(*sample_key(history_days)), sample_count())
        for n in range(900)
    ]
    row_ids = rng.sample(range(-9, 10**15), 1500)
    return {
        "ridership": [(n, *sample_key(_PAST_DAYS), sample_count()) for n in row_ids],
        "ridership_history": history,
        "ridership_feed": feed + rng.choices(feed, k=40) + [feed[0]] * 200,
        "trip_requests": [(n, *sample_key(request_days)) for n in range(300)],
        "series_requests": [(n, *sample_key(request_days)) for n in range(200)],
        "stations": STATIONS,
        "rail_lines": RAIL_LINES,
        "station_connections": CONNECTIONS,
        "central_stations": [("Hub",), ("North",), ("Depot",)],
        "holidays": HOLIDAYS,
    }
