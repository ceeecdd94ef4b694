"""A small synthetic dataset covering every known data quality issue in the input tables."""

from datetime import datetime, timedelta
from random import Random

from surgeline.operators.features import DAY_FEATURES
from tests.builders import NAN, random_tree, write_table

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
QUOTED = 'Quay, "Old" \\ Mole'
BROKEN = "Two\nLines\r"
COMPOSED = "\N{LATIN CAPITAL LETTER E WITH ACUTE}tang"
DECOMPOSED = "E\N{COMBINING ACUTE ACCENT}tang"
# These two sort in opposite orders by code point and by UTF-16 code unit.
FULL_WIDTH = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
ASTRAL = "\N{WATER WAVE}"
STATIONS = [
    "Pier",
    "PIER",
    "Pier ",
    "007",
    "",
    QUOTED,
    BROKEN,
    COMPOSED,
    DECOMPOSED,
    ASTRAL,
]
# The first period includes 2018-11-04, when DST skips midnight in the test session's time zone.
FIRST_DAY = datetime(2018, 10, 20)
LATER_DAY = datetime(2018, 12, 1)
LATER_SERIAL_DAY = 737_395


def write_edge_case_tables(data_dir: str, seed: int = 7) -> None:
    """Write every input table to ``data_dir``, with rows in random order."""
    rng = Random(seed)
    readings = _readings(rng, STATIONS, FIRST_DAY, 42) + _special_stations()
    bundles = [
        (2, "trees", 3, 4, ["month", "sea_level_anom", "sea_level_max"], [], -0.4),
        (
            9,
            "trees",
            5,
            6,
            list(reversed(DAY_FEATURES)),
            [QUOTED, "Pier", "", COMPOSED],
            0.3,
        ),
    ]
    tables = {
        "gauge_readings": readings,
        "scoring_readings": _scoring_readings(rng),
        "reading_revisions": _revisions(rng, readings),
        "forecast_requests": _requests(rng),
        "matrix_files": _matrix_files(),
        "matrix_rows": _matrix_rows(rng),
        "flood_thresholds": _threshold_list(),
        "threshold_fields": _threshold_fields(),
        "search_trials": _search_trials(rng),
        "trial_scores": _trial_scores(rng),
        "model_bundles": bundles,
        "bundle_trees": _trees(rng, bundles),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))
    delays = [timedelta(hours=hours) for hours in (-900, -1, 0, 0, 1, 25, 30, 80, 2000)]
    feed = [((row[0] or FIRST_DAY) + rng.choice(delays), *row) for row in readings]
    write_table(data_dir, "reading_feed", feed)


def _maybe_missing(rng: Random, value: float, missing_rate: float) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _random_reading(rng: Random, time: datetime | None, name: str | None) -> tuple:
    coordinates = (
        _maybe_missing(rng, rng.choice([0.25, 0.5, 0.75]), 0.4) for _ in range(2)
    )
    return time, name, *coordinates, _maybe_missing(rng, rng.gauss(0.5, 0.4), 0.2)


def _readings(
    rng: Random, names: list[str], start: datetime, n_days: int
) -> list[tuple]:
    times_of_day = [
        timedelta(0),
        timedelta(hours=6),
        timedelta(hours=6),
        timedelta(1, microseconds=-3),
    ]
    rows = [
        _random_reading(rng, start + timedelta(offset) + time, name)
        for name in names
        for offset in range(n_days)
        if rng.random() > 0.08
        for time in rng.sample(times_of_day, rng.randint(2, 4))
    ]
    null_key_rows = [
        _random_reading(rng, None, "Pier"),
        _random_reading(rng, start, None),
    ]
    return rows + rng.sample(rows, 20) + null_key_rows


def _special_stations() -> list[tuple]:
    days = [FIRST_DAY + timedelta(offset) for offset in range(35)]
    hours = [time + timedelta(hours=hour) for time in days for hour in range(time.day)]
    return [
        *((time, "Stuck", 1.0, 1.0, 0.1) for time in hours),
        *((time, "Silent", None, NAN, None) for time in days),
        *(
            (time, "Sparse", 1.0, 1.0, i % 7 / 3)
            for i, time in enumerate(days)
            if i != 9
        ),
        *[(days[3], "Pier", 0.5, 0.5, None)] * 300,
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), FULL_WIDTH, 1.0, 1.0, 9.0),
        (None, "Timeless", 1.0, 1.0, 1.0),
    ]


def _scoring_readings(rng: Random) -> list[tuple]:
    past_null_reading = (FIRST_DAY + timedelta(9), "Sparse", 1.0, 1.0, None)
    later_readings = _readings(
        rng, ["Pier", "", QUOTED, BROKEN, DECOMPOSED, "New"], LATER_DAY, 30
    )
    return [*later_readings, past_null_reading]


def _revisions(rng: Random, readings: list[tuple]) -> list[tuple]:
    keys = [row[:2] for row in rng.choices(readings[:400], k=90)]
    keys += [(FIRST_DAY - timedelta(2), "007"), (FIRST_DAY, "Found"), (None, "Pier")]
    keys += [(FIRST_DAY + timedelta(3), "Pier"), (FIRST_DAY, None)]
    rows = [(3 * i, *_random_reading(rng, *key)) for i, key in enumerate(keys)]
    missing_value_revision = (1000, FIRST_DAY + timedelta(4), "Sparse", None, None, NAN)
    return [*rows, *rows[::5], missing_value_revision]


def _requests(rng: Random) -> list[tuple]:
    names = [*STATIONS, "New", "Empty", None]
    dates = [str((LATER_DAY + timedelta(offset)).date()) for offset in range(-2, 32)]
    malformed = [
        None,
        "",
        "2018-12-03 ",
        "2018-12-03\n",
        "2018-12-3",
        "2018-02-30",
        "03/12/2018",
    ]
    pairs = [(name, rng.choice(dates)) for name in names for _ in range(20)]
    pairs += [(name, date_str) for name in ("Pier", None) for date_str in malformed]
    return [(5 * i, *pair) for i, pair in enumerate(pairs + pairs[:30])]


def _matrix_files() -> list[tuple]:
    return [
        (
            1,
            ["Pier", "Empty", None, "Pier "],
            [0.5, NAN, 1.0],
            [0.5, None, 1.0, 2.0, 3.0],
        ),
        (4, [QUOTED, "Pier", "Pier"], [0.1, 0.6, 0.7], [0.1, 0.6, 0.7]),
        (5, ["Rowless"], [], []),
        (6, [], [], []),
    ]


def _matrix_rows(rng: Random) -> list[tuple]:
    def random_levels() -> list | None:
        width = rng.choice([0, 2, 3, 4, 4, 4, 5])
        levels = [_maybe_missing(rng, rng.gauss(0.5, 0.4), 0.3) for _ in range(width)]
        return levels if rng.random() > 0.05 else None

    rows = [(1, LATER_SERIAL_DAY + step / 3, random_levels()) for step in range(60)]
    for _, _, levels in rows:
        if levels:
            levels[1] = None
    rows += [
        (4, LATER_SERIAL_DAY + 15 + step / 24 * 7, random_levels())
        for step in range(70)
    ]
    rows += [
        (4, time, random_levels())
        for time in (None, NAN, 719_528.75, 737_368.01, 737_410.0)
    ]
    return [*rows, *rows[::9], (6, 737_400.0, []), (99, 737_400.0, [1.0])]


def _threshold_list() -> list[tuple]:
    entries = [
        ("Pier", 0.2),
        (f"{NO_BREAK_SPACE}Pier\t", 1.35),
        (QUOTED, 1.0),
        (QUOTED, NAN),
        (f"007{WIDE_SPACE}", None),
        (" ", 1.4),
        (COMPOSED, 1.3),
        (FULL_WIDTH, 9.0),
        ("Silent", 1.0),
        ("No gauge", 1.0),
        (None, 0.0),
    ]
    return [(2 * i, *entry) for i, entry in enumerate(entries)]


def _threshold_fields() -> list[tuple]:
    files = [
        [
            ("__names__", [["x", "y", "z", "w", "v"]], None),
            ("Thr_draft", [["1", "2", "3", "4", "1.5d"]], None),
            ("SNAME", [[" A\t", None], None, ["B", f"A{NO_BREAK_SPACE}", " "]], None),
            ("thr", [["1", "2.", " +.5e1\n"], None, ["NaN", None]], None),
        ],
        [
            ("StationCodes", None, [[65, 66, 32], [0x1F30A], [0xFEFF, 65], [], None]),
            ("bad_names", None, [[65, None], [0xD800], [-1], [0x110000]]),
            ("thr_unit", None, [[49], [50], [51], [52], [53]]),
            ("THRESHOLD", [["1"], ["2"], ["3"], ["4"], ["5E-1"]], None),
        ],
        [("station_thr", [["1", "2"]], None)],
        [("station_thr", [["1", "2"]], None), ("names", [["A", "B"]], None)],
        [("station_thr", [["1", "2"]], None), ("name_thr", [["3", "4"]], None)],
        [
            ("file_name", [["x"]], None),
            ("name", [["A", "B"]], [[67]]),
            ("thr", [["1", "2"]], None),
        ],
        [
            ("name", [], None),
            ("thr", [[]], None),
            (None, [["1"]], None),
            ("station", None, None),
        ],
        [
            ("name", [["A"]], None),
            *(("thr", [[cell]], None) for cell in ("", "1,25", "inf", ".")),
        ],
    ]
    fields = [(file_id, *field) for file_id, file in enumerate(files) for field in file]
    return [(10 + i, *field) for i, field in enumerate(fields)]


def _search_trials(rng: Random) -> list[tuple]:
    curves = [
        [],
        [None, NAN],
        [0.5] * 351,
        [0.5] * 350 + [0.4],
        [0.5] * 351 + [0.4],
        [NAN] * 350 + [0.1],
        [1 / step for step in range(1, 334)] + [None, 0.9],
        [0.7, 0.6, 0.6, 0.65],
    ]

    def sample_params(trial: int) -> dict:
        return {
            "max_depth": rng.choice([3, 4, None]),
            "min_child_weight": rng.uniform(1, 3),
            "subsample": 0.8,
            "colsample_bytree": _maybe_missing(rng, rng.uniform(0.7, 1), 0.3),
            "eta": rng.choice([0.05, 0.1]),
            "gamma": 0.5 if trial == 1 else None,
        }

    return [(trial, sample_params(trial), curve) for trial, curve in enumerate(curves)]


def _trial_scores(rng: Random) -> list[tuple]:
    examples = [
        (name, f"2001-01-{offset:02d}", int(name != "PIER" and rng.random() < 0.4))
        for name in ("Pier", "PIER", "", QUOTED)
        for offset in range(1, 21)
    ]
    rows = [
        (
            trial,
            name,
            start,
            label,
            min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * label, 0.25))),
        )
        for trial in (1, 2, 4, 6, 7, 40)
        for name, start, label in examples
        if rng.random() > 0.1
    ]
    rows += [(3, *row[1:]) for row in rows if row[0] == 2]
    rows += [(5, *example, rng.choice([0.29, 0.5, 0.57, None])) for example in examples]
    rows += [(0, *example, None) for example in examples]
    rows += [(41, "Pier", "2001-01-01", 1, 0.875), (42, "PIER", "2001-01-01", 0, 0.25)]
    return rows + rows[::7]


def _trees(rng: Random, bundles: list[tuple]) -> list[tuple]:
    rows = []
    for bundle_id, _, hist_days, _, features, stations, _ in bundles:
        hist_size = hist_days * len(features)
        indices = [
            *range(hist_size),
            *list(range(hist_size, hist_size + 4 + len(stations))) * 8,
        ]
        for model_no in rng.choices([0, 3], k=30):
            rows.append(
                (bundle_id, model_no, 2 * len(rows), random_tree(rng, indices, 3))
            )
    return rows
