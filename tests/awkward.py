"""Small synthetic input tables that cover as many edge cases as the input formats allow.

They are dense in cases that are rare in real data: ties, duplicate keys, missing pairs, unusual
codes, nulls and deliberately malformed text.
"""

import csv
import io
import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stormkin.sources.flight_files import FIELD_POSITIONS
from tests.support import data_dir

CODES = [
    "",
    " AA",
    "AA ",
    "AA",
    "aa",
    "Ab",
    "ÅB",
    "åb",
    "B-2",
    "#C",
    "O'D",
    "\\E",
    "😀",
    "ＦＦ",
]
CODES += [f"K{number}" for number in range(14)]
HOURS = [
    (2023, 12, 31, 22),
    (2023, 12, 31, 23),
    (2023, 12, 31, 24),
    (2023, 2, 31, 5),
    (24, 13, 0, -1),
]
HOURS += [(year, 1, 1, hour) for year in (2022, 2024) for hour in range(7)]

_BAD_INTEGERS = [
    None,
    "",
    "NA",
    " 8",
    "8 ",
    "8.0",
    "1e1",
    "٣",
    "2147483648",
    "+",
    "8:05",
]
_TIMES = [
    "0000",
    "0300",
    "0601",
    "0805",
    "+805",
    "1105",
    "2100",
    "2400",
    "2575",
    "-130",
    "-5",
]
_DELAYS = ["15.00", "4", "-4.00", "0.75", " 12.00 ", "1e1", ".5", "3.", "0.00", "-0"]
_BAD_DELAYS = [None, "", "NA", "NaN", "Infinity", "1e999", "12,5", "5d", "0x1p3"]
_DISTANCES = [
    0.0,
    1250.0,
    2500.0000004,
    2500.0,
    5000.0,
    5000.000001,
    7500.0,
    10000.0,
    20000.0,
    30000.0,
]


def _format_csv_line(fields: list, quote_all: bool) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_flight(rng: random.Random, record_id: int) -> dict:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(typical_values if rng.random() < 0.9 else edge_cases)

    year, month, day = rng.choice([(2023, 12, 31), (2024, 1, 1), (2024, 2, 29)])
    flags = ["1.00", " 1 ", "1e0", "2", "yes", None]
    return {
        "record_id": record_id,
        "flight_year": sample_value([str(year)], [*_BAD_INTEGERS, "24", "-2147483648"]),
        "flight_month": sample_value([str(month)], [*_BAD_INTEGERS, "13", "02"]),
        "flight_day": sample_value([str(day)], [*_BAD_INTEGERS, "0", "31"]),
        "carrier": "ZZ",
        "flight_num": "1",
        "origin": sample_value(CODES[:20], [None, "ORIGIN", "dest", "K13"]),
        "dest": sample_value(CODES[:20], [None, "Dest", "origin", "K12"]),
        "crs_dep_time": sample_value(_TIMES, _BAD_INTEGERS),
        "crs_arr_time": sample_value(_TIMES, _BAD_INTEGERS),
        "cancelled": sample_value(["0.00"], flags),
        "diverted": sample_value(["0.00"], flags),
        "weather_delay": rng.choice(_DELAYS + _BAD_DELAYS),
        "received_at": sample_value(
            [datetime(year, month, day) + timedelta(hours=rng.randrange(99))], [None]
        ),
    }


def _make_flight_line(rng: random.Random, flight: dict) -> str:
    fields = ['Made-up "Field", XX'] * 62
    for name, position in FIELD_POSITIONS.items():
        fields[position] = flight[name]
    field_count = rng.choice([62] * 20 + [0, 15, 24, 30, 41, 57, 58])
    return _format_csv_line(fields[:field_count], rng.random() < 0.5)


def _make_stage_line(rng: random.Random) -> tuple[str, str]:
    stage = rng.choice(["series", "terms", "matrix", "matrix", "Matrix"])
    hour = [rng.choice([part] * 100 + _BAD_INTEGERS) for part in rng.choice(HOURS)]
    codes = rng.choices(CODES[:8], k=1 if stage == "series" else 2)
    fields = [
        *(hour if stage != "matrix" else []),
        *codes,
        rng.choice(_DELAYS * 3 + _BAD_DELAYS),
    ]
    fields = rng.choice([fields] * 9 + [fields[:-1], [*fields, ""], []])
    return stage, _format_csv_line(fields, rng.random() < 0.3)


def make_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def add_line_numbers(rows: list[tuple]) -> list[tuple]:
        line_numbers = rng.sample(range(3 * len(rows)), len(rows))
        return [(line_no, *row) for line_no, row in zip(line_numbers, rows)]

    flights = [_make_flight(rng, number << 22) for number in range(500)]
    flights += rng.choices(flights, k=30) + flights[:1] * 60
    means = [0.0, 0.0, 0.5, 1 / 3, 3.0, 3.0, -2.0, 12.25]
    series = [
        (*rng.choice(HOURS), rng.choice(CODES[:22]), rng.choice(means))
        for _ in range(330)
    ]
    series += [(*hour, "K8", 0.1) for hour in HOURS] + [(*HOURS[0], "K9", 0.0)]
    series += [(*hour, code, 0.7) for hour in HOURS[3:9] for code in ("K10", "K11")]
    pairs = [
        pair for pair in itertools.combinations(CODES[:26], 2) if rng.random() < 0.93
    ]
    pairs += [tuple(rng.choices(CODES[:26], k=2)) for _ in range(80)] + [("K12", "K12")]
    lines = [
        ",".join(rng.choices([*CODES[:14], '"AA"', "ZZZ"], k=size))
        for size in (1, 3, 4, 4, 6)
    ]
    start = datetime(2024, 3, 10)
    values = [0.0, 0.5, 3.0, 3.0, -3.0, None, float("nan"), float("inf")]
    timestamps = [start + timedelta(minutes=40 * step) for step in range(8)] + [None]
    return {
        "flights": [tuple(flight.values()) for flight in flights],
        "flight_lines": add_line_numbers(
            [(rng.choice("abcd"), _make_flight_line(rng, f)) for f in flights]
        ),
        "hourly_delays": add_line_numbers(series),
        "airport_list": add_line_numbers(
            list(zip(CODES[:3] + CODES[2:18] + CODES[22:]))
        ),
        "delay_terms": [
            (
                *rng.choice(HOURS[:5]),
                *rng.choices(CODES[:6], k=2),
                rng.choice([0.0, 0.75, 4 - 2**-32, 9.0]),
            )
            for _ in range(200)
        ],
        "delay_distances": add_line_numbers(
            [(*pair, rng.choice(_DISTANCES + [30000.0] * 6)) for pair in pairs]
        ),
        "stage_lines": add_line_numbers([_make_stage_line(rng) for _ in range(300)]),
        "airports_to_cluster": add_line_numbers(
            list(zip(rng.choices(CODES[:26], k=40)))
        ),
        "initial_medoids": add_line_numbers(
            list(zip(["AA", "AA", *rng.sample(CODES[:26], 3)]))
        ),
        "cluster_lines": add_line_numbers(
            list(zip([*lines, lines[1], ",".join(lines[2].split(",")[::-1])]))
        ),
        "airports_to_classify": add_line_numbers(
            list(zip([*rng.choices(CODES, k=40), "UNKNOWN"]))
        ),
        "airport_directory": [
            (c, "Town", rng.choice(["S1", "S2", None]))
            for c in ["AA", "AB", *CODES[14:]]
        ],
        "events": [
            (
                event_id,
                rng.choice(timestamps),
                rng.choice([*range(-1, 25), None]),
                "view",
                rng.choice(values),
                "",
            )
            for event_id in range(90)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write rows as Parquet tables with the schemas of the sample tables."""
    for name, rows in tables.items():
        schema = pq.read_schema(
            f"{data_dir('sf0.001')}/{name}.parquet"
        ).remove_metadata()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
