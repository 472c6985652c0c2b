"""Small synthetic test cases with hand-computed expected results."""

import itertools
import math
from pathlib import Path

from stormkin.sources.flight_files import FIELD_POSITIONS, MIN_FIELD_COUNT


def make_flight_line(
    origin: str, dest: str, dep_time: str, arr_time: str, delay: str, year: str = "2008"
) -> str:
    """Build a raw on-time performance CSV line for 1 January, with a quoted comma ahead of most fields."""
    fields = [""] * MIN_FIELD_COUNT
    fields[15] = '"Made-up ""Field"", XX"'
    values = [year, "1", "1", origin, dest, dep_time, arr_time, "1.00", "0.00", delay]
    for position, value in zip(FIELD_POSITIONS.values(), values):
        fields[position] = value
    return ",".join(fields)


HEADER = make_flight_line(
    "Origin", "Dest", "CRSDepTime", "CRSArrTime", "WeatherDelay", "Year"
)
FLIGHT_LINES = [
    HEADER,
    make_flight_line("BOS", "JFK", "0805", "0915", "30.00"),
    make_flight_line("BOS", "ORD", "0850", "0955", ""),
    make_flight_line("ORD", "JFK", "0830", "0940", "15.00"),
    HEADER.upper(),
    make_flight_line("JFK", "BOS", "2400", "0110", "4.00"),
    make_flight_line("ORD", "SEA", "0810", "", "10.00"),
    make_flight_line("SFO", "BOS", "", "0900", "99.00"),
]
AIRPORTS = ["BOS", "JFK", "ORD", "SEA", "SFO"]
SERIES_LINES = [
    "2008,1,1,8,BOS,15.0",
    "2008,1,1,1,BOS,4.0",
    "2008,1,1,24,JFK,4.0",
    "2008,1,1,9,JFK,22.5",
    "2008,1,1,9,ORD,0.0",
    "2008,1,1,8,ORD,12.5",
]
SQUARED_DISTANCES = {
    ("BOS", "JFK"): 763,
    ("BOS", "ORD"): 22,
    ("BOS", "SEA"): 241,
    ("BOS", "SFO"): 241,
    ("JFK", "ORD"): 678,
    ("JFK", "SEA"): 522,
    ("JFK", "SFO"): 522,
    ("ORD", "SEA"): 156,
    ("ORD", "SFO"): 156,
}
FLIGHT_MATRIX = [(*pair, math.sqrt(total)) for pair, total in SQUARED_DISTANCES.items()]

# Six points on a line, in two clusters of three.
POINTS = {"A": 0, "B": 1, "C": 3, "D": 10, "E": 11, "F": 13}
LINE_MATRIX = [
    (a, b, float(POINTS[b] - POINTS[a])) for a, b in itertools.combinations(POINTS, 2)
]


def to_csv_lines(rows: list[tuple]) -> list[str]:
    return [",".join(map(str, row)) for row in rows]


def write_file(path: Path, lines: list[str]) -> str:
    """Write a text file and return its parent folder."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def read_part_lines(folder: Path | str) -> list[str]:
    """Read the lines of a folder's part files in filename order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]
