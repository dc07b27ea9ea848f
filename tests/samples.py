"""Small test datasets. All rows, including the malformed ones, are synthetic."""

import bz2
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from stratafit.airline import FIELDS, TEXT_FIELDS

HEADER = ",".join(["Year", *FIELDS[1:]])
NAN, INF = float("nan"), float("inf")

_TEXT = pa.string()
_ID = pa.int64()
_REAL = pa.float64()
_LINE_COLUMNS = {"line_id": _ID, "file_name": _TEXT, "line": _TEXT}
COLUMNS = {
    "flights": {
        "flight_id": _ID,
        **{f: _TEXT if f in TEXT_FIELDS else pa.int32() for f in FIELDS},
    },
    "flight_lines": _LINE_COLUMNS,
    "ngram_lines": _LINE_COLUMNS,
    "flight_feed": {
        "message_id": _ID,
        "sent_at": pa.timestamp("us", "UTC"),
        "line": _TEXT,
    },
    "flight_files": {"file_id": _ID, "file_text": _TEXT},
    "observations": {"obs_id": _ID, "features": pa.list_(_REAL), "response": _REAL},
    "airports": {
        **dict.fromkeys(["airport_code", "airport_name", "city", "state_code"], _TEXT),
        **dict.fromkeys(["latitude", "longitude"], _REAL),
    },
    "carriers": {"carrier_code": _TEXT, "carrier_name": _TEXT},
}

# Codes that differ only in case, whitespace or Unicode form, or have special meaning in a path.
EDGE_CASE_CODES = [
    *[
        "sfo",
        "SFO ",
        " SFO",
        "KSFO",
        "",
        "NA",
        "null",
        "007",
        "7",
        "A-B",
        "A",
        "a/b",
        "..",
        "_x",
    ],
    *[
        "a=b",
        "100%",
        "%41",
        "a+b",
        "a b",
        "*",
        "[x]",
        '"q',
        "~",
        "__HIVE_DEFAULT_PARTITION__",
    ],
    *[
        "\u00e9",
        "e\u0301",
        "\uff5e",
        "\U0001f6eb",
        "L" * 300,
        "\u00e9" * 13,
        "*" * 80,
        "*" * 99,
    ],
]
EDGE_CASE_NUMBERS = [
    *[
        "12.5",
        "+4",
        " 7",
        "7 ",
        "1e2",
        "NaN",
        "n/a",
        "na",
        "\uff11",
        "1234567890",
        "-",
        "--1",
    ],
    *[
        "NA5",
        "5\u2028",
        "5\u0085",
        "",
        "NA",
        "-0",
        "007",
        "-30",
        "-29",
        "719",
        "720",
        "-999999999",
    ],
]


def make_flight(**overrides: object) -> dict:
    """Build a flight record from realistic defaults and the given field overrides."""
    defaults = {
        "flight_year": 1992,
        "flight_month": 1,
        "day_of_week": 1,
        "crs_dep_time": 705,
    }
    defaults |= {
        "carrier": "AA",
        "origin": "SFO",
        "dest": "MCI",
        "distance": 1499,
        "tail_num": "N1",
    }
    return (
        dict.fromkeys(FIELDS) | defaults | {"arr_delay": 5, "dep_delay": 3} | overrides
    )


def line(**overrides: object) -> str:
    return ",".join(
        "NA" if value is None else str(value)
        for value in make_flight(**overrides).values()
    )


def make_random_flights(count: int, seed: int = 0) -> list[dict]:
    """Generate skewed flight records, a third of which share one stratum and one aircraft."""
    rng, flights = random.Random(seed), []
    for i in range(count):
        distance = rng.randrange(100, 2600)
        day = rng.randint(1, 7)
        dep_delay = int(rng.expovariate(1 / 20)) - 5
        keys = {
            "carrier": rng.choice(["AA", "BB", "CC"]),
            "flight_month": rng.randint(1, 3),
            "origin": rng.choice(["SFO", "ORD", "ORD", "DEN"]),
            "dest": rng.choice(["MCI", "SEA"]),
            "tail_num": f"N{rng.randint(1, 12)}",
        }
        flights.append(
            make_flight(
                flight_year=rng.randint(2002, 2007),
                day_of_week=day,
                crs_dep_time=100 * rng.randint(5, 22) + rng.randrange(60),
                distance=distance,
                dep_delay=dep_delay,
                arr_delay=dep_delay + day + distance // 500 + rng.randint(-25, 5),
                cancelled=int(i % 11 == 0),
                **(keys if i % 3 else {}),
            )
        )
    return flights


def make_random_observations(
    count: int, width: int = 100, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate correlated features (the last is constant) and a response based on the first four."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, width))
    for j in range(1, width):
        x[:, j] += 0.7 * x[:, j - 1]
    y = 10 + x[:, :4] @ [-2.0, -1.0, 0.5, 3.0] + rng.normal(size=count)
    x = x * np.linspace(0.5, 3, width) + np.linspace(-50, 1000, width)
    x[:, -1] = 0.1
    return x, y


def to_flight_rows(flights: Iterable[Mapping]) -> list[tuple]:
    return [
        (flight_id, *flight.values()) for flight_id, flight in enumerate(flights, 1)
    ]


def to_line_rows(
    lines: Iterable[str], file_name: str = "1992-00.csv.bz2", first_id: int = 1
) -> list[tuple]:
    return [(line_id, file_name, text) for line_id, text in enumerate(lines, first_id)]


def to_observation_rows(x: np.ndarray, y: np.ndarray, first_id: int = 0) -> list[tuple]:
    return [
        (obs_id, *pair)
        for obs_id, pair in enumerate(zip(x.tolist(), y.tolist()), first_id)
    ]


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(COLUMNS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, Sequence[str] | bytes]) -> str:
    """Write files from bytes or lines, compressing .bz2 files, and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        if not isinstance(content, bytes):
            content = "".join(f"{text}\n" for text in content).encode()
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            bz2.compress(content) if name.endswith(".bz2") else content
        )
    return str(directory)


def make_edge_case_lines() -> list[str]:
    valid = line()
    return [
        *[
            HEADER,
            "Year",
            "Year,1",
            "year" + valid[4:],
            " Year" + valid[4:],
            "",
            ",",
            "," * 28,
        ],
        *[valid + ",", valid[:-3], valid + valid, valid * 300, valid.replace(",", ";")],
        *[valid, valid],
        *(line(origin=code) for code in EDGE_CASE_CODES),
        *(line(carrier=code, dest=code, tail_num=code) for code in EDGE_CASE_CODES),
        *[
            line(origin="A-B", dest="C"),
            line(origin="A", dest="B-C"),
            line(origin="X", dest="SFO"),
        ],
        *(line(arr_delay=text) for text in EDGE_CASE_NUMBERS),
        *(line(late_aircraft_delay=text) for text in EDGE_CASE_NUMBERS),
        *(line(flight_year=text, flight_month=text) for text in EDGE_CASE_NUMBERS),
        *(line(day_of_week=day) for day in [0, 8, None, "07", "x"]),
        *(line(distance=miles) for miles in [0, -5, None, "1.5"]),
        *(line(dep_delay=minutes) for minutes in [30, 31, None]),
    ]


def make_edge_case_flights() -> list[dict]:
    week = range(1, 8)
    return [
        *[dict.fromkeys(FIELDS)] * 2,
        *(make_flight(**{name: None}) for name in FIELDS),
        *(make_flight(origin=code, tail_num=code) for code in EDGE_CASE_CODES),
        *(make_flight(carrier=code, dest=code) for code in EDGE_CASE_CODES),
        *[make_flight(origin=None, dest="A"), make_flight(origin="A", dest=None)],
        make_flight(tail_num="a,b\r\nc"),
        *(
            make_flight(arr_delay=d)
            for d in [-30, -29, 719, 720, 2**31 - 1, 2**31 - 1, -(2**31)]
        ),
        *(make_flight(origin="FAR", arr_delay=d) for d in [2**31 - 1, -(2**31)]),
        *[
            make_flight(origin="NIL", arr_delay=None, dep_delay=None),
            make_flight(dep_delay=30),
        ],
        *(
            make_flight(crs_dep_time=time)
            for time in [0, 59, 60, 2359, 2400, 2401, -1, -100, 1275]
        ),
        *(
            make_flight(flight_year=y, flight_month=m)
            for y, m in [(1986, 12), (2009, 1), (2000, 13)]
        ),
        *(make_flight(day_of_week=day) for day in [0, 8]),
        *(
            make_flight(carrier="one route", day_of_week=d, arr_delay=d * d)
            for d in [*week, *week]
        ),
        *(
            make_flight(carrier="a route a day", day_of_week=d, distance=111 * d)
            for d in [*week] * 3
        ),
        *(
            make_flight(carrier="no Monday", day_of_week=2 + n % 6, distance=n * n)
            for n in range(20)
        ),
        dict.fromkeys(FIELDS) | {"flight_year": 2008},
        make_flight(
            flight_year=2008,
            origin="NEW",
            carrier="NEW",
            crs_dep_time=9999,
            distance=-(2**31),
        ),
    ]


def make_edge_case_feed(lines: Sequence[str]) -> list[tuple]:
    """Build a feed with one message per line, plus day-boundary timestamps and duplicates."""
    midnight = datetime(2009, 1, 2, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
    edge_timestamps = [None, midnight - timedelta(microseconds=1), before_epoch]
    feed = [
        (n, midnight + timedelta(hours=n), text)
        for n, text in enumerate([*lines, None])
    ]
    feed += [(-n, sent_at, line()) for n, sent_at in enumerate(edge_timestamps, 1)]
    return feed + feed[::7] + feed[:1] * 250


def make_edge_case_files(lines: Sequence[str]) -> list[tuple]:
    files = [
        eol.join([HEADER, *lines[:3], "", lines[0]]) for eol in ["\n", "\r\n", "\r"]
    ]
    files += [text + eol for text in files for eol in ["\n", "\r\n", "\n\n", "\n\r"]]
    files += [f"\ufeff{HEADER}\n\ufeff" + "\n\ufeff" * 40]
    files += ["", "\n", HEADER, "\n".join(make_edge_case_lines()), files[0]]
    return list(enumerate(files, -2))


def make_edge_case_observations() -> list[tuple]:
    x, y = make_random_observations(400)
    valid = x[0].tolist()
    non_finite = [None, NAN, INF, -INF]
    features = [
        None,
        [],
        valid[1:],
        [*valid, 1.0],
        *([*valid[1:], value] for value in non_finite),
    ]
    edge_cases = [(f, 1.0) for f in features] + [
        (valid, response) for response in [*non_finite, y[0]]
    ]
    return to_observation_rows(x, y, -100) + [
        (obs_id, *row) for obs_id, row in enumerate(edge_cases, 1000)
    ]


def make_edge_case_ngrams() -> list[tuple]:
    lines = [
        "",
        "a b\t1900\t1\t1\t1 ",
        '"q,\t1',
        "e\u0301\U0001f6eb",
        "w" * 5000,
        "same",
        "same",
    ]
    paths = [
        "a/1gram/x.tsv",
        "a b/1gram/50%+.tsv",
        "a/2gram/x.tsv",
        "a/1Gram/x.tsv",
        "top.tsv",
    ]
    paths += [
        "a/1gram/x.tsv.old",
        "a/b/1gram/x.tsv",
        "a/1gram/folder.tsv/x.tsv",
        "k=v/1gram/y.tsv",
    ]
    paths += [
        "a/1gram/_b.tsv",
        "a/1gram/.c 5%.tsv",
        "_d/1gram/x.tsv",
        "e:f/1gram/g:h.tsv",
    ]
    return [
        row
        for k, path in enumerate(paths)
        for row in to_line_rows(lines[k % 3 :], path, 10 * k)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with typical rows, a skewed key and every edge case, in random order."""
    lines = [
        line(**flight) for flight in make_random_flights(300, seed=1)
    ] + make_edge_case_lines()
    tables = {
        "flights": to_flight_rows(make_random_flights(600) + make_edge_case_flights()),
        "flight_lines": [
            *to_line_rows(lines[::2], "2002-00.csv.bz2", -50),
            *to_line_rows(lines[1::2], "1992 +%.csv.bz2", 2**40),
            *to_line_rows([""], "blank.csv.bz2", 9000),
            *to_line_rows(lines[:3], "_1993.csv.bz2", 9010),
            *to_line_rows([HEADER, lines[3]], ".1994 é.csv.bz2", 9020),
            *to_line_rows(
                [f"\ufeff{text}" for text in lines[4:6]], "1993-12:30.csv.bz2", 9030
            ),
        ],
        "flight_feed": make_edge_case_feed(lines),
        "flight_files": make_edge_case_files(lines),
        "observations": make_edge_case_observations(),
        "ngram_lines": make_edge_case_ngrams(),
        "airports": [
            ("SFO", 'Bay, "Field"', "Bay", "CA", 37.6, -122.4),
            ("MCI", None, None, "MO", None, None),
            ("", "Blank", None, None, 0.0, 0.0),
            ("\u00e9", " A\u00e9roport\n", None, None, 0.0, 0.0),
            ("IDL", "Unused", None, "NY", 0.0, 0.0),
        ],
        "carriers": [("AA", "b"), ("AA", "b"), ("AA", "Z"), ("AA", None), ("BB", None)]
        + [("", "\U0001f6eb"), ("", "\uff5e")],
    }
    return {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in tables.items()
    }
