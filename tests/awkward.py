"""Small input tables covering edge cases and malformed data.

All names, values and malformed responses are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelgauge.economy import FEATURES
from panelgauge.sources import tables

START_TIME = datetime(2023, 7, 1, 23, 30, tzinfo=UTC)
INDICATORS = [f"IND.{i}" for i in range(1, 9)]
CODES_BY_FEATURE = dict(zip(FEATURES, INDICATORS))

# The last two sort differently by code point than by UTF-16 code unit.
COUNTRY_CODES = [f"C{i:02d}" for i in range(24)] + [
    "c01",
    "C01 ",
    "WLD",
    "\uff21",
    "\U0001d400",
]
COUNTRY_NAMES = [
    None,
    "",
    " ",
    "NA",
    "null",
    ' Padded, "Free" Rep. ',
    "Back\\slash\\",
    "Two\nLines\r\nOr\rThree",
    "#Tab\there",
    "Ørvelá",
    "Orvela\u0301",
    "100%_sure",
    "Twin",
    "Twin",
]
ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<INT>": pa.list_(pa.int32()),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def write_rows(path: Path, table: tables.Table, rows: list[tuple]) -> None:
    columns = [column.split() for column in table.ddl.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_table(folder: Path, table: tables.Table, rows: list[tuple]) -> None:
    write_rows(folder / f"{table.name}.parquet", table, rows)


def write_tables(folder: Path, seed: int = 5) -> str:
    for table, rows in make_tables(seed).items():
        write_table(folder, table, rows)
    return str(folder)


def make_tables(seed: int = 5) -> dict[tables.Table, list[tuple]]:
    rng = random.Random(seed)
    indicator_names = [*FEATURES, "year", "never.delivered"]
    return {
        tables.INDICATOR_CATALOG: [
            (code, name, position, name.title(), name in FEATURES)
            for position, (code, name) in enumerate(
                zip(INDICATORS, indicator_names), start=1
            )
        ][::-1],
        tables.FACT_ECONOMIC: _make_facts(rng),
        tables.DIM_COUNTRY: [
            (
                code,
                rng.choice(COUNTRY_NAMES),
                rng.choice(["North", "North", "North ", "South", None]),
                rng.choice(["High", "Low", None]),
            )
            for code in [*COUNTRY_CODES[2:22], "C01 ", "NO-FACTS"]
        ],
        tables.OBSERVATIONS: _make_observations(rng),
        tables.COUNTRY_PAGES: _make_country_pages(rng),
        tables.INDICATOR_PAGES: _make_indicator_pages(rng),
        tables.DASHBOARD_SELECTIONS: [
            (1, None, None, None, None, None),
            (2, [], [], [], [], ""),
            (3, [None], None, None, None, None),
            (4, [2015, 2015, None, 2031], ["North", None], None, None, None),
            (5, [2017], None, ["High", "Low"], None, None),
            (
                6,
                [2012, 2023],
                ["South", "North"],
                ["Low", "High"],
                ["Twin", "", "NA"],
                "n",
            ),
            (7, None, None, None, [" ", " "], None),
            (8, None, None, None, None, "øRVELÁ"),
            (9, None, None, None, None, "%_"),
            (10, None, ["north"], None, None, None),
            (11, None, None, ["Low"], None, " "),
        ],
        **_make_sales_tables(rng),
    }


def _random_value(rng: random.Random, base_value: float) -> float | None:
    if rng.random() < 0.25:
        return rng.choice([None, None, math.nan, math.inf, -math.inf, 0.0])
    return round(base_value * rng.uniform(0.5, 1.5), 3)


def _make_facts(rng: random.Random) -> list[tuple]:
    """Generate facts with constant enrolment, no trade values, no 2016 and an all-null 2024."""
    rows = []
    for i, code in enumerate(COUNTRY_CODES):
        for year in (2012, 2013, 2014, 2015, 2017, 2022, 2023):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 3])):
                name = (
                    COUNTRY_NAMES[i % len(COUNTRY_NAMES)]
                    if rng.random() < 0.9
                    else rng.choice(COUNTRY_NAMES)
                )
                growth = None if i % 5 == 0 else _random_value(rng, i - 12)
                gdp = _random_value(rng, 900 * (i + 1))
                life_expectancy = _random_value(rng, 60)
                enrolment = rng.choice([100.0, None])
                corruption = _random_value(rng, i % 3 - 0.5)
                rows.append(
                    (
                        code,
                        name,
                        year,
                        gdp,
                        growth,
                        life_expectancy,
                        enrolment,
                        corruption,
                        math.nan,
                    )
                )
    rows += [(f"COPY{row[0]}", *row[1:]) for row in rows if row[0] in ("C09", "C23")]
    rows += [
        ("C03", "Empty", 2024, *[None] * 6),
        ("C04", "Empty", 2020, *[math.nan] * 6),
    ]
    rows += [("C05", "Index", 2021, None, None, None, None, 0.3, None)]
    rows += [("ONLY", "Index", 2023, None, None, None, None, -0.2, None)]
    rows += [("C06", "Outlier", 2019, 4e5, -300.0, None, None, None, None)]
    rows += [("", "No code", 2019, 800.0, 1.0, 70.0, None, None, None)]
    rows_with_ids = [(3 * i + 1, *row) for i, row in enumerate(rows)]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _make_observations(rng: random.Random) -> list[tuple]:
    """Generate a skewed feed: a third of the rows revise one key. One core indicator is absent."""
    rows = []
    for record_id in range(900):
        fetched_at = START_TIME + timedelta(minutes=15 * rng.randrange(200))
        if record_id % 3:
            indicator = rng.choice([*INDICATORS[:4], *INDICATORS[5:7], "UNLISTED"])
            code = rng.choice([*COUNTRY_CODES[-12:], "NEW", "", None])
            year = rng.choice([2012, 2013, 2014, 2016, 2022, 2023, None])
            value = _random_value(rng, 50)
        else:
            indicator, code, year = INDICATORS[0], "C20", 2022
            value = rng.choice([1.0, 1.0, 2.0, 0.0, -0.0, None])
        rows.append(
            (
                record_id,
                indicator,
                code,
                rng.choice(COUNTRY_NAMES),
                year,
                value,
                fetched_at,
            )
        )
    rows += rng.sample(rows, 60) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _make_responses(rng: random.Random, num_pages: int, records: list) -> list[tuple]:
    """Generate (status, body) pairs for zero or more attempts to fetch one page."""
    valid_body = json.dumps(
        [{"pages": num_pages}, records], indent=rng.choice([None, None, 1])
    )
    bad_responses = [
        (500, valid_body),
        (None, None),
        (200, None),
        (200, ""),
        (200, valid_body[:-9]),
        (200, valid_body + "]"),
        (200, "<html></html>"),
        (200, '{"error": 1}'),
        (200, '[{"pages": 1}, "[1]"]'),
        (200, '[{"pages": 1}, {}]'),
        (200, '[{"message": "none"}]'),
        (200, '[{"pages": 0}, null]'),
    ]
    num_attempts = rng.choice([0, 1, 1, 1, 2, 2, 2, 3])
    return [
        rng.choice(bad_responses) if rng.random() < 0.3 else (200, valid_body)
        for _ in range(num_attempts)
    ]


def _make_country_pages(rng: random.Random) -> list[tuple]:
    regions = [
        {"id": "R1", "value": "North"},
        {"id": "na", "value": " South"},
        {"id": "NA", "value": "Aggregates"},
        {"id": None},
        None,
    ]
    rows = []
    for page_no in range(1, 21):
        records = [
            {
                "id": rng.choice([*COUNTRY_CODES, "", None]),
                "name": rng.choice(COUNTRY_NAMES),
                "region": rng.choice(regions),
                "incomeLevel": rng.choice([{"value": "High"}, {"value": "Low"}, {}]),
            }
            for _ in range(5)
        ]
        for status, body in _make_responses(rng, 20, [*records, None, {}]):
            rows.append((len(rows) + 1, page_no, status, START_TIME, body))
    return rows[::-1]


def _make_indicator_pages(rng: random.Random) -> list[tuple]:
    dates = ["2013", "2022", 2013, " 2022 ", "2014", "2023", "2019Q3", "", None]
    edge_values = [
        None,
        "",
        "..",
        "NaN",
        "1,204.5",
        "1d",
        "0x10",
        "1e999",
        True,
        " 2.5 ",
        "+.5e1",
        0,
    ]

    def make_record() -> dict:
        return {
            "countryiso3code": rng.choice([*COUNTRY_CODES[-12:], "", None]),
            "country": rng.choice(
                [{"value": rng.choice(COUNTRY_NAMES)}] * 4 + [None, "text"]
            ),
            "date": rng.choice(dates),
            "value": (
                rng.choice(edge_values) if rng.random() < 0.3 else rng.uniform(-5, 90)
            ),
        }

    rows = []
    for request_id, indicator in enumerate([*INDICATORS[:5], "UNLISTED"] * 3):
        num_pages = rng.randint(1, 3)
        for page_no in range(1, num_pages + 1):
            for status, body in _make_responses(
                rng, num_pages, [*(make_record() for _ in range(20)), 7, None]
            ):
                fetched_at = START_TIME + timedelta(hours=rng.randrange(3))
                page_id = len(rows) + 1
                rows.append(
                    (page_id, request_id, indicator, page_no, status, fetched_at, body)
                )
    for page_no, indicator in enumerate(INDICATORS[:2], start=1):
        body = json.dumps([{"pages": 2}, [make_record() for _ in range(20)]])
        rows.append((len(rows) + 1, -7, indicator, page_no, 200, START_TIME, body))
    return rows[::-1]


def _make_sales_tables(rng: random.Random) -> dict[tables.Table, list[tuple]]:
    order_dates = [
        datetime(1995, 12, 31, 23),
        datetime(1996, 1, 1),
        datetime(1998, 6, 1),
        None,
    ]
    orders = [
        (
            key,
            rng.choice([*range(12), None]),
            _random_value(rng, 500),
            rng.choice(order_dates),
        )
        for key in range(120)
    ]
    orders += [(200, 50, 10.125, order_dates[0]), (201, 50, -10.125, order_dates[1])]
    line_items = [
        (
            rng.randrange(-5, 100),
            _random_value(rng, 20),
            _random_value(rng, 0.05),
            _random_value(rng, 0.04),
            rng.choice(["R", "r", "A", None]),
            rng.choice(["O", "F", None]),
        )
        for _ in range(400)
    ]
    return {
        tables.ORDERS: orders,
        tables.LINEITEM: line_items + line_items[:30],
        tables.CUSTOMER: [
            (key, f"Buyer {key}", [0, 1, 2, None][key % 4], "T") for key in range(9)
        ],
        tables.NATION: [(0, 0), (1, 9)],
        tables.REGION: [(0, "West")],
    }
