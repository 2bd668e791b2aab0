"""Generate a small market dataset covering the edge cases that the input formats allow.

All symbols, names, prices and corrupted lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barwright.schemas import (
    BARS_SCHEMA,
    DELIVERED_LINES_SCHEMA,
    LANDED_ROWS_SCHEMA,
    RECORD_LINES_SCHEMA,
    SPLIT_NOTICES_SCHEMA,
    SYMBOL_FIELDS_SCHEMA,
    TEXT_TYPE,
    schema,
)
from tests.support import create_arrow_table, make_bar, as_price

EXCHANGES = ["NASDAQ", "NYSE"]
# The last two symbols sort differently by code point than by UTF-16 code unit.
SYMBOLS = [
    "AAA",
    "aaa",
    "AAA ",
    "BRK.B",
    "C,D",
    '"Q',
    "",
    "*",
    "EEE",
    "FFF",
    "GGG",
    "HHH",
    "Ｚ",
    "𝐙",
]
SCHEMAS = {
    "bar_history": BARS_SCHEMA,
    "landing_bars": LANDED_ROWS_SCHEMA,
    "spool_lines": DELIVERED_LINES_SCHEMA,
    "nasdaq_symbols": SYMBOL_FIELDS_SCHEMA,
    "nyse_symbols": SYMBOL_FIELDS_SCHEMA,
    "symbol_list_lines": schema(xchange=TEXT_TYPE, line=TEXT_TYPE),
    "statistics_lines": RECORD_LINES_SCHEMA,
    "split_notices": SPLIT_NOTICES_SCHEMA,
}

_EDGE_CASE_PRICES = [
    None,
    0,
    -1,
    0.01,
    9_999_999.99,
    9_999_999.98,
    -9_999_999.99,
    200,
    199.99,
]
_EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    "Date",
    "30-Feb-2017",
    "2017-02-06",
    "06-Feb-17",
    "06-Mär-2017",
    "  6-Feb-2017",
]
_EDGE_CASE_DATE_STRINGS += [
    "06-Feb-0017",
    "31-Dec-9999",
    "06-Feb-0000",
    "6-feb-2017 16:00",
    "06-FEB-2017T16:00:00",
]
_EDGE_CASE_NUMBER_STRINGS = [
    "",
    "*",
    " 1",
    "1 ",
    "+5",
    "-0",
    "1.005",
    "-1.005",
    ".5",
    "5.",
    "1e2",
    "1.5E-2",
    "1e400",
]
_EDGE_CASE_NUMBER_STRINGS += [
    "9999999.995",
    "9999999.994",
    "NaN",
    "Infinity",
    "1.2.3",
    "0x1F",
    "1d",
    "٣",
    "007",
    "9" * 19,
]


def _generate_bar_values(rng: random.Random) -> list:
    """Generate OHLCV values with low cardinality so that ties are common."""
    prices = [
        (
            rng.choice(_EDGE_CASE_PRICES)
            if rng.random() < 0.04
            else rng.randint(80, 120) / 8
        )
        for _ in range(4)
    ]
    volume = (
        rng.choice([None, 0, -1, 5_000_000_000])
        if rng.random() < 0.1
        else rng.randint(1, 4)
    )
    return [*map(as_price, prices), volume]


def _generate_history(rng: random.Random) -> list:
    rows = []
    for exchange in EXCHANGES:
        days = [date(2015, 12, 20) + timedelta(offset) for offset in range(412)]
        sessions = {
            day for day in days if rng.random() < (0.7 if day.year == 2017 else 0.25)
        }
        sessions |= {
            date(2016, 2, 1),
            date(2017, 1, 21),
            date(2017, 1, 31),
            date(2017, 2, 1),
            date(2017, 2, 3),
        }
        for session in sorted(sessions - {date(2017, 1, 17)}):
            for symbol in SYMBOLS:
                rows += [
                    (exchange, symbol, session, *_generate_bar_values(rng))
                    for _ in range(rng.choice([0, 1, 1, 1, 1, 3]))
                ]
    rows += [
        make_bar(None, "2016-07-04"),
        make_bar("AAA", None),
        make_bar(None, None),
        make_bar("Symbol", None, None, None),
    ]
    rows += [
        make_bar("OLD", "1969-12-30"),
        make_bar("OLD", "1969-12-31", 12),
        make_bar("OLD", "1970-01-02", 9),
    ]
    rows += [
        make_bar("OLD", "2015-12-01"),
        make_bar("HUGE", "2017-01-31", volume=4 * 10**18 + 1),
    ]
    rows += [make_bar("HUGE", "2017-02-01", volume=4 * 10**18)]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng: random.Random) -> list:
    """Generate landing rows with tied or edge-case arrival times and file IDs unrelated to arrival order."""
    arrival_times = [
        datetime(2017, 2, 6, 23, 59, 59, 999_999),
        datetime(2017, 2, 7),
        datetime(2017, 2, 8, 3),
    ]
    arrival_times += [datetime(2017, 3, 12, 2, 30), datetime(2017, 3, 12, 3, 10)]
    days = [
        date(2016, 2, 2),
        date(2016, 12, 31),
        date(2017, 1, 17),
        *(date(2017, 2, n) for n in (1, 3, 6, 6, 7, 8)),
    ]
    rows = []
    for file_id in rng.sample(range(-3, 40), 12):
        exchange = rng.choice(EXCHANGES)
        arrived_at = rng.choice(arrival_times)
        for line_no in range(1, 70):
            tdate = (
                rng.choice(_EDGE_CASE_DATE_STRINGS)
                if rng.random() < 0.15
                else f"{rng.choice(days):%d-%b-%Y}"
            )
            symbol = rng.choice([*SYMBOLS, "NEW", None])
            rows.append(
                (
                    file_id,
                    line_no,
                    exchange,
                    arrived_at,
                    symbol,
                    tdate,
                    *_generate_bar_values(rng),
                )
            )
    return rows


def _generate_spool_line(rng: random.Random, fields: tuple) -> str:
    values = ["*" if field is None else str(field) for field in fields]
    values[2:] = [
        rng.choice(_EDGE_CASE_NUMBER_STRINGS) if rng.random() < 0.1 else value
        for value in values[2:]
    ]
    malformed_rows = [
        values[:3],
        [*values, "extra"],
        values * 300,
        [""],
        ["   "],
        ["", "", ""],
        ["\xa0"],
        ["\t"],
    ]
    return ",".join(rng.choice(malformed_rows) if rng.random() < 0.1 else values)


def _generate_symbol_list(rng: random.Random) -> list:
    names = [
        None,
        "",
        " ",
        "Acme",
        " ACME ",
        "Émile SA",
        "émile sa",
        "Acme\xa0",
        "𝐙 Corp",
        "Ｚ Corp",
    ]
    listings = [
        (rng.choice([*SYMBOLS, "IDLE", None]), rng.choice(names)) for _ in range(16)
    ]
    linked_listings = [
        (f"L{rng.randrange(30):02}", f"Link {rng.randrange(30)}") for _ in range(25)
    ]
    return [*listings, *listings[:3], *linked_listings, ("Symbol", "Description")]


def _generate_record_lines(rng: random.Random) -> list:
    rows = [("NYSE", "2015-11-18", "  "), ("NYSE", "2015-11-17", "\t\t")]
    for _ in range(120):
        exchange = rng.choice(EXCHANGES)
        folder = rng.choice(["2015-11-16", "2015-11-17"])
        line = "AAA,8.1,8.20,8.35,'8.00-8.40',900,'6.5-12.0',0000001200,-000000950,'-4.02',000009.14,000008.77"
        fields = [*line.split(","), f"'{exchange}'", f"'{folder}'"]
        edge_cases = [
            *_EDGE_CASE_NUMBER_STRINGS,
            "'",
            "''",
            "'*'",
            "'7'",
            "'a,b'",
            "'open",
            "'  NaN'",
            exchange,
            folder,
        ]
        fields = [
            rng.choice(edge_cases) if rng.random() < 0.12 else field for field in fields
        ]
        output_fields = (
            rng.choice([fields[:5], [*fields, ""], [""]])
            if rng.random() < 0.1
            else fields
        )
        rows.append((exchange, folder, ",".join(output_fields)))
    return rows + rows[:10]


def write_tables(output_dir: Path, **tables: list) -> None:
    """Write each table in ``SCHEMAS`` as a Parquet file. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), table_schema),
            output_dir / f"{name}.parquet",
        )


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    symbol_lines = [
        "",
        "  ",
        "AAA",
        "AAA\tAcme",
        "AAA\t*",
        "*\tNobody",
        "\tNobody",
        'EEE\t"Open',
        "NEW\tNew\tExtra",
    ]
    symbol_lines += ["FFF\t", "GGG\t 𝐙 Corp ", "HHH\t" + "long, " * 2_000]
    bom_rows = [
        (50, line_no, "NYSE", datetime(2017, 2, 7), "\ufeffAAA,09-Feb-2017,1,1,1,1,1")
        for line_no in (1, 2)
    ]
    write_tables(
        output_dir,
        bar_history=_generate_history(rng),
        landing_bars=_generate_deliveries(rng),
        spool_lines=[
            (*row[:4], _generate_spool_line(rng, row[4:]))
            for row in _generate_deliveries(rng)
        ]
        + bom_rows,
        nasdaq_symbols=_generate_symbol_list(rng),
        nyse_symbols=_generate_symbol_list(rng),
        symbol_list_lines=[
            (rng.choice(EXCHANGES), rng.choice(symbol_lines)) for _ in range(40)
        ]
        + [("NYSE", "\t")],
        statistics_lines=_generate_record_lines(rng),
    )
