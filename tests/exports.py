"""Builders for small test exports. All rows, including malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from retailflow.settings import DEFAULT_STORES
from retailflow.sources import export

SCHEMAS = {
    "landing_lines": export.FILE_LINES_SCHEMA,
    "booked_sales": export.BOOKED_SALES_SCHEMA,
    "product_catalogue": export.CATALOGUE_SCHEMA,
    "catalogue_revision": export.CATALOGUE_SCHEMA,
    **{store.raw_table: export.feed_schema(store) for store in DEFAULT_STORES},
}

# Keep cardinality low so that keys collide and the final tie-breaker is exercised.
SALE_IDS = [
    None,
    0,
    1,
    2,
    3,
    5,
    -4,
    65535,
    65537,
    2**32,
    2**48 + 7,
    2**63 - 1,
    -(2**63),
]
DATES = [
    None,
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 12, 31),
    date(2024, 2, 29),
]
DATE_STRINGS = [
    *[str(day) for day in DATES[1:]] * 4,
    *[
        " 2023-01-01\t",
        "2023-12-31T23:59",
        "2024-02-29 noon",
        "2025-06-01",
        "1582-10-10",
    ],
    *[
        None,
        "",
        " ",
        "2023-02-29",
        "2023-1-1",
        "03/15/2024",
        "0000-01-01",
        "2023-01-01x",
        "2023",
    ],
]
PRICE_STRINGS = [
    *["0.50", "19.995", "2"] * 4,
    *["+3.1", "-0.005", " 7 ", "007.50", "99999999.99", "0"],
    *[
        None,
        "",
        "99999999.995",
        "1e2",
        ".5",
        "5.",
        "12,50",
        "$1",
        "N/A",
        "２",
        "1\u00a0",
    ],
]
QUANTITY_STRINGS = [
    *["1", "2"] * 5,
    *["+2", "-1", "0", " 3\t", "2147483647", "-2147483648"],
    *[None, "", "2147483648", "1.5", "1.0", "x2", "３", "1 "],
]
NAMES = [
    *["Bag", "Lamp", "Sac"] * 3,
    *[
        None,
        "",
        " ",
        "bag",
        "Bag ",
        'Frame 8", Large',
        "Café",
        "Cafe\u0301",
        "#1",
        "a\\b",
    ],
    *["\U0001f381", "Ａ", "null"],
]
CATEGORIES = ["Bags", "Bags", "Home, Decor", "Sacs", None, ""]
LOAD_TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2099, 1, 5),
]
SOURCE_FILES = ["a.csv", "a.csv", "B.csv"]
PRICES = [
    None,
    *map(Decimal, ["0.50", "0.50", "2", "2", "20", "0.05", "0", "-1", "99999999.99"]),
]
QUANTITIES = [None, 1, 1, 1, 2, 2, 0, -1, 2**31 - 1, -(2**31)]
STORE_ATTRIBUTES = [
    *[(s.currency, s.name, s.city, s.country, s.store_id) for s in DEFAULT_STORES] * 3,
    ("CHF", "Boutique Genève", "Genève", "Suisse", "geneva"),
    ("usd", "Boutique New York", "Brooklyn", "USA", "New_York"),
]
FILE_NAMES = [
    *[
        "a.csv",
        "A.csv",
        "b.CSV",
        "c (1).Csv",
        "d+e%20f.csv",
        "g[1]{x}*?.csv",
        "h=1#.csv",
    ],
    *["été.csv", "i.csv", "j.csv", "k.csv", "l.csv", "m.csv", "n.csv"],
    *["_b.csv", ".b.csv", "b 10:30.csv"],
    *["o.csv.tmp", "p.txt", "csv", "q.csv ", "old/a.csv", "r.csv/inner.csv"],
]


def write_export(folder, **tables):
    """Write an export whose tables hold the given tuples; the other tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def make_edge_case_tables(seed):
    """Generate tables with many nulls, duplicates, ties, boundary values and malformed files."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_rows_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 4)

    def make_record():
        pools = (
            SALE_IDS,
            DATE_STRINGS,
            NAMES,
            CATEGORIES,
            PRICE_STRINGS,
            QUANTITY_STRINGS,
        )
        return tuple(map(pick, pools))

    def make_feed_row():
        return (*make_record(), pick(LOAD_TIMES), pick(SOURCE_FILES))

    def make_booked_row():
        *store_attributes, store_id = pick(STORE_ATTRIBUTES)
        values = map(pick, (SALE_IDS, DATES, NAMES, CATEGORIES, PRICES, QUANTITIES))
        return (
            *values,
            *store_attributes,
            pick(LOAD_TIMES),
            pick(SOURCE_FILES),
            store_id,
        )

    def make_catalogue_row():
        french_names = [*NAMES, "Lampe", "Deux\nlignes"]
        return pick(NAMES), pick(CATEGORIES), pick(french_names), pick(CATEGORIES)

    return {
        "landing_lines": _make_edge_case_files(rng, make_record),
        "booked_sales": make_rows_with_duplicates(make_booked_row, 250),
        "product_catalogue": make_rows_with_duplicates(make_catalogue_row, 40),
        "catalogue_revision": make_rows_with_duplicates(make_catalogue_row, 40),
        **{
            store.raw_table: make_rows_with_duplicates(make_feed_row, 600)
            for store in DEFAULT_STORES
        },
    }


def _make_edge_case_files(rng, make_record):
    def make_line(num_fields):
        fields = [*make_record(), "card", "x"][
            : num_fields + rng.choice([0] * 8 + [-1, 1])
        ]
        fields[0] = rng.choice([fields[0]] * 6 + ["void", " +5 ", 2**63])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return rng.choice([buffer.getvalue()] * 20 + [None, "", "  ", "\t", ",,,,,"])

    def make_file_lines(columns):
        header = rng.choice(
            [columns] * 9
            + [
                columns[::-1],
                columns[:5],
                columns[1:],
                (*columns, "Pay"),
                (*columns, columns[2]),
                (),
            ]
        )
        if not header:
            return rng.choice([[None], ["  ", ""], [";".join(columns)]])
        leading_lines = rng.choice([[], [], [None, " "]] * 3 + [["\ufeff"]])
        bom = rng.choice(["", "", "\ufeff"] * 4 + ["\ufeff\ufeff"])
        body = [make_line(len(header)) for _ in range(rng.choice([0, 1, 12, 30]))]
        return [*leading_lines, bom + ",".join(header), *body, *body[:2]]

    rows = []
    headers_by_store = {
        store.store_id: store.dialect.header for store in DEFAULT_STORES
    }
    for store_id, columns in {
        **headers_by_store,
        "training": headers_by_store["tokyo"],
    }.items():
        lines = make_file_lines(columns)
        for area in ("archive", "landing"):
            for file_name in rng.sample(FILE_NAMES, 15):
                near_duplicates = [lines, ["", *lines], [lines[0], *lines[:0:-1]]]
                lines = rng.choice([make_file_lines(columns)] * 6 + near_duplicates)
                line_numbers = sorted(rng.sample(range(-5, 200_000), len(lines)))
                rows += [
                    (file_name, area, store_id, *pair)
                    for pair in zip(line_numbers, lines)
                ]
    rng.shuffle(rows)
    return rows


def make_booked_sale(**overrides):
    """Build a booked_sales row from a default Paris sale and the given overrides."""
    defaults = {
        "sale_id": 1,
        "sale_date": date(2023, 1, 1),
        "product_name": "Sac",
        "category": "Sacs",
        "unit_price": Decimal("10.00"),
        "quantity": 1,
        "currency": "EUR",
        "store_name": "Boutique Paris",
        "city": "Paris",
        "country": "France",
        "ingested_at": datetime(2024, 1, 1),
        "source_file": "a.csv",
        "store_id": "paris",
    }
    return tuple(
        (defaults | overrides)[name] for name in export.BOOKED_SALES_SCHEMA.names
    )
