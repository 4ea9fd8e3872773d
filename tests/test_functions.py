"""Tests for scalar column expressions. The malformed values are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailflow.functions import csv_text, money, parsing
from retailflow.settings import DEFAULT_RATES
from retailflow.sources.tables import create_small_df

PARSER_CASES = {
    parsing.read_date: {
        "2024-02-29": date(2024, 2, 29),
        " 2024-03-15\t": date(2024, 3, 15),
        "2024-03-15T10:00": date(2024, 3, 15),
        "2024-03-15 at noon": date(2024, 3, 15),
        **dict.fromkeys(
            [None, "", "2023-02-29", "2024-3-5", "03/15/2024", "2024", "2024-03-15x"]
        ),
    },
    parsing.read_price: {
        "19.995": Decimal("20.00"),
        "-0.005": Decimal("-0.01"),
        " +7 ": Decimal("7.00"),
        "99999999.99": Decimal("99999999.99"),
        "0" * 50 + "1.5": Decimal("1.50"),
        "1." + "4" * 60: Decimal("1.44"),
        **dict.fromkeys(
            [None, "", "99999999.995", "1e2", ".5", "5.", "12,50", "$1", "２"]
        ),
    },
    parsing.read_int: {
        "+2": 2,
        "\x0b-3\x0c": -3,
        "-2147483648": -(2**31),
        **dict.fromkeys([None, "", "2147483648", "1.0", "x2", "３", "1 1", "\u00a01"]),
    },
    parsing.read_long: {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_invalid_input_parses_to_null_regardless_of_ansi_mode(
    spark, configure, read, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    df = create_small_df(spark, [(text,) for text in PARSER_CASES[read]], "text string")
    assert dict(df.select("text", read(F.col("text"))).collect()) == PARSER_CASES[read]


def test_euro_conversion_is_exact_and_rounds_half_away_from_zero(spark):
    expected = {
        ("USD", Decimal("0.50"), 1): Decimal("0.47"),
        ("USD", Decimal("0.50"), -1): Decimal("-0.47"),
        ("JPY", Decimal("167.50"), 1): Decimal("1.01"),
        ("EUR", Decimal("20.00"), 2): Decimal("40.00"),
        ("EUR", Decimal("99999999.99"), 2**31 - 1): None,
        ("CHF", Decimal("1.00"), 1): None,
        ("usd", Decimal("1.00"), 1): None,
    }
    schema = "currency string, unit_price decimal(10,2), quantity int"
    euros = money.convert_to_euros(
        money.line_amount(), money.get_euro_rate(DEFAULT_RATES)
    )
    rows = (
        create_small_df(spark, list(expected), schema)
        .withColumn("euros", euros)
        .collect()
    )
    assert {row[:3]: row.euros for row in rows} == expected


def test_fields_round_trip_through_csv(spark):
    rng = random.Random(1)
    values = ["", " ", "a", " a ", ",", '"', '""', 'a"b', '",', "\\", "#", "é", "null"]
    expected = {}
    for _ in range(400):
        fields, line = rng.choices(values, k=3), io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        expected[line.getvalue()] = [field or None for field in fields]

    line = F.col("line")
    parsed_df = create_small_df(
        spark, [(text,) for text in expected], "line string"
    ).select(
        line,
        csv_text.field_count(line),
        csv_text.parse_record(line, ["a", "b", "c"]),
        F.transform(csv_text.split_fields(line), csv_text.unquote),
    )
    for text, count, record, fields in parsed_df.collect():
        assert (count, list(record), fields) == (
            3,
            expected[text],
            expected[text],
        ), text
