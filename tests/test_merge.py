"""Tests that compare successive table merges with a row-by-row reference implementation."""

import random
from collections import Counter, namedtuple
from datetime import date, datetime
from decimal import Decimal

import pytest

from retailflow import MergePolicy
from retailflow.operators.catalogue import with_null_source_labels
from retailflow.operators.joins import BROADCAST_LIMIT_SETTING
from retailflow.operators.merge import change_feed
from retailflow.schemas import REPORTED_SALE, SALE
from retailflow.settings import UNDATED_SALE_KEY
from retailflow.sources.tables import create_small_df
from tests.support import bag, format_rows

Sale = namedtuple("Sale", SALE.names)
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def make_sale(sale_id, sale_date, quantity=1, ingestion_day=1, store="A"):
    amount = None if quantity is None else Decimal("2.50") * quantity
    values = (sale_id, sale_date, "Sac", None, Decimal("2.50"), quantity, amount)
    return Sale(
        *values, "EUR", store, "", "", datetime(2024, 6, ingestion_day), "a.csv", store
    )


def random_sales(rng, count):
    dates = [
        None,
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, rng.randint(3, 6), 1),
    ]
    field_choices = ([None, *range(6)], dates, [None, 1, 2], [1, 2], "AB")
    return [make_sale(*map(rng.choice, field_choices)) for _ in range(count)]


def make_sales_df(spark, sales):
    return with_null_source_labels(create_small_df(spark, sales, SALE.toDDL()))


def reference_merge(target, source, policy):
    def merge_key(row):
        return tuple(getattr(row, name) for name in policy.keys)

    def sort_key(row):
        sort_values = (row.ingested_at, row.sale_date, row.quantity)
        return [(value is not None, value) for value in sort_values]

    latest = {
        merge_key(r): r
        for r in sorted(source, key=sort_key)
        if None not in merge_key(r)
    }
    result = []
    for row in target:
        update = latest.get(merge_key(row), row)
        result.append(max(row, update, key=sort_key) if policy.newer_only else update)
    result += [
        row for row in latest.values() if merge_key(row) not in map(merge_key, target)
    ]
    existing = {
        row._replace(ingested_at=None) for row in target if policy.skip_known_keyless
    }
    null_key_rows = [row for row in source if None in merge_key(row)]
    return result + [
        row for row in null_key_rows if row._replace(ingested_at=None) not in existing
    ]


def count_reported_sales(sales):
    return Counter(
        tuple(getattr(row, name) for name in REPORTED_SALE.names) for row in sales
    )


@pytest.mark.parametrize(
    ("policy", "settings"),
    [
        (MergePolicy(), {}),
        (MergePolicy(newer_only=True), NO_BROADCAST_CONF),
        (MergePolicy(UNDATED_SALE_KEY, skip_known_keyless=True), NO_BROADCAST_CONF),
    ],
    ids=["plain", "newer_only", "by_number"],
)
def test_merges_and_change_feed_match_reference(
    spark, deployment, configure, policy, settings
):
    configure(settings)
    rng = random.Random(3)
    table = deployment.start().sales
    expected = initial_sales = random_sales(rng, 40)
    initial_merge_id = table.fill(make_sales_df(spark, initial_sales))
    for _ in range(2):
        batch = random_sales(rng, 40)
        table.merge(make_sales_df(spark, batch), policy)
        expected = reference_merge(expected, batch, policy)
        assert bag(table.rows.read(), *SALE.names) == Counter(expected)

    replayed = count_reported_sales(initial_sales)
    for change_type, *values in change_feed(
        table.changes_since(initial_merge_id)
    ).collect():
        replayed[tuple(values)] += -1 if change_type == "update_preimage" else 1
    assert replayed == count_reported_sales(expected)


def test_partition_is_emptied_when_its_last_sale_moves(spark, deployment):
    table = deployment.start().sales
    table.fill(
        make_sales_df(spark, [make_sale(1, date(2024, 1, 1)), make_sale(2, None)])
    )
    moved_sales = [make_sale(1, date(2024, 3, 1)), make_sale(2, date(2024, 3, 2))]
    table.merge(make_sales_df(spark, moved_sales), MergePolicy(UNDATED_SALE_KEY))

    assert format_rows(table.rows.read(), "sale_id", "year_month") == [
        "1 2024-03",
        "2 2024-03",
    ]


def test_only_partitions_with_updated_rows_are_rewritten(spark, deployment):
    table = deployment.start().sales
    dates = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    table.fill(make_sales_df(spark, [make_sale(1, sale_date) for sale_date in dates]))
    files_before = deployment.files("warehouse/silver/unified_sales", "*.parquet")
    duplicate = make_sale(1, dates[0])
    updated = make_sale(1, dates[1], quantity=5)
    new = make_sale(2, dates[2])
    table.merge(make_sales_df(spark, [duplicate, updated, new]), MergePolicy())

    files_after = deployment.files("warehouse/silver/unified_sales", "*.parquet")
    assert {path.partition("/")[0] for path in files_before - files_after} == {
        "year_month=2024-02"
    }
