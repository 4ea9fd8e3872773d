"""Test that approximate results stay within their error bounds and that sampling is unbiased."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailflow.operators.sales_audit import stratified_sample
from retailflow.operators.sketches import frequent_products
from retailflow.queries import estimates
from retailflow.queries.inputs_sql import LAYER_CTES
from tests.support import bag, run_sql


@pytest.fixture(params=["sample_export", "awkward_export", "empty_export"])
def export(request):
    return request.getfixturevalue(request.param)


def group_by_key(rows):
    values_by_key = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_distinct_counts_are_within_five_percent(spark, export):
    sql = f"""{LAYER_CTES}
        SELECT store_name, period, count(*), count(DISTINCT sale_id), count(DISTINCT product_name)
        FROM (SELECT *, unnest([year_month, year_month[:4], 'all']) AS period FROM fact)
        WHERE period IS NOT NULL GROUP BY ALL"""
    exact = group_by_key(run_sql(sql, export))
    estimated = group_by_key(estimates.approx_distinct_counts(spark, export).collect())

    assert estimated.keys() == exact.keys()
    for key, (line_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == line_count
        assert list(estimated[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, export):
    sql = f"""{LAYER_CTES}
        SELECT store_name, year_month, list(amount_eur ORDER BY amount_eur)
        FROM fact WHERE amount_eur IS NOT NULL GROUP BY ALL"""
    exact = group_by_key(run_sql(sql, export))
    estimated = group_by_key(estimates.approx_amount_quantiles(spark, export).collect())

    assert estimated.keys() == exact.keys()
    for key, (amounts,) in exact.items():
        count, *quantiles = estimated[key]
        assert count == len(amounts)
        tolerance = count / 1000 + 1
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_frequent_products_include_all_above_one_percent(spark, export):
    sql = """
        SELECT store_name, product_name, sum(count(*)) OVER (PARTITION BY store_name), count(*)
        FROM booked_sales WHERE product_name IS NOT NULL GROUP BY store_name, product_name"""
    exact = group_by_key(run_sql(sql, export))
    estimated = group_by_key(
        estimates.approx_frequent_products(spark, export).collect()
    )

    assert {
        key for key, (total, count) in exact.items() if count * 100 >= total
    } <= set(estimated)
    for key, (store_line_count, estimated_count) in estimated.items():
        total, count = exact[key]
        assert store_line_count == total
        assert count >= 0.008 * total
        assert abs(estimated_count - count) <= 0.001 * total


def test_finds_product_at_exactly_one_percent_in_high_cardinality_data(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN 'Sac' WHEN id % 200 = 1 THEN 'Rare' ELSE string(id) END"
    sales_df = spark.range(0, 300_000, 1, 5).selectExpr(
        "'A' AS store_name", f"{name_expr} AS product_name"
    )
    (row,) = frequent_products(sales_df).collect()
    assert row.product_name == "Sac"
    assert abs(row.estimated_lines - 3000) <= 300


def test_audit_sample_draws_up_to_25_rows_per_stratum(spark, export):
    columns = ["store_name", "year_month", *estimates.AUDITED_COLUMNS]
    population = Counter(
        run_sql(f"{LAYER_CTES} SELECT {', '.join(columns)} FROM fact", export)
    )
    stratum_sizes = Counter(row[:2] for row in population.elements())
    sample_df = estimates.audit_sample(spark, export)

    assert bag(sample_df, *columns) <= population
    expected = {
        (*key, size, size / min(size, 25)): min(size, 25)
        for key, size in stratum_sizes.items()
    }
    assert bag(
        sample_df, "store_name", "year_month", "stratum_rows", "weight"
    ) == Counter(expected)


def test_sampling_is_unbiased_for_duplicates_and_independent_of_row_order(spark):
    df = spark.range(90_000).selectExpr(
        "id % 100 AS stratum", "if(id < 30000, -1, id) AS value"
    )
    sample = bag(
        stratified_sample(df, ["stratum"], size=25, seed=1), "stratum", "value"
    )
    shuffled_df = df.repartition(3).sortWithinPartitions(F.desc("value"))
    assert (
        bag(stratified_sample(shuffled_df, ["stratum"], 25, 1), "stratum", "value")
        == sample
    )

    bucket_counts = Counter(max(value, 0) // 30_000 for _, value in sample.elements())
    assert sample.total() == 2500
    assert all(
        abs(bucket_counts[bucket] - 2500 / 3) < 2 * math.sqrt(2500)
        for bucket in range(3)
    )
