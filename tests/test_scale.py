"""Scalability tests for physical plans, size limits, data skew and ordering across partitions."""

import re
from decimal import Decimal
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailflow import MergePolicy
from retailflow.operators import joins, kpis, merge, ordering
from retailflow.operators.catalogue import with_null_source_labels
from retailflow.plans import gold
from retailflow.plans.upsert import plan_upsert
from retailflow.queries import catalogue, estimates, feeds, inputs, landing, reports
from retailflow.queries.index import all_queries
from retailflow.schemas import SALE
from tests.support import bag, get_physical_plan

REPORT_MODULES = {module.__name__ for module in (feeds, reports, estimates)}
REPORT_QUERIES = [
    query for query in all_queries().values() if query.__module__ in REPORT_MODULES
]
UNSCALABLE_PLAN_PATTERN = "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython"
CELL_PARTITIONED_TABLES = ("silver/unified_sales", "gold/sales_fact")


@pytest.mark.parametrize(
    "query",
    [*REPORT_QUERIES, catalogue.catalogue_translate, landing.landing_type_inference],
    ids=lambda query: query.__name__,
)
def test_report_plans_have_no_unscalable_operators(spark, small_export, query):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, get_physical_plan(query(spark, small_export))
    )


def test_monthly_revenue_uses_column_pruning_and_partial_aggregation(
    spark, small_export
):
    plan = get_physical_plan(
        kpis.revenue_by(inputs.booked_fact(spark, small_export), "year_month")
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "sale_date",
        "unit_price",
        "quantity",
        "currency",
    ]
    assert "partial_sum" in plan and "Join" not in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_latest_per_key_deduplicates_before_shuffle(spark, small_export):
    plan = get_physical_plan(
        merge.get_latest_per_key(inputs.typed_lines(spark, small_export))
    )
    assert "row_number(), 1, Partial" in plan


def test_lookup_is_broadcast_only_below_size_limit(spark, configure):
    configure({joins.BROADCAST_LIMIT_SETTING: 10_000})

    def get_join_plan(text_length):
        lookup_df = spark.range(10).withColumn(
            "text", F.repeat(F.lit("x"), text_length)
        )
        return get_physical_plan(
            spark.range(100).join(joins.materialise_lookup(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(2000)


def test_row_numbers_and_running_sums_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id", "cast(id % 3 * id % 50 AS decimal(28,2)) AS amount"
    )
    order_by = [F.desc("amount"), "id"]
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.amount, row.id))
    ids = [row.id for row in sorted_rows]

    numbered_df = ordering.with_row_number(df, order_by, "number")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8
    assert dict(numbered_df.select("number", "id").collect()) == dict(enumerate(ids, 1))
    running_sum_df = ordering.with_running_sum(df, "amount", order_by).select(
        "id", "running_sum"
    )
    expected_sums = accumulate(Decimal(row.amount) for row in sorted_rows)
    assert dict(running_sum_df.collect()) == dict(zip(ids, expected_sums))


@pytest.fixture
def crowded_sales(spark, configure):
    """Lower Spark's size thresholds and return skewed sales where a third of rows share a key."""
    configure(
        {
            joins.BROADCAST_LIMIT_SETTING: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )
    return make_single_day_sales(spark, 60_000, "if(id % 3 = 0, 0, id)")


def make_single_day_sales(spark, num_rows, sale_id_expr="id"):
    expressions = {
        "sale_id": sale_id_expr,
        "sale_date": "date '2024-01-01'",
        "store_name": "'A'",
        "quantity": "1",
    }
    columns = [
        F.expr(expressions.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
        for f in SALE
    ]
    return with_null_source_labels(spark.range(0, num_rows, 1, 6).select(*columns))


def test_skewed_key_and_month_are_split_across_tasks(deployment, crowded_sales):
    table = deployment.start().sales
    table.fill(crowded_sales)
    correction_df = crowded_sales.where("sale_id = 0").withColumn("quantity", F.lit(2))
    changes, _ = plan_upsert(table.rows, correction_df, MergePolicy())
    partition_ids = changes.updates.select(
        "*", F.spark_partition_id().alias("task")
    ).toArrow()["task"]
    assert len(partition_ids) == 20_000 and len(partition_ids.unique()) > 2

    table.merge(correction_df, MergePolicy())
    updated_df = table.rows.read().where("quantity = 2")
    rows_per_file = bag(updated_df, F.input_file_name())
    assert rows_per_file.total() == 20_000 and max(rows_per_file.values()) <= 10_000


def test_skewed_key_is_split_across_tasks_at_default_thresholds(spark, deployment):
    table = deployment.start().sales
    table.fill(make_single_day_sales(spark, 36_000, "if(id % 3 = 0, 0, id)"))
    correction_df = make_single_day_sales(spark, 1).withColumn("quantity", F.lit(2))
    changes, _ = plan_upsert(table.rows, correction_df, MergePolicy())
    rows_per_partition = bag(changes.updates, F.spark_partition_id())
    assert (
        rows_per_partition.total() == 12_000
        and max(rows_per_partition.values()) < 2_000
    )


@pytest.mark.parametrize("month_rows", [300, 3000])
@pytest.mark.parametrize("number", ["id", "id * 1000000007"], ids=["dense", "sparse"])
def test_single_update_rewrites_one_cell_partition_regardless_of_month_size(
    spark, deployment, month_rows, number
):
    def list_data_files():
        table_dirs = [
            deployment.folder / "warehouse" / name for name in CELL_PARTITIONED_TABLES
        ]
        return [set(table_dir.rglob("*.parquet")) for table_dir in table_dirs]

    deployment.change(rows_per_cell=150)
    warehouse = deployment.start()
    warehouse.sales.fill(make_single_day_sales(spark, month_rows, number))
    gold.run(warehouse, with_kpis=False)
    files_before = list_data_files()
    correction_df = make_single_day_sales(spark, 1).withColumn("quantity", F.lit(2))
    warehouse.sales.merge(correction_df, MergePolicy())
    gold.run(warehouse, with_kpis=False)

    for old_files, new_files in zip(files_before, list_data_files()):
        assert len(old_files) <= month_rows / 150 + 8
        assert (
            0
            < sum(pq.read_metadata(path).num_rows for path in new_files - old_files)
            <= 150
        )
    assert bag(warehouse.fact.read(), "quantity") == {(1,): month_rows - 1, (2,): 1}


def test_merge_reads_source_once(spark, deployment):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    table = deployment.start().sales
    sales_df = make_single_day_sales(spark, 50, "nullif(id, 7)")
    for _ in range(2):
        table.merge(sales_df.mapInArrow(count_rows, sales_df.schema), MergePolicy())
    assert rows_read.value == 2 * 50
