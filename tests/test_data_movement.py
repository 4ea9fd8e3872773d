"""Tests for the number of rows that jobs shuffle and write. All sales data is synthetic."""

from collections import Counter
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailflow import MergePolicy, runtime
from retailflow.operators.catalogue import with_null_source_labels
from retailflow.operators.joins import BROADCAST_LIMIT_SETTING
from retailflow.plans import bronze, corrections, gold, silver, tracked, upsert
from retailflow.schemas import SALE
from retailflow.settings import SALE_KEY, UNDATED_SALE_KEY
from retailflow.sources.landing import list_sales_files, scanning
from retailflow.sources.tables import Table
from tests.support import bag, get_physical_plan, format_rows

ROW_COUNT = 40_000
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(autouse=True)
def few_broadcasts(configure):
    """Lower the broadcast threshold so that a few thousand rows exceed it."""
    configure(
        {BROADCAST_LIMIT_SETTING: 60_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@contextmanager
def counting(spark):
    """Yield a Counter that is populated with shuffled and written row counts on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def run_marker_stage():
        spark.range(1).collect()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        metrics.update(
            written_after_sort=(
                stage.outputRecords() if stage.peakExecutionMemory() else 0
            )
        )


def sales(spark, start=0, step=1, day="2024-01-01", quantity=1):
    exprs = {
        "sale_id": "id",
        "sale_date": f"date '{day}'",
        "product_name": "md5(string(id))",
        "store_name": "'A'",
        "quantity": str(quantity),
    }
    columns = [
        F.expr(exprs.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in SALE
    ]
    return with_null_source_labels(
        spark.range(start, start + ROW_COUNT, step, 1).select(*columns)
    )


def test_sales_clustered_by_month_are_written_without_shuffle(spark, deployment):
    table = deployment.start().sales
    with counting(spark) as metrics:
        table.fill(sales(spark))
    assert metrics["shuffled"] < 100 and table.rows.read().count() == ROW_COUNT

    merge_id = table.fill(sales(spark, day="2024-02-01").repartition(20))
    assert len(table.rows.cells_of_merge(merge_id)) == 1


def test_cross_partition_update_shuffles_only_keys_of_unchanged_rows(spark, deployment):
    table = deployment.start().sales
    table.fill(sales(spark))
    with counting(spark) as metrics:
        table.merge(
            sales(spark, step=20, day="2024-02-01"), MergePolicy(UNDATED_SALE_KEY)
        )
    assert metrics["shuffled"] < 2 * ROW_COUNT
    assert bag(table.rows.read(), "year_month") == {
        ("2024-01",): 38_000,
        ("2024-02",): 2_000,
    }


def test_unchanged_fact_rows_are_not_shuffled(spark, deployment):
    warehouse = deployment.start()
    warehouse.sales.fill(sales(spark))
    gold.run(warehouse, with_kpis=False)
    for step, quantity in [(20, 2), (ROW_COUNT, 3)]:
        warehouse.sales.merge(sales(spark, step=step, quantity=quantity), MergePolicy())
        with counting(spark) as metrics:
            gold.run(warehouse, with_kpis=False)
        assert metrics["shuffled"] < ROW_COUNT / 2
        assert len(deployment.files("warehouse/gold/sales_fact", "*.parquet")) <= 2
    assert bag(warehouse.fact.read(), "quantity") == {
        (1,): 38_000,
        (2,): 1_999,
        (3,): 1,
    }


def test_redelivered_rows_are_matched_to_existing_rows_in_one_shuffle(
    spark, deployment
):
    table = deployment.start().sales
    table.fill(sales(spark))
    with counting(spark) as metrics:
        table.merge(sales(spark, step=4), MergePolicy(skip_known_keyless=True))
    key_count = ROW_COUNT + ROW_COUNT / 4
    matched_row_count = 2 * ROW_COUNT / 4
    assert metrics["shuffled"] < key_count + matched_row_count + 8_000
    assert table.updates.read().isEmpty() and table.rows.read().count() == ROW_COUNT


def test_fact_table_is_written_from_small_input_splits(
    spark, deployment, configure, monkeypatch
):
    configure({MAX_PARTITION_BYTES_SETTING: "1g"})
    warehouse = deployment.start()
    split_sizes = []
    original_replace = Table.replace
    warehouse.sales.fill(sales(spark, step=1000))

    def replace_spy(table, df):
        split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_SETTING))
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", replace_spy)
    gold.run(warehouse, with_kpis=False)
    assert (
        split_sizes == [str(8 << 20)]
        and spark.conf.get(MAX_PARTITION_BYTES_SETTING) == "1g"
    )


def seed_raw_rows(spark, deployment):
    """Seed raw rows: 1% have a locale-formatted price, 1% are lamps and 1% come from fix.csv."""
    store = deployment.settings.store("new_york")
    warehouse = deployment.start()
    feed_df = spark.range(0, ROW_COUNT, 1, 1).selectExpr(
        "id",
        "'2024-01-01'",
        "if(id % 100 = 1, 'Lamp', md5(string(id)))",
        "'Home'",
        "if(id % 100 = 0, '$2', '1')",
        "'1'",
        "timestamp_ntz '2024-02-01 00:00:00'",
        "if(id % 100 = 2, 'fix.csv', 'a.csv')",
    )
    raw_df = feed_df.toDF(*store.dialect.columns, "ingested_at", "source_file")
    bronze.import_feeds(warehouse, {store: raw_df})
    silver.run(warehouse)
    return warehouse


def test_repair_does_not_rewrite_accepted_rows_unless_new_rows_arrived(
    spark, deployment
):
    warehouse = seed_raw_rows(spark, deployment)
    silver.screen_feeds(warehouse)
    accepted_files = deployment.files("warehouse/silver/accepted_rows", "*.parquet")
    with counting(spark) as metrics:
        corrections.repair_quarantined(warehouse)
    assert metrics["shuffled"] < ROW_COUNT / 2
    assert accepted_files <= deployment.files(
        "warehouse/silver/accepted_rows", "*.parquet"
    )
    for table in (warehouse.accepted_rows, warehouse.sales.rows):
        assert bag(table.read(), "unit_price") == {(1,): 39_600, (2,): 400}
    assert warehouse.quarantined_rows.read().isEmpty()

    deployment.land(
        "paris", "b.csv", "1,2024-01-05,Sac,Sacs,3,1", "2,2024-01-05,Sac,Sacs,x,1"
    )
    bronze.run(warehouse)
    corrections.repair_quarantined(warehouse)
    assert warehouse.accepted_rows.read().count() == ROW_COUNT + 1
    assert format_rows(warehouse.quarantined_rows.read(), "reasons") == [
        "unit_price:unreadable"
    ]


def test_catalogue_update_shuffles_only_relabelled_sales(spark, deployment):
    warehouse = seed_raw_rows(spark, deployment)
    deployment.write(
        "earlier.csv", (deployment.folder / "catalogue.csv").read_text("utf-8")
    )
    deployment.write_catalogue("Lamp,Home,Lampe,Maison")
    with counting(spark) as metrics:
        silver.relabel(warehouse, f"{deployment.folder}/earlier.csv")
    assert metrics["shuffled"] < ROW_COUNT / 2
    assert bag(warehouse.sales.rows.read(), "category") == {
        ("Home",): 39_600,
        ("Maison",): 400,
    }


def test_inserts_are_published_to_change_feed_with_one_key_shuffle(spark, deployment):
    warehouse = deployment.start()
    initial_merge_id = warehouse.sales.fill(sales(spark, step=1000))
    with counting(spark) as metrics:
        warehouse.sales.merge(sales(spark, start=ROW_COUNT), MergePolicy())
        silver.publish_changes(warehouse, start_after=initial_merge_id)
    assert metrics["shuffled"] < ROW_COUNT + 100
    assert bag(warehouse.change_feed.read(), "change_type") == {("insert",): ROW_COUNT}


def test_withdrawal_shuffles_only_sales_from_withdrawn_files(
    spark, deployment, configure
):
    warehouse = seed_raw_rows(spark, deployment)
    configure({BROADCAST_LIMIT_SETTING: 15_000})
    step = warehouse.withdrawal_journal.begin()
    raw_feeds = warehouse.feeds()
    file_df = raw_feeds[deployment.settings.store("new_york")].where(
        "source_file = 'fix.csv'"
    )
    warehouse.withdrawn_rows.add_partition(
        step.number, file_df.withColumn("sale_id", file_df[0])
    )
    with counting(spark) as metrics:
        corrections.finish_withdrawal(warehouse)
    assert metrics["shuffled"] < ROW_COUNT / 2
    assert bag(warehouse.sales.rows.read(), "source_file") == {("a.csv",): 39_600}


def test_merge_compresses_rows_and_updates_with_zstd(spark, deployment):
    table = deployment.start().sales
    table.fill(sales(spark, step=1000))
    table.merge(sales(spark, step=500, quantity=2), MergePolicy())
    footers = [pq.read_metadata(path) for path in deployment.folder.rglob("*.parquet")]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_initial_load_shuffles_full_rows_only_for_duplicate_keys(spark, deployment):
    deployment.change(rows_per_cell=100_000)
    table = deployment.start().sales
    df = (
        sales(spark)
        .union(sales(spark, step=100, quantity=2))
        .repartition(2)
        .localCheckpoint()
    )
    with counting(spark) as metrics:
        table.merge(df, MergePolicy())
    assert metrics["shuffled"] < 1.2 * ROW_COUNT
    assert bag(table.rows.read(), "quantity") == {(1,): 39_600, (2,): 400}


def test_sales_moved_between_partitions_are_not_shuffled_twice(spark, deployment):
    table = deployment.start().sales
    baseline_table = deployment.start().live_sales
    for target in (table, baseline_table):
        target.fill(sales(spark))
    table.merge(sales(spark, step=4, day="2024-02-01"), MergePolicy(UNDATED_SALE_KEY))
    patch = upsert.Patch(table.updates.read())
    with counting(spark) as metrics:
        month_counts = bag(patch.applied_to(baseline_table.rows), "year_month")
    assert metrics["shuffled"] < ROW_COUNT / 4 + 3_000
    assert month_counts == {("2024-01",): 30_000, ("2024-02",): 10_000}


def test_merge_partition_count_scales_with_table_size(spark, deployment, monkeypatch):
    table = deployment.start().sales
    partition_counts = []
    original_plan_merge = upsert.plan_merge
    table.fill(sales(spark))

    def plan_merge_spy(*args):
        partition_counts.append(spark.conf.get(runtime.PARTITIONS_SETTING, None))
        return original_plan_merge(*args)

    monkeypatch.setattr(upsert, "plan_merge", plan_merge_spy)
    monkeypatch.setattr(runtime, "SORTABLE_ROWS", 2_000)
    table.merge(
        sales(spark, step=ROW_COUNT - 1, day="2024-02-01"),
        MergePolicy(UNDATED_SALE_KEY),
    )
    assert (
        partition_counts == ["20"]
        and spark.conf.get(runtime.PARTITIONS_SETTING, None) is None
    )
    assert bag(table.rows.read(), "year_month") == {
        ("2024-01",): ROW_COUNT - 2,
        ("2024-02",): 2,
    }


@pytest.mark.parametrize("keys", [SALE_KEY, UNDATED_SALE_KEY], ids=["dated", "undated"])
def test_redelivered_rows_are_shuffled_in_full_only_if_changed(spark, deployment, keys):
    string_columns = [
        "product_name",
        "category",
        "currency",
        "city",
        "country",
        "source_file",
    ]
    base = dict.fromkeys([*string_columns, "store_id"], "a")
    base |= {"ingested_at": "2024-02-01", "unit_price": "1", "quantity": "1"}
    edits = [(name, "A") for name in base if base[name] == "a"] + [
        (name, None) for name in base
    ]
    edits += [
        ("ingested_at", "2024-02-01 00:00:00.000001"),
        ("product_name", "a" * 500),
    ]
    edits += [
        ("unit_price", "1.01"),
        ("unit_price", "-99999999.99"),
        ("quantity", "-2147483648"),
    ]
    edits += (
        []
        if "sale_date" in keys
        else [("sale_date", "2024-01-02"), ("sale_date", None)]
    )

    def with_values(input_df, values):
        typed = {
            name: value.cast(SALE[name].dataType) for name, value in values.items()
        }
        return input_df.withColumns(typed).withColumn(
            "line_amount", F.expr("unit_price * quantity")
        )

    df = with_values(sales(spark), {name: F.lit(value) for name, value in base.items()})
    # High-cardinality values make the file large. The patch would shuffle a small file in full.
    hash_exprs = {"quantity": "hash(sale_id)", "unit_price": "hash(sale_id, 1) / 100"}
    df = with_values(
        df, {n: F.expr(f"if(sale_id < 99, 1, {v})") for n, v in hash_exprs.items()}
    )
    edited_cols = {name: F.col(name).cast("string") for name, _ in edits}
    for sale_id, (name, value) in enumerate(edits):
        edited_cols[name] = F.when(F.col("sale_id") == sale_id, value).otherwise(
            edited_cols[name]
        )
    insert_df = df.where("sale_id = 99").withColumn(
        "sale_id", F.col("sale_id") + ROW_COUNT
    )
    redelivered_df = with_values(df, edited_cols).union(insert_df).localCheckpoint()

    table = deployment.start().sales
    table.fill(df)
    with counting(spark) as metrics:
        table.merge(redelivered_df, MergePolicy(keys, skip_known_keyless=True))
    assert metrics["shuffled"] < 2.1 * ROW_COUNT
    assert table.updates.read().count() == len(edits)
    assert bag(table.rows.read(), *SALE.names) == bag(redelivered_df, *SALE.names)


def test_sales_clustered_by_month_are_written_without_sort(spark, deployment):
    warehouse = deployment.start()
    original_setting = spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING)
    sale_dates = F.expr("explode(array(sale_date, add_months(sale_date, 1)))")
    two_months_df = sales(spark).withColumn("sale_date", sale_dates)
    with counting(spark) as metrics:
        warehouse.sales.fill(two_months_df)
    assert metrics["written"] == 2 * ROW_COUNT and metrics["written_after_sort"] == 0
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING) == original_setting

    silver.publish_changes(warehouse)
    assert bag(warehouse.sales.rows.read(), "year_month", F.month("sale_date")) == {
        ("2024-01", 1): ROW_COUNT,
        ("2024-02", 2): ROW_COUNT,
    }
    assert bag(warehouse.change_feed.read(), "change_type") == {
        ("insert",): 2 * ROW_COUNT
    }


def test_merge_recomputes_line_amounts_instead_of_staging_them(
    spark, deployment, monkeypatch
):
    def make_priced_sales(step, quantity):
        df = sales(spark, step=step, quantity=quantity)
        priced_df = df.withColumn(
            "unit_price", F.lit(2).cast(SALE["unit_price"].dataType)
        )
        return priced_df.withColumn("line_amount", F.expr("unit_price * quantity"))

    def durable_columns_spy(df):
        staged_columns.extend(df.columns)
        return runtime.durable_columns(df)

    table = deployment.start().sales
    staged_columns = []
    table.fill(make_priced_sales(1000, quantity=1))
    monkeypatch.setattr(tracked, "durable_columns", durable_columns_spy)
    table.merge(make_priced_sales(400, quantity=3), MergePolicy())
    assert "quantity" in staged_columns and "line_amount" not in staged_columns
    assert bag(table.rows.read(), "line_amount") == {(2,): 20, (6,): 100}
    assert bag(table.updates.read(), "previous.line_amount", "line_amount") == {
        (2, 6): 20
    }


def test_file_names_are_decoded_only_if_percent_encoded(spark, deployment):
    names = ["100%25 é+.csv", "a+b.csv", "plain.csv"]
    settings = deployment.settings
    for name in names:
        deployment.land("paris", name)
    files = list_sales_files(
        deployment.start().files, settings.landing_root, settings.stores
    )
    with scanning(spark, files) as lines_df:
        assert "CASE WHEN Contains(" in get_physical_plan(lines_df)
        assert format_rows(lines_df, "file_name") == names


def test_new_fact_table_is_written_without_sort(spark, deployment):
    warehouse = deployment.start()
    warehouse.sales.fill(sales(spark))
    with counting(spark) as metrics:
        gold.run(warehouse, with_kpis=False)
    assert metrics["written"] == ROW_COUNT and metrics["written_after_sort"] == 0
