"""Streaming tests for restarts, batch retries and corrections. All sales data is synthetic."""

import time
from functools import partial
from itertools import chain

import pytest

from retailflow.plans import bronze, gold, silver
from retailflow.queries.landing import read_raw_records
from retailflow.streaming import layers, live
from tests.support import bag, list_checkpoints, format_rows


def run_stream_to_completion(start_stream, deployment):
    warehouse = deployment.start()
    start_stream(warehouse).awaitTermination()
    return warehouse


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.fixture
def die_before_commit(monkeypatch):
    """Return a stream runner that fails between batch write and commit, so Spark replays it."""

    def run(start_stream, deployment):
        original_start = layers.runner.start

        def start_with_failure(warehouse, name, stream_df, write_batch, *args):
            def write_and_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise RuntimeError("stopped by the test")

            return original_start(warehouse, name, stream_df, write_and_fail, *args)

        with monkeypatch.context() as patch:
            patch.setattr(layers.runner, "start", start_with_failure)
            with pytest.raises(Exception, match="stopped by the test"):
                run_stream_to_completion(start_stream, deployment)

    return run


def test_batch_retry_is_idempotent(deployment, die_before_commit):
    deployment.land(
        "paris", "a.csv", "1,2024-01-05,Sac,Sacs,10,1", ",2024-01-05,Sac,Sacs,1,1"
    )
    for start_stream in (
        layers.start_bronze,
        layers.start_silver,
        live.start_store_revenue,
    ):
        die_before_commit(start_stream, deployment)
        warehouse = run_stream_to_completion(start_stream, deployment)
    gold.run(warehouse)

    assert read_raw_records(warehouse).count() == 2
    assert format_rows(warehouse.revenue_monthly.read()) == ["2024-01 11.00"]
    assert format_rows(
        warehouse.live_store_monthly.read(), "line_count", "revenue_eur"
    ) == ["2 11.00"]
    with pytest.raises(ValueError, match="kept by a stream"):
        silver.run(warehouse)


def test_stream_ingests_files_with_special_names_once_even_when_delivered_alone(
    deployment,
):
    deliveries = [
        ["a.csv"],
        ["b*.csv", "b1.csv"],
        ["b 10:30.csv"],
        ["_b.csv"],
        [".b.csv"],
    ]
    for file_names in [*deliveries, ["_b.csv", "a.csv"]]:
        for file_name in file_names:
            deployment.land("tokyo", file_name, "1,2024-01-05,Bag,Bags,10,1")
        warehouse = run_stream_to_completion(layers.start_bronze, deployment)
        assert set(file_names) <= deployment.files("archive/tokyo")

    assert format_rows(read_raw_records(warehouse), "source_file") == sorted(
        chain(*deliveries)
    )
    assert deployment.files("landing/tokyo") == {"_b.csv", "a.csv"}


def test_running_stream_detects_hidden_file(deployment):
    query = layers.start_bronze(deployment.start(), every="200 milliseconds")
    try:
        wait_until(lambda: query.lastProgress)
        deployment.land("tokyo", "_a.tmp", "1,2024-01-05,Bag,Bags,10,1")
        temp_file = deployment.folder / "landing/tokyo/_a.tmp"
        temp_file.rename(temp_file.with_suffix(".csv"))
        wait_until(lambda: deployment.start().load_journal.last_finished().number)
    finally:
        query.stop()
    assert deployment.files("archive/tokyo") == {"_a.csv"}


def test_stream_ingests_rejected_file_once_fixed(deployment):
    header = ",".join(deployment.settings.store("tokyo").dialect.header)
    deployment.write("landing/tokyo/a.csv", f"\ufeff\n{header}\n")
    deployment.write("landing/tokyo/b.csv", "")
    run_stream_to_completion(layers.start_bronze, deployment)
    for file_name in ("a.csv", "b.csv", "c.csv"):
        deployment.land("tokyo", file_name, "1,2024-01-05,Bag,Bags,10,1")

    warehouse = run_stream_to_completion(layers.start_bronze, deployment)
    assert format_rows(read_raw_records(warehouse), "source_file") == [
        "a.csv",
        "b.csv",
        "c.csv",
    ]
    assert format_rows(warehouse.rejected_lines.read(), "file_name", "reason") == [
        "a.csv bad_header"
    ]


def test_stream_deduplication_is_independent_of_file_mtime_and_load_limits(deployment):
    deployment.change(max_load_files=1)
    deployment.land("paris", "b.csv", "1,2024-01-05,Sac,Sacs,10,1", modified=8000)
    deployment.land("paris", "a.csv", "1,2024-01-05,Sac,Sacs,99,1", modified=9000)
    warehouse = run_stream_to_completion(layers.start_bronze, deployment)
    silver.run(warehouse)

    assert format_rows(warehouse.sales.rows.read(), "unit_price") == ["10.00"]
    assert list(bag(warehouse.file_log.read(), "ingested_at").values()) == [2]


def test_live_revenue_applies_deltas_without_recomputing_month(deployment):
    deployment.change(rows_per_cell=1)
    deployment.land(
        "paris", "a.csv", "1,2024-01-05,Sac,Sacs,10,1", "2,2024-01-05,Sac,Sacs,5,1"
    )
    bronze.run(deployment.start())
    run_stream_to_completion(live.start_store_revenue, deployment)
    # Move this cell partition's files away so that recomputing the month would miss its sale.
    (cell_dir,) = (deployment.folder / "warehouse/gold/live_sales").glob("*/cell=1-*-1")
    for path in cell_dir.glob("*.parquet"):
        path.rename(deployment.folder / path.name)

    deployment.land("paris", "b.csv", "1,2024-01-05,Sac,Sacs,12,1")
    bronze.run(deployment.start())
    totals_df = run_stream_to_completion(
        live.start_store_revenue, deployment
    ).live_store_monthly.read()
    assert format_rows(totals_df, "line_count", "revenue_eur") == ["2 17.00"]


def test_top_products_update_when_totals_increase_or_decrease(deployment):
    deployment.change(publish_changes=True)
    deliveries = [
        (
            ["1,2024-01-03,Lampe,Maison,90,1", "2,2024-01-03,Sac,Sacs,10,2"],
            "Sac",
            "Lampe",
        ),
        (["3,2024-02-03,Vase,Maison,100,1"], "Sac", "Vase"),
        (["4,2024-03-03,Vase,Maison,100,-1"], "Sac", "Lampe"),
    ]
    for index, (sales, top_by_quantity, top_by_revenue) in enumerate(deliveries):
        deployment.land("paris", f"{index}.csv", *sales)
        bronze.run(deployment.start())
        silver.run(deployment.start())
        leaderboard = run_stream_to_completion(
            partial(live.start_top_products, size=1), deployment
        ).live_top_products
        expected = [f"quantity {top_by_quantity}", f"revenue {top_by_revenue}"]
        assert format_rows(leaderboard.read(), "ranked_by", "product_name") == expected


@pytest.mark.parametrize("start", [live.start_top_products, live.start_revenue_windows])
def test_live_kpi_raises_when_change_feed_is_disabled(deployment, start):
    with pytest.raises(ValueError, match="turn publish_changes on"):
        start(deployment.start())


def test_batches_do_not_leak_checkpoints_or_staging_directories(spark, deployment):
    checkpoints_before = list_checkpoints(spark)
    for quantity in range(10):
        deployment.land(
            "paris", f"{quantity}.csv", f"1,2024-01-05,Sac,Sacs,10,{quantity}"
        )
        run_stream_to_completion(layers.start_bronze, deployment)
        run_stream_to_completion(live.start_store_revenue, deployment)

    assert list_checkpoints(spark) <= checkpoints_before
    assert not list(deployment.folder.rglob("_draft_*"))


def test_correction_retracts_previous_values_from_live_kpis(deployment):
    deployment.change(publish_changes=True)
    deliveries = {
        "a.csv": ["1,2024-01-03,Lampe,Maison,900,1", "2,2024-01-03,Sac,Sacs,10,1"],
        "b.csv": ["1,2024-01-03,Sac,Sacs,9,1"],
    }
    for file_name, sales in deliveries.items():
        deployment.land("paris", file_name, *sales)
        bronze.run(deployment.start())
        silver.run(deployment.start())
        run_stream_to_completion(live.start_top_products, deployment)
        warehouse = run_stream_to_completion(live.start_revenue_windows, deployment)

    top_products = format_rows(warehouse.live_top_products.read())
    assert top_products == ["quantity 1 Sac 19.00 2", "revenue 1 Sac 19.00 2"]
    windows_df = warehouse.live_revenue_windows.read()
    window_starts = ["2023-12-11", "2023-12-18", "2023-12-25", "2024-01-01"]
    expected = [f"{window_start} Sacs 19.00" for window_start in window_starts]
    assert (
        format_rows(windows_df, "window_start", "category", "revenue_eur") == expected
    )
    with pytest.raises(ValueError, match="kept by the batch job"):
        layers.start_silver(warehouse)
