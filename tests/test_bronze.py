"""Tests for file ingestion and archiving. All files, including malformed ones, are synthetic."""

import pytest

from retailflow import Store
from retailflow.plans import archive, bronze, silver
from retailflow.queries.landing import read_raw_records
from retailflow.settings import ENGLISH, FRENCH
from retailflow.sources import text_files
from retailflow.sources.landing import StoreFile, split_into_batches
from retailflow.sources.tables import create_small_df
from tests.support import bag, format_rows

HEADER = ",".join(ENGLISH.header)
SALE_CSV_LINE = "1,2024-01-05,Bag,Bags,10,1"


def test_only_csv_files_with_valid_header_are_loaded_and_archived(deployment):
    for name in ("a.csv", "B.CSV", "c.txt", "d.csv.tmp", "old/e.csv"):
        deployment.land("tokyo", name, SALE_CSV_LINE)
    deployment.write(
        "landing/tokyo/windows.csv", f"\ufeff{HEADER}\r\n{SALE_CSV_LINE}\r\n"
    )
    deployment.write("landing/tokyo/swapped.csv", "Sale_Date,ID_Sale\n2024-01-05,7\n")
    deployment.write("landing/tokyo/nothing.csv", "")
    warehouse = deployment.start()
    bronze.run(warehouse)

    loaded = format_rows(read_raw_records(warehouse), "source_file", "quantity")
    assert loaded == ["B.CSV 1", "a.csv 1", "windows.csv 1"]
    assert deployment.files("archive/tokyo") == {"a.csv", "B.CSV", "windows.csv"}
    remaining_files = {"c.txt", "d.csv.tmp", "old/e.csv", "swapped.csv", "nothing.csv"}
    assert deployment.files("landing/tokyo") == remaining_files
    rejected = format_rows(
        warehouse.file_log.read().where("status != 'ok'"), "file_name", "status"
    )
    assert rejected == ["nothing.csv empty", "swapped.csv wrong_columns"]

    bronze.recover_refused(warehouse)
    recovered_df = warehouse.recovered_records.read()
    assert format_rows(recovered_df, "sale_id", "sale_date", "quantity") == [
        "7 2024-01-05 None"
    ]


def test_rejected_file_is_quarantined_once_and_loaded_when_fixed(deployment):
    deployment.write("landing/tokyo/a.csv", f"wrong,header\n{SALE_CSV_LINE}\n")
    bronze.run(deployment.start())
    bronze.run(deployment.start())
    deployment.land("tokyo", "a.csv", SALE_CSV_LINE)
    warehouse = deployment.start()
    bronze.run(warehouse)

    assert format_rows(warehouse.rejected_lines.read(), "line_no", "reason") == [
        "2 bad_header"
    ]
    assert read_raw_records(warehouse).count() == 1


def test_redelivered_file_is_loaded_without_overwriting_previous_version(deployment):
    for quantity in (1, 22):
        deployment.land("paris", "a.csv", f"1,2024-01-05,Sac,Sacs,10,{quantity}")
        bronze.run(deployment.start())

    raw_df = deployment.start().raw[deployment.settings.store("paris")].read()
    assert [row.quantite for row in raw_df.orderBy("ingested_at").collect()] == [
        "1",
        "22",
    ]
    current, previous = sorted(deployment.files("archive"))
    assert (
        (deployment.folder / "archive" / current).read_text("utf-8").endswith(",22\n")
    )
    assert (
        (deployment.folder / "archive" / previous).read_text("utf-8").endswith(",1\n")
    )


def test_line_numbers_are_continuous_across_input_splits(deployment, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 600, "spark.sql.files.openCostInBytes": 1}
    )
    body = [
        f"broken {n}" if n % 7 == 0 else f"{n},2024-01-05,Bag,Bags,10,1"
        for n in range(200)
    ]
    lines = [*[" " * 80] * 10, HEADER, *body, HEADER]
    deployment.write("landing/tokyo/long.csv", "\n".join(lines))
    warehouse = deployment.start()
    bronze.run(warehouse)

    malformed = {
        (line_no, line) for line_no, line in enumerate(lines, 1) if "broken" in line
    }
    assert (
        set(bag(warehouse.rejected_lines.read(), "line_no", "line_text")) == malformed
    )
    assert read_raw_records(warehouse).count() == len(body) - len(malformed) + 1


def test_files_with_hidden_or_special_character_names_are_loaded(deployment):
    names = {"_a.csv", ".b.csv", "c 10:30.csv", "d[1].csv", "d1.csv", "e%20+.csv"}
    for name in names:
        deployment.land("tokyo", name, SALE_CSV_LINE)
    bronze.run(deployment.start())

    assert format_rows(read_raw_records(deployment.start()), "source_file") == sorted(
        names
    )
    assert deployment.files("archive/tokyo") == names


def test_new_store_needs_only_settings_and_backlog_loads_in_batches(deployment):
    geneva = Store(
        "geneva", "Boutique Genève", "Genève", "Suisse", "CHF", FRENCH, "ch", "raw_ch"
    )
    deployment.change(stores=(geneva,), max_load_files=2)
    for name in ("c.csv", "a.csv", "b.csv"):
        deployment.land("geneva", name, SALE_CSV_LINE)
    bronze.run(deployment.start())

    raw_df = deployment.spark.table(f"{deployment.settings.bronze_namespace}.raw_ch")
    assert format_rows(raw_df, "source_file", "load_id") == [
        "a.csv 1",
        "b.csv 1",
        "c.csv 2",
    ]
    assert deployment.files("archive") == {"ch/a.csv", "ch/b.csv", "ch/c.csv"}


@pytest.mark.parametrize(
    "limit",
    [{}, {"max_load_files": 2}, {"max_load_bytes": 1}],
    ids=["none", "files", "bytes"],
)
def test_batch_limit_and_restart_do_not_affect_deduplication_or_ingestion_time(
    deployment, limit
):
    deployment.change(**limit)
    for age, (name, price) in enumerate(
        {"a.csv": 99, "b.csv": 50, "c.csv": 10}.items()
    ):
        deployment.land(
            "paris", name, f"1,2024-01-05,Sac,Sacs,{price},1", modified=9000 - age
        )
    bronze.run(deployment.start(), max_loads=1)
    silver.run(deployment.start())
    warehouse = deployment.start()
    bronze.run(warehouse)
    silver.run(warehouse)

    assert format_rows(warehouse.sales.rows.read(), "source_file", "unit_price") == [
        "c.csv 10.00"
    ]
    raw_df = warehouse.raw[deployment.settings.store("paris")].read()
    assert list(bag(raw_df, "ingested_at").values()) == [3]


def test_file_landed_during_interruption_belongs_to_later_run(deployment):
    deployment.change(max_load_files=1)
    for name in ("a.csv", "b.csv"):
        deployment.land("tokyo", name, SALE_CSV_LINE, modified=9000)
    bronze.run(deployment.start(), max_loads=1)
    deployment.land("tokyo", "a.csv", SALE_CSV_LINE)
    bronze.run(deployment.start())

    loads = deployment.start().file_log.read().orderBy("load_id").collect()
    assert [load.file_name for load in loads] == ["a.csv", "b.csv", "a.csv"]
    assert loads[0].ingested_at == loads[1].ingested_at < loads[2].ingested_at


def test_bom_only_first_line_is_invalid_header(deployment):
    for name in ("a.csv", "_a.csv"):
        deployment.write(
            f"landing/tokyo/{name}", f"\ufeff\n{HEADER}\n{SALE_CSV_LINE}\n"
        )
    warehouse = deployment.start()
    bronze.run(warehouse)

    assert read_raw_records(warehouse).count() == 0
    assert format_rows(warehouse.rejected_lines.read(), "line_no") == [
        "2",
        "2",
        "3",
        "3",
    ]
    assert deployment.files("landing/tokyo") == {"a.csv", "_a.csv"}


def test_file_left_under_temporary_name_after_crash_is_loaded(deployment):
    deployment.land(
        "tokyo", "being_read_by_retailflow/file-_a 10%3A30.csv", SALE_CSV_LINE
    )
    bronze.run(deployment.start())
    assert deployment.files("archive/tokyo") == {"_a 10:30.csv"}


def test_batches_include_every_file_in_name_order():
    sizes = {"d": 1, "a": 4, "c": 99, "b": 6, "e": 1, "f": 1, "g": 1}
    files = [StoreFile("tokyo", "", name, size, 0) for name, size in sizes.items()]
    batches = split_into_batches(files, max_files=3, max_bytes=10)
    assert ["".join(file.name for file in batch) for batch in batches] == [
        "ab",
        "c",
        "def",
        "g",
    ]


def test_restore_skips_existing_landing_files_and_is_idempotent(deployment):
    for path in ("tokyo/a.csv", "tokyo/b.csv", "tokyo/c.txt", "training/d.csv"):
        deployment.write(f"archive/{path}", "archived")
    deployment.write("landing/tokyo/b.csv", "landed since")

    first_outcomes = [entry.outcome for entry in archive.restore(deployment.start())]
    second_outcomes = [entry.outcome for entry in archive.restore(deployment.start())]
    assert first_outcomes == ["restored", "skipped", "ignored", "ignored"]
    assert second_outcomes == first_outcomes[1:]
    assert (deployment.folder / "landing/tokyo/a.csv").read_text() == "archived"
    assert (deployment.folder / "landing/tokyo/b.csv").read_text() == "landed since"


@pytest.mark.parametrize("step", [1, 10**12], ids=["dense", "sparse"])
def test_writes_one_part_file_per_task_regardless_of_line_numbering(
    spark, tmp_path, configure, monkeypatch, step
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    part_counts = []
    original_join = text_files._join_pieces

    def join_spy(session, plans):
        part_counts.extend(len(parts) for _, parts in plans)
        original_join(session, plans)

    monkeypatch.setattr(text_files, "_join_pieces", join_spy)
    lines = [("x/long.csv", i * step, f"line {i}") for i in range(1500, -10, -1)]
    schema = "path string, line_no bigint, line_text string"
    df = create_small_df(spark, [*lines, ("empty.csv", 1, None)], schema)

    assert text_files.write_text_files(df, str(tmp_path)) == ["empty.csv", "x/long.csv"]
    assert part_counts == [8]
    expected = [text for _, _, text in sorted(lines)]
    assert (tmp_path / "x/long.csv").read_text().splitlines() == expected
