"""Parse the lines of landed files into records and rejected lines.

Lines always have store_id, file_name and line_text. Lines from an export already have a line_no;
lines scanned from the landing folders are numbered here.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import csv_text
from retailflow.functions.parsing import read_long
from retailflow.operators.joins import materialise_lookup, with_join_hint
from retailflow.runtime import durable
from retailflow.schemas import RECORD
from retailflow.settings import Dialect, Store

FILE_KEY = ["store_id", "file_name"]
RECORD_FIELD_COUNT = len(RECORD)
_SPLIT_KEY = [*FILE_KEY, "split_start"]


class InspectedFiles(NamedTuple):
    """The result of locating and validating each file's header (its first non-blank line).

    files: one row per file, with header_ok, record_count and doubtful_start. The latter is the
        scan_no of the first line if a leading byte-order mark would change the validation result.
    lines: the non-blank lines, each with its line_no and field_count, and with its file's
        header_no and header_ok.
    """

    files: DataFrame
    lines: DataFrame

    def body(self) -> DataFrame:
        """Return the lines after each file's header."""
        return self.lines.where("line_no > header_no")


def has_csv_suffix() -> Column:
    """Check whether file_name ends in .csv, ignoring case."""
    return F.lower("file_name").endswith(".csv")


def is_selected(stores: Sequence[Store]) -> Column:
    """Check whether a file should be loaded: a CSV file directly in a configured store's folder."""
    is_known_store = F.col("store_id").isin([store.store_id for store in stores])
    return is_known_store & ~F.col("file_name").contains("/") & has_csv_suffix()


def count_lines(lines: DataFrame) -> DataFrame:
    """Count the non-blank lines in each file."""
    is_non_blank = csv_text.has_content(F.col("line_text"))
    return lines.groupBy(*FILE_KEY).agg(F.count_if(is_non_blank).alias("line_count"))


def discover_files(lines: DataFrame, stores: Sequence[Store]) -> DataFrame:
    """List each file with its non-blank line count and whether it is selected for loading."""
    return count_lines(lines).select(
        *FILE_KEY, is_selected(stores).alias("selected"), "line_count"
    )


def inspect_lines(lines: DataFrame, stores: Sequence[Store]) -> InspectedFiles:
    """Locate the headers of the selected files in lines that already have a line_no."""
    single_split_columns = {"split_start": F.lit(0), "scan_no": F.col("line_no")}
    selected = with_field_count(lines.where(is_selected(stores)))
    return _inspect_files(selected.withColumns(single_split_columns), stores, F.lit(0))


def with_field_count(lines: DataFrame) -> DataFrame:
    """Add field_count, which is used to accept or reject a line."""
    return lines.withColumn("field_count", csv_text.field_count(F.col("line_text")))


def with_bom_restored(scanned: DataFrame, scan_numbers: Sequence[int]) -> DataFrame:
    """Restore the byte-order mark, which the text reader strips, on the given first lines."""
    text_with_bom = F.concat(F.lit(csv_text.BYTE_ORDER_MARK), "line_text")
    text = F.when(F.col("scan_no").isin(scan_numbers), text_with_bom).otherwise(
        F.col("line_text")
    )
    return scanned.withColumn("line_text", text)


def inspect_scan(scanned: DataFrame, stores: Sequence[Store]) -> InspectedFiles:
    """Locate headers and number the scanned lines. Apply `with_field_count` first."""
    running_line_count = F.sum("size").over(
        Window.partitionBy(*FILE_KEY).orderBy("split_start")
    )
    return _inspect_files(scanned, stores, running_line_count - F.col("last"))


def _inspect_files(
    scanned: DataFrame, stores: Sequence[Store], offset: Column
) -> InspectedFiles:
    """Inspect files in one pass, shuffling only one row per split. line_no = scan_no + `offset`."""
    text = F.col("line_text")
    scan_no = F.col("scan_no")
    file_window = Window.partitionBy(*FILE_KEY)
    is_non_blank = csv_text.has_content(text)
    is_expected_header = _resolve_by_dialect(
        stores, lambda dialect: csv_text.is_header(text, dialect.header)
    )
    header_no = F.expr("min(first_filled + shift)").over(file_window)
    header_ok = F.expr("min(first_expected + shift)").over(file_window) == header_no
    is_bom_sensitive = ~is_non_blank | text.startswith(csv_text.BYTE_ORDER_MARK)
    bom_sensitive_start = F.expr(
        "min(if(first_doubtful + shift = 1, first_doubtful, NULL))"
    ).over(file_window)
    splits = durable(
        scanned.groupBy(*_SPLIT_KEY)
        .agg(
            F.count("*").alias("size"),
            F.max(scan_no).alias("last"),
            F.count_if(is_non_blank).alias("filled"),
            F.min(F.when(is_non_blank, scan_no)).alias("first_filled"),
            F.min(F.when(is_expected_header, scan_no)).alias("first_expected"),
            F.min(F.when(is_bom_sensitive, scan_no)).alias("first_doubtful"),
        )
        .withColumn("shift", offset)
        .select(
            *_SPLIT_KEY,
            "shift",
            header_no.alias("header_no"),
            header_ok.eqNullSafe(True).alias("header_ok"),
            F.greatest(F.sum("filled").over(file_window) - 1, F.lit(0)).alias(
                "record_count"
            ),
            bom_sensitive_start.alias("doubtful_start"),
        )
    )
    lines = scanned.where(is_non_blank).join(with_join_hint(splits), _SPLIT_KEY)
    line_no = (scan_no + F.col("shift")).alias("line_no")
    return InspectedFiles(
        splits.select(
            *FILE_KEY, "header_ok", "record_count", "doubtful_start"
        ).distinct(),
        lines.select(
            *FILE_KEY, line_no, "line_text", "field_count", "header_no", "header_ok"
        ),
    )


def check_headers(inspected: InspectedFiles, stores: Sequence[Store]) -> DataFrame:
    """Report the header validation status of each file.

    status is ok, reordered, wrong_columns or empty. For a rejected file, `positions` holds the
    1-based position of each expected column, or 0 if it is missing.
    """
    header = F.col("header")
    expected = F.col("expected")
    rejected_headers = inspected.lines.where(
        "NOT header_ok AND line_no = header_no"
    ).select(*FILE_KEY, csv_text.parse_header(F.col("line_text")).alias("header"))
    status = (
        F.when(F.col("header_ok"), "ok")
        .when(header.isNull(), "empty")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .otherwise("wrong_columns")
    )
    missing_columns = F.array_join(
        F.coalesce(F.array_except(expected, header), expected), ","
    )
    return (
        inspected.files.join(rejected_headers, FILE_KEY, "left")
        .withColumn(
            "expected",
            _resolve_by_dialect(stores, lambda dialect: F.lit(list(dialect.header))),
        )
        .select(
            *FILE_KEY,
            status.alias("status"),
            F.when(F.col("header_ok"), "")
            .otherwise(missing_columns)
            .alias("missing_columns"),
            "record_count",
            F.array_size(header).alias("width"),
            (F.array_distinct(header) == header).alias("unambiguous"),
            F.expr(
                "transform(expected, name -> array_position(header, name)) AS positions"
            ),
        )
    )


def parse_accepted_records(inspected: InspectedFiles) -> DataFrame:
    """Parse the six-field lines of files with a valid header into six string columns."""
    valid_lines = inspected.body().where(
        F.col("header_ok") & (F.col("field_count") == RECORD_FIELD_COUNT)
    )
    record = csv_text.parse_record(F.col("line_text"), RECORD.names)
    return valid_lines.select(*FILE_KEY, record.alias("record")).select(
        *FILE_KEY, "record.*"
    )


def rejected_lines(inspected: InspectedFiles) -> DataFrame:
    """Return the non-blank data lines that `parse_accepted_records` excludes, with the reason."""
    has_bad_header = ~F.col("header_ok")
    field_count = F.col("field_count")
    reason = F.when(has_bad_header, "bad_header").when(
        field_count < RECORD_FIELD_COUNT, "too_few_fields"
    )
    return (
        inspected.body()
        .where(has_bad_header | (field_count != RECORD_FIELD_COUNT))
        .select(
            *FILE_KEY,
            "line_no",
            reason.otherwise("too_many_fields").alias("reason"),
            "line_text",
        )
    )


def find_recoverable_files(
    inspected: InspectedFiles, stores: Sequence[Store]
) -> DataFrame:
    """Find rejected files whose header has the sale ID and date, and no duplicate columns."""
    return (
        check_headers(inspected, stores)
        .where("unambiguous AND positions[0] > 0 AND positions[1] > 0")
        .select(*FILE_KEY, "width", "positions")
    )


def recovered_records(inspected: InspectedFiles, stores: Sequence[Store]) -> DataFrame:
    """Parse records from the files returned by `find_recoverable_files`.

    Fields are mapped by header name rather than position; missing fields are null.
    """
    layouts = find_recoverable_files(inspected, stores)
    fields = [
        csv_text.unquote(F.expr(f"get(fields, int(positions[{index}]) - 1)")).alias(
            name
        )
        for index, name in enumerate(RECORD.names)
    ]
    return (
        inspected.body()
        .where("NOT header_ok")
        .join(materialise_lookup(layouts), FILE_KEY)
        .withColumn("fields", csv_text.split_fields(F.col("line_text")))
        .where("size(fields) = width")
        .select(*FILE_KEY, *fields)
    )


def to_raw_rows(records: DataFrame) -> DataFrame:
    """Convert records to the raw table schema: a numeric sale ID, with other fields as strings."""
    id_column, *other_columns = records.columns[len(FILE_KEY) :]
    source_file = F.col("file_name").alias("source_file")
    return records.select(
        "store_id",
        source_file,
        read_long(F.col(id_column)).alias(id_column),
        *other_columns,
    )


def _resolve_by_dialect(
    stores: Sequence[Store], build_expr: Callable[[Dialect], Column]
) -> Column:
    branches = []
    for dialect in dict.fromkeys(store.dialect for store in stores):
        store_ids = [store.store_id for store in stores if store.dialect == dialect]
        branches.append(F.when(F.col("store_id").isin(store_ids), build_expr(dialect)))
    return F.coalesce(*branches)
