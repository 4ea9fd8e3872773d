"""Deduplicate sales and compute the change sets for upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.dates import year_month
from retailflow.functions.money import line_amount
from retailflow.operators.joins import (
    null_safe_equal,
    materialise_lookup,
    with_join_hint,
)
from retailflow.operators.repeats import build_changed_key_filter
from retailflow.operators.sieve import BitmapFilter, build_sale_filter
from retailflow.runtime import (
    run_concurrently,
    durable,
    durable_columns,
    repartition_for_parallelism,
)
from retailflow.schemas import REPORTED_SALE, ROW_ID, SALE
from retailflow.settings import SALE_KEY, MergePolicy

# Deduplication keeps each sale's first line, sorted by these columns descending with nulls last.
PRECEDENCE_COLUMNS = (
    "ingested_at",
    "source_file",
    "sale_date",
    "quantity",
    "unit_price",
    "product_name",
    "category",
)
VALUE_COLUMNS = ("product_name", "category", "unit_price", "quantity")
# Keys with more stored rows than this are treated as hot keys and joined separately.
HOT_KEY_THRESHOLD = 10_000
# Flags inserts that are low-volume or no longer in input order.
STRAY_FLAG_COLUMN = "is_stray"


class ChangeSet(NamedTuple):
    """The changes a merge applies to a sales table.

    updates: stored rows with their new values, and their old values in the `previous` struct.
        Rows where `removed` is true are deleted. An upsert never deletes rows.
    inserts: rows to add. They may include STRAY_FLAG_COLUMN.
    """

    updates: DataFrame
    inserts: DataFrame


def has_complete_key(keys: Sequence[str] = SALE_KEY) -> Column:
    """Check that no key column is null. A line with an incomplete key counts as a separate sale."""
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def get_latest_per_key(lines: DataFrame, keys: Sequence[str] = SALE_KEY) -> DataFrame:
    """Return the latest line for each complete key, according to PRECEDENCE_COLUMNS.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles only one line
    per task.
    """
    order_by = [
        F.desc(name)
        for name in PRECEDENCE_COLUMNS
        if name in lines.columns and name not in keys
    ]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        lines.where(has_complete_key(keys))
        .withColumn("_rank", rank)
        .where("_rank = 1")
        .drop("_rank")
    )


def deduplicate_sales(lines: DataFrame, keys: Sequence[str] = SALE_KEY) -> DataFrame:
    """Keep the latest line per complete key and all null-key lines, adding STRAY_FLAG_COLUMN."""
    conflict_filter = _find_conflicting_keys(lines, lines.limit(0), keys)
    unordered_inserts = get_latest_per_key(
        conflict_filter.passing(lines), keys
    ).unionByName(lines.where(~has_complete_key(keys)))
    return _build_inserts(
        conflict_filter.failing(lines.where(has_complete_key(keys))), unordered_inserts
    )


def plan_merge(
    stored: DataFrame,
    lines: DataFrame,
    policy: MergePolicy,
    expect_repeats: bool = False,
) -> ChangeSet:
    """Compute the change set that upserts `lines` into `stored`.

    Only keys are shuffled to find lines that conflict with a stored or incoming row. The rest are
    inserted without a shuffle. Conflicts are resolved in one shuffle, keeping only rows that
    change the table. Null-key rows are excluded from it because they would form one hot key.
    Stored rows are counted per key, and updates to hot keys are repartitioned across all tasks,
    regardless of how well their identical rows compress.

    With `expect_repeats`, an extra shuffle of a few columns first filters out lines that are
    already stored unchanged. This is faster when most lines are, and does not alter the result.

    Updates and inserts can be written in either order: the inserts no longer depend on `stored`,
    and appending them to it does not alter the updates.
    """
    keys = list(policy.keys)
    is_key_complete = has_complete_key(policy.keys)
    unordered_inserts = lines.where(~is_key_complete)
    if policy.skip_known_keyless:
        unordered_inserts = _drop_already_stored(
            unordered_inserts, stored.where(~is_key_complete)
        )
    lines = lines.where(is_key_complete)
    stored = stored.where(is_key_complete)
    if expect_repeats:
        changed_key_filter = build_changed_key_filter(lines, stored, keys)
        lines = changed_key_filter.passing(lines)
        stored = changed_key_filter.passing(stored)

    conflict_filter = _find_conflicting_keys(lines, stored, keys)
    is_hot_key = F.col("copies") > HOT_KEY_THRESHOLD
    regular_key_filter = conflict_filter.where(~is_hot_key)
    hot_key_filter = conflict_filter.where(is_hot_key)
    latest_lines = _get_latest_lines(regular_key_filter.passing(lines), keys)
    stored_matches = regular_key_filter.passing(stored).hint("merge")
    joined, hot_word_count = run_concurrently(
        lines.sparkSession,
        lambda: durable_columns(
            _join_with_stored(latest_lines, stored_matches, policy, "left")
        ),
        hot_key_filter.words.count,
    )
    updates = _to_updates(joined.where("previous IS NOT NULL"))
    unmatched = joined.where("previous IS NULL").select("incoming.*", "*")
    unordered_inserts = unordered_inserts.unionByName(unmatched.select(*lines.columns))
    if hot_word_count:
        hot_key_changes = _plan_skewed_merge(
            hot_key_filter.passing(stored), hot_key_filter.passing(lines), policy
        )
        updates = updates.unionByName(hot_key_changes.updates)
        unordered_inserts = unordered_inserts.unionByName(hot_key_changes.inserts)
    return ChangeSet(
        updates, _build_inserts(conflict_filter.failing(lines), unordered_inserts)
    )


def _get_latest_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest line per key. Recomputing line_amount is cheaper than shuffling it."""
    latest_lines = get_latest_per_key(
        reorder_for_compression(lines.drop("line_amount")), keys
    )
    return latest_lines.withColumn("line_amount", line_amount()).select(*lines.columns)


def reorder_for_compression(sales: DataFrame) -> DataFrame:
    """Move columns that vary per sale to the end, so the rest compress as one repeated run."""
    varying_columns = _existing_columns(
        ["sale_date", "sale_id", "row_no", "line_amount", *reversed(VALUE_COLUMNS)],
        sales,
    )
    return sales.select(*sales.drop(*varying_columns).columns, *varying_columns)


def _find_conflicting_keys(
    lines: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> BitmapFilter:
    """Build a filter of duplicate or already stored incoming keys, with max stored `copies`."""
    all_keys = lines.selectExpr(*keys, "false AS is_stored").union(
        stored.selectExpr(*keys, "true")
    )
    key_counts = (
        all_keys.where(has_complete_key(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("total"), F.count_if("is_stored").alias("copies"))
    )
    return build_sale_filter(
        key_counts.where("total > greatest(copies, 1)"), F.max("copies").alias("copies")
    )


def _plan_skewed_merge(
    stored: DataFrame, lines: DataFrame, policy: MergePolicy
) -> ChangeSet:
    """Plan a hot-key merge, materialising the latest lines to allow a broadcast or skew join."""
    keys = list(policy.keys)
    stored_keys = stored.select(*keys, F.lit(True).alias("_held")).distinct()
    latest_lines = durable(
        get_latest_per_key(lines, keys).join(stored_keys.hint("merge"), keys, "left")
    )
    updates = build_updates(
        with_join_hint(latest_lines.where("_held").drop("_held")), stored, policy
    )
    inserts = latest_lines.where("_held IS NULL").drop("_held")
    return ChangeSet(
        repartition_for_parallelism(updates, *_existing_columns(["row_no"], updates)),
        inserts,
    )


def _build_inserts(
    ordered_inserts: DataFrame, unordered_inserts: DataFrame
) -> DataFrame:
    flagged = unordered_inserts.withColumn(STRAY_FLAG_COLUMN, F.lit(True))
    return ordered_inserts.withColumn(STRAY_FLAG_COLUMN, F.lit(False)).unionByName(
        flagged
    )


def build_updates(
    sales: DataFrame, stored: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Build an update for each stored row matching a key in `sales`, skipping unchanged rows."""
    return _to_updates(_join_with_stored(sales, stored, policy, "inner"))


def _join_with_stored(
    sales: DataFrame, stored: DataFrame, policy: MergePolicy, how: str
) -> DataFrame:
    """Join each `incoming` sale to the `previous` rows it replaces (null for a new sale)."""
    sale_struct = f"struct({', '.join(SALE.names)})"
    update_condition = "incoming != previous"
    if policy.newer_only:
        update_condition = f"{_struct_expression('incoming', PRECEDENCE_COLUMNS)} > {_struct_expression('previous', PRECEDENCE_COLUMNS)}"
    location_columns = _existing_columns([*ROW_ID.names, "cell"], stored)
    extra_columns = [name for name in sales.columns if name not in SALE.names]
    aliased_keys = [f"{key} AS _{key}" for key in policy.keys]
    incoming = sales.selectExpr(
        *aliased_keys, *extra_columns, f"{sale_struct} AS incoming"
    )
    join_conditions = [F.col(f"_{key}") == F.col(key) for key in policy.keys]
    joined = incoming.join(
        reorder_for_compression(stored.select(*location_columns, *SALE.names)),
        join_conditions,
        how,
    )
    previous_expr = f"if(sale_id IS NULL, NULL, {sale_struct}) AS previous"
    paired = joined.selectExpr(
        *extra_columns, "incoming", *location_columns, previous_expr
    )
    return paired.where(f"previous IS NULL OR {update_condition}")


def _to_updates(matched: DataFrame) -> DataFrame:
    other_columns = matched.drop("incoming", "previous").columns
    month = year_month("incoming.sale_date")
    removed_flag = F.lit(False).alias("removed")
    return matched.select("incoming.*", *other_columns, month, "previous", removed_flag)


def build_deletes(stored: DataFrame) -> DataFrame:
    """Build updates that mark the given stored rows for deletion."""
    return stored.withColumns(
        {"previous": F.struct(*SALE.names), "removed": F.lit(True)}
    )


def _existing_columns(names: Sequence[str], df: DataFrame) -> list[str]:
    return [name for name in names if name in df.columns]


def _struct_expression(struct_name: str, field_names: Sequence[str]) -> str:
    fields_sql = ", ".join(f"{struct_name}.{name}" for name in field_names)
    return f"struct({fields_sql})"


def _drop_already_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    join_keys = [*SALE_KEY, *VALUE_COLUMNS]
    existing = materialise_lookup(stored.select(*join_keys).distinct()).alias("known")
    return lines.alias("line").join(
        existing, null_safe_equal("line", "known", join_keys), "left_anti"
    )


def collapse_updates(updates: DataFrame) -> DataFrame:
    """Collapse updates from several merges into one net update per row, first state to last."""
    history_window = Window.partitionBy(*ROW_ID.names).orderBy("merge_id")
    net_updates = updates.withColumns(
        {
            "previous": F.first("previous").over(history_window),
            "_next": F.lead("merge_id").over(history_window),
        }
    )
    return net_updates.where("_next IS NULL").drop("_next")


def change_feed(changes: ChangeSet) -> DataFrame:
    """Convert a change set to insert, update_preimage, update_postimage and delete rows.

    Updates that change only the ingestion time or source file are omitted.
    """
    postimage_columns = ", ".join(REPORTED_SALE.names)
    preimage_columns = ", ".join(f"previous.{name}" for name in REPORTED_SALE.names)
    # Avoid a filter: over this many columns, Spark's constraint inference becomes too expensive.
    change_rows_expr = f"""inline(CASE
        WHEN removed THEN array(struct('delete' AS change_type, {preimage_columns}))
        WHEN struct({preimage_columns}) != struct({postimage_columns}) THEN array(
            struct('update_preimage' AS change_type, {preimage_columns}),
            struct('update_postimage' AS change_type, {postimage_columns})) END)"""
    inserts = changes.inserts.selectExpr(
        "'insert' AS change_type", *REPORTED_SALE.names
    )
    return inserts.union(changes.updates.selectExpr(change_rows_expr))
