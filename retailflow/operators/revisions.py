"""Plan changes to stored sales when previously merged lines are withdrawn or repaired.

Both functions compare the stored rows with the current source lines, so they are idempotent:
once applied, they plan no further changes. Only the affected sales are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import materialise_lookup
from retailflow.operators.merge import (
    STRAY_FLAG_COLUMN,
    ChangeSet,
    has_complete_key,
    plan_merge,
    build_deletes,
    build_updates,
    get_latest_per_key,
)
from retailflow.runtime import durable
from retailflow.settings import MergePolicy

# Identifies keyless lines. Uses the store's source labels, which catalogue changes do not affect.
_LINE_IDENTITY_EXPR = """struct(
    store_id, source_file, ingested_at, sale_id, sale_date, unit_price, quantity,
    coalesce(source_name, product_name) AS name, coalesce(source_category, category) AS category)"""


def plan_withdrawal(
    affected: DataFrame,
    lines: DataFrame,
    earlier_versions: DataFrame,
    keys: Sequence[str],
) -> ChangeSet:
    """Plan an update of each `affected` row to its sale's latest remaining line, or a delete.

    A sale with no remaining line reverts to the latest of its `earlier_versions`. This restores
    imported sales that never had a source line.
    """
    keys, has_key = list(keys), has_complete_key(keys)
    affected_keys = materialise_lookup(affected.where(has_key).select(*keys).distinct())
    from_lines = materialise_lookup(
        get_latest_per_key(
            lines.where(has_key).join(affected_keys, keys, "left_semi"), keys
        )
    )
    history = earlier_versions.join(affected_keys, keys, "left_semi")
    from_history = get_latest_per_key(history.join(from_lines, keys, "left_anti"), keys)
    restored = materialise_lookup(from_lines.unionByName(from_history))
    to_delete = affected.where(has_key).join(restored, keys, "left_anti")
    to_delete = to_delete.unionByName(affected.where(~has_key))
    updates = build_updates(restored, affected, MergePolicy(tuple(keys)))
    return ChangeSet(
        updates.unionByName(build_deletes(to_delete)), inserts=lines.limit(0)
    )


def plan_repair(
    stored: DataFrame, lines: DataFrame, repaired: DataFrame, keys: Sequence[str]
) -> ChangeSet:
    """Plan the changes that reconcile `stored` with all `lines` after some have been repaired.

    `repaired` holds both the old and new versions of those lines. Their keys are merged again.
    Keyless rows cannot be matched one to one, so if a line's stored and expected row counts
    differ, all of its stored copies are replaced.
    """
    keys, has_key, identity = (
        list(keys),
        has_complete_key(keys),
        F.expr(_LINE_IDENTITY_EXPR).alias("identity"),
    )
    repaired = durable(repaired)
    repaired_keys = materialise_lookup(repaired.where(has_key).select(*keys).distinct())
    candidates = lines.where(has_key).join(repaired_keys, keys, "left_semi")
    updates, inserts = plan_merge(stored, durable(candidates), MergePolicy(tuple(keys)))

    repaired_identities = materialise_lookup(
        repaired.where(~has_key).select(identity).distinct()
    )
    actual, expected = (
        durable(
            df.where(~has_key)
            .select("*", identity)
            .join(repaired_identities, "identity", "left_semi")
        )
        for df in (stored, lines)
    )
    count_deltas = actual.selectExpr("identity", "-1 AS n").union(
        expected.selectExpr("identity", "1 AS n")
    )
    mismatched = materialise_lookup(
        count_deltas.groupBy("identity").agg(F.sum("n").alias("n")).where("n != 0")
    )
    to_delete, to_insert = (
        df.join(mismatched, "identity", "left_semi").drop("identity")
        for df in (actual, expected)
    )
    inserts = inserts.drop(STRAY_FLAG_COLUMN).unionByName(to_insert)
    return ChangeSet(updates.unionByName(build_deletes(to_delete)), inserts)
