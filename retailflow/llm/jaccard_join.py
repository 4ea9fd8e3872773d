"""An exact Jaccard self-join with adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Shingles are sorted by ascending frequency. A set of n shingles must share ceil(t * n) of them with
any set that it links to, so two linked sets share at least m of their first n - ceil(t * n) + m
shingles, for any m. A larger m costs more lookups but leaves fewer candidate pairs to verify, and
each set uses the m with the lowest estimated cost. The steps are:

1. Prune documents whose shortest prefix contains only unshared shingles, as they cannot have a
   link. Deduplicate the remaining sets into one node per distinct set.
2. Sort each node's shingles and choose its prefix.
3. Group nodes with similar prefixes into blocks of bounded size, and join prefixes at block level.
   This avoids producing a row for every pair in a cluster of near-duplicates.
4. Form a tile from each pair of blocks with enough overlap. One task filters and verifies a tile.
5. Merge the tiles' spanning trees into connected components.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.jaccard_tiles import find_tile_links
from retailflow.llm.listing import LookupTable
from retailflow.llm.shingles import count_unshared, shingle_set
from retailflow.operators.components import connected_components
from retailflow.operators.joins import (
    with_join_hint,
    prepare_for_skew_join,
    with_group_totals,
)
from retailflow.operators.ordering import with_row_number
from retailflow.runtime import durable, releasing_scratch, repartition_for_parallelism

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_MATCHES = 8
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 18
# Cost of verifying one shingle of a candidate, relative to reading one posting list entry.
VERIFICATION_COST = 0.05


def find_jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each row of `docs`.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's set is its distinct
    shingles of `shingle_words` words, compared by 64-bit hash; a shorter text is one shingle. Two
    documents are linked if their Jaccard similarity is at least `threshold`, checked with integer
    arithmetic. `n_links` counts the other rows that a row links to, and `component_id` is the
    smallest doc_id in its connected component, including its own.

    A text that is null or has no words has an empty set and no links. Repeated rows count as
    duplicates of each other. Rows that share a doc_id are each compared by their own text. Null
    doc_ids sort last, so `component_id` is null only if every doc_id in the component is null.
    Other columns are ignored.
    """
    rows, components = _run_similarity_join(
        docs, shingle_words, threshold, count_links=True
    )
    return rows.join(components, "set_key", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component from `find_jaccard_components`.

    Rows are returned unchanged. Ties are broken by text hash, and all rows without words are kept.
    """
    rows, components = _run_similarity_join(
        docs, shingle_words, threshold, count_links=False
    )
    is_leader = F.expr("doc_id <=> leader.doc_id AND text_hash = leader.text_hash")
    members = rows.join(components.where("group_rows > 1"), "set_key").select(
        F.col("doc_id").alias("member_id"), "text_hash", is_leader.alias("leads")
    )
    member_lookup = LookupTable(durable(members.distinct()), "member_id", "text_hash")
    join_keys = ["doc_id", "own_hash"]
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text"), F.struct("*")
    )
    keyed_docs = keyed_docs.toDF(*join_keys, "row")
    candidates = member_lookup.candidates(keyed_docs, *join_keys)
    join_condition = F.expr("doc_id <=> member_id AND own_hash = text_hash")
    leaders = candidates.join(
        member_lookup.rows.where("leads"), join_condition, "left_semi"
    )
    return (
        candidates.join(member_lookup.rows, join_condition, "left_anti")
        .unionByName(leaders.dropDuplicates(join_keys))
        .unionByName(member_lookup.others(keyed_docs, *join_keys))
        .select("row.*")
    )


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set_key and the component of every candidate set.

    Only these two narrow tables remain in shared storage; materialised shingles are deleted.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = durable(_summarise_shingle_sets(texts, shingle_words, with_shingles=False))
    with releasing_scratch() as persist_result:
        sets = durable(_find_candidate_sets(texts, rows, shingle_words, ratio))
        components = persist_result(
            _assign_components(sets, _find_links(sets, ratio, count_links))
        )
    return rows, with_join_hint(components)


def _find_links(sets: DataFrame, ratio: Fraction, count_links: bool) -> DataFrame:
    """Return materialised rows of a `node`, a connected `root` and a partial `links` count."""
    prefixed_sets = durable(compute_adaptive_prefixes(sets, ratio))
    # Sets within half the allowed distance of one pivot all link to each other, by the triangle
    # inequality. If links are not counted, they only need to link to the pivot.
    blocks, core_members = _blocks(
        prefixed_sets, (1 + ratio) / 2 if count_links else ratio
    )
    core_links = with_group_totals(
        core_members, ["core"], F.sum("copies").alias("core_rows")
    ).select("node", F.col("core").alias("root"), F.expr("core_rows - copies AS links"))
    return durable(_verify_candidates(blocks, ratio).unionByName(core_links))


def _summarise_shingle_sets(
    texts: DataFrame, shingle_words: int, with_shingles: bool
) -> DataFrame:
    set_summary = shingle_set(shingle_words, with_shingles).alias("set")
    return texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), set_summary
    ).select("doc_id", "text_hash", "set.*")


def _min_overlap(ratio: Fraction) -> Column:
    return F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _find_candidate_sets(
    texts: DataFrame, rows: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to have a link, each with a node id."""
    total_shingles = rows.select(F.sum("size")).first()[0] or 0
    # Unshared counts are summed per doc_id, so they cannot be used to prune rows with duplicate ids.
    candidate_ids = (
        rows.where("size > 0")
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), F.count("*").alias("bearers"))
        .join(count_unshared(texts, shingle_words, total_shingles), "doc_id", "left")
        .where(
            F.expr("bearers > 1")
            | (F.expr("size - nvl(unshared, 0)") >= _min_overlap(ratio))
        )
        .select(F.col("doc_id").alias("linkable_id"))
    )
    id_lookup = LookupTable(durable(candidate_ids), "linkable_id")
    join_condition = F.expr("doc_id <=> linkable_id")
    candidate_texts = id_lookup.candidates(texts, "doc_id").join(
        id_lookup.rows, join_condition, "left_semi"
    )
    return (
        _summarise_shingle_sets(candidate_texts, shingle_words, with_shingles=True)
        .where("size > 0")
        .groupBy("set_key", "size")
        .agg(
            F.expr(
                "min(struct(doc_id IS NULL AS nameless, doc_id, text_hash)) AS first_row"
            ),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def compute_adaptive_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Sort the shingles of distinct sets (node, size, copies, shingles) and choose each prefix.

    `shingles` keeps only those shared with another set, rarest first, with frequencies bucketed by
    power of two. The first `prefix_length` form the prefix, of which a candidate must share at
    least `matches`. Sets with too few shared shingles for any link are dropped.

    If the prefix for m matches reads r posting list entries, it yields at most r / m candidates,
    and no more than the shortest prefix does. The m that minimises the combined read and
    verification cost is chosen. `family` is a blocking key: a shingle on which near-duplicates tend
    to agree.
    """
    node_shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg((F.count("*") - 1).alias("others"))
        .where("others > 0")
    )
    entry_expr = "struct(int(log2(others + 1)) AS level, shingle, others)"
    sorted_shingles = (
        repartition_for_parallelism(
            node_shingles.join(
                prepare_for_skew_join(shared_shingles).hint("merge"), "shingle"
            ),
            "node",
        )
        .groupBy("node")
        .agg(F.expr(f"sort_array(collect_list({entry_expr})) AS ordered"))
    )

    def build_posting_count_expr(start: str, length: str) -> str:
        return f"aggregate(slice(ordered, {start}, {length}), 0D, (sum, next) -> sum + next.others)"

    read_cost = f"(shortest_read + {build_posting_count_expr('shortest + 1', 'm - 1')})"
    total_cost = f"{read_cost} + {VERIFICATION_COST} * size * least(shortest_read, {read_cost} / m)"
    prefix_costs = f"transform(sequence(1, int(least(needed, {MAX_MATCHES}))), m -> struct({total_cost}, m))"
    return (
        sorted_shingles.join(sets.select("node", "size", "copies"), "node")
        .withColumn("needed", _min_overlap(ratio))
        .withColumn("shortest", F.expr("int(size(ordered) - needed + 1)"))
        .where("shortest > 0")
        .withColumn("shortest_read", F.expr(build_posting_count_expr("1", "shortest")))
        .withColumn("matches", F.expr(f"array_min({prefix_costs}).m"))
        .selectExpr(
            "node",
            "size",
            "copies",
            "matches",
            "shortest + matches - 1 AS prefix_length",
            "ordered.shingle AS shingles",
            "ordered[array_position(ordered.level, ordered[shortest - 1].level) - 1].shingle"
            " AS family",
            "struct(size(ordered) / size, shortest_read, node) AS typicality",
        )
    )


def _blocks(
    prefixed_sets: DataFrame, core_ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Assign each set a `block` and a `core`, and return (all sets, core members only).

    Each family forms one block unless it is oversized. In that case its most typical set is the
    pivot, and sets with a similarity of at least `core_ratio` to it form a core, identified by the
    pivot's node id. Members of a core need no pairwise comparison. The core and the remaining sets
    are hash-partitioned into separate blocks.
    """
    set_weight = F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    n_blocks = F.ceil(F.sum(set_weight) / BLOCK_SHINGLES).alias("parts")
    large_families = durable(
        prefixed_sets.groupBy("family")
        .agg(n_blocks)
        .where("parts > 1")
        .select("family")
    )
    unsplit_blocks = prefixed_sets.withColumns(
        {"block": F.col("family"), "core": F.lit(None).cast("long")}
    )
    if not large_families.count():
        return unsplit_blocks, unsplit_blocks.limit(0)

    large_families = with_join_hint(large_families)
    pivot = F.max_by(F.struct("node", "size", "shingles"), "typicality").alias("pivot")
    is_near_pivot = (
        f"overlap * {core_ratio.denominator}L"
        f" >= (size + pivot.size - overlap) * {core_ratio.numerator}"
    )
    large_family_sets = durable(
        with_group_totals(
            prefixed_sets.join(large_families, "family", "left_semi"), ["family"], pivot
        )
        .withColumn("overlap", F.size(F.array_intersect("shingles", "pivot.shingles")))
        .withColumn("inside", F.expr(f"node = pivot.node OR {is_near_pivot}"))
        .withColumn("core", F.when(F.col("inside"), F.col("pivot.node")))
        .drop("pivot")
    )
    split_blocks = with_group_totals(
        large_family_sets, ["family", "inside"], n_blocks
    ).withColumn(
        "block", F.xxhash64("family", "inside", F.pmod(F.xxhash64("node"), "parts"))
    )
    blocks = unsplit_blocks.join(large_families, "family", "left_anti").unionByName(
        split_blocks.select(unsplit_blocks.columns)
    )
    return durable(blocks), large_family_sets.where("inside").select(
        "node", "core", "copies"
    )


def _tiles(blocks: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the block pairs (first, second) that may contain a link, including self-pairs.

    `crowd` is the maximum number of sets across the two blocks that share one prefix shingle.
    """
    min_aggs = [F.min("matches").alias("matches"), F.min("size").alias("smallest")]
    inverted_index = (
        blocks.withColumn(
            "shingle", F.explode(F.slice("shingles", 1, F.col("prefix_length")))
        )
        .groupBy("shingle", "block", "core")
        .agg(*min_aggs, F.max("size").alias("largest"), F.count("*").alias("holders"))
    )
    join_condition = f"""
        a.shingle = b.shingle
        AND (a.block < b.block OR a.block = b.block AND a.holders > 1)
        AND (a.core = b.core) IS NOT TRUE
        AND a.largest * {ratio.denominator} >= b.smallest * {ratio.numerator}
        AND b.largest * {ratio.denominator} >= a.smallest * {ratio.numerator}
    """
    return (
        inverted_index.alias("a")
        .join(inverted_index.alias("b").hint("merge"), F.expr(join_condition))
        .groupBy(F.col("a.block").alias("first"), F.col("b.block").alias("second"))
        .agg(
            F.expr("count(*) >= min(least(a.matches, b.matches)) AS enough"),
            F.expr("max(a.holders + b.holders) AS crowd"),
        )
        .where("enough")
        .drop("enough")
    )


def _verify_candidates(blocks: DataFrame, ratio: Fraction) -> DataFrame:
    """Assign tiles to tasks round-robin, by descending `crowd`, and find each tile's links."""
    tiles = with_row_number(
        _tiles(blocks, ratio), [F.desc("crowd"), "first", "second"], "tile"
    )
    tile_blocks = tiles.selectExpr(
        "tile", "explode(array_distinct(array(first, second))) AS block"
    )
    members = blocks.drop("family", "typicality", "core").hint("merge")
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tile_blocks.join(members, "block")
        .withColumn("task", (F.col("tile") % n_partitions).cast("int"))
        .repartitionById(n_partitions, "task")
        .groupBy("task", "tile")
        .applyInArrow(
            lambda tile: find_tile_links(tile, ratio),
            "node long, root long, links long",
        )
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set_key's `n_links` and its component's `leader` and row count (`group_rows`)."""
    edges = links.where("node != root").selectExpr("node AS a", "root AS b").distinct()
    labelled_sets = (
        sets.select("node", "set_key", "first_row", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_aggs = F.min("first_row").alias("leader"), F.sum("copies").alias(
        "group_rows"
    )
    return with_group_totals(
        durable(labelled_sets), ["component"], *component_aggs
    ).selectExpr(
        "set_key", "leader", "group_rows", "nvl(links, 0) + copies - 1 AS n_links"
    )
