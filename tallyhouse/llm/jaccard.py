"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Two sets are linked if their similarity meets the threshold. Under a global shingle ordering, linked
sets must share a shingle in their prefixes. Sets with the same size and prefix pass the same
filters, so they are collapsed into a group. Group pairs are filtered first, then expanded to their
members and verified (Bouros, Ge and Mamoulis, VLDB 2012). Shingles unique to one set are treated as
the same placeholder, so many near-duplicates fall into one group.

A document's set holds its distinct shingles of ``width`` words, after lowercasing A to Z and
splitting on ASCII whitespace. A shorter text is a single shingle. A null or blank text has an empty
set and is never linked; neither is a null id or an id that maps to different sets. Duplicate rows
count once but are all returned. Only ``doc_id`` and ``text`` are read.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import evaluate_once
from tallyhouse.llm.shingles import build_shingle_sets
from tallyhouse.llm.tables import (
    Store,
    hint_shuffle_hash,
    scratch,
    get_shuffle_partitions,
    store,
    exclude_documents,
)
from tallyhouse.operators.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Set sizes are bucketed into bands that grow by this factor. Each shingle has one pivot per band.
PIVOT_SIZE_RATIO = 1.1
# Unlinked sets get another pivot pass only if the last one both accepted and rejected at least this
# many pairs. The prefix join finds the remaining links.
MIN_PIVOT_PAIRS = 200
MAX_PIVOT_PASSES = 4
# Groups that share a prefix shingle are compared in tiles of about this many pairs.
PAIRS_PER_TILE = 1_000_000


def find_jaccard_components(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and
    ``class_id`` (the lowest id with an identical set). The components are exact, but near-duplicate
    clusters aren't compared pairwise: each set is first verified against a few pivots, and the join
    then skips pairs that those links already connect.
    """
    limit = _threshold_as_fraction(width, threshold)
    with scratch(docs.sparkSession, "jaccard") as step:
        members, sets = build_shingle_sets(docs, width, limit, step)
        labelled = members.join(
            _compute_components(sets, limit, step), "class_id", "left"
        )
        component_id = F.coalesce("component", "class_id").alias("component_id")
        return store(
            labelled.select("doc_id", "n_shingles", component_id, "class_id"),
            "components",
        )


def find_jaccard_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping of documents to sets.

    ``links`` has class ids ``a`` < ``b`` and their ``similarity``; its row count can be quadratic in
    the size of a near-duplicate cluster. ``members`` has ``doc_id``, ``n_shingles`` and ``class_id``.
    """
    limit = _threshold_as_fraction(width, threshold)
    with scratch(docs.sparkSession, "jaccard") as step:
        members, sets = build_shingle_sets(docs, width, limit, step)
        unlabelled = _group_by_prefix(sets, limit).withColumn(
            "label", F.lit(None).cast("bigint")
        )
        links = _verify(
            _find_candidate_pairs(step(unlabelled, "groups"), limit, step), sets, limit
        )
        return store(links.select("a", "b", "similarity"), "links"), store(
            members, "members"
        )


def count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other ids each document links to, to ``members``.

    Both inputs come from ``find_jaccard_pairs``. Documents with identical sets are counted per
    class, without generating pairs. A document with no links gets 0.
    """
    class_sizes = members.groupBy("class_id").agg(F.count_distinct("doc_id").alias("n"))
    symmetric_links = links.select("a", "b").union(links.select("b", "a"))
    inter_class = symmetric_links.join(class_sizes.toDF("b", "n"), "b").select("a", "n")
    intra_class = class_sizes.withColumn("n", F.col("n") - 1)
    link_counts = (
        intra_class.union(inter_class)
        .groupBy("class_id")
        .agg(F.sum("n").alias("n_links"))
    )
    joined = members.join(link_counts, "class_id", "left")
    return joined.select(
        *members.columns, F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns."""
    components = find_jaccard_components(docs, width, threshold)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    return exclude_documents(docs, hint_shuffle_hash(duplicates))


def _compute_components(sets: DataFrame, limit: Fraction, step: Store) -> DataFrame:
    """Map each ``class_id`` to its ``component``, using pivot links first and then all other links."""
    grouped = _group_by_prefix(sets, limit)
    pivot_links = _find_pivot_links(grouped, sets, limit, step)
    labelled = step(
        grouped.join(_label_components(pivot_links), "id", "left"), "labelled-groups"
    )
    remaining_links = _verify(_find_candidate_pairs(labelled, limit, step), sets, limit)
    endpoints = [F.coalesce(f"{side}_label", side).alias(side) for side in ("a", "b")]
    return (
        labelled.select(
            F.col("id").alias("class_id"), F.coalesce("label", "id").alias("early")
        )
        .join(
            _label_components(remaining_links.select(*endpoints)).toDF("early", "late"),
            "early",
            "left",
        )
        .select("class_id", F.coalesce("late", "early").alias("component"))
    )


def _threshold_as_fraction(width: int, threshold: float) -> Fraction:
    """Validate the arguments and return the threshold as a fraction, so pairs exactly at it link."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_threshold(overlap: Column, size_sum: Column, limit: Fraction) -> Column:
    """Check whether two sets meet the threshold, given their overlap and the sum of their sizes."""
    return (
        overlap.cast("bigint") * limit.denominator
        >= (size_sum - overlap) * limit.numerator
    )


def _min_overlap(limit: Fraction) -> Column:
    """Return the minimum overlap that a set of this ``size`` needs to meet the threshold."""
    return F.expr(
        f"(size * {limit.numerator} + {limit.denominator - 1}) div {limit.denominator}"
    )


def _group_by_prefix(sets: DataFrame, limit: Fraction) -> DataFrame:
    """Replace each set with the shared shingles in its prefix and a ``group`` hash.

    ``own`` is the number of shingles unique to the set.
    """
    prefix_length = (F.size("shared") - _min_overlap(limit) + 1).cast("int")
    prefixes = sets.withColumns(
        {
            "own": F.col("size") - F.size("shared"),
            "prefix": F.slice("shared", 1, prefix_length),
        }
    )
    return prefixes.drop("shared").withColumn("group", F.xxhash64("size", "prefix"))


def _build_postings(groups: DataFrame, limit: Fraction) -> DataFrame:
    """Return one row per prefix ``shingle``, with the set's size from that position on as ``reach``."""
    shared_count = F.size("prefix") + _min_overlap(limit) - 1
    exploded = groups.select(
        "*", shared_count.alias("reach"), F.posexplode("prefix").alias("at", "shingle")
    )
    return exploded.withColumn("reach", F.col("reach") - F.col("at")).drop(
        "prefix", "at"
    )


def _join_postings(
    left: DataFrame, right: DataFrame, on: list[str], limit: Fraction
) -> DataFrame:
    """Join postings, aliased as ``x`` and ``y``, and apply the positional filter.

    A pair passes if it could meet the threshold with this as its first common shingle. This
    subsumes the size filter, because ``reach`` never exceeds ``size``.
    """
    max_overlap = F.least("x.reach", "y.reach")
    size_sum = F.col("x.size") + F.col("y.size")
    return (
        left.alias("x")
        .join(right.alias("y"), on)
        .filter(_meets_threshold(max_overlap, size_sum, limit))
    )


def _find_pivot_links(
    grouped: DataFrame, sets: DataFrame, limit: Fraction, step: Store
) -> DataFrame:
    """Return the verified links between sets and their pivots.

    A cluster may be assigned the pivot of a larger cluster that is similar but below the threshold.
    The next pass excludes the linked sets, so the smaller cluster gets its own pivot.
    """
    links_per_pass = []
    for pass_index in range(MAX_PIVOT_PASSES):
        pairs = step(_find_pivot_pairs(grouped, limit), f"pivot-pairs-{pass_index}")
        links = step(_verify(pairs, sets, limit), f"pivot-links-{pass_index}")
        links_per_pass.append(links)
        link_count = links.count()
        if min(link_count, pairs.count() - link_count) < MIN_PIVOT_PAIRS:
            break
        linked_ids = links.select(F.explode(F.array("a", "b")).alias("id"))
        grouped = grouped.join(linked_ids.distinct(), "id", "left_anti")
    return reduce(DataFrame.union, links_per_pass)


def _find_pivot_pairs(grouped: DataFrame, limit: Fraction) -> DataFrame:
    """Pair each set with its group's highest-centrality candidate pivot in each size band."""
    leader = F.max(F.struct("centrality", "id")).alias("leader")
    groups = grouped.groupBy("group", "size", "prefix").agg(leader)
    postings = _build_postings(
        groups.withColumn("band", F.floor(F.log(PIVOT_SIZE_RATIO, "size"))), limit
    )
    best_posting = F.max(F.struct("leader", "size", "reach")).alias("best")
    pivots = (
        postings.groupBy("shingle", "band")
        .agg(best_posting)
        .select("shingle", "band", "best.*")
    )
    group_pivots = (
        _join_postings(postings, pivots, ["shingle"], limit)
        .groupBy("x.group", "y.band")
        .agg(F.max("y.leader")["id"].alias("b"))
    )
    pairs = grouped.select("group", F.col("id").alias("a")).join(group_pivots, "group")
    return pairs.select("a", "b").filter(F.col("a") != F.col("b"))


def _find_candidate_pairs(
    labelled: DataFrame, limit: Fraction, step: Store
) -> DataFrame:
    """Return pairs ``a`` < ``b`` that pass the filters and don't share a non-null ``label``.

    For each shingle, only groups outside its most common label probe for matches. The cost of an
    already connected cluster is therefore linear in its size rather than quadratic.
    """
    postings = _build_postings(
        labelled.select("group", "label", "size", "prefix").distinct(), limit
    )
    labelled_count = F.when(F.col("label").isNotNull(), F.col("count"))
    minority_count = F.sum("count") - F.coalesce(F.max(labelled_count), F.lit(0))
    unresolved_shingles = (
        postings.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("label", labelled_count).alias("commonest"),
            minority_count.alias("outsiders"),
        )
        .filter(F.col("outsiders") > 0)
    )
    postings = step(
        postings.join(step(unresolved_shingles, "open-shingles"), "shingle"),
        "open-postings",
    )
    group_pairs = (
        _join_minority_postings(postings, limit)
        .filter(_labels_may_differ("x.label", "y.label"))
        .select(
            *[F.struct(f"{side}.group", f"{side}.label").alias(side) for side in "xy"]
        )
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
        .distinct()
    )

    member = F.struct("id", "label", "size", "own", "sketch")
    members = labelled.select(F.struct("group", "label"), member)
    pairs = group_pairs.join(members.toDF("x", "one"), "x").join(
        members.toDF("y", "other"), "y"
    )
    pairs = pairs.filter(
        (F.col("x") != F.col("y")) | (F.col("one.id") < F.col("other.id"))
    )
    pairs = pairs.filter(_passes_sketch_filter(F.col("one"), F.col("other"), limit))
    low = F.least("one", "other")
    high = F.greatest("one", "other")
    return pairs.select(low.id, high.id, low.label, high.label).toDF(
        "a", "b", "a_label", "b_label"
    )


def _join_minority_postings(postings: DataFrame, limit: Fraction) -> DataFrame:
    """Join the postings outside their shingle's most common label against all postings.

    Each shingle's postings are bucketed by set size, and a minority posting probes only buckets
    with a match under the ``_join_postings`` filter. This avoids comparing copies that are too
    heavily edited to link against every member of the original cluster.
    """
    tile_count = F.ceil(
        F.count("*") * F.least(F.max("outsiders") / PAIRS_PER_TILE, F.lit(1.0))
    )
    size_buckets = postings.groupBy("shingle", "size").agg(
        F.max("reach").alias("reach"), tile_count.alias("tiles")
    )
    minority_postings = postings.filter(_labels_may_differ("label", "commonest"))
    probe_side = _join_postings(
        minority_postings, size_buckets, ["shingle"], limit
    ).select(
        "shingle",
        *[f"x.{name}" for name in ("group", "label", "size", "reach")],
        F.col("y.size").alias("shelf"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )
    index_side = postings.join(
        size_buckets.drop("reach"), ["shingle", "size"]
    ).withColumns({"shelf": F.col("size"), "tile": F.pmod("group", "tiles")})
    # Tiles are small in bytes but compute-heavy, so Spark must not coalesce their partitions.
    on = ["shingle", "shelf", "tile"]
    n_partitions = get_shuffle_partitions(postings)
    return _join_postings(
        *[side.repartition(n_partitions, *on) for side in (probe_side, index_side)],
        on,
        limit,
    )


def _passes_sketch_filter(left: Column, right: Column, limit: Fraction) -> Column:
    """Compare sketches, rejecting only pairs that differ in too many shingles to meet the threshold."""
    bit_counts = F.zip_with(
        left.sketch, right.sketch, lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    min_diff = F.aggregate(
        bit_counts, left.own + right.own, lambda acc, count: acc + count
    )
    max_diff_ratio = (1 - limit) / (1 + limit)
    return (
        min_diff * max_diff_ratio.denominator
        <= (left.size + right.size) * max_diff_ratio.numerator
    )


def _labels_may_differ(left_col: str, right_col: str) -> Column:
    return F.coalesce(F.col(left_col) != F.col(right_col), F.lit(True))


def _verify(pairs: DataFrame, sets: DataFrame, limit: Fraction) -> DataFrame:
    """Compute each pair's exact Jaccard ``similarity`` and keep those that meet the threshold."""
    joined = pairs
    for side in ("a", "b"):
        side_sets = sets.select("id", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        joined = joined.join(side_sets, side)
    overlaps = joined.select(
        *pairs.columns,
        evaluate_once(F.size(F.array_intersect("a_shared", "b_shared"))).alias(
            "overlap"
        ),
        (F.col("a_size") + F.col("b_size")).alias("sizes"),
    )
    overlap = F.col("overlap")
    size_sum = F.col("sizes")
    links = overlaps.filter(_meets_threshold(overlap, size_sum, limit))
    return links.select(
        *pairs.columns, (overlap / (size_sum - overlap)).alias("similarity")
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked ``id`` with the lowest id in its connected component as its ``label``."""
    components = connected_components(links.select("a", "b"))
    return components.select(
        F.col("node").alias("id"), F.col("component").alias("label")
    )
