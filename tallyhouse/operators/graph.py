"""Connected components of a graph given as a table of edges."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.plans.lookups import Lookup, lookup_join
from tallyhouse.plans.workspace import materialize, new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """For each ``node`` linked to another, the lowest node of its ``component`` and its ``size``.

    ``edges`` has the non-null integer columns ``a`` and ``b``. The method is randomised contraction
    (Bögeholz, Brand and Todor, ICDE 2020): every node merges into its neighbour of lowest hash,
    which shrinks any graph by a constant factor on average. So a chain of n nodes takes about
    log n steps, where passing labels along it would take n, and the edges never grow in number.
    """
    folder = new_work_dir(edges.sparkSession, "components")
    merges: list[Lookup] = []
    remaining, count = _checkpoint_edges(edges, f"{folder}/0")
    while count:
        step = len(merges) + 1
        merges.append(Lookup(_choose_targets(remaining, seed=step)))
        for end in ("a", "b"):
            remaining = lookup_join(remaining, merges[-1], {end: "node"})
            remaining = remaining.withColumn(end, F.col("target")).drop("target")
        remaining, count = _checkpoint_edges(remaining, f"{folder}/{step}")

    labels = materialize(
        _compose_merges(merges) if merges else _choose_targets(remaining, seed=0)
    )
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["target"]).drop("target")


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, which of itself and its neighbours has the lowest hash."""
    ranked = [
        F.struct(F.xxhash64(F.lit(seed), end).alias("hash"), F.col(end).alias("id"))
        for end in ("a", "b")
    ]
    ends = F.explode(F.array("a", "b"))
    offers = edges.select(ends.alias("node"), F.least(*ranked).alias("best"))
    return offers.groupBy("node").agg(F.min_by("best.id", "best.hash").alias("target"))


def _compose_merges(merges: list[Lookup]) -> DataFrame:
    """Where each node of the first step ends up after the last.

    Going backwards, every join that needs a shuffle is only as large as its own step. The last
    steps are small enough to broadcast, and are simply applied one after the other.
    """
    onward: list[Lookup] = []
    for step in reversed(merges[1:]):
        if step.fits_broadcast:
            onward.insert(0, step)
        else:
            onward = [Lookup(reduce(_propagate_labels, onward, step.rows))]
    return reduce(_propagate_labels, onward, merges[0].rows)


def _propagate_labels(labels: DataFrame, later: Lookup) -> DataFrame:
    """Move each node's target on to where that went later, if it went anywhere."""
    joined = lookup_join(labels.toDF("node", "via"), later, {"via": "node"}, "left")
    return joined.select("node", F.coalesce("target", "via").alias("target"))


def _checkpoint_edges(edges: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the distinct edges between different nodes, and count them.

    Files reset the planner's size estimate, which through checkpoints would be multiplied by every
    step's joins until working it out took longer than the job.
    """
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct = ordered.filter(F.col("a") != F.col("b")).distinct()
    written = Observation()
    distinct.observe(written, F.count("*").alias("edges")).write.parquet(path)
    return (
        edges.sparkSession.read.schema(distinct.schema).parquet(path),
        written.get["edges"],
    )
