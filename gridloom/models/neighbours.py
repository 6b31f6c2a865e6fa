"""Nearest-neighbour search across scenarios on the daily profiles of power series.

Each component's profiles are recursively partitioned around pivots until every *node* fits in a task.
All queries descend the resulting tree together using beam search, and are matched exactly within
the leaves they reach. The complexity is O(n log n). A component that fits in a single leaf
is searched exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridloom.analytics.points import POWER, get_points
from gridloom.functions.times import ceil_div
from gridloom.models.profiles import HOURS, distance
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize
from gridloom.scaling.tasks import register_pickle_by_value
from gridloom.scaling.windows import oversized_groups
from gridloom.schemas import INSTALLATION_KEY

register_pickle_by_value(__name__)

_NODE_KEYS = ["component", "node"]
_FAN_OUT = 16

# Keep tasks small: each profile is sorted once per pivot or child of its node.
_PROFILES_PER_TASK = 20_000

_MATCHES_SCHEMA = pa.schema(
    [
        ("scenario_id", pa.int64()),
        ("component", pa.string()),
        ("zone_name", pa.string()),
        ("other_scenario_id", pa.int64()),
        ("other_zone_name", pa.string()),
        ("distance", pa.float64()),
    ]
)


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute the hourly mean ``profile`` of each power series that has points in every hour of the day."""
    hourly_means = F.array(
        *[F.avg(F.when(F.col("hour") == hour, F.col("val"))) for hour in HOURS]
    )
    return (
        get_points(readings, POWER)
        .withColumn("hour", F.hour("ts"))
        .groupBy(*INSTALLATION_KEY)
        .agg(hourly_means.alias("profile"))
        .where(F.forall("profile", lambda mean: mean.isNotNull()))
    )


def find_similar_profiles(
    profiles: DataFrame, count: int = 5, leaf_size: int = 2_048, beam_width: int = 8
) -> DataFrame:
    """Find each profile's ``count`` approximate nearest neighbours with the same component in other scenarios.

    Reported distances are exact, and a larger ``beam_width`` improves recall. A query follows only branches
    that contain another scenario, so it always finds ``count`` profiles if that many exist.
    """
    if leaf_size < 2 * count or beam_width < count:
        raise ValueError(
            "leaf_size must be at least twice count, and branches at least count"
        )
    profiles = materialize(profiles.withColumn("node", F.lit("")), "profiles")
    candidates = materialize(_limit_duplicate_profiles(profiles, count), "candidates")
    queries = profiles.withColumn("gap", F.lit(0.0))
    while True:
        oversized_nodes = materialize(
            oversized_groups(candidates, _NODE_KEYS, leaf_size).select(*_NODE_KEYS),
            "crowded",
        )
        if oversized_nodes.isEmpty():
            break
        candidates = _split_nodes(candidates, oversized_nodes)
        queries = _descend(queries, candidates, beam_width)

    matches = _search_leaves(queries, candidates, count, leaf_size)
    nearest = _top_n_per_group(
        matches,
        INSTALLATION_KEY,
        ["distance", "other_scenario_id", "other_zone_name"],
        count,
    )
    return nearest.select(
        *INSTALLATION_KEY, "rank_no", "other_scenario_id", "other_zone_name", "distance"
    )


def _top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= count)


def _join_on_node(profiles: DataFrame, node_lookup: DataFrame) -> DataFrame:
    """Left-join materialized profiles to ``node_lookup``, bounding the number of installations per partition.

    A broadcast join preserves the partitioning, in which case Spark skips the second shuffle.
    """
    num_partitions = max(
        profiles.sparkSession.sparkContext.defaultParallelism,
        profiles.count() // _PROFILES_PER_TASK,
    )
    repartitioned = profiles.repartition(num_partitions, *INSTALLATION_KEY)
    node_counts = profiles.groupBy(*_NODE_KEYS).count()
    return lookup_join(
        repartitioned,
        node_lookup,
        _NODE_KEYS,
        "left",
        _PROFILES_PER_TASK,
        node_counts,
        num_partitions,
    ).repartition(num_partitions, *INSTALLATION_KEY)


def _limit_duplicate_profiles(profiles: DataFrame, count: int) -> DataFrame:
    """Cap duplicate profiles at the number any query can use, because pivots cannot separate them."""
    per_scenario = _top_n_per_group(
        profiles, ["component", "profile", "scenario_id"], ["zone_name"], count
    )
    capped = _top_n_per_group(
        per_scenario, ["component", "profile"], ["scenario_id", "zone_name"], 2 * count
    )
    return capped.drop("rank_no")


def _split_nodes(candidates: DataFrame, oversized_nodes: DataFrame) -> DataFrame:
    """Assign each candidate in an oversized node to its nearest pivot's child node, recording the ``parent``."""
    candidates = candidates.drop("parent")
    distinct_profiles = (
        lookup_join(candidates, oversized_nodes, _NODE_KEYS)
        .select(*_NODE_KEYS, "profile")
        .distinct()
    )
    pivots = _top_n_per_group(
        distinct_profiles,
        _NODE_KEYS,
        [F.xxhash64("node", "profile"), "profile"],
        _FAN_OUT,
    )
    pivots = materialize(pivots.withColumnRenamed("profile", "pivot"), "pivots")
    # A pivot is always assigned to its own child node, so every split makes progress.
    sort_key = F.struct(
        F.col("profile") != F.col("pivot"),
        distance(F.col("profile"), F.col("pivot")),
        "rank_no",
    )
    nearest = (
        _join_on_node(candidates, pivots)
        .groupBy(*candidates.columns)
        .agg(F.min_by("rank_no", sort_key).alias("pivot_no"))
    )
    reassigned = nearest.withColumns(
        {
            "parent": F.when(F.col("pivot_no").isNotNull(), F.col("node")),
            "node": F.concat_ws("/", "node", F.col("pivot_no").cast("string")),
        }
    )
    return materialize(reassigned.drop("pivot_no"), "candidates")


def _descend(queries: DataFrame, candidates: DataFrame, beam_width: int) -> DataFrame:
    """Expand each query's split nodes into their children, and keep its ``beam_width`` nearest nodes."""
    children = (
        candidates.dropna(subset="parent")
        .groupBy(
            "component", F.col("parent").alias("node"), F.col("node").alias("child")
        )
        .agg(
            F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS]).alias("centre"),
            F.when(
                F.min("scenario_id") == F.max("scenario_id"), F.min("scenario_id")
            ).alias("owner"),
        )
    )
    frontier = (
        _join_on_node(queries, materialize(children, "children"))
        .where(~F.col("owner").eqNullSafe(F.col("scenario_id")))
        .withColumn(
            "gap", F.coalesce(distance(F.col("profile"), F.col("centre")), "gap")
        )
        .withColumn("node", F.coalesce("child", "node"))
        .select(*queries.columns)
    )
    beam = _top_n_per_group(frontier, INSTALLATION_KEY, ["gap", "node"], beam_width)
    return materialize(beam.drop("rank_no"), "searches")


def _search_leaves(
    queries: DataFrame, candidates: DataFrame, count: int, queries_per_task: int
) -> DataFrame:
    """Run each leaf's queries. To limit skew, queries are salted and hot leaves are replicated for each salt."""
    salt_counts = queries.groupBy(*_NODE_KEYS).agg(
        ceil_div(F.count("*"), queries_per_task).alias("shares")
    )
    query_salt = F.pmod(F.xxhash64(*INSTALLATION_KEY), F.col("shares"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    grouped_queries, grouped_candidates = (
        lookup_join(df, salt_counts, _NODE_KEYS)
        .select(*INSTALLATION_KEY, "node", "profile", salt.alias("share_no"))
        .groupBy(*_NODE_KEYS, "share_no")
        for df, salt in [(queries, query_salt), (candidates, all_salts)]
    )

    def search_leaf(leaf_queries: pa.Table, leaf: pa.Table) -> pa.Table:
        return _nearest_in_leaf(leaf_queries, leaf, count)

    return grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_leaf, from_arrow_schema(_MATCHES_SCHEMA)
    )


def _nearest_in_leaf(queries: pa.Table, leaf: pa.Table, count: int) -> pa.Table:
    query_matrix, leaf_matrix = (
        pc.list_flatten(table["profile"]).to_numpy().reshape(table.num_rows, -1)
        for table in (queries, leaf)
    )
    # Centring keeps the matrix product numerically stable for profiles that lie close together.
    centre = np.median(leaf_matrix, axis=0)
    sort_keys = ((leaf_matrix - centre) ** 2).sum(axis=1) - 2 * (
        query_matrix - centre
    ) @ (leaf_matrix - centre).T
    is_same_scenario = (
        queries["scenario_id"].to_numpy()[:, None] == leaf["scenario_id"].to_numpy()
    )
    sort_keys[is_same_scenario] = np.nan

    k = min(count, leaf.num_rows)
    query_idx = np.repeat(np.arange(queries.num_rows), k)
    neighbour_idx = np.argpartition(sort_keys, k - 1, axis=1)[:, :k].ravel()
    is_other_scenario = ~is_same_scenario[query_idx, neighbour_idx]
    query_idx, neighbour_idx = (
        query_idx[is_other_scenario],
        neighbour_idx[is_other_scenario],
    )
    return pa.table(
        [
            *[
                queries[name].take(query_idx)
                for name in ("scenario_id", "component", "zone_name")
            ],
            *[leaf[name].take(neighbour_idx) for name in ("scenario_id", "zone_name")],
            np.linalg.norm(
                query_matrix[query_idx] - leaf_matrix[neighbour_idx], axis=1
            ),
        ],
        schema=_MATCHES_SCHEMA,
    )
