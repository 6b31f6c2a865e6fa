"""Size-aware join and partitioning strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.times import ceil_div
from gridloom.scaling import ROWS_PER_TASK
from gridloom.scaling.scratch import materialize

# Keys are hashed into this many slots, each with the salt count that its hottest key needs. This salts
# every hot key while capping the salt table at 2 MB, regardless of the number of hot keys.
_SALT_SLOTS = 1 << 17

# Number of 64-bit words (4 MB) in the Bloom filter that keeps unmatched rows out of the shuffle.
_BLOOM_FILTER_WORDS = 1 << 19

# A stream cannot be counted in advance, so all its keys use this fixed number of salts.
_STREAM_SALTS = 16

# Approximate ratio of in-memory size to compressed file size, on which size estimates are based.
_DECOMPRESSION_FACTOR = 5

# Below one full split per core, an input has too few row groups to be distributed evenly.
_EVEN_SPLIT_BYTES = 128 * 1024 * 1024

# Facts expand to roughly 30 times their stored size during a sort or aggregation.
_FACT_BYTES_PER_TASK = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on the file sizes of the input tables."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows``, once unpacked, is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _DECOMPRESSION_FACTOR * estimated_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    key_counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large ``df`` to a lookup table with few rows per key, such as one per file or scenario.

    Lookup tables grow with the data, so ``lookup_df`` is broadcast only if its estimated size is small.
    Otherwise a shuffle join is used: each hot key is salted in proportion to its row count, and only the
    lookup rows for salted keys are replicated. ``how`` is ``inner`` or a ``left`` join type.
    Detecting hot keys takes a pass over ``df``, unless ``key_counts`` gives an approximate ``count`` per key.
    ``tasks``, if given, sets the minimum parallelism of the shuffle join.
    """
    keys = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    salted, replicated = _salt_hot_keys(df, lookup_df, keys, rows_per_task, key_counts)
    if tasks:
        salted = salted.repartition(tasks, *keys, "salt")
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def block_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    block_keys: Sequence[str],
    row_key: str,
    key_counts: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join facts to a lookup table that is unique on ``block_keys`` plus ``row_key``.

    Joining on the full key would scatter the rows of a block, such as a week, across all partitions. This
    keeps them co-located, so a downstream aggregation can combine them before it shuffles. Hot blocks are
    salted as in ``lookup_join``, and ``key_counts`` holds row counts per block.
    """
    keys = [*block_keys, row_key]
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, "left")

    value_columns = [name for name in lookup_df.columns if name not in keys]
    lookup_structs = lookup_df.dropna(subset=keys).select(
        *keys, F.struct(*value_columns).alias("partner")
    )
    salted, replicated = _salt_hot_keys(
        df, lookup_structs, block_keys, rows_per_task, key_counts
    )
    unioned = salted.unionByName(replicated, allowMissingColumns=True).repartition(
        estimate_fact_tasks(df), *block_keys, "salt"
    )
    lookup_value = F.first("partner", ignorenulls=True).over(
        Window.partitionBy(row_key, *block_keys, "salt")
    )
    return (
        unioned.withColumn("found", lookup_value)
        .filter(F.col("partner").isNull())
        .select(*df.columns, "found.*")
    )


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a lookup table that matches few of its rows; ``how`` is ``inner`` or ``left``.

    If ``lookup_df`` is too large to broadcast, a fixed-size Bloom filter of its keys is broadcast instead.
    Only rows that pass the filter are shuffled. As the filter saturates, this degrades to a plain shuffle join.
    """
    keys = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    key_hash = _key_hash(df, keys)
    word_index = F.pmod(F.shiftright("filter_code", 12), _BLOOM_FILTER_WORDS)
    bit_positions = (
        F.shiftright("filter_code", shift).bitwiseAND(63).cast("int")
        for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    bit_mask = first_bit.bitwiseOR(second_bit)
    bloom = (
        lookup_df.withColumn("filter_code", key_hash)
        .groupBy(word_index)
        .agg(F.bit_or(bit_mask))
        .toDF("filter_word", "filter_bits")
    )
    probed = df.withColumn("filter_code", key_hash).join(
        F.broadcast(bloom), word_index == F.col("filter_word"), "left"
    )
    might_match = F.col("filter_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    joined = probed.filter(might_match).select(*df.columns).join(lookup_df, keys, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        probed.filter(~might_match).select(*df.columns), allowMissingColumns=True
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for work that is expensive for its input size, with at least one task per core.

    Spark estimates a join's size as the product of its sides, so the estimate is capped at the total size of
    the input tables. If that is also unknown, the session's number of shuffle partitions is used.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if input_bytes >= spark._jconf.defaultSizeInBytes():
        tasks = spark._jconf.numShufflePartitions()
    else:
        tasks = min(estimated_bytes(df), input_bytes) // bytes_per_task
    return max(spark.sparkContext.defaultParallelism, tasks)


def estimate_fact_tasks(facts: DataFrame) -> int:
    """Estimate the number of tasks needed to sort or group ``facts`` in memory, based on their size."""
    return estimate_task_count(facts, _FACT_BYTES_PER_TASK)


def fits_single_task(facts: DataFrame) -> bool:
    """Return whether a single task can sort or group all ``facts`` in memory."""
    return estimated_bytes(facts) <= _FACT_BYTES_PER_TASK


def repartition_if_small(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition an input that is too small for its scan to use every core.

    A large input already has enough splits and is returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= cores * _EVEN_SPLIT_BYTES:
        return df
    return df.repartition(cores, *columns)


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    key_counts: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``salt`` column that splits hot keys, and ``lookup_df`` replicated per salt value."""
    if df.isStreaming:
        num_salts = F.lit(_STREAM_SALTS)
    else:
        counts = df.groupBy(*keys).count() if key_counts is None else key_counts
        slot = F.pmod(_key_hash(df, keys), _SALT_SLOTS)
        hot_slots = counts.filter(F.col("count") > rows_per_task).groupBy(
            slot.alias("salt_slot")
        )
        hot_slots = F.broadcast(
            materialize(
                hot_slots.agg(ceil_div(F.max("count"), rows_per_task).alias("salts")),
                "hot-keys",
            )
        )
        df, lookup_df = (
            side.withColumn("salt_slot", slot)
            .join(hot_slots, "salt_slot", "left")
            .drop("salt_slot")
            for side in (df, lookup_df)
        )
        num_salts = F.coalesce("salts", F.lit(1))
    # Salt by input partition id because, unlike a row hash, it can also spread identical rows.
    salted = df.withColumn("salt", F.pmod(F.spark_partition_id(), num_salts)).drop(
        "salts"
    )
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("salts")
    return salted, replicated


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys for either side of a join, cast to their types in ``df`` because the hash is type-dependent."""
    return F.xxhash64(
        *[F.col(key).cast(df.schema[key].dataType.simpleString()) for key in keys]
    )
