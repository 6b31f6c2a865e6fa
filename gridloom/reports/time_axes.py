"""Gap detection for stored time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.analytics.points import week_block
from gridloom.functions.times import SECOND, floor_div, from_micros, to_micros
from gridloom.scaling.joins import block_lookup_join, estimate_fact_tasks
from gridloom.scaling.scratch import materialize
from gridloom.scaling.windows import BLOCK, with_preceding, with_preceding_total
from gridloom.schemas import SERIES_KEY

# Use 62 of a long's 64 bits, so that adding 1 to a full word cannot overflow.
_WORD_BITS = 62

_TIMES_PER_ROW = 4_096


def incomplete_series(readings: DataFrame) -> DataFrame:
    """Find series that are missing timestamps present in their scenario, a sign of an interrupted load.

    Each scenario's timestamps are indexed, and each series is encoded as a sparse bitmap over those indexes.
    The first unset bit gives the first missing timestamp, so missing timestamps are never enumerated.
    """
    ts_counts = readings.groupBy("scenario_id", "ts").count()
    axis = with_preceding_total(
        ts_counts, ["scenario_id"], ["ts"], week_block(), time_no=F.lit(1)
    )
    axis = materialize(axis, "time-axes")
    week_key = ["scenario_id", BLOCK]
    indexed = block_lookup_join(
        readings.select(*SERIES_KEY, "ts", week_block().alias(BLOCK)),
        axis.select(*week_key, "ts", "time_no"),
        week_key,
        "ts",
        key_counts=axis.groupBy(*week_key).agg(F.sum("count").alias("count")),
    )

    time_no = F.col("time_no")
    word_no = F.col("word_no")
    bits = F.col("bits")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(time_no, _WORD_BITS).cast("int")
    )
    bitmap_words = (
        indexed.dropna(subset="time_no")
        .groupBy(*SERIES_KEY, floor_div(time_no, _WORD_BITS).alias("word_no"))
        .agg(F.bit_or(bit_mask).alias("bits"), F.max("ts").alias("last_ts"))
        .repartition(estimate_fact_tasks(readings), *SERIES_KEY)
    )
    # The first empty word is either word 0 or directly follows a non-empty word, so pad only those slots.
    padded_words = (
        bitmap_words.withColumn(
            "slot", F.explode(F.array(F.lit(0), word_no, word_no + 1))
        )
        .groupBy(*SERIES_KEY, "slot")
        .agg(
            F.bit_or(F.when(F.col("slot") == word_no, bits).otherwise(0)).alias("bits"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    trailing_ones = F.bit_count(bits.bitwiseXOR(bits + 1)) - 1
    first_unset_bit = F.when(
        trailing_ones < _WORD_BITS, F.col("slot") * _WORD_BITS + trailing_ones
    )
    coverage = padded_words.groupBy(*SERIES_KEY).agg(
        F.sum(F.bit_count(bits)).alias("present_times"),
        F.min(first_unset_bit).alias("time_no"),
        F.max("last_ts").alias("last_ts"),
    )

    # For a complete series, the first unset bit is just past the end of the axis, so the inner join drops it.
    expected_counts = axis.groupBy("scenario_id").agg(
        F.count("*").alias("expected_times")
    )
    return (
        coverage.join(axis, ["scenario_id", "time_no"])
        .join(expected_counts, "scenario_id")
        .select(
            *SERIES_KEY,
            "present_times",
            "expected_times",
            F.col("ts").alias("first_missing"),
            (F.col("ts") > F.col("last_ts")).alias("cut_short"),
        )
    )


def time_axis_holes(readings: DataFrame) -> DataFrame:
    """Find consecutive timestamps more than 1.5 steps apart, where a step is the series' most frequent interval."""
    timestamps = readings.select(*SERIES_KEY, "ts").distinct()
    distance, step = F.col("distance"), F.col("step")
    # Most timestamps are evenly spaced, so a series aggregates into few rows. Intervals cannot overlap,
    # so a bucket n times their length holds at most n of them, however dense the series.
    bucket = floor_div(floor_div(to_micros(F.col("ts")), distance), _TIMES_PER_ROW)
    intervals = (
        with_preceding(
            timestamps, SERIES_KEY, "ts", week_block(), previous_ts=F.col("ts")
        )
        .dropna(subset="previous_ts")
        .withColumn(
            "distance", to_micros(F.col("ts")) - to_micros(F.col("previous_ts"))
        )
        .groupBy(*SERIES_KEY, BLOCK, "distance", bucket.alias("stretch"))
        .agg(F.count("*").alias("pairs"), F.collect_list("ts").alias("ends"))
    )
    intervals = materialize(intervals, "spacings")
    steps = (
        intervals.groupBy(*SERIES_KEY, "distance")
        .agg(F.sum("pairs").alias("pairs"))
        .groupBy(*SERIES_KEY)
        .agg(F.min_by(distance, F.struct(-F.col("pairs"), distance)).alias("step"))
    )
    return (
        intervals.join(steps, SERIES_KEY)
        .filter(2 * distance > 3 * step)
        .withColumn("hole_end", F.explode("ends"))
        .select(
            *SERIES_KEY,
            from_micros(to_micros(F.col("hole_end")) - distance).alias("hole_start"),
            "hole_end",
            (step / SECOND).alias("step_seconds"),
            (floor_div(2 * distance + step, 2 * step) - 1).alias("missing_steps"),
        )
    )
