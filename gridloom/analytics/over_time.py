"""Time-series rollups, resampling and window analyses. No window holds more than one week of a single series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.analytics.points import (
    GRID,
    POWER,
    PRICE,
    point_where,
    get_points,
    week_block,
    get_points_by_week,
)
from gridloom.functions.times import DAY, HOUR, WEEK, floor_div, from_micros, to_micros
from gridloom.scaling.joins import estimate_fact_tasks
from gridloom.scaling.windows import BLOCK, with_preceding, with_preceding_total
from gridloom.schemas import INSTALLATION_KEY, SERIES_KEY


def series_calendar_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate each series by day, by month and overall. Coarser grains are built from the daily aggregates."""
    day = F.col("day")
    daily_stats = (
        get_points_by_week(readings)
        .groupBy(*SERIES_KEY, BLOCK, F.col("ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("point_count"),
            F.sum("val").alias("total"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
            F.min_by("val", "ts").alias("first_val"),
            F.max_by("val", "ts").alias("last_val"),
        )
    )
    period_starts = {
        "day": day,
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_stats.repartition(estimate_fact_tasks(readings), *SERIES_KEY)
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*SERIES_KEY, "grain", "period_start")
        .agg(
            F.sum("point_count").alias("point_count"),
            (F.sum("total") / F.sum("point_count")).alias("mean_val"),
            F.min("min_val").alias("min_val"),
            F.max("max_val").alias("max_val"),
            F.min_by("first_val", day).alias("first_val"),
            F.max_by("last_val", day).alias("last_val"),
        )
    )


def hourly_resample(readings: DataFrame) -> DataFrame:
    """Resample each series to the hour boundaries within its time range, using linear interpolation."""
    micros = F.col("micros")
    previous_micros = F.col("previous_micros")
    hour_micros = F.col("hour_no") * HOUR
    val = F.col("val")
    previous_val = F.col("previous_val")

    # Each point generates the hour boundaries in the interval (previous timestamp, current timestamp].
    first_hour = floor_div(F.coalesce(previous_micros, micros - 1), HOUR) + 1
    last_hour = floor_div(micros, HOUR)
    hours = F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))

    interpolated = previous_val + (val - previous_val) * (
        (hour_micros - previous_micros) / (micros - previous_micros)
    )
    clamped = F.least(
        F.greatest(interpolated, F.least(previous_val, val)),
        F.greatest(previous_val, val),
    )
    return (
        _with_previous_point(readings)
        .withColumn("hour_no", F.explode(hours))
        .select(
            *SERIES_KEY,
            from_micros(hour_micros).alias("hour_ts"),
            F.when(hour_micros == micros, val).otherwise(clamped).alias("val"),
            (hour_micros != micros).alias("is_interpolated"),
        )
    )


def rolling_day_stats(readings: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour count, mean and maximum for each point, along with its ramp rate.

    The window consists of the current day up to the point plus the remainder of the previous day. Each
    point is therefore copied forward by 24 hours (flagged ``is_echo``), and two running aggregates cover
    the two parts. Unlike a sliding frame, the cost per point does not grow with point density.
    """
    val, is_shifted = F.col("val"), F.col("is_echo")
    ramp_rate = F.try_divide(
        val - F.col("previous_val"), _micros_since_previous() / HOUR
    )
    # Replicate each week's last day into the next week, so shifted copies can be created after the shuffle.
    # The replicated rows are used only as shifted copies, and their ramp rates are meaningless.
    weeks = F.array_distinct(F.array(week_block(), week_block(days_later=1)))
    # Drop nulls explicitly: a null filter inferred downstream would be pushed into only one of the two
    # passes that share the shuffle.
    timestamped = readings.dropna(subset="ts")
    with_shifted_copies = (
        _with_previous_point(timestamped, F.explode(weeks))
        .select(*SERIES_KEY, BLOCK, "micros", "val", ramp_rate.alias("ramp_per_hour"))
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn("micros", F.col("micros") + F.when(is_shifted, DAY).otherwise(0))
        .withColumn("day_no", floor_div(F.col("micros"), DAY))
        .filter(floor_div(F.col("micros"), WEEK).eqNullSafe(F.col(BLOCK)))
    )
    day_window = Window.partitionBy(*SERIES_KEY, BLOCK, "day_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = day_window.orderBy("micros")
    desc_window = day_window.orderBy(F.desc("micros"), "is_echo")

    def build_partial_aggs(
        agg_func: Callable[[Column], Column],
    ) -> tuple[Column, Column]:
        return agg_func(F.when(~is_shifted, val)).over(asc_window), agg_func(
            F.when(is_shifted, val)
        ).over(desc_window)

    (current_day_count, previous_day_count), (current_day_sum, previous_day_sum) = (
        build_partial_aggs(F.count),
        build_partial_aggs(F.sum),
    )
    return (
        with_shifted_copies.select(
            "*",
            (current_day_count + previous_day_count).alias("window_points"),
            (current_day_sum + F.coalesce(previous_day_sum, F.lit(0.0))).alias("total"),
            F.greatest(*build_partial_aggs(F.max)).alias("max_24h"),
        )
        .filter(~is_shifted)
        .select(
            *SERIES_KEY,
            from_micros(F.col("micros")).alias("ts"),
            "val",
            "window_points",
            (F.col("total") / F.col("window_points")).alias("mean_24h"),
            "max_24h",
            "ramp_per_hour",
        )
    )


def compute_energy_and_cost(readings: DataFrame) -> DataFrame:
    """Integrate each power series as a step function and value the energy at the zone's price at that time."""
    intervals = (
        _with_previous_point(readings.filter(F.col("parameter_name") == POWER))
        .dropna(subset="previous_micros")
        .select(
            *INSTALLATION_KEY,
            F.col("previous_micros").alias("micros"),
            F.col("previous_val").alias("power"),
            _micros_since_previous().alias("held"),
        )
    )
    prices = _get_effective_prices(readings).hint("merge")
    interval_micros = F.col("held")
    price = F.col("price")
    energy = F.col("power") * (interval_micros / HOUR)
    return (
        intervals.join(prices, ["scenario_id", "zone_name", "micros"], "left")
        .groupBy(*INSTALLATION_KEY)
        .agg(
            (F.sum(interval_micros) / HOUR).alias("span_hours"),
            F.sum(energy).alias("energy_mwh"),
            F.sum(energy * price).alias("value_eur"),
            (F.sum(F.when(price.isNull(), interval_micros).otherwise(0)) / HOUR).alias(
                "unpriced_hours"
            ),
        )
    )


def find_operating_periods(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive points with positive power, numbered chronologically per installation.

    Uses gaps-and-islands grouping: the points in a run, and the idle point that ends it, all share the
    same preceding idle point.
    """
    ts, is_running = F.col("ts"), F.col("val") > 0
    with_last_idle = with_preceding(
        get_points(readings, POWER),
        INSTALLATION_KEY,
        "ts",
        week_block(),
        last_idle=F.when(~is_running, ts),
    )
    agg_exprs = {
        "start_ts": F.min(F.when(is_running, ts)),
        "last_ts": F.max(F.when(is_running, ts)),
        "stop_ts": F.max(F.when(~is_running, ts)),
        "point_count": F.count_if(is_running),
        "peak_val": F.max("val"),
    }
    periods = (
        with_last_idle.groupBy(*INSTALLATION_KEY, "last_idle")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .filter(F.col("point_count") > 0)
    )
    numbered_periods = with_preceding_total(
        periods,
        INSTALLATION_KEY,
        ["start_ts"],
        week_block("start_ts"),
        earlier_spells=F.lit(1),
    )
    return numbered_periods.select(
        *INSTALLATION_KEY, (F.col("earlier_spells") + 1).alias("spell_no"), *agg_exprs
    )


def _with_previous_point(readings: DataFrame, week: Column | None = None) -> DataFrame:
    points = get_points_by_week(readings, week).withColumn(
        "micros", to_micros(F.col("ts"))
    )
    return with_preceding(
        points,
        SERIES_KEY,
        "micros",
        F.col(BLOCK),
        estimate_fact_tasks(readings),
        previous_micros=F.col("micros"),
        previous_val=F.col("val"),
    )


def _micros_since_previous() -> Column:
    return F.col("micros") - F.col("previous_micros")


def _get_effective_prices(readings: DataFrame) -> DataFrame:
    """Forward-fill each zone's grid price to every timestamp at which the zone has a power reading.

    This turns an as-of join into an equi-join, at a cost that does not grow with the number of
    installations in the zone.
    """
    zone_keys = ["scenario_id", "zone_name"]
    is_price = (F.col("component") == GRID) & (F.col("parameter_name") == PRICE)
    timeline = (
        readings.filter(is_price | (F.col("parameter_name") == POWER))
        .groupBy(*zone_keys, "ts")
        .agg(point_where(is_price).alias("quoted"))
    )
    with_previous_price = with_preceding(
        timeline, zone_keys, "ts", week_block(), carried=F.col("quoted")
    )
    return with_previous_price.select(
        *zone_keys,
        to_micros(F.col("ts")).alias("micros"),
        F.coalesce("quoted", "carried").alias("price"),
    )
