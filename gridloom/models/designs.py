"""Surrogate models that predict a design's cost and feasibility from its installed sizes, without running it.

Each component has its own index in a sparse feature vector. Every fifth scenario id is held out.
Held-out scenarios affect neither training nor feature selection, so their error estimate is free
of data leakage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.analytics.points import (
    INSTALLED_SIZE,
    TOTAL_COST,
    get_latest_plan_entries,
    get_system_figure,
)
from gridloom.filesystem import escape_glob
from gridloom.functions.values import array_literal, finite_or_null, is_finite
from gridloom.scaling.joins import lookup_join
from gridloom.scaling.scratch import materialize, scratch_path
from gridloom.scaling.windows import with_position

HOLD_OUT_EVERY = 5

_IRLS_ITERATIONS = 2


def cost_surrogate(figures: DataFrame) -> DataFrame:
    """Predict each solved scenario's total cost as a linear function of its installed sizes.

    The model is linear because costs are additive across installations. It is refitted with Huber
    weights to make it robust to outliers from faulty runs.
    """
    labels = get_system_figure(figures, TOTAL_COST, "label").filter(
        is_finite(F.col("label"))
    )
    designs = _build_design_features(figures, labels, lambda size: size)
    training = designs.filter(~F.col("is_held_out"))
    mean_label, label_stddev, can_fit = _compute_training_stats(training)
    prediction = F.lit(mean_label)
    if can_fit:
        # Spark scales the penalty by the label standard deviation; this small value only stabilizes collinear features.
        regression = LinearRegression(weightCol="weight", regParam=1e-4 * label_stddev)
        prediction = _linear_score(
            regression.fit(training.withColumn("weight", F.lit(1.0)))
        )
        for _ in range(_IRLS_ITERATIONS):
            prediction = _linear_score(
                regression.fit(_with_huber_weights(training, prediction))
            )
    return designs.select(
        "scenario_id",
        "is_held_out",
        F.col("label").alias("actual_cost"),
        F.coalesce(finite_or_null(prediction), F.lit(mean_label)).alias(
            "predicted_cost"
        ),
    )


def feasibility_classifier(figures: DataFrame) -> DataFrame:
    """Estimate the probability that a scenario's run ends without a solution.

    A design is infeasible when one capacity is too small relative to another. Such ratios are linear
    in log space, so the model is a logistic regression on log-scaled (asinh) sizes.
    """
    outcomes = get_system_figure(figures, TOTAL_COST, "cost")
    labels = outcomes.select(
        "scenario_id", F.col("cost").isNull().cast("double").alias("label")
    )
    designs = _build_design_features(figures, labels, F.asinh)
    training = designs.filter(~F.col("is_held_out"))
    unsolved_rate, _, can_fit = _compute_training_stats(training)
    risk = F.lit(unsolved_rate)
    if can_fit:
        log_odds = _linear_score(
            LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(training)
        )
        risk = 1 / (1 + F.exp(-log_odds))
    return designs.select(
        "scenario_id",
        "is_held_out",
        (F.col("label") == 1).alias("is_unsolved"),
        risk.alias("risk"),
    )


def _build_design_features(
    figures: DataFrame, labels: DataFrame, scale: Callable[[Column], Column]
) -> DataFrame:
    """Return labelled scenarios with scaled total sizes per component, as a ``cells`` array and a ``features`` vector."""
    labels = labels.withColumn(
        "is_held_out", F.col("scenario_id") % HOLD_OUT_EVERY == 0
    )
    installed_sizes = get_latest_plan_entries(figures, INSTALLED_SIZE).filter(
        is_finite(F.col("val"))
    )
    # Wrap the component in a struct to make the join key null-safe.
    sizes = installed_sizes.groupBy(
        "scenario_id", F.struct("component").alias("part")
    ).agg(scale(F.sum("val")).alias("size"))
    sizes = materialize(sizes.join(labels, "scenario_id"), "sizes")
    component_counts = materialize(
        sizes.filter(~F.col("is_held_out")).groupBy("part").count(), "parts"
    )
    num_features = component_counts.count()
    feature_indices = with_position(
        component_counts.select("part"), [], ["part"], "place", most_rows=num_features
    )

    entries = F.sort_array(
        F.collect_list(F.struct(F.col("place").cast("int").alias("place"), "size"))
    )
    scenario_entries = (
        lookup_join(sizes, feature_indices, ["part"], key_counts=component_counts)
        .groupBy("scenario_id")
        .agg(entries.alias("cells"))
    )
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(max(num_features, 1)).alias("size"),
        F.col("cells.place").alias("indices"),
        F.col("cells.size").alias("values"),
    )
    # No built-in function creates a sparse vector, so write its storage struct and read it back as VectorUDT.
    designs = labels.join(scenario_entries, "scenario_id", "left").withColumn(
        "cells", F.coalesce("cells", F.array())
    )
    path = scratch_path(designs.sparkSession, "designs")
    designs.withColumn("features", sparse_vector).write.parquet(path)
    return designs.sparkSession.read.schema(
        designs.schema[:].add("features", VectorUDT())
    ).parquet(escape_glob(path))


def _compute_training_stats(training: DataFrame) -> tuple[float, float, bool]:
    """Return the label mean and standard deviation, and whether both the labels and at least one feature vary."""
    aggregates = F.avg("label"), F.stddev_pop("label"), F.min("label") < F.max("label")
    mean, stddev, labels_vary = training.agg(*aggregates).first()
    if not labels_vary:
        return mean or 0.0, 0.0, False
    feature_stats = training.agg(
        Summarizer.metrics("min", "max").summary(F.col("features"))
    ).first()[0]
    return mean, stddev, feature_stats["min"] != feature_stats["max"]


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    weights = array_literal(model.coefficients.toArray().tolist(), "double")
    terms = F.transform("cells", lambda entry: entry["size"] * weights[entry["place"]])
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


def _with_huber_weights(training: DataFrame, prediction: Column) -> DataFrame:
    """Downweight rows whose absolute error exceeds twice the median absolute error."""
    error = F.abs(F.col("label") - prediction)
    threshold = 2 * training.agg(F.percentile_approx(error, 0.5)).first()[0]
    weight = F.when(
        F.lit(threshold > 0) & (error > threshold), threshold / error
    ).otherwise(1.0)
    return training.withColumn("weight", weight)
