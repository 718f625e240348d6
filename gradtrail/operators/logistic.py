"""Fit many unpenalised logistic regressions of varying sizes in parallel.

Rows are first pre-aggregated by distinct feature vector (a "point"). Models with few points are each fitted in a
single task. Large models are fitted in batches, with one distributed aggregation per Newton iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, exp, expr, log1p, when
from pyspark.sql.types import StructType

from gradtrail.operators import newton
from gradtrail.operators.skew import broadcast_if_small, get_max_group_rows
from gradtrail.session import checkpoint

# Pickle the solver module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

# Maximum number of large models fitted together. Batches run sequentially.
MODELS_PER_BATCH = 10_000

_FIT_RESULT_DDL = "coefficients array<double>, total_loss double, right double"
_NULL_FIT_RESULT = (None, None, None)


def log_odds(features: Sequence[str]) -> Column:
    """Return the linear predictor of the model in the ``coefficients`` column."""
    terms = (f"coefficients[{i}] * {name}" for i, name in enumerate(features, 1))
    return expr(" + ".join(["coefficients[0]", *terms]))


def probability(features: Sequence[str]) -> Column:
    return 1 / (1 + exp(-log_odds(features)))


def log_loss(features: Sequence[str], label: str) -> Column:
    """Return each row's negative log-likelihood, in a form that stays finite for extreme log-odds."""
    negative_margin = log_odds(features) * (1 - 2 * col(label))
    return (negative_margin + F.abs(negative_margin)) / 2 + log1p(
        exp(-F.abs(negative_margin))
    )


def fit_logistic(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Fit ``label`` (0 or 1) on ``features`` by maximum likelihood, for each value of the non-null ``keys``.

    Returns one row per model: ``n`` counts its rows, ``n_used`` the rows with a label and all features, and
    ``positives`` the used rows labelled 1. ``coefficients`` starts with the intercept, ``score`` is the
    accuracy and ``loss`` is the mean negative log-likelihood. These three are null when there is no
    unique finite maximum, because the data is collinear or the classes are linearly separable.
    """
    keys = list(keys)
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*features, label))
    )
    point = when(is_complete, array(*features).cast("array<double>")).alias("point")
    counts_df = df.groupBy(*keys, point).agg(
        count("*").alias("rows"), F.sum(label).alias("positives")
    )
    counts_df = checkpoint(counts_df)

    magnitudes_sql = ", ".join(f"max(abs(point[{i}]))" for i in range(len(features)))
    models_df = counts_df.groupBy(*keys).agg(
        expr("sum(rows) AS n"),
        expr("sum(if(point IS NULL, 0, rows)) AS n_used"),
        expr("sum(if(point IS NULL, 0, positives)) AS positives"),
        expr("count(point) AS points"),
        expr(f"array({magnitudes_sql}) AS magnitudes"),
    )
    large_models_df = models_df.where(
        col("points") > get_max_group_rows(df.sparkSession)
    )

    points_df = counts_df.dropna(subset="point")
    fits_df = (
        _fit_per_group(points_df, keys)
        if large_models_df.isEmpty()
        else _fit_skew_aware(points_df, keys, checkpoint(large_models_df))
    )
    return models_df.join(fits_df, keys, "left").selectExpr(
        *keys,
        "n",
        "n_used",
        "positives",
        "coefficients",
        "right / n_used AS score",
        "total_loss / n_used AS loss",
    )


def _fit_schema(points_df: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType(
        [*(points_df.schema[key] for key in keys), *StructType.fromDDL(_FIT_RESULT_DDL)]
    )


def _fit_per_group(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def fit_group(key, group_pdf):
        features = np.stack(group_pdf["point"])
        row_counts = group_pdf["rows"].to_numpy(float)
        positives = group_pdf["positives"].to_numpy(float)
        solver = newton.NewtonSolver(np.abs(features).max(axis=0))
        while not solver.done:
            solver.update(
                newton.compute_likelihood_sums(features, row_counts, positives, solver)
            )
        return pd.DataFrame([(*key, *(solver.result or _NULL_FIT_RESULT))])

    return points_df.groupBy(*keys).applyInPandas(
        fit_group, _fit_schema(points_df, keys)
    )


def _fit_skew_aware(
    points_df: DataFrame, keys: list[str], large_models_df: DataFrame
) -> DataFrame:
    """Fit the large models across the cluster, and each remaining model in a single task."""
    fits_df = _fit_per_group(
        points_df.join(broadcast_if_small(large_models_df.select(*keys)), keys, "anti"),
        keys,
    )
    pending_models = large_models_df.toLocalIterator()
    while batch := list(islice(pending_models, MODELS_PER_BATCH)):
        fits_df = fits_df.unionByName(_fit_distributed(points_df, keys, batch))
    return fits_df


def _fit_distributed(
    points_df: DataFrame, keys: list[str], large_models: Sequence[Row]
) -> DataFrame:
    spark = points_df.sparkSession
    schema = _fit_schema(points_df, keys)
    model_keys = [tuple(model[key] for key in keys) for model in large_models]
    model_id_rows = [
        (*model_key, model_id) for model_id, model_key in enumerate(model_keys)
    ]
    model_id_schema = StructType(schema.fields[: len(keys)]).add("model", "integer")
    model_ids_df = broadcast(spark.createDataFrame(model_id_rows, model_id_schema))
    batch_points_df = checkpoint(points_df.join(model_ids_df, keys).drop(*keys))

    solvers = [
        newton.NewtonSolver(np.array(model.magnitudes)) for model in large_models
    ]
    while active_solvers := {
        model_id: solver for model_id, solver in enumerate(solvers) if not solver.done
    }:
        for model_id, sums in _aggregate_likelihood_sums(
            batch_points_df, active_solvers
        ):
            solvers[model_id].update(np.array(sums, float))

    fits = [
        (*model_key, *(solver.result or _NULL_FIT_RESULT))
        for model_key, solver in zip(model_keys, solvers, strict=True)
    ]
    return spark.createDataFrame(fits, schema)


def _aggregate_likelihood_sums(
    points_df: DataFrame, solvers: dict[int, newton.NewtonSolver]
) -> list[Row]:
    """Aggregate the likelihood sums of each model in ``solvers``, collecting one short vector per model."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model_id, group_pdf in batch.groupby("model"):
                row_counts = group_pdf["rows"].to_numpy(float)
                positives = group_pdf["positives"].to_numpy(float)
                sums = newton.compute_likelihood_sums(
                    np.stack(group_pdf["point"]),
                    row_counts,
                    positives,
                    solvers[model_id],
                )
                yield pd.DataFrame({"model": [model_id], "sums": [sums]})

    num_sums = newton.likelihood_sums_length(
        len(next(iter(solvers.values())).coefficients)
    )
    totals_sql = ", ".join(f"sum(sums[{i}])" for i in range(num_sums))
    active_points_df = points_df.where(col("model").isin(list(solvers)))
    partial_sums_df = active_points_df.mapInPandas(
        compute_partial_sums, "model int, sums array<double>"
    )
    return partial_sums_df.groupBy("model").agg(expr(f"array({totals_sql})")).collect()
