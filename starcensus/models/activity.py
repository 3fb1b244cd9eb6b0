"""Linear models that predict a repository's security score and abandonment risk."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.functions.numbers import clamp
from starcensus.models.features import (
    activity_features,
    indicator_sql,
    role,
    assemble_features,
)
from starcensus.operators.health import HAS_USABLE_ENRICHMENT
from starcensus.sources.scratch import scratch_path, temporary_scratch

_HAS_SCORE = "eco_scorecard_score BETWEEN 0 AND 10"
_DESCRIBED_AS_ABANDONED = (
    "description RLIKE "
    "'(?i)abandoned|archived|deprecated|no longer|obsolete|retired|superseded|unmaintained'"
)

# A small L2 penalty stabilizes the fit for collinear features, such as the missing-value flags.
_RIDGE_PENALTY = 0.001


def predict_scorecard(repos: DataFrame, as_of: date) -> DataFrame:
    """Predict a security score from 0 to 10 for each repository with usable enrichment."""
    return _fit_and_score(
        _build_examples(
            repos.where(HAS_USABLE_ENRICHMENT),
            "eco_scorecard_score",
            _HAS_SCORE,
            activity_features(as_of),
        ),
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        clamp(F.col("prediction"), 0.0, 10.0),
        "predicted",
    )


def predict_archived(repos: DataFrame, as_of: date) -> DataFrame:
    """Predict the probability that each repository is archived, given its features."""
    features = [*activity_features(as_of), indicator_sql(_DESCRIBED_AS_ABANDONED)]
    return _fit_and_score(
        _build_examples(repos, "double(archived)", "archived IS NOT NULL", features),
        LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=40, tol=1e-4),
        vector_to_array("probability")[1],
        "risk",
    )


def _build_examples(
    repos: DataFrame, label_sql: str, has_label_sql: str, features: Sequence[str]
) -> DataFrame:
    return repos.select(
        "repo_id",
        role(has_label_sql),
        F.expr(label_sql).alias("label"),
        assemble_features(features),
    )


def _fit_and_score(
    examples: DataFrame, estimator: Estimator, score: Column, output_col: str
) -> DataFrame:
    train_df = examples.where("role = 'train'")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:  # Empty training set or constant label
        return examples.select(
            "repo_id", "role", F.lit(min_label).cast("double").alias(output_col)
        )
    model = estimator.fit(train_df)
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized into tasks once it has observed any metrics.
    with temporary_scratch(examples.sparkSession):
        model.save(path := scratch_path(examples.sparkSession, "model"))
        model = model.load(path)
    return model.transform(examples).select("repo_id", "role", score.alias(output_col))
