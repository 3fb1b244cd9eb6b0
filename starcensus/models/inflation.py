"""Detect repositories and owners with inflated star counts.

Stars are easier to fake than forks, subscribers, issues and commits, so a regression on those
features predicts a repository's expected star count. The ``score`` is the robust z-score of the
log-scale residual.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.models.features import (
    ENRICHED_COUNTS,
    indicator_sql,
    log_count,
    assemble_features,
)
from starcensus.operators.health import HAS_USABLE_ENRICHMENT
from starcensus.operators.ranking import get_latest_records
from starcensus.scope import BAND_EDGES
from starcensus.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Floor on the standard deviation, so residuals of a few percent are not flagged as outliers
# in a low-variance catalog.
_MIN_DEVIATION = 0.1


def inflated_stars(
    repos: DataFrame, hits: DataFrame, threshold: float = 3.5, min_stars: int = 50
) -> DataFrame:
    """Return one row per flagged repository and per owner whose stars are mostly inflated.

    A repository is flagged as ``unbacked_stars`` if its score reaches ``threshold``. It is
    flagged as ``star_burst``, at half the threshold, if its stars have doubled since the catalog
    was stored while its fork count barely grew.
    """
    scored = (
        score_star_inflation(repos, hits)
        .selectExpr(
            "*",
            f"""array_compact(array(
            IF(stars >= {min_stars} AND score >= {threshold}, 'unbacked_stars', NULL),
            IF(stars >= {min_stars} AND score >= {threshold / 2} AND burst, 'star_burst', NULL)
        )) AS reasons""",
        )
        .selectExpr("*", "size(reasons) > 0 AS flagged")
    )
    flagged_repos = scored.where("flagged").selectExpr(
        "'repo' AS kind",
        "full_name AS subject",
        "repo_id",
        "1L AS flagged_repos",
        "bigint(stars) AS stars",
        "expected_stars",
        "score",
        "reasons",
    )
    flagged_owners = (
        scored.where("owner != ''")
        .groupBy(F.col("owner").alias("subject"))
        .agg(
            F.count_if("flagged").alias("flagged_repos"),
            F.sum("stars").alias("stars"),
            F.expr("sum(IF(flagged, expected_stars, stars)) AS expected_stars"),
            F.expr("max(IF(flagged, score, NULL)) AS score"),
        )
        .where("2 * expected_stars < stars")
        .selectExpr(
            "'owner' AS kind",
            "*",
            """array_compact(array('mostly_inflated', IF(flagged_repos > 1, 'repeatedly', NULL)))
                AS reasons""",
        )
    )
    return flagged_repos.unionByName(flagged_owners, allowMissingColumns=True)


def score_star_inflation(repos: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the latest star count, ``expected_stars`` and ``score`` per eligible repository."""
    examples = materialize(_build_examples(repos, hits))
    if examples.isEmpty():
        return examples.selectExpr("*", "0D AS expected_stars", "0D AS score").drop(
            "features"
        )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
    residuals = (
        model.transform(examples)
        .selectExpr("*", "label - prediction AS gap")
        .drop("features")
    )
    # At most two rows. Unenriched repositories have fewer features and a wider residual spread.
    quartiles = residuals.groupBy("enriched").agg(
        F.percentile_approx("gap", [0.25, 0.5, 0.75]).alias("q")
    )
    return (
        residuals.join(F.broadcast(quartiles), "enriched")
        .selectExpr(
            "*",
            "exp(prediction) AS expected_stars",
            f"(gap - q[1]) / greatest((q[2] - q[0]) / {_NORMAL_IQR}, {_MIN_DEVIATION}) AS score",
        )
        .drop("q", "gap", "prediction")
    )


def _build_examples(repos: DataFrame, hits: DataFrame) -> DataFrame:
    valid_hits = hits.where(
        "stargazers_count IS NOT NULL AND forks_count IS NOT NULL"
    ).selectExpr(
        "id AS repo_id", "fetched_at", "hit_id", "stargazers_count", "forks_count"
    )
    with_latest_hit = repos.join(
        get_latest_records(valid_hits, ["repo_id"], ["fetched_at", "hit_id"]),
        "repo_id",
        "left",
    )
    # Interaction terms give enriched and unenriched rows separate slopes.
    listing_features = [log_count(name) for name in ("forks", "open_issues")]
    features = [
        *listing_features,
        *[f"IF({HAS_USABLE_ENRICHMENT}, {feature}, 0)" for feature in listing_features],
        *map(log_count, ENRICHED_COUNTS),
        indicator_sql(HAS_USABLE_ENRICHMENT),
        indicator_sql("eco_total_commits IS NULL"),
    ]
    is_burst = "stargazers_count >= 2D * stars AND forks_count <= 1.1D * forks + 1"
    return (
        with_latest_hit.withColumns(
            {
                "burst": F.expr(f"({is_burst}) IS TRUE"),
                "stars": F.coalesce("stargazers_count", "stars"),
                "forks": F.coalesce("forks_count", "forks"),
            }
        )
        .where(f"stars >= {BAND_EDGES[0]} AND forks IS NOT NULL")
        .select(
            "repo_id",
            "full_name",
            "owner",
            "stars",
            "burst",
            F.expr(HAS_USABLE_ENRICHMENT).alias("enriched"),
            F.log("stars").alias("label"),
            assemble_features(features),
        )
    )
