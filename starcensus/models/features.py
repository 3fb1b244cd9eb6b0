"""Feature engineering and the train/test split for the numeric models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_ONE_IN = 5

LISTED_COUNTS = ("stars", "forks", "open_issues", "size_kb")
ENRICHED_COUNTS = (
    "eco_subscribers",
    "eco_total_commits",
    "eco_total_committers",
    "eco_tags_count",
)
FILE_KINDS = (
    "changelog",
    "code_of_conduct",
    "codeowners",
    "contributing",
    "funding",
    "governance",
    "license",
    "readme",
    "security",
)

# Inactivity has a nonlinear effect, so use thresholds such as "maintained in the last six months".
_IDLE_STEPS_DAYS = (90, 180, 365, 730)
_MAX_YEARS = 25


def role(has_label_sql: str) -> Column:
    """Assign ``unlabeled``, ``test`` or ``train``. The split is by id, so is stable across runs."""
    return F.expr(f"""CASE
            WHEN ({has_label_sql}) IS NOT TRUE THEN 'unlabeled'
            WHEN repo_id % {TEST_ONE_IN} = 0 THEN 'test'
            ELSE 'train'
        END AS role""")


def log_count(name: str) -> str:
    """Return SQL for ``ln(1 + count)``, treating null and negative counts as 0."""
    return f"log1p(greatest({name}, 0))"


def indicator_sql(condition: str) -> str:
    return f"IF({condition}, 1D, 0D)"


def assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features")


def activity_features(as_of: date) -> list[str]:
    """Return SQL feature expressions for a repository's size, age, inactivity and governance.

    Every feature is finite and bounded. Nulls are imputed as 0, with missing-value indicators.
    """

    def days_since(column: str) -> str:
        return f"datediff(DATE '{as_of}', CAST({column} AS date))"

    timestamp_cols = ("created_at", "pushed_at", "updated_at")
    nullable_cols = (
        "stars",
        "forks",
        *timestamp_cols,
        "eco_subscribers",
        "eco_total_commits",
        "eco_files",
    )
    return [
        *map(log_count, LISTED_COUNTS + ENRICHED_COUNTS),
        *[
            f"least(greatest({days_since(column)} / 365, 0), {_MAX_YEARS})"
            for column in timestamp_cols
        ],
        *[
            indicator_sql(f"{days_since('pushed_at')} > {days}")
            for days in _IDLE_STEPS_DAYS
        ],
        *[indicator_sql(f"array_contains(eco_files, '{kind}')") for kind in FILE_KINDS],
        *[indicator_sql(f"{name} IS NULL") for name in nullable_cols],
        "IF(eco_dds BETWEEN 0 AND 1, eco_dds, 0)",
        indicator_sql("license != ''"),
        indicator_sql("eco_tags_count > 0"),
    ]
