"""Data-quality rules for flow rows.

All five rules are evaluated in one aggregate (a single pass, partial counts per
task), and reported as one row per rule. The gate raises on the Spark driver
before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rules() -> list[tuple[str, Column]]:
    """Rule name and the condition a violating row meets, in report order."""
    return [
        ("null_labels", F.col("label").isNull()),
        ("label_domain", F.col("label").isNotNull() & ~F.col("label").isin(0, 1)),
        ("negative_duration", F.col("dur") < 0),
        ("negative_bytes", (F.col("sbytes") < 0) | (F.col("dbytes") < 0)),
        ("split_domain", ~F.coalesce(F.col("dataset_split").isin("train", "test"), F.lit(False))),
    ]


class QualityGateError(ValueError):
    """Raised when at least one quality rule has violations."""

    def __init__(self, failed: int, passed: int, details: dict[str, int]):
        self.failed = failed
        self.passed = passed
        self.details = details
        super().__init__(
            f"data quality gate failed: {failed} of {failed + passed} checks failed "
            f"({passed} passed): {details}"
        )


def quality_report(df: DataFrame) -> DataFrame:
    """One row per rule: check, violations, passed. Empty input passes every rule."""
    checks = rules()
    counts = df.agg(*[
        F.coalesce(F.count_if(cond), F.lit(0)).cast("long").alias(name) for name, cond in checks
    ])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return (counts.select(F.expr(f"stack({len(checks)}, {stack}) AS (check, violations)"))
            .withColumn("passed", F.col("violations") == 0))


def quality_gate(df: DataFrame) -> dict[str, int]:
    """Evaluate every rule; raise QualityGateError naming the failed count.

    Returns the violations per rule when all pass. Only five counts reach the
    Spark driver.
    """
    rows = quality_report(df).collect()
    details = {r["check"]: int(r["violations"]) for r in rows}
    failed = sum(1 for v in details.values() if v > 0)
    if failed:
        raise QualityGateError(failed, len(details) - failed, details)
    return details



def quarantine_rules() -> list[tuple[str, Column]]:
    """Quarantine reasons (sorted) and the conditions that break them."""
    return [
        ("bytes", (F.col("sbytes") < 0) | (F.col("dbytes") < 0)),
        ("duration", F.col("dur") < 0),
        ("label", ~F.coalesce(F.col("label").isin(0, 1), F.lit(False))),
    ]


def mark_quarantine(df: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted broken rules) and ``quarantined`` to every row."""
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in quarantine_rules()]),
        lambda r: r.isNotNull(),
    )
    return (df.withColumn("reasons", F.coalesce(reasons, F.array().cast("array<string>")))
            .withColumn("quarantined", F.size("reasons") > 0))


def require_rows(df: DataFrame, what: str = "rows") -> int:
    """Count rows and fail when there are none."""
    n = df.count()
    if n == 0:
        raise ValueError(f"no {what} available")
    return n
