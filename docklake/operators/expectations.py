"""Declarative data quality tests for unique keys and not-null columns."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ExpectationError(RuntimeError):
    """Raised when at least one data quality test fails."""


@dataclass(frozen=True)
class Expectations:
    """Constraints on one model. The uniqueness test ignores null keys; use not-null tests to catch them."""

    model: str
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()


def _build_test_result(
    test_name: str, columns: Iterable[str], violations: Column
) -> Column:
    return F.struct(
        F.lit(test_name).alias("test_name"),
        F.lit(",".join(columns)).alias("column_names"),
        F.coalesce(violations, F.lit(0)).alias("violations"),
    )


def _test_model(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Run all of a model's tests in a single pass."""
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"_nulls_{name}")
        for name in expectations.not_null
    ]
    key_counts = df.groupBy(*expectations.unique).agg(
        F.count("*").alias("_copies"), *null_counts
    )
    results = [
        _build_test_result("not_null", [name], F.sum(f"_nulls_{name}"))
        for name in expectations.not_null
    ]
    if expectations.unique:
        is_duplicate = reduce(
            and_, map(F.isnotnull, expectations.unique), F.col("_copies") > 1
        )
        results.append(
            _build_test_result("unique", expectations.unique, F.count_if(is_duplicate))
        )
    summary = key_counts.agg(F.array(*results).alias("_results"))
    return summary.select(
        F.lit(expectations.model).alias("model_name"), F.inline("_results")
    )


def run_tests(models: Iterable[tuple[DataFrame, Expectations]]) -> DataFrame:
    """Return one row per test, with its ``violations`` count and ``passed`` flag.

    Not-null tests count rows with a null. Uniqueness tests count keys that occur more than once.
    """
    report = reduce(
        lambda a, b: a.union(b),
        (_test_model(df, expectations) for df, expectations in models),
    )
    return report.withColumn("passed", F.col("violations") == 0)


def format_failures(report: DataFrame) -> list[str]:
    """Return one message per failed test in the report, or an empty list if all passed."""
    return sorted(
        f"{row.model_name}: {row.test_name}({row.column_names}) has {row.violations} violations"
        for row in report.filter("NOT passed").collect()
    )


def raise_on_failures(report: DataFrame) -> None:
    """Raise :class:`ExpectationError` listing the failed tests, if there are any."""
    if failures := format_failures(report):
        raise ExpectationError("; ".join(failures))
