"""Declarative data quality checks.

A check passes when it finds no violations. Nulls fail only the `not_null` check.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from deedflow.operators.joins import salted_lookup
from deedflow.sources.inputs import create_control_table

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column of a named model."""

    model: str
    column: str
    name: ClassVar[str]
    counts_values: ClassVar[bool] = False

    @abstractmethod
    def offending_values(self, models: Models) -> DataFrame:
        """Return each `value` that fails the check, with its `row_count`."""

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the model's rows that fail the check."""
        offending_df = self.offending_values(models).select(
            col("value").alias(self.column)
        )
        return salted_lookup(
            models[self.model], offending_df, [self.column], "left_semi"
        )

    def _count_values(self, df: DataFrame) -> DataFrame:
        return df.groupBy(col(self.column).alias("value")).agg(
            count("*").alias("row_count")
        )


class RowCheck(Check):
    """A check that evaluates each row independently."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""

    def failing_rows(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.fails())

    def offending_values(self, models: Models) -> DataFrame:
        return self._count_values(self.failing_rows(models))


class NotNull(RowCheck):
    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


class Positive(RowCheck):
    name = "positive"

    def fails(self) -> Column:
        return col(self.column) <= 0


@dataclass(frozen=True)
class NotFuture(RowCheck):
    as_of: date
    name = "not_future"

    def fails(self) -> Column:
        return col(self.column) > self.as_of


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    values: tuple[str, ...]
    name = "accepted_values"
    counts_values = True

    def fails(self) -> Column:
        return ~col(self.column).isin(*self.values)


class Unique(Check):
    name = "unique"
    counts_values = True

    def offending_values(self, models: Models) -> DataFrame:
        return self._count_values(models[self.model]).filter(
            "value IS NOT NULL AND row_count > 1"
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check: every non-null value must exist in the parent model's column."""

    parent: str
    parent_column: str
    name = "relationships"

    def offending_values(self, models: Models) -> DataFrame:
        parent_keys_df = (
            models[self.parent]
            .select(col(self.parent_column).alias("value"))
            .distinct()
        )
        child_keys_df = self._count_values(models[self.model]).filter(
            "value IS NOT NULL"
        )
        return child_keys_df.join(parent_keys_df, "value", "left_anti")


class ChecksFailed(Exception):
    """Raised when required data quality checks fail."""


@dataclass(frozen=True)
class CheckReport:
    """One result row per check with its `failures` count, plus the list of failed checks."""

    results: DataFrame
    failed: list[Check]

    @property
    def passed(self) -> bool:
        return not self.failed

    def require_passed(self) -> None:
        """Raise `ChecksFailed` listing the failed checks, if there are any."""
        if self.failed:
            names = (
                f"{check.name}({check.model}.{check.column})" for check in self.failed
            )
            raise ChecksFailed(", ".join(names))


def offending_values(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return the `row_count` per `model`, `test`, `column_name` and failing `value` (as a string).

    All row-level checks on a model share one scan, and only their failures are shuffled. Models
    backed by the same DataFrame object also share that scan, and their common checks run only once.
    """
    canonical_names = {}
    row_checks = defaultdict(list)
    aggregate_checks = defaultdict(list)
    for check in checks:
        model = canonical_names.setdefault(models[check.model], check.model)
        if isinstance(check, RowCheck):
            row_checks[model].append(check)
        else:
            aggregate_checks[replace(check, model=model)].append(
                struct(*_label_columns(check))
            )
    failure_dfs = [
        _count_row_failures(models[model], model_checks)
        for model, model_checks in row_checks.items()
    ]
    for check, labels in aggregate_checks.items():
        columns = [inline(array(*labels)), col("value").cast("string"), "row_count"]
        failure_dfs.append(check.offending_values(models).select(*columns))
    return reduce(DataFrame.unionByName, failure_dfs)


def run_checks(models: Models, checks: Sequence[Check]) -> CheckReport:
    """Run all checks in a single query, without stopping at the first failure.

    `failures` counts offending values for `unique` and `accepted_values`, and rows for the others.
    """
    offending_df = offending_values(models, checks)
    totals_df = offending_df.groupBy("model", "test", "column_name").agg(
        count("*"), F.sum("row_count")
    )
    failure_counts = {
        tuple(key): (value_count, row_count)
        for *key, value_count, row_count in totals_df.collect()
    }

    results, failed = [], []
    for check in checks:
        key = (check.model, check.name, check.column)
        value_count, row_count = failure_counts.get(key, (0, 0))
        results.append(
            (*key, value_count if check.counts_values else row_count, row_count == 0)
        )
        if row_count:
            failed.append(check)
    schema = (
        "model STRING, test STRING, column_name STRING, failures BIGINT, passed BOOLEAN"
    )
    return CheckReport(
        create_control_table(offending_df.sparkSession, results, schema), failed
    )


def _count_row_failures(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    def build_failure_struct(check: RowCheck) -> Column:
        value = col(check.column).cast("string").alias("value")
        return when(check.fails(), struct(*_label_columns(check), value))

    fails_any = reduce(or_, (check.fails() for check in checks))
    exploded_df = df.select(
        inline(when(fails_any, array(*map(build_failure_struct, checks))))
    )
    failures_df = exploded_df.filter("test IS NOT NULL")
    return failures_df.groupBy(*failures_df.columns).agg(count("*").alias("row_count"))


def _label_columns(check: Check) -> list[Column]:
    labels = {"model": check.model, "test": check.name, "column_name": check.column}
    return [lit(value).alias(name) for name, value in labels.items()]
