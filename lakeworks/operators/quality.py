"""Declarative data-quality checks evaluated on the cluster.

A suite is a list of checks on one table. All row rules of a suite are evaluated in one
aggregation (one scan); each uniqueness rule adds one grouped count. Results are a small lazy
DataFrame, one row per check: check_name, table_name, failed_count, total_count, passed, plus the
rule text. Only counts and at most ten sample values per failing check ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.calendar import hours_between


@dataclass(frozen=True)
class Check:
    """One rule. `kind` is not_null, unique, range, accepted, pattern, min_rows or freshness."""

    name: str
    kind: str
    column: str | None = None
    low: float | None = None
    high: float | None = None
    values: tuple = field(default_factory=tuple)
    pattern: str | None = None
    min_rows: int = 1
    max_age_hours: float | None = None

    def failing(self) -> Column | None:
        """Predicate of a failing row for row rules (NULLs are only the not_null rule's)."""
        c = F.col(self.column) if self.column else None
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "range":
            cond = F.lit(False)
            if self.low is not None:
                cond = cond | (c < self.low)
            if self.high is not None:
                cond = cond | (c > self.high)
            return c.isNotNull() & cond
        if self.kind == "accepted":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.kind == "pattern":
            return c.isNotNull() & ~c.rlike(self.pattern)
        return None

    def rule_text(self) -> str:
        if self.kind == "range":
            return f"{self.column} between {self.low} and {self.high}"
        if self.kind == "accepted":
            return f"{self.column} in {list(self.values)}"
        if self.kind == "pattern":
            return f"{self.column} matches {self.pattern}"
        if self.kind == "min_rows":
            return f"at least {self.min_rows} rows"
        if self.kind == "freshness":
            return f"newest {self.column} within {self.max_age_hours} hours"
        return f"{self.kind} {self.column}"


def not_null(column: str, name: str | None = None) -> Check:
    return Check(name or f"not_null_{column}", "not_null", column)


def unique(column: str, name: str | None = None) -> Check:
    return Check(name or f"unique_{column}", "unique", column)


def in_range(column: str, low=None, high=None, name: str | None = None) -> Check:
    return Check(name or f"range_{column}", "range", column, low=low, high=high)


def accepted(column: str, values: Sequence, name: str | None = None) -> Check:
    return Check(name or f"accepted_{column}", "accepted", column, values=tuple(values))


def pattern(column: str, regex: str, name: str | None = None) -> Check:
    return Check(name or f"pattern_{column}", "pattern", column, pattern=regex)


def min_rows(n: int = 1, name: str = "min_rows") -> Check:
    return Check(name, "min_rows", min_rows=n)


def freshness(column: str, max_age_hours: float, name: str = "freshness") -> Check:
    return Check(name, "freshness", column, max_age_hours=max_age_hours)


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("failed_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("rule", T.StringType()),
    ]
)


def run_suite(df: DataFrame, table_name: str, checks: Sequence[Check], now=None) -> DataFrame:
    """Evaluate a suite; one lazy result row per check, in the order given.

    `now` (a timestamp Column or literal) is the instant freshness is measured against.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, chk in enumerate(checks):
        cond = chk.failing()
        if cond is not None:
            aggs.append(F.count_if(cond).alias(f"_f{i}"))
        elif chk.kind == "freshness":
            aggs.append(F.max(chk.column).alias(f"_f{i}"))
    summary = df.agg(*aggs)
    for i, chk in enumerate(checks):
        if chk.kind == "unique":
            c = F.col(chk.column)
            dup = (
                df.where(c.isNotNull())
                .groupBy(c)
                .agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long"))
            )
            summary = summary.withColumn(f"_f{i}", dup.scalar())  # a scalar subquery per rule
    rows = []
    for i, chk in enumerate(checks):
        total = F.col("_total")
        if chk.kind == "min_rows":
            failed, total = F.when(F.col("_total") < chk.min_rows, 1).otherwise(0), F.lit(1)
        elif chk.kind == "freshness":
            ref = now if isinstance(now, Column) else F.lit(now)
            age = hours_between(F.col(f"_f{i}"), ref)
            failed = F.when(F.col(f"_f{i}").isNull() | (age > chk.max_age_hours), 1).otherwise(0)
            total = F.lit(1)
        else:
            failed = F.col(f"_f{i}")
        rows.append(
            F.struct(
                F.lit(chk.name).alias("check_name"),
                F.lit(table_name).alias("table_name"),
                failed.cast("long").alias("failed_count"),
                total.cast("long").alias("total_count"),
                (failed == 0).alias("passed"),
                F.lit(chk.rule_text()).alias("rule"),
            )
        )
    return summary.select(F.inline(F.array(*rows)))


def failing_samples(df: DataFrame, check: Check, n: int = 10) -> list:
    """Up to `n` failing values of a row rule, or repeated ones of a uniqueness rule (a sample: the limit is the point).

    A missing value says nothing, so a not-null rule gives the whole row as JSON.
    """
    cond = check.failing()
    if check.kind == "not_null":
        return [r[0] for r in df.where(cond).select(F.to_json(F.struct("*"))).limit(n).collect()]
    if check.kind == "unique":
        df = df.where(F.col(check.column).isNotNull()).groupBy(check.column).agg(F.count(F.lit(1)).alias("_n"))
        cond = F.col("_n") > 1
    if cond is None:
        return []
    return [r[0] for r in df.where(cond).select(F.col(check.column).cast("string")).limit(n).collect()]


class QualityGateError(RuntimeError):
    """Raised before a write when a blocking check failed or errored."""


def gate_summary(results: DataFrame) -> DataFrame:
    """One row: checks_total, checks_failed (passed false or NULL), passed."""
    failed = F.count_if(F.col("passed").isNull() | ~F.col("passed"))
    return results.agg(
        F.count(F.lit(1)).alias("checks_total"),
        failed.alias("checks_failed"),
        (failed == 0).alias("passed"),
    )


def enforce_gate(results: DataFrame, what: str) -> list:
    """Collect a suite's (small) results and raise if any check failed."""
    rows = results.collect()
    bad = [r.check_name for r in rows if not r.passed]
    if bad:
        raise QualityGateError(f"{what}: blocking checks failed: {', '.join(bad)}")
    return rows


def strict_schema_failures(df: DataFrame, declared: T.StructType) -> int:
    """Columns missing, extra or of another type than declared (strict: no extra columns)."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sum(1 for n, t in want.items() if n not in have or have[n] != t)
    extra = sum(1 for n in have if n not in want)
    return missing + extra


@dataclass(frozen=True)
class DeclaredColumn:
    """What a table declares of one column: its type, whether NULL is allowed, and rules on its values."""

    name: str
    type: T.DataType
    nullable: bool = False
    unique: bool = False
    low: float | None = None

    def checks(self) -> list[Check]:
        found = [] if self.nullable else [not_null(self.name, f"{self.name} not_null")]
        if self.unique:
            found.append(unique(self.name, f"{self.name} unique"))
        if self.low is not None:
            found.append(in_range(self.name, self.low, None, f"{self.name} range"))
        return found


def column_checks(df: DataFrame, declared: Sequence[DeclaredColumn]) -> list[Check]:
    """The value checks of the declared columns that exist; bounds apply only to columns of the declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    return [c for d in declared if d.name in have for c in d.checks() if c.kind != "range" or have[d.name] == d.type]


def column_report(df: DataFrame, table_name: str, declared: Sequence[DeclaredColumn], results: DataFrame) -> DataFrame:
    """One row per declared column: table_name, column_name, type_ok, failed_count, total_count, passed.

    `results` are those of `column_checks`. Other columns are allowed; a declared one that is missing fails by its type alone.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    columns = df.sparkSession.createDataFrame(
        [(table_name, d.name, have.get(d.name) == d.type) for d in declared], "table_name string, column_name string, type_ok boolean"
    )
    # No row breaks two rules of a column: NULL is neither a repeated value nor out of bounds, and no key has bounds.
    failed = results.groupBy(F.split_part("check_name", F.lit(" "), F.lit(1)).alias("column_name")).agg(F.sum("failed_count").alias("_failed"))
    total = df.agg(F.count(F.lit(1))).scalar()
    count = F.coalesce("_failed", F.lit(0))
    return columns.join(failed, "column_name", "left").select(
        "table_name", "column_name", "type_ok", count.alias("failed_count"), total.alias("total_count"), (F.col("type_ok") & (count == 0)).alias("passed")
    )


def rule_violations(df: DataFrame, violation, columns: Sequence[str]) -> DataFrame:
    """Rows that match a user predicate (a Column or SQL text): a custom rule's failures."""
    cond = F.expr(violation) if isinstance(violation, str) else violation
    return df.where(cond).select(*columns)


def rowcount_parity(source: DataFrame, target: DataFrame, partition: str, tolerance: float = 0.0) -> DataFrame:
    """Per partition present on either side: row counts and |source - target| <= tolerance * source."""
    src = source.groupBy(partition).agg(F.count(F.lit(1)).alias("source_count"))
    dst = target.groupBy(partition).agg(F.count(F.lit(1)).alias("target_count"))
    s, t = F.coalesce("source_count", F.lit(0)), F.coalesce("target_count", F.lit(0))
    return src.join(dst, partition, "full_outer").select(
        partition,
        s.alias("source_count"),
        t.alias("target_count"),
        (F.abs(s - t) <= s * F.lit(tolerance)).alias("passed"),
    )


def aggregate_consistency(
    stored: DataFrame, stored_key: str, stored_value: str, source: DataFrame, source_key: str, recompute: Column,
    key: str, stored_name: str = "stored_total", recomputed_name: str = "recomputed_total",
) -> DataFrame:
    """A stored aggregate against its recomputation per group (keys may be named differently).

    Passes only where both sides have the group and the values are equal (NULL-safe).
    """
    left = stored.select(F.col(stored_key).alias(key), F.col(stored_value).alias(stored_name))
    right = source.where(F.col(source_key).isNotNull()).groupBy(F.col(source_key).alias(key)).agg(
        recompute.alias(recomputed_name)
    )
    both = F.col(stored_name).isNotNull() & F.col(recomputed_name).isNotNull()
    return left.join(right, key, "full_outer").select(
        key, stored_name, recomputed_name, (both & F.col(stored_name).eqNullSafe(F.col(recomputed_name))).alias("passed")
    )
