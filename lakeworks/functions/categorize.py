"""Labels from thresholds or value sets, and 0/1 indicator flags."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_thresholds(value, rules: Sequence[tuple[Column, object]], default) -> Column:
    """The label of the first matching (predicate, label) pair, else `default`."""
    expr = None
    for predicate, label in rules:
        expr = F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def upper_bound_labels(value, bounds: Sequence[tuple[int, object]], default) -> Column:
    """Label by inclusive upper bounds in ascending order: value <= bound gives its label."""
    v = _col(value)
    return bucket_thresholds(v, [(v <= b, label) for b, label in bounds], default)


def map_categories(value, groups: dict[str, Iterable[str]], default: str) -> Column:
    """Map exact values (case-sensitive) to the category of the set that holds them."""
    v = _col(value)
    return bucket_thresholds(v, [(v.isin(list(members)), cat) for cat, members in groups.items()], default)


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, 0 when it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")
