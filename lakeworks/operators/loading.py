"""Load strategies as DataFrame operators: append, append-new-content, upsert, schema changes.

These are pure: they take the stored rows and a batch and return what to write, so they are
easy to test and to reason about. `lakeworks.jobs.loading` applies them to stored tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.calendar import parse_iso8601
from lakeworks.functions.text import snake_case


def content_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of the business columns as JSON; NULL fields are omitted, so NULL equals NULL
    and two rows hash alike exactly when their content is equal."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-row replacement: stored rows whose key is in the batch go, the batch comes in."""
    return stored.join(batch.select(*keys).distinct(), list(keys), "left_anti").unionByName(batch)


def append_new(stored: DataFrame | None, batch: DataFrame, hash_col: str) -> DataFrame:
    """Batch rows whose content hash is not stored yet (the batch must be deduplicated)."""
    if stored is None:
        return batch
    return batch.join(stored.select(hash_col).distinct(), hash_col, "left_anti")


def rows_after_stored_max(source: DataFrame, stored: DataFrame | None, column: str, inclusive: bool = False, floor=None) -> DataFrame:
    """Source rows whose `column` is past the stored table's maximum of it.

    `inclusive` keeps rows equal to the maximum (>=) instead of only newer ones (>). Without a
    `floor`, an empty or missing stored table lets every row through; with one, the floor
    stands in for the missing maximum. The maximum is a scalar subquery.
    """
    if stored is None:
        if floor is None:
            return source
        return source.where((F.col(column) >= F.lit(floor)) if inclusive else (F.col(column) > F.lit(floor)))
    top = stored.agg(F.max(column)).scalar()  # scalar subquery, evaluated once
    m = F.coalesce(top, F.lit(floor)) if floor is not None else top
    c = F.col(column)
    past = (c >= m) if inclusive else (c > m)
    return source.where(m.isNull() | past)


def flatten_records(df: DataFrame, sep: str = "__") -> DataFrame:
    """Nested struct fields become top-level columns `parent__child`; names become snake_case.

    A NULL struct gives NULL fields. Arrays and maps are kept as they are.
    """

    def walk(field: T.StructField, path: list[str]):
        if isinstance(field.dataType, T.StructType):
            for child in field.dataType.fields:
                yield from walk(child, path + [child.name])
        else:
            col = F.col(".".join(f"`{p}`" for p in path))
            yield col.alias(sep.join(snake_case(p) for p in path))

    return df.select(*[c for f in df.schema.fields for c in walk(f, [f.name])])


def evolve_union(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by name; a column only one side has is added, reading NULL on the other side."""
    return stored.unionByName(batch, allowMissingColumns=True)


def conform_to_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Conform a batch to a declared schema.

    Source names are matched after snake_case conversion. Text becomes a timestamp through the
    ISO-8601 parser (unparseable text gives NULL); other types are cast with `try_cast`.
    Declared columns the batch lacks are NULL; undeclared columns are dropped.
    """
    by_name = {snake_case(f.name): f for f in df.schema.fields}
    out = []
    for field in declared.fields:
        src = by_name.get(field.name)
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{src.name}`")
        if src.dataType == field.dataType:
            out.append(col.alias(field.name))
        elif isinstance(field.dataType, T.TimestampType) and isinstance(src.dataType, T.StringType):
            out.append(parse_iso8601(col).alias(field.name))
        else:
            out.append(col.try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def sync_columns(stored: DataFrame, model: DataFrame) -> DataFrame:
    """Project stored rows onto a changed model's columns before merging its output.

    Columns the model added read NULL, columns it removed are dropped, and columns whose type
    changed are cast (`try_cast`, so values that no longer fit become NULL).
    """
    have = {f.name: f.dataType for f in stored.schema.fields}
    cols = []
    for field in model.schema.fields:
        if field.name not in have:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif have[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return stored.select(*cols)
