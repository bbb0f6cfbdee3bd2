"""Serving sink: publish copies of marts to an external database over JDBC.

Each publish drops and recreates the target table (`overwrite` without truncation), so the
serving copy always has the mart's current columns. Writes run in parallel from the executors;
`num_partitions` caps the concurrent connections the database sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_table(df: DataFrame, url: str, table: str, properties: dict | None = None, num_partitions: int = 8) -> None:
    """Drop and recreate `table` at the JDBC `url` with the rows of `df`."""
    props = {"truncate": "false", **(properties or {})}
    df.coalesce(num_partitions).write.mode("overwrite").jdbc(url, table, properties=props)


def publish_tables(marts: dict[str, DataFrame], url: str, properties: dict | None = None, schema: str | None = None) -> list[str]:
    """Publish several marts after a build; returns the qualified table names written."""
    written = []
    for name, df in marts.items():
        target = f"{schema}.{name}" if schema else name
        publish_table(df, url, target, properties)
        written.append(target)
    return written
