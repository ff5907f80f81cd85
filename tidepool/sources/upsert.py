"""Keyed upsert sinks: a merge-on-read file table and a JDBC merge.

``ChangelogTable`` keeps a base snapshot plus the changes of each micro-batch.
A replayed batch leaves the table unchanged; reading the table keeps, per key,
the row with the greatest change order (base rows lose to any change).  The
writes are append-only and the read is an ordinary distributed ``max_by``
per key, so neither grows worse with table size or key skew.

``upsert_jdbc`` is the form for a MySQL table: the batch's latest row per key
goes to a staging table over JDBC in parallel, then a single ``REPLACE``
statement (run by the caller's ``execute_sql``) applies it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.util import names
from tidepool.operators.aggregate import best_record
from tidepool.sources.batches import CommittedBatches


class ChangelogTable:
    """A keyed table at ``path`` maintained by upserts (merge on read)."""

    def __init__(self, spark: SparkSession, path: str, keys, columns, order_type: str):
        self.base = CommittedBatches(spark, f"{path.rstrip('/')}/base")
        self.changes = CommittedBatches(spark, f"{path.rstrip('/')}/changes")
        self.keys = names(keys)
        self.columns = names(columns)
        self.order_type = order_type

    def initialize(self, base: DataFrame) -> None:
        """Write the starting rows, which rank below every change, unless the table has some."""
        self.base.write(base.select(*self.keys, *self.columns, F.lit(None).cast(self.order_type).alias("_order")), 0)

    def apply(self, changes: DataFrame, order: Column, batch_id: int) -> None:
        """Upsert ``changes`` (any number of rows per key) as batch ``batch_id``.

        Only the latest row per key, by ``order``, is kept.  A batch that was
        applied already is left as it is.
        """
        latest = best_record(changes.withColumn("_order", order), self.keys,
                             [*self.columns, "_order"], [F.col("_order")])
        self.changes.write(latest, batch_id)

    def current(self) -> DataFrame:
        """The table as it stands: one row per key, its latest version."""
        rows = self.base.read()
        if self.changes.last() >= 0:
            rows = rows.unionByName(self.changes.read())
        latest = best_record(rows, self.keys, [*self.columns, "_order"],
                             [F.col("_order").isNotNull(), F.col("_order")])
        return latest.drop("_order")


def upsert_jdbc(df: DataFrame, url: str, table: str, keys, order, execute_sql: Callable[[str], None],
                staging: str | None = None, properties: dict | None = None,
                partitions: int = 8) -> None:
    """Put the latest row per key of ``df`` into a MySQL table whose primary key is ``keys``.

    ``execute_sql`` runs one statement on the database (credentials and
    driver are the caller's).  The staging table is overwritten on each call,
    so a replayed batch merges the same rows again and changes nothing.
    """
    keys = names(keys)
    order = [order] if isinstance(order, (str, Column)) else list(order)
    order_names = [o for o in order if isinstance(o, str)]
    cols = [c for c in df.columns if c not in keys and c not in order_names]
    latest = best_record(df, keys, cols, [F.struct(*[F.col(o) if isinstance(o, str) else o
                                                      for o in order])])
    staging = staging or f"{table}_staging"
    (latest.repartition(partitions).write.mode("overwrite")
           .jdbc(url, staging, properties=properties or {}))
    execute_sql(replace_statement(table, staging, [*keys, *cols]))


def replace_statement(table: str, staging: str, columns: list[str]) -> str:
    """MySQL's upsert of one table into another, by the primary key of ``table``."""
    listed = ", ".join(f"`{c}`" for c in columns)
    return f"REPLACE INTO {table} ({listed}) SELECT {listed} FROM {staging}"
