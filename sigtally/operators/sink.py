"""Writing totals ``(sourceIp, window, size)`` to the totals table.

An insert-only sink adds each total as a new row; with at-least-once delivery
and windows that fire more than once this leaves exact repeats and pairs with
several, growing totals. ``merge_totals`` is the idempotent alternative: it
replaces the rows of every ``(sourceIp, window)`` it writes, and ``upsert_days`` writes
only the days that change. The repair
helpers find and remove what the insert-only sink left behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["sourceIp", "window"]
COLUMNS = ["sourceIp", "window", "size"]


def append_totals(target: DataFrame, totals: DataFrame) -> DataFrame:
    """The table after inserting every new total as a plain row."""
    return target.select(*COLUMNS).unionByName(totals.select(*COLUMNS))


def merge_totals(target: DataFrame, totals: DataFrame) -> DataFrame:
    """The table after an upsert on ``(sourceIp, window)``: earlier rows of a
    written pair are replaced by its one new total; other rows (NULL keys
    included) stay as they are. Merging the same totals twice is a no-op.

    The anti-join shuffles only the keys of the new totals, or broadcasts them
    when AQE measures them small.
    """
    new = totals.select(*COLUMNS)
    kept = target.select(*COLUMNS).join(new.select(*KEY), on=KEY, how="left_anti")
    return kept.unionByName(new)


def upsert_days(target: DataFrame, totals: DataFrame, path: str) -> DataFrame:
    """The table after ``merge_totals``, of which only the days that ``totals`` touches are written,
    to the new folder ``path`` as partitions ``day=yyyy-MM-dd``. Each holds all rows of its day, so
    it can take the place of that day's partition. Other days, and rows without a window, are read
    from ``target`` as they are. ``totals`` is read several times, so it should be a written table.
    """
    day = F.left("window", F.lit(10)).alias("day")
    days = totals.select(day).distinct()
    stored = target.select(*COLUMNS, day)
    merged = merge_totals(stored.join(days, "day", "left_semi"), totals).select("*", day)
    # Rows of a day share few files, and a large day is split over several.
    merged.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    written = target.sparkSession.read.schema(merged.schema).parquet(path)
    return stored.join(days, "day", "left_anti").unionByName(written).select(*COLUMNS)


def distinct_totals(target: DataFrame) -> DataFrame:
    """One row per distinct ``(sourceIp, window, size)``; NULLs and NaNs compare
    equal. Duplicates are removed map-side first (partial aggregation)."""
    return target.select(*COLUMNS).dropDuplicates(COLUMNS)


def conflicting_totals(target: DataFrame) -> DataFrame:
    """Pairs holding more than one distinct non-NULL total: ``rows`` counts all
    the pair's rows, ``versions`` its distinct totals, plus their range."""
    keyed = target.where(F.col("sourceIp").isNotNull() & F.col("window").isNotNull())
    # Two partial-aggregated steps instead of a DISTINCT aggregate: first collapse
    # exact repeats, then summarise each pair.
    per_value = keyed.groupBy("sourceIp", "window", "size").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_value.groupBy(*KEY).agg(
        F.sum("_n").alias("rows"),
        F.count("size").alias("versions"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    )
    return summary.where(F.col("versions") > 1).select(*KEY, "rows", "versions", "min_size", "max_size")


def reconcile_totals(target: DataFrame, totals: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Every pair of the totals table or of the recomputed ``totals``, with both sides' sizes and
    a ``status``: ``agrees`` if each stored size is within ``tolerance`` of the computed one
    (relative to it), else ``differs``, ``computed_only`` or ``stored_only``. Stored rows
    with a NULL key are left out. NaN agrees only with NaN, and a NULL size with nothing."""
    stored = target.where(F.col("sourceIp").isNotNull() & F.col("window").isNotNull()).groupBy(*KEY).agg(
        F.count("*").alias("stored_rows"), F.count("size").alias("_sizes"), F.min("size").alias("stored_min"), F.max("size").alias("stored_max")
    )
    computed = F.col("computed_size")

    def close(stored_size: Column) -> Column:
        finite = F.abs(computed) < float("inf")
        return (stored_size == computed) | (finite & (F.abs(stored_size - computed) <= F.abs(computed) * tolerance))

    agrees = (F.col("_sizes") == F.col("stored_rows")) & close(F.col("stored_min")) & close(F.col("stored_max"))
    status = (
        F.when(F.col("stored_rows").isNull(), "computed_only")
        .when(F.col("_computed").isNull(), "stored_only")
        .when(agrees, "agrees")
        .otherwise("differs")
    )
    both = totals.select(*KEY, F.col("size").alias("computed_size"), F.lit(True).alias("_computed")).join(stored, KEY, "full_outer")
    return both.select(*KEY, "computed_size", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "stored_min", "stored_max", status.alias("status"))


def write_jdbc(totals: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Insert totals into a database table over JDBC, in batches of
    ``batch_size`` rows per round trip from each partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    totals.select(*COLUMNS).write.jdbc(url=url, table=table, mode="append", properties=props)


def jdbc_sink(url: str, table: str, properties: dict[str, str] | None = None):
    """A ``sink(totals, batch_id)`` for streams that inserts each batch's totals
    over JDBC. Inserts are at-least-once: a batch replayed after a failure
    inserts again, so give the table a replacing key on ``(sourceIp, window)``
    or repair it with ``distinct_totals``."""

    def sink(totals: DataFrame, batch_id: int) -> None:
        write_jdbc(totals, url, table, properties)

    return sink
