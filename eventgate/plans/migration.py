"""Moving tables to another format, with proof that the copy holds the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventgate.sources.tables import TableFormat, is_committed, read_table


def table_fingerprint(table: DataFrame) -> tuple:
    """The number of rows and two sums of row hashes: equal for tables with the same rows, in any order.

    Repeated rows count each time. A hash skips NULL values, so each column also
    adds whether it is NULL.
    """
    values = [part for name in table.columns for part in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(table.agg(F.count(F.lit(1)), *sums).first())


def copy_table(
    spark: SparkSession, source: str, target: str, schema: StructType, stored_as: TableFormat, copy_as: TableFormat, files: int | None = None
) -> int:
    """Copy a table to a new place and format; returns its rows, or fails if the copy holds other rows.

    ``files`` is the most files that the copy may have. A table that does not
    exist yet has nothing to copy.
    """
    if is_committed(spark, target, copy_as):
        raise RuntimeError(f"{target} already holds a table; tables are copied to new places only")
    table = read_table(spark, source, schema, stored_as)
    if table is None:
        return 0
    copy_as.append(table.coalesce(files) if files else table, target)
    original, copied = table_fingerprint(table), table_fingerprint(copy_as.load(spark.read, target, schema))
    if original != copied:
        raise RuntimeError(f"the copy of {source} at {target} holds other rows: {copied} instead of {original}")
    return copied[0]
