"""Tables keyed by doc_id that change without rewriting what stays.

A table is a folder of generations. Each adds rows, and names documents whose
rows in earlier generations no longer count:

* ``rows/generation=N``: what generation N added;
* ``deleted/generation=N``: (doc_id) of the documents it removed or replaced;
* ``committed/generation=N``: written last. Readers see committed generations
  only, so an interrupted change leaves the table as it was, and the next change
  overwrites its remains.

Compaction writes what readers see as the first generation of a new table. Only
one job may change a table at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelex.sources.store import table_exists


def _write(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


def latest(spark: SparkSession, path: str) -> int:
    """Number of the last committed generation; -1 if there is no table yet."""
    if not table_exists(spark, f"{path}/committed"):
        return -1
    return spark.read.schema("generation int").parquet(f"{path}/committed").agg(F.max("generation")).first()[0]


def change(path: str, added: DataFrame, removed: DataFrame | None = None, write: Callable[[DataFrame, str], None] = _write) -> None:
    """Take away all rows of the documents in ``removed`` and then add ``added``.

    Both may be read from the table itself. ``write`` stores the added rows in a
    folder, in case they need an order of their own.
    """
    spark = added.sparkSession
    number = latest(spark, path) + 1
    gone = spark.createDataFrame([], "doc_id bigint") if removed is None else removed.select(F.col("doc_id").cast("bigint")).distinct()
    write(added, f"{path}/rows/generation={number}")
    _write(gone, f"{path}/deleted/generation={number}")
    _write(spark.range(1), f"{path}/committed/generation={number}")


def read(spark: SparkSession, path: str, columns: str | None = None) -> DataFrame:
    """The rows that count, without those of removed documents. ``columns``, a
    schema with doc_id, leaves columns and fields of structs in the files unread."""
    last = latest(spark, path)
    if last < 0:
        raise ValueError(f"there is no table in {path}")
    reader = spark.read.schema(f"{columns}, generation int") if columns else spark.read
    rows = reader.parquet(f"{path}/rows").where(F.col("generation") <= last)
    removed = (spark.read.schema("doc_id bigint, generation int").parquet(f"{path}/deleted").where(F.col("generation") <= last)
               .groupBy(F.col("doc_id").alias("removed_id")).agg(F.max("generation").alias("removed_at")))
    later = (F.col("doc_id") == F.col("removed_id")) & (F.col("generation") < F.col("removed_at"))
    return rows.join(removed, later, "left_anti").drop("generation")


def compact(spark: SparkSession, path: str, out_path: str, write: Callable[[DataFrame, str], None] = _write) -> None:
    """Write the rows that count to a new table, dropping all others for good."""
    if latest(spark, out_path) >= 0:
        raise ValueError(f"there already is a table in {out_path}")
    change(out_path, read(spark, path), write=write)
