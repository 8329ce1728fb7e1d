"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamina.session import scratch_path

#: Spark's setting that deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder that ``saved`` made for each table.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs and retried tasks read files that every
    executor can reach instead of computing ``df`` again. Spark deletes the shuffle
    files behind the table as soon as it is complete, so that a job of many steps
    doesn't keep those of all steps on the executors' disks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``saved`` returned and that nothing reads any more."""
    for table in tables:
        place = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        place.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(place, True)


def row_key(*columns: str) -> Column:
    """A 64-bit key of the given columns; NULL counts as a value of its own."""
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def with_computed(df: DataFrame, fields: dict[str, tuple[str, pa.DataType]],
                  make: Callable[[], Callable[[pa.RecordBatch], dict[str, list | pa.Array]]]) -> DataFrame:
    """Add columns that Python computes from Arrow batches, one batch at a time.

    ``fields`` gives each new column's SQL type and Arrow type; columns of the
    same name are replaced. ``make`` runs once per task and returns the function
    that computes the new columns of a batch.
    """
    df = df.drop(*fields)
    schema = T.StructType(df.schema.fields + [
        T.StructField(name, T._parse_datatype_string(sql)) for name, (sql, _) in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            found = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(v if isinstance(v := found[name], pa.Array) else pa.array(v, kind)
                                   for name, (_, kind) in fields.items())],
                names=[*batch.schema.names, *fields])

    return df.mapInArrow(run, schema)
