"""Declared schemas and readers of the raw landing tables.

Raw tables live as Parquet (one file or folder per table) under a source
root. Change logs are read against a declared envelope schema so that a
drifting upstream cannot change column types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAYBILL_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("collect_type", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_complex_id", T.LongType()),
    T.StructField("receiver_province_id", T.StringType()),
    T.StructField("receiver_city_id", T.StringType()),
    T.StructField("receiver_district_id", T.StringType()),
    T.StructField("receiver_address", T.StringType()),
    T.StructField("receiver_name", T.StringType()),
    T.StructField("sender_complex_id", T.LongType()),
    T.StructField("sender_province_id", T.StringType()),
    T.StructField("sender_city_id", T.StringType()),
    T.StructField("sender_district_id", T.StringType()),
    T.StructField("sender_name", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("cargo_num", T.LongType()),
    T.StructField("amount", T.DecimalType(16, 2)),
    T.StructField("estimate_arrive_time", T.StringType()),
    T.StructField("distance", T.DecimalType(16, 2)),
    T.StructField("create_time", T.StringType()),
    T.StructField("update_time", T.StringType()),
    T.StructField("is_deleted", T.StringType()),
])

MEMBER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login_name", T.StringType()),
    T.StructField("nick_name", T.StringType()),
    T.StructField("passwd", T.StringType()),
    T.StructField("real_name", T.StringType()),
    T.StructField("phone_num", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("user_level", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("update_time", T.StringType()),
    T.StructField("is_deleted", T.StringType()),
])


def envelope(row: T.StructType) -> T.StructType:
    """Change-record envelope: op, before and after images, source ts, landing day."""
    return T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("ts", T.LongType()),
        T.StructField("dt", T.StringType()),
    ])


WAYBILL_ENVELOPE = envelope(WAYBILL_ROW)
MEMBER_ENVELOPE = envelope(MEMBER_ROW)

APP_LOG_SCHEMA = T.StructType([
    T.StructField("log", T.StringType()),
    T.StructField("dt", T.StringType()),
])

# Change logs and other tables read with a declared schema.
DECLARED = {
    "waybill_log": WAYBILL_ENVELOPE,
    "member_log": MEMBER_ENVELOPE,
    "app_log": APP_LOG_SCHEMA,
}

# Dimension tables of fixed size, with the row bound under which a broadcast
# is allowed. Above the bound the join falls back to a shuffle join.
DIMENSION_ROW_BOUNDS = {
    "regions": 200_000,
    "organs": 200_000,
    "code_book": 100_000,
    "skus": 500_000,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; change logs and the app log use their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def read_changes(spark: SparkSession, path: str, row: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read change envelopes (JSON lines or Parquet) with typed images."""
    return spark.read.schema(envelope(row)).format(fmt).load(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated snapshot; an empty field is NULL."""
    return spark.read.schema(schema).option("sep", "\t").option("nullValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with header, UTF-8 BOM, doubled quotes and quoted line breaks."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("encoding", "UTF-8").csv(path))


_checked_bounds: dict[tuple[str, str], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int, cache_key: str | None = None) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The proof reads at most ``max_rows + 1`` rows. When the table is larger
    the frame is returned unhinted and Spark plans a shuffle join.
    """
    spark = df.sparkSession
    key = (spark.sparkContext.applicationId, cache_key) if cache_key else None
    if key is not None and key in _checked_bounds:
        small = _checked_bounds[key]
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _checked_bounds[key] = small
    return F.broadcast(df) if small else df


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a fixed-size dimension, broadcast when its row bound holds."""
    df = read_table(spark, root, name)
    return bounded_broadcast(df, DIMENSION_ROW_BOUNDS[name], cache_key=table_path(root, name))
