"""Parsing of the raw app log (one JSON document per line).

Each line is parsed once against a declared schema. Lines that are not JSON
objects, and objects without a page view, are set aside; identical lines
count once however often and on whichever day they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamina.functions import local_day_of_millis, millis_to_instant
from lamina.sources.tables import read_table

S = T.StringType()
COMMON = T.StructType([T.StructField(n, S) for n in
                       ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc", "sid")])
PAGE = T.StructType([
    T.StructField("page_id", S), T.StructField("last_page_id", S), T.StructField("item", S),
    T.StructField("item_type", S), T.StructField("during_time", T.LongType()),
    T.StructField("from_pos_id", S), T.StructField("from_pos_seq", S), T.StructField("refer_id", S),
])
START = T.StructType([T.StructField("entry", S), T.StructField("loading_time", T.LongType())])
ERR = T.StructType([T.StructField("error_code", S), T.StructField("msg", S)])
LOG = T.StructType([
    T.StructField("common", COMMON), T.StructField("page", PAGE), T.StructField("start", START),
    T.StructField("err", ERR), T.StructField("ts", T.LongType()),
])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed document ``j`` to rows holding a ``log`` column."""
    return lines.withColumn("j", F.from_json("log", LOG, {"mode": "PERMISSIVE"}))


def page_views_from(lines: DataFrame, landing_days: bool = False, distinct_lines: bool = True) -> DataFrame:
    """Typed page views from raw (log, dt) rows; identical lines count once.

    With ``landing_days`` each view also carries the set of days its line
    landed on (a replayed line can land on several). ``distinct_lines=False``
    skips the de-duplication shuffle of raw lines; use it only where exact
    repeats cannot change the result (minima, maxima, distinct counts).
    """
    if distinct_lines:
        extra = [F.collect_set("dt").alias("landing_days")] if landing_days else []
        distinct = lines.groupBy("log").agg(F.min("dt").alias("dt"), *extra)
    else:
        distinct = lines
    parsed = parse_lines(distinct).where(F.col("j.page.page_id").isNotNull())
    c, p = "j.common.", "j.page."
    return parsed.select(
        F.col(c + "ar").alias("province_id"), F.col(c + "ba").alias("brand"),
        F.col(c + "ch").alias("channel"), F.col(c + "is_new").alias("is_new"),
        F.col(c + "md").alias("model"), F.col(c + "mid").alias("mid"), F.col(c + "os").alias("os"),
        F.col(c + "uid").alias("user_id"), F.col(c + "vc").alias("version"),
        F.col(c + "sid").alias("session_id"),
        *[F.col(p + n).alias(n) for n in ("page_id", "last_page_id", "item", "item_type",
                                           "from_pos_id", "from_pos_seq", "refer_id", "during_time")],
        F.col("j.ts").alias("ts"),
        millis_to_instant(F.col("j.ts")).alias("view_time"),
        local_day_of_millis(F.col("j.ts")).alias("view_day"),
        F.lower(F.substring_index(F.col(c + "os"), " ", 1)).alias("device"),
        F.col("log").alias("line"),
        *(["landing_days"] if landing_days else []),
    )


def page_views(spark: SparkSession, root: str, distinct_lines: bool = True) -> DataFrame:
    """Page views of the app log, with the raw line kept for tie-breaks.

    ``distinct_lines=False`` is for queries that repeats cannot change; it
    avoids shuffling every raw line of the largest table.
    """
    return page_views_from(read_table(spark, root, "app_log"), distinct_lines=distinct_lines)


# The document schema plus a column that receives the raw text of a line the
# parser cannot read; a line that is valid JSON without a page view leaves it NULL.
CHECKED_LOG = T.StructType(LOG.fields + [T.StructField("_corrupt", S)])


def malformed_from(lines: DataFrame) -> DataFrame:
    """Lines that do not parse as a JSON document, with their landing day."""
    j = F.from_json("log", CHECKED_LOG, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    return (lines.withColumn("_j", j).where(F.col("_j._corrupt").isNotNull())
            .select("log", F.col("dt").alias("landing_day")))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    return malformed_from(read_table(spark, root, "app_log"))


def land_page_views(lines: DataFrame, target: str, quarantine: str) -> None:
    """Write page views by view day, replacing only the days present (never
    appending), and set malformed lines aside by landing day."""
    from lamina.sources.writers import write_partitions
    write_partitions(page_views_from(lines).select(*VIEW_COLUMNS), target, "view_day")
    write_partitions(malformed_from(lines), quarantine, "landing_day")


VIEW_COLUMNS = ["province_id", "brand", "channel", "is_new", "model", "mid", "os", "user_id",
                "version", "session_id", "page_id", "last_page_id", "item", "item_type",
                "from_pos_id", "from_pos_seq", "refer_id", "during_time", "view_time", "view_day"]


def page_view_facts(spark: SparkSession, root: str) -> DataFrame:
    """Typed page-view rows, one per distinct page-view line."""
    return page_views(spark, root).select(*VIEW_COLUMNS)


def first_view(views: DataFrame, keys: list, cols: list[str], name: str = "f") -> DataFrame:
    """Per ``keys``, the fields of the earliest view by (ts, line), as struct ``name``.

    A grouped minimum over a struct combines map-side, so a hot key such as a
    shared kiosk device does not funnel its rows into one task.
    """
    return views.groupBy(*keys).agg(F.min(F.struct("ts", "line", *cols)).alias(name))


def logins(views: DataFrame) -> DataFrame:
    """One login per session: its earliest view that carries a user id."""
    cols = ["user_id", "mid", "channel", "province_id", "version", "model", "brand", "os", "view_time"]
    first = first_view(views.where(F.col("user_id").isNotNull()), ["session_id"], cols)
    return (first.select("session_id", *[F.col(f"f.{c}").alias(c) for c in cols])
            .withColumn("user_id", F.col("user_id").try_cast("bigint"))
            .where(F.col("user_id").isNotNull())
            .withColumnRenamed("view_time", "login_time")
            .withColumn("login_day", local_day_of_millis(F.unix_millis(F.col("login_time")))))
