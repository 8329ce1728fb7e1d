"""Member (user account) models shared by both businesses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.config import DEFAULT_SPAN_START, OPEN_END
from lamina.functions import (
    epoch_days_to_date,
    iso_to_instant,
    local_day_of_instant,
    local_day_of_millis,
    mask_email,
    mask_first_char,
    mask_phone,
    md5_hex,
    millis_to_instant,
    valid_email,
    valid_phone,
)
from lamina.operators.changes import delete_then_update_create_read, live_state, op_rank
from lamina.sources.keyed import insert_missing, replace_keys, with_stored_days
from lamina.sources.tables import read_table


def member_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_log")


def member_current(spark: SparkSession, root: str) -> DataFrame:
    """Current profile of every member (deletes remove, late records never win)."""
    cols = ("login_name", "nick_name", "real_name", "phone_num", "email", "user_level", "gender")
    state = live_state(member_changes(spark, root), delete_then_update_create_read(), key_name="member_id",
                       fields=cols)
    a = "after."
    return state.select(
        "member_id", *[F.col(a + c).alias(c) for c in
                       ("login_name", "nick_name", "real_name", "phone_num", "email", "user_level", "gender")],
        millis_to_instant(F.col("ts")).alias("last_change_time"))


def member_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each member's earliest known image (ties: r before c before u)."""
    return first_images(member_changes(spark, root))


def load_first_seen(path: str, changes: DataFrame) -> None:
    """Append the first images of members that the table at ``path`` doesn't hold yet."""
    insert_missing(path, first_images(changes), ["member_id"])


def first_images(changes: DataFrame) -> DataFrame:
    """Earliest after image per member among ``changes``."""
    first = (changes.where(F.col("after.id").isNotNull())
             .groupBy(F.col("after.id").alias("member_id"))
             .agg(F.min(F.struct(F.col("ts"), op_rank(("r", "c", "u")).alias("_r"),
                                 F.col("op"), F.col("after"))).alias("w")))
    return first.select(
        "member_id", F.col("w.after.login_name").alias("login_name"),
        F.col("w.after.phone_num").alias("phone_num"), F.col("w.after.email").alias("email"),
        millis_to_instant(F.col("w.ts")).alias("first_time"), F.col("w.op").alias("first_op"))


def member_masked_dim(spark: SparkSession, root: str) -> DataFrame:
    """Current members with masked name, phone and e-mail."""
    state = live_state(member_changes(spark, root), delete_then_update_create_read(), key_name="member_id",
                       fields=["real_name", "phone_num", "email", "user_level", "gender", "birthday"])
    a = "after."
    return state.select(
        "member_id",
        mask_first_char(F.col(a + "real_name")).alias("name_masked"),
        mask_phone(F.col(a + "phone_num")).alias("phone_masked"),
        mask_email(F.col(a + "email")).alias("email_masked"),
        F.col(a + "user_level").alias("user_level"), F.col(a + "gender").alias("gender"),
        epoch_days_to_date(F.col(a + "birthday")).alias("birthday"),
        local_day_of_millis(F.col("ts")).alias("start_date"))


def _history_rows(changes: DataFrame, span_start: dt.date) -> DataFrame:
    """The image of each member's last record per change day."""
    day = F.when(F.col("op") == "r", F.lit(span_start)).otherwise(local_day_of_millis(F.col("ts")))
    return (changes.where(F.col("after.id").isNotNull() & (F.col("op") != "d"))
            .withColumn("start_date", day)
            .groupBy(F.col("after.id").alias("member_id"), "start_date")
            .agg(F.max(F.struct(F.col("ts"), op_rank(("r", "c", "u")).alias("_r"),
                                F.col("after"))).getField("after").alias("img")))


def _history_columns(versions: DataFrame) -> DataFrame:
    i = "img."
    return versions.select(
        "member_id", "start_date", "end_date",
        F.col(i + "login_name").alias("login_name"), F.col(i + "user_level").alias("user_level"),
        md5_hex(F.col(i + "passwd")).alias("passwd_md5"),
        md5_hex(F.col(i + "real_name")).alias("real_name_md5"),
        md5_hex(valid_phone(F.col(i + "phone_num"))).alias("phone_md5"),
        md5_hex(valid_email(F.col(i + "email"))).alias("email_md5"),
        epoch_days_to_date(F.col(i + "birthday")).alias("birthday"))


def history_of(changes: DataFrame, span_start: dt.date = DEFAULT_SPAN_START) -> DataFrame:
    """Type-2 versions of the members in ``changes``, with hashed personal fields.

    A member's versions are its change days in order, each ending the day
    before the next one starts. The window runs per member over at most one row
    per change day.
    """
    w = Window.partitionBy("member_id").orderBy("start_date")
    versions = _history_rows(changes, span_start).withColumn(
        "end_date", F.coalesce(F.date_sub(F.lead("start_date").over(w), 1), F.lit(OPEN_END)))
    return _history_columns(versions)


def member_history(spark: SparkSession, root: str, span_start: dt.date = DEFAULT_SPAN_START) -> DataFrame:
    """Type-2 history of all members, equal to merging the log one landing day after another."""
    return history_of(member_changes(spark, root), span_start)


def merge_landed_changes(path: str, changes: DataFrame, landed: DataFrame, staging: str,
                         span_start: dt.date = DEFAULT_SPAN_START) -> list[dt.date]:
    """Bring the member history at ``path`` up to date after the records ``landed`` arrived.

    The history is stored by end date, with the current versions in the open
    partition. Only partitions that change are written; returns their end dates.

    ``changes`` is the log so far, ``landed`` included. Only members with landed
    records get new versions, but from all their records. A record that lands
    days after its change thus takes its place between older versions, and
    merging a day again changes nothing. ``staging`` is a folder that doesn't exist yet.
    """
    touched = landed.select(F.col("after.id").alias("member_id")).distinct()
    theirs = changes.join(touched, F.col("after.id") == F.col("member_id"), "left_semi")
    versions = with_stored_days(path, history_of(theirs, span_start), ["member_id"], "end_date")
    return replace_keys(path, versions, ["member_id"], "end_date", staging)


def members_registered(spark: SparkSession, root: str) -> DataFrame:
    """Members with a snapshot or insert record and their registration day."""
    return (member_changes(spark, root).where(F.col("op").isin("c", "r") & F.col("after.id").isNotNull())
            .groupBy(F.col("after.id").alias("user_id"))
            .agg(F.min(F.struct("ts", F.col("after.create_time").alias("ct"))).getField("ct").alias("ct"))
            .select("user_id", local_day_of_instant(iso_to_instant(F.col("ct"))).alias("register_day")))
