"""Express-delivery dimensions and facts (landing, DIM and DWD layers)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.config import DEFAULT_RUN_DATE, DEFAULT_SPAN_START, OPEN_END
from lamina.functions import (
    local_day_of_millis,
    mask_first_char,
    md5_hex,
    millis_text_to_instant,
    millis_to_instant,
)
from lamina.operators.changes import (
    delete_first_then_status,
    first_entry,
    first_transition,
    is_valid_record,
    live_state,
    record_key,
)
from lamina.operators.joins import ancestors
from lamina.plans import logistics_common as lc
from lamina.sources.tables import read_dimension, read_table

# Status moves that define each waybill fact: (before, after). ``None`` as
# before means the insert record; the cancel fact is any entry into 60999.
STAGES = {
    "order": (None, lc.ORDERED),
    "pay": (lc.ORDERED, lc.PAID),
    "pickup": (lc.PAID, lc.PICKED_UP),
    "dispatch": (lc.AWAITING_DISPATCH, lc.DISPATCHED),
    "transfer": (lc.DISPATCHED, lc.TRANSFERRED),
    "deliver": (lc.TRANSFERRED, lc.DELIVERED),
    "sign": (lc.DELIVERED, lc.SIGNED),
}


# ---------------------------------------------------------------- landing

def waybill_change_landing(spark: SparkSession, root: str) -> DataFrame:
    """Typed, de-duplicated change records with a validity flag.

    Identical replays collapse to one row. Invalid records stay in the result
    with ``valid = false``; ``land_changes`` routes them to a quarantine.
    """
    changes = lc.waybill_changes(spark, root).dropDuplicates()
    valid = is_valid_record()
    return changes.select(
        F.when(valid, record_key()).alias("waybill_id"),
        "op",
        F.col("after.status").alias("status"),
        millis_to_instant(F.col("ts")).alias("change_time"),
        F.col("dt").try_cast("date").alias("landing_day"),
        valid.alias("valid"),
    )


def land_changes(landed: DataFrame, target: str, quarantine: str) -> None:
    """Write valid rows by landing day (replacing only days present) and
    invalid rows to the quarantine table, also by landing day."""
    from lamina.sources.writers import write_partitions
    write_partitions(landed.where("valid"), target, "landing_day")
    write_partitions(landed.where("not valid"), quarantine, "landing_day")


# ---------------------------------------------------------------- current state

def waybill_current(spark: SparkSession, root: str) -> DataFrame:
    """Current image of every live waybill from the whole change log."""
    state = live_state(lc.waybill_changes(spark, root), delete_first_then_status(),
                       key_name="waybill_id",
                       fields=["order_no", "status", "user_id", "sender_district_id", "receiver_district_id",
                               "cargo_num", "amount", "create_time", "update_time"])
    a = "after."
    return state.select(
        "waybill_id",
        F.col(a + "order_no").alias("order_no"),
        F.col(a + "status").alias("status"),
        F.col(a + "user_id").alias("user_id"),
        F.col(a + "sender_district_id").alias("sender_district_id"),
        F.col(a + "receiver_district_id").alias("receiver_district_id"),
        F.col(a + "cargo_num").alias("cargo_num"),
        F.col(a + "amount").alias("amount"),
        F.col(a + "create_time").alias("create_time"),
        F.col(a + "update_time").alias("update_time"),
        millis_to_instant(F.col("ts")).alias("last_change_time"),
    )


# ---------------------------------------------------------------- dimensions

def region_dim(spark: SparkSession, root: str) -> DataFrame:
    """Live provinces, cities and districts."""
    return (read_dimension(spark, root, "regions").where(F.col("is_deleted") == 0)
            .select(F.col("id").alias("region_id"), "parent_id", "name", "dict_code", "short_name"))


def organ_dim(spark: SparkSession, root: str) -> DataFrame:
    """Live organisations with region name/code and parent organisation name."""
    orgs = lc.live_organs(spark, root)
    reg = (read_dimension(spark, root, "regions").where(F.col("is_deleted") == 0)
           .select(F.col("id").alias("_rid"), F.col("name").alias("region_name"),
                   F.col("dict_code").alias("region_code")))
    parents = orgs.select(F.col("id").alias("_pid"), F.col("org_name").alias("org_parent_name"))
    return (orgs.join(reg, F.col("region_id") == F.col("_rid"), "left")
            .join(parents, F.col("org_parent_id") == F.col("_pid"), "left")
            .select(F.col("id").alias("org_id"), "org_name", "org_level", "region_id",
                    "region_name", "region_code", "org_parent_id", "org_parent_name"))


def org_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """District, city and province of each live organisation, from its region's path up the region tree."""
    def nearest(code: str) -> Column:
        return F.min_by("ancestor_id", F.when(F.col("code") == code, F.col("level")))

    paths = ancestors(read_dimension(spark, root, "regions")).groupBy(F.col("id").alias("region_id")).agg(
        F.max(F.when((F.col("level") == 0) & (F.col("code") == "District"), F.col("ancestor_id"))).alias("district_id"),
        nearest("City").alias("city_id"), nearest("Province").alias("province_id"), F.count("*").cast("int").alias("depth"))
    orgs = lc.live_organs(spark, root).select(F.col("id").alias("org_id"), "org_level", "region_id")
    return orgs.join(paths, "region_id", "left").select(
        "org_id", "org_level", "district_id", "city_id", "province_id", F.coalesce("depth", F.lit(0)).alias("depth"))


# ---------------------------------------------------------------- waybill facts

# Fields of the stage record carried into the waybill facts.
FACT_FIELDS = ["order_no", "sender_district_id", "receiver_district_id", "sender_name", "receiver_name", "amount"]


def _stage_events(spark: SparkSession, root: str, stage: str) -> DataFrame:
    changes = lc.waybill_changes(spark, root)
    if stage == "cancel":
        return first_entry(changes, lc.CANCELLED, fields=FACT_FIELDS)
    before, after = STAGES[stage]
    return first_transition(changes, before, after, fields=FACT_FIELDS)


def waybill_stage_lines(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """One row per live cargo line of each waybill reaching ``stage``.

    ``stage`` is one of order, pay, cancel, pickup, dispatch, transfer,
    deliver, sign. The waybill's fields come from the record that reached the
    stage; names are masked and the cargo type decoded.
    """
    events = _stage_events(spark, root, stage)
    return stage_lines(lc.live_cargo(spark, root).join(events, "waybill_id"), lc.code_names(spark, root))


def stage_lines(lines: DataFrame, names: DataFrame, *also: str) -> DataFrame:
    """The fact columns of cargo lines with ``ts`` and ``after`` of a stage record; ``also`` names more to keep."""
    a = "after."
    return (lines
            .join(names, F.col("cargo_type") == F.col("code"), "left")
            .select(
                *also, F.col("id").alias("cargo_id"), "waybill_id", "cargo_type",
                F.col("code_name").alias("cargo_type_name"), "weight",
                F.col(a + "order_no").alias("order_no"),
                F.col(a + "sender_district_id").alias("sender_district_id"),
                F.col(a + "receiver_district_id").alias("receiver_district_id"),
                mask_first_char(F.col(a + "sender_name")).alias("sender_name_masked"),
                mask_first_char(F.col(a + "receiver_name")).alias("receiver_name_masked"),
                F.col(a + "amount").alias("amount"),
                millis_to_instant(F.col("ts")).alias("event_time"),
                local_day_of_millis(F.col("ts")).alias("event_day"),
            ))


def waybill_order_lines(spark, root):
    return waybill_stage_lines(spark, root, "order")


def waybill_paid_lines(spark, root):
    return waybill_stage_lines(spark, root, "pay")


def waybill_cancel_lines(spark, root):
    return waybill_stage_lines(spark, root, "cancel")


def waybill_pickup_lines(spark, root):
    return waybill_stage_lines(spark, root, "pickup")


def waybill_dispatch_lines(spark, root):
    return waybill_stage_lines(spark, root, "dispatch")


def waybill_transfer_lines(spark, root):
    return waybill_stage_lines(spark, root, "transfer")


def waybill_delivered_lines(spark, root):
    return waybill_stage_lines(spark, root, "deliver")


def waybill_signed_lines(spark, root):
    return waybill_stage_lines(spark, root, "sign")


def waybill_process_snapshot(spark: SparkSession, root: str,
                             as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Accumulating snapshot of each cargo line's waybill as of the run date.

    One grouped pass over the change log yields the current image, the
    insert day and the first day the waybill closed (signed or cancelled);
    open rows carry ``end_day = 9999-12-31``. The daily job recomputes the
    rows of waybills changed that day and stores them with
    ``operators.history.merge_accumulating`` keyed by ``cargo_id`` on
    ``end_day``.
    """
    cutoff = lc.end_of_local_day_millis(as_of)
    changes = lc.waybill_changes(spark, root).where(F.col("ts") < F.lit(cutoff))
    ties = delete_first_then_status()
    order = F.struct(F.col("ts"), *[t.alias(f"t{i}") for i, t in enumerate(ties)], F.col("op"),
                     F.struct(F.col("after.status").alias("status"), F.col("after.amount").alias("amount")).alias("after"))
    closing = F.col("after.status").isin(lc.SIGNED, lc.CANCELLED)
    per = (changes.where(record_key().isNotNull())
           .groupBy(record_key().alias("waybill_id"))
           .agg(F.max(order).alias("w"),
                F.min(F.when(F.col("op") == "c", F.col("ts"))).alias("insert_ts"),
                F.min(F.when(closing, F.col("ts"))).alias("close_ts"))
           .where(F.col("w.op") != "d"))
    names = lc.code_names(spark, root)
    return (lc.live_cargo(spark, root).join(per, "waybill_id")
            .join(names, F.col("w.after.status") == F.col("code"), "left")
            .select(
                F.col("id").alias("cargo_id"), "waybill_id",
                F.col("w.after.status").alias("status"),
                F.col("code_name").alias("status_name"),
                local_day_of_millis(F.col("insert_ts")).alias("start_day"),
                F.coalesce(local_day_of_millis(F.col("close_ts")), F.lit(OPEN_END)).alias("end_day"),
                F.col("w.after.amount").alias("amount"),
            ))


# ---------------------------------------------------------------- trips and depots

def trip_finish_facts(spark: SparkSession, root: str) -> DataFrame:
    """Finished trips with duration, planned arrival, masked drivers and hashed plate."""
    return trip_facts(lc.finished_trips(spark, root))


def trip_facts(trips: DataFrame, *also: str | Column) -> DataFrame:
    """The fact columns of trips with their times; ``also`` gives more columns."""
    return trips.select(
        *also,
        F.col("id").alias("trip_id"), "shift_id", "line_id", "start_org_id", "end_org_id",
        "truck_id", "driver1_emp_id", "driver2_emp_id",
        mask_first_char(F.col("driver1_name")).alias("driver1_name_masked"),
        mask_first_char(F.col("driver2_name")).alias("driver2_name_masked"),
        md5_hex(F.col("truck_no")).alias("truck_no_md5"),
        millis_to_instant(F.col("start_ms")).alias("start_time"),
        millis_to_instant(F.col("end_ms")).alias("end_time"),
        "duration_sec",
        millis_to_instant(F.col("planned_end_ms")).alias("planned_end_time"),
        F.col("actual_distance").alias("distance"),
        "is_late", "finish_day",
    )


def _depot_fact(spark: SparkSession, root: str, time_col: str, emp_col: str, prefix: str) -> DataFrame:
    return depot_facts(lc.kept_scans(spark, root), time_col, emp_col, prefix)


def depot_facts(scans: DataFrame, time_col: str, emp_col: str, prefix: str, *also: str) -> DataFrame:
    """The scans with a time in ``time_col``; ``prefix`` starts the names of the time, employee and day columns.

    ``also`` names more columns to keep.
    """
    millis = F.col(time_col).try_cast("bigint")
    return scans.where(F.col(time_col).isNotNull()).select(
        *also,
        F.col("id").alias("scan_id"), F.col("order_id").alias("waybill_id"), "org_id",
        millis_text_to_instant(F.col(time_col)).alias(f"{prefix}_time"),
        F.col(emp_col).alias(f"{prefix}_emp_id"),
        local_day_of_millis(millis).alias(f"{prefix}_day"),
    )


def depot_inbound_facts(spark, root):
    return _depot_fact(spark, root, "inbound_time", "inbound_emp_id", "inbound")


def depot_sort_facts(spark, root):
    return _depot_fact(spark, root, "sort_time", "sorter_emp_id", "sort")


def depot_outbound_facts(spark, root):
    return _depot_fact(spark, root, "outbound_time", "outbound_emp_id", "outbound")


# ---------------------------------------------------------------- quality

def waybill_quality_checks(spark: SparkSession, root: str,
                           span_start: dt.date = DEFAULT_SPAN_START,
                           span_end: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Violation count per rule over the raw waybill and cargo inputs.

    Row-level rules are counted in one aggregate per table; key rules use one
    grouped pass each. Every rule appears, with 0 when nothing breaks it.
    """
    w = lc.waybill_changes(spark, root)
    cargo = read_table(spark, root, "cargo_lines")
    reg = read_dimension(spark, root, "regions").select(F.col("id").alias("_rid"))
    op = F.col("op")
    day = local_day_of_millis(F.col("ts"))

    def as_rules(df: DataFrame, rules: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
            for r in rules])))

    row_rules = as_rules(w.agg(
        F.count_if(op.isNull() | ~op.isin("r", "c", "u", "d")).alias("waybill_op_allowed"),
        F.count_if((op.isin("c", "u") & F.col("after").isNull())
                   | ((op == "d") & F.col("before").isNull())).alias("waybill_image_present"),
        F.count_if(F.col("after").isNotNull()
                   & (F.col("after.amount").isNull() | (F.col("after.amount") < 0))).alias("waybill_amount_nonneg"),
        F.count_if((day < F.lit(span_start)) | (day > F.lit(span_end))).alias("waybill_ts_in_span"),
    ), ["waybill_op_allowed", "waybill_image_present", "waybill_amount_nonneg", "waybill_ts_in_span"])
    repeats = as_rules(w.groupBy(*w.columns).count()
                       .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("waybill_repeat")),
                       ["waybill_repeat"])
    dup_keys = as_rules(cargo.distinct().groupBy("id").count()
                        .agg(F.count_if(F.col("count") > 1).alias("cargo_key_unique")),
                        ["cargo_key_unique"])
    waybill_ids = (w.select(F.explode(F.array(F.col("before.id"), F.col("after.id"))).alias("_wid"))
                   .where("_wid is not null").distinct())
    orphans = as_rules(
        cargo.select("id", F.col("order_id").try_cast("bigint").alias("_oid"))
        .join(waybill_ids, F.col("_oid") == F.col("_wid"), "left_anti")
        .agg(F.countDistinct("id").alias("cargo_orphan")), ["cargo_orphan"])
    flags = as_rules(cargo.agg(
        F.count_if(~F.coalesce(F.col("is_deleted").isin("0", "1"), F.lit(False))).alias("cargo_deleted_flag")),
        ["cargo_deleted_flag"])
    unknown = as_rules(
        w.where(F.col("after").isNotNull())
        .select(F.col("after.sender_district_id").try_cast("bigint").alias("_d"))
        .join(reg, F.col("_d") == F.col("_rid"), "left_anti")
        .agg(F.count(F.lit(1)).alias("waybill_unknown_district")), ["waybill_unknown_district"])
    return (row_rules.unionByName(repeats).unionByName(dup_keys).unionByName(orphans)
            .unionByName(flags).unionByName(unknown))
