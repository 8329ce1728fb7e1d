"""Operators over change-record envelopes (op, before, after, ts).

Change logs arrive out of order, with replays. Everything here is written
so that replays and arrival order cannot change a result: winners are chosen
by an ordering of the records themselves (source time first, then explicit
tie-breaks, then the whole record), never by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_OPS = ("r", "c", "u", "d")


def record_key(id_field: str = "id") -> Column:
    """Key of a change record: the after image's id, else the before image's."""
    return F.coalesce(F.col(f"after.{id_field}"), F.col(f"before.{id_field}"))


def is_valid_record(id_field: str = "id") -> Column:
    """op is known and the image it needs is present with a non-null id."""
    op = F.col("op")
    after_ok = F.col("after").isNotNull() & F.col(f"after.{id_field}").isNotNull()
    before_ok = F.col("before").isNotNull() & F.col(f"before.{id_field}").isNotNull()
    return (F.when(op.isin("r", "c", "u"), after_ok)
            .when(op == "d", before_ok)
            .otherwise(F.lit(False)))


def op_rank(order: Sequence[str]) -> Column:
    """Position of ``op`` in ``order`` (later wins a tie), -1 when absent."""
    expr = F.lit(-1)
    for i, op in enumerate(order):
        expr = F.when(F.col("op") == op, F.lit(i)).otherwise(expr)
    return expr


def _image(fields: Sequence[str] | None) -> Column:
    """The after image, or only ``fields`` of it, so unused nested columns are
    pruned from the scan and never shuffled."""
    if fields is None:
        return F.col("after")
    return F.struct(*[F.col(f"after.{f}").alias(f) for f in fields])


def winning_records(changes: DataFrame, tie_breaks: Sequence[Column], id_field: str = "id") -> DataFrame:
    """The winning envelope row per key (same ordering as ``latest_state``).

    Returns rows with the input's envelope columns, so the result can be
    merged again with later records: it is the state of a keyed merge.
    """
    cols = changes.columns
    order = F.struct(
        F.col("ts").alias("_ts"),
        *[t.alias(f"_t{i}") for i, t in enumerate(tie_breaks)],
        *[F.col(c) for c in cols],
    )
    won = (changes.where(record_key(id_field).isNotNull())
           .groupBy(record_key(id_field).alias("_key"))
           .agg(F.max(order).alias("_w")))
    return won.select(*[F.col(f"_w.{c}").alias(c) for c in cols])


def latest_state(changes: DataFrame, tie_breaks: Sequence[Column], id_field: str = "id",
                 key_name: str = "key", fields: Sequence[str] | None = None) -> DataFrame:
    """Winning record per key: greatest ts, then ``tie_breaks``, then the record.

    Returns ``key_name``, ``op``, ``after`` (only ``fields`` of it when
    given), ``ts`` and ``deleted`` for every key, tombstones included, so that
    a caller can keep deleted keys from being revived by late records. Exact
    replays cannot change the winner, so no de-duplication shuffle is needed
    first, and only the compared and returned fields are read and shuffled.
    A key whose winner has no after image has no state and counts as deleted.
    """
    order = F.struct(
        F.col("ts").alias("ts"),
        *[t.alias(f"t{i}") for i, t in enumerate(tie_breaks)],
        F.col("op").alias("op"),
        F.col(f"after.{id_field}").isNull().alias("missing"),
        _image(fields).alias("after"),
    )
    won = (changes.where(record_key(id_field).isNotNull())
           .groupBy(record_key(id_field).alias(key_name))
           .agg(F.max(order).alias("w")))
    return won.select(
        key_name,
        F.col("w.op").alias("op"),
        F.col("w.after").alias("after"),
        F.col("w.ts").alias("ts"),
        ((F.col("w.op") == "d") | F.col("w.missing")).alias("deleted"),
    )


def live_state(changes: DataFrame, tie_breaks: Sequence[Column], id_field: str = "id",
               key_name: str = "key", fields: Sequence[str] | None = None) -> DataFrame:
    """Current images of keys whose winning record is not a delete."""
    return latest_state(changes, tie_breaks, id_field, key_name, fields).where(~F.col("deleted"))


def delete_first_then_status() -> list[Column]:
    """Tie rule of the waybill log: a delete wins, then the higher status code."""
    return [(F.col("op") == "d").cast("int"), F.col("after.status").try_cast("bigint")]


def delete_then_update_create_read() -> list[Column]:
    """Tie rule of the member log: d, then u over c over r."""
    return [op_rank(("r", "c", "u", "d"))]


def first_transition(changes: DataFrame, before_status: str | None, after_status: str,
                     key_name: str = "waybill_id", fields: Sequence[str] | None = None) -> DataFrame:
    """Earliest record per key whose status moves ``before_status`` -> ``after_status``.

    ``before_status=None`` selects the insert (``op = 'c'``) records with that
    after status. Returns the key, ``ts`` and the record's ``after`` image.
    """
    if before_status is None:
        cond = (F.col("op") == "c") & (F.col("after.status") == after_status)
    else:
        cond = (F.col("before.status") == before_status) & (F.col("after.status") == after_status)
    return _earliest(changes.where(cond), key_name, fields)


def first_transitions(changes: DataFrame, stages: dict[str, tuple[str, str]],
                      key_name: str = "waybill_id", fields: Sequence[str] | None = None) -> DataFrame:
    """Earliest record per (stage, key) for several status moves in one pass.

    ``stages`` maps a stage name to its (before, after) statuses. One scan and
    one shuffle serve every stage, instead of one per stage. Returns
    ``stage``, the key, ``ts`` and the record's ``after`` image.
    """
    stage = None
    for name, (before, after) in stages.items():
        cond = (F.col("before.status") == before) & (F.col("after.status") == after)
        stage = F.when(cond, F.lit(name)) if stage is None else stage.when(cond, F.lit(name))
    # Plain filters on both statuses reach the Parquet reader; the CASE can't.
    befores, afters = (sorted(set(side)) for side in zip(*stages.values()))
    moved = changes.where(F.col("before.status").isin(befores) & F.col("after.status").isin(afters))
    tagged = moved.withColumn("stage", stage).where(F.col("stage").isNotNull() & F.col("after.id").isNotNull())
    won = (tagged.groupBy("stage", F.col("after.id").alias(key_name))
           .agg(F.min(F.struct(F.col("ts"), _image(fields).alias("after"))).alias("w")))
    return won.select("stage", key_name, F.col("w.ts").alias("ts"), F.col("w.after").alias("after"))


def first_entry(changes: DataFrame, after_status: str, key_name: str = "waybill_id",
                fields: Sequence[str] | None = None) -> DataFrame:
    """Earliest record per key whose after status becomes ``after_status``."""
    cond = (F.col("after.status") == after_status) & ~F.col("before.status").eqNullSafe(after_status)
    return _earliest(changes.where(cond), key_name, fields)


def first_insert(changes: DataFrame, key_name: str = "waybill_id",
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Each key's earliest insert (``op = 'c'``) record."""
    return _earliest(changes.where(F.col("op") == "c"), key_name, fields)


def _earliest(records: DataFrame, key_name: str, fields: Sequence[str] | None = None) -> DataFrame:
    won = (records.where(F.col("after.id").isNotNull())
           .groupBy(F.col("after.id").alias(key_name))
           .agg(F.min(F.struct(F.col("ts"), _image(fields).alias("after"))).alias("w")))
    return won.select(key_name, F.col("w.ts").alias("ts"), F.col("w.after").alias("after"))
