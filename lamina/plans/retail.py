"""Retail models: orders, payments, products, members and app traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.config import DEFAULT_RUN_DATE, OPEN_END, REPORT_WINDOWS
from lamina.functions import iso_to_instant, local_day_of_instant, utc_wall_clock_to_instant
from lamina.operators.picking import latest_version
from lamina.operators.ranking import lead_across_days, number_rows, rank_desc, top_k
from lamina.operators.windows import in_window, trailing, trailing_members, window_start
from lamina.plans import applog
from lamina.plans.members import member_changes, members_registered
from lamina.sources.tables import read_dimension, read_table

PAYMENT_OK = "1602"
ORDER_FINISHED = "1004"
D20 = "decimal(20,2)"


def ratio(num: Column, den: Column, scale: int = 2, out: str = "decimal(16,2)") -> Column:
    """num / den rounded half up; NULL when den is 0 or NULL."""
    return F.round(F.try_divide(num.cast("decimal(30,6)"), den.cast("decimal(30,0)")), scale).cast(out)


# ---------------------------------------------------------------- order inputs

def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each order header (greatest operate_time, NULL lowest)."""
    return order_headers_from(read_table(spark, root, "trade_orders"))


def order_headers_from(raw: DataFrame) -> DataFrame:
    """Latest version of each order header among the given landed rows."""
    h = latest_version(raw, "id", [F.col("operate_time"), F.col("ds")])
    return (h.withColumn("order_time", utc_wall_clock_to_instant(F.col("create_time")))
            .withColumn("pay_time", utc_wall_clock_to_instant(F.col("callback_time")))
            .withColumn("finish_at", utc_wall_clock_to_instant(F.col("finish_time"))))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines joined to their header, with the four amounts."""
    return lines_of_orders(read_table(spark, root, "trade_lines").dropDuplicates(), order_headers(spark, root))


def lines_of_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The lines that have a header, with its fields."""
    heads = headers.select(
        F.col("id").alias("order_id"), "user_id", "province_id", "payment_status", "payment_type",
        F.col("pay_time").alias("header_pay_time"))
    t = utc_wall_clock_to_instant(F.col("create_time"))
    return (lines.join(heads, "order_id")
            .withColumn("order_time", t)
            .withColumn("order_day", local_day_of_instant(t))
            .withColumn("original_amount", (F.col("sku_num") * F.col("order_price")).cast("decimal(16,2)"))
            .withColumn("activity_amount", F.coalesce(F.col("split_activity_amount"), F.lit(0)).cast("decimal(16,2)"))
            .withColumn("coupon_amount", F.coalesce(F.col("split_coupon_amount"), F.lit(0)).cast("decimal(16,2)"))
            .withColumn("final_amount", F.col("split_total_amount")))


def paid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of orders with a successful payment, dated by the callback."""
    return (order_lines(spark, root)
            .where((F.col("payment_status") == PAYMENT_OK) & F.col("header_pay_time").isNotNull())
            .withColumn("pay_time", F.col("header_pay_time"))
            .withColumn("pay_day", local_day_of_instant(F.col("header_pay_time"))))


def skus(spark: SparkSession, root: str) -> DataFrame:
    return read_dimension(spark, root, "skus")


def lines_with_sku(spark: SparkSession, root: str) -> DataFrame:
    sk = skus(spark, root).select(
        F.col("id").alias("sku_id"), F.col("sku_name").alias("sku_dim_name"), "tm_id", "tm_name",
        "category1_id", "category1_name", "category2_id", "category2_name", "category3_id", "category3_name")
    return order_lines(spark, root).join(sk, "sku_id")


# ---------------------------------------------------------------- facts

def order_line_facts(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact with user, province, discounts and the four amounts."""
    return order_lines(spark, root).select(
        F.col("id").alias("line_id"), "order_id", "user_id", "province_id", "sku_id", "activity_id",
        "coupon_id", "order_time", "order_day", "sku_num", "original_amount", "activity_amount",
        "coupon_amount", "final_amount")


def paid_line_facts(spark: SparkSession, root: str) -> DataFrame:
    """Paid-line fact dated by the payment callback."""
    return paid_lines(spark, root).select(
        F.col("id").alias("line_id"), "order_id", "user_id", "province_id", "sku_id", "payment_type",
        "pay_time", "pay_day", "sku_num", "original_amount", "activity_amount", "coupon_amount",
        F.col("final_amount").alias("payment_amount"))


def trade_flow_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Accumulating snapshot per order; unfinished orders sit in 9999-12-31."""
    return trade_flow_rows(order_headers(spark, root))


def trade_flow_rows(h: DataFrame) -> DataFrame:
    """Snapshot rows of the given (latest) order headers."""
    paid = F.col("payment_status") == PAYMENT_OK
    finished = F.col("order_status") == ORDER_FINISHED
    pay_time = F.when(paid, F.col("pay_time"))
    finish = F.when(finished, F.col("finish_at"))
    return h.select(
        F.col("id").alias("order_id"), "user_id", "province_id", "order_time",
        pay_time.alias("pay_time"), finish.alias("finish_time"),
        F.col("original_total_amount").alias("original_amount"),
        "activity_reduce_amount",
        F.coalesce(F.col("coupon_reduce_amount"), F.lit(0)).cast("decimal(16,2)").alias("coupon_reduce_amount"),
        "total_amount",
        F.when(pay_time.isNotNull(), F.col("total_amount")).alias("payment_amount"),
        F.coalesce(local_day_of_instant(finish), F.lit(OPEN_END)).alias("partition_day"))


def sku_dim(spark: SparkSession, root: str) -> DataFrame:
    """Sku snapshot with brand and three category levels."""
    return skus(spark, root).select(
        F.col("id").alias("sku_id"), "spu_id", "price", "sku_name", "tm_id", "tm_name",
        "category1_id", "category1_name", "category2_id", "category2_name",
        "category3_id", "category3_name", "is_sale", utc_wall_clock_to_instant(F.col("create_time")).alias("create_time"))


# ---------------------------------------------------------------- summaries

def _four_sums() -> list[Column]:
    return [F.sum(c).cast(D20).alias(c) for c in
            ("original_amount", "activity_amount", "coupon_amount", "final_amount")]


def user_sku_order_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines, units and four amounts per user and sku."""
    return (lines_with_sku(spark, root)
            .groupBy("order_day", "user_id", "sku_id")
            .agg(F.max("sku_dim_name").alias("sku_name"), F.max("tm_id").alias("tm_id"),
                 F.max("tm_name").alias("tm_name"), F.max("category1_id").alias("category1_id"),
                 F.max("category2_id").alias("category2_id"), F.max("category3_id").alias("category3_id"),
                 F.count(F.lit(1)).alias("order_line_count"), F.sum("sku_num").alias("order_num"),
                 *_four_sums()))


def user_order_to_date(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per user: first/last order day and lifetime orders, units and amounts."""
    return (order_lines(spark, root).where(F.col("order_day") <= F.lit(as_of))
            .groupBy("user_id")
            .agg(F.min("order_day").alias("first_order_day"), F.max("order_day").alias("last_order_day"),
                 F.countDistinct("order_id").alias("order_count"), F.sum("sku_num").alias("order_num"),
                 *_four_sums()))


def merge_user_order_to_date(previous: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Incremental update: yesterday's per-user totals plus one day's lines.

    ``day_rows`` holds the lines of one new order day; orders are counted
    per day, so an order never spans two daily deltas.
    """
    delta = (day_rows.groupBy("user_id")
             .agg(F.min("order_day").alias("first_order_day"), F.max("order_day").alias("last_order_day"),
                  F.countDistinct("order_id").alias("order_count"), F.sum("sku_num").alias("order_num"),
                  *_four_sums()))
    measures = ["order_count", "order_num", "original_amount", "activity_amount", "coupon_amount", "final_amount"]
    return (previous.unionByName(delta.select(previous.columns)).groupBy("user_id")
            .agg(F.min("first_order_day").alias("first_order_day"),
                 F.max("last_order_day").alias("last_order_day"),
                 *[F.sum(m).alias(m) for m in measures[:2]],
                 *[F.sum(m).cast(D20).alias(m) for m in measures[2:]]))


def new_order_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Users whose first order falls in the last 1/7/30 days."""
    firsts = order_lines(spark, root).groupBy("user_id").agg(F.min("order_day").alias("d"))
    out = trailing(firsts, "d", as_of, REPORT_WINDOWS, [], counts={"new_order_user_count": F.lit(True)},
                   keep_empty=True)
    return out.select(F.col("window_days").cast("int"), "new_order_user_count")


def consecutive_order_users(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE,
                            run: int = 3, span: int = 7) -> DataFrame:
    """Users who ordered on ``run`` consecutive days within the last ``span`` days.

    Input is first reduced to distinct (user, day) pairs, so each user's
    window partition holds at most ``span`` rows.
    """
    days = (order_lines(spark, root).where(in_window(F.col("order_day"), as_of, span))
            .select("user_id", "order_day").distinct())
    w = Window.partitionBy("user_id").orderBy("order_day")
    hit = F.datediff(F.lead("order_day", run - 1).over(w), F.col("order_day")) == run - 1
    users = days.withColumn("hit", hit).where("hit").select("user_id").distinct()
    return users.agg(F.lit(as_of).alias("report_day"), F.count(F.lit(1)).alias("user_count"))


def repeat_purchase_by_brand(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per brand over 30 days: buyers with two or more lines among all buyers."""
    per_user = (lines_with_sku(spark, root).where(in_window(F.col("order_day"), as_of, 30))
                .groupBy("tm_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.max("tm_name").alias("tm_name")))
    return (per_user.groupBy("tm_id")
            .agg(F.max("tm_name").alias("tm_name"), F.count(F.lit(1)).alias("buyer_count"),
                 F.count_if(F.col("n") >= 2).alias("repeat_buyer_count"))
            .withColumn("repeat_rate", ratio(F.col("repeat_buyer_count"), F.col("buyer_count"))))


def _lines_and_buyers(df: DataFrame, as_of: dt.date, key: str) -> DataFrame:
    out = trailing_members(df, "order_day", as_of, REPORT_WINDOWS, [key], "user_id", keep_empty=True)
    out = out.where((F.col("window_days") != 1) | (F.col("rows") > 0))
    return out.select(F.col("window_days").cast("int"), key,
                      F.col("rows").alias("order_line_count"), F.col("members").alias("buyer_count"))


def _names_by(spark: SparkSession, root: str, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` of the sku dimension with its descriptive columns (non-null wins)."""
    return skus(spark, root).groupBy(key).agg(*[F.max(c).alias(c) for c in cols])


def brand_order_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Order lines and distinct buyers per brand for 1/7/30 days."""
    out = _lines_and_buyers(lines_with_sku(spark, root), as_of, "tm_id")
    return (out.join(_names_by(spark, root, "tm_id", ["tm_name"]), "tm_id", "left")
            .select("window_days", "tm_id", "tm_name", "order_line_count", "buyer_count"))


def category_order_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Order lines and distinct buyers per three-level category for 1/7/30 days."""
    cols = ["category1_id", "category1_name", "category2_id", "category2_name", "category3_name"]
    out = _lines_and_buyers(lines_with_sku(spark, root), as_of, "category3_id")
    return (out.join(_names_by(spark, root, "category3_id", cols), "category3_id", "left")
            .select("window_days", "category1_id", "category1_name", "category2_id", "category2_name",
                    "category3_id", "category3_name", "order_line_count", "buyer_count"))


def province_order_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Orders and final amount per province for 1/7/30 days."""
    lines = order_lines(spark, root)
    out = trailing_members(lines, "order_day", as_of, REPORT_WINDOWS, ["province_id"], "order_id",
                           sums={"order_total_amount": F.col("split_total_amount")})
    names = read_dimension(spark, root, "regions").select(F.col("id").alias("province_id"),
                                                          F.col("name").alias("province_name"))
    return (out.join(names, "province_id", "left")
            .select(F.col("window_days").cast("int"), "province_id", "province_name",
                    F.col("members").alias("order_count"),
                    F.col("order_total_amount").cast(D20).alias("order_total_amount")))


def order_to_pay_interval(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Average whole seconds from order to payment for orders paid on the run date."""
    h = order_headers(spark, root)
    paid = h.where((F.col("payment_status") == PAYMENT_OK) & (local_day_of_instant(F.col("pay_time")) == F.lit(as_of)))
    secs = ((F.unix_millis("pay_time") - F.unix_millis("order_time")) / F.lit(1000)).cast("bigint")
    return paid.agg(F.lit(as_of).alias("report_day"), F.count(F.lit(1)).alias("order_count"),
                    (F.sum(secs) / F.count(F.lit(1))).cast("bigint").alias("avg_interval_seconds"))


def user_action_funnel(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Independent counts on the run date for home, detail, cart, order and payment.

    Page stages count devices (cart counts user ids) and trade stages count
    users; each stage is a conditional distinct count over one tagged union,
    so the five stages share one aggregation.
    """
    v = applog.page_views(spark, root, distinct_lines=False).where(F.col("view_day") == F.lit(as_of))
    pages = v.select(
        F.when(F.col("page_id") == "home", F.lit("home"))
        .when(F.col("page_id") == "good_detail", F.lit("detail"))
        .when(F.col("page_id") == "cart", F.lit("cart")).alias("stage"),
        F.when(F.col("page_id") == "cart", F.col("user_id")).otherwise(F.col("mid")).alias("who"))
    h = order_headers(spark, root)
    orders = h.where(local_day_of_instant(F.col("order_time")) == F.lit(as_of)).select(
        F.lit("order").alias("stage"), F.col("user_id").cast("string").alias("who"))
    pays = h.where((F.col("payment_status") == PAYMENT_OK)
                   & (local_day_of_instant(F.col("pay_time")) == F.lit(as_of))).select(
        F.lit("payment").alias("stage"), F.col("user_id").cast("string").alias("who"))
    tagged = pages.unionByName(orders).unionByName(pays).where(F.col("stage").isNotNull() & F.col("who").isNotNull())
    per = tagged.distinct()
    return per.agg(F.lit(as_of).alias("report_day"),
                   *[F.count_if(F.col("stage") == s).alias(n) for s, n in
                     (("home", "home_count"), ("detail", "good_detail_count"), ("cart", "cart_count"),
                      ("order", "order_count"), ("payment", "payment_count"))])


def sku_window_stats(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per sku for 1/7/30 days: detail visitors and views, paid amount, buyers and units.

    Views and payments are aggregated separately and then combined per key,
    so views never multiply money.
    """
    views = (applog.page_views(spark, root)
             .where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"))
             .withColumn("sku_id", F.col("item").try_cast("bigint")).where(F.col("sku_id").isNotNull()))
    v = trailing_members(views, "view_day", as_of, REPORT_WINDOWS, ["sku_id"], "mid").select(
        "window_days", "sku_id", F.col("members").alias("visitor_count"), F.col("rows").alias("view_count"))
    pay = trailing_members(paid_lines(spark, root), "pay_day", as_of, REPORT_WINDOWS, ["sku_id"], "user_id",
                           sums={"pay_amount": F.col("split_total_amount"), "pay_quantity": F.col("sku_num")}).select(
        "window_days", "sku_id", "pay_amount", F.col("members").alias("buyer_count"), "pay_quantity")
    from lamina.operators.joins import drill_across
    both = drill_across([v, pay], ["window_days", "sku_id"])
    return both.select(
        F.col("window_days").cast("int"), "sku_id",
        F.coalesce("visitor_count", F.lit(0)).cast("bigint").alias("visitor_count"),
        F.coalesce("view_count", F.lit(0)).cast("bigint").alias("view_count"),
        F.coalesce("pay_amount", F.lit(0)).cast(D20).alias("pay_amount"),
        F.coalesce("buyer_count", F.lit(0)).cast("bigint").alias("buyer_count"),
        F.coalesce("pay_quantity", F.lit(0)).cast("bigint").alias("pay_quantity"))


def sku_pay_rank(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Paid amount per sku for 1/7/30 days with its rank in each window.

    The ranking windows run over one row per sku, a set bounded by the sku
    dimension, not by the order volume.
    """
    amounts = trailing(paid_lines(spark, root), "pay_day", as_of, REPORT_WINDOWS, ["sku_id"],
                       sums={"a": F.col("split_total_amount")}, keep_empty=True)
    wide = (amounts.groupBy("sku_id")
            .pivot("window_days", list(REPORT_WINDOWS))
            .agg(F.first("a")))
    wide = wide.where(F.col("30").isNotNull())
    out = wide.select("sku_id", *[F.coalesce(F.col(str(n)), F.lit(0)).cast(D20).alias(f"pay_amount_{n}d")
                                  for n in REPORT_WINDOWS])
    for n in REPORT_WINDOWS:
        out = rank_desc(out, [], f"pay_amount_{n}d", f"rank_{n}d")
    return out.select("sku_id", *[f"pay_amount_{n}d" for n in REPORT_WINDOWS], *[f"rank_{n}d" for n in REPORT_WINDOWS])


def brand_top_three_skus(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE, k: int = 3) -> DataFrame:
    """Top ``k`` skus per brand by units in the last seven days, keeping ties."""
    units = (lines_with_sku(spark, root).where(in_window(F.col("order_day"), as_of, 7))
             .groupBy("tm_id", "sku_id")
             .agg(F.max("tm_name").alias("tm_name"), F.max("sku_dim_name").alias("sku_name"),
                  F.sum("sku_num").alias("units")))
    return (top_k(units, ["tm_id"], [F.col("units").desc()], k, keep_ties=True, name="sku_rank")
            .select("tm_id", "tm_name", "sku_id", "sku_name", "units", "sku_rank"))


# ---------------------------------------------------------------- app traffic and members

def login_facts(spark: SparkSession, root: str) -> DataFrame:
    """One login per session with its device context."""
    return applog.logins(applog.page_views(spark, root, distinct_lines=False)).select(
        "session_id", "user_id", "login_time", "login_day", "mid", "channel", "province_id",
        "version", "model", "brand", "os")


def register_facts(spark: SparkSession, root: str) -> DataFrame:
    """Registration of each member created in the span with its register view."""
    regs = (member_changes(spark, root).where((F.col("op") == "c") & F.col("after.id").isNotNull())
            .groupBy(F.col("after.id").alias("user_id"))
            .agg(F.min(F.struct("ts", F.col("after.create_time").alias("ct"))).getField("ct").alias("ct"))
            .withColumn("register_time", iso_to_instant(F.col("ct")))
            .withColumn("register_day", local_day_of_instant(F.col("register_time"))))
    cols = ["channel", "province_id", "version", "model", "brand", "os", "mid"]
    views = (applog.page_views(spark, root, distinct_lines=False)
             .where((F.col("page_id") == "register") & F.col("user_id").isNotNull()))
    first = applog.first_view(views, ["user_id"], cols).select(
        F.col("user_id").alias("uid_text"), *[F.col(f"f.{c}").alias(c) for c in cols])
    return (regs.join(first, F.col("user_id").cast("string") == F.col("uid_text"), "left")
            .select("user_id", "register_time", "register_day", *cols))


def session_days(views: DataFrame) -> DataFrame:
    """One row per (view_day, session) with context of its earliest view."""
    cols = ["mid", "channel", "province_id", "is_new", "version"]
    return (views.groupBy("view_day", "session_id")
            .agg(F.min(F.struct("ts", "line", *cols)).alias("f"),
                 F.count(F.lit(1)).alias("page_count"),
                 F.sum(F.coalesce(F.col("during_time"), F.lit(0))).alias("during_time_sum"))
            .select("view_day", "session_id", *[F.col(f"f.{c}").alias(c) for c in cols],
                    "page_count", F.col("during_time_sum").cast("bigint")))


def session_stats_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily page count and dwell time per session."""
    return session_days(applog.page_views(spark, root))


def channel_traffic_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per channel for 1/7/30 days: devices, sessions, time and pages per session, bounce rate.

    One two-stage pass over the session-days: per (channel, device) with
    per-window sums, then per channel.
    """
    sd = session_days(applog.page_views(spark, root)).withColumn(
        "bounce", (F.col("page_count") == 1).cast("int"))
    out = trailing_members(sd, "view_day", as_of, REPORT_WINDOWS, ["channel"], "mid",
                           sums={"ms": F.col("during_time_sum"), "pages": F.col("page_count"),
                                 "bounces": F.col("bounce")})
    n = F.col("rows")
    return out.select(F.col("window_days").cast("int"), "channel", F.col("members").alias("device_count"),
                      n.alias("session_count"),
                      F.floor(F.col("ms") / (n * 1000)).cast("bigint").alias("avg_session_seconds"),
                      F.floor(F.col("pages") / n).cast("bigint").alias("avg_page_count"),
                      ratio(F.col("bounces"), n).alias("bounce_rate"))


def page_path_edges(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Step-numbered page-to-page edges within sessions on the run date.

    Steps and next pages are computed per (session, minute) and stitched
    across minutes, so one very long session is not ordered in one task.
    """
    v = (applog.page_views(spark, root).where(F.col("view_day") == F.lit(as_of))
         .withColumn("minute", F.floor(F.col("ts") / 60000)))
    order = ["ts", "line"]
    steps = lead_across_days(number_rows(v, ["session_id"], "minute", order), ["session_id"], "minute",
                             order, ["page_id"])
    edges = steps.select(
        F.concat(F.lit("step-"), F.col("n"), F.lit(":"), F.col("page_id")).alias("source"),
        F.when(F.col("next_page_id").isNull(), F.lit("null"))
        .otherwise(F.concat(F.lit("step-"), F.col("n") + 1, F.lit(":"), F.col("next_page_id"))).alias("target"))
    return edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("path_count"))


def _login_days(spark: SparkSession, root: str) -> DataFrame:
    """Login days per member; a login is a minimum, so repeated lines cannot change it."""
    return applog.logins(applog.page_views(spark, root, distinct_lines=False)).select("user_id", "login_day")


def user_login_to_date(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per member: registration day, last login day and logins to date."""
    members = members_registered(spark, root)
    lg = (_login_days(spark, root).where(F.col("login_day") <= F.lit(as_of))
          .groupBy("user_id").agg(F.max("login_day").alias("last_login"), F.count(F.lit(1)).alias("n")))
    return (members.join(lg, "user_id", "left")
            .select("user_id", F.col("register_day").alias("first_day"),
                    F.coalesce("last_login", "register_day").alias("last_day"),
                    F.coalesce("n", F.lit(1)).cast("bigint").alias("login_count")))


def _last_activity(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Per member: last login day as of D and D-1, and whether they logged in on D."""
    y = as_of - dt.timedelta(days=1)
    lg = (_login_days(spark, root).where(F.col("login_day") <= F.lit(as_of))
          .groupBy("user_id")
          .agg(F.max("login_day").alias("l_d"),
               F.max(F.when(F.col("login_day") <= F.lit(y), F.col("login_day"))).alias("l_y"),
               F.max(F.col("login_day") == F.lit(as_of)).alias("on_d")))
    return (members_registered(spark, root).join(lg, "user_id", "left")
            .select("user_id", "register_day",
                    F.coalesce("l_d", "register_day").alias("last_d"),
                    F.coalesce("l_y", "register_day").alias("last_y"),
                    F.coalesce("on_d", F.lit(False)).alias("on_d")))


def user_change_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Members who churned (last active seven days ago) and who returned after 8+ idle days."""
    la = _last_activity(spark, root, as_of)
    return la.agg(F.lit(as_of).alias("report_day"),
                  F.count_if(F.col("last_d") == F.lit(as_of - dt.timedelta(days=7))).alias("churned_count"),
                  F.count_if(F.col("on_d") & (F.col("last_y") <= F.lit(as_of - dt.timedelta(days=8))))
                  .alias("returned_count"))


def user_retention(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Retention of the last seven daily registration cohorts."""
    la = _last_activity(spark, root, as_of).where(
        (F.col("register_day") >= F.lit(as_of - dt.timedelta(days=7)))
        & (F.col("register_day") <= F.lit(as_of - dt.timedelta(days=1))))
    per = la.groupBy(F.col("register_day").alias("cohort_day")).agg(
        F.count(F.lit(1)).alias("new_user_count"),
        F.count_if(F.col("last_d") == F.lit(as_of)).alias("retained_count"))
    cohorts = la.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(as_of - dt.timedelta(days=7)), F.lit(as_of - dt.timedelta(days=1)))).alias("cohort_day"))
    return (cohorts.join(per, "cohort_day", "left")
            .select("cohort_day", F.datediff(F.lit(as_of), F.col("cohort_day")).cast("int").alias("retention_days"),
                    F.coalesce("new_user_count", F.lit(0)).alias("new_user_count"),
                    F.coalesce("retained_count", F.lit(0)).alias("retained_count"),
                    ratio(F.col("retained_count") * 100, F.col("new_user_count")).alias("retention_rate")))


def user_activity_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Active and new members for the last 1/7/30 days."""
    la = _last_activity(spark, root, as_of)
    aggs = []
    for n in REPORT_WINDOWS:
        lo = F.lit(window_start(as_of, n))
        aggs += [F.count_if((F.col("last_d") >= lo) & (F.col("last_d") <= F.lit(as_of))).alias(f"a{n}"),
                 F.count_if((F.col("register_day") >= lo) & (F.col("register_day") <= F.lit(as_of))).alias(f"n{n}")]
    wide = la.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("window_days"), F.col(f"a{n}").alias("active_user_count"),
                 F.col(f"n{n}").alias("new_user_count")) for n in REPORT_WINDOWS])))


def keyword_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly searches, searchers, clicks and click fraction per normalised keyword."""
    v = applog.page_views(spark, root)
    nxt = lead_across_days(v, ["session_id"], "view_day", ["ts", "line"], ["page_id"])
    kw = F.lower(F.regexp_replace(F.col("item"), r"(?U)^\s+|\s+$", ""))
    searches = (nxt.where((F.col("item_type") == "keyword"))
                .withColumn("keyword", kw).where(F.length("keyword") > 0)
                .withColumn("month", F.trunc("view_day", "month")))
    per = (searches.groupBy("month", "keyword")
           .agg(F.count(F.lit(1)).alias("search_count"), F.countDistinct("mid").alias("searcher_count"),
                F.count_if(F.col("next_page_id") == "good_detail").alias("click_count")))
    return rank_desc(per, ["month"], "search_count", "search_rank").select(
        "month", "keyword", "search_count", "searcher_count", "click_count",
        ratio(F.col("click_count"), F.col("search_count"), 4, "decimal(10,4)").alias("click_fraction"),
        "search_rank")


def channel_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sessions, visitors and stay per channel with its share of sessions."""
    v = applog.page_views(spark, root)
    sessions = (v.groupBy("session_id")
                .agg(F.min(F.struct("ts", "line", "channel", "mid", "view_day")).alias("f"),
                     F.sum(F.coalesce(F.col("during_time"), F.lit(0))).alias("stay_ms"))
                .select("session_id", F.col("f.channel").alias("channel"), F.col("f.mid").alias("mid"),
                        F.trunc(F.col("f.view_day"), "month").alias("month"), "stay_ms"))
    per = (sessions.groupBy("month", "channel")
           .agg(F.count(F.lit(1)).alias("session_count"), F.countDistinct("mid").alias("visitor_count"),
                (F.sum("stay_ms").cast("decimal(24,0)") / 1000).cast("decimal(20,3)").alias("total_stay_seconds")))
    month_w = Window.partitionBy("month")
    return per.select("month", "channel", "session_count", "visitor_count", "total_stay_seconds",
                      ratio(F.col("total_stay_seconds"), F.col("session_count")).alias("stay_per_session"),
                      ratio(F.col("session_count"), F.sum("session_count").over(month_w), 4,
                            "decimal(10,4)").alias("session_share"))


# ---------------------------------------------------------------- further summaries

def user_order_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct orders, units and four amounts per user."""
    return (order_lines(spark, root).groupBy("order_day", "user_id")
            .agg(F.countDistinct("order_id").alias("order_count"), F.sum("sku_num").alias("order_num"),
                 *_four_sums()))


def user_payment_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid orders, units and amount per user, by payment day."""
    return (paid_lines(spark, root).groupBy("pay_day", "user_id")
            .agg(F.countDistinct("order_id").alias("payment_count"), F.sum("sku_num").alias("payment_num"),
                 F.sum("final_amount").cast(D20).alias("payment_amount")))


def province_order_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct orders and four amounts per province."""
    return (order_lines(spark, root).groupBy("order_day", "province_id")
            .agg(F.countDistinct("order_id").alias("order_count"), *_four_sums()))


def province_order_nd(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trailing 7/30-day distinct orders and four amounts per province."""
    sums = {c: F.col(c) for c in ("original_amount", "activity_amount", "coupon_amount", "final_amount")}
    out = trailing_members(order_lines(spark, root), "order_day", as_of, (7, 30), ["province_id"], "order_id",
                           sums=sums)
    return out.select(F.col("window_days").cast("int"), "province_id", F.col("members").alias("order_count"),
                      *[F.col(c).cast(D20).alias(c) for c in sums])


def user_sku_order_nd(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trailing 7/30-day lines, units and four amounts per user and sku."""
    sums = {"order_num": F.col("sku_num")}
    sums.update({c: F.col(c) for c in ("original_amount", "activity_amount", "coupon_amount", "final_amount")})
    out = trailing(order_lines(spark, root), "order_day", as_of, (7, 30), ["user_id", "sku_id"], sums=sums,
                   counts={"order_line_count": F.lit(True)})
    return out.select(F.col("window_days").cast("int"), "user_id", "sku_id", "order_line_count",
                      F.col("order_num").cast("bigint"),
                      *[F.col(c).cast(D20).alias(c) for c in list(sums)[1:]])


def page_visitor_views_1d(spark: SparkSession, root: str) -> DataFrame:
    """Daily views and dwell time per device (visitor) and page."""
    return (applog.page_views(spark, root).groupBy("view_day", "mid", "page_id")
            .agg(F.count(F.lit(1)).alias("view_count"),
                 F.sum(F.coalesce(F.col("during_time"), F.lit(0))).alias("during_time_sum")))


# Age bands of the audience report: upper age (inclusive) and label, in order;
# older members fall in the last, open band.
AGE_BANDS = [(18, "0-18"), (25, "19-25"), (35, "26-35"), (45, "36-45")]
OLDEST_BAND = "46+"


def audience_visit_stats(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RUN_DATE,
                         days: int = 30) -> DataFrame:
    """Page views of members over the last ``days`` days by age band and gender.

    Members are their current images (deletes removed); age is whole years
    from the birthday to the run date. Views whose user id is not a current
    member are dropped. The share of all visits divides by a one-row grand
    total, broadcast to every task.
    """
    from lamina.operators.aggregates import share
    from lamina.operators.changes import delete_then_update_create_read, live_state
    from lamina.operators.cleaning import classify
    from lamina.functions import epoch_days_to_date
    state = live_state(member_changes(spark, root), delete_then_update_create_read(), key_name="member_id",
                       fields=["birthday", "gender"])
    age = F.floor(F.months_between(F.lit(as_of), epoch_days_to_date(F.col("after.birthday"))) / 12)
    members = state.select(
        F.col("member_id").cast("string").alias("user_id"),
        classify([(age <= hi, label) for hi, label in AGE_BANDS], OLDEST_BAND).alias("age_band"),
        F.col("after.gender").alias("gender"))
    views = (applog.page_views(spark, root).where(in_window(F.col("view_day"), as_of, days))
             .where(F.col("user_id").isNotNull()).select("user_id"))
    per = (views.join(members, "user_id")
           .groupBy("age_band", "gender")
           .agg(F.count(F.lit(1)).alias("visit_count"), F.countDistinct("user_id").alias("visitor_count")))
    return share(per, "visit_count", [], "visit_share").select(
        "age_band", "gender", "visit_count", "visitor_count", F.col("visit_share").cast("decimal(10,4)"))
