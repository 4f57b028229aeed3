"""How standings came about: who led when, what was known at a month's close, and what changed since.

A version of a credited deal stands from its arrival until a later version of
the same (deal, associate) pair arrives. Looking back at the feed needs only the
versions that still stood at one of the moments asked about, so each pair is first
reduced to its last version in each period between two of them. All views of the
past then come from one pass over the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import month_start, utc_date
from tallyboard.functions.measures import ADDON_PRODUCTS, sale_category, units
from tallyboard.functions.text import tidy_upper
from tallyboard.operators.ingest import KEPT, KEY, WINNER_ORDER, clean_products, outcome
from tallyboard.operators.ordering import competition_rank
from tallyboard.operators.roster import roster_teams


# Columns that no figure depends on. They come last in the winners' order, so versions that differ only here count alike.
NOT_COUNTED = ("stock_no", "remarks")


def standing_versions(raw: DataFrame, period: Column) -> DataFrame:
    """Valid versions that stood at the end of some period, each with ``since`` and ``until``.

    ``period`` numbers or dates the periods and must grow with ``received_at``.
    A version stands at the end of period ``p`` if ``since <= p < until``; the
    latest has no ``until``. A reversal or rejected version ends its predecessor
    and gives no row.
    """
    order = [c for c in WINNER_ORDER if c not in NOT_COUNTED]
    last = (raw.filter(F.col("associate_id").isNotNull()).groupBy(*KEY, period.alias("since"))
            .agg(F.max(F.struct(*order)).alias("_v")))
    # At most one row per period and pair is left for the window to order, with only what callers need.
    following = Window.partitionBy(*KEY).orderBy("since")
    return (last.select(*KEY, "since", "_v.*")
            .select(*KEY, "since", (outcome() == KEPT).alias("_kept"), month_start("sale_date").alias("month"), "credit",
                    "is_used", sale_category(make=tidy_upper("make")).alias("category"), clean_products().alias("products"))
            .withColumn("until", F.lead("since").over(following)).filter("_kept")
            .select("since", "until", "month", "associate_id", "credit", "is_used", "category", "products"))


def beginnings_and_ends(versions: DataFrame) -> DataFrame:
    """Every version when it begins to stand (``sign`` 1) and again when it ends (-1), with the period as ``at``.

    Any sum over the versions standing at the end of a period is then a running sum over periods.
    """
    ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(sign).alias("sign")) for c, sign in (("since", 1), ("until", -1))])
    return versions.select("*", F.inline(ends)).filter(F.col("at").isNotNull())


def month_close_standings(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Each associate's credit and team rank as known when a month closed, beside the final ones.

    A month closes with its last day in UTC. Totals and ranks are NULL in the
    view that lacks the associate.
    """
    versions = standing_versions(raw, month_start(utc_date("received_at")))
    final = F.col("until").isNull()
    at_close = (F.col("since") <= F.col("month")) & (final | (F.col("until") > F.col("month")))
    totals = (versions.filter(final | at_close).groupBy("month", "associate_id")
              .agg(units(F.sum(F.when(at_close, F.col("credit")))).alias("close_total"),
                   units(F.sum(F.when(final, F.col("credit")))).alias("final_total"))
              .join(roster_teams(roster).select("associate_id", "team_code"), "associate_id", "left")
              .checkpoint(eager=True))
    for view in ("close", "final"):
        totals = competition_rank(totals, ["month", "team_code"], f"{view}_total", f"{view}_rank")
    zero = F.lit(0)
    return totals.select(
        "month", "associate_id", "team_code", "close_total", "close_rank", "final_total", "final_rank",
        units(F.coalesce("final_total", zero) - F.coalesce("close_total", zero)).alias("credit_change"),
        (F.col("close_rank") - F.col("final_rank")).alias("rank_change"))


def _place(value: Column, borders: Sequence[int], first: int = 0) -> Column:
    """How many of the ascending ``borders`` lie below ``value``, by halving."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    return (F.when(value <= borders[middle], _place(value, borders[:middle], first))
            .otherwise(_place(value, borders[middle + 1:], first + middle + 1)))


def snapshot_drift(raw: DataFrame, build_log: DataFrame) -> DataFrame:
    """Figures of the stored performance snapshots that later arrivals have changed.

    The stored figures are those of the feed up to the month's latest build. The
    log gives one build time a month, so the driver holds as many as there are months.
    """
    builds = (build_log.filter(F.col("kind") == "performance").groupBy("month")
              .agg(F.max("built_at").alias("built_at")).withColumn("_micros", F.unix_micros("built_at")))
    times = sorted({r[0] for r in builds.select("_micros").collect()})
    builds = builds.withColumn("_build", _place(F.col("_micros"), times)).drop("_micros")
    versions = standing_versions(raw, _place(F.unix_micros("received_at"), times)).join(F.broadcast(builds), "month")

    current = F.col("until").isNull()
    stored = (F.col("since") <= F.col("_build")) & (current | (F.col("until") > F.col("_build")))
    rows = F.array_compact(F.array(
        F.struct("category", units("credit").alias("mtd")),
        *[F.when(F.array_contains("products", p), F.struct(F.lit(p).alias("category"), units(F.lit(1)).alias("mtd")))
          for p in ADDON_PRODUCTS]))
    return (versions.select("month", "associate_id", "built_at", stored.alias("_stored"), current.alias("_current"),
                            F.inline(rows))
            .groupBy("month", "associate_id", "category", "built_at")
            .agg(units(F.sum(F.when(F.col("_stored"), F.col("mtd")))).alias("stored_mtd"),
                 units(F.sum(F.when(F.col("_current"), F.col("mtd")))).alias("current_mtd"))
            .filter(~F.col("stored_mtd").eqNullSafe(F.col("current_mtd"))))


def lead_changes(running: DataFrame, roster: DataFrame) -> DataFrame:
    """Days on which another associate took the lead in their team's month.

    ``running`` holds every associate's credit to date on their selling days.
    Credit only grows within a month, so the leader is whoever has reached the
    highest credit so far (ties: the smaller id as text). Each team's day is first
    reduced to its best row, which leaves the window no more rows than a month has days.
    """
    day = (running.join(roster_teams(roster).select("associate_id", "team_code"), "associate_id", "left")
           .groupBy("month", "team_code", "sale_date")
           .agg(F.min(F.struct((-F.col("mtd_credit")).alias("behind"), "associate_id")).alias("_best")))
    team = Window.partitionBy("month", "team_code").orderBy("sale_date")
    led = day.withColumn("_lead", F.min("_best").over(team.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    led = led.select("month", "team_code", "sale_date", F.col("_lead.associate_id").alias("associate_id"),
                     units(-F.col("_lead.behind")).alias("mtd_credit"),
                     F.lag("_lead.associate_id").over(team).alias("prev_associate_id"))
    return led.filter(~F.col("associate_id").eqNullSafe(F.col("prev_associate_id")))


def double_sold_vehicles(clean: DataFrame) -> DataFrame:
    """Vehicles credited under more than one deal, one row per vehicle and deal.

    Stock numbers are compared without case and outer spaces; blank ones name no vehicle.
    """
    sold = (clean.withColumn("stock_no", tidy_upper("stock_no")).filter(F.col("stock_no").isNotNull())
            .groupBy("stock_no", "deal_id")
            .agg(F.min("sale_date").alias("sale_date"), units(F.sum("credit")).alias("credit")))
    repeated = sold.groupBy("stock_no").agg(F.count(F.lit(1)).alias("n_deals")).filter("n_deals > 1")
    return sold.join(repeated, "stock_no")
