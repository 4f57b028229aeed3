"""Reports over the clean deals: activity, rollups, streaks, leaders, trends and data quality.

All of them aggregate the deal rows first (map-side combined), so a hot
associate such as a house account only ever contributes one pre-aggregated
row per task to a shuffle; windows run on aggregated rows whose partitions
are bounded by calendar time (days of a month, months of the data range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.dates import utc_date
from tallyboard.functions.measures import units
from tallyboard.operators.boards import normalize_requests
from tallyboard.operators.monthly import (
    category_facts, personal_totals, product_mtd, totals_from_facts, with_category,
)
from tallyboard.operators.ordering import null_safe_join
from tallyboard.operators.roster import roster_teams, team_names

# Associates listed per store on the top-sellers report.
TOP_SELLERS = 10

# Quantiles reported per team and the sketch accuracy used for them.
QUANTILES = (0.25, 0.5, 0.9)
QUANTILE_ACCURACY = 10_000


def _team_of(roster: DataFrame) -> DataFrame:
    return roster_teams(roster).select("associate_id", "team_code")


def idle_associates(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Hired roster associates with no deal row in a month, with their last earlier sale.

    Each associate's months run from the hire month to the last month of
    the data (a bounded calendar range); the latest earlier sale comes from
    a window over the associate's months.
    """
    months = clean.select("month").distinct()
    # The data's first and last month: two dates, fetched once to bound each sequence.
    lo, hi = months.agg(F.min("month"), F.max("month")).first()
    if lo is None:
        return clean.sparkSession.createDataFrame(
            [], "month date, associate_id string, team_code string, last_sale_date date")
    start = F.greatest(F.trunc("hired_on", "month"), F.lit(lo))
    grid = (roster_teams(roster).filter(F.col("hired_on").isNotNull())
            .select("associate_id", "team_code",
                    F.explode(F.when(start <= F.lit(hi),
                                     F.sequence(start, F.lit(hi), F.expr("INTERVAL 1 MONTH")))
                              .otherwise(F.array().cast("array<date>"))).alias("month"))
            .join(months, "month", "left_semi"))
    sold = clean.groupBy("associate_id", "month").agg(F.max("sale_date").alias("_last_in_month"))
    idle = grid.join(sold, ["associate_id", "month"], "left_anti")
    timeline = (sold.select("associate_id", "month", "_last_in_month",
                            F.lit(None).cast("string").alias("team_code"), F.lit(False).alias("_idle"))
                .unionByName(idle.select("associate_id", "month",
                                         F.lit(None).cast("date").alias("_last_in_month"),
                                         "team_code", F.lit(True).alias("_idle"))))
    before = Window.partitionBy("associate_id").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (timeline.withColumn("last_sale_date", F.max("_last_in_month").over(before))
            .filter(F.col("_idle"))
            .select("month", "associate_id", "team_code", "last_sale_date"))


def units_rollup(clean: DataFrame) -> DataFrame:
    """Credit and deal rows by (month, store, category) with store, month and grand subtotals."""
    levels = {0: "category", 1: "location", 3: "month", 7: "all"}
    level = None
    for gid, name in levels.items():
        level = (F.when(F.col("_g") == gid, name) if level is None
                 else level.when(F.col("_g") == gid, name))
    return (with_category(clean).rollup("month", "location", "category")
            .agg(units(F.sum("credit")).alias("credit"), F.count(F.lit(1)).alias("n_rows"),
                 F.grouping_id().alias("_g"))
            .select(level.alias("level"), "month", "location", "category", "credit", "n_rows"))


def associate_streaks(clean: DataFrame) -> DataFrame:
    """Selling days and the longest run of consecutive selling days per associate and month."""
    days = clean.select("month", "associate_id", "sale_date").distinct()
    order = Window.partitionBy("month", "associate_id").orderBy("sale_date")
    runs = (days.withColumn("_run", F.date_sub("sale_date", F.row_number().over(order)))
            .groupBy("month", "associate_id", "_run")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("sale_date").alias("_start")))
    return runs.groupBy("month", "associate_id").agg(
        F.sum("_len").cast("int").alias("selling_days"),
        F.max("_len").cast("int").alias("longest_run"),
        F.min_by("_start", F.struct((-F.col("_len")).alias("l"), F.col("_start").alias("s"))).alias("run_start"))


def running_mtd(clean: DataFrame) -> DataFrame:
    """Credit per selling day and cumulative month-to-date credit per associate."""
    daily = clean.groupBy("associate_id", "sale_date", "month").agg(units(F.sum("credit")).alias("day_credit"))
    to_date = Window.partitionBy("associate_id", "month").orderBy("sale_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("associate_id", "sale_date", "month", "day_credit",
                        units(F.sum("day_credit").over(to_date)).alias("mtd_credit"))


def top_sellers_by_location(clean: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    """The ``k`` associates with the most credit at each store and month.

    The row-number filter plans as a group limit applied before and after
    the shuffle, so no task receives more than ``k`` rows per store from
    each upstream task.
    """
    credit = clean.groupBy("month", "location", "associate_id").agg(units(F.sum("credit")).alias("credit"))
    w = Window.partitionBy("month", "location").orderBy(F.col("credit").desc(), F.col("associate_id").asc())
    return (credit.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= k)
            .select("month", "location", F.col("place").cast("int").alias("place"), "associate_id", "credit"))


def _team_totals(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Per (month, associate) totals with today's roster team."""
    return totals_from_facts(category_facts(clean)).join(_team_of(roster), "associate_id", "left")


def year_over_year_units(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Each team's monthly credit next to the same month a year earlier."""
    team = (_team_totals(clean, roster).groupBy("month", "team_code")
            .agg(units(F.sum("personal_total")).alias("credit")))
    prior = team.select(F.add_months("month", 12).alias("month"), "team_code",
                        F.col("credit").alias("prior_credit"))
    out = null_safe_join(team, prior, ["month", "team_code"], "left")
    growth = F.when(F.col("prior_credit") != 0,
                    F.col("credit").cast("double") / F.col("prior_credit").cast("double") - 1)
    return out.select("month", "team_code", "credit", "prior_credit", growth.alias("growth"))


def team_unit_percentiles(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Approximate quartile, median and 90th percentile of monthly credit per team."""
    q = F.percentile_approx("personal_total", list(QUANTILES), QUANTILE_ACCURACY)
    out = (_team_totals(clean, roster).groupBy("month", "team_code")
           .agg(F.count(F.lit(1)).alias("n_associates"), q.alias("_q")))
    return out.select("month", "team_code", "n_associates",
                      *[units(F.col("_q")[i]).alias(n) for i, n in enumerate(("p25", "p50", "p90"))])


def approx_active_associates(clean: DataFrame) -> DataFrame:
    """Distinct associates per month and vehicle category, counted exactly.

    Deal rows collapse to one row per month, category and associate before
    the shuffle, so no sketch is needed to keep this cheap.
    """
    sellers = with_category(clean).select("month", "category", "associate_id").distinct()
    return sellers.groupBy("month", "category").agg(F.count(F.lit(1)).alias("n_associates"))


def team_monthly_summary(clean: DataFrame, roster: DataFrame, teams: DataFrame) -> DataFrame:
    """Active associates, credit split, deal rows and add-on units per team and month."""
    per = _team_totals(clean, roster)
    team = per.groupBy("month", "team_code").agg(
        F.count(F.lit(1)).alias("associates"),
        units(F.sum("personal_total")).alias("total"),
        units(F.sum("new_total")).alias("new_credit"),
        units(F.sum("used_total")).alias("used_credit"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("bpp_rows").cast("bigint").alias("bpp_units"),
        F.sum("zurich_rows").cast("bigint").alias("zurich_units"))
    return (team.join(team_names(teams), "team_code", "left")
            .select("month", "team_code", "team_name", "associates", "total", "new_credit",
                    "used_credit", "n_rows", "bpp_units", "zurich_units"))


def product_attach_rates(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Share of each team's deal rows carrying each product, by month."""
    team = _team_of(roster)
    rows = (personal_totals(clean).join(team, "associate_id", "left")
            .groupBy("month", "team_code").agg(F.sum("n_rows").alias("n_rows")))
    carried = (product_mtd(clean).join(team, "associate_id", "left")
               .groupBy("month", "team_code", "product").agg(F.sum("units").alias("with_product")))
    out = null_safe_join(carried, rows, ["month", "team_code"])
    return out.select("month", "team_code", "product",
                      F.col("with_product").cast("bigint").alias("with_product"),
                      F.col("n_rows").cast("bigint").alias("n_rows"),
                      (F.col("with_product") / F.col("n_rows")).cast("double").alias("attach_rate"))


def board_demand(requests: DataFrame) -> DataFrame:
    """How often each board is asked for, with the first and last request time."""
    reqs = normalize_requests(requests)
    return (reqs.groupBy("board", "team_code", "status_mode", "requested_month")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked")))


def associate_career(ranks: DataFrame) -> DataFrame:
    """Lifetime summary per associate from monthly team ranks: months active, credit, best month and rank."""
    return ranks.groupBy("associate_id").agg(
        F.count(F.lit(1)).alias("months_active"),
        units(F.sum("personal_total")).alias("total_credit"),
        F.min_by("month", F.struct((-F.col("personal_total")).alias("t"), F.col("month").alias("m"))).alias("best_month"),
        F.max("personal_total").alias("best_credit"),
        F.min("rank_all").alias("best_rank"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))


def tenure_ramp(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Average monthly credit by whole calendar months since hire."""
    hired = roster.select("associate_id", "hired_on").filter(F.col("hired_on").isNotNull())
    rows = personal_totals(clean).join(hired, "associate_id")
    tenure = ((F.year("month") * 12 + F.month("month"))
              - (F.year("hired_on") * 12 + F.month("hired_on"))).cast("int")
    return (rows.groupBy(tenure.alias("tenure"))
            .agg(F.count(F.lit(1)).alias("n_associate_months"),
                 F.avg(F.col("personal_total").cast("double")).alias("avg_credit")))


def late_deals_report(clean: DataFrame) -> DataFrame:
    """Credit that arrives after its sale month has closed, and how late."""
    late_by = F.datediff(utc_date("received_at"), F.last_day("month"))
    rows = clean.select("month", "credit", late_by.alias("_days"))
    is_late = F.col("_days") > 0
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_late).alias("late_rows"),
        units(F.coalesce(F.sum(F.when(is_late, F.col("credit"))), F.lit(0))).alias("late_credit"),
        F.max(F.when(is_late, F.col("_days"))).cast("int").alias("max_days_late"))


def rank_movement(ranks: DataFrame) -> DataFrame:
    """Change of each associate's overall team rank against the previous calendar month."""
    ranks = ranks.select("month", "associate_id", "team_code", "rank_all")
    prev = ranks.select(F.add_months("month", 1).alias("month"), "associate_id",
                        F.col("rank_all").alias("prev_rank_all"))
    out = ranks.join(prev, ["month", "associate_id"], "left")
    return out.select("month", "associate_id", "team_code", "rank_all", "prev_rank_all",
                      (F.col("prev_rank_all") - F.col("rank_all")).cast("int").alias("change"))


def make_mix_by_location(clean: DataFrame) -> DataFrame:
    """Each store's monthly credit per vehicle category and its share of the store's credit."""
    mix = (with_category(clean).groupBy("month", "location", "category")
           .agg(units(F.sum("credit")).alias("credit")))
    store_total = Window.partitionBy("month", "location")
    return mix.withColumn(
        "share", F.col("credit").cast("double") / F.sum(F.col("credit").cast("double")).over(store_total))


def split_deal_check(clean: DataFrame) -> DataFrame:
    """Deals whose kept credited shares do not add up to exactly one unit."""
    return (clean.groupBy("deal_id")
            .agg(F.count(F.lit(1)).alias("n_credited"), units(F.sum("credit")).alias("credit_sum"))
            .filter(F.col("credit_sum") != 1))


def associate_trend(ranks: DataFrame, positions: DataFrame) -> DataFrame:
    """Each associate's monthly credit, overall rank and first board position, with the change
    of credit against their previous selling month, for trend lines.

    ``ranks`` holds one row per (month, associate); ``positions`` the overall
    board positions. The window runs per associate over their months, a set
    bounded by the calendar, not by the data size.
    """
    first_pos = (positions.filter(F.col("status_mode") == "all")
                 .groupBy("month", "associate_id").agg(F.min("pos").alias("board_pos")))
    rows = ranks.join(first_pos, ["month", "associate_id"], "left")
    previous = Window.partitionBy("associate_id").orderBy("month")
    return rows.select(
        "month", "associate_id", "team_code", "personal_total", "rank_all", "board_pos",
        F.lag("month").over(previous).alias("prev_month"),
        F.lag("personal_total").over(previous).alias("prev_personal_total"),
    ).withColumn("credit_change", units(F.col("personal_total") - F.col("prev_personal_total")))
