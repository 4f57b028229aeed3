"""Monthly aggregates: category and product totals, ranks and the performance relation.

The deal rows are aggregated once to (month, associate, category); totals,
add-on rows and ranks are then computed on that much smaller relation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.measures import BPP, ZURICH, sale_category, units
from tallyboard.operators.ordering import null_safe_join, value_ranks
from tallyboard.operators.roster import roster_teams, team_names
from tallyboard.schemas import PERFORMANCE_COLUMNS
from tallyboard.session import stored


def with_category(clean: DataFrame) -> DataFrame:
    return clean.withColumn("category", sale_category())


def category_mtd(clean: DataFrame) -> DataFrame:
    """Credit and deal rows per month, associate and vehicle category (used folds into USED)."""
    return (with_category(clean)
            .groupBy("month", "associate_id", "category")
            .agg(units(F.sum("credit")).alias("mtd"), F.count(F.lit(1)).alias("n_rows")))


def product_mtd(clean: DataFrame) -> DataFrame:
    """Deal rows carrying each product code, per month and associate."""
    return (clean.select("month", "associate_id", F.explode("products").alias("product"))
            .groupBy("month", "associate_id", "product")
            .agg(F.count(F.lit(1)).alias("units")))


def category_facts(clean: DataFrame) -> DataFrame:
    """Per (month, associate, category): credit, new and used credit, rows and add-on rows."""
    return (with_category(clean)
            .groupBy("month", "associate_id", "category")
            .agg(F.sum("credit").alias("mtd"),
                 F.sum(F.when(~F.col("is_used"), F.col("credit"))).alias("new_credit"),
                 F.sum(F.when(F.col("is_used"), F.col("credit"))).alias("used_credit"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.array_contains("products", BPP)).alias("bpp_rows"),
                 F.count_if(F.array_contains("products", ZURICH)).alias("zurich_rows")))


def totals_from_facts(facts: DataFrame, *more: Column) -> DataFrame:
    """Totals per associate and month, and whatever else ``more`` aggregates."""
    return (facts.groupBy("month", "associate_id")
            .agg(units(F.sum("mtd")).alias("personal_total"),
                 units(F.coalesce(F.sum("new_credit"), F.lit(0))).alias("new_total"),
                 units(F.coalesce(F.sum("used_credit"), F.lit(0))).alias("used_total"),
                 F.sum("n_rows").alias("n_rows"),
                 F.sum("bpp_rows").alias("bpp_rows"),
                 F.sum("zurich_rows").alias("zurich_rows"), *more))


def personal_totals(clean: DataFrame) -> DataFrame:
    """Monthly vehicle credit per associate: all, new and used, with deal rows."""
    return (totals_from_facts(category_facts(clean))
            .select("month", "associate_id", "personal_total", "new_total", "used_total", "n_rows"))


def rank_totals(totals: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach the roster team, names and the three competition ranks within (month, team).

    The three rank tables are computed from the same per-associate rows and
    joined back to them.
    """
    people = roster_teams(roster).select("associate_id", "team_code", "first_name", "last_name")
    with_team = totals.join(people, "associate_id", "left")
    group = ["month", "team_code"]
    out = with_team
    for value, rank, positive in (("personal_total", "rank_all", False),
                                  ("new_total", "rank_new", True),
                                  ("used_total", "rank_used", True)):
        ranks = value_ranks(with_team, group, value, rank, positive)
        out = null_safe_join(out, ranks, group + [value], "left")
        if positive:
            out = out.withColumn(rank, F.coalesce(F.col(rank), F.lit(0)))
    return out


def team_ranks(clean: DataFrame, roster: DataFrame) -> DataFrame:
    """Overall, new and used rank of every associate within their team each month."""
    return (rank_totals(personal_totals(clean), roster)
            .select("month", "associate_id", "team_code", "personal_total",
                    "rank_all", "rank_new", "rank_used"))


def build_performance(clean: DataFrame, roster: DataFrame, teams: DataFrame) -> DataFrame:
    """The monthly performance relation.

    One vehicle row per (month, associate, category) with summed credit,
    plus one row per add-on (BPP, ZURICH) the associate sold, counting deal
    rows. Every row carries the associate's vehicle total, names, team and
    the three ranks within (month, team).
    """
    return performance_from_facts(category_facts(clean), roster, teams)


def performance_from_facts(facts: DataFrame, roster: DataFrame, teams: DataFrame) -> DataFrame:
    """The performance relation from per (month, associate, category) facts.

    An associate's month is stored as one row, with its categories as a list: the
    three ranks are worked out from the totals alone, and the list is joined to them once.
    """
    sold = F.collect_list(F.struct("category", units("mtd").alias("mtd")))
    people = stored(totals_from_facts(facts, sold.alias("sold")), "totals")
    addons = F.array(*[F.struct(F.lit(product).alias("category"), units(rows).alias("mtd"))
                       for product, rows in ((BPP, "bpp_rows"), (ZURICH, "zurich_rows"))])
    rows = people.select("month", "associate_id",
                         F.concat("sold", F.filter(addons, lambda a: a["mtd"] > 0)).alias("sold"))
    ranked = rank_totals(people.drop("sold"), roster).select(
        "month", "associate_id", "team_code", "first_name", "last_name",
        "personal_total", "rank_all", "rank_new", "rank_used")
    return (rows.join(ranked, ["month", "associate_id"])
            .join(team_names(teams), "team_code", "left")
            .withColumn("_row", F.explode("sold")).select("*", "_row.*")
            .select(*PERFORMANCE_COLUMNS))


def densify_performance(perf: DataFrame) -> DataFrame:
    """A zero row for each category the team sold that month that an associate lacks.

    The team's category set is gathered per (month, team) as one small array
    (categories are a bounded domain), then expanded per associate.
    """
    group = ["month", "team_code"]
    categories = perf.groupBy(*group).agg(F.collect_set(
        F.struct(F.col("category").alias("c"))).alias("_cats"))
    members = perf.select(*group, "associate_id").dropDuplicates()
    grid = (null_safe_join(members, categories, group)
            .select(*group, "associate_id", F.explode("_cats").alias("_c"))
            .select(*group, "associate_id", F.col("_c.c").alias("category")))
    actual = perf.select("month", "associate_id", "category", "mtd", F.lit(False).alias("_real"))
    joined = null_safe_join(grid, actual, ["month", "associate_id", "category"], "left")
    return joined.select(
        *group, "associate_id", "category",
        F.coalesce("mtd", F.lit(0).cast("decimal(18,2)")).alias("mtd"),
        F.col("_real").isNull().alias("filled"))

