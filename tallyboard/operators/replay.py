"""Board requests replayed: the figures readers saw then, and the snapshots that served them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.measures import ADDON_PRODUCTS, USED, units
from tallyboard.operators import boards
from tallyboard.operators.history import beginnings_and_ends, standing_versions
from tallyboard.operators.ordering import null_safe_join
from tallyboard.operators.roster import roster_teams

TEAM_MONTH = ["month", "team_code"]
PERSON = [*TEAM_MONTH, "associate_id"]


def _lookups(requests: DataFrame) -> DataFrame:
    """Both months that a request may show; ``view`` numbers the instants at which a team's month is looked at."""
    months = F.array(*[F.struct(F.lit(turn).alias("turn"), F.col(month).alias("month"))
                       for turn, month in ((1, "requested_month"), (2, "fallback_month"))])
    return (requests.select("request_id", "team_code", "status_mode", "asked_at", F.inline(months))
            .withColumn("view", F.dense_rank().over(Window.partitionBy(*TEAM_MONTH).orderBy("asked_at"))))


def _changes_as_seen(raw: DataFrame, roster: DataFrame, views: DataFrame) -> DataFrame:
    """What changed in each line of an associate's month, filed under the first view that sees it.

    A line is a vehicle category or an add-on. The deals are read once, however
    many requests look at them.
    """
    credit, zero = F.col("credit"), F.lit(0).cast("decimal(5,2)")
    lines = F.array_compact(F.array(
        F.struct("category", F.lit(False).alias("addon"), credit.alias("mtd"),
                 F.when(F.col("is_used"), zero).otherwise(credit).alias("new_credit")),
        *[F.when(F.array_contains("products", product), F.struct(
            F.lit(product).alias("category"), F.lit(True).alias("addon"), F.lit(1).cast("decimal(5,2)").alias("mtd"),
            zero.alias("new_credit"))) for product in ADDON_PRODUCTS]))
    changes = (beginnings_and_ends(standing_versions(raw, F.col("received_at")))
               .join(roster_teams(roster).select("associate_id", "team_code"), "associate_id")
               .join(views.select(*TEAM_MONTH).distinct(), TEAM_MONTH, "left_semi")
               .select(*PERSON, "at", "sign", "category", "credit", "is_used", "products"))
    # Latest first: the smallest view met so far is the first one at or after a change.
    upcoming = Window.partitionBy(*TEAM_MONTH).orderBy(F.col("at").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (changes.withColumn("_change", F.lit(True))
            .unionByName(views.withColumnRenamed("asked_at", "at"), allowMissingColumns=True)
            .withColumn("view", F.min("view").over(upcoming))
            .filter(F.col("_change") & F.col("view").isNotNull())
            .select(*PERSON, "view", "sign", F.inline(lines))
            .groupBy(*PERSON, "category", "addon", "view")
            .agg(*[units(F.sum(F.col(c) * F.col("sign"))).alias(c) for c in ("mtd", "new_credit")],
                 F.sum("sign").alias("n_rows")))


def _months_as_seen(changes: DataFrame, views: DataFrame, current: DataFrame) -> DataFrame:
    """Each associate's month with all its lines, from ``view`` to ``until``, for as long as nothing in it changes.

    ``lines`` hold the figures seen and today's. There are as many rows as changes, not as views.
    """
    today = current.filter(F.col("status_mode") == boards.ALL).select(
        "month", "associate_id", "category", F.col("mtd").alias("current_mtd"), "rank_all", "rank_new", "rank_used")
    person = Window.partitionBy(*PERSON)
    so_far = Window.partitionBy(*PERSON, "category", "addon").orderBy("view")
    # Steps number the views at which anything of the associate's month changes.
    steps = (null_safe_join(changes, today, ["month", "associate_id", "category"], "left")
             .repartition(*PERSON)
             .withColumn("step", F.dense_rank().over(person.orderBy("view")))
             .withColumn("_steps", F.max("step").over(person))
             .withColumn("_next", F.lead("step").over(so_far))
             .withColumns({c: F.sum(c).over(so_far) for c in ("mtd", "new_credit", "n_rows")}))
    stands = F.col("n_rows") > 0
    last = F.when(stands, F.coalesce(F.col("_next") - 1, "_steps")).otherwise(F.col("step"))
    vehicle = stands & ~F.col("addon")
    ranks = ["rank_all", "rank_new", "rank_used"]
    months = (steps.withColumn("_at", F.explode(F.sequence("step", last)))
              .groupBy(*PERSON, "_at")
              .agg(F.max(F.when(F.col("_at") == F.col("step"), F.col("view"))).alias("view"),
                   units(F.sum(F.when(vehicle, F.col("mtd")))).alias("total"),
                   units(F.sum(F.when(vehicle, F.col("new_credit")))).alias("new_total"),
                   F.collect_list(F.when(stands, F.struct(
                       F.col("category").isNotNull().alias("known"), "category", units("mtd").alias("mtd"),
                       "current_mtd"))).alias("lines"),
                   *[F.max(r).alias(r) for r in ranks])
              .withColumn("_following", F.lead("view").over(person.orderBy("_at"))))
    ends = views.groupBy(*TEAM_MONTH).agg(F.max("view").alias("_last"))
    return (months.filter(F.size("lines") > 0).join(ends, TEAM_MONTH)
            .select(*PERSON, "view", F.coalesce(F.col("_following") - 1, "_last").alias("until"),
                    "total", "new_total", F.array_sort("lines").alias("lines"), *ranks))


def boards_as_seen(raw: DataFrame, roster: DataFrame, requests: DataFrame, current: DataFrame) -> DataFrame:
    """Every requested board as it stood when it was asked for, beside today's figures.

    ``requests`` are clean board parameters and ``current`` today's rows by
    status mode. Only versions that had arrived by then count, also for the
    choice between the requested month and the one to fall back to. Teams
    are those of today's roster.

    Boards are laid out once, one row per request and associate, with the lines
    inside it: only what requests show is shuffled, and none of it is stored.
    """
    lookups = _lookups(requests)
    views = lookups.select(*TEAM_MONTH, "asked_at", "view").distinct()
    months = _months_as_seen(_changes_as_seen(raw, roster, views), views, current).checkpoint(eager=True)
    seen = months.withColumn("view", F.explode(F.sequence("view", "until"))).drop("until")

    def by_mode(new, used, every):
        return F.when(F.col("status_mode") == boards.NEW, new).when(F.col("status_mode") == boards.USED_MODE, used).otherwise(every)

    def is_used(line):
        return line["category"].eqNullSafe(USED)

    used_total = F.col("total") - F.col("new_total")
    filled = (seen.groupBy(*TEAM_MONTH, "view")
              .agg(F.bool_or((F.col("new_total") > 0) & F.exists("lines", lambda x: ~is_used(x))).alias("_new"),
                   F.bool_or((used_total > 0) & F.exists("lines", is_used)).alias("_used")))
    shown = (lookups.join(filled, [*TEAM_MONTH, "view"]).filter(by_mode(F.col("_new"), F.col("_used"), F.lit(True)))
             .groupBy("request_id", "team_code", "status_mode")
             .agg(F.min(F.struct("turn", "month", "view")).alias("_first"))
             .select("request_id", "team_code", "status_mode", "_first.month", "_first.view"))

    rows = (seen.join(shown, [*TEAM_MONTH, "view"])
            .select("request_id", *PERSON, "view", by_mode(F.col("new_total"), used_total, F.col("total")).alias("credit"),
                    by_mode(F.filter("lines", lambda x: ~is_used(x)), F.filter("lines", is_used), F.col("lines")).alias("lines"),
                    by_mode(F.col("rank_new"), F.col("rank_used"), F.col("rank_all")).alias("_rank"))
            .filter(F.col("credit") > 0))
    board = Window.partitionBy(*TEAM_MONTH, "view", "request_id")
    above = board.orderBy(F.col("credit").desc(), "associate_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = F.col("_rank") > 0
    return (rows.withColumn("_above", F.coalesce(F.sum(F.size("lines")).over(above), F.lit(0)))
            .withColumn("board_rank", F.rank().over(board.orderBy(F.col("credit").desc())))
            .select("*", F.posexplode("lines").alias("_i", "line"))
            .select("request_id", F.col("month").alias("effective_month"),
                    (F.col("_above") + F.col("_i") + 1).cast("int").alias("pos"), "associate_id", "line.category", "line.mtd",
                    "board_rank", F.when(ranked, F.col("line.current_mtd")).alias("current_mtd"),
                    F.when(ranked & F.col("line.current_mtd").isNotNull(), F.col("_rank")).alias("current_rank")))


def _builds(lookups: DataFrame, life: int) -> DataFrame:
    """The lookups that had to build their month: the first, and each next one ``life`` microseconds or more later.

    Every build depends on the one before it, so a month's distinct instants pass
    through one task in order. They are streamed, and only the latest build is remembered.
    """
    instants = (lookups.groupBy("month", F.unix_micros("asked_at").alias("at"))
                .agg(F.min(F.struct("request_id", "lookup_no")).alias("first"))
                .select("month", "at", "first.*"))

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, due = None, 0
        for batch in batches:
            months = batch.column("month").cast(pa.int32()).to_numpy()
            times = batch.column("at").to_numpy()
            borders = [0, *(np.flatnonzero(np.diff(months)) + 1), len(months)]
            found = []
            for start, stop in zip(borders[:-1], borders[1:], strict=True):
                if start == stop:
                    continue
                if months[start] != latest:
                    latest, due = months[start], times[start]
                at = start + np.searchsorted(times[start:stop], due)
                while at < stop:
                    found.append(at)
                    due = times[at] + life
                    at = start + np.searchsorted(times[start:stop], due)
            yield batch.take(pa.array(found, pa.int64()))

    return instants.repartition("month").sortWithinPartitions("month", "at").mapInArrow(built, instants.schema)


def snapshot_reuse(resolved: DataFrame, fresh_minutes: int) -> DataFrame:
    """Which month lookups caused a snapshot build, and which build served each.

    A request looks up its month and, if that has no rows for its board, the month to
    fall back to. Builds of a month lie ``fresh_minutes`` or more apart. So a span of that
    length holds one at most, and a lookup is served from its own span or the one before:
    an equality join finds its build.
    """
    life = fresh_minutes * 60_000_000
    months = F.array_compact(F.array(
        F.struct(F.lit(1).alias("lookup_no"), F.col("requested_month").alias("month")),
        F.when(F.col("fell_back"), F.struct(F.lit(2).alias("lookup_no"), F.col("fallback_month").alias("month")))))
    lookups = resolved.select("request_id", "asked_at", F.inline(months)).checkpoint(eager=True)

    def span(micros):
        return F.floor(micros / F.lit(life))

    builds = (_builds(lookups, life)
              .select("month", F.struct("at", "request_id", "lookup_no").alias("build"),
                      F.explode(F.array(span(F.col("at")), span(F.col("at")) + 1)).alias("span"))
              .groupBy("month", "span").agg(F.min("build").alias("_earlier"), F.max("build").alias("_later")))
    asked = F.unix_micros("asked_at")
    build = F.when(F.col("_later.at") <= asked, F.col("_later")).otherwise(F.col("_earlier"))
    own = F.struct(asked.alias("at"), "request_id", "lookup_no")
    return (lookups.withColumn("span", span(asked)).join(builds, ["month", "span"])
            .withColumn("build", build)
            .select("request_id", "lookup_no", "asked_at", "month", (F.col("build") == own).alias("caused_build"),
                    F.timestamp_micros("build.at").alias("built_at")))
