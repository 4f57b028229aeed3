"""Validation, normalisation and de-duplication of the raw deal feed.

A *version* is a distinct raw row of one ``(deal_id, associate_id)`` pair.
The version with the latest ``received_at`` wins; exact repeats collapse
into one version. The winner then gets an outcome:

* ``reversed``: negative credit, the pair is dropped;
* a rejection reason (checked in order) sends it to quarantine;
* ``kept``: it becomes the pair's clean row.

Winners are found with one aggregation per pair (``max`` of a struct led by
``received_at``), which combines map-side, so a group of copies repeated
millions of times is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.dates import month_start, utc_date
from tallyboard.functions.text import tidy_upper
from tallyboard.schemas import CLEAN_COLUMNS, RAW_COLUMNS

KEY = ["deal_id", "associate_id"]
PAYLOAD = [c for c in RAW_COLUMNS if c not in KEY]
# Winner order: latest arrival first; the remaining fields only break ties
# between distinct versions that arrived at the same instant.
WINNER_ORDER = ["received_at"] + [c for c in PAYLOAD if c != "received_at"]

KEPT = "kept"
REVERSED = "reversed"
MISSING_ASSOCIATE = "missing_associate"


def outcome(credit="credit", sale_date="sale_date", location="location",
            is_used="is_used") -> Column:
    """Outcome of a winning version: the first matching rule decides."""
    c = F.col(credit)
    return (F.when(c < 0, F.lit(REVERSED))
            .when(F.col(sale_date).isNull(), F.lit("missing_date"))
            .when(tidy_upper(location).isNull(), F.lit("missing_location"))
            .when(F.col(is_used).isNull(), F.lit("missing_used"))
            .when(c.isNull(), F.lit("missing_credit"))
            .when((c == 0) | (c > 1), F.lit("bad_credit"))
            .otherwise(F.lit(KEPT)))


def clean_products(products="products") -> Column:
    """Product codes trimmed, upper-cased, without blanks, distinct and sorted."""
    codes = F.transform(F.coalesce(F.col(products), F.array().cast("array<string>")),
                        lambda p: F.upper(F.trim(p)))
    return F.array_sort(F.array_distinct(F.filter(codes, lambda p: p.isNotNull() & (p != ""))))


def winning_versions(raw: DataFrame, with_remarks: bool = True) -> DataFrame:
    """The latest version of every pair with an associate, raw columns plus ``outcome``.

    Remarks are only of use to whoever mends a rejected row, so other versions
    are carried without theirs. Without ``with_remarks`` they are not even read
    (they take no part in validation or in the clean row); versions that differ
    only in remarks then give the same clean row either way.
    """
    order = WINNER_ORDER if with_remarks else [c for c in WINNER_ORDER if c != "remarks"]
    versions = raw.filter(F.col("associate_id").isNotNull())
    if with_remarks:
        versions = versions.withColumn("remarks", F.when(~outcome().isin(KEPT, REVERSED), F.col("remarks")))
    best = versions.groupBy(*KEY).agg(F.max(F.struct(*order)).alias("_v"))
    columns = RAW_COLUMNS if with_remarks else [c for c in RAW_COLUMNS if c != "remarks"]
    return (best.select(*KEY, *[F.col("_v")[c].alias(c) for c in order])
            .select(*columns)
            .withColumn("outcome", outcome()))


def _normalised() -> dict[str, Column]:
    """The clean columns that differ from those of the feed."""
    return {"month": month_start("sale_date"), "location": F.upper(F.trim("location")),
            "make": tidy_upper("make"), "products": clean_products()}


def normalise(winners: DataFrame) -> DataFrame:
    """Clean columns of kept versions."""
    return winners.withColumns(_normalised()).select(*CLEAN_COLUMNS)


def clean_from_winners(winners: DataFrame) -> DataFrame:
    return normalise(winners.filter(F.col("outcome") == KEPT)).select(*CLEAN_COLUMNS)


def rejected_from_winners(raw: DataFrame, winners: DataFrame) -> DataFrame:
    """Quarantine rows: distinct rows without associate, and rejected winners."""
    no_associate = (raw.filter(F.col("associate_id").isNull())
                    .dropDuplicates()
                    .withColumn("reason", F.lit(MISSING_ASSOCIATE)))
    rejected = (winners.filter(~F.col("outcome").isin(KEPT, REVERSED))
                .withColumnRenamed("outcome", "reason"))
    return no_associate.unionByName(rejected).select(*RAW_COLUMNS, "reason")


def sorted_out(raw: DataFrame) -> DataFrame:
    """Clean and rejected rows of a feed from one pass over its winners.

    Rejected rows keep the feed's own values and have a ``reason``; clean rows
    have a ``month`` and neither reason nor remarks.
    """
    winners = winning_versions(raw).filter(F.col("outcome") != REVERSED)
    kept = F.col("outcome") == KEPT
    same = {name: F.col(name) for name in RAW_COLUMNS if name != "remarks"}
    rows = winners.select(
        *[(F.when(kept, value).otherwise(same[name]) if name in same else F.when(kept, value)).alias(name)
          for name, value in (same | _normalised()).items()],
        F.when(~kept, F.col("remarks")).alias("remarks"), F.when(~kept, F.col("outcome")).alias("reason"))
    unassigned = (raw.filter(F.col("associate_id").isNull()).dropDuplicates()
                  .withColumn("reason", F.lit(MISSING_ASSOCIATE)))
    return rows.unionByName(unassigned, allowMissingColumns=True)


def clean_deals(raw: DataFrame) -> DataFrame:
    """The clean credited-deal store: one kept row per (deal_id, associate_id)."""
    return clean_from_winners(winning_versions(raw, with_remarks=False))


def quarantined_deals(raw: DataFrame) -> DataFrame:
    """Every rejected distinct raw row with the first failing check as ``reason``."""
    return rejected_from_winners(raw, winning_versions(raw))


def distinct_versions(raw: DataFrame) -> DataFrame:
    """Distinct raw rows of pairs with an associate."""
    return raw.filter(F.col("associate_id").isNotNull()).dropDuplicates()


def _compared(df: DataFrame, prefix: str) -> list[Column]:
    return [tidy_upper("make").alias(f"{prefix}make"),
            tidy_upper("location").alias(f"{prefix}location"),
            F.col("is_used").alias(f"{prefix}is_used"),
            F.col("credit").alias(f"{prefix}credit"),
            clean_products().alias(f"{prefix}products")]


COMPARED_FIELDS = ["make", "location", "is_used", "credit", "products"]


def corrections_audit(raw: DataFrame) -> DataFrame:
    """Every superseded version next to the unique latest version of its pair.

    ``changed`` names the compared fields (make, location, is_used, credit,
    products, normalised as in the clean store) that differ from the
    winner, in that order; ``reversed`` tells whether the winner reverses
    the deal. Pairs whose latest arrival has two distinct versions are left
    out, as their winner is not defined.
    """
    versions = distinct_versions(raw)
    latest = versions.groupBy(*KEY).agg(F.max("received_at").alias("winner_received_at"))
    at_latest = (versions.join(latest, KEY)
                 .filter(F.col("received_at") == F.col("winner_received_at")))
    unique_winner = (at_latest.groupBy(*KEY)
                     .agg(F.count(F.lit(1)).alias("_n"),
                          F.first(F.struct(*[c for c in _compared(at_latest, "w_")],
                                           F.col("received_at").alias("winner_received_at"))).alias("_w"))
                     .filter(F.col("_n") == 1)
                     .select(*KEY, "_w.*"))
    older = versions.select(*KEY, "received_at", *_compared(versions, "v_"))
    paired = older.join(unique_winner, KEY).filter(F.col("received_at") < F.col("winner_received_at"))
    flags = [F.when(~F.col(f"v_{f}").eqNullSafe(F.col(f"w_{f}")), F.lit(f)) for f in COMPARED_FIELDS]
    return paired.select(
        *KEY, "received_at", "winner_received_at",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed"),
        F.coalesce(F.col("w_credit") < 0, F.lit(False)).alias("reversed"),
    )


def feed_health(raw: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows received, exact repeats, superseded, rejected and reversed rows."""
    day = utc_date("received_at")
    received = raw.groupBy(day.alias("received_date")).agg(F.count(F.lit(1)).alias("received"))
    distinct_rows = raw.dropDuplicates()
    distinct_per_day = distinct_rows.groupBy(day.alias("received_date")) \
        .agg(F.count(F.lit(1)).alias("_distinct"))

    winners = winning_versions(raw)
    latest = winners.select(*KEY, F.col("received_at").alias("_win_at"))
    superseded = (distinct_rows.filter(F.col("associate_id").isNotNull())
                  .join(latest, KEY)
                  .filter(F.col("received_at") < F.col("_win_at"))
                  .groupBy(day.alias("received_date"))
                  .agg(F.count(F.lit(1)).alias("superseded")))
    rejected = (rejected_from_winners(raw, winners)
                .groupBy(day.alias("received_date")).agg(F.count(F.lit(1)).alias("rejected")))
    reversed_ = (winners.filter(F.col("outcome") == REVERSED)
                 .groupBy(day.alias("received_date")).agg(F.count(F.lit(1)).alias("reversed")))
    out = (received.join(distinct_per_day, "received_date", "left")
           .join(superseded, "received_date", "left")
           .join(rejected, "received_date", "left")
           .join(reversed_, "received_date", "left"))
    return out.select(
        "received_date", "received",
        (F.col("received") - F.col("_distinct")).alias("repeats"),
        F.coalesce("superseded", F.lit(0)).cast("bigint").alias("superseded"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("reversed", F.lit(0)).cast("bigint").alias("reversed"),
    )
