"""Roster and team lookups attached to deal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import clean_code, full_label, label_form, short_label
from tallyboard.operators.ordering import null_safe_join


def roster_teams(roster: DataFrame) -> DataFrame:
    """Roster with its team code cleaned (trimmed, upper case, NULL if blank)."""
    return roster.select("associate_id", "first_name", "last_name",
                         clean_code("team_code").alias("team_code"), "hired_on")


def team_names(teams: DataFrame) -> DataFrame:
    """One row per team code with its trimmed name (repeated rows are copies)."""
    return (teams.select("team_code", F.trim("team_name").alias("team_name"))
            .dropDuplicates(["team_code"]))


def team_list(teams: DataFrame) -> DataFrame:
    """Team codes and names offered in the board pickers."""
    return team_names(teams)


def associate_labels(roster: DataFrame) -> DataFrame:
    """Full upper-case name and the short form that fits a board label."""
    return roster.select(
        "associate_id",
        full_label("first_name", "last_name").alias("full_label"),
        short_label("first_name", "last_name").alias("short_label"),
        label_form("first_name", "last_name").alias("label_form"),
    )


def ambiguous_labels(perf: DataFrame, roster: DataFrame) -> DataFrame:
    """Associates whose short label also stands for someone else on their team's board of the month.

    ``n_associates`` counts everyone with that label, and ``full_label_unique``
    tells whether the full name would tell them apart. Members are counted by
    label before anything is joined, so a large team is spread over many tasks.
    """
    board = ["month", "team_code"]
    labels = associate_labels(roster).filter(F.col("short_label").isNotNull()).drop("label_form")
    members = perf.select(*board, "associate_id").distinct().join(labels, "associate_id")
    shared = (members.groupBy(*board, "short_label").agg(F.count(F.lit(1)).alias("n_associates"))
              .filter(F.col("n_associates") > 1))
    namesakes = members.groupBy(*board, "full_label").agg(F.count(F.lit(1)).alias("_same"))
    found = null_safe_join(members, shared, [*board, "short_label"])
    return null_safe_join(found, namesakes, [*board, "full_label"]).select(
        *board, "short_label", "associate_id", "full_label", "n_associates",
        (F.col("_same") == 1).alias("full_label_unique"))


def enrich_roster(clean: DataFrame, roster: DataFrame, teams: DataFrame) -> DataFrame:
    """Names, team code and team name for every clean deal row; no row lost or repeated."""
    people = roster_teams(roster).select(
        "associate_id", "first_name", "last_name", "team_code", F.lit(True).alias("on_roster"))
    return (clean.select("deal_id", "associate_id", "month")
            .join(people, "associate_id", "left")
            .join(team_names(teams), "team_code", "left")
            .select("deal_id", "associate_id", "month", "first_name", "last_name",
                    "team_code", "team_name",
                    F.coalesce("on_roster", F.lit(False)).alias("on_roster")))


def roster_gaps(clean: DataFrame, roster: DataFrame, teams: DataFrame) -> DataFrame:
    """Associates whose credit cannot reach a named team board, with the reason."""
    per_associate = clean.groupBy("associate_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("credit").cast("decimal(18,2)").alias("credit"))
    people = roster_teams(roster).select("associate_id", "team_code", F.lit(True).alias("_on"))
    known = team_names(teams).select("team_code", F.lit(True).alias("_known"))
    joined = (per_associate.join(people, "associate_id", "left")
              .join(known, "team_code", "left"))
    issue = (F.when(F.col("_on").isNull(), "not_on_roster")
             .when(F.col("team_code").isNull(), "no_team")
             .when(F.col("_known").isNull(), "unknown_team"))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("associate_id", "issue", "n_rows", "credit"))
