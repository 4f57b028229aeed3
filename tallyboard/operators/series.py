"""Chart series: slot mappings, make board, points, legends and published JSON.

Categories map to nine chart slots, with one mapping for the make board and
one for team boards. The slot map is a fixed chart definition (nine slots,
a few categories each), so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import full_label
from tallyboard.operators.boards import PRODUCT_BOARDS, REQUEST_BOARD_KEY
from tallyboard.operators.ordering import number_rows

SLOTS = 9
MAKE, TEAM = "make", "team"
JSON_OPTIONS = {"ignoreNullFields": "false"}
BOARD = REQUEST_BOARD_KEY


def board_slots(slot_map: DataFrame, board: str) -> DataFrame:
    """``(category, slot)`` of one board's mapping."""
    return slot_map.filter(F.col("board") == board).select("category", "slot").distinct()


def charted_rows(perf: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Performance rows with each board's slot; rows of unmapped categories drop out."""
    slots = slot_map.select("board", "category", "slot").distinct()
    return (perf.join(F.broadcast(slots), "category")
            .select("month", "team_code", "associate_id", "category", "board", "slot", "mtd"))


def make_board(perf: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Grouped-bar make board of each month in ``perf``, over all teams.

    Rows of charted makes and USED, ordered by associate id descending as
    text, then category; labels are full upper-case names, never shortened.
    """
    rows = (perf.join(F.broadcast(board_slots(slot_map, MAKE)), "category")
            .select("month", "associate_id", full_label("first_name", "last_name").alias("label"), "category", "slot", "mtd"))
    placed = number_rows(rows, ["month"], [F.col("associate_id").desc(), F.col("category").asc()])
    return placed.select("month", "pos", "associate_id", "label", "category", "slot", F.col("mtd").alias("y"))


def _ordered_points(pos: str, y: str, label: str) -> Column:
    """Points of a group as ``(y, label)`` in ascending ``pos``; one point per row."""
    sorted_points = F.array_sort(F.collect_list(F.struct(
        F.col(pos).alias("pos"), F.col(y).alias("y"), F.col(label).alias("label"))))
    return F.transform(sorted_points, lambda p: F.struct(p["y"].alias("y"), p["label"].alias("label")))


def _to_requests(requests: DataFrame, per_board: DataFrame) -> DataFrame:
    """Attach results computed once per board to every request that shows the board."""
    return requests.select("request_id", *BOARD).join(per_board, BOARD)


def series_points(board_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Chart points per request and slot, in board order, never merged.

    Points are gathered once per board and slot, then handed to each
    request showing that board.
    """
    per_board = (board_rows.filter(F.col("slot").isNotNull())
                 .groupBy(*BOARD, "slot")
                 .agg(_ordered_points("pos", "mtd", "label").alias("points"))
                 .withColumn("n_points", F.size("points").cast("int")))
    return _to_requests(requests, per_board).select("request_id", "slot", "points", "n_points")


def _all_slots(keys: DataFrame) -> DataFrame:
    return keys.withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(SLOTS))))


def _legends(rows: DataFrame, key: list[str]) -> DataFrame:
    """Legend of each slot: the category of its row with the greatest position."""
    return (rows.filter(F.col("slot").isNotNull())
            .groupBy(*key, "slot").agg(F.max_by("category", "pos").alias("legend")))


def series_legend(board_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Name of each of the nine series of every team board with rows; empty for an unused slot."""
    boards = _all_slots(board_rows.select(*BOARD).distinct())
    per_board = (boards.join(_legends(board_rows, BOARD), BOARD + ["slot"], "left")
                 .select(*BOARD, "slot", F.coalesce("legend", F.lit("")).alias("legend")))
    return _to_requests(requests, per_board).select("request_id", "slot", "legend")


def stacked_totals(board_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Stacked bar length per request and associate next to the vehicle total."""
    per_board = board_rows.groupBy(*BOARD, "associate_id").agg(
        F.coalesce(F.sum(F.when(F.col("slot").isNotNull(), F.col("mtd"))),
                   F.lit(0)).cast("decimal(18,2)").alias("stacked"),
        F.max("personal_total").alias("personal_total"))
    per_board = per_board.withColumn(
        "gap", (F.col("personal_total") - F.col("stacked")).cast("decimal(18,2)"))
    return _to_requests(requests, per_board).select(
        "request_id", "associate_id", "stacked", "personal_total", "gap")


def _series_json(rows: DataFrame, key: list[str], y: str) -> DataFrame:
    return rows.groupBy(*key, "slot").agg(
        F.to_json(_ordered_points("pos", y, "label"), JSON_OPTIONS).alias("points"))


def _complete(boards: DataFrame, key: list[str], legends: DataFrame, points: DataFrame) -> DataFrame:
    full = _all_slots(boards)
    return (full.join(legends, key + ["slot"], "left").join(points, key + ["slot"], "left")
            .withColumn("legend", F.coalesce("legend", F.lit("")))
            .withColumn("points", F.coalesce("points", F.lit("[]"))))


def _request_slots(requests: DataFrame, slots: list[int]) -> DataFrame:
    return (requests.select("request_id", *BOARD, F.col("effective_month").alias("month"))
            .withColumn("slot", F.explode(F.array(*[F.lit(s) for s in slots]))))


def team_series(board_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Nine series for every team request (empty ones included), built once per board."""
    slotted = board_rows.filter(F.col("slot").isNotNull())
    per_board = _legends(board_rows, BOARD).join(_series_json(slotted, BOARD, "mtd"), BOARD + ["slot"], "full")
    out = _request_slots(requests, list(range(1, SLOTS + 1))).join(per_board, BOARD + ["slot"], "left")
    return out.select(F.lit(TEAM).alias("board"), "request_id", "month", "slot",
                      F.coalesce("legend", F.lit("")).alias("legend"),
                      F.coalesce("points", F.lit("[]")).alias("points"))


def product_series(product_rows: DataFrame, requests: DataFrame, product: str, board: str) -> DataFrame:
    """Two series for every add-on request: with the product and without it."""
    remainder_name, _ = PRODUCT_BOARDS[product]
    with_p = _series_json(product_rows.withColumn("slot", F.lit(1)), BOARD, "with_product")
    without = _series_json(product_rows.withColumn("slot", F.lit(2)), BOARD, "without_product")
    has_rows = product_rows.select(*BOARD).distinct().withColumn("_has", F.lit(True))
    out = (_request_slots(requests, [1, 2]).join(has_rows, BOARD, "left")
           .join(with_p.unionByName(without), BOARD + ["slot"], "left"))
    legend = (F.when(F.col("slot") == 2, F.lit(remainder_name))
              .when(F.col("_has"), F.lit(product)).otherwise(F.lit("")))
    return out.select(F.lit(board).alias("board"), "request_id", "month", "slot",
                      legend.alias("legend"), F.coalesce("points", F.lit("[]")).alias("points"))


def make_series(make_rows: DataFrame, months: DataFrame) -> DataFrame:
    """Nine series for the make board of every month in ``months``, empty ones included."""
    key = ["month"]
    boards = months.select("month").distinct()
    out = _complete(boards, key, _legends(make_rows, key), _series_json(make_rows, key, "y"))
    return out.select(F.lit(MAKE).alias("board"), F.lit(None).cast("bigint").alias("request_id"),
                      "month", "slot", "legend", "points")
