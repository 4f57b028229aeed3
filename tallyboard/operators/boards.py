"""Team boards: status modes, board order, request resolution and headers.

A *board* is one (month, team, status mode). Boards are computed for all
requests (or all months and teams) at once: requests are first reduced to
their distinct parameters, each board is positioned once, and the
positioned rows are then joined to the requests that show them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.dates import fallback_month, month_label, requested_month, same_month, utc_date
from tallyboard.functions.measures import BPP, USED, ZURICH, remainder_clamped, remainder_signed, size_tier
from tallyboard.functions.text import requested_team, tidy_label, tidy_upper
from tallyboard.operators.ordering import number_rows

BOARD_KEY = ["month", "team_code", "status_mode"]
NEW, USED_MODE, ALL = "new", "used", "all"
MODES = (NEW, USED_MODE, ALL)

# Add-on boards: product code -> (name of the remainder series, clamp at zero).
PRODUCT_BOARDS = {
    BPP: ("Without BPP", True),
    ZURICH: ("Without Zurich", False),
}


def status_mode(status) -> Column:
    """``new`` for exactly ``n``, ``used`` for exactly ``u``, otherwise ``all``."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == "n", NEW).when(s == "u", USED_MODE).otherwise(ALL)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Clean board parameters for every raw request."""
    today = utc_date("asked_at")
    return (requests.select("request_id", "board", "asked_at", today.alias("today"), "dt", "team", "status")
            .select("request_id", "board", "asked_at", "today",
                    requested_team("team").alias("team_code"),
                    status_mode("status").alias("status_mode"),
                    requested_month("dt", "today").alias("requested_month"),
                    fallback_month("today").alias("fallback_month"))
            .withColumn("is_live", same_month("requested_month", "today")))


def status_rows(perf: DataFrame) -> DataFrame:
    """Rows each status mode shows, with the rank that orders them.

    ``new`` keeps non-USED categories (NULL and add-ons included) with a new
    rank; ``used`` keeps USED rows with a used rank; ``all`` keeps every row
    ranked overall. One pass over the relation serves all three modes.
    """
    is_used_row = F.col("category").eqNullSafe(USED)
    return (perf.withColumn("status_mode", F.explode(F.array(*[F.lit(m) for m in MODES])))
            .filter(F.when(F.col("status_mode") == NEW, ~is_used_row & (F.col("rank_new") > 0))
                    .when(F.col("status_mode") == USED_MODE, is_used_row & (F.col("rank_used") > 0))
                    .otherwise(F.lit(True)))
            .withColumn("board_rank",
                        F.when(F.col("status_mode") == NEW, F.col("rank_new"))
                        .when(F.col("status_mode") == USED_MODE, F.col("rank_used"))
                        .otherwise(F.col("rank_all"))))


def board_order() -> list[Column]:
    """Board rank, then associate id as text (``20`` before ``3``), then category with NULL first."""
    return [F.col("board_rank").asc(), F.col("associate_id").asc(),
            F.col("category").asc_nulls_first()]


def labelled(rows: DataFrame) -> DataFrame:
    """Rows with the label and ``board_rank`` standing for the names and the three ranks.

    Names are tidied in a step of their own, as a label looks at each of them many times.
    """
    tidied = rows.withColumns({c: tidy_upper(c) for c in ("first_name", "last_name")})
    return (tidied.withColumn("label", tidy_label("first_name", "last_name"))
            .drop("first_name", "last_name", "rank_all", "rank_new", "rank_used"))


def position_boards(rows: DataFrame) -> DataFrame:
    """Add each row's position on its board, its label, and the number of names shown up to it.

    Names are counted as a reader sees them: adjacent rows with one label count once.
    Only the label is laid out, not the names it is made of.
    """
    return number_rows(labelled(rows), BOARD_KEY, board_order(), changes={"run": "label"})


def board_positions(perf: DataFrame) -> DataFrame:
    """Every board of every month, team and mode, positioned."""
    return position_boards(status_rows(perf))


def resolve_requests(reqs: DataFrame, status: DataFrame) -> DataFrame:
    """Pick each request's month: the requested one if it has rows, else the fallback once.

    Board sizes are counted once per board; requests are reduced to their
    distinct parameters before the lookups and joined back afterwards.
    """
    counts = status.groupBy(*BOARD_KEY).agg(F.count(F.lit(1)).alias("_n"))
    params = reqs.select("team_code", "status_mode", "requested_month", "fallback_month").distinct()
    asked = counts.select(F.col("month").alias("requested_month"), "team_code", "status_mode",
                          F.col("_n").alias("_n_req"))
    fallback = counts.select(F.col("month").alias("fallback_month"), "team_code", "status_mode",
                             F.col("_n").alias("_n_fb"))
    resolved = (params.join(asked, ["team_code", "status_mode", "requested_month"], "left")
                .join(fallback, ["team_code", "status_mode", "fallback_month"], "left"))
    fell_back = F.col("_n_req").isNull()
    resolved = resolved.select(
        "team_code", "status_mode", "requested_month", "fallback_month",
        F.when(fell_back, F.col("fallback_month")).otherwise(F.col("requested_month")).alias("effective_month"),
        fell_back.alias("fell_back"),
        F.when(fell_back, F.coalesce("_n_fb", F.lit(0))).otherwise(F.col("_n_req")).cast("bigint").alias("row_count"),
        F.coalesce(F.col("_n_req") > 0, F.lit(False)).alias("_had_rows"))
    return reqs.join(resolved, ["team_code", "status_mode", "requested_month", "fallback_month"])


def request_fallback(resolved: DataFrame) -> DataFrame:
    return resolved.select("request_id", "requested_month", "effective_month", "fell_back", "row_count")


def empty_boards(resolved: DataFrame) -> DataFrame:
    """Distinct requested boards with no rows before any fallback, with their request counts."""
    return (resolved.filter(~F.col("_had_rows"))
            .groupBy("team_code", "status_mode", "requested_month")
            .agg(F.count(F.lit(1)).alias("n_requests")))


REQUEST_BOARD_KEY = ["effective_month", "team_code", "status_mode"]


def requested_boards(resolved: DataFrame, status: DataFrame) -> DataFrame:
    """Positioned and labelled rows of every board that some request shows (each board once)."""
    wanted = (resolved.filter(F.col("row_count") > 0)
              .select(F.col("effective_month").alias("month"), "team_code", "status_mode")
              .distinct())
    return position_boards(status.join(wanted, BOARD_KEY, "left_semi")).withColumnRenamed("month", "effective_month")


def rows_for_requests(resolved: DataFrame, boards: DataFrame) -> DataFrame:
    """Each request with the rows of the board it shows.

    A board asked for by many requests is a hot join key; adaptive skew-join
    handling splits it over several tasks.
    """
    return resolved.join(boards, REQUEST_BOARD_KEY)


def with_slots(boards: DataFrame, team_slots: DataFrame) -> DataFrame:
    """Board rows with their chart slot (NULL for a category without one)."""
    return boards.join(F.broadcast(team_slots), "category", "left")


def team_board(resolved: DataFrame, boards: DataFrame, team_slots: DataFrame) -> DataFrame:
    """Every request's board rows with chart slots, in board order."""
    return (rows_for_requests(resolved, with_slots(boards, team_slots))
            .select("request_id", "effective_month", "pos", "associate_id", "label",
                    "category", "mtd", "board_rank", "slot"))


def product_rows(boards: DataFrame, product: str) -> DataFrame:
    """An add-on board's rows: the product's units and the associate's remaining vehicle units.

    Rows and positions are those of the full board, so emptiness and
    fallback are judged before the product filter.
    """
    _, clamp = PRODUCT_BOARDS[product]
    remainder = remainder_clamped if clamp else remainder_signed
    return (boards.filter(F.col("category") == product)
            .withColumn("with_product", F.col("mtd"))
            .withColumn("without_product", remainder("personal_total", "mtd")))


def product_board(resolved: DataFrame, boards: DataFrame, product: str) -> DataFrame:
    """Every request's add-on board rows."""
    return (rows_for_requests(resolved, product_rows(boards, product))
            .select("request_id", "effective_month", "pos", "associate_id", "label",
                    "with_product", "without_product"))


def label_runs(positions: DataFrame) -> DataFrame:
    """Running count of label changes down every board."""
    return positions.select(*BOARD_KEY, "pos", "label", F.col("run").cast("int").alias("run"))


def board_headers(resolved: DataFrame, boards: DataFrame) -> DataFrame:
    """Title, name count, label size tier and row count of every requested board."""
    key = REQUEST_BOARD_KEY
    per_board = boards.groupBy(*key).agg(
        F.max("run").cast("int").alias("name_count"),
        F.max(F.when(F.col("pos") == 1, F.coalesce(F.trim("team_name"), F.lit("")))).alias("_team"))
    out = resolved.join(per_board, key, "left")
    return out.select(
        "request_id", "effective_month",
        F.when(F.col("_team").isNotNull(),
               F.concat(F.col("_team"), F.lit(" "), month_label("effective_month"))).alias("title"),
        F.coalesce("name_count", F.lit(0)).cast("int").alias("name_count"),
        size_tier(F.coalesce("name_count", F.lit(0))).cast("int").alias("size_tier"),
        "row_count")
