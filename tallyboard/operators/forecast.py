"""Month-end credit forecast from the credit earned by a given day of the month.

For every associate-month the credit to date is known at each day. A
least-squares line ``month_end = a + b * to_date`` is fitted per day of the
month, in closed form from sums gathered by one aggregation over the
training months; the lines are applied to the later months. Training and
scoring are plain DataFrame aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.dates import days_in_month
from tallyboard.operators.monthly import personal_totals

# Days of the month at which forecasts are made by default.
AS_OF_DAYS = (7, 14, 21)


def credit_by_day(clean: DataFrame, as_of_days: Sequence[int]) -> DataFrame:
    """Credit earned up to each chosen day, with the month's final credit, per associate-month."""
    daily = clean.groupBy("month", "associate_id", F.dayofmonth("sale_date").alias("day")) \
        .agg(F.sum("credit").alias("credit"))
    to_date = [F.sum(F.when(F.col("day") <= d, F.col("credit")).otherwise(F.lit(0))).alias(f"d{d}")
               for d in as_of_days]
    wide = daily.groupBy("month", "associate_id").agg(*to_date)
    final = personal_totals(clean).select("month", "associate_id", F.col("personal_total").alias("actual"))
    days = F.array(*[F.struct(F.lit(d).alias("as_of_day"), F.col(f"d{d}").alias("to_date"))
                     for d in as_of_days])
    return (wide.join(final, ["month", "associate_id"])
            .select("month", "associate_id", "actual", F.explode(days).alias("_d"))
            .select("month", "associate_id", F.col("_d.as_of_day").alias("as_of_day"),
                    F.col("_d.to_date").cast("double").alias("to_date"),
                    F.col("actual").cast("double").alias("actual"))
            .filter(F.col("as_of_day") <= days_in_month("month")))


def fit_lines(examples: DataFrame) -> DataFrame:
    """Per as-of day: intercept and slope of the least-squares line, from aggregated sums."""
    s = examples.groupBy("as_of_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("to_date").alias("sx"), F.sum("actual").alias("sy"),
        F.sum(F.col("to_date") * F.col("to_date")).alias("sxx"),
        F.sum(F.col("to_date") * F.col("actual")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(1.0))
    return (s.withColumn("slope", slope)
            .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
            .select("as_of_day", "intercept", "slope", F.col("n").alias("n_train")))


def forecast_month_end(clean: DataFrame, holdout_months: int = 12,
                       as_of_days: Sequence[int] = AS_OF_DAYS) -> DataFrame:
    """Forecasts for the last ``holdout_months`` months from lines fitted on the earlier months.

    Each row carries the credit to date, the forecast and the actual month
    end, so accuracy on months the model never saw can be measured.
    """
    examples = credit_by_day(clean, as_of_days)
    last = examples.agg(F.max("month")).first()[0]
    if last is None:
        return examples.select("month", "associate_id", "as_of_day", "to_date",
                               F.lit(None).cast("double").alias("predicted"), "actual")
    first_test = F.add_months(F.lit(last), 1 - holdout_months)
    lines = fit_lines(examples.filter(F.col("month") < first_test))
    scored = examples.filter(F.col("month") >= first_test).join(F.broadcast(lines), "as_of_day")
    predicted = F.greatest(F.col("intercept") + F.col("slope") * F.col("to_date"), F.col("to_date"))
    return scored.select("month", "associate_id", "as_of_day",
                         F.col("to_date").alias("credit_to_date"),
                         predicted.alias("predicted_month_end"),
                         F.col("actual").alias("actual_month_end"))
