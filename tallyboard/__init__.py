"""Spark-native sales leaderboards.

From a feed of credited vehicle sales, a staff roster and a team list, the
library builds month-to-date totals, day-by-day calendars, ranked team
boards (new, used and overall), add-on product boards and chart-ready series
for every team and month in one distributed job, using only the DataFrame,
Spark SQL and Structured Streaming APIs.
"""

__all__ = ["session", "schemas"]
