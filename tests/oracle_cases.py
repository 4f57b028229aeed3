"""Which jobs have an independent DuckDB query, and the relations it builds on."""

# job name -> (SQL file below the package, relations it reads beyond the input tables)
CASES = {
    "ingest_deals": ("operators/clean_deals.sql", []),
    "quarantine_deals": ("operators/quarantine_deals.sql", []),
    "category_mtd": ("operators/category_mtd.sql", ["clean_deals"]),
    "product_mtd": ("operators/product_mtd.sql", ["clean_deals"]),
    "personal_totals": ("operators/personal_totals.sql", ["clean_deals"]),
    "team_ranks": ("operators/team_ranks.sql", ["clean_deals"]),
    "build_performance": ("operators/build_performance.sql", ["clean_deals"]),
    "build_calendar": ("operators/build_calendar.sql", ["clean_deals"]),
    "enrich_roster": ("operators/enrich_roster.sql", ["clean_deals"]),
    "roster_gaps": ("operators/roster_gaps.sql", ["clean_deals"]),
    "team_list": ("operators/team_list.sql", []),
    "split_deal_check": ("operators/split_deal_check.sql", ["clean_deals"]),
    "units_rollup": ("operators/units_rollup.sql", ["clean_deals"]),
    "running_mtd": ("operators/running_mtd.sql", ["clean_deals"]),
    "top_sellers_by_location": ("operators/top_sellers_by_location.sql", ["clean_deals"]),
    "make_mix_by_location": ("operators/make_mix_by_location.sql", ["clean_deals"]),
    "late_deals_report": ("operators/late_deals_report.sql", ["clean_deals"]),
    "report_months": ("operators/report_months.sql", ["clean_deals"]),
    "team_monthly_summary": ("operators/team_monthly_summary.sql", ["clean_deals"]),
    "product_attach_rates": ("operators/product_attach_rates.sql", ["clean_deals"]),
    "year_over_year_units": ("operators/year_over_year_units.sql", ["clean_deals"]),
    "tenure_ramp": ("operators/tenure_ramp.sql", ["clean_deals"]),
    "board_demand": ("operators/board_demand.sql", []),
    "normalize_requests": ("operators/normalize_requests.sql", []),
    "status_rows": ("operators/status_rows.sql", ["clean_deals", "performance"]),
    "board_positions": ("operators/board_positions.sql", ["clean_deals", "performance", "status_rows"]),
    "charted_rows": ("operators/charted_rows.sql", ["clean_deals", "performance"]),
    "densify_performance": ("operators/densify_performance.sql", ["clean_deals", "performance"]),
    "associate_career": ("operators/associate_career.sql", ["clean_deals", "team_ranks"]),
    "rank_movement": ("operators/rank_movement.sql", ["clean_deals", "team_ranks"]),
    "calendar_top_rows": ("operators/calendar_top_rows.sql", ["clean_deals", "calendar"]),
    "lead_changes": ("operators/lead_changes.sql", ["clean_deals"]),
    "double_sold_vehicles": ("operators/double_sold_vehicles.sql", ["clean_deals"]),
    "month_close_standings": ("operators/month_close_standings.sql", []),
    "snapshot_drift": ("operators/snapshot_drift.sql", []),
    "credit_journal": ("streaming/credit_journal.sql", []),
    "associate_streaks": ("operators/associate_streaks.sql", ["clean_deals"]),
}

# relation name -> SQL file that defines it
RELATIONS = {
    "clean_deals": "operators/clean_deals.sql",
    "performance": "operators/build_performance.sql",
    "status_rows": "operators/status_rows.sql",
    "team_ranks": "operators/team_ranks.sql",
    "calendar": "operators/build_calendar.sql",
}
