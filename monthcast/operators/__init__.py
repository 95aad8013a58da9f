"""Generic DataFrame-to-DataFrame operators for monthly demand forecasting."""

from monthcast.operators.forecast import (
    ForecastResult,
    Horizon,
    anchor_month_column,
    default_anchor_month,
    forecast_demand,
    series_anchor,
)
from monthcast.operators.growth import annualised_totals, compound_uplift, mean_growth, yoy_growth
from monthcast.operators.history import (
    MonthWindow,
    attach_month,
    consolidate_months,
    count_by_month,
    decode_codes,
    exclude_windows,
    exclude_years,
    filter_complete_months,
    latest_month,
    monthly_counts,
    sort_series,
    tidy_history,
    union_by_name,
    upsert_rows,
    window_matches,
)
from monthcast.operators.reshape import (
    grid_row_counts,
    pivot_forecast_wide,
    pivot_year_grid,
    rollup,
    year_ordinal,
)
from monthcast.operators.seasonal import seasonal_profile, series_catalogue, series_coverage
from monthcast.operators.spine import chained_base, forecast_spine

__all__ = [
    "ForecastResult",
    "Horizon",
    "MonthWindow",
    "anchor_month_column",
    "annualised_totals",
    "attach_month",
    "chained_base",
    "compound_uplift",
    "consolidate_months",
    "count_by_month",
    "decode_codes",
    "default_anchor_month",
    "exclude_windows",
    "exclude_years",
    "filter_complete_months",
    "forecast_demand",
    "forecast_spine",
    "grid_row_counts",
    "latest_month",
    "mean_growth",
    "monthly_counts",
    "pivot_forecast_wide",
    "pivot_year_grid",
    "rollup",
    "seasonal_profile",
    "series_anchor",
    "series_catalogue",
    "series_coverage",
    "sort_series",
    "tidy_history",
    "union_by_name",
    "upsert_rows",
    "window_matches",
    "year_ordinal",
    "yoy_growth",
]
