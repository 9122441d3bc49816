"""Column helpers shared by the reports."""

from ledgerwise.functions.calendar import month_label, week_start, year_month_label
from ledgerwise.functions.numeric import exact_mean

__all__ = ["month_label", "week_start", "year_month_label", "exact_mean"]
