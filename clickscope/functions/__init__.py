"""Column expressions shared by the analyses: scopes, calendar buckets, rates."""

from clickscope.functions.calendar import mysql_week, week_start, year_week
from clickscope.functions.ratios import money_rate_half_up, rate_half_up
from clickscope.functions.scopes import PAID_SEARCH, after, before, in_window, ntz, segment

__all__ = [
    "PAID_SEARCH",
    "after",
    "before",
    "in_window",
    "money_rate_half_up",
    "mysql_week",
    "ntz",
    "rate_half_up",
    "segment",
    "week_start",
    "year_week",
]
