"""Column helpers shared by the operators and reports."""

from cxlens.functions.columns import (MONEY, contains_ci, exact_mean, flag, iso_week, join_nonempty, money_sum,
                                      minutes_between, month_name, month_start,
                                      round_half_away, safe_ratio, seconds_between,
                                      sorted_join, utc_date, utc_wall_clock, wall_clock,
                                      week_start)

__all__ = ["MONEY", "contains_ci", "exact_mean", "money_sum", "flag", "iso_week", "join_nonempty", "minutes_between",
           "month_name", "month_start", "round_half_away", "safe_ratio", "seconds_between",
           "sorted_join", "utc_date", "utc_wall_clock", "wall_clock", "week_start"]
