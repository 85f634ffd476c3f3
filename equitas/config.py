"""Default analysis parameters.

The indicator periods are the conventional ones the analysis screens use
(moving averages 5/10/20/60, RSI 14, stochastic 9/3/3, MACD 12/26/9,
Williams %R 14).  Dates are arguments of every job; these are only defaults.
"""

from __future__ import annotations

import datetime as dt

# Default analysis window of the technical jobs (inclusive on both ends).
DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2026, 12, 31)
# Default "today" of the screens and the default look-back in calendar days.
DEFAULT_AS_OF = dt.date(2026, 12, 31)
DEFAULT_LOOKBACK_DAYS = 90
# Look-back presets a user may pick.
LOOKBACK_PRESETS = (30, 90, 180, 365, 730)

# Earliest record dates kept by the feed readers.
PRICE_FLOOR = dt.date(2020, 1, 1)
STATEMENT_FLOOR = dt.date(2019, 1, 1)

# Indicator periods.
MA_PERIODS = (5, 10, 20, 60)
RSI_PERIOD = 14
RSI_PERIOD_RANGE = (5, 30)
KD_WINDOW = 9
KD_SMOOTH_K = 3
KD_SMOOTH_D = 3
MACD_FAST = 12
MACD_SLOW = 26
MACD_SIGNAL = 9
WILLR_PERIOD = 14

# Per-symbol row limits of the report tables.
RECENT_BARS = 10
RECENT_REVENUE_MONTHS = 6
STATEMENT_PAIR_QUARTERS = 8
TREND_QUARTERS = 4
EPS_TREND_QUARTERS = 5
REVENUE_PROFIT_QUARTERS = 8

# The health score reports against this maximum although four tests are run.
FSCORE_MAX = 9
