"""Default dates and constants of the month-long shopping log.

The log spans 2014-11-18 00:00 to 2014-12-18 23:00 at hour resolution. Every
operator takes these as parameters; the values here are only defaults.
"""

import datetime as _dt

# Behaviour codes; the code is also the event's numeric weight.
VIEW, FAVOURITE, CART, BUY = 1, 2, 3, 4
BEHAVIORS = (VIEW, FAVOURITE, CART, BUY)

# Day 0 of the log and the day features are measured at.
ORIGIN = _dt.date(2014, 11, 18)
AS_OF = _dt.date(2014, 12, 18)

# Live prediction range of the cart rule (both ends inclusive).
LIVE_START = _dt.datetime(2014, 11, 18, 0)
LIVE_END = _dt.datetime(2014, 12, 19, 0)

# Backtest: windows start after a date's 00:00 and end at the holdout day's 00:00.
HOLDOUT_DAY = _dt.date(2014, 12, 18)
BACKTEST_END = _dt.datetime(2014, 12, 18, 0)

# Every WINDOW_STEP-th active date starts a look-back window.
WINDOW_STEP = 7

# Time decay of event weights: (cut-off date inclusive, rate), then the rate after.
DECAY_TIERS = ((_dt.date(2014, 11, 27), 0.9025), (_dt.date(2014, 12, 7), 0.95))
DECAY_FINAL_RATE = 1.0

# Matrix factorisation settings.
ALS_RANK = 10
ALS_ITERATIONS = 10
ALS_REG = 0.01
ALS_SEED = 42

# Recommender: categories kept per user, bar over the user's mean score.
TOP_K = 100
LIFT = 1.2
DEFAULT_MEAN = 2.5

# Export batches of users.
USER_BATCHES = 50
