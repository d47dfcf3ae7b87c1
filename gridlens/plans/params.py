"""Report parameters used when a caller passes none.

They describe one report run: the daily price report closing at midnight
2025-07-01 and the outage report taken at 2025-06-30 10:00.  Every query accepts
its own values instead, so past days can be replayed.
"""

import datetime as dt

# closing midnight of the price report (data through 2025-06-30)
PRICE_AS_OF = dt.date(2025, 7, 1)
# moment the outage report is taken
OUTAGE_NOW = dt.datetime(2025, 6, 30, 10, 0)
# single-period price queries: the month of June 2025
PERIOD_START = dt.datetime(2025, 6, 1)
PERIOD_END = dt.datetime(2025, 7, 1)
# report window of the rolling price
ROLLING_FIRST = dt.date(2025, 6, 1)
ROLLING_LAST = dt.date(2025, 6, 30)
# end of the outage-history window (midnight) and its look-back in days
HISTORY_END = dt.datetime(2025, 6, 30)
HISTORY_LOOKBACK_DAYS = 15
