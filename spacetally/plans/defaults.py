"""Parameters the bundled report definitions run with. Every job accepts its own values;
these are only the defaults, so a job never reads the clock."""

import datetime as dt

AS_OF = dt.date(2026, 6, 28)
TIMELINE_FIRST = dt.date(2026, 3, 15)
TIMELINE_LAST = dt.date(2026, 4, 18)
SPRING_CHANGE_DAY = dt.date(2026, 3, 29)
BOOKING_QUERY = "fo"
DRIVER_QUERY = "ow"
ROW_QUERY = "road"
# Stand-in driver selection: ids whose decimal text ends in this digit.
DRIVER_ID_SUFFIX = "7"
