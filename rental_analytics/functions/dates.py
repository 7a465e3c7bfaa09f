"""Wall-clock arithmetic on timestamps without time zone.

Spark's ``timestamp_diff`` on TIMESTAMP_NTZ values goes through the session
time zone: a wall-clock time inside the hour skipped when clocks go forward
(02:26 on 2003-04-06 in New York, say) is moved an hour, and differences
from it gain or lose that hour.  These helpers read the wall-clock fields
instead and are exact in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(F.to_date(c)).cast("long") * F.lit(MICROS_PER_DAY)
    clock = (F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60) * F.lit(MICROS_PER_SECOND)
    seconds = (F.date_part(F.lit("SECOND"), c) * F.lit(MICROS_PER_SECOND)).cast("long")
    return day + clock + seconds


def micros_between(start, end) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``."""
    return wall_micros(end) - wall_micros(start)


def floor_div(x: Column, y) -> Column:
    """Exact floor division of longs by a positive divisor."""
    y = y if isinstance(y, Column) else F.lit(y)
    return ((x - F.pmod(x, y)) / y).cast("long")
