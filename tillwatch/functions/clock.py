"""Time-based features for transactions.

Transaction timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and
``unix_micros`` would interpret them in the session time zone and shift any that fall in a
daylight-saving gap, so these expressions use only calendar fields and timezone-naive arithmetic.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.columns import TIME

# The hours in which cardholders are assumed to be asleep.
NIGHT_HOURS = (23, 0, 1, 2, 3)

# Age group labels, and the inclusive bounds of the middle group.
YOUNG = "Under 30"
MIDDLE_AGED = "30 - 50"
OLDER = "Over 50"
MIDDLE_AGES = (30, 50)

MICROS_PER_DAY = 86_400_000_000


def age(time: Column | str = TIME, dob: Column | str = "dob") -> Column:
    """Return the transaction year minus the birth year, ignoring month and day."""
    return F.year(time) - F.year(dob)


def exact_age(time: Column | str = TIME, dob: Column | str = "dob") -> Column:
    """Return the age in full years. A 29 February birthday falls on 1 March in non-leap years."""

    def month_day_key(value: Column | str) -> Column:
        return F.month(value) * 100 + F.dayofmonth(value)

    return age(time, dob) - (month_day_key(time) < month_day_key(dob)).cast("int")


def age_group(years: Column) -> Column:
    """Return the age group label. A null age falls into the oldest group."""
    min_age, max_age = MIDDLE_AGES
    return (
        F.when(years < min_age, YOUNG)
        .when(years <= max_age, MIDDLE_AGED)
        .otherwise(OLDER)
    )


def is_night(time: Column | str = TIME, hours: Sequence[int] = NIGHT_HOURS) -> Column:
    """Return 1 for a night-time transaction and 0 otherwise, including for null timestamps."""
    return F.when(F.hour(time).isin(*hours), 1).otherwise(0)


def is_weekend(time: Column | str = TIME) -> Column:
    """Return 1 on Saturday and Sunday and 0 otherwise, including for null timestamps."""
    return F.when(F.weekday(time) >= 5, 1).otherwise(0)


def day_type(time: Column | str = TIME) -> Column:
    """Return 'Weekend' or 'Weekday'. A null timestamp counts as a weekday."""
    return F.when(is_weekend(time) == 1, "Weekend").otherwise("Weekday")


def month_start(time: str = TIME) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.col(time).cast("date"), "month")


def month_label(time: str = TIME) -> Column:
    """Format the month as ``yyyy-MM``."""
    date_str = F.col(time).cast("date").cast("string")
    return F.left(date_str, F.length(date_str) - 3)


def hour_start(time: str = TIME) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = F.col(time).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def epoch_micros(time: str = TIME) -> Column:
    """Return microseconds since the Unix epoch, treating every day as 24 hours long."""
    elapsed = F.col(time) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("bigint")
