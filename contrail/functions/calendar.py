"""Calendar keys and timestamp parsing, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, as the snapshot folders spell them.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# The single timestamp layout of the snapshot history.
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_SNAPSHOT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_snapshot_time(c: Column) -> Column:
    """Text exactly in 'yyyy-MM-dd HH:mm:ss' as a UTC timestamp, else NULL."""
    return F.when(c.rlike(_SNAPSHOT_TIME_PATTERN), F.try_to_timestamp(c, F.lit(SNAPSHOT_TIME_FORMAT)))


def format_snapshot_time(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text, as the history stores it."""
    return F.date_format(ts, SNAPSHOT_TIME_FORMAT)


def month_name(ts: Column) -> Column:
    """English month name, e.g. 'December'."""
    return F.date_format(ts, "MMMM")


def ymd(ts: Column) -> Column:
    """'yyyyMMdd' of a timestamp."""
    return F.date_format(ts, "yyyyMMdd")


def stamp(ts: Column) -> Column:
    """'yyyyMMddHHmm' of a timestamp, zero-padded."""
    return F.date_format(ts, "yyyyMMddHHmm")


def legacy_file_name(ts: Column) -> Column:
    """'flights' + yyyyMMdd + hour + minute + '.csv', hour and minute unpadded."""
    return F.concat(F.lit("flights"), ymd(ts), F.hour(ts).cast("string"), F.minute(ts).cast("string"), F.lit(".csv"))


def month_number(name: Column) -> Column:
    """1-12 for an English month name, NULL otherwise."""
    return F.month(F.try_to_timestamp(F.concat(F.lit("2000 "), name), F.lit("yyyy MMMM")))


def run_date(run_id: Column) -> Column:
    """The date written in a run id: the eight digits after the prefix."""
    digits = F.regexp_extract(run_id, r"_(\d{8})T", 1)
    return F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")))
