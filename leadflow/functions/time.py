"""Time literals and arithmetic on UTC wall-clock (timestamp_ntz) values."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal for a naive datetime or ISO text.

    Built from the wall-clock text, so the session time zone never shifts it
    (a plain datetime literal is an instant and would be).
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_since_epoch(col: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a UTC wall-clock (timestamp_ntz) value.

    The wall-clock text is read back with an explicit 'Z', so neither the
    session time zone nor its daylight-saving gaps can shift the result
    (``timestamp_diff`` on timestamp_ntz values goes through the session zone).
    """
    return F.unix_micros(F.concat(col.cast("string"), F.lit("Z")).cast("timestamp"))


def from_micros(micros: Column) -> Column:
    """The UTC wall-clock value so many microseconds after 1970-01-01 00:00."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return ntz_literal(EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds, both UTC wall-clock values."""
    return micros_since_epoch(end) - micros_since_epoch(start)


def hour_start(col: Column) -> Column:
    """The start of the UTC hour of a wall-clock value, in any session zone.

    ``date_trunc`` would go through the session zone and its clock changes.
    """
    hours = F.floor(micros_since_epoch(col) / 3_600_000_000).cast("int")
    return ntz_literal(EPOCH) + F.make_dt_interval(F.lit(0), hours)
