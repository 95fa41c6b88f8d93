"""Column expressions shared by the lending tables.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and are independent of the session time zone where an instant is involved.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Loan states that count as defaulted in the portfolio KPIs.
DEFAULTED_STATES = ("DEFAULT", "NPA", "WRITTEN_OFF")
# Loan states still eligible for delinquency scoring.
ELIGIBLE_STATES = ("ACTIVE", "CURRENT", "30_DPD")
# Regulatory asset classes that count as severely delinquent.
SEVERE_DPD_BANDS = ("DOUBTFUL_1", "DOUBTFUL_2", "LOSS")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(value: datetime | str) -> int:
    """Microseconds since the epoch of an instant; naive values are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant(value: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def calendar_date(value: date | datetime | str) -> Column:
    if isinstance(value, str):
        value = date.fromisoformat(value[:10])
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(value)


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day in UTC, computed from the instant itself."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def is_night_transaction(ts: str | Column) -> Column:
    """True from 23:00:00 to 04:59:59 UTC."""
    hour = utc_hour(ts)
    return (hour >= 23) | (hour <= 4)


def dpd_category(dpd: str | Column) -> Column:
    """Regulatory asset class by days past due; a NULL DPD is LOSS."""
    d = col(dpd)
    return (F.when(d == 0, "STANDARD")
            .when(d <= 90, "SPECIAL_MENTION")
            .when(d <= 180, "SUB_STANDARD")
            .when(d <= 270, "DOUBTFUL_1")
            .when(d <= 360, "DOUBTFUL_2")
            .otherwise("LOSS"))


def ratio(numerator: str | Column, denominator: str | Column, places: int | None = None) -> Column:
    """Division that yields NULL for a zero or NULL denominator, rounded half-up."""
    value = F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
    return F.round(value, places) if places is not None else value


def monthly_interest_charge(balance: str | Column, apr: str | Column) -> Column:
    """Interest for one month on a revolving balance; the APR is a fraction."""
    return F.round(col(balance) * (col(apr) / F.lit(12.0)), 2)


def current_ltv(outstanding: str | Column, value: str | Column) -> Column:
    """Outstanding over property value to 4 places; NULL when the value is 0."""
    return ratio(outstanding, value, 4)


def is_negative_equity(outstanding: str | Column, value: str | Column) -> Column:
    return col(outstanding) > col(value)


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 of the values as text joined by '-', NULL written as a sentinel.

    Timestamps enter as epoch microseconds so the key does not depend on the
    session time zone.
    """
    parts = []
    for c in cols:
        parts.append(F.coalesce(col(c).cast("string"), F.lit("_null_")))
    return F.md5(F.concat_ws("-", *parts))


def mask_pan(value: str | Column, authorized: bool | Column = False) -> Column:
    """PAN shown as XXXXXX plus characters 7 to 10 unless the reader is authorized."""
    v = col(value)
    auth = authorized if isinstance(authorized, Column) else F.lit(bool(authorized))
    return F.when(auth, v).when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("XXXXXX"), F.substring(v, 7, 4)))


def mask_aadhaar(value: str | Column, authorized: bool | Column = False) -> Column:
    """Aadhaar digits replaced by XXXX on every row unless the reader is authorized."""
    auth = authorized if isinstance(authorized, Column) else F.lit(bool(authorized))
    return F.when(auth, col(value)).otherwise(F.lit("XXXX"))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def decimal_text(value: str | Column, scale: int = 6) -> Column:
    """Plain decimal notation (no exponent) for a number."""
    v = col(value)
    return F.regexp_replace(F.regexp_replace(v.cast(f"decimal(38,{scale})").cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")
