"""Scalar column expressions.

All of them compile to JVM expressions inside whole-stage codegen; none is a
Python UDF. They work with ANSI mode on and in any session time zone, because
order times are zone-less (TIMESTAMP_NTZ) and parsing never goes through the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.schemas import CHURN_DAYS

# Day-first order time: d/M/yyyy H:m:s, each field with or without padding.
_ORDER_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):([0-5]?\d)\z"
# Whole number, optionally written with a trailing ".0".
_WHOLE_NUMBER = r"^-?\d+(\.0)?\z"
# Money with an optional decimal comma.
_MONEY = r"^-?\d+(,\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_time(c: Column | str) -> Column:
    """Day-first text to TIMESTAMP_NTZ; null when the text is not a real time.

    The fields are taken with a regular expression and assembled with
    ``try_make_timestamp_ntz``, so 31/02/2024 or 00/00/0000 give null instead
    of raising, and the result is independent of the session time zone.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _ORDER_TIME, i).cast("int")

    ok = c.rlike(_ORDER_TIME)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            part(3), part(2), part(1), part(4), part(5), part(6).cast("decimal(16,6)")
        ),
    )


def order_time_valid(c: Column | str) -> Column:
    """True when ``order_time`` gives a time for this text."""
    return order_time(c).isNotNull()


def amount_valid(c: Column | str) -> Column:
    """Null amounts are valid (they stay null); other text must be a whole number that fits."""
    return _col(c).isNull() | parse_amount(c).isNotNull()


def parse_amount(c: Column | str) -> Column:
    """Whole-number text (``2`` or ``2.0``) to BIGINT; null for anything else."""
    c = _col(c)
    return F.when(c.rlike(_WHOLE_NUMBER), F.regexp_replace(c, r"\.0\z", "").try_cast("bigint"))


def money_valid(c: Column | str) -> Column:
    """Null prices are valid (they stay null); other text must be a number that fits."""
    return _col(c).isNull() | parse_money(c).isNotNull()


def parse_money(c: Column | str) -> Column:
    """Decimal-comma text (``4185,92``, ``105``) to DECIMAL(18,2)."""
    c = _col(c)
    return F.when(c.rlike(_MONEY), F.replace(c, F.lit(","), F.lit(".")).try_cast("decimal(18,2)"))


def order_id_value(c: Column | str) -> Column:
    """Digits to BIGINT; null stays null, and so do numbers too long for it."""
    c = _col(c)
    return F.when(c.rlike(r"^\d+\z"), c.try_cast("bigint"))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Completed 24-hour periods from ``start`` to ``end`` (not calendar days)."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")


def is_churned(days_since_last_purchase: Column | str, days: int = CHURN_DAYS) -> Column:
    """Churned when more than ``days`` whole days passed; exactly ``days`` is active."""
    return _col(days_since_last_purchase) > F.lit(days)


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name (Monday .. Sunday)."""
    return F.date_format(_col(ts), "EEEE")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts))


# English weekday names numbered Monday = 1 to Sunday = 7.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_number(name: Column | str) -> Column:
    """Monday = 1 .. Sunday = 7; any other text gives null."""
    pairs = []
    for i, day in enumerate(WEEKDAYS, start=1):
        pairs += [F.lit(day), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(name))


def round_to_half(x: Column | str) -> Column:
    """Nearest multiple of 0.5, exact halves of 2x going to the even one."""
    return F.bround(_col(x) * 2, 0) / 2


def proposal_text(user_id: Column | str, frequency: Column | str, products: Column | str) -> Column:
    """The proposal sentence sent to a customer."""
    products = _col(products)
    listed = F.concat(F.lit("products "), F.array_join(products.cast("array<string>"), ", "))
    return F.format_string(
        "Hello customer %d: we suggest a subscription with %.1f deliveries per month of %s.",
        _col(user_id),
        _col(frequency),
        F.when(F.size(products) == 0, F.lit("our favourites for you (no products yet)")).otherwise(
            listed
        ),
    )
