"""Column expressions with the exact semantics the reports rely on.

Every rounding, string and date rule lives here once, so the reports and
the tests agree on them:

* names concatenate to NULL when any part is NULL, except that a missing
  title becomes ``Dear``;
* house numbers are leading ASCII digits, and the street loses them only
  when whitespace follows;
* money rounds half away from zero into 64-bit integers;
* ratios of counts round to two decimals with exact halves rounded up,
  computed in integer arithmetic so no floating-point error can move a half;
* the inactivity cutoff is an exact 365 x 24 hour interval that keeps the
  time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that may separate a house number from the street: space, tab,
# newline, form feed and carriage return (a vertical tab does not count).
STREET_SEPARATOR = "[ \\t\\n\\f\\r]"

# Greeting used in place of a missing title.
DEFAULT_TITLE = "Dear"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def addressing_title(title: str | Column = "title", last_name: str | Column = "last_name") -> Column:
    """``title + ' ' + last_name``; a NULL title becomes ``Dear``, an empty one stays empty."""
    return F.concat(F.coalesce(_col(title), F.lit(DEFAULT_TITLE)), F.lit(" "), _col(last_name))


def full_name(first_name: str | Column = "first_name", last_name: str | Column = "last_name") -> Column:
    """``first_name + ' ' + last_name``; NULL when either part is NULL."""
    return F.concat(_col(first_name), F.lit(" "), _col(last_name))


def address_number(line: str | Column = "address_line1") -> Column:
    """The run of ASCII digits that starts the line, or NULL when it starts otherwise."""
    return F.regexp_substr(_col(line), F.lit("^[0-9]+"))


def address_street(line: str | Column = "address_line1") -> Column:
    """The line without its leading digits and the whitespace after them.

    The line is left unchanged when no whitespace follows the digits, so
    ``7B Elm Rd`` stays ``7B Elm Rd`` while ``12 Oak St`` becomes ``Oak St``.
    """
    return F.regexp_replace(_col(line), "^[0-9]+" + STREET_SEPARATOR + "+", "")


def month_end(ts: str | Column = "order_date") -> Column:
    """Last calendar day of the month of the timestamp's date; NULL stays NULL."""
    return F.last_day(F.to_date(_col(ts)))


def whole_units(amount: str | Column) -> Column:
    """Round money to a whole unit, halves away from zero, as a 64-bit integer."""
    return F.round(_col(amount), 0).cast("bigint")


def minus_days(ts: str | Column, days: int) -> Column:
    """``ts`` minus exactly ``days`` x 24 hours, keeping the time of day."""
    return _col(ts) - F.make_dt_interval(days=F.lit(days))


def activity_status(last_order: str | Column, cutoff: Column) -> Column:
    """``Inactive`` when the last order is strictly before the cutoff, else ``Active``.

    A NULL last order (or cutoff) fails the comparison and is ``Active``.
    """
    return F.when(_col(last_order) < cutoff, F.lit("Inactive")).otherwise(F.lit("Active"))


def half_up_ratio(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` rounded to two decimals, exact halves up, as a double.

    Uses ``floor((200 * part + whole) / (2 * whole)) / 100`` so 23/40 gives
    0.58 and 10/53 gives 0.19 without floating-point ties.
    """
    p = _col(part).cast("bigint")
    w = _col(whole).cast("bigint")
    hundredths = F.floor((p * 200 + w) / (w * 2))
    return (hundredths / F.lit(100.0)).cast("double")
