"""Calendar helpers for as-of runs.

An as-of run looks at three periods: the month of the as-of date (ending on the
as-of date itself) and the two calendar months before it.  Sales are labelled by
month text such as ``Oct-23``; loan snapshots are dated on each period end.

Two kinds of helpers live here:

* plain-Python helpers that bind a run parameter (one date) to the literal dates
  and labels it implies, so that Catalyst sees literals and can prune partitions
  and push ``IN`` filters into the scan;
* ``Column`` builders that derive the same values from a column of dates, for
  reports that run over every date found in the data.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations used in sales month labels, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

LABEL_FORMAT = "MMM-yy"
END_LABEL_FORMAT = "ddMMMyyyy"


def first_of_month(d: date) -> date:
    return d.replace(day=1)


def period_ends(as_of: date, months: int = 3) -> list[date]:
    """Period end dates, newest first: the as-of date, then previous month ends."""
    ends = [as_of]
    for _ in range(months - 1):
        ends.append(first_of_month(ends[-1]) - timedelta(days=1))
    return ends


def period_starts(as_of: date, months: int = 3) -> list[date]:
    """First day of each period, newest first."""
    return [first_of_month(e) for e in period_ends(as_of, months)]


def month_label_of(d: date) -> str:
    """``Oct-23`` for any day of October 2023."""
    return f"{MONTH_ABBREVIATIONS[d.month - 1]}-{d.year % 100:02d}"


def month_labels_for(as_of: date, months: int = 3) -> list[str]:
    """Sales month labels of the as-of month and the months before it, newest first."""
    return [month_label_of(e) for e in period_ends(as_of, months)]


def end_label_of(d: date) -> str:
    """``24Oct2023`` style day label."""
    return f"{d.day:02d}{MONTH_ABBREVIATIONS[d.month - 1]}{d.year}"


# ---------------------------------------------------------------- Column builders


def month_label(date_col: Column) -> Column:
    """Month label (``Oct-23``) of a date column."""
    return F.date_format(date_col, LABEL_FORMAT)


def label_month_start(label_col: Column) -> Column:
    """First day of the month a ``Mon-yy`` label names, reading the year as 20yy.

    Labels are decoded by table lookup rather than by a datetime parser, so the
    two-digit year and the month text are read exactly as written.
    """
    month_index = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])
    year = F.lit(2000) + F.substring(label_col, 5, 2).try_cast("int")
    month = F.element_at(month_index, F.substring(label_col, 1, 3))
    valid = (F.length(label_col) == 6) & (F.substring(label_col, 4, 1) == "-")
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def period_rows(date_col: Column, months: int = 3) -> Column:
    """Array of ``(offset, month_label, period_start, period_end, end_label)`` structs.

    Offset 0 is the month of ``date_col`` and ends on ``date_col`` itself; offset
    ``i`` is the ``i``-th calendar month before it and ends on its last day.
    Use with ``inline`` to get one row per period.
    """
    rows = []
    for i in range(months):
        start = F.add_months(F.trunc(date_col, "month"), -i)
        end = date_col if i == 0 else F.last_day(start)
        rows.append(
            F.struct(
                F.lit(i).alias("offset"),
                F.date_format(start, LABEL_FORMAT).alias("month_label"),
                start.alias("period_start"),
                end.alias("period_end"),
                F.date_format(end, END_LABEL_FORMAT).alias("end_label"),
            )
        )
    return F.array(*rows)
