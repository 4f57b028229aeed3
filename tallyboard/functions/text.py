"""Column expressions for codes and board labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team shown when a board request names none.
DEFAULT_TEAM = "GASL03"

# Longest short label that fits a board's name axis.
LABEL_WIDTH = 13


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tidy_upper(c) -> Column:
    """Trimmed and upper-cased text; an empty result becomes NULL."""
    v = F.upper(F.trim(_col(c)))
    return F.when(v != "", v)


def clean_code(c) -> Column:
    """A team or store code as stored after cleaning: trimmed, upper case, NULL if blank."""
    return tidy_upper(c)


def requested_team(team) -> Column:
    """Team code of a board request.

    The default applies only to a missing or empty value; trimming and
    upper-casing come after it, so a blank value stays empty.
    """
    t = _col(team)
    return F.upper(F.trim(F.when(t.isNull() | (t == ""), F.lit(DEFAULT_TEAM)).otherwise(t)))


def full_label(first, last) -> Column:
    """``FIRST LAST`` in upper case from the parts present; NULL if none."""
    f, l = tidy_upper(first), tidy_upper(last)
    return F.when(f.isNotNull() | l.isNotNull(), F.concat_ws(" ", f, l))


def _form(f: Column, l: Column, width: int) -> Column:
    both = (F.when(F.length(f) + 1 + F.length(l) <= width, 1)
            .when(2 + F.length(l) <= width, 2)
            .when(F.length(l) <= width, 3)
            .otherwise(4))
    return (F.when(f.isNotNull() & l.isNotNull(), both)
            .when(l.isNotNull(), 3)
            .when(f.isNotNull(), 4))


def label_form(first, last, width: int = LABEL_WIDTH) -> Column:
    """Which short form fits: 1 ``F L``, 2 ``F1.L``, 3 ``L``, 4 ``F``.

    With one name part present the form is 3 for a last name and 4 for a
    first name; with none it is NULL. Lengths count code points.
    """
    return _form(tidy_upper(first), tidy_upper(last), width)


def short_label(first, last, width: int = LABEL_WIDTH) -> Column:
    """The first of ``F L``, ``F1.L`` and ``L`` that fits ``width``; else ``F``, never cut."""
    return tidy_label(tidy_upper(first), tidy_upper(last), width)


def tidy_label(first, last, width: int = LABEL_WIDTH) -> Column:
    """:func:`short_label` of names that :func:`tidy_upper` has already been applied to."""
    f, l = _col(first), _col(last)
    form = _form(f, l, width)
    return (F.when(form == 1, F.concat(f, F.lit(" "), l))
            .when(form == 2, F.concat(F.substring(f, 1, 1), F.lit("."), l))
            .when(form == 3, l)
            .when(form == 4, f))
