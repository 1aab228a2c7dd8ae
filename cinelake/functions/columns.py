"""Column expressions shared by the jobs.

All of these compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header line written at the top of every listing CSV file.
LISTING_HEADER = ("id", "original_title", "streaming")

# Header line at the top of every award nominations file.
AWARDS_HEADER_FIRST = "year_film"

# Winner flags that do not count as a win.  Any other flag, including
# lower-case 'false', counts; a NULL flag is read as 'False'.
NON_WIN_FLAGS = ("False", "winner")

# Text that marks a nomination without a film.
NULL_TOKEN = "null"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_default(c: str | Column, default) -> Column:
    """``c`` with NULL replaced by ``default`` (SQL ``nvl``)."""
    return F.coalesce(col_(c), F.lit(default))


def is_plain_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits 0-9 and nothing else."""
    return col_(c).rlike(r"^[0-9]+\z")


def digits_to_long(c: str | Column) -> Column:
    """Numeric value of a digits-only text; NULL when it is not one or overflows."""
    return F.when(is_plain_digits(c), col_(c).try_cast("bigint"))


def first_match(array: str | Column, predicate: Callable[[Column], Column]) -> Column:
    """The first element of ``array`` meeting ``predicate``, in array order.

    NULL when no element matches or the array is NULL or empty.  Runs on the
    array in place: no explode, no shuffle.
    """
    return F.get(F.filter(col_(array), predicate), 0)


def is_lead(member: Column) -> Column:
    """A cast member billed first (``order`` 0)."""
    return member["order"] == 0


def is_director(member: Column) -> Column:
    """A crew member in department 'Directing' with job 'Director', exactly."""
    return (member["department"] == "Directing") & (member["job"] == "Director")


def is_award_win(film: str | Column = "_c5", flag: str | Column = "_c6") -> Column:
    """A nomination row that is a win for a named film.

    A NULL flag reads as 'False'; 'False' and 'winner' (exact case) are not
    wins, every other flag is.  Rows whose film is NULL or the text 'null'
    (honorary awards) never count.
    """
    film_c = col_(film)
    return (
        ~null_default(flag, "False").isin(*NON_WIN_FLAGS)
        & film_c.isNotNull()
        & (film_c != NULL_TOKEN)
    )


def strict_int(c: str | Column) -> Column:
    """Integer value of a text that is a plain decimal integer, else NULL."""
    return F.when(col_(c).rlike(r"^[+-]?[0-9]+\z"), col_(c).try_cast("int"))


def flag_to_boolean(c: str | Column) -> Column:
    """'true'/'false' in any letter case to a boolean; anything else NULL."""
    low = F.lower(col_(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def fill_template(template: str, **values: str | Column) -> Column:
    """Fill a ``{name}`` URL template with column values.

    ``fill_template("https://h/movie/{id}", id="film_id")`` builds the text
    per row with ``concat``; NULL values give a NULL URL.
    """
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(col_(values[rest[start + 1:end]]).cast("string"))
        rest = rest[end + 1:]
    return F.concat(*parts)


def year_of_date_text(c: str | Column) -> Column:
    """Year of a ``yyyy-MM-dd`` text as an integer, NULL for anything else."""
    text = col_(c)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.substring(text, 1, 4).cast("int")
    )


def unicode_trim(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
