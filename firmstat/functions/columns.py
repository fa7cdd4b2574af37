"""Column expressions used by the typed model, the aggregates and the reports.

Every helper returns a native ``Column`` so that it runs inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmstat.functions.codes import OTHER_BUCKET

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName, trim: bool = True) -> Column:
    """Turn '' into NULL, trimming spaces first unless ``trim`` is false."""
    c = _col(c)
    value = F.trim(c) if trim else c
    return F.when(value != F.lit(""), value)


def parse_compact_date(c: ColumnOrName) -> Column:
    """Parse ``YYYYMMDD`` text; anything that is not a valid 8-digit date from year 1 on gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z") & (c >= F.lit("0001")), F.try_to_date(c, "yyyyMMdd"))


# Optional sign, digits, optional fraction ('.' and digits).
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_decimal_comma(c: ColumnOrName) -> Column:
    """Read decimal-comma text as a double: every ',' becomes '.', non-numbers give NULL.

    ``1.500,00`` becomes ``1.500.00`` and is therefore NULL, as are ``-``,
    ``abc``, ``,5``, ``5,``, exponents and ``NaN``.
    """
    text = F.translate(_col(c), ",", ".")
    return F.when(text.rlike(_DECIMAL_TEXT), text.cast("double"))


def decode_code(c: ColumnOrName, mapping: Mapping[str, str], blank: str | None = None) -> Column:
    """Map a code to its label; unknown codes pass through, NULL (and '' with ``blank``) as given."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    if blank is not None:
        expr = expr.when(c.isNull() | (c == F.lit("")), F.lit(blank))
    return expr.otherwise(c)


def classify_range(c: ColumnOrName, ranges: Sequence[tuple[str, str, str]], default: str) -> Column:
    """Label a text key by the first inclusive ``(low, high, label)`` range containing it."""
    c = _col(c)
    expr = None
    for low, high, label in ranges:
        cond = (c == F.lit(low)) if low == high else c.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def compose_id(*cols: ColumnOrName) -> Column:
    """Concatenate id parts; NULL when any part is NULL."""
    return F.concat(*[_col(c) for c in cols])


def normalize_name(c: ColumnOrName) -> Column:
    """Trim and upper-case."""
    return F.upper(F.trim(_col(c)))


def email_domain(c: ColumnOrName) -> Column:
    """Lower-cased text between the first '@' and the next '@' or the end."""
    return F.lower(F.split_part(_col(c), F.lit("@"), F.lit(2)))


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(c), "month")


def calendar_year(c: ColumnOrName) -> Column:
    """Calendar year as a bigint."""
    return F.year(_col(c)).cast("bigint")


def percent(part: ColumnOrName, whole: ColumnOrName, zero_when_empty: bool = True) -> Column:
    """``100 * part / whole`` as a double; 0 (or NULL) when ``whole`` is 0 or NULL."""
    part, whole = _col(part), _col(whole)
    ratio = F.lit(100.0) * part.cast("double") / whole.cast("double")
    value = F.when(whole.isNotNull() & (whole != 0), ratio)
    return F.coalesce(value, F.lit(0.0)) if zero_when_empty else value


def bucket_other(c: ColumnOrName, keep: Sequence[str], other: str = OTHER_BUCKET) -> Column:
    """Keep the listed values; everything else, NULL included, becomes ``other``."""
    c = _col(c)
    return F.when(c.isin(*keep), c).otherwise(F.lit(other))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case the rest.

    ``SANTA BARBARA D'OESTE`` gives ``Santa Barbara D'Oeste``; ``3M A.B`` stays ``3M A.B``.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<=\P{L})(?=\p{L})")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")


def title_label(c: ColumnOrName, suffix: ColumnOrName | None = None) -> Column:
    """Title-cased text, optionally followed by `` (suffix)``."""
    label = title_case(c)
    if suffix is None:
        return label
    return F.concat(label, F.lit(" ("), _col(suffix), F.lit(")"))


def shorten_label(c: ColumnOrName, limit: int = 52, tail: int = 16) -> Column:
    """Shorten text longer than ``limit`` in the middle for display.

    Keeps the first ``limit - 20`` characters without trailing spaces, then
    ``'… '``, then the last ``tail`` characters without leading spaces.
    """
    c = _col(c)
    head = F.rtrim(F.substring(c, 1, limit - 20))
    end = F.ltrim(F.substring(c, -tail, tail))
    return F.when(F.length(c) > limit, F.concat(head, F.lit("… "), end)).otherwise(c)
