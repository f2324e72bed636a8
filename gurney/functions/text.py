"""Text cleanup and lenient parsing of scraped cell values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that bulletins put around names and numbers: ASCII white space
# (space, tab, line feed, vertical tab, form feed, carriage return) and the
# no-break space (U+00A0).
EDGE_SPACE = " \t\n\u000b\f\r\u00a0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space, including no-break spaces."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def clean_text(c) -> Column:
    """Stripped text, with the empty string turned into NULL."""
    s = strip_space(c)
    return F.when(s != "", s)


def parse_day(c) -> Column:
    """Day-first ``D/M/YYYY`` text to DATE; zero padding optional, bad text NULL."""
    return F.try_to_date(_col(c), "d/M/yyyy")


def parse_number(c) -> Column:
    """Stripped decimal text as a double; anything else becomes NULL."""
    return plain_double(strip_space(c))


def whole_number(v) -> Column:
    """A double that is a whole number, as BIGINT; NaN, infinities and fractions give NULL.

    NaN compares above every number in Spark, so the magnitude test also rejects it.
    """
    v = _col(v)
    return F.when((F.abs(v) < 9.0e18) & (v == F.rint(v)), v.cast("bigint"))


def plain_double(text) -> Column:
    """Trimmed decimal text as a double; NULL for text that only a cast takes for a number, such as '9d' or '0x1p3'."""
    text = _col(text)
    return F.when(~text.rlike("[^0-9.eE+-]"), text.try_cast("double"))


def parse_count(c) -> Column:
    """A whole number as BIGINT ('9.0' gives 9); anything else NULL; negatives kept."""
    return whole_number(plain_double(strip_space(c)))


def normalise_status(c) -> Column:
    """Status text trimmed and lower-cased; NULL stays NULL."""
    return F.lower(strip_space(c))


def status_from_classes(classes) -> Column:
    """First class that names a colour decides: green, red, then orange/amber/yellow.

    Matching is a case-insensitive substring test, so 'bordered' reads as red.
    No matching class gives 'none'.
    """
    def one(cls: Column) -> Column:
        lc = F.lower(cls)
        return (
            F.when(lc.contains("green"), F.lit("green"))
            .when(lc.contains("red"), F.lit("red"))
            .when(lc.contains("orange") | lc.contains("amber") | lc.contains("yellow"), F.lit("amber"))
        )

    matched = F.filter(F.transform(_col(classes), one), lambda s: s.isNotNull())
    return F.coalesce(F.get(matched, 0), F.lit("none"))


def region_label(name, value, digits: int = 1, dashboard: bool = False) -> Column:
    """``name: value`` with the value rounded half to even and printed with ``digits`` decimals.

    The dashboard form writes ' and ' as ' & '. No value gives no label.
    """
    from gurney.functions.numeric import round_half_even

    n = _col(name)
    if dashboard:
        n = F.replace(n, F.lit(" and "), F.lit(" & "))
    v = _col(value)
    text = F.concat(n, F.lit(": "), F.format_string(f"%.{digits}f", round_half_even(v, digits)))
    return F.when(v.isNotNull(), text)
