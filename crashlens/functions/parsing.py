"""Lenient parsing of the raw text columns into typed values.

The raw files carry codes such as `05`, ` -1`, `3.9`, `.`, `n/a` or empty
fields, and decimals written with a comma. Each rule is written once, as a
Spark SQL expression built from built-in functions (no Python UDF), so it
stays inside whole-stage code generation and behaves the same whether or not
ANSI mode is on. The `*_sql` builders take and return SQL text, which lets a
whole cleaning projection go to Spark in one `selectExpr` call; the Column
helpers wrap them for use with the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, optionally followed by a point and more digits.
INT_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
# A point followed by digits, or a sign then a point with optional digits: reads as 0.
ZERO_TEXT = r"^\s*([+-]\.\d*|\.\d+)\s*$"
# The same, but a bare point also reads as 0 (used for the parts of a time).
ZERO_TEXT_WITH_DOT = r"^\s*[+-]?\.\d*\s*$"
# A decimal number with optional sign, fraction and exponent.
DECIMAL_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"
# Empty after trimming white space.
BLANK_TEXT = r"^\s*$"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding `text` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ref(name: str) -> str:
    """A Spark SQL reference to the column `name`."""
    return "`" + name.replace("`", "``") + "`"


def lenient_int_sql(x: str, dot_is_null: bool = True) -> str:
    """Lenient integer reading of the SQL expression `x` (see `lenient_int`)."""
    whole = f"regexp_extract({x}, {sql_string(INT_TEXT)}, 1)"
    zero = sql_string(ZERO_TEXT if dot_is_null else ZERO_TEXT_WITH_DOT)
    return (f"CASE WHEN {whole} != '' THEN try_cast({whole} AS INT) "
            f"WHEN {x} RLIKE {zero} THEN 0 ELSE CAST(NULL AS INT) END")


def lenient_int(name: str, dot_is_null: bool = True) -> Column:
    """Read a text column as a 32-bit integer the lenient way.

    After trimming white space: digits with an optional sign, optionally
    followed by `.` and digits, give their integer part (truncated toward
    zero), or NULL outside the 32-bit range; a sign or nothing, then `.` and
    digits, gives 0; `.` alone gives NULL (or 0 with `dot_is_null=False`);
    anything else (letters, commas, exponents, inner spaces) and NULL give NULL.
    """
    return F.expr(lenient_int_sql(ref(name), dot_is_null))


def is_blank_sql(x: str) -> str:
    """True when the text is empty after trimming white space, or exactly `.`."""
    return f"({x} RLIKE {sql_string(BLANK_TEXT)} OR {x} = '.')"


def is_blank(name: str) -> Column:
    """True when the text is empty after trimming white space, or exactly `.`."""
    return F.expr(is_blank_sql(ref(name)))


def decimal_comma_double_sql(x: str) -> str:
    """Decimal-comma reading of the SQL expression `x` as a double (see `decimal_comma_double`)."""
    number = f"regexp_extract(translate({x}, ',', '.'), {sql_string(DECIMAL_TEXT)}, 1)"
    return (f"CASE WHEN {number} != '' THEN try_cast({number} AS DOUBLE) "
            f"ELSE CAST(NULL AS DOUBLE) END")


def decimal_comma_double(name: str) -> Column:
    """Read a decimal written with a comma (`48,85`) as a double.

    Every comma becomes a point; blank text, and text that is then not a
    single decimal number (`1,2,3`, `-`), gives NULL. No range is checked.
    """
    return F.expr(decimal_comma_double_sql(ref(name)))


def hour_sql(hrmn: str) -> str:
    """The hour of an `HH:MM` text: the part before the first `:` read leniently."""
    part = f"CASE WHEN contains({hrmn}, ':') THEN substring_index({hrmn}, ':', 1) END"
    return lenient_int_sql(f"({part})", dot_is_null=False)


def minute_sql(hrmn: str) -> str:
    """The minute of an `HH:MM` text: the part between the first `:` and the next."""
    part = (f"CASE WHEN contains({hrmn}, ':') "
            f"THEN substring_index(substring_index({hrmn}, ':', 2), ':', -1) END")
    return lenient_int_sql(f"({part})", dot_is_null=False)


def hour_of(name: str) -> Column:
    """The hour of an `HH:MM` time as an integer; NULL without a `:`. No range check."""
    return F.expr(hour_sql(ref(name)))


def minute_of(name: str) -> Column:
    """The minute of an `HH:MM` time as an integer; NULL without a `:`. No range check."""
    return F.expr(minute_sql(ref(name)))


def calendar_date_sql(an: str, mois: str, jour: str) -> str:
    """The date of typed year, month and day; NULL unless they form a real date.

    The year must have four digits; 30 February, day 0 or a 31st in a 30-day
    month give NULL.
    """
    text = f"concat(CAST({an} AS STRING), '-', CAST({mois} AS STRING), '-', CAST({jour} AS STRING))"
    return f"CASE WHEN {an} BETWEEN 1000 AND 9999 THEN try_cast({text} AS DATE) END"


def weekday_sql(an: str, mois: str, jour: str) -> str:
    """Day of week, 1 Sunday to 7 Saturday, of a real date; NULL otherwise."""
    return f"dayofweek({calendar_date_sql(an, mois, jour)})"
