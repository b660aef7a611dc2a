"""Typing of raw text cells, as the importers apply it.

A raw cell is the text of a CSV cell or of a JSON value.  All rules are
plain Spark expressions, so they run inside whole-stage code generation.

* An empty cell (or JSON null) is missing.  Text columns keep every other
  cell exactly, a lone space included.
* Numbers: drop one leading ``$``, trim spaces, drop thousands commas; what
  is left must be a decimal number with an optional sign, fraction and
  exponent.  Anything else (``95%``, ``N/A``, ``NaN``, ``$$5``, a value that
  overflows a double) is null.
  Whole-number columns also reject fractions and values outside their range.
* Booleans: ``t``/``true`` and ``f``/``false``; anything else is null.
* Dates: ``yyyy-mm-dd``; anything else is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An ISO calendar date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TRUE_WORDS = ("t", "true")
FALSE_WORDS = ("f", "false")


def empty_to_null(cell: Column) -> Column:
    """An empty cell is missing; a cell of spaces is kept."""
    return F.nullif(cell, F.lit(""))


def number_text(cell: Column) -> Column:
    """The cell reduced to plain number text, or null when it is not a number."""
    cleaned = F.regexp_replace(F.trim(F.regexp_replace(cell, r"^\$", "")), ",", "")
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned)


def double_of_text(text: Column) -> Column:
    """Number text (see :func:`number_text`) as a finite double; overflow to infinity is no number."""
    value = text.try_cast(T.DoubleType())
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def whole_of_text(text: Column, data_type: T.DataType = T.LongType()) -> Column:
    """Number text as a whole number of ``data_type``; fractions and out-of-range values are null.

    Plain integers cast directly; a plain decimal is whole when its fraction is
    all zeros; an exponent form is whole when its exact decimal value has no
    fraction and agrees with its double value (so tiny fractions are not
    rounded to zero).
    """
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)[.]0*$", 1)
    integer_part = F.concat(F.regexp_extract(text, r"^([+-]?)", 1), F.when(digits == "", F.lit("0")).otherwise(digits))
    exact = text.try_cast(T.DecimalType(38, 18))
    approx = text.try_cast(T.DoubleType())
    scientific = (
        F.when(text.rlike(r"^[+-]?0*[.]?0*[eE]"), F.lit(0))
        .when((approx != 0) & (exact == F.floor(exact)) & (exact.cast(T.DoubleType()) == approx), exact)
    )
    return (
        F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(data_type))
        .when(text.rlike(r"^[+-]?[0-9]*[.]0*$"), integer_part.try_cast(data_type))
        .when(text.rlike(r"[eE]"), scientific.try_cast(data_type))
    )


def to_double(cell: Column) -> Column:
    return double_of_text(number_text(cell))


def to_whole(cell: Column, data_type: T.DataType = T.LongType()) -> Column:
    return whole_of_text(number_text(cell), data_type)


def to_boolean(cell: Column) -> Column:
    return F.when(cell.isin(*TRUE_WORDS), F.lit(True)).when(cell.isin(*FALSE_WORDS), F.lit(False))


def to_date(cell: Column) -> Column:
    return F.when(cell.rlike(DATE_PATTERN), cell.try_cast(T.DateType()))


def typed_cell(cell: Column, data_type: T.DataType) -> Column:
    """Type one raw cell (already null when empty) to ``data_type``."""
    if isinstance(data_type, T.StringType):
        return cell
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return to_whole(cell, data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return to_double(cell).cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return to_boolean(cell)
    if isinstance(data_type, T.DateType):
        return to_date(cell)
    return F.lit(None).cast(data_type)


def _is_whole(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType))


def _is_fractional(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def typed_columns(df: DataFrame, specs: Sequence[tuple[str, Column, T.DataType]], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` plus one column per ``(name, raw cell, type)``, typed like :func:`typed_cell`.

    Two projections: the first cleans each numeric cell's text once, the
    second converts it.  The optimizer keeps them apart because each cleaned
    text is used several times, so every regex runs once per cell and the
    generated code stays within the compiler's method size for wide tables.
    """
    first = [F.col(f"`{c}`") for c in keep]
    second = [F.col(f"`{c}`") for c in keep]
    for i, (name, cell, data_type) in enumerate(specs):
        tmp = f"_cell{i}"
        if _is_whole(data_type) or _is_fractional(data_type):
            first.append(number_text(cell).alias(tmp))
            conv = whole_of_text(F.col(tmp), data_type) if _is_whole(data_type) else double_of_text(F.col(tmp)).cast(data_type)
        else:
            first.append(cell.alias(tmp))
            conv = typed_cell(F.col(tmp), data_type)
        second.append(conv.alias(name))
    return df.select(*first).select(*second)


def concat_location(neighbourhood: Column, place: Column) -> Column:
    """``neighbourhood, place``; null when either part is null."""
    return F.concat(neighbourhood, F.lit(", "), place)
