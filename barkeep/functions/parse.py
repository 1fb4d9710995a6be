"""Parsing of payload fields.

A landed page's payload is a JSON array of positional rows. Spark's JSON
reader turns every element into text (a string gives its content, a number
its JSON text, null gives NULL); these expressions turn that text into typed
values. Integer fields are strict: one bad value fails the whole page.
Measures are lenient: bad text becomes NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict integer: ASCII digits with an optional leading minus.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A decimal measure: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

ROWS_SCHEMA = "array<array<string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A bare number in JSON text, after everything outside and inside strings that precedes it.
_BARE_NUMBER = r'\G((?:[^"0-9\-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def strict_long(text: Column) -> Column:
    """The long value of strict integer text, NULL when the text is bad or absent.

    ``try_cast`` rejects values outside 64 bits; the pattern rejects fractions
    (``1.5``, ``"1.0"``), exponents and any other text.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def is_strict_long(text: Column) -> Column:
    return F.coalesce(strict_long(text).isNotNull(), F.lit(False))


def lenient_double(text: Column) -> Column:
    """The double of decimal text; NULL for null, "", "NaN", "n/a", "0.5d" and the like."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_rows(payload: Column) -> Column:
    """Payload text as an array of rows of element text; NULL unless an array of arrays.

    The reader stops after the first JSON value, whatever follows. So the payload is
    parsed as the first element of a longer array: it counts only if the second, a
    marker, comes right after it and ends the text. As a lambda's argument, the longer
    array is parsed once for all its uses.
    """
    def first_if_whole(framed: Column) -> Column:
        whole = (F.size(framed) == 2) & (F.get(F.get(F.get(framed, F.lit(1)), F.lit(0)), F.lit(0)) == "end")
        return F.when(whole, F.get(framed, F.lit(0)))

    framed = F.from_json(F.concat(F.lit("["), payload, F.lit(',[["end"]]]')), f"array<{ROWS_SCHEMA}>", _STRICT)
    return F.get(F.transform(F.array(framed), first_if_whole), F.lit(0))


def parse_value(payload: Column) -> Column:
    """Payload text as a variant, NULL unless it is exactly one JSON value."""
    framed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"end"]')))
    whole = (F.try_variant_get(framed, "$[1]", "string") == "end") & F.try_variant_get(framed, "$[2]", "string").isNull()
    return F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))


def as_written(payload: Column) -> Column:
    """Payload text with bare numbers in quotes, so that parsing keeps their text."""
    return F.regexp_replace(payload, _BARE_NUMBER, '$1"$2"')
