"""Strict JSON parsing and JSON-value helpers as native Spark column expressions.

Spark's parsers stop at the end of the first value and ignore what follows.
``strict_json`` gets an exact answer from a single parse by wrapping the text in
a two-element array whose second element is a hash of the text itself. Only text
that is exactly one JSON value (optionally surrounded by JSON whitespace) parses
into that array with the hash intact, because any leftover text either breaks
the array or shifts the hash out of second place, and a payload cannot contain
its own hash by accident.

The parser's own limits on strings and numbers are lifted, and numbers that a
VARIANT would round travel through it as marked strings (see
``with_exact_numbers``). Text nested over a thousand levels deep is not
accepted: reading it could exhaust a task's stack. No helper calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON texts (as Spark writes them) of values that count as missing, besides
# numbers equal to zero.
EMPTY_JSON_TEXTS = ("null", '""', "false", "[]", "{}")


_NO_LIMIT = str(2**31 - 1)
_STRICT = {
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Numbers with over 38 digits, or with an exponent and over 15 digits or a
# three-digit exponent, may not fit a VARIANT exactly. The first pattern finds
# texts that may hold one, the second such a number between other tokens.
# The first has nothing but digits and points to start from, so a search skips other text fast.
_LONG_NUMBER = r"[0-9.](?:[0-9.]{15}(?:[0-9.]{23}|[eE])|(?<=[0-9])[eE][+-]?[0-9]{3})"
_NUMBER = (
    r"(?<![0-9.eE+-])-?(?=[0-9.]{39}|[0-9.]{16,}[eE]|[0-9.]+[eE][+-]?[0-9]{3})"
    r"(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![0-9.eE+-]|\s*:)"
)
# A private character starts a mark; where it stands in the text itself, a zero follows it.
_PRIVATE = "\ue000"
_MARK = f"{_PRIVATE}number:"
_ESCAPED = f"{_PRIVATE}0"


def with_exact_numbers(text: Column) -> Column:
    """``text`` with every number that a VARIANT would round as a marked string.

    ``value_text`` and ``json_text`` turn the strings back into the numbers as
    they were written. Escaped quotes and backslashes are first spelled as code
    points, so every quote left starts or ends a string and numbers inside
    strings stay as they are. The character that starts a mark is escaped where
    the text holds it, so no string is taken for a number.
    """
    plain = F.regexp_replace(F.regexp_replace(text, r"\\\\", r"\\u005c"), r'\\"', r"\\u0022")
    plain = F.regexp_replace(plain, rf"{_PRIVATE}|\\u[eE]000", _ESCAPED)
    pieces = F.transform(
        F.split(plain, '"'),
        lambda piece, i: F.when(i % 2 == 0, F.regexp_replace(piece, _NUMBER, f'"{_MARK}$0"')).otherwise(piece),
    )
    private = [F.contains(text, F.lit(mark)) for mark in (_PRIVATE, r"\ue000", r"\uE000")]
    marked = text.rlike(_LONG_NUMBER) | private[0] | private[1] | private[2]
    return F.when(marked, F.array_join(pieces, '"')).otherwise(text)


def without_marks(text: Column) -> Column:
    """The text of a parsed value as it was before ``with_exact_numbers``."""
    plain = F.replace(F.regexp_replace(text, f'"?{_MARK}([^"]*)"?', "$1"), F.lit(_ESCAPED), F.lit(_PRIVATE))
    return F.when(F.contains(text, F.lit(_PRIVATE)), plain).otherwise(text)


def strict_marker(text: Column) -> Column:
    """The text-dependent marker that ``strict_pair`` appends to ``text``."""
    return F.xxhash64(text).cast("string")


def strict_pair(text: Column, marker: Column) -> Column:
    """Parse ``[text,marker]`` once, as ARRAY<VARIANT> (NULL on a syntax error)."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(","), marker, F.lit("]")), "array<variant>", _STRICT)


def strict_value(pair: Column, marker: Column) -> Column:
    """The first element of a ``strict_pair`` whose marker came back intact."""
    intact = (F.size(pair) == 2) & (F.get(pair, 1).try_cast("string") == marker)
    return F.when(F.coalesce(intact, F.lit(False)), F.get(pair, 0))


def strict_arrays(text: Column, marker: Column) -> Column:
    """Parse ``[text,[marker]]`` once, as ARRAY<ARRAY<VARIANT>>.

    NULL when ``text`` is no array. Its elements become a VARIANT each, so only
    a single element, not the whole text, must fit the size limit of a VARIANT.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",["), marker, F.lit("]]"))
    return F.from_json(wrapped, "array<array<variant>>", _STRICT)


def strict_elements(arrays: Column, marker: Column) -> Column:
    """The elements in a ``strict_arrays`` whose marker came back intact."""
    intact = (F.size(arrays) == 2) & (F.get(F.get(arrays, 1), 0).try_cast("string") == marker)
    return F.when(F.coalesce(intact, F.lit(False)), F.get(arrays, 0))


def strict_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else NULL.

    Leading byte-order marks, ``NaN``/``Infinity``, single quotes, trailing
    commas, comments and any text after the value all give NULL. A repeated
    object key keeps its last value when the session allows duplicate keys
    (see ``tollgate.session.configure``). As a single expression the pair is
    referenced three times; ``with_strict_json`` computes it once.
    """
    marker = strict_marker(text)
    return strict_value(strict_pair(with_exact_numbers(text), marker), marker)


def as_object(doc: Column) -> Column:
    """MAP<STRING, VARIANT> of a JSON object, NULL for any other JSON value."""
    return doc.try_cast("map<string,variant>")


def field(record: Column, name: str) -> Column:
    """The VARIANT under key ``name`` (case-sensitive), NULL when absent."""
    return record.getItem(name)


def value_text(value: Column) -> Column:
    """Text of a JSON value: a string as its decoded characters, JSON null as
    NULL, and any other value as its compact JSON text (``123``, ``false``,
    ``["A","B"]``)."""
    return without_marks(value.try_cast("string"))


def is_missing(value: Column) -> Column:
    """True when a JSON value is absent, null, ``""``, ``false``, ``[]``,
    ``{}`` or a number that is zero as a double, however it is written; never NULL.

    The strings ``"0"``, ``"false"``, ``"null"`` and ``" "`` are present. Only
    values whose text starts like a number, ``false``, an array or an object need
    a look at their JSON text; most are strings that do not.
    """
    plain = value.try_cast("string")
    text = json_text(value)
    zero = F.when(text.rlike("^[-0-9]"), text.try_cast("double") == F.lit(0.0))
    empty = text.isin(*EMPTY_JSON_TEXTS) | F.coalesce(zero, F.lit(False))
    unclear = F.substring(plain, 1, 1).isin(*"-0123456789f[{", _PRIVATE)
    return F.when(plain.isNull() | (plain == ""), True).when(unclear, F.coalesce(empty, F.lit(True))).otherwise(False)


def json_text(value: Column) -> Column:
    """Compact JSON text of a VARIANT; nulls and unknown keys are kept and
    non-ASCII characters are written as themselves."""
    return without_marks(F.to_json(value))


def comparable_text(value: Column) -> Column:
    """Text that two JSON values share exactly if they are equal.

    Layout, key order, escapes and the way a number is written make no
    difference: 1, 1.0 and 10e-1 are equal, and so are 0 and -0.
    """
    text = json_text(value)
    plain = F.regexp_replace(F.regexp_replace(text, r"\\\\", r"\\u005c"), r'\\"', r"\\u0022")
    # Outside strings, digits stand in numbers only.
    pieces = F.transform(
        F.split(plain, '"'),
        lambda piece, i: F.when((i % 2 == 0) & piece.rlike("[0-9]"), _comparable_numbers(piece)).otherwise(piece),
    )
    return F.array_join(pieces, '"')


_ANY_NUMBER = r"-?[0-9][0-9.]*(?:[eE][+-]?[0-9]+)?"


def _comparable_numbers(text: Column) -> Column:
    """``text`` with each number as its digits without outer zeros and a power of ten."""
    numbers = F.transform(F.regexp_extract_all(text, F.lit(f"({_ANY_NUMBER})")), _comparable_number)
    between = F.split(text, _ANY_NUMBER)
    return F.array_join(F.transform(between, lambda t, i: F.concat(t, F.coalesce(F.get(numbers, i), F.lit("")))), "")


def _comparable_number(number: Column) -> Column:
    whole = F.regexp_extract(number, r"^-?([0-9]+)", 1)
    fraction = F.regexp_extract(number, r"\.([0-9]+)", 1)
    power = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1).try_cast("decimal(38,0)"), F.lit(0))
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    kept = F.regexp_replace(digits, "0+$", "")
    shift = power - F.length(fraction) + F.length(digits) - F.length(kept)
    sign = F.when(number.startswith("-"), "-").otherwise("")
    return F.when(digits == "", "0").otherwise(F.concat(sign, kept, F.lit("e"), shift.cast("string")))


def json_type(text: Column) -> Column:
    """Kind of a JSON value from its compact JSON text: object, array, string,
    boolean, null or number."""
    first = F.substring(text, 1, 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .when(text.isNotNull(), "number")
    )
