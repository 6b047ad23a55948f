"""Column expressions used by the parsers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits only; ``\z`` so that a trailing
# line break does not match.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# Four dot-separated groups of one to three ASCII digits.
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
BLANK_PATTERN = r"^\s*\z"


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str) -> Column:
    """The text as a bigint when it is a whole number within 64 bits, else null.

    ``try_cast`` alone would accept surrounding spaces, so the text is checked
    against the strict pattern first; overflow still yields null.
    """
    t = col(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def prefix(text: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points) of a text."""
    return F.substring(col(text), 1, n)


def ipv4_to_long(ip: Column | str) -> Column:
    """The numeric IPv4 address, or null unless the text is exactly ``a.b.c.d``
    with each part 1-3 ASCII digits of value 0-255."""
    t = col(ip)
    parts = F.split(t, r"\.", 4)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    valid = t.rlike(IPV4_PATTERN)
    for o in octets:
        valid = valid & (o <= 255)
    number = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
              + F.shiftleft(octets[2], 8) + octets[3])
    return F.when(valid, number)


def digits_compare(a: Column, b: Column) -> Column:
    """Compare two digit strings of any length numerically: -1, 0 or 1."""
    a = F.regexp_replace(a, r"^0+(?=.)", "")
    b = F.regexp_replace(b, r"^0+(?=.)", "")
    la, lb = F.length(a), F.length(b)
    return (F.when(la < lb, -1).when(la > lb, 1)
            .when(a < b, -1).when(a > b, 1).otherwise(0))


# Everything up to the next number outside a string, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Numbers that the JSON parser would spell in another way.
_RESPELT_NUMBER = r"[0-9][.eE]|-0"


def json_object_fields(value: Column | str, fields: list[str]) -> Column:
    """Parse a JSON object, reading each top-level field as text, into ``object`` (null
    when the text is not an object), ``_end``, ``_corrupt_record`` and ``_count``.

    The text is parsed as a member of a larger object with a closing mark after
    it, so anything that follows the object is seen as an error; as the content of an
    array it must be a single value, so it cannot add members to the larger object. JSON
    null becomes null and escapes are decoded. Unquoted numbers are put in quotes
    first, so they keep their spelling (``1.50``, ``1E3``).
    """
    ddl = (f"`object` struct<{', '.join(f'`{f}`: string' for f in fields)}>, `_end` int, "
           "`_corrupt_record` string")
    text = col(value)
    quoted = F.when(text.rlike(_RESPELT_NUMBER), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)
    closed = F.concat(F.lit('{"object":'), quoted, F.lit(',"_end":1}'))
    parsed = F.from_json(closed, ddl, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                                       "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.struct(parsed["object"].alias("object"), parsed["_end"].alias("_end"),
                    parsed["_corrupt_record"].alias("_corrupt_record"),
                    F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).alias("_count"))


def not_json_object(parsed: Column) -> Column:
    """True when the text behind a :func:`json_object_fields` struct is not
    exactly one JSON object."""
    return (parsed["_corrupt_record"].isNotNull() | parsed["object"].isNull()
            | ~parsed["_end"].eqNullSafe(F.lit(1)) | ~parsed["_count"].eqNullSafe(F.lit(1)))
