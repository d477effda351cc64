"""List-shaped text such as ``['Ana Vel', "O'Neil"]`` turned into arrays.

The catalogue stores author and category lists as the text of a literal
list.  Parsing happens in the JVM with one validating regular expression and
one extracting one, so it runs inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookpulse.functions.columns import let

# Raw values that mean "unknown" whatever their case (compared untrimmed).
UNKNOWN_SPELLINGS = ["unknown", "nan", "none", "", "['unknown']", '["unknown"]']

# Possessive quantifiers keep long items and long lists from filling the stack.
_SINGLE = r"'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'"
_DOUBLE = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
_ITEM = f"(?:{_SINGLE}|{_DOUBLE})"
# A bracketed list of quoted strings; white space around items and one
# trailing comma are allowed, as in a literal list.
LIST_PATTERN = rf"^[ \t]*\[\s*+(?:{_ITEM}\s*+(?:,\s*+{_ITEM}\s*+)*+,?\s*+)?\]\s*$"

# A stretch without escapes, or one escape.
_PIECE = r"[^\\]++|\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[\s\S]"
# Escapes of one letter in string literals, and what they stand for.
_ESCAPES = {
    "\\\\": "\\", "\\'": "'", '\\"': '"', "\\n": "\n", "\\t": "\t", "\\r": "\r",
    "\\a": "\a", "\\b": "\b", "\\f": "\f", "\\v": "\v", "\\\n": "",
}


def _resolve(piece: Column) -> Column:
    """One piece of a quoted string with its escape resolved; unknown escapes stay as they are."""
    digits = F.lpad(F.substring(piece, F.lit(3), F.length(piece)), 8, "0")
    coded = F.decode(F.unhex(digits), "UTF-32")
    out = F.when(F.length(piece).isin(4, 6, 10) & piece.rlike(r"^\\[xuU][0-9a-fA-F]+$"), coded)
    for escape, character in _ESCAPES.items():
        out = out.when(piece == escape, F.lit(character))
    return out.otherwise(piece)


def _unescape(quoted: Column) -> Column:
    """Strip the quotes of one extracted item and resolve backslash escapes."""
    body = F.substring(quoted, F.lit(2), F.length(quoted) - F.lit(2))
    pieces = F.transform(F.regexp_extract_all(body, F.lit(_PIECE), F.lit(0)), _resolve)
    return F.when(F.contains(body, F.lit("\\")), F.array_join(pieces, "")).otherwise(body)


def parse_list(raw: Column) -> Column:
    """Parse list-shaped text into ``array<string>``.

    * lower case in UNKNOWN_SPELLINGS -> ``['unknown']``;
    * a valid list -> its elements, except that a single element reading
      ``unknown`` in any case gives ``['unknown']``; ``[]`` gives ``[]``;
    * anything else (a bare name, trailing text, null) -> null.
    """
    def choose(items: Column) -> Column:
        single_unknown = (F.size(items) == 1) & (F.lower(F.get(items, 0)) == "unknown")
        return F.when(single_unknown, F.array(F.lit("unknown"))).otherwise(items)

    items = F.transform(F.regexp_extract_all(raw, F.lit(_ITEM), 0), _unescape)
    return (
        F.when(F.lower(raw).isin(UNKNOWN_SPELLINGS), F.array(F.lit("unknown")))
        .when(raw.rlike(LIST_PATTERN), let(items, choose))
        .otherwise(F.lit(None).cast("array<string>"))
    )


def fill_unknown_list(arr: Column) -> Column:
    """A null list becomes ``['unknown']``; an empty list stays empty."""
    return F.coalesce(arr, F.array(F.lit("unknown")))


def has_unknown(arr: Column) -> Column:
    """True when a list holds an element equal to ``unknown`` (null-safe)."""
    return F.exists(arr, lambda x: x.eqNullSafe(F.lit("unknown")))


def is_unknown_value(raw: Column) -> Column:
    """Whether a raw author or category value counts as missing.

    Unknown: null; lower case ``unknown``, ``['unknown']`` or ``[]``; or a
    parse that is empty or holds an element whose lower case is ``unknown``.
    An unparsable value such as a bare name is known.
    """
    parsed = parse_list(raw)
    return (
        raw.isNull()
        | F.lower(raw).isin("unknown", "['unknown']", "[]")
        | (
            parsed.isNotNull()
            & (
                (F.size(parsed) == 0)
                | F.exists(parsed, lambda x: F.lower(x) == "unknown")
            )
        )
    )


def split_loose(raw: Column) -> Column:
    """Delete ``[``, ``]`` and single quotes, then split on commas, untrimmed."""
    return F.split(F.translate(raw, "[]'", ""), ",")
