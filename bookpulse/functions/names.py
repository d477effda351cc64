"""Canonical form of author names.

``J. R. Pellow``, ``J.R. Pellow`` and ``by J. R. Pellow (Editor)`` all become
``jr pellow``.  The whole rule is a chain of JVM string expressions applied
to every element of an author array with ``transform``.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookpulse.functions.columns import let

# Letters whose ASCII spelling takes more than one letter, or that have no
# decomposition to a base letter (lower case; names are lower-cased first).
MULTI_LETTER_FOLDS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
    "ĳ": "ij",
    "ŋ": "ng",
}
SINGLE_LETTER_FOLDS = {
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ł": "l",
    "ı": "i",
    "ħ": "h",
    "ŧ": "t",
    "ſ": "s",
    "ƒ": "f",
}

# Hyphens, dashes and the minus sign.
DASHES = "\u2010\u2011\u2012\u2013\u2014\u2015\u2212"

_WS = r"\s\x{1c}-\x{1f}"


def _latin_fold_table() -> tuple[str, str]:
    """``translate`` arguments folding accented Latin letters to ASCII.

    Built from the Unicode decompositions of the Latin blocks (Latin-1
    Supplement, Extended-A, Extended-B and Extended Additional): a letter whose compatibility decomposition starts
    with one ASCII letter maps to it.  Dashes become hyphens, and combining
    marks are deleted.
    """
    source, target = list(DASHES), ["-"] * len(DASHES)
    for cp in [0x00AA, 0x00BA, *range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        if ch in MULTI_LETTER_FOLDS or ch.lower() in MULTI_LETTER_FOLDS:
            continue
        if ch in SINGLE_LETTER_FOLDS:
            source.append(ch)
            target.append(SINGLE_LETTER_FOLDS[ch])
            continue
        base = [c for c in unicodedata.normalize("NFKD", ch) if c.isascii() and c.isalpha()]
        if len(base) == 1:
            source.append(ch)
            target.append(base[0].lower())
    marks = "".join(chr(cp) for cp in range(0x0300, 0x0370))
    return "".join(source) + marks, "".join(target)


_FOLD_FROM, _FOLD_TO = _latin_fold_table()


def fold_to_ascii(s: Column) -> Column:
    """Lower-case and fold Latin letters with diacritics to ASCII."""
    s = F.lower(s)
    for src, dst in MULTI_LETTER_FOLDS.items():
        s = F.replace(s, F.lit(src), F.lit(dst))
    return F.translate(s, _FOLD_FROM, _FOLD_TO)


def normalize_author(name: Column) -> Column:
    """Canonical lower-case ASCII name; null stays null.

    Steps: fold to ASCII and lower-case; delete the standalone word ``by``
    and the white space after it; delete ``[...]`` then ``(...)`` groups
    (shortest match); keep only a-z, white space and hyphens; hyphens become
    spaces; collapse white space; with more than one token, one-letter tokens
    are joined together and put first.
    """
    s = fold_to_ascii(name)
    s = F.regexp_replace(s, r"(?U)\bby\b[" + _WS + "]*", "")
    s = F.regexp_replace(s, r"(?d)\[.*?\]", "")
    s = F.regexp_replace(s, r"(?d)\(.*?\)", "")
    s = F.regexp_replace(s, r"(?U)[^a-z" + _WS + r"\-]", "")
    s = F.replace(s, F.lit("-"), F.lit(" "))

    def arrange(tokens: Column) -> Column:
        initials = F.filter(tokens, lambda t: F.length(t) == 1)
        others = F.filter(tokens, lambda t: F.length(t) > 1)
        reordered = F.trim(F.concat(F.array_join(initials, ""), F.lit(" "), F.array_join(others, " ")))
        return F.when((F.size(tokens) > 1) & F.exists(tokens, lambda t: F.length(t) == 1), reordered).otherwise(
            F.array_join(tokens, " ")
        )

    tokens = F.filter(F.split(s, r"(?U)[" + _WS + "]+"), lambda t: t != "")
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(let(tokens, arrange))


def normalize_author_list(arr: Column) -> Column:
    """Apply :func:`normalize_author` to every element of an array."""
    return F.transform(arr, normalize_author)
