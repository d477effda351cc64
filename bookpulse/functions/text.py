"""Text cleaning expressions for review text, summaries and category terms."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: Unicode White_Space plus the
# four ASCII separators 0x1c-0x1f.
WHITE_SPACE = r"\s\x{1c}-\x{1f}"


def clean_tokens(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Lower-case, keep a-z and white space, split, drop stop words.

    Returns the token array; null stays null.
    """
    letters = F.regexp_replace(F.lower(text), r"(?U)[^a-z" + WHITE_SPACE + "]", "")
    tokens = F.split(letters, r"(?U)[" + WHITE_SPACE + "]+")
    stops = list(stop_words)
    if stops:
        return F.filter(tokens, lambda t: (t != "") & ~t.isin(stops))
    return F.filter(tokens, lambda t: t != "")


def clean_text(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Cleaned text: tokens of :func:`clean_tokens` joined by one space.

    Order and repeats are kept; text without a surviving token gives ''.
    """
    return F.array_join(clean_tokens(text, stop_words), " ")


def letters_only(text: Column) -> Column:
    """Lower-cased text with everything but a-z and white space deleted."""
    return F.regexp_replace(F.lower(text), r"(?U)[^a-z" + WHITE_SPACE + "]", "")


def clean_category_term(raw: Column) -> Column:
    """Lower-case; tab, CR, LF to space; keep ASCII letters, digits, white
    space, '-' and '_'; strip white space at both ends.  Inner runs stay."""
    s = F.lower(raw)
    s = F.regexp_replace(s, r"[\t\n\r]", " ")
    s = F.regexp_replace(s, r"(?U)[^a-zA-Z0-9\s\-_]", "")
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def truncate_text(text: Column, n: int = 140) -> Column:
    """Encoder input: the first ``n`` characters of the raw text; null -> ''."""
    return F.substring(F.coalesce(text, F.lit("")), 1, n)


def display_name(profile_name: Column, user_id: Column) -> Column:
    """Profile name unless null or empty, then the reviewer id."""
    return F.coalesce(F.nullif(profile_name, F.lit("")), user_id)


def word_count(clean: Column) -> Column:
    """Pieces of the cleaned text split on single spaces ('' counts as one)."""
    return F.size(F.split(clean, " ")).cast("bigint")


def unique_word_count(clean: Column) -> Column:
    """Distinct pieces of the cleaned text split on single spaces."""
    return F.size(F.array_distinct(F.split(clean, " "))).cast("bigint")


def spelled(title: Column) -> Column:
    """A title without differences of case or spacing: trimmed, in lower case, single spaces within."""
    return F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
