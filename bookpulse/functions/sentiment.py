"""Lexicon-based compound sentiment, evaluated inside one row.

The method follows the rule-based VADER scorer (Hutto and Gilbert, ICWSM
2014) for text that has no capitals, punctuation or stop words left:

1. split on spaces and drop one-letter tokens;
2. a token of kind ``word`` starts at its valence ``v``;
3. for the up to three preceding tokens, nearest first, a ``booster`` adds
   BOOSTER_STEP times the distance scale with the sign of the current value,
   a ``negator`` multiplies the current value by NEGATION_FACTOR, and another
   ``word`` has no effect;
4. ``s`` is the sum; the compound is ``s / sqrt(s*s + NORMALIZATION_ALPHA)``
   rounded half away from zero to four places.

The lexicon is a small reference table, so it is inlined as two tables
of literals and every review is scored with higher-order array functions: no
token explode and no shuffle.
"""

import json
import zlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookpulse.functions.columns import let

# Constants of the VADER method.
BOOSTER_STEP = 0.293
DISTANCE_SCALES = [1.0, 0.95, 0.9]
NEGATION_FACTOR = -0.74
NORMALIZATION_ALPHA = 15.0


def lookup(entries: dict, kind: str) -> Callable[[Column], Column]:
    """Finds a token's value in an inlined table; null for others.

    Spark searches a map entry by entry.  So the entries are dealt to many
    small maps by the token's CRC, and a search looks at one of them.
    """
    parts = [{} for _ in range(max(1, len(entries)))]
    for token, value in entries.items():
        parts[zlib.crc32(token.encode()) % len(parts)][token] = value
    table = F.from_json(F.lit(json.dumps(parts)), f"array<map<string,{kind}>>")

    def value_of(token: Column) -> Column:
        place = (F.crc32(token.cast("binary")) % len(parts)).cast("int")
        return F.try_element_at(F.get(table, place), token)

    return value_of


def scoring_tokens(clean_summary: Column) -> Column:
    """Tokens that take part in scoring: split on spaces, longer than one letter."""
    return F.filter(
        F.split(F.coalesce(clean_summary, F.lit("")), " "), lambda t: F.length(t) > 1
    )


def adjust_valence(value: Column, kind_at: callable) -> Column:
    """Apply boosters and negators at distances 1, 2 and 3 to one valence.

    ``kind_at(d)`` gives the kind of the token ``d`` places before, or null.
    """
    for distance, scale in enumerate(DISTANCE_SCALES, start=1):
        kind = kind_at(distance)
        value = (
            F.when(kind == "booster", value + F.lit(BOOSTER_STEP * scale) * F.signum(value))
            .when(kind == "negator", value * F.lit(NEGATION_FACTOR))
            .otherwise(value)
        )
    return value


def compound_from_sum(s: Column) -> Column:
    return F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA)), 4)


def compound_score(clean_summary: Column, lexicon: Iterable) -> Column:
    """Compound score in [-1, 1] of cleaned text with an inlined lexicon.

    ``lexicon`` holds rows or tuples of ``(token, valence, kind)``.
    """
    kinds, valences = {}, {}
    for token, valence, kind in lexicon:
        kinds[token] = kind
        if kind == "word" and valence is not None:
            valences[token] = valence
    kind_of, valence_of = lookup(kinds, "string"), lookup(valences, "double")

    def score_tokens(tokens: Column) -> Column:
        def score_kinds(token_kinds: Column) -> Column:
            start = F.transform(
                tokens,
                lambda t: F.when(kind_of(t) == "word", valence_of(t)),
            )

            def scored(v: Column, i: Column) -> Column:
                def kind_at(d: int) -> Column:
                    return F.when(i >= d, F.try_element_at(token_kinds, i - F.lit(d - 1)))

                return adjust_valence(v, kind_at)

            adjusted = F.transform(start, scored)
            return F.aggregate(adjusted, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))

        return let(F.transform(tokens, kind_of), score_kinds)

    return let(let(scoring_tokens(clean_summary), score_tokens), compound_from_sum)
