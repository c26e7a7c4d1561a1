"""Genre lists and their stored array-literal text.

The artist table stores a genre list as array-literal text, for example
``{"indie rock",folk}``.  An element is double-quoted when it is empty,
spells ``null`` in any case, or holds white space, a brace, a comma, a double
quote or a backslash; inside quotes, a double quote or backslash is escaped
with a backslash.  A NULL element is written ``NULL`` without quotes, and an
empty list is ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force quoting: Java white space, braces, comma, quote, backslash.
_NEEDS_QUOTES = r'[\s{},"\\]'
# A quoted element (with backslash escapes) or a run of unquoted characters.
_ELEMENT = r'"(?:[^"\\]|\\.)*"|[^,]+'


def _render(g: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.regexp_replace(g, r'(["\\])', r"\\$1"), F.lit('"'))
    must_quote = (g == "") | (F.lower(g) == "null") | g.rlike(_NEEDS_QUOTES)
    return F.when(g.isNull(), F.lit("NULL")).when(must_quote, quoted).otherwise(g)


def genres_to_text(genres: Column) -> Column:
    """Array-literal text of a genre list; NULL for a NULL list."""
    return F.when(
        genres.isNotNull(),
        F.concat(F.lit("{"), F.array_join(F.transform(genres, _render), ","), F.lit("}")),
    )


def genres_from_text(text: Column) -> Column:
    """Inverse of :func:`genres_to_text`: the elements of stored genre text."""
    inner = F.regexp_replace(F.regexp_replace(text, r"^\{", ""), r"\}$", "")
    tokens = F.regexp_extract_all(inner, F.lit(_ELEMENT), 0)

    def element(tok: Column) -> Column:
        unquoted = F.regexp_replace(F.substring(tok, 2, F.length(tok) - 2), r"\\(.)", "$1")
        return (
            F.when(tok.startswith('"'), unquoted)
            .when(F.upper(F.trim(tok)) == "NULL", F.lit(None).cast("string"))
            .otherwise(F.trim(tok))
        )

    return F.when(text.isNotNull(), F.transform(tokens, element))


def strip(text: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalised_genres(text: Column) -> Column:
    """Distinct genres of stored text: trimmed, lower-cased, NULL and empty dropped."""
    cleaned = F.transform(genres_from_text(text), lambda g: F.lower(strip(g)))
    return F.array_distinct(F.filter(cleaned, lambda g: g.isNotNull() & (g != "")))
