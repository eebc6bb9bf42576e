"""Column expressions that clean and tokenize post text.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the tokenizer and the link rule see it: space, tab, newline,
# vertical tab, form feed and carriage return (Java's \s).
_WS = "[ \\t\\n\\x0B\\f\\r]"
_WS_CHARS = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_mentions(c) -> Column:
    """Remove '@' with the run of ASCII word characters after it (also in e-mail addresses)."""
    return F.regexp_replace(_col(c), r"@[A-Za-z0-9_]+", "")


def strip_hash_signs(c) -> Column:
    """Remove every '#', keeping the tag word."""
    return F.replace(_col(c), F.lit("#"), F.lit(""))


def strip_retweet_marks(c) -> Column:
    """Remove every capital 'RT', also inside words, left to right without overlap."""
    return F.replace(_col(c), F.lit("RT"), F.lit(""))


def strip_colons(c) -> Column:
    """Remove every ':' (U+003A only)."""
    return F.replace(_col(c), F.lit(":"), F.lit(""))


def strip_urls(c) -> Column:
    """Remove 'http' together with the one or more non-whitespace characters after it."""
    return F.regexp_replace(_col(c), "http[^ \\t\\n\\x0B\\f\\r]+", "")


def clean_text(c) -> Column:
    """Mentions, hash signs, RT marks, colons, then links: the order matters."""
    return strip_urls(strip_colons(strip_retweet_marks(strip_hash_signs(strip_mentions(c)))))


def tokenize(c) -> Column:
    """Lower-case and split at every single whitespace character.

    A leading separator or two adjacent ones give empty tokens; trailing empty
    tokens are dropped, so '' gives [''] and a blank text gives [].
    """
    def parts(low: Column) -> Column:
        trimmed = F.rtrim(low, F.lit(_WS_CHARS))
        return (F.when(low == F.lit(""), F.array(F.lit("")))
                .when(trimmed == F.lit(""), F.array().cast("array<string>"))
                .otherwise(F.split(trimmed, _WS, -1)))

    # As the argument of a function the text is cleaned once, not at each place that uses it.
    return F.get(F.transform(F.array(F.lower(_col(c))), parts), 0)


def remove_stopwords(tokens, words: list[str]) -> Column:
    """Drop tokens found in ``words`` (compared in lower case); order and repeats stay."""
    stop = sorted({w.lower() for w in words})
    if not stop:
        return _col(tokens)
    # A literal IN list this long is planned as a hash-set lookup (InSet).
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))
