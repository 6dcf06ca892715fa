"""Column expressions for tokenising and normalising text lines.

Two tokenisers exist side by side:

* raw tokens split on the six ASCII separators (space, tab, LF, VT, FF, CR) and keep
  case, punctuation and every other character, including U+00A0 and U+2003;
* normalised tokens lower-case the line, delete everything but a-z, 0-9 and white
  space, and split on Unicode white space.

All of them are JVM-side regular expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII separators of a raw token: space, tab, LF, VT, FF, CR.
RAW_TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
# Leading or trailing Unicode white space.
UNICODE_EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# Everything a normalised line may not keep: not a-z, not 0-9, not Unicode white space.
NOT_WORD_OR_SPACE_PATTERN = r"(?U)[^a-z0-9\s]"
NORMALIZED_TOKEN_PATTERN = r"[a-z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: Column | str) -> Column:
    """Line -> array of non-empty raw tokens (NULL line -> NULL array)."""
    return F.regexp_extract_all(_col(line), F.lit(RAW_TOKEN_PATTERN), 0)


def normalize_text(line: Column | str) -> Column:
    """Lower-case, strip Unicode white space at both ends, then delete all but a-z, 0-9
    and white space. Deletion comes after stripping, so 'a !' becomes 'a '."""
    lowered = F.lower(_col(line))
    stripped = F.regexp_replace(lowered, UNICODE_EDGE_SPACE_PATTERN, "")
    return F.regexp_replace(stripped, NOT_WORD_OR_SPACE_PATTERN, "")


def normalized_words(line: Column | str) -> Column:
    """Line -> array of normalised tokens.

    Stripping cannot change the tokens, so it is skipped: delete the disallowed
    characters of the lower-cased line and take the runs of a-z / 0-9 that remain.
    """
    cleaned = F.regexp_replace(F.lower(_col(line)), NOT_WORD_OR_SPACE_PATTERN, "")
    return F.regexp_extract_all(cleaned, F.lit(NORMALIZED_TOKEN_PATTERN), 0)


def script_words(text: Column | str) -> Column:
    """Text in any script -> array of lower-case words of letters, combining marks and decimal
    digits; other characters are deleted, white space separates. NULL gives NULL."""
    kept = F.regexp_replace(F.lower(_col(text)), r"(?U)[^\p{L}\p{M}\p{Nd}\s]", "")
    return F.regexp_extract_all(kept, F.lit(r"(?U)\S+"), 0)


def adjacent_pairs(tokens: Column) -> Column:
    """Array of tokens -> array of struct(left_word, right_word) for adjacent tokens.

    Lines with fewer than two tokens give an empty array (the CASE guard keeps the
    slices from ever seeing a negative length).
    """
    n = F.size(tokens)
    pairs = F.zip_with(
        F.slice(tokens, F.lit(1), n - 1),
        F.slice(tokens, F.lit(2), n - 1),
        lambda a, b: F.struct(a.alias("left_word"), b.alias("right_word")),
    )
    empty = F.array().cast("array<struct<left_word:string,right_word:string>>")
    return F.when(n >= 2, pairs).otherwise(empty)


def upper_case(word: Column | str) -> Column:
    """Upper-case form of a word."""
    return F.upper(_col(word))


def word_length(word: Column | str) -> Column:
    """Length of a word in characters."""
    return F.length(_col(word))


def format_pair(key: Column | str, value: Column | str) -> Column:
    """Render 'key: value'."""
    return F.concat(_col(key).cast("string"), F.lit(": "), _col(value).cast("string"))
