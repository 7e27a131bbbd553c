"""Text rules: trimming, name folding, password digests and article tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set the JVM's String.trim removes from both ends.
# Spark's own trim only removes spaces, so names padded with tabs would survive it.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c) -> Column:
    """Remove characters U+0000..U+0020 from both ends (NULL stays NULL)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def norm_name(c) -> Column:
    """Directory name form: Unicode lower case of the trimmed text."""
    return F.lower(jvm_trim(c))


def digest(c) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of the value."""
    return F.sha2(_col(c), 256)


def tokens(c) -> Column:
    """Lower-cased tokens of a text; an empty array for blank text, NULL for NULL.

    Lower-casing comes last: it turns some letters into two characters, the second of
    which is no letter and would cut the token.
    """
    runs = F.array_join(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0), " ")
    return F.filter(F.split(F.lower(runs), " "), lambda token: token != "")


def phrase_key(c) -> Column:
    """Canonical phrase of a term: its tokens joined by single spaces ('' when it has none)."""
    return F.array_join(tokens(c), " ")
