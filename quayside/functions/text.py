"""Text decoding and tokenising as JVM-side column expressions.

The connector's text decoder turns body bytes into a string, replacing every
maximal invalid UTF-8 subsequence with one U+FFFD instead of failing, and its
word count splits text on runs of U+0020 with Java's ``String.split``
conventions: trailing empty pieces are dropped, a leading separator yields one
leading empty piece, empty text yields one empty piece and all-space text none.
All of it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.cols import as_col

# The only separator the word count recognises: U+0020. Tabs, newlines and
# other Unicode spaces stay inside words.
SPACE_RUNS = "[ ]+"
SINGLE_SPACE = " "

# A whole-string decimal integer: optional sign, ASCII digits only. \A and \z
# anchor the entire text, so a trailing newline is not accepted.
DECIMAL_INT = r"\A[+-]?[0-9]+\z"


def decode_text(body, charset: str = "UTF-8") -> Column:
    """Bytes to text; for UTF-8 each maximal invalid subsequence becomes one U+FFFD.

    Other charsets Spark knows (US-ASCII, ISO-8859-1, UTF-16, UTF-16BE,
    UTF-16LE, UTF-32) decode with Spark's ``decode``.
    """
    if charset.replace("-", "").upper() == "UTF8":
        return F.make_valid_utf8(as_col(body).cast("string"))
    return F.decode(as_col(body), charset)


def is_valid_text(body) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(as_col(body).cast("string"))


def encode_text(text) -> Column:
    """Text to its UTF-8 bytes, unchanged; NULL stays NULL."""
    return F.encode(as_col(text), "UTF-8")


def _java_split(text, pattern: str) -> Column:
    text = as_col(text)
    trimmed = F.rtrim(text, F.lit(" "))
    all_space = (F.length(text) > 0) & (F.length(trimmed) == 0)
    return F.when(all_space, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, pattern))


def split_space_runs(text) -> Column:
    """Split on runs of U+0020, as the connector's word count does."""
    return _java_split(text, SPACE_RUNS)


def split_single_space(text) -> Column:
    """Split on every single U+0020, keeping leading and inner empty pieces."""
    return _java_split(text, SINGLE_SPACE)


def words_of(body) -> Column:
    """The words of a message body: decode as text, then split on space runs."""
    return split_space_runs(decode_text(body))


def decode_int(body) -> Column:
    """Body as a 32-bit decimal integer; NULL when the text is anything else."""
    text = decode_text(body)
    return F.when(text.rlike(DECIMAL_INT), text.try_cast("int"))


def int_decode_error(body) -> Column:
    """Why a body is not a 32-bit decimal integer; NULL when it is one."""
    raw = as_col(body)
    text = decode_text(raw)
    return (F.when(~is_valid_text(raw), F.lit("body is not valid UTF-8"))
            .when(F.length(text) == 0, F.lit("empty body"))
            .when(~text.rlike(DECIMAL_INT), F.lit("not a decimal integer"))
            .when(text.try_cast("int").isNull(), F.lit("outside the 32-bit range")))
