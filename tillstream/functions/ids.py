"""Id formatting, message key encoding and bitmap-based exact distinct counts of integer ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_KEY = 2**32 - 1


def format_id(prefix: str, number: Column) -> Column:
    return F.concat(F.lit(prefix), number.cast("string"))


def integer_key(user_id: Column) -> Column:
    """Encode a user id as a 4-byte unsigned big-endian integer, or null if it is out of range."""
    hex_digits = F.lpad(F.hex(user_id.try_cast("bigint")), 8, "0")
    return F.when(user_id.between(0, MAX_KEY), F.unhex(hex_digits))


def text_key(user_id: Column) -> Column:
    """Encode a user id as UTF-8 bytes, the message key format for non-integer ids."""
    return user_id.cast("string").cast("binary")


def bitmap_word_index(id_col: Column | str) -> Column:
    """Return the index of the 64-bit bitmap word that holds an integer id.

    For an exact distinct count, group by this index, aggregate with ``bitmap_word_agg``, then
    apply ``bitmap_cardinality``. Partial results merge with ``bit_or`` and hold up to 64 ids
    per row.
    """
    return F.shiftright(id_col, 6)


def bitmap_word_agg(id_col: Column | str) -> Column:
    """Aggregate ids that share a word index into a 64-bit bitmap word."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(id_col, 64))
    )


def bitmap_cardinality(word_col: Column | str) -> Column:
    """Aggregate bitmap words into a distinct id count. Requires one row per word index."""
    return F.coalesce(F.sum(F.bit_count(word_col)), F.lit(0))
