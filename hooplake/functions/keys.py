"""Keys derived from the exact string values of natural ids."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = ":"
NULL_KEY_HASH = 42

# Builds a key expression from id column names.
KeyGenerator = Callable[..., Column]


def natural_key(first_id: str, *other_ids: str) -> Column:
    """Concatenate the id columns into one string, or return null if any of them is null."""
    parts = [F.col(first_id).cast("string")]
    for name in other_ids:
        parts += [F.lit(KEY_SEPARATOR), F.col(name).cast("string")]
    return F.concat(*parts)


def surrogate_key(*ids: str) -> Column:
    """Return the 32-bit Murmur3 hash of the natural key. Null keys hash to 42."""
    return F.hash(natural_key(*ids))


def wide_key(*ids: str) -> Column:
    """Return a 64-bit surrogate key. Each id is hashed separately with its length to keep boundaries unambiguous.

    As with :func:`surrogate_key`, the key is 42 if any id is null.
    """
    id_strings = [F.col(name).cast("string") for name in ids]
    return F.when(natural_key(*ids).isNull(), NULL_KEY_HASH).otherwise(
        F.xxhash64(*id_strings, *map(F.octet_length, id_strings))
    )


# Keyed by bit width. For n distinct ids, expect about n * n / 2 ** (bits + 1) colliding pairs.
KEY_GENERATORS: dict[int, KeyGenerator] = {32: surrogate_key, 64: wide_key}


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit row hash for change detection.

    Spark's hash functions skip nulls, so each column's null flag is hashed as well.
    """
    return F.xxhash64(*columns, *[F.isnull(name) for name in columns])
