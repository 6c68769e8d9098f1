"""Bucket expressions for hash-split reads.

A row's bucket is the first 15 hexadecimal digits of the MD5 of its key text
(several key columns concatenated with no separator), read as a base-16
number, modulo the bucket count. Fifteen digits (60 bits) fit a signed 64-bit
integer, so every database and Spark compute the same value without overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = 15


def key_text(*cols: Column) -> Column:
    """Key columns as one text, concatenated without a separator (NULL if any part is NULL)."""
    return F.concat(*[c.cast("string") for c in cols])


def md5_bucket(n_buckets: int, *cols: Column) -> Column:
    """Bucket 0..n_buckets-1 of the key; NULL for a NULL key."""
    digest = F.md5(F.encode(key_text(*cols), "UTF-8"))
    value = F.conv(F.substring(digest, 1, HEX_DIGITS), 16, 10).cast("bigint")
    return F.pmod(value, F.lit(n_buckets)).cast("int")


def mysql_bucket_sql(n_buckets: int, quoted_cols: list[str]) -> str:
    """The same bucket computed inside MySQL, for a pushed-down split predicate."""
    key = f"CONCAT({', '.join(quoted_cols)})" if len(quoted_cols) > 1 else quoted_cols[0]
    # CAST to UNSIGNED keeps the 60-bit value exact; a bare string would go through DOUBLE.
    return f"MOD(CAST(CONV(SUBSTRING(MD5({key}), 1, {HEX_DIGITS}), 16, 10) AS UNSIGNED), {n_buckets})"


def oracle_bucket_sql(n_buckets: int, quoted_cols: list[str]) -> str:
    """The same bucket computed inside Oracle (12c or later)."""
    key = " || ".join(quoted_cols)
    return (f"MOD(TO_NUMBER(SUBSTR(RAWTOHEX(STANDARD_HASH({key}, 'MD5')), 1, {HEX_DIGITS}), "
            f"'{'X' * HEX_DIGITS}'), {n_buckets})")
