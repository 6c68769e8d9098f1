"""JDBC type codes (java.sql.Types) and the classes the library sorts them into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# java.sql.Types codes used below.
BIT, TINYINT, SMALLINT, INTEGER, BIGINT = -7, -6, 5, 4, -5
FLOAT, REAL, DOUBLE, NUMERIC, DECIMAL = 6, 7, 8, 2, 3
CHAR, VARCHAR, LONGVARCHAR, NCHAR, NVARCHAR, LONGNVARCHAR = 1, 12, -1, -15, -9, -16
DATE, TIME, TIMESTAMP, TIMESTAMP_WITH_TIMEZONE = 91, 92, 93, 2014
BINARY, VARBINARY, BOOLEAN = -2, -3, 16

# Drift compatibility families. Two columns are compatible when their codes are
# equal or share a family; INTEGER is in both the integer and the real family,
# so the relation is not transitive.
DRIFT_FAMILIES = {
    "integer": (TINYINT, SMALLINT, INTEGER, BIGINT),
    "real": (NUMERIC, REAL, DECIMAL, INTEGER, FLOAT, DOUBLE),
    "string": (CHAR, VARCHAR, NVARCHAR, LONGVARCHAR, LONGNVARCHAR),
    "date": (DATE, TIMESTAMP, TIMESTAMP_WITH_TIMEZONE),
    "binary": (BINARY, BIT, BOOLEAN, VARBINARY),
}

# Split-key classes: a range split needs one numeric key column; a hash split
# accepts numeric and character keys.
SPLIT_NUMERIC = (TINYINT, SMALLINT, INTEGER, BIGINT, FLOAT, DOUBLE, DECIMAL)
SPLIT_STRING = (CHAR, NCHAR, VARCHAR, NVARCHAR)

# Columns that can drive an incremental load.
TIME_CANDIDATES = (DATE, TIME, TIMESTAMP)
# Codes widened to TIMESTAMP on read for sources whose DATE carries a time of day.
WIDENED_ON_READ = (DATE,)


def family_array(code: Column) -> Column:
    """Array of family names the type code belongs to (empty when none)."""
    names = [F.when(code.isin(*codes), F.lit(name)) for name, codes in DRIFT_FAMILIES.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def compatible(code_a: Column, code_b: Column) -> Column:
    """True when two type codes are equal or share a drift family."""
    return (code_a == code_b) | F.arrays_overlap(family_array(code_a), family_array(code_b))
