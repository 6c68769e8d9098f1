"""Column inventories of live systems, in the layout the drift audit reads.

Rows: ``side, db_name, table_name, ordinal, column_name, type_code, type_name,
comment`` with JDBC type codes, so warehouse and source columns compare with
the same type families. The warehouse side is read from the session catalog;
the source side from the database's own dictionary through one pushed query.
Both are metadata, bounded by the number of tables and their width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as ST

from landfall.functions import types as T
from landfall.sources.jdbc import JdbcSource, sql_literal

INVENTORY = ST.StructType([
    ST.StructField("side", ST.StringType()), ST.StructField("db_name", ST.StringType()),
    ST.StructField("table_name", ST.StringType()), ST.StructField("ordinal", ST.IntegerType()),
    ST.StructField("column_name", ST.StringType()), ST.StructField("type_code", ST.IntegerType()),
    ST.StructField("type_name", ST.StringType()), ST.StructField("comment", ST.StringType())])

# Spark types and the JDBC type (code, name) a database column of that type would have.
SPARK_TO_JDBC = [
    (ST.ByteType, T.TINYINT, "TINYINT"),
    (ST.ShortType, T.SMALLINT, "SMALLINT"),
    (ST.IntegerType, T.INTEGER, "INTEGER"),
    (ST.LongType, T.BIGINT, "BIGINT"),
    (ST.FloatType, T.REAL, "REAL"),
    (ST.DoubleType, T.DOUBLE, "DOUBLE"),
    (ST.DecimalType, T.DECIMAL, "DECIMAL"),
    (ST.StringType, T.VARCHAR, "VARCHAR"),
    (ST.BooleanType, T.BOOLEAN, "BOOLEAN"),
    (ST.BinaryType, T.VARBINARY, "VARBINARY"),
    (ST.DateType, T.DATE, "DATE"),
    (ST.TimestampType, T.TIMESTAMP, "TIMESTAMP"),
    (ST.TimestampNTZType, T.TIMESTAMP, "TIMESTAMP"),
]
OTHER = 1111  # java.sql.Types.OTHER


def jdbc_type(dtype: ST.DataType) -> tuple[int, str]:
    for cls, code, name in SPARK_TO_JDBC:
        if isinstance(dtype, cls):
            return code, name
    return OTHER, dtype.simpleString().upper()


def warehouse_columns(spark: SparkSession, databases: list[str], side: str = "landing") -> DataFrame:
    """Every column of every table in ``databases``, from the session catalog."""
    rows = []
    for db in databases:
        for table in spark.catalog.listTables(db):
            if table.tableType == "TEMPORARY":
                continue
            fields = {f.name: f for f in spark.table(f"`{db}`.`{table.name}`").schema.fields}
            for ordinal, col in enumerate(spark.catalog.listColumns(f"`{db}`.`{table.name}`"), start=1):
                code, name = jdbc_type(fields[col.name].dataType) if col.name in fields else (OTHER, col.dataType)
                rows.append((side, db, table.name, ordinal, col.name, code, name, col.description))
    return spark.createDataFrame(rows, INVENTORY)


def columns_sql(source: JdbcSource, schema_name: str) -> str:
    """Dictionary query listing every column of one schema, in the inventory layout (without type codes).

    Oracle lists ``ALL_TAB_COLUMNS``; other vendors the standard ``information_schema``.
    """
    if source.vendor == "oracle":
        return ("SELECT 'source' AS side, OWNER AS db_name, TABLE_NAME AS table_name, COLUMN_ID AS ordinal, "
                "COLUMN_NAME AS column_name, DATA_TYPE AS type_name, CAST(NULL AS VARCHAR2(1)) AS \"comment\" "
                f"FROM ALL_TAB_COLUMNS WHERE OWNER = {sql_literal(schema_name)}")
    return ("SELECT 'source' AS side, TABLE_SCHEMA AS db_name, TABLE_NAME AS table_name, "
            "ORDINAL_POSITION AS ordinal, COLUMN_NAME AS column_name, UPPER(DATA_TYPE) AS type_name, "
            "COLUMN_COMMENT AS comment FROM information_schema.COLUMNS "
            f"WHERE TABLE_SCHEMA = {sql_literal(schema_name)}")


def source_columns(spark: SparkSession, source: JdbcSource, schema_name: str) -> DataFrame:
    """Every column of the tables in one database schema, read from the database dictionary.

    Type codes are derived from the dictionary's type names.
    """
    listed = source.query(spark, columns_sql(source, schema_name))
    return listed.selectExpr("side", "db_name", "table_name", "CAST(ordinal AS INT) AS ordinal", "column_name",
                             f"CAST({type_code_sql('type_name')} AS INT) AS type_code", "type_name", "comment")


# Dictionary type names and their JDBC codes.
NAME_TO_CODE = {
    "TINYINT": T.TINYINT, "SMALLINT": T.SMALLINT, "MEDIUMINT": T.INTEGER, "INT": T.INTEGER,
    "INTEGER": T.INTEGER, "BIGINT": T.BIGINT, "FLOAT": T.FLOAT, "REAL": T.REAL, "DOUBLE": T.DOUBLE,
    "DECIMAL": T.DECIMAL, "NUMERIC": T.NUMERIC, "NUMBER": T.NUMERIC, "CHAR": T.CHAR, "NCHAR": T.NCHAR,
    "VARCHAR": T.VARCHAR, "VARCHAR2": T.VARCHAR, "NVARCHAR": T.NVARCHAR, "NVARCHAR2": T.NVARCHAR,
    "TEXT": T.LONGVARCHAR, "CLOB": 2005, "DATE": T.DATE, "TIME": T.TIME, "DATETIME": T.TIMESTAMP,
    "TIMESTAMP": T.TIMESTAMP, "BINARY": T.BINARY, "VARBINARY": T.VARBINARY, "BLOB": 2004, "BIT": T.BIT,
    "BOOLEAN": T.BOOLEAN,
}


def type_code_sql(column: str) -> str:
    """A Spark SQL CASE mapping a dictionary type name to its JDBC code (OTHER when unknown)."""
    branches = " ".join(f"WHEN '{name}' THEN {code}" for name, code in NAME_TO_CODE.items())
    return f"CASE UPPER({column}) {branches} ELSE {OTHER} END"


def constraints_sql(source: JdbcSource, schema_name: str) -> str:
    """Dictionary query listing key constraints column by column, in the ``key_constraint`` layout."""
    owner = sql_literal(schema_name)
    if source.vendor == "oracle":
        return ("SELECT c.OWNER AS db_name, c.TABLE_NAME AS table_name, c.CONSTRAINT_NAME AS constraint_name, "
                "CASE c.CONSTRAINT_TYPE WHEN 'P' THEN 'PRIMARY KEY' WHEN 'U' THEN 'UNIQUE' "
                "WHEN 'R' THEN 'FOREIGN KEY' ELSE c.CONSTRAINT_TYPE END AS constraint_type, "
                "k.COLUMN_NAME AS column_name, k.POSITION AS position "
                "FROM ALL_CONSTRAINTS c JOIN ALL_CONS_COLUMNS k "
                "ON k.OWNER = c.OWNER AND k.CONSTRAINT_NAME = c.CONSTRAINT_NAME "
                f"WHERE c.OWNER = {owner} AND c.CONSTRAINT_TYPE IN ('P', 'U', 'R')")
    return ("SELECT k.TABLE_SCHEMA AS db_name, k.TABLE_NAME AS table_name, k.CONSTRAINT_NAME AS constraint_name, "
            "t.CONSTRAINT_TYPE AS constraint_type, k.COLUMN_NAME AS column_name, k.ORDINAL_POSITION AS position "
            "FROM information_schema.KEY_COLUMN_USAGE k JOIN information_schema.TABLE_CONSTRAINTS t "
            "ON t.CONSTRAINT_SCHEMA = k.CONSTRAINT_SCHEMA AND t.TABLE_NAME = k.TABLE_NAME "
            "AND t.CONSTRAINT_NAME = k.CONSTRAINT_NAME "
            f"WHERE k.TABLE_SCHEMA = {owner}")


def source_constraints(spark: SparkSession, source: JdbcSource, schema_name: str) -> DataFrame:
    """Key constraints of one database schema, one row per constraint column (primary-key discovery)."""
    return source.query(spark, constraints_sql(source, schema_name)).selectExpr(
        "db_name", "table_name", "constraint_name", "constraint_type", "column_name",
        "CAST(position AS INT) AS position")
