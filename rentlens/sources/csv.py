"""Header CSV exports: typed reading with null tokens, and lossless writing.

Reading takes every field as text first, so tokens such as 'NA' or 'null'
become null exactly and all other text keeps its spaces, and only then
casts to the target types. Writing keeps spaces, writes nulls as empty
fields, booleans as 'True'/'False' and dates as yyyy-mm-dd, so a written
table reads back to the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructType

# Text that a CSV export uses for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Files with line breaks in text cannot be split, so they stay moderate.
    "maxRecordsPerFile": "1000000",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str,
             null_tokens=NULL_TOKENS, line_breaks: bool = True) -> DataFrame:
    """Read header CSV files at ``path`` into ``schema``.

    Text may hold line breaks, so each file is read by one task. Without
    ``line_breaks`` every line is a row, and large files are read in parts.

    A field equal to one of ``null_tokens`` becomes null; text fields keep
    leading and trailing spaces; other fields are cast with ``try_cast``,
    so a malformed value becomes null instead of failing the job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    as_text = StructType([f.__class__(f.name, StringType(), True) for f in schema.fields])
    # Spark takes text equal to this option for null. As no text is, only a field
    # without quotes and content comes as null, and "" as empty text.
    text = spark.read.options(**_OPTIONS, nullValue="\0", multiLine=line_breaks).schema(as_text).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if null_tokens:
            c = F.when(~c.isin(list(null_tokens)), c)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c == "True", True).when(c == "False", False)
        elif not isinstance(f.dataType, StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return text.select(*cols)


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Booleans as 'True'/'False' and dates as yyyy-mm-dd text; others unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c, "True").when(~c, "False")
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV files in folder ``path``, replacing it."""
    (to_csv_columns(df).write.mode("overwrite").options(**_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""').csv(path))
    return path


def write_csv_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """One CSV folder per table under ``out_dir``; each write replaces earlier output."""
    return {name: write_csv(df, f"{out_dir.rstrip('/')}/{name}") for name, df in tables.items()}


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the original schema."""
    return read_csv(spark, path, schema, null_tokens=())


def compare_round_trip(spark: SparkSession, tables: dict[str, DataFrame],
                       paths: dict[str, str]) -> DataFrame:
    """Per table: rows read back, and whether the read-back rows equal the
    written ones as a multiset (``exceptAll`` both ways)."""
    parts = []
    for name, df in tables.items():
        back = read_back(spark, paths[name], df.schema)
        rows = back.agg(F.count(F.lit(1)).alias("rows"))
        lost = df.exceptAll(back).agg(F.count(F.lit(1)).alias("lost"))
        extra = back.exceptAll(df).agg(F.count(F.lit(1)).alias("extra"))
        parts.append(rows.crossJoin(lost).crossJoin(extra).select(
            F.lit(name).alias("table_name"), "rows",
            ((F.col("lost") == 0) & (F.col("extra") == 0)).alias("same_values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
