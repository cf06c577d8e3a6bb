"""The quoted CSV dialect of survey exports: text in double quotes, NA for missing.

Spark's CSV writer can quote every field or only the fields that need it, and
with ``quoteAll`` it also quotes the missing-value marker.  This dialect
quotes text only (inner quotes doubled) and writes a bare ``NA`` for null in
any column.  Each row is therefore rendered to one line with column
expressions, and the first row of each partition also gets the header line in
front, so every part file is a complete CSV file.  The row number within the
partition is the low 33 bits of Spark's increasing id.

Reading uses the CSV reader with a declared schema and ``multiLine`` (quoted
cells may hold line breaks).  A multi-line file cannot be split, so
parallelism comes from the number of part files: write as many as the data
needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA = "NA"


def _field(f: T.StructField) -> Column:
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, T.StringType):
        text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NA))


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row rendered as one line of the dialect, in a column named ``value``."""
    return df.select(F.concat_ws(",", *[_field(f) for f in df.schema.fields]).alias("value"))


def write_quoted_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` in the quoted dialect; ``single_file`` only for small outputs such as samples."""
    lines = csv_lines(df)
    if single_file:
        lines = lines.coalesce(1)
    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    (lines.select(F.when(first, F.concat(F.lit(header + "\n"), "value")).otherwise(F.col("value")).alias("value"))
     .write.mode(mode).text(path))


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the quoted dialect back under a declared schema (no inference pass)."""
    return (spark.read.schema(schema)
            .option("header", True).option("nullValue", NA).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST")
            .csv(path))
