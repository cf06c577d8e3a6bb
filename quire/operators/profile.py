"""Table profiles computed in one scan, whatever the number of columns.

Per-column statistics are gathered as one global aggregate and turned into rows
with ``inline`` over an array of structs, so a 26-column table costs one pass
and one tiny shuffle.  Distinct counts stack the columns first and
de-duplicate (column, value) pairs with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.ranking import top_k


def _q(name: str):
    return F.col(f"`{name}`")


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (one row even for an empty table) and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column, largest first (ties in table order)."""
    counts = df.agg(*[F.count_if(_q(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_missing"))
        for i, c in enumerate(df.columns)])))
    return rows.orderBy(F.desc("n_missing"), F.asc("position")).select("column_name", "n_missing")


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, SQL type name and filled count of every column."""
    counts = df.agg(*[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("n_non_null"))
        for i, f in enumerate(df.schema.fields)])))


def stack_as_text(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                  value_col: str = "value") -> DataFrame:
    """One row per (input row, column): the column's name and its value as text."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name_col), _q(c).cast("string").alias(value_col)) for c in columns])))


def cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per column, a null counting as one more value when present."""
    columns = list(columns or df.columns)
    pairs = stack_as_text(df, columns).distinct()
    per = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return per.orderBy(order).select("column_name", "n_distinct")


def value_counts(df: DataFrame, column: str, value_name: str | None = None,
                 dropna: bool = False, above: int | None = None) -> DataFrame:
    """Frequency of each whole value (null as its own value unless ``dropna``)."""
    rows = df.where(_q(column).isNotNull()) if dropna else df
    out = rows.groupBy(_q(column).alias(value_name or column)).agg(F.count(F.lit(1)).alias("n"))
    return out.where(F.col("n") > above) if above is not None else out


def first_seen(df: DataFrame, column: str, order_col: str = "row_id",
               first_name: str = "first_row_id") -> DataFrame:
    """Each distinct value (null included) with the smallest ``order_col`` it occurs at."""
    return df.groupBy(_q(column)).agg(F.min(order_col).alias(first_name))


def head_rows(df: DataFrame, n: int, order_col: str = "row_id") -> DataFrame:
    """The ``n`` first rows in file order (copies count separately)."""
    return top_k(df, [F.asc(order_col)], n)


def tail_rows(df: DataFrame, n: int, order_col: str = "row_id") -> DataFrame:
    """The ``n`` last rows in file order."""
    return top_k(df, [F.desc(order_col)], n)


def preview_edges(df: DataFrame, n: int = 5, order_col: str = "row_id") -> DataFrame:
    """First and last rows together, labelled, in file order; overlaps appear twice."""
    head = head_rows(df, n, order_col).select(F.lit("head").alias("edge"), "*")
    tail = tail_rows(df, n, order_col).select(F.lit("tail").alias("edge"), "*")
    return head.unionByName(tail).orderBy(F.desc("edge"), order_col)


def empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold no value at all (one aggregate job)."""
    counts = df.agg(*[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """The table without its always-null columns; blank text is a value."""
    return df.drop(*empty_columns(df))


def sanitize_headers(df: DataFrame, repl: str = "_") -> DataFrame:
    """Safe column names: runs of characters other than letters, digits and '_' become ``repl``.

    Names are also stripped of leading and trailing ``repl`` and lower-cased;
    two headers that collapse to one name are rejected rather than merged.
    """
    import re

    names = []
    for c in df.columns:
        name = re.sub(r"[^0-9A-Za-z_]+", repl, c.strip()).strip(repl).lower() or "column"
        if name[0].isdigit():
            name = f"{repl}{name}"
        names.append(name)
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"headers collide after sanitising: {dupes}")
    return df.toDF(*names)


def filter_impact(df: DataFrame, removed, digits: int = 2) -> DataFrame:
    """What a filter would remove: count, total and percentage, from one aggregate."""
    from quire.functions.numeric import round_ratio

    counts = df.agg(F.count_if(removed).alias("n_removed"), F.count(F.lit(1)).alias("n_total"))
    return counts.select("n_removed", "n_total",
                         round_ratio(F.col("n_removed") * 100, "n_total", digits).alias("pct_removed"))
