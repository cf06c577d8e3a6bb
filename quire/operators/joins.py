"""Joins against dimension tables.

No broadcast hint is forced: Spark compares the dimension's estimated size with
``spark.sql.autoBroadcastJoinThreshold`` and, under adaptive execution, with its
runtime size, broadcasting only below that bound and falling back to a shuffle
join above it.  A hint would skip that check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_dimension(dim: DataFrame, facts: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Every dimension row with its (possibly missing) facts: ``dim LEFT JOIN facts``.

    ``facts`` should already be aggregated to one row per key, so the join
    neither multiplies dimension rows nor moves raw fact rows.
    """
    renamed = facts.withColumnRenamed(fact_key, dim_key) if fact_key != dim_key else facts
    return dim.join(renamed, on=dim_key, how="left")


def lookup_names(facts: DataFrame, dim: DataFrame, fact_key: str,
                 dim_key: str = "id", name_col: str = "name") -> DataFrame:
    """Attach a dimension's name to each fact row; unknown or null keys get null."""
    names = dim.select(F.col(dim_key).alias(fact_key), F.col(name_col))
    return facts.join(names, on=fact_key, how="left")


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right``.

    ``right`` is de-duplicated first; the de-duplication runs as a partial
    aggregate on each map task, so a key that fills a third of ``right`` shuffles
    as one row per task rather than as all of its copies.
    """
    return left.join(right.select(*keys).distinct(), on=keys, how="left_anti")
