"""Counting the tokens of multi-select answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import multiselect_tokens, ordered_replace


def explode_tokens(df: DataFrame, column: str, sep: str = ", ", lower: bool = True,
                   scrub: bool = True, unicode_strip: bool = False,
                   rules: Sequence[tuple[str, str]] = (), null_label: str | None = None) -> DataFrame:
    """One row per token of each cell (a cell's repeated token gives repeated rows).

    Null cells give no token unless ``null_label`` is set, in which case they
    count once under that label.
    """
    cell: Column = F.col(column)
    if rules:
        cell = ordered_replace(cell, rules)
    tokens = multiselect_tokens(cell, sep=sep, lower=lower, scrub=scrub, unicode_strip=unicode_strip)
    if null_label is not None:
        tokens = F.when(cell.isNull(), F.array(F.lit(null_label))).otherwise(tokens)
    return df.select(F.explode(tokens).alias("token"))


def token_counts(df: DataFrame, column: str, **kwargs) -> DataFrame:
    """Mentions per token.  Explode then aggregate: each task pre-counts its tokens."""
    return explode_tokens(df, column, **kwargs).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_tokens(df: DataFrame, column: str, lg_config_k: int = 14, **kwargs) -> DataFrame:
    """An HLL sketch estimate of distinct tokens (relative error about 0.8%).

    The sketch keeps exact coupons while the count is small, so small counts
    come out exact; sketches merge across tasks, so nothing is shuffled per token.
    Sketches skip empty text, which is a token here, so each token enters with a
    character in front.
    """
    tokens = explode_tokens(df, column, **kwargs)
    return tokens.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "token"), lg_config_k)).alias("n"))
