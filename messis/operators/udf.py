"""User functions over series and rows.

``apply_per_series`` hands each ordered series to a pandas function in a
grouped Arrow call (one shuffle by the series keys); ``with_features`` adds
columns from ``Column -> Column`` callables, which stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame


def apply_per_series(df: DataFrame, keys: list[str], time: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Run ``fn`` on every series (rows of one key, sorted by ``time``); ``schema`` is its output schema."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(time).reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(run, schema)


def with_features(df: DataFrame, **features: Callable[[DataFrame], Column]) -> DataFrame:
    """Add one column per keyword: ``name=lambda df: <Column expression>``."""
    return df.withColumns({name: make(df) for name, make in features.items()})
