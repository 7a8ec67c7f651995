"""Projections by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def project_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Pick columns by position and name them."""
    return df.select(*[df.columns[i] for i in positions]).toDF(*names)
