"""Approximate answers with bounded error, cheap at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkstats.functions.columns import derive_points

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def distinct_players_approx(history: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct named players per season (HyperLogLog++ sketches,
    merged across tasks; standard error ``relative_error``)."""
    return (history.groupBy("season_id")
            .agg(F.approx_count_distinct("name", rsd=relative_error).cast("double").alias("players")))


def points_quantiles_approx(career: DataFrame, quantiles: Sequence[float] = QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of career points (goals + assists); the rank error
    is at most n / ``accuracy``."""
    qs = [float(q) for q in quantiles]
    values = career.agg(F.percentile_approx(derive_points(), qs, accuracy).alias("_v"))
    return values.select(F.posexplode("_v").alias("_i", "points")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("points").cast("bigint"))
