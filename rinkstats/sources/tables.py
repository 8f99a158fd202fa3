"""Loading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("season_dim", "division_map", "leagues", "stat_pages", "player_history")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; columns are pruned and filters pushed to the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_history")


def seasons(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "season_dim")


def divisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "division_map")


def leagues(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leagues")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stat_pages")
