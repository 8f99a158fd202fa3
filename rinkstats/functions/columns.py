"""Scalar column expressions shared by the jobs. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derive_points(goals: str | Column = "goals", assists: str | Column = "assists") -> Column:
    """Points as the explorer computes them: goals + assists (stored ``pts`` may differ)."""
    goals = F.col(goals) if isinstance(goals, str) else goals
    assists = F.col(assists) if isinstance(assists, str) else assists
    return goals + assists


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def integral_strict(c: Column, type_name: str, what: str) -> Column:
    """Parse text such as ``11`` or ``11.0`` as an integer; fail on anything else.

    The text goes through a decimal, so a float-printed integer reads exactly.
    Text that is not a number, or has a fraction, raises an error whatever
    the session's ANSI setting. NULL stays NULL.
    """
    dec = F.trim(c).try_cast("decimal(38,6)")
    return (F.when(c.isNull(), F.lit(None).cast(type_name))
            .when(dec.isNull() | (dec != F.floor(dec)),
                  F.raise_error(F.concat(F.lit(f"{what}: not an integer: "), c)))
            .otherwise(dec.cast(type_name)))


def double_strict(c: Column, what: str = "value") -> Column:
    """Parse text as a double; unreadable text raises an error. NULL stays NULL."""
    d = F.trim(c).try_cast("double")
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(d.isNull(), F.raise_error(F.concat(F.lit(f"{what}: not a number: "), c)))
            .otherwise(d))


def numeric_lenient(c: Column, type_name: str = "double") -> Column:
    """Cast to a number; unreadable values and NaN become NULL."""
    number = c.try_cast(type_name)
    return F.when(~F.isnan(number), number) if type_name == "double" else number


def page_url(site_host: Column, league_id: Column, season_id: Column,
             division_id: Column) -> Column:
    """Address of a league's statistics page for one season and level."""
    return F.concat(F.lit("https://"), site_host,
                    F.lit("/stats/players?league="), league_id.cast("string"),
                    F.lit("&season="), season_id.cast("string"),
                    F.lit("&level="), division_id.cast("string"))


def url_param(url: Column, key: str) -> Column:
    """Value of query parameter ``key`` in ``url``; NULL when absent."""
    value = F.regexp_extract(url, rf"[?&]{key}=([^&#]*)", 1)
    present = url.rlike(rf"[?&]{key}=")
    return F.when(present, value)


def url_host(url: Column) -> Column:
    """The host part: between ``scheme://`` and the next ``/``."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)", 1)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))
