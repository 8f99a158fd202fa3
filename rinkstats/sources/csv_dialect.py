"""Headered CSV in the export dialect of the published files.

Files carry the sites' column headers (``Name``, ``#``, ``Ass.``, ...). On read,
columns are bound by header name (any order), read as text, and then typed:
empty fields and the tokens NA, N/A, NaN, null and None are NULL; integers
may be printed as ``11.0`` (an integer column holding a missing value is
exported as floats); a value that cannot be read as its type fails the job.
Spaces inside fields are kept. On write, fields with a comma, quote or line
break are quoted, quotes doubled, NULL is an empty field, and integers have no
decimals. A data set is a folder of part files.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkstats.functions.columns import double_strict, integral_strict
from rinkstats.schemas import CAREER, CAREER_HEADERS, HISTORY, HISTORY_HEADERS, SEASON_HEADERS, SEASONS
from rinkstats.sources.attempts import finished_folders

# Text read as a missing value, besides an empty field.
NULL_TOKENS = ("NA", "N/A", "NaN", "null", "None")

# Stands for a quoted empty field while a file is read (a private-use character).
EMPTY_TEXT = "\ue000"

_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false", "mode": "FAILFAST", "encoding": "UTF-8",
}

_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_text_columns(spark: SparkSession, path: str, multi_line: bool = True, **options: str) -> DataFrame:
    """Every column as text, named by its header.

    Files without line breaks inside fields are read in parallel pieces when
    ``multi_line`` is off; otherwise each file is one task.
    """
    return spark.read.options(**_READ_OPTIONS | options, multiLine=multi_line).csv(path)


def bind_columns(raw: DataFrame, headers: Mapping[str, str], schema: T.StructType,
                 required: bool = True, null_tokens: tuple[str, ...] = ("", *NULL_TOKENS)) -> DataFrame:
    """Rename headers to column names and type each column strictly.

    Columns of ``schema`` missing from the file fail the job when
    ``required``; otherwise they are left out (e.g. a career file without
    ``Min``).
    """
    renamed = raw.toDF(*[headers.get(c, c) for c in raw.columns])
    out = []
    for field in schema.fields:
        if field.name not in renamed.columns:
            if required:
                raise ValueError(f"CSV has no column for {field.name!r}")
            continue
        text = F.col(field.name)
        text = F.when(~text.isin(*null_tokens), text) if null_tokens else text
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            typed = integral_strict(text, field.dataType.simpleString(), field.name)
        elif isinstance(field.dataType, T.DoubleType):
            typed = double_strict(text, field.name)
        else:
            typed = text.cast(field.dataType)
        out.append(typed.alias(field.name))
    return renamed.select(*out)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    return bind_columns(read_text_columns(spark, path), HISTORY_HEADERS, HISTORY)


def read_seasons_csv(spark: SparkSession, path: str) -> DataFrame:
    return bind_columns(read_text_columns(spark, path), SEASON_HEADERS, SEASONS)


def read_career_csv(spark: SparkSession, path: str, required: bool = False) -> DataFrame:
    """A published career table, exactly as it was written.

    Names and teams are text whatever they say, also ``None`` or ``NA``; an empty
    text (quoted) is told from NULL (an empty field). Of several exports under
    ``path`` the latest finished one counts, and only it is read.
    """
    exports = finished_folders(spark, f"{path.rstrip('/')}/export=*")
    raw = read_text_columns(spark, exports[-1] if exports else path, emptyValue=EMPTY_TEXT)
    careers = bind_columns(raw, CAREER_HEADERS, CAREER, required, null_tokens=())
    texts = [f.name for f in careers.schema if isinstance(f.dataType, T.StringType)]
    return careers.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def write_csv(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Write ``df`` with the published headers to the new folder ``path``.

    ``headers`` maps header -> column name; columns without a header keep
    their name. Write errors propagate.
    """
    to_header = {column: header for header, column in headers.items()}
    df.toDF(*[to_header.get(c, c) for c in df.columns]) \
        .write.options(**_WRITE_OPTIONS).csv(path)


def write_career_csv(career: DataFrame, path: str) -> None:
    """Export careers to a new folder under ``path``; readers take the latest, so it
    replaces the previous export without removing it."""
    write_csv(career.select(*[c for c in CAREER_HEADERS.values() if c in career.columns]),
              f"{path.rstrip('/')}/export={time.time_ns()}", CAREER_HEADERS)
