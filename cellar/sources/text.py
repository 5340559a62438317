"""Text folders: landed lines in, ``key<TAB>value`` lines out.

Outputs are written as a new version of the target folder (see ``store``), so
"replace the output folder" never deletes what a caller named.  Lines are
read back with ``\\n`` as the only separator, so a carriage return inside a
word stays part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources import store


def tab_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """One ``value`` column of ``key<TAB>value`` text."""
    return df.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"),
                     *[c for c in df.columns if c not in (key, value)])


def write_text(lines: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write a one-string-column DataFrame as a new version of the text folder ``root``."""
    return store.write_version(lines, root, replace=True, partition_by=partition_by, fmt="text")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (``value``, plus partition columns)."""
    return spark.read.option("lineSep", "\n").text(path)


def read_tab_lines(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Parse ``key<TAB>value`` lines, splitting at the last tab."""
    lines = read_text(spark, path)
    cut = F.length("value") - F.locate("\t", F.reverse(F.col("value"))) + 1
    return lines.select(F.substring(F.col("value"), F.lit(1), cut - 1).alias(key),
                        F.substring(F.col("value"), cut + 1, F.lit(1 << 30)).alias(value),
                        *[c for c in lines.columns if c != "value"])
