"""Site titles: the per-language name a site carries in the shared index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newlines_to_spaces(col: Column) -> Column:
    """Every newline (LF or CR) replaced by one space."""
    return F.regexp_replace(col, "[\r\n]", " ")


def site_display_title(title: Column, subtitle: Column) -> Column:
    """Title, plus one space and the subtitle when present, newlines as spaces."""
    full = F.when(subtitle.isNotNull(), F.concat(title, F.lit(" "), subtitle)).otherwise(title)
    return newlines_to_spaces(full)


def site_names(site_titles: DataFrame) -> DataFrame:
    """(site_id, lang, site_name) for every site title row, duplicates removed."""
    return site_titles.select(
        "site_id", "lang",
        site_display_title(F.col("title"), F.col("subtitle")).alias("site_name"),
    ).dropDuplicates(["site_id", "lang"])


def local_titles(site_titles: DataFrame, site_id: str) -> DataFrame:
    """Distinct display titles of one site over all its languages (a handful of rows)."""
    return (site_names(site_titles).where(F.col("site_id") == site_id)
            .select("site_name").distinct())
