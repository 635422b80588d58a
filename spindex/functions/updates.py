"""The update chain applied to rows before they are written to the index.

Rows without a key get a deterministic one derived from their natural key
(never a random id: a re-run must produce the same key), blank strings and
empty lists become absent values, and column names are limited to the
characters an index field name may hold.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Characters allowed in an index field name; every other one becomes '_'.
FIELD_NAME_ILLEGAL = re.compile(r"[^\w\-.]")


def filled_key(key: Column, *natural: Column) -> Column:
    """``key``, or the SHA-256 of the natural key parts when it is missing or blank."""
    derived = F.sha2(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("")) for c in natural]), 256)
    return F.when(key.isNull() | (F.trim(key) == ""), derived).otherwise(key)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Blank strings and empty string lists become NULL (absent); everything else stays."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.when(F.trim(c) != "", c)
        elif isinstance(f.dataType, ArrayType):
            c = F.when(F.size(c) > 0, c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def clean_field_names(df: DataFrame) -> DataFrame:
    """Rename columns so that they only hold letters, digits, '_', '-' and '.'."""
    return df.select(*[F.col(f"`{c}`").alias(FIELD_NAME_ILLEGAL.sub("_", c)) for c in df.columns])


def update_chain(df: DataFrame, key: str, natural: list[str]) -> DataFrame:
    """Fill missing keys, turn blanks into absent values, clean the column names."""
    keyed = df.withColumn(key, filled_key(F.col(key), *[F.col(c) for c in natural]))
    return clean_field_names(blanks_to_null(keyed))
