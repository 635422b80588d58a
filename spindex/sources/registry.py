"""Field registry: the index's fields as data, turned into a column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column type of each registry field type.
FIELD_TYPE_TO_SPARK = {
    "string": "string",
    "text_it": "string",
    "text_no_stem_it": "string",
    "alphaOnlySort": "string",
    "boolean": "boolean",
    "date": "timestamp",
    "pint": "int",
    "plong": "bigint",
}

# Names whose columns are never indexed (dropped by prefix).
IGNORED_PREFIXES = ("tika_", "ignored_")

# Index field names the change-log attribute gate compares with (exact case).
DEFAULT_GATE_FIELDS = [
    "Title", "Description", "SearchableText", "Subject", "review_state",
    "allowedRolesAndUsers", "modified", "effective", "expires", "exclude_from_search",
]


def spark_type_column(field_type, multi_valued):
    mapping = F.create_map(*[x for k, v in FIELD_TYPE_TO_SPARK.items() for x in (F.lit(k), F.lit(v))])
    base = mapping[field_type]
    return F.when(multi_valued, F.concat(F.lit("array<"), base, F.lit(">"))).otherwise(base)


def registry_schema(field_registry: DataFrame) -> DataFrame:
    """(name, spark_type, returned) for every kept field."""
    kept = field_registry.where(
        (F.col("field_type") != "ignored")
        & ~F.col("name").startswith(IGNORED_PREFIXES[0])
        & ~F.col("name").startswith(IGNORED_PREFIXES[1])
    )
    return kept.select(
        "name",
        spark_type_column(F.col("field_type"), F.col("multi_valued")).alias("spark_type"),
        F.col("stored").alias("returned"),
    )


def drop_ignored_columns(df: DataFrame) -> DataFrame:
    """Remove columns whose names mark them as never indexed."""
    return df.drop(*[c for c in df.columns if c.startswith(IGNORED_PREFIXES)])


# Attributes of a schema file's <field> elements (XML attributes carry a '_' prefix).
XML_FIELD_SCHEMA = "_name string, _type string, _multiValued boolean, _indexed boolean, _stored boolean"


def read_field_registry_xml(spark, path: str) -> DataFrame:
    """Field registry (name, field_type, multi_valued, indexed, stored) from the <field>
    elements of an index schema file; a missing flag takes the schema default
    (single-valued, indexed, stored).  Dynamic fields and field types are not fields."""
    raw = (spark.read.format("xml").option("rowTag", "field").schema(XML_FIELD_SCHEMA).load(path)
           .where(F.col("_name").isNotNull()))
    return raw.select(F.col("_name").alias("name"), F.col("_type").alias("field_type"),
                      F.coalesce("_multiValued", F.lit(False)).alias("multi_valued"),
                      F.coalesce("_indexed", F.lit(True)).alias("indexed"),
                      F.coalesce("_stored", F.lit(True)).alias("stored"))
