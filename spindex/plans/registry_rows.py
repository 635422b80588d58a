"""Index rows built from whatever fields the registry names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.functions.dates import iso_text
from spindex.session import materialize, work_dir
from spindex.sources.registry import FIELD_TYPE_TO_SPARK
from spindex.sources.snapshots import SnapshotStore
from spindex.sources.tables import Tables

#: Registry names that no attribute fills, and the attribute that fills a field of another name.
SKIPPED = ("@id", "@type", "title", "description")
RENAMED = {"view_name": "layout"}


def _attribute_text() -> Column:
    """An attribute's first value that isn't null, as a list of text; null where it is empty. False is a value, 0 is none."""
    one = lambda c: F.array(c)
    mapping = F.to_json("mapping", {"ignoreNullFields": "false"})
    return (F.when(F.col("text").isNotNull(), F.when(F.col("text") != "", one(F.col("text"))))
            .when(F.col("items").isNotNull(), F.when(F.size("items") > 0, F.col("items")))
            .when(F.col("flag").isNotNull(), one(F.col("flag").cast("string")))
            .when(F.col("number").isNotNull(), F.when(F.col("number") != 0, one(F.col("number").cast("string"))))
            .when(F.col("moment").isNotNull(), one(iso_text(F.col("moment"))))
            .when(F.col("mapping").isNotNull(), one(mapping)))


def typed_rows(values: DataFrame, registry: DataFrame) -> DataFrame:
    """One row for each object with a typed column for each field of the registry; values that don't fit their type are null.

    The registry's own key field is the ``uid`` column.
    """
    def column(name: str, field_type: str, multi_valued: bool) -> Column:
        kind = FIELD_TYPE_TO_SPARK.get(field_type, "string")
        own = F.max(F.when(F.col("field") == name, F.col("value")))
        return (F.transform(own, lambda v: v.try_cast(kind)) if multi_valued else F.get(own, 0).try_cast(kind)).alias(name)

    fields = [tuple(r) for r in registry.where(F.col("field_type") != "ignored").select("name", "field_type", "multi_valued").sort("name").toLocalIterator()]
    return values.groupBy("uid").agg(*[column(*f) for f in fields if f[0] not in SKIPPED and f[0].lower() != "uid"])


REGISTRY_INDEX_ROWS_SQL = r"""
WITH a AS (
    SELECT uid, name, CASE
        WHEN text IS NOT NULL THEN CASE WHEN text <> '' THEN [text] END
        WHEN items IS NOT NULL THEN CASE WHEN len(items) > 0 THEN items END
        WHEN flag IS NOT NULL THEN [CAST(flag AS VARCHAR)]
        WHEN number IS NOT NULL THEN CASE WHEN number <> 0 THEN [CAST(number AS VARCHAR)] END
        WHEN moment IS NOT NULL THEN [strftime(date_trunc('second', moment), '%Y-%m-%dT%H:%M:%SZ')]
        WHEN mapping IS NOT NULL THEN [CAST(to_json(mapping) AS VARCHAR)] END AS value
    FROM object_attributes)
SELECT a.uid, r.name AS field, a.value
FROM field_registry r JOIN a ON a.name = CASE WHEN r.name = 'view_name' THEN 'layout' ELSE r.name END
JOIN content_objects o ON o.uid = a.uid AND list_contains(o.allowed_roles, 'Anonymous') AND o.exclude_from_search IS DISTINCT FROM true
WHERE r.field_type <> 'ignored' AND r.name NOT IN ('@id', '@type', 'title', 'description') AND a.value IS NOT NULL
"""
