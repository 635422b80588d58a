"""Explicit-schema readers for the content, index and request tables.

Schemas are declared, never inferred: a changed producer then fails loudly at
the scan instead of silently changing column types downstream.  Every reader
returns a lazy DataFrame, so projections and filters of the caller reach the
Parquet scan (column pruning, pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Row image carried by INDEX / REINDEX events of the change log.
SNAPSHOT_DDL = (
    "struct<object_id:string, portal_type:string, review_state:string, title:string, "
    "description:string, body_text:string, subject:array<string>, language:string, "
    "physical_path:array<string>, allowed_roles:array<string>, exclude_from_search:boolean, "
    "modified:timestamp, effective:timestamp, expires:timestamp>"
)

SCHEMAS = {
    "content_objects": (
        "uid string, object_id string, portal_type string, review_state string, title string, "
        "description string, body_text string, subject array<string>, language string, "
        "physical_path array<string>, allowed_roles array<string>, created timestamp, "
        "modified timestamp, effective timestamp, expires timestamp, exclude_from_search boolean, "
        "showinsearch boolean, is_folderish boolean, exclude_from_nav boolean, num_comments int, "
        "position_in_parent int, image_field string, image_scales string, "
        "has_legacy_image boolean, extra_props string"
    ),
    "search_index": (
        "uid string, site_name string, path string, url string, portal_type string, "
        "review_state string, title string, description string, searchable_text string, "
        "subject array<string>, language string, allowed_roles array<string>, created timestamp, "
        "modified timestamp, effective timestamp, expires timestamp, is_folderish boolean, "
        "get_icon boolean, image_scales string, view_name string"
    ),
    "change_feed": (
        "seq bigint, ts timestamp, uid string, op string, attributes array<string>, actor string, "
        f"snapshot {SNAPSHOT_DDL}"
    ),
    "attachments": "uid string, file_name string, mime_type string, size_bytes bigint, html string",
    "search_requests": (
        "qid bigint, query_text string, portal_types array<string>, subjects array<string>, "
        "subject_operator string, sites array<string>, path string, created_min timestamp, "
        "created_max timestamp, sort_on string, sort_order string, b_start int, b_size int, "
        "as_of timestamp, privileged boolean, fl string, facet_fields array<string>"
    ),
    "saved_criteria": (
        "search_id bigint, position int, index_name string, operation string, "
        "values array<string>, b_size int"
    ),
    "field_registry": (
        "name string, field_type string, multi_valued boolean, indexed boolean, stored boolean"
    ),
    "site_titles": (
        "site_id string, lang string, title string, subtitle string, internal_url string, "
        "frontend_url string"
    ),
    "elevate_rules": "group_no int, keywords array<string>, uids array<string>",
    "shared_elevate_rules": "group_no bigint, keywords array<string>, uids array<string>",
    "request_filters": "qid bigint, position int, name string, values array<string>, range_kind string, operator string",
    "object_attributes": (
        "uid string, name string, text string, items array<string>, flag boolean, number bigint, "
        "moment timestamp, mapping struct<filename:string, width:bigint, height:bigint>"
    ),
    "word_lists": "list_name string, lang string, word string, mapped string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        # Index dates are UTC instants; every date derivation assumes a UTC session.
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
