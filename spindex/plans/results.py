"""Result-row derivations applied to index rows (display date, defaults, local time...)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindex.functions import dates as D
from spindex.functions.paths import path_ancestors
from spindex.functions.sites import local_titles, newlines_to_spaces
from spindex.operators.paging import positions
from spindex.sources.tables import Tables

LOCAL_SITE = "valmonte"
LOCAL_PATH_PREFIX = "/portale/"
DEFAULT_FEED_SIZE = 20


def result_date_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display date: effective unless missing or the 1969 sentinel, then created."""
    i = Tables(spark, base_dir).search_index
    return i.select("uid", D.display_date(F.col("effective"), F.col("created")).alias("date"))


def local_time_results(spark: SparkSession, base_dir: str, zone: str = "Europe/Rome") -> DataFrame:
    """Result dates as wall-clock time of the portal's zone."""
    i = Tables(spark, base_dir).search_index
    return i.select("uid", *[D.local_wall_clock(F.col(c), zone).alias(f"{c}_local")
                             for c in ("created", "modified", "effective", "expires")])


def is_local_site(site_name: Column, site_titles: DataFrame, site_id: str) -> tuple[Column, DataFrame]:
    """(flag column, titles frame to left-join) marking rows of the local site."""
    titles = local_titles(site_titles, site_id).select(
        F.col("site_name").alias("_local_title"), F.lit(True).alias("_is_local"))
    return F.coalesce(F.col("_is_local"), F.lit(False)), titles


def result_defaults(spark: SparkSession, base_dir: str, site_id: str = LOCAL_SITE) -> DataFrame:
    """Result rows with basic fields defaulted and the current-site flag."""
    t = Tables(spark, base_dir)
    flag, titles = is_local_site(F.col("site_name"), t.site_titles, site_id)
    i = t.search_index.join(titles, newlines_to_spaces(F.col("site_name")) == F.col("_local_title"),
                            "left")
    return i.select(
        "uid",
        F.element_at(F.split(F.col("path"), "/"), -1).alias("id"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.coalesce("review_state", F.lit("")).alias("review_state"),
        F.coalesce("portal_type", F.lit("")).alias("portal_type"),
        F.coalesce("subject", F.array().cast("array<string>")).alias("subject"),
        flag.alias("is_current_site"),
    )


def current_site_resolution(spark: SparkSession, base_dir: str,
                            local_prefix: str = LOCAL_PATH_PREFIX) -> DataFrame:
    """Index rows of the local site joined back to their catalog object by path."""
    t = Tables(spark, base_dir)
    by_path = (t.content_objects
               .select(F.array_join("physical_path", "/").alias("path"), "uid")
               .groupBy("path").agg(F.min("uid").alias("catalog_uid")))
    local = F.col("path").startswith(local_prefix)
    i = t.search_index.select("uid", "path", local.alias("_local"))
    j = i.join(by_path, (i["path"] == by_path["path"]) & i["_local"], "left")
    return j.select(
        "uid",
        F.when(F.col("_local"), F.col("catalog_uid").isNotNull()).alias("matched"),
        F.when(F.col("_local"), F.col("catalog_uid")).alias("catalog_uid"))


def leading_rows(rows: DataFrame, order: list[Column], k: int, out: str = "position") -> DataFrame:
    """First ``k`` rows of a global order with their 1-based position.

    ``orderBy(...).limit(k)`` keeps a top-k per task and merges at most k rows
    per task, whatever k is; only those k rows are then numbered.
    """
    w = Window.orderBy(*order)
    return rows.orderBy(*order).limit(k).withColumn(out, F.row_number().over(w))


def feed_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed items (link, title, description) of the first page of every request sorted by modified."""
    t = Tables(spark, base_dir)
    req = (t.search_requests.where(F.col("sort_on") == "modified")
           .select("qid", F.coalesce("b_size", F.lit(DEFAULT_FEED_SIZE)).alias("size"),
                   F.coalesce(F.col("sort_order") == "ascending", F.lit(False)).alias("asc"))
           .where(F.col("size") > 0))
    k_row = req.agg(F.max("size").alias("k")).first()
    k = int(k_row["k"] or 0)
    rows = t.search_index.where(F.col("modified").isNotNull()).select(
        "uid", "modified", "url", "title", "description")
    if k == 0:
        return spark.createDataFrame(
            [], "qid bigint, position int, link string, title string, description string")
    desc = leading_rows(rows, [F.col("modified").desc(), F.col("uid").asc()], k) \
        .withColumn("asc", F.lit(False))
    asc = leading_rows(rows, [F.col("modified").asc(), F.col("uid").asc()], k) \
        .withColumn("asc", F.lit(True))
    tops = desc.unionByName(asc)
    return (req.join(tops, "asc").where(F.col("position") <= F.col("size"))
            .select("qid", F.col("position").cast("int"), F.col("url").alias("link"),
                    "title", "description"))


def path_subtree_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index rows at or below every folder path (map-side combined, so hot ancestors are cheap)."""
    i = Tables(spark, base_dir).search_index
    anc = i.select(F.explode(path_ancestors(F.col("path"))).alias("ancestor"))
    return anc.groupBy("ancestor").agg(F.count(F.lit(1)).alias("rows")).select(
        "ancestor", "rows", F.size(F.split(F.expr("substring(ancestor, 2)"), "/")).cast("int").alias("depth"))


def facet_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct site names, subjects and types of the index, sorted case-insensitively."""
    i = Tables(spark, base_dir).search_index
    vals = (i.select(F.lit("site_name").alias("field"), F.col("site_name").alias("value"))
            .unionByName(i.select(F.lit("Subject").alias("field"), F.explode("subject").alias("value")))
            .unionByName(i.select(F.lit("portal_type").alias("field"), F.col("portal_type").alias("value")))
            .where(F.col("value").isNotNull()).distinct())
    ranked = positions(vals, "field", [F.lower(F.col("value")).asc(), F.col("value").asc()])
    return ranked.select("field", "value", F.col("position").cast("int"))


# Reference SQL (DuckDB, tables registered as views) stating what the jobs return.
RESULT_DATE_FALLBACK_SQL = """
SELECT uid, CASE WHEN effective IS NULL OR year(timezone('UTC', effective)) = 1969 THEN created ELSE effective END AS date
FROM search_index
"""

LOCAL_TIME_RESULTS_SQL = """
SELECT uid, timezone('Europe/Rome', created) AS created_local, timezone('Europe/Rome', modified) AS modified_local,
  timezone('Europe/Rome', effective) AS effective_local, timezone('Europe/Rome', expires) AS expires_local
FROM search_index
"""

RESULT_DEFAULTS_SQL = """
WITH local AS (SELECT DISTINCT replace(replace(CASE WHEN subtitle IS NOT NULL THEN title || ' ' || subtitle
                 ELSE title END, chr(10), ' '), chr(13), ' ') AS t FROM site_titles WHERE site_id = 'valmonte')
SELECT uid, string_split(path, '/')[-1] AS id, coalesce(path, '') AS path, coalesce(review_state, '') AS review_state,
  coalesce(portal_type, '') AS portal_type, coalesce(subject, []) AS subject,
  coalesce(replace(replace(site_name, chr(10), ' '), chr(13), ' ') IN (SELECT t FROM local), false) AS is_current_site
FROM search_index
"""

CURRENT_SITE_RESOLUTION_SQL = """
WITH c AS (SELECT array_to_string(physical_path, '/') AS path, min(uid) AS catalog_uid FROM content_objects GROUP BY 1)
SELECT i.uid, CASE WHEN starts_with(i.path, '/portale/') THEN c.catalog_uid IS NOT NULL END AS matched,
  CASE WHEN starts_with(i.path, '/portale/') THEN c.catalog_uid END AS catalog_uid
FROM search_index i LEFT JOIN c ON c.path = i.path
"""

FEED_VIEW_SQL = """
WITH r AS (SELECT qid, coalesce(b_size, 20) AS size, coalesce(sort_order = 'ascending', false) AS asc_
           FROM search_requests WHERE sort_on = 'modified'),
d AS (SELECT uid, url, title, description, row_number() OVER (ORDER BY modified DESC, uid) AS p_desc,
             row_number() OVER (ORDER BY modified ASC, uid) AS p_asc FROM search_index WHERE modified IS NOT NULL)
SELECT r.qid, (CASE WHEN r.asc_ THEN d.p_asc ELSE d.p_desc END)::INT AS position, d.url AS link, d.title, d.description
FROM r JOIN d ON (CASE WHEN r.asc_ THEN d.p_asc ELSE d.p_desc END) <= r.size
"""

PATH_SUBTREE_COUNTS_SQL = """
WITH s AS (SELECT list_filter(string_split(path, '/'), lambda x: x <> '') AS segs FROM search_index),
a AS (SELECT '/' || array_to_string(segs[1:k], '/') AS ancestor, k FROM s, range(1, len(segs) + 1) t(k))
SELECT ancestor, count(*) AS rows, max(k)::INT AS depth FROM a GROUP BY ancestor
"""

FACET_VOCABULARIES_SQL = """
WITH v AS (SELECT DISTINCT 'site_name' AS field, site_name AS value FROM search_index WHERE site_name IS NOT NULL
  UNION SELECT DISTINCT 'Subject', unnest(subject) FROM search_index
  UNION SELECT DISTINCT 'portal_type', portal_type FROM search_index WHERE portal_type IS NOT NULL)
SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY lower(value), value)::INT AS position
FROM v WHERE value IS NOT NULL
"""
