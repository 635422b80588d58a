"""Jobs that flatten catalog objects into index rows and derive index fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindex.functions import dates as D
from spindex.functions import paths as P
from spindex.functions import text as X
from spindex.functions.sites import site_names
from spindex.operators import maintain as M
from spindex.plans.sql_text import FOLD_SQL as _FOLD_SQL
from spindex.sources.registry import drop_ignored_columns, registry_schema
from spindex.sources.snapshots import SnapshotStore
from spindex.sources.tables import SCHEMAS, Tables
from spindex.session import materialize, work_dir

LOCAL_SITE = "valmonte"
MAX_ATTACHMENT_BYTES = 31_457_280  # 30 MiB


def field_registry_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index column schema from the field registry: name, Spark type, returned by default."""
    return registry_schema(Tables(spark, base_dir).field_registry)


def site_title_lookup(site_titles: DataFrame, site_id: str, language: Column) -> Column:
    """Site title for ``language``: its own row, else the 'default' row.

    A site has one title row per language (a handful), so the rows are turned
    into a literal map after a size check: no join, no shuffle.
    """
    rows = (site_names(site_titles).where(F.col("site_id") == site_id)
            .select("lang", "site_name").limit(10_001).collect())
    if len(rows) > 10_000:
        raise ValueError("too many title rows for one site")
    titles = {r["lang"]: r["site_name"] for r in rows}
    default = F.lit(titles.get("default"))
    if not titles:
        return default
    lookup = F.create_map(*[F.lit(x) for k, v in titles.items() for x in (k, v)])
    return F.coalesce(F.try_element_at(lookup, language), default)


def with_site_name(content: DataFrame, site_titles: DataFrame, site_id: str) -> DataFrame:
    """Add ``site_name`` from the object's language."""
    return content.withColumn("site_name", site_title_lookup(site_titles, site_id, F.col("language")))


def site_name_assign(spark: SparkSession, base_dir: str, site_id: str = LOCAL_SITE) -> DataFrame:
    """Site title of each catalog object's language, with fallback and subtitle."""
    t = Tables(spark, base_dir)
    return with_site_name(t.content_objects.select("uid", "language"), t.site_titles, site_id) \
        .select("uid", "site_name")


def all_site_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct titles of every site over its languages, in first-appearance order ('default' last)."""
    names = site_names(Tables(spark, base_dir).site_titles)
    first = names.groupBy("site_id", "site_name").agg(
        F.min(F.struct((F.col("lang") == "default").alias("d"), F.col("lang"))).alias("o"))
    w = Window.partitionBy("site_id").orderBy("o")
    return first.select("site_id", "site_name", F.row_number().over(w).cast("int").alias("position"))


# Named field indexers: index columns derived from a catalog row.  Callers may
# add their own (name -> Column over the catalog columns) to ``index_rows``.
FIELD_INDEXERS: dict[str, Callable[[], Column]] = {
    "path_depth": lambda: P.path_depth(F.col("physical_path")),
    "path_parents": lambda: P.path_parents(F.col("physical_path")),
}


def index_rows(content: DataFrame, site_titles: DataFrame, site_id: str,
               enabled_types: list[str] | None = None,
               indexers: dict[str, Callable[[], Column]] | None = None) -> DataFrame:
    """Index rows of the indexable catalog objects with their derived fields.

    ``indexers`` add named derived columns (after the standard ones) or
    replace a standard one of the same name.
    """
    c = drop_ignored_columns(content).where(M.is_indexable(enabled_types))
    c = with_site_name(c, site_titles, site_id)
    fields = {**FIELD_INDEXERS, **(indexers or {})}
    extra = [fn().alias(name) for name, fn in fields.items() if name not in FIELD_INDEXERS]
    return c.select(
        "uid",
        P.path_from_segments(F.col("physical_path")).alias("path"),
        fields["path_depth"]().alias("path_depth"),
        fields["path_parents"]().alias("path_parents"),
        "site_name",
        X.join_nonempty(F.col("object_id"), F.col("title"), F.col("description"),
                        F.col("body_text")).alias("searchable_text"),
        X.alpha_sort_key(F.col("title")).alias("sortable_title"),
        F.when(F.size("subject") > 0, F.col("subject")).alias("subject"),
        F.nullif(F.col("title"), F.lit("")).alias("title"),
        F.nullif(F.col("description"), F.lit("")).alias("description"),
        D.whole_seconds(F.col("modified")).alias("modified"),
        *extra,
    )


def build_index_rows(spark: SparkSession, base_dir: str, enabled_types: list[str] | None = None,
                     site_id: str = LOCAL_SITE, store_root: str | None = None) -> DataFrame:
    """Flatten indexable objects into index rows and publish them as the new index table.

    The table is written hash-partitioned and sorted by uid, the key of every
    later upsert / anti join.
    """
    t = Tables(spark, base_dir)
    rows = index_rows(t.content_objects, t.site_titles, site_id, enabled_types)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = SnapshotStore(spark, store_root or f"{work_dir(spark)}/built_index")
    version = store.next_version()
    store.write(rows.repartition(n, "uid").sortWithinPartitions("uid"), version)
    return store.read(version)


def _local_urls(site_titles: DataFrame, site_id: str) -> tuple[str, str]:
    rows = (site_titles.where((F.col("site_id") == site_id) & (F.col("lang") == "default"))
            .select("internal_url", "frontend_url").limit(1).collect())
    if not rows:
        raise ValueError(f"site {site_id!r} has no default title row")
    return rows[0]["internal_url"], rows[0]["frontend_url"]


def replace_prefix(col: Column, old: str, new: str) -> Column:
    """``col`` with its leading ``old`` replaced by ``new`` (unchanged when it does not start so)."""
    return F.when(col.startswith(old),
                  F.concat(F.lit(new), F.substring(col, len(old) + 1, 1 << 30))).otherwise(col)


def _internal_url(internal_url: str) -> Column:
    """Back-end URL of a catalog object."""
    return F.concat(F.lit(internal_url + "/"), F.array_join(F.slice(F.col("physical_path"), 3, 1 << 20), "/"))


def public_url(site_titles: DataFrame, site_id: str) -> Column:
    """Front-end URL of a row's ``physical_path``."""
    internal_url, frontend_url = _local_urls(site_titles, site_id)
    return replace_prefix(_internal_url(internal_url), internal_url, frontend_url.rstrip("/"))


def search_rows(content: DataFrame, index: DataFrame, site_titles: DataFrame, site_id: str,
                enabled_types: list[str] | None = None) -> DataFrame:
    """Index rows of the indexable catalog objects with every column of the search index.

    The catalog does not hold the view name: an object keeps the one of its
    row in ``index``, if it has one.
    """
    internal_url, frontend_url = _local_urls(site_titles, site_id)
    copied = ("portal_type", "review_state", "language", "allowed_roles", "effective", "expires",
              "is_folderish", "image_scales")
    rows = index_rows(content, site_titles, site_id, enabled_types, {
        "url": lambda: replace_prefix(_internal_url(internal_url), internal_url, frontend_url.rstrip("/")),
        "created": lambda: D.whole_seconds(F.col("created")),
        "get_icon": has_icon,
        **{name: (lambda name=name: F.col(name)) for name in copied}})
    columns = [c.split()[0] for c in SCHEMAS["search_index"].split(", ")]
    return rows.join(index.select("uid", "view_name"), "uid", "left").select(*columns)


def url_rewrite(spark: SparkSession, base_dir: str, site_id: str = LOCAL_SITE) -> DataFrame:
    """Internal URL, public front-end URL and the URL mapped back, per catalog object."""
    t = Tables(spark, base_dir)
    internal_url, frontend_url = _local_urls(t.site_titles, site_id)
    front = frontend_url.rstrip("/")
    internal = _internal_url(internal_url)
    public = replace_prefix(internal, internal_url, front)
    back = replace_prefix(public, front, internal_url)
    return t.content_objects.select("uid", internal.alias("internal"), public.alias("public"),
                                    back.alias("back"))


def html_extractor(html: Column) -> tuple[Column, Column]:
    """(title, visible text) of an HTML body."""
    return X.html_title(html), X.html_text(html)


def extracted_attachments(content: DataFrame, attachments: DataFrame,
                          max_bytes: int = MAX_ATTACHMENT_BYTES,
                          extractors: dict[str, Callable[[Column], tuple[Column, Column]]] | None = None
                          ) -> DataFrame:
    """(uid, has_body, body_title, body_text, searchable_text) for attachments of catalog objects.

    ``extractors`` maps a MIME type to a function giving (title, text) Columns
    of the body; bodies of other types go through the HTML extractor.  The
    size guard is evaluated before the body is touched; oversized files keep
    their row without body.
    """
    has_body = F.col("html").isNotNull() & (F.col("size_bytes") <= max_bytes)
    a = attachments.select("uid", "size_bytes", "mime_type", "html").withColumn("has_body", has_body)
    title, text = html_extractor(F.col("html"))
    for mime, extract in (extractors or {}).items():
        t_, x_ = extract(F.col("html"))
        title = F.when(F.col("mime_type") == mime, t_).otherwise(title)
        text = F.when(F.col("mime_type") == mime, x_).otherwise(text)
    a = a.select("uid", "has_body", F.when(F.col("has_body"), title).alias("body_title"),
                 F.when(F.col("has_body"), text).alias("body_text"))
    c = content.select("uid", "object_id", "title", "description", "body_text") \
        .withColumnRenamed("body_text", "object_body")
    j = a.join(c, "uid")
    st = X.join_nonempty(F.col("object_id"), F.col("title"), F.col("description"),
                         F.col("object_body"), F.col("body_title"), F.col("body_text"))
    return j.select("uid", "has_body", "body_title", "body_text", st.alias("searchable_text"))


def upsert_attachment_text(spark: SparkSession, index: DataFrame, extracted: DataFrame,
                           missing: DataFrame, store_root: str) -> DataFrame:
    """Give objects that carry attachments their full text; publish the new index.

    ``missing`` has whole index rows of objects that the index lacks; those
    with attachments are added.
    """
    updated = (index.unionByName(missing).drop("searchable_text")
               .join(extracted.select("uid", "searchable_text"), "uid")
               .select(*index.columns))
    store = SnapshotStore(spark, store_root)
    version = store.next_version()
    store.write(M.upsert(index, updated), version)
    return store.read(version)


def attachment_text_extract(spark: SparkSession, base_dir: str, max_bytes: int = MAX_ATTACHMENT_BYTES,
                            store_root: str | None = None, site_id: str = LOCAL_SITE) -> DataFrame:
    """Title and visible text of File bodies (HTML), added to the object's full text.

    The enriched full text is upserted into the index by uid (a new snapshot),
    with new rows for indexable objects that the index lacks; objects that are
    private or excluded from search stay out of it.  The extracted rows are
    returned.
    """
    t = Tables(spark, base_dir)
    ext = materialize(extracted_attachments(t.content_objects, t.attachments, max_bytes))
    missing = search_rows(t.content_objects, t.search_index, t.site_titles, site_id).join(t.search_index, "uid", "left_anti")
    upsert_attachment_text(spark, t.search_index, ext, missing, store_root or f"{work_dir(spark)}/index_with_attachments")
    return ext


def date_iso_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object dates as index date text (UTC, whole seconds, trailing Z)."""
    c = Tables(spark, base_dir).content_objects
    return c.select("uid", *[D.iso_text(F.col(n)).alias(n)
                             for n in ("created", "modified", "effective", "expires")])


def typed_props_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loose string properties converted to boolean / long / double / timestamp where they parse."""
    c = Tables(spark, base_dir).content_objects
    props = F.from_json(F.col("extra_props"), "map<string,string>")
    p = c.select("uid", props.alias("p")).where(F.col("p").isNotNull())
    return p.select(
        "uid",
        D.parse_bool(F.col("p")["featured"]).alias("featured"),
        D.parse_long(F.col("p")["capacity"]).alias("capacity"),
        D.parse_decimal(F.col("p")["price"]).alias("price"),
        D.parse_start(F.col("p")["start"]).alias("start"),
    )


def latin1_restrict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles and subjects of attachment-bearing objects restricted to Latin-1."""
    t = Tables(spark, base_dir)
    c = t.content_objects.join(t.attachments.select("uid"), "uid", "left_semi")
    return c.select("uid", X.latin1_only(F.col("title")).alias("title"),
                    F.transform("subject", X.latin1_only).alias("subject"))


def accent_folded_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles with accents and ligatures folded to plain letters, case kept."""
    c = Tables(spark, base_dir).content_objects.where(F.col("title").isNotNull())
    return c.select("uid", X.fold_accents(F.col("title")).alias("folded"))


def has_icon() -> Column:
    """Whether a catalog object has an image, of its own or in the legacy field."""
    def nonempty(col):
        return F.coalesce(F.col(col) != "", F.lit(False))

    return (nonempty("image_field") & nonempty("image_scales")) | F.coalesce(
        F.col("has_legacy_image"), F.lit(False))


def image_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether an object has an image, and the width stored in its image metadata."""
    c = Tables(spark, base_dir).content_objects
    parsed = F.from_json(F.col("image_scales"), "map<string,string>")
    width = F.get_json_object(F.col("image_scales"), "$.image[0].width").try_cast("bigint")
    has_scales = F.coalesce(F.map_contains_key(parsed, "image"), F.lit(False))
    return c.select("uid", has_icon().alias("get_icon"), width.alias("image_width"),
                    has_scales.alias("has_scales"))


def copy_field_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catch-all text list (full text, subjects, URL) and the sortable date of index rows."""
    i = Tables(spark, base_dir).search_index
    items = F.concat(F.array(F.col("searchable_text")),
                     F.coalesce(F.col("subject"), F.array().cast("array<string>")),
                     F.array(F.col("url")))
    return i.select("uid", F.filter(items, lambda x: x.isNotNull()).alias("text"),
                    F.coalesce("effective", "created").alias("sortable_date"))


# Reference SQL (DuckDB, tables registered as views) stating what the jobs return.
_SITE_NAME_SQL = ("replace(replace(CASE WHEN subtitle IS NOT NULL THEN title || ' ' || subtitle ELSE title END, "
                  "chr(10), ' '), chr(13), ' ')")

FIELD_REGISTRY_SCHEMA_SQL = """
SELECT name,
  CASE WHEN multi_valued THEN 'array<' || t || '>' ELSE t END AS spark_type, stored AS returned
FROM (SELECT *, CASE field_type WHEN 'boolean' THEN 'boolean' WHEN 'date' THEN 'timestamp'
    WHEN 'pint' THEN 'int' WHEN 'plong' THEN 'bigint' ELSE 'string' END AS t FROM field_registry)
WHERE field_type <> 'ignored' AND NOT starts_with(name, 'tika_') AND NOT starts_with(name, 'ignored_')
"""

SITE_NAME_ASSIGN_SQL = f"""
WITH s AS (SELECT lang, {_SITE_NAME_SQL} AS site_name FROM site_titles WHERE site_id = 'valmonte')
SELECT c.uid, coalesce(l.site_name, d.site_name) AS site_name
FROM content_objects c LEFT JOIN s l ON l.lang = c.language
LEFT JOIN (SELECT site_name FROM s WHERE lang = 'default') d ON true
"""

ALL_SITE_TITLES_SQL = f"""
WITH s AS (SELECT DISTINCT site_id, lang, {_SITE_NAME_SQL} AS site_name FROM site_titles),
f AS (SELECT site_id, site_name, min((lang = 'default')::INT) AS d0,
             min(CASE WHEN lang <> 'default' THEN lang END) AS l0 FROM s GROUP BY site_id, site_name)
SELECT site_id, site_name,
  row_number() OVER (PARTITION BY site_id ORDER BY d0, CASE WHEN d0 = 1 THEN 'default' ELSE l0 END)::INT AS position
FROM f
"""

URL_REWRITE_SQL = """
WITH s AS (SELECT internal_url AS iu, rtrim(frontend_url, '/') AS fu FROM site_titles
           WHERE site_id = 'valmonte' AND lang = 'default' LIMIT 1),
u AS (SELECT c.uid, s.iu, s.fu, s.iu || '/' || array_to_string(c.physical_path[3:], '/') AS internal
      FROM content_objects c, s),
p AS (SELECT *, CASE WHEN starts_with(internal, iu) THEN fu || internal[length(iu) + 1:] ELSE internal END AS public FROM u)
SELECT uid, internal, public,
  CASE WHEN starts_with(public, fu) THEN iu || public[length(fu) + 1:] ELSE public END AS back FROM p
"""

BUILD_INDEX_ROWS_SQL = f"""
WITH s AS (SELECT lang, {_SITE_NAME_SQL} AS site_name FROM site_titles WHERE site_id = 'valmonte')
SELECT c.uid, array_to_string(c.physical_path, '/') AS path, (len(c.physical_path) - 2)::INT AS path_depth,
  [array_to_string(c.physical_path[1:k], '/') FOR k IN range(2, len(c.physical_path) + 1)] AS path_parents,
  coalesce(l.site_name, (SELECT site_name FROM s WHERE lang = 'default')) AS site_name,
  array_to_string(list_filter([c.object_id, c.title, c.description, c.body_text],
                              lambda p: p IS NOT NULL AND p <> ''), ' ') AS searchable_text,
  regexp_replace(trim(lower(c.title)), '[^a-z]', '', 'g') AS sortable_title,
  CASE WHEN len(c.subject) > 0 THEN c.subject END AS subject,
  nullif(c.title, '') AS title, nullif(c.description, '') AS description,
  date_trunc('second', c.modified) AS modified
FROM content_objects c LEFT JOIN s l ON l.lang = c.language
WHERE list_contains(c.allowed_roles, 'Anonymous') AND NOT coalesce(c.exclude_from_search, false)
"""

ATTACHMENT_TEXT_EXTRACT_SQL = """
WITH a AS (SELECT a.uid, a.html IS NOT NULL AND a.size_bytes <= 31457280 AS has_body, a.html,
                  c.object_id, c.title, c.description, c.body_text AS object_body
           FROM attachments a JOIN content_objects c USING (uid)),
x AS (SELECT *,
  CASE WHEN has_body AND regexp_matches(html, '(?is)<title[^>]*>.*?</title\\s*>')
       THEN trim(regexp_extract(html, '(?is)<title[^>]*>(.*?)</title\\s*>', 1)) END AS body_title,
  CASE WHEN has_body THEN trim(regexp_replace(
    replace(replace(replace(replace(replace(replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(html,
        '(?is)<!--.*?-->', '', 'g'), '(?is)<script\\b[^>]*>.*?</script\\s*>', '', 'g'),
        '(?is)<style\\b[^>]*>.*?</style\\s*>', '', 'g'), '(?s)<[^>]*>', ' ', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'),
    '\\s+', ' ', 'g')) END AS body_text FROM a)
SELECT uid, has_body, body_title, body_text,
  array_to_string(list_filter([object_id, title, description, object_body, body_title, body_text],
                              lambda p: p IS NOT NULL AND p <> ''), ' ') AS searchable_text FROM x
"""

DATE_ISO_TEXT_SQL = """
SELECT uid,
  strftime(timezone('UTC', created), '%Y-%m-%dT%H:%M:%SZ') AS created,
  strftime(timezone('UTC', modified), '%Y-%m-%dT%H:%M:%SZ') AS modified,
  strftime(timezone('UTC', effective), '%Y-%m-%dT%H:%M:%SZ') AS effective,
  strftime(timezone('UTC', expires), '%Y-%m-%dT%H:%M:%SZ') AS expires
FROM content_objects
"""

TYPED_PROPS_PARSE_SQL = """
WITH p AS (SELECT uid, trim(extra_props->>'featured') AS f, trim(extra_props->>'capacity') AS c,
                  trim(extra_props->>'price') AS pr, trim(extra_props->>'start') AS s
           FROM content_objects WHERE json_valid(extra_props) AND json_type(extra_props) = 'OBJECT')
SELECT uid,
  CASE lower(f) WHEN 'true' THEN true WHEN 'false' THEN false END AS featured,
  CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS capacity,
  CASE WHEN regexp_full_match(pr, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(pr AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s || ' 00:00:00+00' AS TIMESTAMPTZ)
       WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
       THEN TRY_CAST(replace(replace(s, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) END AS start
FROM p
"""

LATIN1_RESTRICT_SQL = """
SELECT c.uid, regexp_replace(c.title, '[^\\x{00}-\\x{FF}]', '', 'g') AS title,
  list_transform(c.subject, lambda s: regexp_replace(s, '[^\\x{00}-\\x{FF}]', '', 'g')) AS subject
FROM content_objects c WHERE c.uid IN (SELECT uid FROM attachments)
"""

ACCENT_FOLDED_TITLES_SQL = f"""
SELECT uid, {_FOLD_SQL.format(x='title')} AS folded FROM content_objects WHERE title IS NOT NULL
"""

IMAGE_INFO_SQL = """
SELECT uid,
  (coalesce(image_field <> '', false) AND coalesce(image_scales <> '', false)) OR coalesce(has_legacy_image, false) AS get_icon,
  TRY_CAST(json_extract_string(js, '$.image[0].width') AS BIGINT) AS image_width,
  coalesce(json_type(js) = 'OBJECT' AND json_exists(js, '$.image'), false) AS has_scales
FROM (SELECT *, CASE WHEN json_valid(image_scales) THEN image_scales END AS js FROM content_objects)
"""

COPY_FIELD_TEXT_SQL = """
SELECT uid, list_filter(list_concat([searchable_text], coalesce(subject, []), [url]), lambda x: x IS NOT NULL) AS text,
  coalesce(effective, created) AS sortable_date
FROM search_index
"""
