"""Judge page addresses by nested allow and block rules.

Every rule ``(host, path)`` covers its host, all subdomains, and the paths that
start with its own. With the host's labels reversed, such a prefix is an
interval of sorted keys, and the intervals of one host nest or are disjoint.
One sorted sweep over rule starts, rule ends and addresses therefore knows, at
each address, how many rules are open (the height of the stack) and which rule
opened last at that height (its top).

Only DataFrame functions run. The sweep works on distinct (host, path) pairs,
and each host's keys are dealt to ``salts`` sweeps that all see its rules, so a
host that holds most addresses is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindex.session import materialize

#: (verdict, host, path) of the crawl policy.
CRAWL_POLICY = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host of an address, A-Z in lower case; '' without a host or for null."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path of an address, without query and fragment; '' if there is none."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _reversed_key(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", salts: int = 64) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages`` (needs ``url``).

    ``rules`` has the strings ``verdict``, ``host`` and ``path``. The longest
    fitting rule decides; without one, ``rule`` is null and ``verdict`` is
    ``default``. Null addresses and those without ``://`` have an empty host and
    path, which no rule fits. A rule given twice with both verdicts blocks.
    Repeated pages are all kept; an input column that has one of the four added
    names is replaced.
    """
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).drop("rule", "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # 'block' > 'allow'
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0]
    if depth is None:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    winners = materialize(_sweep(pages.select("host", "path").distinct(), rules, depth, salts))
    return (pages.join(winners, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))


def _sweep(addresses: DataFrame, rules: DataFrame, depth: int, salts: int) -> DataFrame:
    """The deciding rule of each (host, path) that any rule fits."""
    labels = F.split("host", r"\.")
    asked = (addresses
             .withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth)))))
             .select(_reversed_key(F.array_join(F.slice(labels, -F.col("n"), F.col("n")), ".")).alias("at"),
                     F.pmod(F.xxhash64("host", "path"), F.lit(salts)).cast("int").alias("salt"),
                     F.encode("path", "UTF-8").alias("key"), F.lit(0).alias("opens"),
                     F.struct("host", "path").alias("address"), F.lit(None).cast("struct<size:int,rule:string,verdict:string>").alias("rule")))

    # 0xFF follows every byte of UTF-8 text, so path + 0xFF is the end of all that starts with path.
    start = F.encode("path", "UTF-8")
    edges = (rules
             .withColumn("edge", F.explode(F.array(F.struct(start.alias("key"), F.lit(1).alias("opens")),
                                                   F.struct(F.concat(start, F.lit(bytearray(b"\xff"))).alias("key"), F.lit(-1).alias("opens")))))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
             .select(_reversed_key(F.col("host")).alias("at"), "salt", "edge.key", "edge.opens",
                     F.lit(None).cast("struct<host:string,path:string>").alias("address"),
                     F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict").alias("rule")))

    order = [F.col("key"), F.abs("opens").desc()]  # a rule opens before the address that equals it
    height = F.sum("opens").over(Window.partitionBy("at", "salt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    top = F.last(F.when(F.col("opens") == 1, F.col("rule")), ignorenulls=True).over(
        Window.partitionBy("at", "salt", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (asked.unionByName(edges)
            .withColumn("height", height)
            .withColumn("top", top)
            .where("address IS NOT NULL AND height > 0")
            .groupBy("address.host", "address.path").agg(F.max("top").alias("top"))
            .select("host", "path", "top.rule", "top.verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl policy on the address of every page."""
    rules = spark.createDataFrame(CRAWL_POLICY, "verdict string, host string, path string")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
