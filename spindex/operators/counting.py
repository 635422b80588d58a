"""Exact "how many values lie at or before t" for a table of probe instants.

Used for visibility counts: with rows whose effective <= expires,
``visible(t) = #{effective <= t} - #{expires < t}`` (a row that expired before
t necessarily became effective before t).  A global running sum would put the
whole table in one task, so instants are split on calendar levels (day,
second of day, microsecond of second): each level is a running sum inside a
parent bucket whose size is bounded by the calendar, never by the data.  Data
is pre-aggregated per bucket before any window runs.

All counts can be taken within groups (``group`` columns present on both
sides): e.g. the rows matched by one query signature, counted at the
``as_of`` of every request carrying that signature, without ever pairing a
request with a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_SEC = 1_000_000
# Order of a probe at the coarse levels: before every value of its own bucket.
_COARSE_PROBE_TIE = -10


def _levels(ts: Column) -> list[Column]:
    us = F.unix_micros(ts)
    return [F.floor(us / _US_PER_DAY), F.floor(us / _US_PER_SEC), us]


def weighted_before(values: DataFrame, probes: DataFrame, group: list[str] | None = None) -> DataFrame:
    """(*group, _t, _pt, n): sum of the weights of the values of the same group before each probe.

    ``values`` has (*group, _v timestamp, _w weight, _vt tie); ``probes`` has
    (*group, _t timestamp, _pt tie).  A value counts for a probe when
    ``_v < _t``, or when ``_v = _t`` and ``_vt <= _pt``: the ties decide per
    row whether equal instants count (``<=``) or not (``<``), so counts of
    differently bounded sets are taken in one pass with signed weights.

    Each calendar level is one running sum per parent bucket over values
    pre-aggregated per (bucket, tie); the three levels are summed, never joined.
    """
    group = list(group or [])
    vals = values.where(F.col("_v").isNotNull())
    pts = probes.where(F.col("_t").isNotNull()).select(*group, "_t", "_pt").distinct()
    v_lv = _levels(F.col("_v"))
    t_lv = _levels(F.col("_t"))
    parents = [None, 0, 1]
    per_level = None
    for i in range(3):
        p = parents[i]
        fine = i == 2
        v_parent = v_lv[p] if p is not None else F.lit(0)
        t_parent = t_lv[p] if p is not None else F.lit(0)
        data = (vals.groupBy(*group, v_parent.alias("_p"), v_lv[i].alias("_k"),
                             (F.col("_vt") if fine else F.lit(0)).alias("_o"))
                .agg(F.sum("_w").cast("bigint").alias("_c"))
                .select(*group, "_p", "_k", "_o", "_c", F.lit(0).alias("_probe"),
                        F.lit(None).cast("timestamp").alias("_t"), F.lit(None).cast("int").alias("_pt")))
        probe_rows = pts.select(*group, t_parent.alias("_p"), t_lv[i].alias("_k"),
                                (F.col("_pt") if fine else F.lit(_COARSE_PROBE_TIE)).alias("_o"),
                                F.lit(0).cast("bigint").alias("_c"), F.lit(1).alias("_probe"),
                                "_t", F.col("_pt").cast("int").alias("_pt"))
        w = (Window.partitionBy(*group, "_p").orderBy("_k", "_o", "_probe")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        level = (data.unionByName(probe_rows)
                 .withColumn("n", F.sum("_c").over(w))
                 .where(F.col("_probe") == 1)
                 .select(*group, "_t", "_pt", "n"))
        per_level = level if per_level is None else per_level.unionByName(level)
    return per_level.groupBy(*group, "_t", "_pt").agg(F.sum("n").cast("bigint").alias("n"))


def live_rows(index: DataFrame) -> DataFrame:
    """Rows that can ever be visible: both dates set and effective <= expires."""
    return index.where(F.col("effective").isNotNull() & F.col("expires").isNotNull()
                       & (F.col("effective") <= F.col("expires")))


# Ties of the visibility count: a row becomes visible at its effective instant
# (counts at t = effective) and stays visible through its expires instant
# (leaves only for t > expires).
_STARTS, _PROBE, _ENDS = 0, 1, 2


def _signed_dates(live: DataFrame, group: list[str], extra: list[str] | None = None) -> DataFrame:
    """+1 at every effective instant, -1 at every expires instant (as _v, _w, _vt)."""
    extra = list(extra or [])
    both = F.array(
        F.struct(F.col("effective").alias("_v"), F.lit(1).alias("_w"), F.lit(_STARTS).alias("_vt")),
        F.struct(F.col("expires").alias("_v"), F.lit(-1).alias("_w"), F.lit(_ENDS).alias("_vt")))
    return live.select(*group, *extra, F.inline(both))


def visible_counts(index: DataFrame, probes: DataFrame, probe_col: str = "as_of",
                   group: list[str] | None = None) -> DataFrame:
    """(*group, probe_col, visible): rows with effective <= t <= expires per group.

    ``visible(t) = #{effective <= t} - #{expires < t}`` over rows whose
    effective <= expires, taken in one signed pass.
    """
    group = list(group or [])
    vals = _signed_dates(live_rows(index), group)
    pr = probes.select(*group, F.col(probe_col).alias("_t"), F.lit(_PROBE).alias("_pt"))
    return weighted_before(vals, pr, group).select(
        *group, F.col("_t").alias(probe_col), F.col("n").alias("visible"))


# Radix decomposition of an instant for two-dimensional counts: microseconds
# shifted to be non-negative, split into 15 hexadecimal digits (top first).
_RADIX_BITS = 4
_RADIX_LEVELS = 15
_US_OFFSET = 1 << 56


def _radix_value(ts: Column) -> Column:
    return F.unix_micros(ts) + F.lit(_US_OFFSET)


def _prefix(x: Column, level: Column) -> Column:
    return F.call_function("shiftright", x, ((F.lit(_RADIX_LEVELS) - level) * _RADIX_BITS).cast("int"))


def _digit(x: Column, level: Column) -> Column:
    shift = ((F.lit(_RADIX_LEVELS - 1) - level) * _RADIX_BITS).cast("int")
    return F.call_function("shiftright", x, shift).bitwiseAND(F.lit((1 << _RADIX_BITS) - 1))


def visible_created_counts(index: DataFrame, probes: DataFrame, group: list[str] | None = None) -> DataFrame:
    """(*group, _c, _as_of, _incl, n): rows visible at ``_as_of`` whose created is <= _c (``_incl``) or < _c.

    The created-prefix ``{x < q}`` is the disjoint union, over digit levels, of
    the blocks that share q's leading digits and have a smaller digit at that
    level.  Each row belongs to one block per level (15 copies); each probe asks
    at most 15 blocks per level.  Inside a block the visibility count is the
    signed calendar counter above, so every window stays bounded by the
    calendar, and both bounds of a created range are answered in one pass.
    """
    group = list(group or [])
    live = live_rows(index).where(F.col("created").isNotNull())
    vals = _signed_dates(live, group, ["created"])
    lvl = F.col("_lvl")
    levels = F.explode(F.sequence(F.lit(0), F.lit(_RADIX_LEVELS - 1))).alias("_lvl")
    v_blocks = (vals.select(*group, _radix_value(F.col("created")).alias("_x"), "_v", "_w", "_vt", levels)
                .select(*group, "_lvl", _prefix(F.col("_x"), lvl).alias("_pre"),
                        _digit(F.col("_x"), lvl).alias("_dig"), "_v", "_w", "_vt"))
    keys = [*group, "_c", "_as_of", "_incl"]
    pr = probes.where(F.col("_c").isNotNull() & F.col("_as_of").isNotNull()).select(*keys).distinct()
    q = _radix_value(F.col("_c")) + F.when(F.col("_incl"), F.lit(1)).otherwise(F.lit(0))
    p_blocks = (pr.select(*keys, q.alias("_q"), levels)
                .withColumn("_qd", _digit(F.col("_q"), lvl))
                .where(F.col("_qd") > 0)
                .select(*keys, "_lvl", _prefix(F.col("_q"), lvl).alias("_pre"),
                        F.explode(F.sequence(F.lit(0), F.col("_qd") - 1)).alias("_dig")))
    block = [*group, "_lvl", "_pre", "_dig"]
    per_block = weighted_before(
        v_blocks, p_blocks.select(*block, F.col("_as_of").alias("_t"), F.lit(_PROBE).alias("_pt")), block)
    summed = (p_blocks.join(per_block.select(*block, F.col("_t").alias("_as_of"), "n"), [*block, "_as_of"], "left")
              .groupBy(*keys).agg(F.sum(F.coalesce("n", F.lit(0))).alias("n")))
    return pr.join(summed, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def visible_created_before(index: DataFrame, probes: DataFrame, c_col: str, t_col: str,
                           inclusive: bool, group: list[str] | None = None) -> DataFrame:
    """(*group, c_col, t_col, n): rows visible at t whose created is <= c (or < c)."""
    group = list(group or [])
    pr = probes.select(*group, F.col(c_col).alias("_c"), F.col(t_col).alias("_as_of"),
                       F.lit(inclusive).alias("_incl"))
    return visible_created_counts(index, pr, group).select(
        *group, F.col("_c").alias(c_col), F.col("_as_of").alias(t_col), "n")
