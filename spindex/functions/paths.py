"""Path derivations from the physical path (list of segments, first one '')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_from_segments(segments: Column) -> Column:
    """'/'-joined path; the leading '' segment gives the leading '/'."""
    return F.array_join(segments, "/")


def path_depth(segments: Column) -> Column:
    """Number of segments minus 2 (the leading '' and the portal root)."""
    return (F.size(segments) - 2).cast("int")


def path_parents(segments: Column) -> Column:
    """Every prefix path from 2 segments up to all, shortest first, self included."""
    n = F.size(segments)
    return F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(2), n), lambda k: F.array_join(F.slice(segments, 1, k), "/")),
    ).otherwise(F.array().cast("array<string>"))


def path_ancestors(path: Column) -> Column:
    """Prefixes of a '/'-path made of whole segments, from the first segment to the full path."""
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(
        F.sequence(F.lit(1), F.size(segs)),
        lambda k: F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, k), "/")),
    )


def in_subtree(path: Column, root: Column) -> Column:
    """True when ``path`` equals ``root`` or lies below it (prefix on a '/' boundary)."""
    return (path == root) | path.startswith(F.concat(root, F.lit("/")))
