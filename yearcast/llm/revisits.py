"""Resolving not-modified revisits in web archives.

A crawler that asks for a page again may be told that it has not changed; the
archive then holds a revisit record without a body.  Each revisit is resolved
by an as-of join on the canonical URL: it refers to the latest full response
captured before it.  The response counts only if the validators that the
revisit carries agree with it.  Its headers are then brought up to date with
those that a not-modified answer may change.

The join orders all captures by URL and time over many tasks, looks back
within each task's range and carries the last response of earlier ranges
forward, so one URL with a large share of the captures is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a revisit leaves them as they are.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
FULL, NOT_MODIFIED = 200, 304


def canonical_url(url: Column) -> Column:
    """URL without fragment and default port, its scheme and host in lower case, with a path.

    A user name and password before the host keep their case.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    parts = "^([A-Za-z][A-Za-z0-9+.-]*://)([^/?]*@)?([^/?]*)"
    scheme, user, host = (F.regexp_extract(bare, parts, i) for i in (1, 2, 3))
    origin = F.concat(F.lower(scheme), user, F.lower(host))
    rest = F.substring(bare, F.length(origin) + 1, F.length(bare))
    origin = F.regexp_replace(F.regexp_replace(origin, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    return F.concat(origin, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def header(headers: Column, name: str) -> Column:
    """First value of a header, whatever its case; null if it is missing."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers with those that the revisit may renew replaced by its own."""
    none = F.array().cast("array<struct<name: string, value: string>>")
    stored, fresh = F.coalesce(stored, none), F.coalesce(fresh, none)
    renewed = F.filter(fresh, lambda h: ~F.coalesce(F.lower(h["name"]), F.lit("")).isin(*FIXED_HEADERS))
    names = F.transform(renewed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), renewed)


def _latest_full_before(captures: DataFrame) -> DataFrame:
    """(record_id, refers_to) of each revisit with an earlier full response."""
    full = F.when(F.col("status") == FULL, F.struct("at", "record_id"))
    placed = (
        captures.where("url is not null and captured_at is not null")
        .select("record_id", "url", "status", F.unix_micros("captured_at").alias("at"))
        .where(F.col("status").isin(FULL, NOT_MODIFIED))
        .repartitionByRange("url", "at")
        .select("*", F.spark_partition_id().alias("part"), full.alias("full"))
        .checkpoint()
    )
    earlier = Window.partitionBy("url", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    here = placed.select("record_id", "url", "part", "status", F.max("full").over(earlier).alias("near"))
    # One row per URL and range that holds it: as many per URL as there are tasks at most.
    before = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("url", "part").agg(F.max("full").alias("full")).select("url", "part", F.max("full").over(before).alias("far"))
    return (
        here.where(F.col("status") == NOT_MODIFIED)
        .join(carried.where("far is not null"), ["url", "part"], "left")
        .select("record_id", F.coalesce("near", "far")["record_id"].alias("refers_to"))
        .where("refers_to is not null")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per not-modified capture: record_id, url, captured_at, outcome, refers_to, headers, body.

    ``captures`` has record_id (unique), url, captured_at, status, headers (an
    array of name and value) and body.  ``outcome`` is ``resolved``,
    ``changed`` when an entity tag, or without one a modification date, differs
    from that of the latest earlier response, or ``no response`` when there is
    none, or the URL or time is null.  Headers and body are those of the
    resolved page, otherwise the revisit's headers and null.  Of responses
    captured at the same instant the one with the largest record_id counts.
    Other columns are not read; an empty table gives an empty result.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status", "headers", "body")
    revisits = rows.where(F.col("status") == NOT_MODIFIED).drop("status", "body")
    stored = rows.where(F.col("status") == FULL).select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"), "body")
    found = revisits.join(_latest_full_before(rows), "record_id", "left").join(stored, "refers_to", "left")

    def differs(name: str) -> Column:
        fresh, old = header(F.col("headers"), name), header(F.col("stored"), name)
        return F.when(fresh.isNotNull(), ~F.regexp_replace(fresh, "^W/", "").eqNullSafe(F.regexp_replace(old, "^W/", "")))

    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    outcome = F.when(F.col("refers_to").isNull(), "no response").when(changed, "changed").otherwise("resolved")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        "refers_to",
        F.when(resolved, merged_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
