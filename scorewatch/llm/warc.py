"""Resolution of "not modified" revisits in web archives.

A crawler that gets status 304 stores no page, only headers.  Such a revisit is joined as of its
time to the latest earlier full response for the same canonical URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import stored

# Header fields that a 304 response must not change in a stored response: they describe the stored
# body or a single connection (RFC 9111, section 3.2, and RFC 9110, section 7.6.1).
NOT_MERGED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One spelling of a URL: no scheme, ``www.``, default port, fragment or final slash; the host
    in lower case and the query's parameters in order."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i)https?://(www\d*\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the last value."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    last = lambda name: F.element_at(F.filter(F.map_entries(headers), lambda e: F.lower(e.key) == name), -1).value
    return F.coalesce(F.map_from_arrays(names, F.transform(names, last)), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame, block: str = "day") -> DataFrame:
    """Each revisit with the response it stands for: ``record_id``, ``url_key``, ``status``,
    ``response_id`` and ``headers``.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``is_revisit`` and ``headers``.  Of
    captures at the same time the one with the smaller id is earlier.  ``status`` is ``resolved`` if
    the entity tags agree (weakly) or, where one of the two has none, the modification dates do; else
    ``no earlier response``, ``no validator`` or ``validator differs``.  A resolved revisit has the
    response's headers, updated by its own where a 304 may do so; others keep their own.  Rows
    without a URL or time have no earlier response.  An empty table gives no rows.

    A URL that is captured very often is split into time blocks (``block`` is a unit of
    ``date_trunc``).  Only the last response of each block passes on to later ones.
    """
    when = F.struct("captured_at", "record_id")
    response = F.struct(F.col("record_id").alias("id"), F.col("headers").alias("headers"))
    rows = stored(
        captures.select(
            "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at",
            F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"), lower_names(F.col("headers")).alias("headers"),
        ).withColumn("block", F.date_trunc(block, "captured_at"))
    )
    # Rows without a URL or time can't meet a response, and would all share one window.
    can_meet = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    placed, unplaced = rows.where(can_meet), rows.where(~can_meet & F.col("is_revisit"))
    full = F.when(~F.col("is_revisit"), response)
    inside = Window.partitionBy("url_key", "block").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = placed.withColumn("found", F.last(full, ignorenulls=True).over(inside)).where("is_revisit")

    blocks = placed.groupBy("url_key", "block").agg(F.max_by(full, F.when(~F.col("is_revisit"), when)).alias("last"))
    across = Window.partitionBy("url_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(blocks.withColumn("carried", F.last("last", ignorenulls=True).over(across)).select("url_key", "block", "carried"))
    known = seen.join(carried, ["url_key", "block"], "left").withColumn("found", F.coalesce("found", "carried")).drop("carried")
    known = known.unionByName(unplaced, allowMissingColumns=True)

    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    own, theirs = F.col("headers"), F.col("found.headers")
    same = F.coalesce(tag(own) == tag(theirs), own["last-modified"] == theirs["last-modified"])
    status = (
        F.when(F.col("found").isNull(), "no earlier response")
        .when(same.isNull(), "no validator").when(same, "resolved").otherwise("validator differs")
    )
    update = F.map_filter(own, lambda name, _: ~name.isin(*NOT_MERGED))
    merged = F.map_concat(F.map_filter(theirs, lambda name, _: ~F.map_contains_key(update, name)), update)
    resolved = F.col("status") == "resolved"
    return known.withColumn("status", status).select(
        "record_id", "url_key", "status", F.when(resolved, F.col("found.id")).alias("response_id"),
        F.when(resolved, merged).otherwise(own).alias("headers"),
    )
