"""URL filters: block and allow lists as they stood when each page was fetched.

Lists change: entries are added, removed and added again. The dated changes of an
entry become validity intervals, and a capture is judged by the intervals that
hold its fetch time. An entry names a host, with all hosts below it, or a URL
prefix that ends with a whole part of the path or query or with a separator.

Intervals are cut at the borders of fixed periods, so the join is on equal
entry and period. A capture meets only the few intervals of its own period, and
the captures of a busy host are spread over periods and, by a salt, over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 30
SALTS = 16


def intervals(changes: DataFrame) -> DataFrame:
    """``list, action, pattern, valid_from, valid_to`` from dated changes.

    ``changes`` has ``list``, ``action`` (``block`` or ``allow``), ``pattern``,
    ``change`` (``add`` or ``remove``) and ``changed_at``. An entry holds from
    its addition until the next change, whose time is excluded; the last one
    has a NULL ``valid_to``. Of changes at the same time the removal counts.
    Patterns are returned in the form of :func:`plain_url`. Changes without a
    pattern or time are ignored.
    """
    changes = changes.where("pattern IS NOT NULL AND changed_at IS NOT NULL").groupBy("list", "action", plain_url(F.col("pattern")).alias("pattern"), "changed_at").agg(F.max("change").alias("change"))
    order = Window.partitionBy("list", "action", "pattern").orderBy("changed_at")
    spans = changes.withColumn("valid_to", F.lead("changed_at").over(order)).where("change = 'add'")
    return spans.select("list", "action", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / (86400 * PERIOD_DAYS))


def plain_url(url: Column) -> Column:
    """A URL or list entry in lower case, without scheme, user, port and fragment."""
    plain = F.lower(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?", ""))
    plain = F.regexp_replace(F.regexp_replace(plain, r"(?s)#.*", ""), r"^([^/?]*?):[0-9]*(?=[/?]|$)", "$1")
    return F.regexp_replace(plain, r"^([^/?]*)\?", "$1/?")


def url_keys(url: Column) -> Column:
    """Everything that an entry may name in a URL: its host and the hosts above it, and the prefixes that end before or after a separator."""
    plain = plain_url(url)
    host = F.regexp_extract(plain, r"^([^/]*)", 1)
    rest = F.substring(plain, F.length(host) + 1, F.length(plain))
    rest = F.when(rest == "", "/").otherwise(rest)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract_all(F.regexp_extract(rest, r"(?s)^([^?]*)", 1), F.lit("/|[^/]+"), F.lit(0))
    query = F.regexp_extract_all(F.regexp_extract(rest, r"(?s)^[^?]*(.*)", 1), F.lit("[?&=]|[^?&=]+"), F.lit(0))
    parts = F.concat(path, query)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(host, F.array_join(F.slice(parts, 1, i), "")))
    return F.array_distinct(F.filter(F.concat(hosts, F.when(host != "", prefixes).otherwise(F.array().cast("array<string>"))), lambda k: k != ""))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Each row of ``captures`` as the struct ``capture``, with the entries active at its fetch time.

    ``captures`` needs ``url`` and ``fetched_at``. Adds ``blocked_by`` and
    ``allowed_by``, sorted lists of ``list:pattern``, and ``kept``: true unless
    an entry blocks the URL and none allows it. All rows are returned; a row
    without URL or time matches no entry and is kept.
    """
    rows = captures.select(F.struct(*[F.col(f"`{c}`") for c in captures.columns]).alias("capture"), F.col("url").alias("url"), F.col("fetched_at").alias("fetched_at"))
    latest = captures.agg(F.max("fetched_at").alias("latest"))
    held = intervals(changes).join(F.broadcast(latest), F.col("valid_from") <= F.col("latest"))
    periods = F.sequence(_period(F.col("valid_from")), F.greatest(_period(F.col("valid_from")), _period(F.least(F.coalesce("valid_to", "latest"), F.col("latest")))))
    held = held.select("list", "action", "pattern", "valid_from", "valid_to", F.explode(periods).alias("period"))
    held = held.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    visits = rows.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    visits = visits.withColumn("salt", F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SALTS)).cast("int")).withColumn("period", _period(F.col("fetched_at")))
    visits = visits.withColumn("pattern", F.explode(url_keys(F.col("url"))))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    matches = visits.join(held, ["pattern", "period", "salt"]).where(active)
    name = F.concat_ws(":", "list", "pattern")
    found = matches.groupBy("url", "fetched_at").agg(*[F.array_sort(F.collect_set(F.when(F.col("action") == a, name))).alias(f"{a}ed_by") for a in ("block", "allow")])
    empty = F.array().cast("array<string>")
    judged = rows.join(found, ["url", "fetched_at"], "left").select("capture", *[F.coalesce(c, empty).alias(c) for c in ("blocked_by", "allowed_by")])
    return judged.withColumn("kept", (F.size("blocked_by") == 0) | (F.size("allowed_by") > 0))
