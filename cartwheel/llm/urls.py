"""URL filter lists over time, with DataFrame operations only.

List entries are dated changes: a pattern joins a list or leaves it.  They become
validity intervals, and every capture of a page is judged by the entries that were
active when it was fetched, not by today's lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_until) from dated changes (list_name,
    pattern, changed_at, listed).  ``valid_until`` is null while an entry stands.  Of
    changes at the same time a removal counts; rows with a null in them are skipped.
    Patterns are compared in lower case, without a slash at the end."""
    pattern = F.lower(F.regexp_replace("pattern", "/+$", ""))
    dated = changes.where("list_name is not null and pattern is not null and changed_at is not null and listed is not null")
    dated = dated.groupBy("list_name", pattern.alias("pattern"), "changed_at").agg(F.min("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("list_name", "pattern").orderBy("changed_at"))
    return dated.withColumn("valid_until", until).where("listed").select(
        "list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_until")


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host, the domains above it, and the host
    with each leading part of the path.  Empty for text that is no URL."""
    rest = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)", 0)
    part = lambda n: F.regexp_extract(rest, r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)", n)
    host, labels = part(1), F.split(part(1), r"\.")
    steps = F.filter(F.split(part(2), "/"), lambda step: step != "")
    above = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    below = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(above, below))).otherwise(F.array().cast("array<string>"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge each capture (page_id, url, fetched_at) by the entries active at its time.

    Returns one row per input row: page_id, url, fetched_at, blocked, and lists, the
    sorted names of the lists that cover it.  An entry holds from its date up to, not
    including, the date of its removal.  A null or malformed URL and a null time are
    covered by nothing; repeated rows stay; without captures there are no rows.
    """
    keys = ["page_id", "url", "fetched_at"]
    captures = captures.select(keys)
    entries = entry_intervals(changes)
    asked = captures.where("fetched_at is not null").select(*keys, F.explode(url_patterns(F.col("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    found = asked.join(entries, "pattern").where(active).groupBy(keys).agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    found = found.select("lists", *(F.col(key).alias(f"_{key}") for key in keys))
    joined = captures.join(found, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], "left")
    return joined.select(*keys, F.col("lists").isNotNull().alias("blocked"),
                         F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
