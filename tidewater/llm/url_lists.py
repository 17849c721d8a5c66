"""URL filtering against lists that change over time.

A list is a log of dated entries: a domain is added for a reason, later perhaps
removed. Each entry holds until the domain's next one, which turns the log into
validity intervals. A capture is judged by the entries in force when it was fetched,
not by today's list.

The intervals are looked up once per distinct host, for the host and each of its
parent domains, and gathered into one short history per host; captures then join on
the host alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import persisted


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``entries`` (``domain``, ``listed_at``, ``action`` add or remove, ``reason``) as
    intervals ``domain``, ``valid_from``, ``valid_to`` (null: still in force), ``reason``.

    Entries without a domain or date are left out. Of a domain's entries with one date,
    a removal counts last, and the interval of the others is empty.
    """
    later = Window.partitionBy("domain").orderBy("valid_from", "removed", "reason")
    return (entries.select(F.lower(F.trim("domain")).alias("domain"), F.col("listed_at").alias("valid_from"),
                           (F.lower("action") == "remove").alias("removed"), "reason")
            .filter("domain is not null and valid_from is not null").distinct()
            .withColumn("valid_to", F.lead("valid_from").over(later))
            .filter("not coalesce(removed, false) and (valid_to is null or valid_to > valid_from)")
            .drop("removed"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str, url_col: str,
                   fetched_col: str) -> DataFrame:
    """One row per capture: ``id_col``, ``host``, ``fetched_at``, ``blocked``, and the
    ``domain``, ``reason`` and ``listed_at`` of the entry that blocks it.

    If the host and a parent domain are both listed, the longer name is reported. A
    capture without a readable host or without a time is not blocked.
    """
    host = F.rtrim(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit("."))
    rows = captures.select(F.col(id_col), host.alias("host"), F.col(fetched_col).alias("fetched_at"))
    names = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(names)),
                          lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    history = persisted(
        rows.select("host").filter("host is not null").distinct()
        .select("host", F.explode(parents).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .groupBy("host").agg(F.collect_list(F.struct(
            F.length("domain").alias("length"), "valid_from", "valid_to", "domain", "reason")).alias("listed")))
    in_force = F.filter("listed", lambda entry: (entry["valid_from"] <= F.col("fetched_at")) & (
        entry["valid_to"].isNull() | (F.col("fetched_at") < entry["valid_to"])))
    return (rows.join(history, "host", "left")
            .withColumn("entry", F.array_max(in_force))
            .select(id_col, "host", "fetched_at", F.col("entry").isNotNull().alias("blocked"), "entry.domain",
                    "entry.reason", F.col("entry.valid_from").alias("listed_at")))
