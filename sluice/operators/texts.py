"""Line counts and line splitting of stored text objects, and the messages
that storage notifications become.

Objects are rows ``(path, content)``: the whole text of one stored object,
where ``path`` is ``<bucket>/<object name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.lines import LINE_END, WIDE_LINE_END, count_lines, split_lines

# Prefix of the result objects the arrival job writes (and so skips).
RESULT_PREFIX = "results_"

# Report sentences: per stored object, and per arriving object.
LINE_REPORT = "The file has %d lines."
ARRIVAL_REPORT = "File %s contains %d lines"


def line_report(objects: DataFrame) -> DataFrame:
    """Lines per object (LF, CR or CRLF ends) and a sentence reporting it."""
    n = count_lines("content", LINE_END)
    return objects.select(
        "path",
        n.alias("line_count"),
        F.format_string(LINE_REPORT, n).alias("message"),
    )


def object_lines(objects: DataFrame) -> DataFrame:
    """One row per line: path, line_no from 1, the line without its end."""
    return objects.select("path", F.posexplode(split_lines("content", LINE_END)).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def bucket_of(path: str = "path"):
    return F.substring_index(F.col(path), "/", 1)


def name_of(path: str = "path"):
    return F.expr(f"substr({path}, instr({path}, '/') + 1)")


def arrival_reports(objects: DataFrame, prefix: str = RESULT_PREFIX) -> DataFrame:
    """For arriving objects: skip the job's own results (whole object name
    starting with ``prefix``), count lines with Unicode-aware ends, and name
    the result object ``<bucket>/<prefix><name>``."""
    name = name_of()
    n = count_lines("content", WIDE_LINE_END)
    return objects.filter(~name.startswith(prefix)).select(
        "path",
        n.alias("line_count"),
        F.concat(bucket_of(), F.lit("/" + prefix), name).alias("result_path"),
        F.format_string(ARRIVAL_REPORT, name, n).alias("message"),
    )


def notification_messages(events: DataFrame) -> DataFrame:
    """One queue message per storage event: the changed object's full path,
    exactly as given."""
    return events.select(
        "event_id", "event_type", F.concat(F.col("bucket"), F.lit("/"), F.col("name")).alias("message")
    )


def object_line_counts(objects: DataFrame) -> DataFrame:
    """``(path, line_count)`` per object: the narrow table lookups join to."""
    return objects.select("path", count_lines("content", LINE_END).alias("line_count"))


def resolve_notifications(messages: DataFrame, counted: DataFrame) -> DataFrame:
    """Look up each message's object (exact path match) in ``counted``
    (``object_line_counts``); a message naming no object gets a null count
    and status 'missing'.

    Objects are unique per path, so the left join keeps one row per message;
    it works with a streaming ``messages`` side and a static table.
    """
    found = counted.select("path", "line_count", F.lit(True).alias("_found"))
    joined = messages.join(found, "path", "left")
    hit = F.col("_found").isNotNull()
    return joined.select(
        "event_id",
        "path",
        F.when(hit, F.col("line_count")).alias("line_count"),
        F.when(hit, "ok").otherwise("missing").alias("status"),
    )


def audit_notifications(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Paths whose stored object and notifications disagree, with the time of the last one:
    ``unannounced`` if the object is newer than all of them, ``undeleted`` if the last
    one deleted it, ``missing`` if nothing is stored and nothing was deleted.

    Both sides have one row for each path when they are joined.
    """
    deletion = F.when(F.col("event_type") == "object.delete", F.col("updated"))
    announced = events.groupBy(F.concat_ws("/", "bucket", "name").alias("path")).agg(
        F.max("updated").alias("last_event"), F.max(deletion).alias("last_deletion")
    )
    both = announced.join(objects.select("path", F.col("updated").alias("stored")), "path", "full")
    deleted = F.coalesce(F.col("last_deletion") == F.col("last_event"), F.lit(False))
    stored = F.col("stored").isNotNull()
    status = (
        F.when(stored & (F.col("last_event").isNull() | (F.col("last_event") < F.col("stored"))), "unannounced")
        .when(stored & deleted, "undeleted")
        .when(~stored & ~deleted, "missing")
    )
    return both.select("path", status.alias("status"), "last_event").where("status is not null")
