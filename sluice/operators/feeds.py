"""Message feeds: encoding tables as JSON messages in numbered batches,
describing the batches, and decoding messages back into typed rows with a
quarantine for the ones that cannot be decoded.

Sales messages are one JSON object each; tick messages pack up to ten
records into one JSON array (a bare object is read as a one-record array).
Field values of the wrong JSON type become null for that field only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import SECONDS_LAYOUT, parse_time
from sluice.operators.numbering import batch_of, number_rows

SALES_FIELDS = "timestamp string, user_id int, product_id int, quantity int, price double"
# Tick records are parsed with each field as VARIANT, so a field's JSON type
# can be checked before it is typed (a number in ``company`` gives null).
TICK_RECORDS = "array<struct<timestamp:variant, company:variant, close:variant, volume:variant, seq:variant>>"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _json_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _json_number(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike(_NUMERIC), F.try_variant_get(v, "$", "double"))


def _json_integer(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).isin(*_INTEGRAL), F.try_variant_get(v, "$", "bigint"))
BATCH_SIZE = 10

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_json(*cols: str | Column) -> Column:
    """One JSON object of the given columns; nulls are kept as JSON null."""
    return F.to_json(F.struct(*cols), _JSON_OPTIONS)


def number_for_replay(df: DataFrame, ts: Column | str, tie: str, name: str = "record_no") -> DataFrame:
    """Rows numbered 1..N by ``ts`` ascending (nulls last), ties by ``tie``,
    with their batch of BATCH_SIZE records. ``ts`` is a column's name or an
    expression; an expression's value is staged with the rows."""
    time = ts if isinstance(ts, str) else "_replay_ts"
    keyed = df if isinstance(ts, str) else df.withColumn(time, ts)
    numbered = number_rows(keyed, [F.col(time).asc_nulls_last(), F.col(tie).asc()], name)
    return numbered.drop("_replay_ts").withColumn("batch_no", batch_of(name, BATCH_SIZE))


def sales_messages(purchases: DataFrame) -> DataFrame:
    """The purchase export as sales messages: one JSON object per record,
    records in time order (unparseable times last, ties by line number)."""
    numbered = number_for_replay(purchases, parse_time("timestamp"), "line_no")
    return numbered.select(
        "record_no",
        "batch_no",
        "line_no",
        encode_json("timestamp", "user_id", "product_id", "quantity", "price").alias("value"),
    )


def tick_batches(prepared: DataFrame) -> DataFrame:
    """Prepared ticks as packed messages: batches of ten consecutive records
    in time order, each one JSON array. A batch gathers at most ten rows, so
    the grouping is bounded whatever the data size. Only the columns of a message
    are sorted and staged."""
    sent = prepared.select("timestamp", "company", "close", "volume", "seq")
    numbered = number_for_replay(sent, "timestamp", "seq")
    record = F.struct(
        F.date_format("timestamp", SECONDS_LAYOUT).alias("timestamp"),
        "company", "close", "volume", "seq",
    )
    grouped = numbered.groupBy("batch_no").agg(
        F.sort_array(F.collect_list(F.struct(F.col("record_no"), record.alias("r")))).alias("_items")
    )
    return grouped.select(
        "batch_no",
        F.to_json(F.transform("_items", lambda x: x["r"]), _JSON_OPTIONS).alias("value"),
    )


def manifest_for(records: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """The manifest of replaying ``records`` in batches of ``size``: it
    depends only on the record count N, so it is one count (column-pruned
    scan) and a distributed range of ceil(N / size) batches - no sort of the
    records themselves."""
    spark = records.sparkSession
    total = records.count()
    batches = -(-total // size)
    first = F.col("id") * size + 1
    count = F.least(F.lit(size).cast("bigint"), F.lit(total).cast("bigint") - F.col("id") * size)
    return spark.range(0, batches).select(
        F.col("id").alias("batch_no"),
        count.alias("record_count"),
        first.alias("first_record"),
        (first + count - 1).alias("last_record"),
        (first + count - 1).alias("running_total"),
        F.lit(total).cast("bigint").alias("total_records"),
    )


def batch_manifest(numbered: DataFrame, record_col: str = "record_no") -> DataFrame:
    """Per batch of already numbered records: size, first and last record
    number, running total and the overall total, from the numbering itself
    (use it to audit a published feed). The total is a one-row aggregate,
    broadcast to every batch."""
    per_batch = numbered.groupBy("batch_no").agg(F.count(F.lit(1)).alias("record_count"))
    total = numbered.agg(F.count(F.lit(1)).alias("total_records"))
    first = F.col("batch_no") * BATCH_SIZE + 1
    return per_batch.crossJoin(F.broadcast(total)).select(
        "batch_no",
        "record_count",
        first.alias("first_record"),
        (first + F.col("record_count") - 1).alias("last_record"),
        (first + F.col("record_count") - 1).alias("running_total"),
        "total_records",
    )


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _strip_end(value: Column) -> Column:
    return F.regexp_replace(value, r"\s+\z", "")


def _is_one_value(value: Column) -> Column:
    """Exactly one complete JSON value. Spark's parser stops after the first one, so
    the text is also read as the only element of an array and the only field of an
    object: anything behind the value breaks one of the two."""
    element = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<variant>", _STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "map<string, variant>", _STRICT_JSON)
    return (F.size(element) == 1) & (F.size(field) == 1)


def is_json_object(value: Column) -> Column:
    """One complete JSON object and nothing but white space behind it."""
    return F.json_object_keys(value).isNotNull() & _strip_end(value).endswith("}") & _is_one_value(value)


def decode_sales(feed: DataFrame) -> DataFrame:
    """Sales messages that are one complete JSON object, as typed rows with
    the event time parsed exactly (else null)."""
    parsed = F.from_json("value", SALES_FIELDS, _STRICT_JSON)
    return feed.filter(is_json_object(F.col("value"))).select(
        parse_time(parsed["timestamp"]).alias("event_time"),
        parsed["user_id"].alias("user_id"),
        parsed["product_id"].alias("product_id"),
        parsed["quantity"].alias("quantity"),
        parsed["price"].alias("price"),
        "created_at",
    )


def sales_rejects(feed: DataFrame) -> DataFrame:
    """Sales messages that are not one complete JSON object."""
    ok = is_json_object(F.col("value"))
    reason = (
        F.when(F.try_parse_json("value").isNull(), "not valid JSON (cut short or plain text)")
        .when(F.json_object_keys("value").isNotNull(), "text behind the JSON object")
        .otherwise("JSON value that is not an object")
    )
    return feed.filter(~F.coalesce(ok, F.lit(False))).select("value", "created_at", reason.alias("reason"))


def _tick_records(value: Column) -> Column:
    """The message's records, typed, that carry an integer seq; null for a
    value that is not a JSON array or object."""
    shaped = _strip_end(value).endswith("]") | _strip_end(value).endswith("}")
    parsed = F.from_json(value, TICK_RECORDS, _STRICT_JSON)
    typed = F.transform(
        parsed,
        lambda r: F.struct(
            _json_string(r["timestamp"]).alias("timestamp"),
            _json_string(r["company"]).alias("company"),
            _json_number(r["close"]).alias("close"),
            _json_number(r["volume"]).alias("volume"),
            _json_integer(r["seq"]).alias("seq"),
        ),
    )
    return F.when(shaped & _is_one_value(value), F.filter(typed, lambda r: r["seq"].isNotNull()))


def has_records(records: Column) -> Column:
    return F.coalesce(F.size(records) > 0, F.lit(False))


def has_tick_records(value: Column) -> Column:
    """Whether a tick message yields any record."""
    return has_records(_tick_records(value))


def parse_ticks(feed: DataFrame) -> DataFrame:
    """``records``, the typed records of each tick message, and ``created_at``."""
    return feed.select(_tick_records(F.col("value")).alias("records"), "created_at")


def decode_ticks(feed: DataFrame) -> DataFrame:
    """One typed row per record with a seq, from packed arrays and bare
    objects alike; ``company`` comes from the key 'company' only."""
    return tick_rows(parse_ticks(feed))


def tick_rows(parsed: DataFrame) -> DataFrame:
    """One row per record of the messages that ``parse_ticks`` has read."""
    records = parsed.select(F.explode("records").alias("r"), F.col("created_at").alias("msg_created_at"))
    return records.select(
        F.col("r.seq").alias("seq"),
        F.col("r.company").alias("company"),
        parse_time(F.col("r.timestamp")).alias("timestamp"),
        F.col("r.close").alias("close"),
        F.col("r.volume").alias("volume"),
        "msg_created_at",
    )


def tick_rejects(feed: DataFrame) -> DataFrame:
    """Tick messages that yield no record."""
    records = _tick_records(F.col("value"))
    reason = (
        F.when(records.isNull(), "not a JSON array or object (cut short, noise or empty)")
        .otherwise("no record with a seq")
    )
    return feed.filter(~has_tick_records(F.col("value"))).select("value", "created_at", reason.alias("reason"))


def sliding_counts(events: DataFrame, ts: str = "event_time", size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Events per epoch-aligned, half-open window of ``size`` starting every
    ``slide``; each event counts in every window containing it."""
    return (
        events.filter(F.col(ts).isNotNull())
        .groupBy(F.window(ts, size, slide))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "record_count",
        )
    )


def daily_revenue(feed: DataFrame) -> DataFrame:
    """Sales, units and revenue per day and product. A message delivered again, equal in
    value and creation time, counts once; sales with a missing figure are left out."""
    figures = ["event_time", "product_id", "quantity", "price"]
    sales = decode_sales(feed.select("value", "created_at").distinct()).dropna(subset=figures)
    return sales.groupBy(F.to_date("event_time").alias("sale_date"), "product_id").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("revenue")
    )


def watermark_loss(events: DataFrame, delays: Sequence[int], size: int = 10, slide: int = 5) -> DataFrame:
    """What each watermark delay, in seconds, would lose from the window counts.

    An event's front is the highest event time among events created before it. It is
    found for each moment of creation: the highest of all earlier minutes, one row for
    each, and the highest of earlier moments in the same minute. Events are counted by
    moment and last window first, so a feed created all at once is no single task's work.
    """
    last_end = F.floor(F.unix_seconds("event_time") / slide) * slide + size
    timed = events.where("event_time is not null").select(
        "event_time", F.unix_micros("created_at").alias("made"), last_end.alias("last_end")
    )
    moments = timed.groupBy("made").agg(F.max("event_time").alias("highest"))
    moments = moments.withColumn("minute", F.floor(F.col("made") / 60_000_000))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.max("highest").alias("highest"))
    minutes = minutes.select("minute", F.max("highest").over(earlier.orderBy("minute")).alias("earlier"))
    own = F.max("highest").over(earlier.partitionBy("minute").orderBy("made"))
    fronts = moments.withColumn("own", own).join(minutes, "minute")
    fronts = fronts.select("made", F.unix_micros(F.greatest("own", "earlier")).alias("front"))
    counted = timed.groupBy("made", "last_end").agg(F.count("*").alias("n"))
    behind = F.floor((F.col("front") - F.col("last_end") * 1_000_000) / 1_000_000)
    lag = counted.join(fronts, "made").select("n", behind.alias("lag"))

    def total(n: Column) -> Column:
        return F.coalesce(F.sum(n), F.lit(0).cast("long"))

    def lost(delay: int) -> Column:
        """Windows that close, with the delay, at or before the front."""
        closed = [(F.col("lag") >= delay - i * slide).cast("long") for i in range(size // slide)]
        return reduce(Column.__add__, closed)

    rows = [
        F.struct(
            F.lit(delay).cast("long").alias("delay_seconds"),
            total(F.col("n")).alias("events"),
            total(F.when(F.col("lag") >= delay, F.col("n"))).alias("late_events"),
            total(lost(delay) * F.col("n")).alias("lost_counts"),
        )
        for delay in delays
    ]
    share = F.try_divide(F.lit(100.0) * F.col("lost_counts"), F.col("events") * (size // slide))
    return lag.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).withColumn("lost_percent", share)
