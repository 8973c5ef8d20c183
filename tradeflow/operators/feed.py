"""Feed stage: landed feed frames to trade messages, with reasons for drops.

Every frame is parsed once (``frame_facts``); all later decisions read the
typed facts.  A frame is *in scope* when it is a JSON object whose ``type`` and
``symbol_id`` are JSON strings among the active subscription values; other
objects are dropped silently, as the market-data vendor would never have sent
them.  In-scope frames are published unless a rule rejects them, first match
wins:

* ``malformed_json``  NULL, empty or not one standard JSON object (any scope)
* ``not_trade_shaped`` no ``price`` key
* ``bad_field``       price or size missing, null or not numeric, or
  ``time_exchange`` missing or not a JSON string
* ``non_finite``      price or size NaN, infinite or beyond the double range

The time text is not checked here; the ingest stage does that.

Frames delivered twice under one ``seq`` are copies.  Outputs keyed by ``seq``
drop the copies after the wide frame text has been projected away, so the
shuffle carries a few narrow columns rather than raw frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import jsonfields as J
from tradeflow.functions.instants import instant_millis

FEED_STAGE = "feed"

MALFORMED_JSON = "malformed_json"
NOT_TRADE_SHAPED = "not_trade_shaped"
BAD_FIELD = "bad_field"
NON_FINITE = "non_finite"

# Class used by frame_type_counts for frames that are objects without a string type.
NO_TYPE = "(none)"
MALFORMED_CLASS = "malformed"

DATA_TYPE_KIND = "data_type"
SYMBOL_KIND = "symbol_id"


ALL_FACTS = (
    "is_object",
    "frame_type",
    "symbol_id",
    "has_symbol_key",
    "has_price_key",
    "time_exchange",
    "price",
    "size",
)
TRADE_ID = "uuid"

# The frame's member that each fact comes from.
MEMBER_OF_FACT = {
    "frame_type": "type",
    "symbol_id": "symbol_id",
    "has_symbol_key": "symbol_id",
    "has_price_key": "price",
    "time_exchange": "time_exchange",
    "price": "price",
    "size": "size",
    TRADE_ID: TRADE_ID,
}


def frame_facts(frames: DataFrame, wanted: Sequence[str] = ALL_FACTS) -> DataFrame:
    """Parse each frame once and expose the facts the feed rules need.

    Columns: the input columns, then those of ``wanted`` among is_object,
    frame_type (text if a JSON string), symbol_id (text if a JSON string),
    has_symbol_key, has_price_key, time_exchange (text if a JSON string),
    price and size (doubles or NULL), uuid (text if a JSON string; only on
    demand); with price and size also price_ok and size_ok (a JSON number or
    numeric string).  Facts not wanted are not computed.
    """
    members = list(dict.fromkeys(MEMBER_OF_FACT[n] for n in wanted if n in MEMBER_OF_FACT))
    parsed = J.with_members(frames, frames.columns, F.col("frame"), members)

    def text_if_string(name: str) -> Column:
        return F.when(J.kind_of(name) == J.STRING, J.scalar_text(J.value_of(name)))

    facts = {
        "is_object": lambda: F.col("is_object"),
        "frame_type": lambda: text_if_string("type"),
        "symbol_id": lambda: text_if_string("symbol_id"),
        "has_symbol_key": lambda: J.kind_of("symbol_id") != J.MISSING,
        "has_price_key": lambda: J.kind_of("price") != J.MISSING,
        "time_exchange": lambda: text_if_string("time_exchange"),
        "price": lambda: J.numeric_value(J.kind_of("price"), J.value_of("price")),
        "size": lambda: J.numeric_value(J.kind_of("size"), J.value_of("size")),
        TRADE_ID: lambda: text_if_string(TRADE_ID),
    }
    computed = J.evaluate_once(parsed, frames.columns, {n: fact() for n, fact in facts.items() if n in wanted})
    if "price" in wanted and "size" in wanted:
        computed = computed.withColumns(
            {"price_ok": F.col("price").isNotNull(), "size_ok": F.col("size").isNotNull()}
        )
    return computed


def active_values(subscriptions: DataFrame, kind: str) -> DataFrame:
    """Distinct values of active subscription entries of one kind (column ``value``).

    An entry listed twice, or listed once active and once inactive, counts once.
    """
    return (
        subscriptions.where(F.col("active") & (F.col("kind") == kind))
        .select("value")
        .distinct()
    )


def with_scope(facts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``in_scope``: an object whose type and symbol are subscribed, exactly.

    The subscription list is a small configuration table; the planner
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.  Matching is exact text equality.
    """
    types = active_values(subscriptions, DATA_TYPE_KIND).select(
        F.col("value").alias("_sub_type"), F.lit(True).alias("_type_ok")
    )
    symbols = active_values(subscriptions, SYMBOL_KIND).select(
        F.col("value").alias("_sub_symbol"), F.lit(True).alias("_symbol_ok")
    )
    joined = facts.join(types, facts["frame_type"] == types["_sub_type"], "left").join(
        symbols, facts["symbol_id"] == symbols["_sub_symbol"], "left"
    )
    in_scope = F.col("is_object") & F.coalesce(F.col("_type_ok"), F.lit(False)) & F.coalesce(
        F.col("_symbol_ok"), F.lit(False)
    )
    return joined.withColumn("in_scope", in_scope).drop("_sub_type", "_type_ok", "_sub_symbol", "_symbol_ok")


def feed_reason() -> Column:
    """Reject reason of a scoped frame, first match wins; NULL if published or out of scope."""
    finite = J.is_finite(F.col("price")) & J.is_finite(F.col("size"))
    return (
        F.when(~F.col("is_object"), F.lit(MALFORMED_JSON))
        .when(~F.col("in_scope"), F.lit(None).cast("string"))
        .when(~F.col("has_price_key"), F.lit(NOT_TRADE_SHAPED))
        .when(
            ~F.col("price_ok") | ~F.col("size_ok") | F.col("time_exchange").isNull(),
            F.lit(BAD_FIELD),
        )
        .when(~finite, F.lit(NON_FINITE))
    )


def classify_frames(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Facts, scope and outcome of every frame.

    Adds ``reason`` (NULL unless rejected) and ``published`` (in scope and
    not rejected).  Copies under one seq are still present.
    """
    scoped = with_scope(frame_facts(frames), subscriptions)
    return scoped.withColumn("reason", feed_reason()).withColumn(
        "published", F.col("in_scope") & F.col("reason").isNull()
    )


def subscribed_frames(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Frames that match an active data type and an active symbol, one per seq."""
    facts = frame_facts(frames, ("is_object", "frame_type", "symbol_id"))
    scoped = with_scope(facts, subscriptions)
    return scoped.where("in_scope").select("seq", "frame").dropDuplicates(["seq"])


def filter_subscription(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Alias of ``subscribed_frames``: keep frames of subscribed types and symbols."""
    return subscribed_frames(frames, subscriptions)


def published_trades(classified: DataFrame) -> DataFrame:
    """Trades of published frames: seq, assetId, price, timestamp (text), size.

    Copies under one seq collapse to one row.
    """
    return (
        classified.where("published")
        .select(
            "seq",
            F.col("symbol_id").alias("assetId"),
            "price",
            F.col("time_exchange").alias("timestamp"),
            "size",
        )
        .dropDuplicates(["seq"])
    )


def feed_rejects(classified: DataFrame) -> DataFrame:
    """One row per rejected seq: seq, stage, reason, raw frame text (NULL for a NULL frame)."""
    return (
        classified.where(F.col("reason").isNotNull())
        .select(
            "seq",
            F.lit(FEED_STAGE).alias("stage"),
            "reason",
            F.col("frame").alias("raw"),
        )
        .dropDuplicates(["seq"])
    )


def filter_trade_shaped(frames: DataFrame) -> DataFrame:
    """Frames that are JSON objects with both a ``symbol_id`` and a ``price`` key (even if null)."""
    facts = frame_facts(frames, ("has_symbol_key", "has_price_key"))
    return facts.where(F.col("has_symbol_key") & F.col("has_price_key")).select(*frames.columns)


def normalize_trades(frames: DataFrame) -> DataFrame:
    """Typed trades from every trade-shaped frame, without a subscription filter.

    A trade-shaped frame gives a row when symbol_id and time_exchange are JSON
    strings and price and size are numbers or numeric strings; NaN and infinity
    are kept here.  symbol_id becomes assetId, time_exchange becomes timestamp
    (verbatim text).  One row per seq.
    """
    facts = frame_facts(frames)
    keep = (
        F.col("has_symbol_key")
        & F.col("has_price_key")
        & F.col("symbol_id").isNotNull()
        & F.col("time_exchange").isNotNull()
        & F.col("price_ok")
        & F.col("size_ok")
    )
    return (
        facts.where(keep)
        .select(
            "seq",
            F.col("symbol_id").alias("assetId"),
            "price",
            F.col("time_exchange").alias("timestamp"),
            "size",
        )
        .dropDuplicates(["seq"])
    )


def frame_type_counts(frames: DataFrame) -> DataFrame:
    """Distinct seqs per frame class: the type text, ``(none)`` or ``malformed``."""
    facts = frame_facts(frames, ("is_object", "frame_type"))
    frame_class = (
        F.when(~F.col("is_object"), F.lit(MALFORMED_CLASS))
        .when(F.col("frame_type").isNotNull(), F.col("frame_type"))
        .otherwise(F.lit(NO_TYPE))
    )
    return (
        facts.select(frame_class.alias("frame_type"), "seq")
        .groupBy("frame_type")
        .agg(F.count_distinct("seq").alias("frames"))
    )


MILLIS_PER_HOUR = 3_600_000


def feed_gap_report(classified: DataFrame) -> DataFrame:
    """Per UTC hour of capture time: frames received, published, rejected and out of scope.

    Hours with few frames or a burst of rejects point at feed outages.  Copies
    under one seq count once: the narrow (seq, hour, outcome) rows are
    de-duplicated on seq before the per-hour counts, which combine partially.
    """
    hour_index = F.floor(F.unix_millis(F.col("received_at")) / F.lit(MILLIS_PER_HOUR))
    hour = (hour_index * F.lit(MILLIS_PER_HOUR)).cast("bigint")
    outcome = (
        F.when(F.col("published"), F.lit("published"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("out_of_scope"))
    )
    per_frame = classified.select("seq", hour.alias("hour_start_ms"), outcome.alias("outcome"))
    per_frame = per_frame.dropDuplicates(["seq"])
    return per_frame.groupBy("hour_start_ms").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("outcome") == "published", 1)).alias("published"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("outcome") == "out_of_scope", 1)).alias("out_of_scope"),
    )


def traded_volume(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per symbol: trades and size really traded on the feed, and rows and size that the trade table keeps.

    Counts published frames with a valid time.  Frames of one symbol and uuid
    are one trade sent again; a frame without a uuid is a trade of its own.
    The table keeps one row per symbol and time text.  In both cases the
    greatest seq gives the size.  A frame is parsed once and counts under both
    identities, which share one shuffle; a trade sent over and over is reduced
    before it.
    """
    facts = with_scope(frame_facts(frames, (*ALL_FACTS, TRADE_ID)), subscriptions)
    valid = F.col("in_scope") & feed_reason().isNull() & instant_millis(F.col("time_exchange")).isNotNull()
    trade = F.struct(
        F.lit(True).alias("traded"),
        F.col(TRADE_ID).alias("name"),
        F.when(F.col(TRADE_ID).isNull(), F.col("seq")).alias("own_seq"),
    )
    row = F.struct(F.lit(False).alias("traded"), F.col("time_exchange").alias("name"), F.lit(None).cast("bigint").alias("own_seq"))
    identities = facts.where(valid).select("symbol_id", "seq", "size", F.inline(F.array(trade, row)))
    counted = identities.groupBy("symbol_id", "traded", "name", "own_seq").agg(F.max_by("size", "seq").alias("size"))
    traded, stored = F.col("traded"), ~F.col("traded")
    return counted.groupBy("symbol_id").agg(
        F.count_if(traded).alias("trades"),
        F.sum(F.when(traded, F.col("size"))).alias("traded_size"),
        F.count_if(stored).alias("stored_rows"),
        F.sum(F.when(stored, F.col("size"))).alias("stored_size"),
    )


def subscription_coverage(classified: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per active subscribed symbol: in-scope frames seen, trades published, rows they store.

    ``stored_rows`` counts the distinct row keys of published trades whose time
    text is a valid instant, i.e. the current rows the ingest stage keeps for
    the symbol.  Symbols without any frame appear with zeros.  Copies under one
    seq count once; the per-symbol counts combine partially before their
    shuffle, and the subscribed symbols, a small configuration list, are
    joined last.
    """
    valid_time = instant_millis(F.col("time_exchange")).isNotNull()
    per_frame = (
        classified.where("in_scope")
        .select(
            "seq",
            "symbol_id",
            F.col("published"),
            F.when(F.col("published") & valid_time, F.col("time_exchange")).alias("stored_time"),
        )
        .dropDuplicates(["seq"])
    )
    counts = per_frame.groupBy("symbol_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("published"), 1)).alias("published"),
        F.count_distinct("stored_time").alias("stored_rows"),
    )
    symbols = active_values(subscriptions, SYMBOL_KIND).select(F.col("value").alias("symbol_id"))
    return symbols.join(counts, "symbol_id", "left").select(
        F.col("symbol_id").alias("symbol"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("frames", "published", "stored_rows")],
    )
