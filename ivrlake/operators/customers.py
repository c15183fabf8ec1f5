"""The customer behind each call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivrlake.functions.columns import UNKNOWN
from ivrlake.operators.skew import hot_threshold

FROM_CALL, FROM_NUMBER = "call", "number"


def resolve_call_customers(calls: DataFrame, steps: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Name a customer document for each call, if need be from other calls of its number.

    A call takes the document of its own steps that sorts first (``source`` is call). Without
    one it takes the document that most such calls of the same number took, of
    equally frequent ones the first (``source`` is number). Else both columns are NULL.

    Numbers with more than ``hot_rows`` waiting calls, such as a monitoring line, would
    fill one task of the join. There are at most as many as that limit fits into the calls, so
    their documents are broadcast; only the calls of other numbers are shuffled, and calls
    that need no document are spread by their id.
    """
    limit = hot_threshold(calls.sparkSession, hot_rows)
    known = F.when(F.col("phone_number") != UNKNOWN, F.col("phone_number"))
    numbers = calls.where("ivr_id is not null").groupBy("ivr_id").agg(F.min(known).alias("number"))
    own = steps.where(F.col("document_identification") != UNKNOWN).groupBy("ivr_id").agg(F.min("document_identification").alias("own"))
    each = numbers.join(own, "ivr_id", "left")

    votes = each.where("number is not null").groupBy("number", "own").agg(F.count("*").alias("calls"))
    # The largest count first, then the first document: negative counts sort that way.
    pick = F.min(F.when(F.col("own").isNotNull(), F.struct((-F.col("calls")).alias("votes"), "own")))
    waiting = F.sum(F.when(F.col("own").isNull(), F.col("calls")))
    usual = votes.groupBy("number").agg(pick.alias("pick"), waiting.alias("waiting")).where("pick is not null and waiting > 0").select(
        "number", F.col("pick.own").alias("usual"), "waiting"
    )
    busy = usual.where(F.col("waiting") > limit).select("number", F.col("usual").alias("of_busy"))
    others = usual.where(F.col("waiting") <= limit).select(F.col("number").alias("key"), "usual")

    first = each.join(F.broadcast(busy), "number", "left")
    wants = F.col("own").isNull() & F.col("of_busy").isNull() & F.col("number").isNotNull()
    # No number starts with a zero character, so the other calls match nothing wherever they go.
    key = F.when(wants, F.col("number")).otherwise(F.concat(F.lit("\0"), F.col("ivr_id").cast("string")))
    found = first.withColumn("key", key).join(others, "key", "left")
    by_number = F.coalesce("of_busy", "usual")
    return found.select(
        "ivr_id", F.coalesce("own", by_number).alias("document_identification"),
        F.when(F.col("own").isNotNull(), FROM_CALL).when(by_number.isNotNull(), FROM_NUMBER).alias("source"),
    )
