"""Matching signalling responses with the requests that they answer.

A response answers a request of the same procedure and sequence number between the same
two nodes, at most ``bound_ms`` before it. Messages are grouped by these keys and by a
time slot as long as the bound. Those that may match across slots are put into both, so
a pair of nodes that never stops talking is split over many small groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import epoch_ms, event_time, label_ms, window_end_ms
from ..schema import WINDOW_MS
from .rows import keep_where

REQUEST, RESPONSE = " Request", " Response"
ACCEPTED = "request accepted"
BOUND_MS = 10_000
_KEY = ["procedure", "sequence_number", "requester", "responder"]


def step_fields() -> list[Column]:
    """What names an exchange, from a message's fields: ``procedure`` (null for messages that
    are neither request nor response), ``sequence_number``, ``requester``, ``responder``; and
    ``is_response``."""
    kind = F.col("message_type")
    is_response = kind.endswith(RESPONSE)
    procedure = F.when(is_response, F.regexp_replace(kind, RESPONSE + r"\z", "")).when(kind.endswith(REQUEST), F.regexp_replace(kind, REQUEST + r"\z", ""))
    return [
        procedure.alias("procedure"),
        F.col("sequence_number"),
        F.when(is_response, F.col("dest_ip")).otherwise(F.col("source_ip")).alias("requester"),
        F.when(is_response, F.col("source_ip")).otherwise(F.col("dest_ip")).alias("responder"),
        is_response.alias("is_response"),
    ]


def signalling_steps(messages: DataFrame) -> DataFrame:
    """Requests and responses with a valid event time: ``arrival_seq, procedure,
    sequence_number, requester, responder, is_response, cause, ms``."""
    steps = messages.select("arrival_seq", *step_fields(), "cause", epoch_ms(event_time(F.col("timestamp"))).alias("ms"))
    return keep_where(steps, F.col("ms").isNotNull() & F.col("procedure").isNotNull())


def _slotted(steps: DataFrame, bound_ms: int, repeated: Column, offset: int) -> DataFrame:
    """``steps`` with their time ``slot``; ``repeated`` ones are also in the slot ``offset`` away."""
    slot = F.floor(F.col("ms") / bound_ms)
    return steps.withColumn("slot", F.explode(F.when(repeated, F.array(slot, slot + offset)).otherwise(F.array(slot))))


def answered_pairs(steps: DataFrame, bound_ms: int = BOUND_MS) -> DataFrame:
    """One row for each response that answers a request, with the latest such request (of
    equally late ones, that with the greatest ``arrival_seq``). A null in a key matches nothing."""
    keyed = _slotted(steps.dropna(subset=_KEY), bound_ms, ~F.col("is_response"), 1)
    # At equal times, requests come before responses.
    order = Window.partitionBy(*_KEY, "slot").orderBy("ms", "is_response", "arrival_seq").rowsBetween(Window.unboundedPreceding, 0)
    request = F.when(~F.col("is_response"), F.struct("arrival_seq", "ms"))
    latest = keyed.withColumn("request", F.last(request, ignorenulls=True).over(order))
    delay = F.col("ms") - F.col("request.ms")
    return latest.where(F.col("is_response") & (delay <= bound_ms)).select(
        F.col("arrival_seq").alias("response_seq"), F.col("request.arrival_seq").alias("request_seq"), *_KEY, "cause", delay.alias("delay_ms")
    )


def request_outcomes(steps: DataFrame, bound_ms: int = BOUND_MS) -> DataFrame:
    """Every request: ``procedure``, ``ms``, ``delay_ms`` to its earliest response (null if none
    came in time) and ``accepted`` (whether any response in time accepts it)."""
    keyed = _slotted(steps, bound_ms, F.col("is_response"), -1)
    # Backwards in time, so that what follows a request has been seen when it is reached.
    order = Window.partitionBy(*_KEY, "slot").orderBy(F.desc("ms"), F.desc("is_response")).rowsBetween(Window.unboundedPreceding, 0)
    accepts = F.lower(F.trim("cause")) == ACCEPTED
    followed = keyed.select(
        "procedure",
        "ms",
        "is_response",
        reduce(Column.__and__, (F.col(c).isNotNull() for c in _KEY)).alias("named"),
        F.min(F.when(F.col("is_response"), F.col("ms"))).over(order).alias("response_ms"),
        F.min(F.when(F.col("is_response") & accepts, F.col("ms"))).over(order).alias("accepted_ms"),
    )
    named = F.col("named")
    delay = F.col("response_ms") - F.col("ms")
    accepted = F.coalesce(named & (F.col("accepted_ms") - F.col("ms") <= bound_ms), F.lit(False))
    return followed.where(~F.col("is_response")).select("procedure", "ms", F.when(named & (delay <= bound_ms), delay).alias("delay_ms"), accepted.alias("accepted"))


def service_report(outcomes: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Requests, answered and accepted ones, and the 95th percentile of delays, per
    window and procedure.

    Requests are first counted by delay. A window and procedure then has at most one row
    for each millisecond of the time bound, whatever its traffic.
    """
    group = ["end_ms", "procedure"]
    by_delay = outcomes.groupBy(window_end_ms(F.col("ms"), width_ms).alias("end_ms"), "procedure", "delay_ms").agg(
        F.count("*").alias("n"), F.count_if("accepted").alias("accepted")
    )
    answered = F.when(F.col("delay_ms").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy(*group)
    summed = by_delay.withColumn("answered", answered).withColumn("upto", F.sum("answered").over(whole.orderBy("delay_ms"))).withColumn("all", F.sum("answered").over(whole))
    return summed.groupBy(*group).agg(
        F.sum("n").alias("requests"),
        F.sum("answered").alias("answered"),
        F.sum("accepted").alias("accepted"),
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * 95, F.col("delay_ms"))).alias("p95_delay_ms"),
    ).select(label_ms(F.col("end_ms")).alias("window"), "procedure", "requests", "answered", "accepted", "p95_delay_ms")
