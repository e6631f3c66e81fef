"""Clean a mixed stream of raw forum messages and route them by record kind."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, from_json, struct, when

from emberline.forum.records import (
    ALL_FIELDS,
    RECORD_KINDS,
    decode,
    build_clean_schema,
    tidy,
)
from emberline.functions.columns import first_match, or_default, map_values
from emberline.functions.payloads import json_encode
from emberline.streaming.brokers import ARRIVAL_ORDER, to_outgoing_messages

REJECTED_TOPIC = "rejected"


def _with_route(decoded: DataFrame) -> DataFrame:
    routes = {kind.content_type: kind.processed_topic for kind in RECORD_KINDS}
    return decoded.withColumn(
        "route", map_values("content_type", routes, REJECTED_TOPIC)
    )


def clean_and_route(messages: DataFrame) -> DataFrame:
    """Parse each raw message once and route it to its kind's processed topic as cleaned JSON keyed by id.

    Messages that are not JSON objects or have an unknown kind go unchanged to the dead-letter topic ``rejected``.
    The headers carry the source ``topic`` and any ``reject_reason``.
    """
    cleaned = tidy(_with_route(decode(messages, ALL_FIELDS)), ALL_FIELDS)
    is_rejected = col("route") == REJECTED_TOPIC
    reject_reason = first_match(
        {"undecodable": ~col("is_object"), "unknown_kind": is_rejected}
    )
    encoded_payloads = (
        when(
            col("content_type") == kind.content_type, json_encode(struct(*kind.fields))
        )
        for kind in RECORD_KINDS
    )
    return to_outgoing_messages(
        cleaned.withColumn("reject_reason", reject_reason),
        topic=col("route"),
        key=when(~is_rejected, or_default("id", "")),
        payload=coalesce(*encoded_payloads, "payload"),
        headers=["topic", "reject_reason"],
    )


def count_processing_outcomes(messages: DataFrame) -> DataFrame:
    """Count ``processed`` messages and ``errors`` per raw topic."""
    is_rejected = col("route") == REJECTED_TOPIC
    return (
        _with_route(decode(messages, []))
        .groupBy("topic")
        .agg(
            count_if(~is_rejected).alias("processed"),
            count_if(is_rejected).alias("errors"),
        )
    )


def parse_typed_records(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse well-typed messages, such as processed ones. Skips cleaning to avoid decoding entities twice."""
    record = from_json(col("payload").cast("string"), build_clean_schema(fields))
    return messages.withColumn("record", record).select(
        *ARRIVAL_ORDER, "msg_key", "headers", "record.*"
    )
