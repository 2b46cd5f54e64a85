"""Tool calls in chat logs: linked to their results, ordered, validated and written as JSON.

Calls and results are joined by identifier, so it does not matter how far apart or in
which order they were logged. Every message then gets a place after all it depends on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import stored

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}

SLICE_ROWS = 1024


def fault(value, schema: dict, where: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema (types, enum, required, properties, items)."""
    kinds = schema.get("type", list(KINDS))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = (isinstance(value, KINDS[k]) and (k in ("boolean",) or not isinstance(value, bool)) for k in kinds)
    if "type" in schema and not any(fits):
        return f"{where} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where} is not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{where}.{name} is missing"
        for name, own in value.items():
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{where}.{name} is not known"
            if name in known and (found := fault(own, known[name], f"{where}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        for i, own in enumerate(value):
            if found := fault(own, schema["items"], f"{where}[{i}]"):
                return found
    return None


def canonical(value) -> str:
    """JSON with sorted keys and no blanks, so equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def ordered(messages: DataFrame) -> DataFrame:
    """Adds ``place`` and ``depth``: sorted by them, each message follows the one it ``follows``.

    Pointers are doubled each round, so a chain of n messages takes log2(n) joins.
    Messages that have reached the start of their chain are not joined again.
    Messages that depend on themselves keep their own turn.
    """
    spark = messages.sparkSession
    links = stored(
        spark,
        messages.select(
            "message_id",
            F.col("follows").alias("next"),
            F.col("turn").alias("place"),
            F.col("follows").isNotNull().cast("long").alias("depth"),
        ),
        "order",
    )
    rounds = links.where("next is not null").count().bit_length() + 1
    while rounds and not links.where("next is not null").isEmpty():
        ahead = links.toDF("next", "after", "place_ahead", "depth_ahead")
        links = stored(
            spark,
            links.where("next is not null")
            .join(ahead, "next", "left")
            .select(
                "message_id",
                F.col("after").alias("next"),
                F.greatest("place", "place_ahead").alias("place"),
                (F.col("depth") + F.coalesce("depth_ahead", F.lit(0))).alias("depth"),
            )
            .unionByName(links.where("next is null")),
            "order",
        )
        rounds -= 1
    return messages.join(links.withColumnRenamed("next", "circle"), "message_id")


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link, order, validate and serialise the messages of tool-using chats.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, and for calls and results
    ``call_id``; calls also have ``tool``, ``arguments`` (JSON text) and ``after`` (the call
    whose result they use, or null). ``schemas`` maps tools to the schema of their arguments.

    One row per message: ``conv_id``, ``turn``, ``place``, ``depth``, ``status`` and ``line``
    (canonical JSON). Sorting by conversation, place, depth and turn puts every result after
    its call, and a call after the result it uses. Status is ``ok`` or says what is wrong: a
    call whose arguments break the schema or that got no result, a result without a call, or
    messages that wait for each other. Repeated messages stay; a result belongs to the
    earliest call of its identifier.
    """
    own = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "after")
    ids = F.xxhash64("conv_id", "turn", "role", "text", "call_id", "arguments")
    named = own.withColumn("message_id", F.concat_ws("-", F.col("conv_id"), F.col("turn"), ids))
    linked = named.where("call_id is not null and conv_id is not null")
    first = F.min(F.struct("turn", "message_id"))["message_id"]
    calls = linked.where("tool is not null").groupBy("conv_id", "call_id").agg(first.alias("call"))
    results = linked.where("tool is null").groupBy("conv_id", "call_id").agg(first.alias("result"))
    pairs = calls.join(results, ["conv_id", "call_id"], "full")
    wanted = F.when(F.col("tool").isNull(), F.col("call_id")).otherwise(F.col("after"))
    joined = (
        named.join(pairs.select("conv_id", "call_id", "call", F.col("result").alias("answer")), ["conv_id", "call_id"], "left")
        .withColumn("wanted", wanted)
        .join(pairs.select("conv_id", F.col("call_id").alias("wanted"), "result"), ["conv_id", "wanted"], "left")
        .withColumn("follows", F.when(F.col("tool").isNull(), F.col("call")).otherwise(F.col("result")))
    )
    unique = joined.dropDuplicates(["message_id"]).select("message_id", "follows", "turn")
    places = ordered(unique).select("message_id", "place", "depth", "circle")
    ready = joined.join(places, "message_id", "left").select(
        "conv_id",
        "turn",
        F.when(F.col("circle").isNull(), F.col("place")).otherwise(F.col("turn")).alias("place"),
        F.when(F.col("circle").isNull(), F.col("depth")).otherwise(0).alias("depth"),
        F.when(F.col("circle").isNotNull(), "waits for itself")
        .when(F.col("call_id").isNull(), "ok")
        .when(F.col("tool").isNull() & F.col("call").isNull(), "no call")
        .when(F.col("tool").isNotNull() & F.col("answer").isNull(), "no result")
        .otherwise("ok")
        .alias("status"),
        "role", "text", "call_id", "tool", "arguments",
    )
    schema = T.StructType([*ready.schema[:5], T.StructField("line", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                states, lines = [], []
                for row in part.select([4, 5, 6, 7, 8, 9]).to_pylist():
                    state, arguments = row.pop("status"), row.pop("arguments")
                    if row["tool"] is not None:
                        try:
                            row["arguments"] = json.loads(arguments or "{}")
                            wrong = fault(row["arguments"], schemas[row["tool"]]) if row["tool"] in schemas else "unknown tool"
                        except ValueError:
                            row["arguments"], wrong = arguments, "arguments are not JSON"
                        state = wrong or state
                    states.append(state)
                    lines.append(canonical({k: v for k, v in row.items() if v is not None}))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], pa.array(states, pa.string()), pa.array(lines, pa.string())], names=schema.names
                )

    return ready.mapInArrow(run, schema)
