"""Chats with tool calls as training messages: calls linked to results, ordered, checked and serialised.

An assistant's turn may carry calls, and a tool's turn answers one by its identifier. Calls and results
are joined by conversation and identifier. An argument ``{"result_of": "<id>"}`` makes a call depend on
another call's result; every call gets the step in which it can run, one after the last call it depends
on. Arguments are checked against the tool's schema, and each message becomes canonical JSON: sorted
keys, no spaces, no escapes beyond those needed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bladewear.llm.storage import saved

_CALL = "array<struct<id:string,name:string,arguments:string>>"
_TURN = f"struct<content:string,tool_calls:{_CALL},tool_call_id:string>"
_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _is_kind(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _KINDS[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def value_problem(value: object, schema: Mapping, name: str) -> str | None:
    """What is wrong with a value, or None: its type, choices, bounds, and those of everything in it.

    The result of another call stands for any value.
    """
    if isinstance(value, dict) and set(value) == {"result_of"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return f"{name} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{name} is not one of the choices"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value <= schema.get("exclusiveMinimum", -math.inf):
            return f"{name} is too small"
        if value > schema.get("maximum", value) or value >= schema.get("exclusiveMaximum", math.inf):
            return f"{name} is too large"
    if isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
        return f"{name} has a wrong length"
    if isinstance(value, list):
        if not schema.get("minItems", 0) <= len(value) <= schema.get("maxItems", len(value)):
            return f"{name} has a wrong number of items"
        items = schema.get("items", {})
        return next((p for i, item in enumerate(value) if isinstance(items, dict) and (p := value_problem(item, items, f"{name}[{i}]"))), None)
    return object_problem(value, schema, f"{name}.") if isinstance(value, dict) else None


def object_problem(value: Mapping, schema: Mapping, prefix: str = "") -> str | None:
    """What is wrong with the members of an object: required and unknown names, then each value in order of name."""
    known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
    if missing := sorted(set(schema.get("required", [])) - set(value)):
        return f"missing {prefix}{missing[0]}"
    for name, member in sorted(value.items()):
        if name not in known and others is False:
            return f"unknown {prefix}{name}"
        rules = known.get(name, others if isinstance(others, dict) else {})
        if isinstance(rules, dict) and (problem := value_problem(member, rules, prefix + name)):
            return problem
    return None


def schema_problem(arguments: object, schema: Mapping | None) -> str | None:
    """What is wrong with a call's arguments, or None."""
    if schema is None:
        return "unknown tool"
    return object_problem(arguments, schema) if isinstance(arguments, dict) else "arguments are not an object"


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of the calls (conv_id, call_id, needs): 0 without needs, else one after the last need.

    Each round settles the calls whose needs are settled. A call in a circle, or that needs an unknown
    call, is never settled and gets no row.
    """
    needs = saved(calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct())
    settled = saved(calls.where(F.size("needs") == 0).select("conv_id", "call_id", F.lit(0).alias("step")).distinct())
    while True:
        known = needs.join(settled.select("conv_id", F.col("call_id").alias("need"), "step"), ["conv_id", "need"], "left")
        ready = (known.groupBy("conv_id", "call_id").agg(F.max("step").alias("last"), F.max(F.col("step").isNull()).alias("waits"))
                 .where("NOT waits").select("conv_id", "call_id", (F.col("last") + 1).alias("step"))
                 .join(settled, ["conv_id", "call_id"], "left_anti"))
        new = saved(ready)
        if not new.head(1):
            return settled
        settled = settled.unionByName(new)


def link_tool_calls(chats: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per message, call and result of the turns (conv_id, turn, role, text).

    A turn's text is plain, or JSON: an assistant's with ``content`` and ``tool_calls`` (id, name, and
    arguments as JSON text), a tool's with ``tool_call_id`` and ``content``. Returns conv_id, place, role,
    message and problem. ``place`` (turn, step, call, part) sorts a conversation so that every result
    follows its call and every call what it depends on. ``problem`` names what is wrong: an argument
    against its schema, a call without a result, a result without a call, a repeated identifier or a
    circle. Null texts are empty; repeated turns stay, in their place. Other columns are ignored; an
    empty table gives an empty result.
    """
    turns = chats.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    parsed = saved(turns.withColumn("json", F.when(F.col("role").isin("assistant", "tool") & F.col("text").startswith("{"),
                                                   F.from_json("text", _TURN))))
    is_call = F.coalesce((F.col("role") == "assistant") & (F.size("json.tool_calls") > 0), F.lit(False))
    is_result = F.coalesce((F.col("role") == "tool") & F.col("json.tool_call_id").isNotNull(), F.lit(False))
    calls = (parsed.where(is_call).select("conv_id", "turn", F.posexplode("json.tool_calls").alias("call", "c"))
             .select("conv_id", "turn", "call", F.col("c.id").alias("call_id"), F.col("c.name").alias("name"), F.col("c.arguments").alias("arguments"))
             .withColumn("needs", F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit('"result_of"\\s*:\\s*"([^"]+)"'), F.lit(1)))))
    calls = saved(calls.join(call_steps(calls), ["conv_id", "call_id"], "left"))
    results = parsed.where(is_result).select("conv_id", F.col("turn").alias("result_turn"), F.col("json.tool_call_id").alias("call_id"),
                                             F.coalesce("json.content", F.lit("")).alias("content"))
    # The first call of an identifier owns its results; sides are named so that null identifiers match nothing.
    owners = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "step", "call")).alias("owner"), F.count("*").alias("same"))
    answered = saved(results.join(owners, ["conv_id", "call_id"], "left"))
    replies = answered.where("owner IS NOT NULL").select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    asked = calls.join(replies, ["conv_id", "call_id"], "left").join(owners.select("conv_id", "call_id", "same"), ["conv_id", "call_id"], "left")

    place = lambda turn, step, call, part: F.struct(turn.cast("long").alias("turn"), step.cast("int").alias("step"), call.cast("int").alias("call"), part.cast("long").alias("part"))
    none, text = F.lit(None), lambda c: F.col(c).cast("string")
    spoken = parsed.where(~is_call & ~is_result).select(
        "conv_id", place(F.col("turn"), F.lit(-1), F.lit(-1), F.lit(0)).alias("place"), "role", F.col("text").alias("content"),
        none.cast("string").alias("call_id"), none.cast("string").alias("name"), none.cast("string").alias("arguments"), none.cast("string").alias("found"))
    said = parsed.where(is_call & (F.coalesce("json.content", F.lit("")) != "")).select(
        "conv_id", place(F.col("turn"), F.lit(-1), F.lit(-1), F.lit(0)).alias("place"), "role", F.col("json.content").alias("content"),
        none.cast("string").alias("call_id"), none.cast("string").alias("name"), none.cast("string").alias("arguments"), none.cast("string").alias("found"))
    problem = (F.when(F.col("call_id").isNull(), "no identifier").when(F.col("same") > 1, "repeated identifier")
               .when(F.col("step").isNull(), "depends on a circle or an unknown call").when(F.col("answered").isNull(), "no result"))
    called = asked.select("conv_id", place(F.col("turn"), F.coalesce("step", F.lit(2**30)), F.col("call"), F.lit(0)).alias("place"), F.lit("call").alias("role"),
                          none.cast("string").alias("content"), text("call_id").alias("call_id"), text("name").alias("name"), text("arguments").alias("arguments"), problem.alias("found"))
    returned = answered.select("conv_id", place(F.coalesce("owner.turn", "result_turn"), F.coalesce("owner.step", F.when(F.col("owner").isNotNull(), F.lit(2**30)), F.lit(-1)),
                                                F.coalesce("owner.call", F.lit(-1)), F.col("result_turn") + 1).alias("place"), F.lit("result").alias("role"), "content", text("call_id").alias("call_id"),
                               none.cast("string").alias("name"), none.cast("string").alias("arguments"), F.when(F.col("owner").isNull(), "no call").alias("found"))
    rows = spoken.unionByName(said).unionByName(called).unionByName(returned)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            messages, problems = [], []
            for r in batch.itertuples():
                if r.role == "call":
                    try:
                        arguments = json.loads(r.arguments or "")
                    except ValueError:
                        arguments = r.arguments
                    messages.append(canonical({"arguments": arguments, "id": r.call_id, "name": r.name, "role": "call"}))
                    problems.append(schema_problem(arguments, schemas.get(r.name)) or r.found)
                else:
                    messages.append(canonical({"content": r.content, "role": r.role} | ({"id": r.call_id} if r.role == "result" else {})))
                    problems.append(r.found)
            yield batch[["conv_id", "turn", "step", "call", "part", "role"]].assign(message=messages, problem=problems)

    kind = chats.schema["conv_id"].dataType.simpleString()
    return (rows.select("conv_id", "place.*", "role", "content", "call_id", "name", "arguments", "found")
            .mapInPandas(write, f"conv_id {kind}, turn long, step int, call int, part long, role string, message string, problem string"))
