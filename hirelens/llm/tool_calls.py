"""Linking tool calls in chats to their results, as canonical JSON.

An assistant turn may hold JSON with ``tool_calls``: a list of objects with
``id``, ``name`` and ``arguments``.  A turn of the role ``tool`` holds JSON with
``tool_call_id`` and ``content``.  A string ``$id`` among the arguments, or inside
them, stands for another call's result.  Calls and results meet in a hash join on conversation and
identifier, so one endless conversation spreads over all tasks.
"""

from __future__ import annotations

import json
import math
import re
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.replies import encodable
from hirelens.llm.texts import map_values, or_empty

CALLS = ("_calls array<struct<call_id:string,name:string,arguments:string,uses:array<string>,"
         "position:int,error:string>>, _result struct<call_id:string,content:string>")
# A whole string of canonical JSON that refers to a call.
_REFERENCE = re.compile(r'(?<!\\)"\$([A-Za-z0-9_-]+)"(?!:)')
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys and no spaces; equal values give equal strings."""
    return encodable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def same(value, allowed) -> bool:
    """Whether two JSON values are equal; numbers count by their value, 2.0 as 2."""
    if isinstance(value, list) and isinstance(allowed, list):
        return len(value) == len(allowed) and all(map(same, value, allowed))
    if isinstance(value, dict) and isinstance(allowed, dict):
        return value.keys() == allowed.keys() and all(same(value[name], allowed[name]) for name in value)
    return isinstance(value, bool) == isinstance(allowed, bool) and value == allowed


def written(name) -> str | None:
    """An identifier or name as text: strings as they are, other values as JSON."""
    return None if name is None else encodable(name) if isinstance(name, str) else canonical(name)


def schema_error(value, schema: dict, path: str = "$") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Knows type, enum, minimum, maximum, properties, required,
    additionalProperties and items.
    """
    kind = schema.get("type")
    if kind in ("integer", "number"):
        number = isinstance(value, int) and not isinstance(value, bool) or isinstance(value, float) and math.isfinite(value)
        if not number or kind == "integer" and value != int(value):
            return f"{path}: not of type {kind}"
    elif kind and not isinstance(value, _TYPES[kind]):
        return f"{path}: not of type {kind}"
    if "enum" in schema and not any(same(value, allowed) for allowed in schema["enum"]):
        return f"{path}: not an allowed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name in known:
                if error := schema_error(value[name], known[name], f"{path}.{name}"):
                    return error
            elif schema.get("additionalProperties") is False:
                return f"{path}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            if error := schema_error(item, schema["items"], f"{path}[{i}]"):
                return error
    return None


def ordered_calls(calls: list, schemas: dict[str, dict]) -> list[dict]:
    """One turn's calls, each after those of the turn whose results it uses, else as written."""
    calls = [c if isinstance(c, dict) else {} for c in calls]
    first = {written(c["id"]): i for i, c in reversed(list(enumerate(calls))) if c.get("id") is not None}
    rows, before = [], {}
    for i, call in enumerate(calls):
        arguments, error = call.get("arguments"), None
        if isinstance(arguments, str):
            try:
                arguments = json.loads(arguments)
            except (ValueError, RecursionError):
                error = "$: not JSON"
        text = canonical(arguments)
        uses = sorted({*_REFERENCE.findall(text)})
        before[i] = {first[u] for u in uses if u in first}
        name = call.get("name")
        if call.get("id") is None:
            error = "call without id"
        elif not error:
            error = schema_error(arguments, schemas[name]) if isinstance(name, str) and name in schemas else "unknown tool"
        rows.append({"call_id": written(call.get("id")),
                     "name": written(name), "arguments": text, "error": error,
                     "uses": [u for u in uses if u not in first]})
    try:
        order = []
        sorter = TopologicalSorter(before)
        sorter.prepare()
        while sorter.is_active():
            ready = sorted(sorter.get_ready())
            order += ready
            sorter.done(*ready)
    except CycleError:
        order = range(len(rows))
        for row in rows:
            row["error"] = row["error"] or "calls use each other's results"
    return [{**rows[i], "position": place} for place, i in enumerate(order)]


def with_missing_uses(calls: DataFrame) -> DataFrame:
    """Mark calls that refer to a call which neither their turn nor an earlier one of the conversation holds."""
    place = ["conv_id", "turn", "position"]
    asked = calls.select(*[F.col(c).alias(f"_{c}") for c in place], F.explode("uses").alias("_use"))
    made = calls.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.min("turn").alias("made"))
    found = asked.join(made, F.expr("_conv_id <=> conv_id and _use = call_id"), "left")
    missing = found.where("made is null or made >= _turn").groupBy("_conv_id", "_turn", "_position").agg(
        F.min("_use").alias("missing"))
    joined = calls.join(missing, F.expr("conv_id <=> _conv_id and turn = _turn and position = _position"), "left")
    unknown = F.concat(F.lit("refers to no earlier call: "), "missing")
    return joined.withColumn("error", F.coalesce("error", unknown)).select(*[c for c in calls.columns if c != "uses"])


def link_tool_calls(turns: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call: its place, arguments, result, and whether it is sound.

    Returns ``conv_id``, ``turn``, ``position`` (an order in which every call
    follows those it uses), ``call_id``, ``name``, ``status`` and ``message``, the
    call and result as canonical JSON.  ``status`` is ``ok``, ``no result`` or what
    is wrong with the arguments or the calls that they refer to.  A result counts if it stands in a later turn;
    of several the first does, and of calls that share an identifier each takes
    the results before the next one.  Turns that hold no such JSON, nulls among
    them, have no calls.  Repeated rows count once, and other columns are ignored.
    """
    def make():
        def work(texts: list[str]) -> list:
            calls, results = [], []
            for text in texts:
                try:
                    value = json.loads(text) if text.lstrip().startswith("{") else {}
                except (ValueError, RecursionError):
                    value = {}
                found = value.get("tool_calls")
                calls.append(ordered_calls(found, schemas) if isinstance(found, list) else [])
                answered = value.get("tool_call_id")
                results.append(None if answered is None else {
                    "call_id": written(answered), "content": canonical(value.get("content"))})
            return [calls, results]
        return work

    rows = turns.select("conv_id", "turn", "role", or_empty("text").alias("_text")).distinct()
    parsed = map_values(rows, ["conv_id", "turn", "role"], "_text", CALLS, make)
    key = ["conv_id", "call_id"]
    calls = parsed.where("role = 'assistant'").select("conv_id", "turn", F.inline("_calls"))
    calls = with_missing_uses(calls)
    following = Window.partitionBy(*key).orderBy("turn", "position")
    calls = calls.withColumn("until", F.lead("turn").over(following))
    results = parsed.where("role = 'tool'").select(
        "conv_id", F.col("turn").alias("answered"), F.col("_result.call_id"), F.col("_result.content")).where("call_id is not null")
    linked = calls.join(results, [
        calls.conv_id.eqNullSafe(results.conv_id), calls.call_id == results.call_id,
        results.answered > calls.turn, results.answered <= F.coalesce(calls.until, results.answered)], "left").select(
        calls["*"], "answered", "content")
    first = linked.groupBy("conv_id", "turn", "position", "call_id", "name", "arguments", "error").agg(
        F.min(F.struct("answered", "content")).alias("result"))
    quoted = lambda c: F.coalesce(F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2), F.lit("null"))
    message = F.concat(F.lit('{"arguments":'), "arguments", F.lit(',"id":'), quoted(F.col("call_id")), F.lit(',"name":'),
                       quoted(F.col("name")), F.lit(',"result":'), F.coalesce("result.content", F.lit("null")), F.lit("}"))
    status = F.coalesce("error", F.when(F.col("result.answered").isNull(), "no result"), F.lit("ok"))
    return first.select("conv_id", "turn", "position", "call_id", "name", status.alias("status"), message.alias("message"))
