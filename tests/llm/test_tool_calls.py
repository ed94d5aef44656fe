"""Tool calls in made-up chats."""

import json

from hirelens.llm.tool_calls import link_tool_calls, schema_error

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "number"}, "b": {"type": "string"}}}}


def call(i, arguments, name="add"):
    return {"id": i, "name": name, "arguments": arguments}


def test_calls_meet_their_results_in_order(spark):
    turns = [
        (1, 0, "user", "hello"), (1, 1, "assistant", json.dumps({"tool_calls": [
            call("z", {"b": "$y", "a": 1}), call("y", '{"a": 2}'), call("x", {"a": "no"}), call("w", {}, "other")]})),
        (1, 2, "tool", '{"tool_call_id": "y", "content": {"d": 1, "c": "é"}}'),
        (1, 3, "tool", '{"tool_call_id": "z", "content": "done"}'), (1, 3, "tool", '{"tool_call_id": "z", "content": "done"}'),
        (1, 4, "assistant", json.dumps({"tool_calls": [call("y", {"a": 3})]})), (1, 5, "tool", '{"tool_call_id": "y", "content": 4}'),
        (2, 0, "assistant", json.dumps({"tool_calls": [call("p", {"a": 1, "b": "$q"}), call("q", {"a": 1, "b": "$p"}), call(None, {}), 7]})),
        (2, 1, "tool", None), (None, 0, "assistant", json.dumps({"tool_calls": [call("n", {"a": 1})]})), (3, 0, "assistant", "{broken")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn int, role string, text string, name string")
    rows = link_tool_calls(table, SCHEMAS).collect()
    got = {(r.conv_id, r.turn, r.position): (r.call_id, r.status) for r in rows}
    cycle = "calls use each other's results"
    assert got == {
        (1, 1, 0): ("y", "ok"), (1, 1, 1): ("x", "$.a: not of type number"), (1, 1, 2): ("w", "unknown tool"), (1, 1, 3): ("z", "ok"),
        (1, 4, 0): ("y", "ok"), (2, 0, 0): ("p", cycle), (2, 0, 1): ("q", cycle), (2, 0, 2): (None, "call without id"),
        (2, 0, 3): (None, "call without id"), (None, 0, 0): ("n", "no result")}
    messages = {(r.turn, r.call_id): r.message for r in rows if r.conv_id == 1}
    assert messages[1, "y"] == '{"arguments":{"a":2},"id":"y","name":"add","result":{"c":"é","d":1}}'
    assert all(m == json.dumps(json.loads(m), sort_keys=True, separators=(",", ":"), ensure_ascii=False) for m in messages.values())
    assert link_tool_calls(table.limit(0), SCHEMAS).count() == 0


def test_schema_errors():
    schema = {"type": "array", "items": {"type": "integer", "minimum": 0, "enum": [1, 2, -3]}}
    assert schema_error([1, 2.0, 2], schema) is None
    assert schema_error([[2.0], {"a": 1}], {"items": {"enum": [[2], {"a": 1.0}]}}) is None
    assert schema_error(True, {"enum": [1]}) == "$: not an allowed value"
    assert schema_error([1, True], schema) == "$[1]: not of type integer"
    assert schema_error([5], schema) == "$[0]: not an allowed value"
    assert schema_error([-3], schema) == "$[0]: out of range"


def test_odd_calls_become_errors(spark):
    # Made-up calls that valid JSON allows, however strange.
    calls = [call("a", {"a": 1}, ["add"]), call("b", "[" * 50_000), call("c", {"a": 10 ** 400}), call("d", {"a": 1, "b": "\ud800"}),
             call(["e"], {"a": 1}), call("f", "1" * 5000), call("\udfff", {"a": 1})]
    table = spark.createDataFrame([(1, 1, "assistant", json.dumps({"tool_calls": calls}))],
                                  "conv_id long, turn int, role string, text string")
    got = {r.call_id: r.status for r in link_tool_calls(table, SCHEMAS).collect()}
    assert got == {"a": "unknown tool", "b": "$: not JSON", "c": "no result", "d": "no result", '["e"]': "no result",
                   "f": "$: not JSON", "?": "no result"}


def test_references_to_calls_that_were_never_made(spark):
    # Made-up chats: a later, an earlier and a missing call; prices inside a text refer to nothing.
    turn = lambda *calls: json.dumps({"tool_calls": [*calls]})
    rows = [(1, 1, turn(call("a", {"a": 1}), call("b", {"a": 1, "b": "$d"}))), (1, 3, turn(call("c", {"a": 1, "b": "$a"}), call("d", {"a": 1}))),
            (None, 5, turn(call("e", {"a": 1, "b": "$a"}), call("f", {"a": 1, "b": "costs $5"}), call("g", {"a": 1, "b": "$f"})))]
    table = spark.createDataFrame([(c, t, "assistant", x) for c, t, x in rows], "conv_id long, turn int, role string, text string")
    got = {r.call_id: r.status for r in link_tool_calls(table, SCHEMAS).collect()}
    assert got == {"a": "no result", "b": "refers to no earlier call: d", "c": "no result", "d": "no result",
                   "e": "refers to no earlier call: a", "f": "no result", "g": "no result"}
