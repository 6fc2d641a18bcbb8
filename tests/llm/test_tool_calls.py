"""Linking of tool calls; all conversations are made up for the tests."""

from __future__ import annotations

import json

from coinframe.llm.tool_calls import canonical, link_conversations, link_tool_calls, problem

SCHEMAS = {"add": {"required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": "integer"}, "unit": {"enum": ["m", "s"]}}}}


def call(*calls):
    return json.dumps({"tool_calls": [{"id": i, "name": n, "arguments": a} for i, n, a in calls]})


def test_links_orders_and_checks(spark):
    ref = lambda i: {"$result": i}
    rows = [
        ("c", 1, "assistant", call(("x", "add", {"b": 2, "a": ref("y")}), ("y", "add", {"a": 1}))),
        ("c", 2, "tool", json.dumps({"tool_call_id": "y", "content": "é 1"})),
        ("c", 3, "tool", json.dumps({"tool_call_id": "y", "content": "later"})),
        ("c", 4, "assistant", call(("z", "add", {"a": ref("x"), "b": ref("y")}), ("p", "add", {"a": ref("q")}), ("q", "add", {"a": ref("p")}))),
        ("d", 1, "assistant", call(("y", "nope", {}), ("bad", "add", {"a": "1"}))), ("d", 1, "assistant", call(("y", "nope", {}))),
        ("d", 2, "user", "hello"), ("d", 3, "assistant", None), ("d", 4, "tool", "{broken"), (None, 5, "assistant", call(("x", "add", {"a": 1}))),
    ]
    messages = spark.createDataFrame([(*r, 0) for r in rows], "conv_id string, turn int, role string, text string, step int")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(messages, SCHEMAS).collect()}
    assert {k: (r.step, r.answered, r.problem) for k, r in got.items()} == {
        ("c", "y"): (0, True, None), ("c", "x"): (1, False, None), ("c", "z"): (2, False, None),
        ("c", "p"): (None, False, "refers to itself"), ("c", "q"): (None, False, "refers to itself"),
        ("d", "y"): (0, False, "unknown tool"), ("d", "bad"): (0, False, "a: not of type integer")}
    assert got["c", "y"].message == '{"arguments":{"a":1},"id":"y","name":"add","result":"é 1"}'
    assert link_tool_calls(messages.limit(0), SCHEMAS).count() == 0


def test_schema_rules():
    assert problem({"a": True}, SCHEMAS["add"]) == "a: not of type integer"
    assert problem({"a": 1, "unit": "kg"}, SCHEMAS["add"]) == "unit: not allowed"
    assert problem({"a": 1, "c": 1}, SCHEMAS["add"]) == "c: unknown"
    assert problem({}, SCHEMAS["add"]) == "a: missing"
    assert canonical({"b": 1, "a": [1.5, None]}) == '{"a":[1.5,null],"b":1}'


def test_nested_values_and_lists_of_types():
    schema = {"properties": {"at": {"type": "object", "required": ["x"], "properties": {"x": {"type": ["number", "null"]}, "tags": {"type": "array", "items": {"type": "string"}}}}, "free": {"type": "object"}}}
    assert problem({"at": {"x": None, "tags": ["a"]}, "free": {"any": [1]}}, schema) is None
    assert problem({"at": {"x": "1"}}, schema) == "at.x: not of type number or null"
    assert problem({"at": {}}, schema) == "at.x: missing" and problem({"at": {"x": 1, "y": 2}}, schema) == "at.y: unknown"
    assert problem({"at": {"x": 1, "tags": ["a", 2]}}, schema) == "at.tags[1]: not of type string"


def test_bad_arguments_are_a_problem_and_no_crash(spark):
    deep = "[" * 200_000 + "]" * 200_000
    arguments = {"ref": '{"a": {"$result": "gone"}}', "nan": '{"a": NaN}', "big": '{"a": 1e999}', "deep": f'{{"a": {deep}}}', "cut": '{"a": ', "good": '{"a": 1}'}
    rows = [("c", i, "assistant", json.dumps({"tool_calls": [{"id": k, "name": "add", "arguments": v}]})) for i, (k, v) in enumerate(arguments.items())]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = {r.call_id: r for r in link_tool_calls(messages, SCHEMAS).collect()}
    assert {k: r.problem for k, r in got.items()} == {
        "ref": "refers to no call: gone", "nan": "arguments: not JSON", "big": "arguments: not JSON", "deep": "arguments: nested too deep", "cut": "arguments: not JSON", "good": None}
    assert all(json.loads(r.message)["name"] == "add" for r in got.values())


def test_no_turn_is_lost(spark):
    rows = [("c", 1, "system", "Be brief"), ("c", 2, "assistant", call(("x", "add", {"a": 1}))), ("c", 3, "tool", json.dumps({"tool_call_id": "x", "content": "1"})),
            ("c", 4, "tool", json.dumps({"tool_call_id": "gone", "content": "2"})), ("d", 1, "user", "hello"), ("d", 2, "assistant", None), ("d", 3, "tool", "{broken"), (None, 4, "user", "é")]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = {(r.conv_id, r.turn): (r.call_id, r.answered, r.problem, r.message) for r in link_conversations(messages, SCHEMAS).collect()}
    assert got == {
        ("c", 1): (None, False, None, '{"content":"Be brief","role":"system"}'), ("c", 2): ("x", True, None, '{"arguments":{"a":1},"id":"x","name":"add","result":"1"}'),
        ("c", 4): ("gone", False, "no such call", '{"arguments":null,"id":"gone","name":null,"result":"2"}'), ("d", 1): (None, False, None, '{"content":"hello","role":"user"}'),
        ("d", 2): (None, False, None, '{"content":null,"role":"assistant"}'), ("d", 3): (None, False, "result without id", '{"content":"{broken","role":"tool"}'),
        (None, 4): (None, False, None, '{"content":"é","role":"user"}')}
