"""Link tool calls to their results and write them as canonical JSON.

A conversation is rows of (conv_id, turn, role, text). An ``assistant`` text may
be JSON with ``tool_calls``, each with ``id``, ``name`` and ``arguments``; a
``tool`` text is JSON with ``tool_call_id`` and ``content``. An argument can refer
to another call's result by ``{"$result": "<id>"}``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.session import materialize

CALLS = "tool_calls array<struct<id string, name string, arguments string>>"
RESULT = "tool_call_id string, content string"
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
JSON_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces: equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parsed(text: str | None) -> tuple[object, str | None]:
    """A JSON text's value and None, or None and why it has none that can be written again."""
    try:
        value = json.loads(text or "null")
        canonical(value)
    except RecursionError:
        return None, "arguments: nested too deep"
    except ValueError:  # broken, or numbers that JSON does not have
        return None, "arguments: not JSON"
    return value, None


def is_of(value: object, kind: str) -> bool:
    """Whether a value is of a JSON type; any value is of a type that JSON does not have."""
    return isinstance(value, JSON_TYPES.get(kind, object)) and (not isinstance(value, bool) or kind not in ("integer", "number"))


def broken(value: object, rule: dict, path: str) -> str | None:
    """The first way in which a value, or one inside it, breaks a JSON schema of types, required names, properties, items and enums."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = rule.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_of(value, k) for k in kinds):
        return f"{path}: not of type {' or '.join(kinds)}"
    if "enum" in rule and value not in rule["enum"]:
        return f"{path}: not allowed"
    inside = []
    if isinstance(value, dict):
        missing = next((name for name in rule.get("required", []) if name not in value), None)
        if missing is not None:
            return f"{path}.{missing}: missing"
        known = rule.get("properties")
        inside = [(f"{path}.{name}", v, known.get(name)) for name, v in sorted(value.items())] if known is not None else []
    elif isinstance(value, list) and "items" in rule:
        inside = [(f"{path}[{i}]", v, rule["items"]) for i, v in enumerate(value)]
    return next((found for at, v, r in inside if (found := f"{at}: unknown" if r is None else broken(v, r, at))), None)


def problem(arguments: object, schema: dict) -> str | None:
    """The first way in which a call's arguments break its tool's schema."""
    if not isinstance(arguments, dict):
        return "arguments: not an object"
    found = broken(arguments, {"properties": {}} | schema, "")
    return found and found.removeprefix(".")


ROWS_AT_ONCE = 250  # as Python objects; texts can be long


def _written(batches: Iterator[pa.RecordBatch], schemas: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
        out = []
        for row in batch.to_pylist():
            arguments, unreadable = parsed(row["arguments"])
            if not row["has_call"]:
                wrong = "no such call"
            elif unreadable:
                wrong = unreadable
            elif row["missing"] is not None:
                wrong = f"refers to no call: {row['missing']}"
            elif row["step"] is None:
                wrong = "refers to itself"
            elif row["name"] not in schemas:
                wrong = "unknown tool"
            else:
                wrong = problem(arguments, schemas[row["name"]])
            message = {"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}
            out.append({k: row[k] for k in ("conv_id", "step", "turn", "call_id", "name")} | {"answered": row["answered"], "problem": wrong, "message": canonical(message)})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("conv_id", batch.schema.field("conv_id").type), ("step", pa.int32()), ("turn", pa.int64()), ("call_id", pa.string()), ("name", pa.string()),
            ("answered", pa.bool_()), ("problem", pa.string()), ("message", pa.string())]))


def with_steps(calls: DataFrame) -> DataFrame:
    """Add ``missing``, the first id that a call refers to without there being such a call, and ``step``.

    That is 0 for calls that use no other call's result, else one more than the latest they use.

    Each round places all calls whose references are placed, so there are as
    many rounds as steps. Calls in a circle keep a null step.
    """
    keys = ["conv_id", "call_id"]
    references = materialize(calls.select(*keys, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needed"))
                             .join(calls.select("conv_id", F.col("call_id").alias("needed"), F.lit(True).alias("known")), ["conv_id", "needed"], "left"))
    missing = references.where("known is null").groupBy(*keys).agg(F.min("needed").alias("missing"))
    needs = references.where("known").drop("known")
    placed = materialize(calls.select(*keys).join(needs.select(*keys).distinct(), keys, "left_anti").withColumn("step", F.lit(0)))
    waiting, step = needs, 0
    while not waiting.isEmpty():
        ready = placed.where(F.col("step") == step).select("conv_id", F.col("call_id").alias("needed"))
        left = materialize(waiting.join(ready, ["conv_id", "needed"], "left_anti"))
        new = materialize(waiting.select(*keys).distinct().join(left.select(*keys).distinct(), keys, "left_anti").withColumn("step", F.lit(step + 1)))
        if new.isEmpty() and ready.join(waiting, ["conv_id", "needed"]).isEmpty():
            break
        placed, waiting, step = placed.unionByName(new), left, step + 1
    return calls.join(placed, keys, "left").join(missing, keys, "left")


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call: (conv_id, step, turn, call_id, name, answered, problem, message).

    Calls and results meet by conversation and call id. Of repeated calls or
    results the one of the earliest turn counts, so repeated conversations do
    not multiply. Sort a conversation's calls by (step, turn, call_id).
    A result without a call is a row too, with its own turn and no step.
    ``problem`` tells how the arguments break the tool's schema, refer to a call
    that does not exist, or are no JSON that can be written again (null: none of
    these). Rows without a conversation or call id, and texts that are not such
    JSON, hold no call.
    """
    said = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").where("conv_id is not null")
    calls = (said.where("role = 'assistant'").select("conv_id", "turn", F.explode(F.from_json("text", CALLS)["tool_calls"]).alias("call"))
             .select("conv_id", "turn", F.col("call.id").alias("call_id"), "call.name", "call.arguments").where("call_id is not null")
             .groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "name", "arguments")).alias("first")).select("conv_id", "call_id", "first.*"))
    results = (said.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("r"))
               .select("conv_id", F.col("r.tool_call_id").alias("call_id"), "turn", "r.content").where("call_id is not null")
               .groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("result")))
    linked = with_steps(materialize(calls)).withColumn("has_call", F.lit(True)).join(results, ["conv_id", "call_id"], "full")
    has_call = F.col("has_call").isNotNull()
    linked = linked.withColumns({"has_call": has_call, "answered": has_call & F.col("result").isNotNull(), "turn": F.when(has_call, F.col("turn")).otherwise(F.col("result.turn")),
                                 "content": F.col("result.content")}).drop("result")
    kind = messages.schema["conv_id"].dataType.simpleString()
    return linked.mapInArrow(lambda batches: _written(batches, schemas),
                             f"conv_id {kind}, step int, turn long, call_id string, name string, answered boolean, problem string, message string")


def _plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        said = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "turn", "problem")), pa.array([canonical({"role": r, "content": t}) for r, t in said], pa.string())],
                                         names=["conv_id", "turn", "problem", "message"])


def link_conversations(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """The rows of ``link_tool_calls`` and one for each other turn, as a plain message of ``role`` and ``content``.

    Other turns are those without a readable call or result; equal ones count
    once. ``problem`` tells when a result or one of a turn's calls has no id.
    """
    calls, result = F.from_json("text", CALLS)["tool_calls"], F.from_json("text", RESULT)["tool_call_id"]
    nameless = F.coalesce(F.exists(calls, lambda c: c["id"].isNull()), F.lit(False))
    linked = F.when(F.col("role") == "assistant", F.coalesce(F.size(calls) > 0, F.lit(False)) & ~nameless).when(F.col("role") == "tool", result.isNotNull()).otherwise(False)
    problem = F.when((F.col("role") == "assistant") & nameless, "call without id").when((F.col("role") == "tool") & result.isNull(), "result without id")
    others = (messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").where(F.col("conv_id").isNull() | ~linked).distinct()
              .withColumn("problem", problem))
    kind = messages.schema["conv_id"].dataType.simpleString()
    plain = others.mapInArrow(_plain, f"conv_id {kind}, turn long, problem string, message string").withColumn("answered", F.lit(False))
    return link_tool_calls(messages, schemas).unionByName(plain, allowMissingColumns=True)
