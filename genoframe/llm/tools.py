"""Linking tool calls of chats with their results, as canonical JSON.

Everything here is built from DataFrame functions. Calls and results meet in an
equi-join on conversation and call identifier, so a long conversation spreads
over tasks like any other rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.storage import stored

KEYS = ["conv_id", "call_id"]
#: JSON schema types and the variant types that satisfy them.
TYPES = {
    "string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "boolean": "^BOOLEAN$",
    "array": "^ARRAY", "object": "^OBJECT", "null": "^VOID$",
}


def _first(rows: DataFrame, columns: list[str], count: str) -> DataFrame:
    """The first row of each identifier by turn, then by content, and how many distinct rows it has."""
    named = [F.col(c) for c in ("turn", *columns)]
    return (
        rows.select(*KEYS, *named).where("conv_id IS NOT NULL AND call_id IS NOT NULL").distinct()
        .groupBy(*KEYS).agg(F.min(F.struct(*named)).alias("first"), F.count("*").alias(count))
        .select(*KEYS, "first.*", count)
    )


def _references(arguments: Column) -> Column:
    """Identifiers of the calls whose results the arguments use: string values ``$id``."""
    values = F.map_values(arguments)
    texts = F.transform(values, lambda v: F.try_variant_get(v, "$", "string"))
    return F.array_distinct(F.transform(F.filter(texts, lambda t: t.rlike(r"^\$.")), lambda t: F.substring(t, 2, 1 << 30)))


def _argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments: missing, unknown or of another type than the tool's schema says."""
    has = lambda p: F.map_contains_key(arguments, p["name"])
    kind = lambda p: F.schema_of_variant(F.element_at(arguments, p["name"]))
    fits = lambda p: reduce(
        lambda rest, item: F.when(p["type"] == item[0], kind(p).rlike(item[1])).otherwise(rest), TYPES.items(), F.lit(False)
    )
    refers = lambda p: F.coalesce(F.try_variant_get(F.element_at(arguments, p["name"]), "$", "string").rlike(r"^\$."), F.lit(False))
    label = lambda word: lambda x: F.concat(F.lit(f"{word}:"), x)
    names = F.transform(parameters, lambda p: p["name"])
    found = F.concat(
        F.transform(F.filter(parameters, lambda p: p["required"] & ~has(p)), lambda p: label("missing")(p["name"])),
        F.transform(F.array_except(F.map_keys(arguments), names), label("unknown")),
        F.transform(F.filter(parameters, lambda p: has(p) & ~refers(p) & ~fits(p)), lambda p: label("type")(p["name"])),
    )
    return (
        F.when(arguments.isNull(), F.array(F.lit("arguments:not an object")))
        .when(parameters.isNull(), F.array(F.lit("tool:unknown")))
        .otherwise(F.array_sort(found))
    )


def call_steps(calls: DataFrame) -> DataFrame:
    """Topological step of each call: 0 if it uses no other call's result, else one more than the latest it uses.

    ``calls`` has conv_id, call_id and uses (identifiers in the same
    conversation). Each round settles the calls whose inputs are all settled, so
    there are as many rounds as the longest chain is long. Calls on a cycle, or
    behind one, or behind an identifier that no call has, get no row.
    """
    waiting = calls.select(*KEYS, F.explode("uses").alias("used"), F.size("uses").alias("n"))
    settled = stored(calls.where(F.size("uses") == 0).select(*KEYS, F.lit(0).alias("step")), "steps")
    steps, number = settled, 0
    while not settled.isEmpty():
        number += 1
        # Every input settled so far counts one; a call is ready when all have.
        ready = (
            waiting.join(steps.select("conv_id", F.col("call_id").alias("used"), "step"), ["conv_id", "used"])
            .groupBy(*KEYS).agg(F.count("*").alias("done"), F.max("n").alias("n"), F.max("step").alias("latest"))
            .where((F.col("done") == F.col("n")) & (F.col("latest") == number - 1))
        )
        settled = stored(ready.select(*KEYS, F.lit(number).alias("step")), "steps")
        steps = steps.union(settled)
    return steps


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Join calls with results, order them, validate arguments and write each pair as canonical JSON.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON object text).
    ``results``: conv_id, call_id, turn, content. ``tools``: tool (unique) and
    parameters, an array of (name, type, required). Further columns are ignored.

    Returns one row per conversation and identifier: ``step`` orders the calls
    of a conversation so that each comes after those whose results it uses
    (string arguments ``$identifier``); ``errors`` lists what is wrong, ``valid``
    says that nothing is, and ``record`` is JSON with sorted keys and no spaces.
    Where an identifier repeats, the first by turn counts and an error says so.
    Results without a call are kept with the error ``call:missing``, calls
    without a result with ``result:missing``. Rows without conversation or
    identifier can't be linked and are left out.
    """
    asked = _first(calls, ["tool", "arguments"], "n_calls").withColumn("parsed", F.try_parse_json("arguments"))
    asked = asked.withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))
    asked = asked.withColumn("uses", F.coalesce(_references(F.col("given")), F.array().cast("array<string>")))
    asked = stored(asked.select(*KEYS, "turn", "tool", "arguments", "uses", "n_calls"), "calls")
    answered = _first(results, ["content"], "n_results").withColumnRenamed("turn", "result_turn")

    linked = (
        asked.join(call_steps(asked), KEYS, "left")
        .join(answered, KEYS, "full")
        .join(tools.select("tool", "parameters"), "tool", "left")
        .withColumn("given", F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string,variant>"))
    )
    called = F.col("n_calls").isNotNull()
    flag = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    errors = F.concat(
        F.when(called, _argument_errors(F.col("given"), F.col("parameters"))).otherwise(F.array(F.lit("call:missing"))),
        flag(called & F.col("step").isNull(), "order:unresolved"),
        flag(F.col("n_results").isNull(), "result:missing"),
        flag((F.col("n_calls") > 1) | (F.col("n_results") > 1), "identifier:repeated"),
        flag(F.col("result_turn") < F.col("turn"), "result:before call"),
    )
    record = F.struct(
        F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.array("arguments"))).alias("arguments"),
        F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result"),
    )
    return linked.select(
        *KEYS, "step", "turn", "result_turn", "tool", errors.alias("errors"), (F.size(errors) == 0).alias("valid"),
        F.to_json(record).alias("record"),
    )
