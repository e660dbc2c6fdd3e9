"""Chat formatting: linking tool calls with their results.

Assistant turns carry calls as JSON, tool turns carry results that name a call. Calls and
results meet in a hash join on their identifiers, calls are put after the calls whose
results they use, arguments are checked against the tools' parameters, and every linked
call becomes one line of canonical JSON: sorted keys, no spare white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.saved import saved

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:string>"
# What an argument's JSON type may be called, by the parameter's declared type.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def calls_and_results(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The calls of assistant turns and the results of tool turns, one row each."""
    calls = turns.where("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call")
    )
    calls = calls.where("call.id IS NOT NULL").select("conv_id", "turn", "place", "call.id", "call.name", "call.arguments")
    results = turns.where("role = 'tool'").select(
        "conv_id", F.col("turn").alias("result_turn"), F.from_json("text", RESULT).alias("result")
    )
    results = results.where("result.tool_call_id IS NOT NULL").select(
        "conv_id", "result_turn", F.col("result.tool_call_id").alias("id"), F.col("result.content").alias("content")
    )
    return calls, results


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, id and level: 0 for a call that uses no other call's result, else one more
    than the highest level it uses. Calls that use each other in a circle have none.

    An argument ``$ID`` stands for the result of call ID of the same conversation;
    identifiers that no call has are ignored. Each round settles the calls whose inputs
    are settled, so the rounds are as many as the longest chain of calls.
    """
    used = calls.select(
        "conv_id", "id", F.explode(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), 1)).alias("used")
    ).distinct()
    known = calls.select("conv_id", F.col("id").alias("used")).distinct()
    used = saved(used.join(known, ["conv_id", "used"]), "call-uses")
    waiting = used.select("conv_id", "id").distinct()
    settled = known.withColumnRenamed("used", "id").join(waiting, ["conv_id", "id"], "left_anti").withColumn("level", F.lit(0))
    level, done = 0, settled
    while not used.isEmpty():
        inputs = done.select("conv_id", F.col("id").alias("used"), F.lit(True).alias("ready"))
        state = used.join(inputs, ["conv_id", "used"], "left")
        ready = state.groupBy("conv_id", "id").agg(F.count("ready").alias("ready"), F.count("*").alias("all"))
        level += 1
        new = saved(ready.where("ready = all").select("conv_id", "id", F.lit(level).alias("level")), "call-levels")
        if new.isEmpty():
            break
        used = saved(used.join(new, ["conv_id", "id"], "left_anti"), "call-uses")
        done = done.union(new)
    return done


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """Sorted messages for arguments (map of variants) that do not fit the parameters."""
    kind = lambda p: F.schema_of_variant(arguments[p["parameter"]])
    given = lambda p: F.map_contains_key(arguments, p["parameter"])
    pattern = lambda p: F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])[p["type"]]
    fits = lambda p: F.regexp_like(kind(p), F.concat(F.lit("^("), pattern(p), F.lit(")$"))) | F.regexp_like(
        arguments[p["parameter"]].cast("string"), F.lit(r"^\$.+")
    )
    say = lambda word, items: F.transform(items, lambda x: F.concat(F.lit(f"{word} "), x))
    names = lambda items: F.transform(items, lambda p: p["parameter"])
    missing = names(F.filter(parameters, lambda p: p["required"] & ~given(p)))
    wrong = names(F.filter(parameters, lambda p: given(p) & ~F.coalesce(fits(p), F.lit(False))))
    unknown = F.array_except(F.map_keys(arguments), names(parameters))
    return F.array_sort(F.concat(say("missing", missing), say("wrong type", wrong), say("unknown", unknown)))


def link_tool_calls(turns: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every tool call of ``turns`` (conv_id, turn, role, text) with its result.

    ``parameters`` lists the tools: name, parameter, type, required. Returns conv_id,
    level, turn, place, id, name, result_turn, errors, valid and json; sorting a
    conversation by level, turn and place puts each call after those it uses. ``errors``
    also names unknown tools, arguments that are no JSON object, calls without a result
    and circular calls (level null). If an identifier repeats, each call is linked with
    the first result after it; results without a call, turns that are null or no JSON, and
    rows without a conversation are left out.
    """
    calls, results = calls_and_results(turns)
    calls = saved(calls.where("conv_id IS NOT NULL").distinct(), "calls")
    answer = F.struct("result_turn", "content")
    linked = calls.join(results, ["conv_id", "id"], "left").groupBy(*calls.columns).agg(
        F.min(F.when(F.col("result_turn") > F.col("turn"), answer)).alias("answer")
    )
    listed = parameters.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("parameters"))
    linked = linked.join(listed, "name", "left").join(call_levels(calls), ["conv_id", "id"], "left")
    parsed = F.try_parse_json(F.col("arguments"))
    linked = linked.withColumn("parsed", parsed)
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    linked = linked.withColumn("given", F.when(is_object, F.col("parsed").cast("map<string,variant>")))
    note = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    errors = F.concat(
        note(F.col("parameters").isNull(), "unknown tool"),
        note(F.col("given").isNull(), "arguments are no object"),
        note(F.col("answer").isNull(), "no result"),
        note(F.col("level").isNull(), "circular"),
        F.coalesce(argument_errors(F.col("given"), F.col("parameters")), F.array().cast("array<string>")),
    )
    line = F.struct(
        F.col("parsed").alias("arguments"), "id", "name", F.col("answer.content").alias("result")
    )
    return linked.withColumn("errors", errors).select(
        "conv_id", "level", "turn", "place", "id", "name", F.col("answer.result_turn").alias("result_turn"),
        "errors", (F.size("errors") == 0).alias("valid"), F.to_json(line).alias("json"),
    )
