"""Build training transcripts from tool-use logs, ordering results after calls and calls after their dependencies.

Messages have a `conv_id`, a `turn`, a `role` and a `text`. For two roles, the text is a JSON object:

    tool_call   {"id": "b", "name": "fetch", "arguments": {"page": 2}, "depends_on": ["a"]}
    tool        {"id": "b", "content": "any JSON value"}

`depends_on` is optional, and `arguments` may also be a JSON-encoded string. Parallel calls
share a turn. Only built-in Spark functions are used.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import names_where, text_or_empty
from orderloom.llm.json_schemas import Schema, find_violations
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.operators.skew import join_on
from orderloom.workspace import Workspace, materialize

CALL_ROLE = "tool_call"
RESULT_ROLE = "tool"

_CALL_KEYS = ["conv_id", "call_id"]
_MAX_TURN = 2**63 - 1


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return each message with its zero-based `position` in the conversation, its `problems` and its canonical `json`.

    Calls and results are joined on conversation and call id. A call is ordered after the results of its
    dependencies, and a result is moved up to follow its call. Arguments are validated against the JSON
    Schema in `tools` for the call's name. The output JSON is compact and has sorted keys.
    The other output columns are `conv_id`, `turn`, `role` and `call_id`.

    Invalid messages are flagged, never dropped. Besides argument violations, the problems are `no_role`,
    `malformed`, `unknown_tool`, `duplicate_id`, `unanswered`, `orphan_result`, `unknown_dependency`
    and `dependency_cycle`, which is set on at least one call in every cycle.

    Rows are deduplicated. Null text is treated as empty, null turns sort last, and rows with a null
    `conv_id` form one conversation. Ties are broken by id, role and content. Other input columns are ignored.
    """
    is_call = F.col("role") == CALL_ROLE
    is_result = F.col("role") == RESULT_ROLE
    with Workspace(messages.sparkSession) as workspace:
        parsed = workspace.materialize(_parse_messages(messages, tools))
        tool_messages = parsed.dropna(subset="call_id")
        call_stats = workspace.materialize(
            tool_messages.groupBy(*_CALL_KEYS).agg(
                F.min(F.when(is_call, F.col("logged"))).alias("called"),
                F.count_if(is_call).alias("calls"),
                F.count_if(is_result).alias("results"),
            )
        )
        dependencies = tool_messages.where(is_call).select(
            *_CALL_KEYS, F.explode("depends_on").alias("needed")
        )
        linked = _hash_join(
            tool_messages,
            _with_topological_order(call_stats, dependencies, workspace),
            _CALL_KEYS,
        )
        problem_conditions = {
            "duplicate_id": F.when(is_call, F.col("calls")).otherwise(F.col("results"))
            > 1,
            "unanswered": F.col("results") == 0,
            "orphan_result": F.col("calls") == 0,
            "unknown_dependency": F.col("lacks_dependency"),
            "dependency_cycle": F.col("precedes_dependency"),
        }
        with_sort_keys = materialize(
            linked.unionByName(
                parsed.where(F.col("call_id").isNull()), allowMissingColumns=True
            ).select(
                *_CALL_KEYS,
                "turn",
                "role",
                "json",
                F.concat("problems", names_where(problem_conditions)).alias("problems"),
                F.coalesce("place", _topological_key(F.col("logged"), F.lit(0))).alias(
                    "place"
                ),
                F.when(is_result, 2).when(is_call, 1).otherwise(0).alias("phase"),
            )
        )
    ordered = OrderedGroups.of(
        with_sort_keys,
        ["conv_id"],
        ["place", "phase", "call_id", "turn", "role", "json"],
    )
    numbered = ordered.with_running_total("number", F.lit(1)).rows()
    position = (F.col("number") - 1).alias("position")
    return numbered.select(
        "conv_id", position, "turn", "role", "call_id", "problems", "json"
    )


def build_transcripts(
    linked_messages: DataFrame, messages_per_part: int = 1024
) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into one JSON `transcript` per `conv_id` and `part`.

    To bound row size, conversations longer than `messages_per_part` continue in parts 1, 2 and so on.
    Each part includes its `n_messages`, `n_calls` and sorted, distinct `problems`.
    """
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    ordered_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return linked_messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("role") == CALL_ROLE).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(ordered_json, ","), F.lit("]}")
        ).alias("transcript"),
    )


def _parse_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Deduplicate and parse messages, adding canonical JSON and message-level validation problems."""
    is_call = F.col("role") == CALL_ROLE
    is_tool = F.col("role").isin(CALL_ROLE, RESULT_ROLE)
    has_call_id = F.col("call_id").isNotNull()
    raw_arguments = F.try_variant_get("payload", "$.arguments", "variant")

    def get_call_field(name: str, data_type: str) -> Column:
        return F.when(
            is_call & has_call_id, F.try_variant_get("payload", f"$.{name}", data_type)
        )

    decoded_arguments = F.try_parse_json(raw_arguments.try_cast("string"))
    parsed = (
        messages.select(
            "conv_id", F.col("turn").cast("long"), "role", text_or_empty().alias("text")
        )
        .distinct()
        .withColumn("payload", F.when(is_tool, F.try_parse_json("text")))
        .withColumn("call_id", F.try_variant_get("payload", "$.id", "string"))
        .withColumns(
            {
                "arguments": F.when(
                    is_call & has_call_id,
                    F.coalesce(
                        decoded_arguments, raw_arguments, F.parse_json(F.lit("{}"))
                    ),
                ),
                "content": F.when(~has_call_id, F.col("text").cast("variant")).when(
                    ~is_call, F.try_variant_get("payload", "$.content", "variant")
                ),
                "depends_on": F.sort_array(
                    F.array_distinct(
                        F.array_compact(get_call_field("depends_on", "array<string>"))
                    )
                ),
                "name": get_call_field("name", "string"),
            }
        )
    )
    problems = F.when(F.col("role").isNull(), F.lit(["no_role"])).when(
        is_tool & ~has_call_id, F.lit(["malformed"])
    )
    for name, schema in tools.items():
        problems = problems.when(
            F.col("name") == name,
            find_violations(F.col("arguments"), schema, "arguments"),
        )
    depends_on = F.when(F.array_size("depends_on") > 0, F.col("depends_on")).alias(
        "depends_on"
    )
    # Variant keys are already sorted; list the struct fields alphabetically too so the JSON is canonical.
    message = F.struct(
        "arguments", "content", depends_on, F.col("call_id").alias("id"), "name", "role"
    )
    return parsed.select(
        *_CALL_KEYS,
        "turn",
        "role",
        "depends_on",
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("logged"),
        problems.otherwise(names_where({"unknown_tool": is_call})).alias("problems"),
        F.to_json(message, {"ignoreNullFields": "true"}).alias("json"),
    )


def _topological_key(turn: Column, depth: Column) -> Column:
    return F.struct(turn.alias("turn"), depth.alias("depth"))


def _hash_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe shuffle hash join. `lookup` has one narrow row per key, so its partitions are not skewed."""
    return join_on(df, lookup.hint("shuffle_hash"), join_keys, how, match_nulls=True)


def _with_topological_order(
    call_stats: DataFrame, dependencies: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each call's topological sort key, `place`, and flags for missing or cyclic dependencies.

    The sort key is a turn and a depth within that turn. Every call starts at its logged turn. In each
    iteration, dependants of the calls just updated are moved directly after them, unless they were logged
    in a later turn. Chains logged in order therefore need no updates, regardless of length. An update
    never propagates to a call already on its path, which guarantees termination on cycles.
    """
    calls = call_stats.dropna(subset="called")
    dependencies = workspace.materialize(
        _hash_join(dependencies, calls.select(*_CALL_KEYS, "called"), _CALL_KEYS)
    )
    updates = [
        calls.select(
            *_CALL_KEYS,
            _topological_key(F.col("called"), F.lit(0)).alias("place"),
            F.array("call_id").alias("path"),
        )
    ]
    while not updates[-1].isEmpty():
        candidates = _hash_join(
            dependencies,
            updates[-1].withColumnRenamed("call_id", "needed"),
            ["conv_id", "needed"],
        )
        candidates = candidates.where(
            (F.col("place.turn") >= F.col("called"))
            & ~F.array_contains("path", F.col("call_id"))
        )
        latest_candidates = candidates.groupBy(*_CALL_KEYS).agg(
            F.max(F.struct("place", "path")).alias("push")
        )
        new_sort_key = _topological_key(
            F.col("push.place.turn"), F.col("push.place.depth") + 1
        ).alias("place")
        path = F.array_append("push.path", F.col("call_id")).alias("path")
        updates.append(
            workspace.materialize(
                latest_candidates.select(*_CALL_KEYS, new_sort_key, path)
            )
        )
    sort_keys = (
        reduce(DataFrame.unionByName, updates)
        .groupBy(*_CALL_KEYS)
        .agg(F.max("place").alias("place"))
    )

    dependency_sort_keys = _hash_join(
        dependencies,
        sort_keys.toDF("conv_id", "needed", "needed_place"),
        ["conv_id", "needed"],
        "left",
    )
    dependency_stats = dependency_sort_keys.groupBy(*_CALL_KEYS).agg(
        F.max("needed_place").alias("needed_place"),
        F.bool_or(F.isnull("needed_place")).alias("lacks_dependency"),
    )
    with_sort_keys = _hash_join(
        _hash_join(call_stats, sort_keys, _CALL_KEYS, "left"),
        dependency_stats,
        _CALL_KEYS,
        "left",
    )
    return with_sort_keys.withColumn(
        "precedes_dependency", F.col("place") <= F.col("needed_place")
    )
