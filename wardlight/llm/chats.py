"""Format logged chat turns as training text, applying a minimum-cost repair to their roles.

Only the roles are sent to Python; Spark groups, sorts and renders the texts. Very long chats are
split into parts, each summarized by a small matrix of transition costs between states. The matrices
are combined bottom-up in a tree of bounded-size sections, then the boundary states between parts are
resolved top-down. This gives a globally optimal repair without any task processing the whole chat.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.corpus import text_or_empty
from wardlight.llm.role_repair import (
    ASSISTANT,
    START,
    SYSTEM,
    USER,
    RepairCosts,
    min_plus_product,
    find_min_cost_repair,
    cheapest_states,
    compute_cost_matrix,
)
from wardlight.operators.joins import broadcast_if_small
from wardlight.operators.ranking import row_numbers
from wardlight.sources.folders import materialize

TURNS_PER_PART = 1024
ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "model"),
}

_COST_MATRIX_TYPE = "array<array<double>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix for each role, the message suffix and the separator for merged turns.

    Any `reserved` marker in a text is escaped by inserting a space after its first character, so
    that one speaker cannot forge a message from another.
    """

    opening: Mapping[str, str]
    closing: str
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ()


CHATML = ChatTemplate(
    opening={role: f"<|im_start|>{role}\n" for role in ROLE_NAMES},
    closing="<|im_end|>\n",
    reserved=("<|im_start|>", "<|im_end|>"),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    costs: RepairCosts = RepairCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the chats in `turns` (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, `part`, `n_turns`, `n_merged`, `n_relabelled`, `n_inserted`, `cost`, the
    messages' `roles` and the `text`. Each chat produces one row (part 0) unless it has more than
    `turns_per_part` turns, in which case concatenating its parts in order gives the full text.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are removed.
    Null or unknown roles are always relabelled, and null text is treated as empty. Ties between
    equal-cost repairs are broken deterministically. Rows with a null `conv_id` are dropped, extra
    columns are ignored, and empty input gives an empty result.
    """
    role_name = F.lower(F.trim("role"))
    role = F.coalesce(
        *(F.when(role_name.isin(*names), role) for role, names in ROLE_NAMES.items())
    )
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        F.col("turn").alias("number"),
        F.array_position(F.lit(list(ROLE_NAMES)), role).alias("role_order"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    valid_turns = turns.select("conv_id", turn.alias("turn")).filter(
        F.col("conv_id").isNotNull()
    )
    long_chat_ids = (
        valid_turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    long_chat_ids = materialize(long_chat_ids.select("conv_id"))
    if long_chat_ids.isEmpty():
        return _render(_group_whole_chats(valid_turns), template, costs)
    long_chat_ids = broadcast_if_small(long_chat_ids)
    short_chats = _group_whole_chats(
        valid_turns.join(long_chat_ids, "conv_id", "left_anti")
    )
    long_chats = _split_chats_into_parts(
        valid_turns.join(long_chat_ids, "conv_id", "left_semi"), costs, turns_per_part
    )
    return _render(short_chats.unionByName(long_chats), template, costs)


def _group_whole_chats(turns: DataFrame) -> DataFrame:
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )
    return _as_single_part_chats(chats)


def _as_single_part_chats(chats: DataFrame) -> DataFrame:
    defaults = {
        "part": F.lit(0).cast("long"),
        "before": START,
        "after": ASSISTANT,
        "is_last": True,
    }
    return chats.withColumns({name: F.lit(value) for name, value in defaults.items()})


def _split_chats_into_parts(
    turns: DataFrame, costs: RepairCosts, turns_per_part: int
) -> DataFrame:
    @F.arrow_udf(_COST_MATRIX_TYPE)
    def compute_costs(roles: pa.Array) -> pa.Array:
        return pa.array(
            [compute_cost_matrix(part, costs) for part in roles.to_pylist()]
        )

    numbered = row_numbers(turns.distinct(), "place", [F.col("turn")], ["conv_id"])
    part = F.floor((F.col("place") - 1) / turns_per_part).alias("part")
    parts = materialize(
        numbered.groupBy("conv_id", part).agg(
            F.sort_array(F.collect_list("turn")).alias("turns")
        )
    )
    cost_matrices = parts.select(
        "conv_id", "part", compute_costs("turns.role").alias("crossing")
    )
    return parts.join(
        _resolve_boundary_states(cost_matrices, max(turns_per_part, 2)),
        ["conv_id", "part"],
    )


def _resolve_boundary_states(
    cost_matrices: DataFrame, parts_per_section: int
) -> DataFrame:
    """Return the `before` and `after` states and the `is_last` flag for each `conv_id` and `part`.

    Recursively groups parts into sections, which become the parts of the next level, until every
    chat has a single part.
    """
    if cost_matrices.filter("part > 0").isEmpty():
        return _as_single_part_chats(cost_matrices.select("conv_id"))

    @F.arrow_udf(_COST_MATRIX_TYPE)
    def combine_costs(sections: pa.Array) -> pa.Array:
        return pa.array([min_plus_product(section) for section in sections.to_pylist()])

    @F.arrow_udf("array<string>")
    def resolve_states(
        sections: pa.Array, before: pa.Array, after: pa.Array
    ) -> pa.Array:
        states = map(
            cheapest_states, sections.to_pylist(), before.to_pylist(), after.to_pylist()
        )
        return pa.array(states, pa.list_(pa.string()))

    sections = materialize(
        cost_matrices.groupBy(
            "conv_id", F.floor(F.col("part") / parts_per_section).alias("section")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "crossing"))).alias("members")
        )
        .withColumnRenamed("section", "part")
        .withColumn("crossing", combine_costs("members.crossing"))
    )
    states, pos = F.col("states"), F.col("at")
    return (
        sections.join(
            _resolve_boundary_states(sections, parts_per_section), ["conv_id", "part"]
        )
        .withColumn("states", resolve_states("members.crossing", "before", "after"))
        .select(
            "conv_id",
            "states",
            "is_last",
            F.posexplode("members.part").alias("at", "part"),
        )
        .select(
            *(
                "conv_id",
                "part",
                states[pos].alias("before"),
                states[pos + 1].alias("after"),
            ),
            (F.col("is_last") & (pos + 2 == F.size(states))).alias("is_last"),
        )
    )


def _render(parts: DataFrame, template: ChatTemplate, costs: RepairCosts) -> DataFrame:
    @F.arrow_udf("array<struct<turn: int, role: string, is_merged: boolean>>")
    def repair_roles(roles: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        solve = cache(
            lambda part_roles, *states: find_min_cost_repair(part_roles, costs, *states)
        )
        steps = map(
            solve, map(tuple, roles.to_pylist()), before.to_pylist(), after.to_pylist()
        )
        step_type = pa.struct(
            {"turn": pa.int32(), "role": pa.string(), "is_merged": pa.bool_()}
        )
        return pa.array(steps, pa.list_(step_type))

    def get_source_turn(step: Column) -> Column:
        return F.get("turns", step["turn"])

    def render_step(step: Column, pos: Column) -> Column:
        text = F.coalesce(get_source_turn(step)["text"], F.lit(""))
        for marker in template.reserved:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        openings = (
            F.when(step["role"] == role, tag) for role, tag in template.opening.items()
        )
        closing = F.when((pos > 0) | (F.col("before") != START), template.closing)
        message_boundary = F.concat_ws("", closing, *openings)
        prefix = F.when(step["is_merged"], template.between_merged).otherwise(
            message_boundary
        )
        return F.concat(prefix, text)

    def is_relabelled(step: Column) -> Column:
        return step["turn"].isNotNull() & ~get_source_turn(step)["role"].eqNullSafe(
            step["role"]
        )

    repairs = {
        "n_merged": (costs.merge, lambda step: step["is_merged"]),
        "n_relabelled": (costs.relabel, is_relabelled),
        "n_inserted": (costs.insert, lambda step: step["turn"].isNull()),
    }
    suffix = F.when(F.col("is_last"), template.closing)
    return (
        parts.withColumn("steps", repair_roles("turns.role", "before", "after"))
        .withColumns(
            {
                name: F.size(F.filter("steps", pred))
                for name, (_, pred) in repairs.items()
            }
        )
        .select(
            *("conv_id", "part", F.size("turns").alias("n_turns"), *repairs),
            sum(cost * F.col(name) for name, (cost, _) in repairs.items()).alias(
                "cost"
            ),
            F.filter("steps", lambda step: ~step["is_merged"])["role"].alias("roles"),
            F.concat_ws("", F.transform("steps", render_step), suffix).alias("text"),
        )
    )
