"""Format logged chat turns as training text, dropping conversations that are prefixes of others.

A service that logs the full history with each request stores a conversation once per reply. A
rolling hash over the turns finds every conversation that is a prefix of another, and an anti-join
keeps the maximal ones. Only built-in functions are used, and the text is shuffled once.

Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. They are
ordered by turn number, which may start anywhere and have gaps. Ties are broken by digest, and
duplicate rows count once. A null role defaults to ``unknown`` and null text to an empty string.
Rows with a null ``conv_id`` are dropped.

Conversations are partitioned into *parts* of ``part_turns`` turn numbers, so no task has to hold
all of a very long conversation. Turns with a null turn number sort last in part 0.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lag,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from logweir.llm.frames import materialize, scratch
from logweir.operators.components import Save

TURNS_PER_PART = 4096

_PART_KEYS = ["conv_id", "part"]
# The rolling hash consists of two independent 64-bit halves.
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: ``opening``, role, ``separator``, text and ``closing``.

    A ``reserved`` marker inside a role or text is escaped with a zero-width space after its first
    character, so it cannot be mistaken for a turn delimiter. Defaults to ChatML.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        pattern = "|".join(
            f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.reserved
        )
        return (
            regexp_replace(text, pattern, "$0\N{ZERO WIDTH SPACE}") if pattern else text
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations, one row per part; most conversations have only part 0.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the 0-based,
    end-exclusive code point ranges of the trained role's text and closing markers. Identical
    conversations are deduplicated, keeping the smallest id.
    """
    turns_df = _normalize_turns(turns_df, part_turns)
    with scratch(turns_df.sparkSession) as save:
        maximal_parts_df = materialize(_drop_prefix_conversations(turns_df, save))
    return _render(turns_df.join(maximal_parts_df, _PART_KEYS), template)


def _normalize_turns(turns_df: DataFrame, part_turns: int) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    turn = col("turn").cast("bigint")
    return turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        call_function("div", coalesce(turn, lit(0)), lit(part_turns)).alias("part"),
        coalesce(turn, lit(2**63 - 1)).alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _drop_prefix_conversations(turns_df: DataFrame, save: Save) -> DataFrame:
    """Drop prefix and duplicate conversations; return the other parts with a 0-based ``number``."""
    digests_df = save(
        turns_df.select(*_PART_KEYS, "turn", "digest").distinct(), "digests"
    )
    numbered_df = _running(digests_df, F.sum, Column.__add__, position=lit(1))
    # Each term depends on its turn's position, so their XOR identifies a whole prefix.
    terms = {half: xxhash64(lit(half), "position", "digest") for half in _HASH_COLUMNS}
    hashed_df = _running(numbered_df, bit_xor, Column.bitwiseXOR, **terms)
    prefixes_df = hashed_df.select(
        *_PART_KEYS,
        "position",
        struct(*_HASH_COLUMNS).alias("through"),
        struct(
            *(col(half).bitwiseXOR(terms[half]).alias(half) for half in _HASH_COLUMNS)
        ).alias("before"),
    )
    prefixes_df = save(prefixes_df, "prefixes")

    conv_hashes_df = prefixes_df.groupBy("conv_id").agg(
        max_by("through", "position").alias("whole")
    )
    deduplicated_df = conv_hashes_df.groupBy("whole").agg(
        F.min("conv_id").alias("conv_id")
    )
    proper_prefixes_df = prefixes_df.selectExpr("before AS whole").distinct()
    maximal_df = deduplicated_df.join(proper_prefixes_df, "whole", "anti")
    parts_df = (
        prefixes_df.select(*_PART_KEYS).distinct().join(maximal_df, "conv_id", "semi")
    )
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    return parts_df.withColumn("number", row_number().over(conv_window) - 1)


def _running(
    turns_df: DataFrame,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    **values: Column,
) -> DataFrame:
    """Add running aggregates per conversation, computed per part and seeded by earlier parts."""
    totals_df = turns_df.groupBy(*_PART_KEYS).agg(
        *(aggregate(v).alias(name) for name, v in values.items())
    )
    preceding_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    seed = struct(
        *(aggregate(col(name)).over(preceding_window).alias(name) for name in values)
    )
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "digest")
    running_columns = {
        name: combine(
            coalesce(f"seed.{name}", lit(0)), aggregate(value).over(part_window)
        )
        for name, value in values.items()
    }
    seeded_df = turns_df.join(
        totals_df.select(*_PART_KEYS, seed.alias("seed")), _PART_KEYS
    )
    return seeded_df.withColumns(running_columns).drop("seed")


def _render(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "digest")
    dedup_key = struct("turn", "digest")
    is_first_occurrence = ~dedup_key.eqNullSafe(lag(dedup_key).over(part_window))
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    formatted_turns_df = (
        turns_df.withColumn("is_new", is_first_occurrence)
        .filter("is_new")
        .withColumn(
            "head", concat(lit(template.opening), role, lit(template.separator))
        )
        .withColumn("body", concat(text, lit(template.closing)))
        .withColumn("end", F.sum(length("head") + length("body")).over(part_window))
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    turn_texts = collect_list(struct("end", concat("head", "body").alias("piece")))
    rendered_df = formatted_turns_df.groupBy(*_PART_KEYS, "number").agg(
        count("*").alias("n_turns"),
        array_join(sort_array(turn_texts).piece, "").alias("text"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("trained_spans"),
    )
    return rendered_df.drop("part").withColumnRenamed("number", "part")
