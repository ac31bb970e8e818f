"""Training examples from pairs of conversations, one preferred to the other.

Both conversations of a pair usually begin alike. Their longest common prefix
of turns is rendered once, as the prompt; what follows in either is rendered as
its completion, in segments that say whether a model should learn from them.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored
from lakeshore.operators.positions import with_row_ids

# Different messages of a pair in one output row. A longer pair fills several rows,
# so none is gathered in one place whatever its length, its turns and its id.
MESSAGES_PER_ROW = 64

LEARNED_ROLE = "assistant"


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


def _segments(said: Column) -> Column:
    """A turn's messages as text to learn or to skip: only what the assistant says, with its end mark, is learned."""

    def parts(m: Column) -> Column:
        skipped = F.struct(_header(m["role"]).alias("text"), F.lit(False).alias("learn"))
        spoken = F.struct(
            F.concat(m["text"], F.lit("<|im_end|>\n")).alias("text"), (m["role"] == LEARNED_ROLE).alias("learn")
        )
        return F.array(skipped, spoken)

    return F.flatten(F.transform(said, parts))


def _numbered(said: DataFrame) -> DataFrame:
    """The part of each message of pairs that may fill several, and the turn where the pair's sides part.

    Messages are known by a hash of their text, so that texts are not moved.
    They are numbered along one global order, which no task holds alone.
    """
    long = said.groupBy("pair").agg(F.count("turn").alias("rows")).where(F.col("rows") > MESSAGES_PER_ROW)
    long = stored(long.select("pair"), "long-pairs")
    known = said.select("pair", "turn", "role", "print", "in_chosen", "in_rejected").join(long, "pair", "left_semi")
    known = known.groupBy("pair", "turn", "role", "print").agg((F.max("in_chosen") & F.max("in_rejected")).alias("common"))
    # The checkpoint fixes each row's place, as numbering requires.
    known = with_row_ids(known.orderBy("pair", "turn", "role", "print").checkpoint(), "number")
    pairs = known.groupBy("pair").agg(
        F.min("number").alias("first"), F.min(F.when(~F.col("common"), F.col("turn"))).alias("forked")
    )
    part = F.floor((F.col("number") - F.col("first")) / MESSAGES_PER_ROW).alias("part")
    return stored(known.join(pairs, "pair").select("pair", "turn", "role", "print", part, "forked"), "message-parts")


def preference_examples(messages: DataFrame) -> DataFrame:
    """Render pairs of conversations with the same conv_id.

    `messages` has conv_id, turn, role, text, in_chosen and in_rejected. A
    message that both conversations have may be one row or two.

    Returns conv_id, part, prompt, chosen, rejected. `prompt` is the common
    beginning; the completions are arrays of (text, learn). Parts of up to 64
    different messages, numbered from 0, follow one another. Completions of equal
    conversations are empty, and so is what only one side has.

    Turns go by their number; a null number comes last. Messages that share a
    turn are ordered by role and text within a part, repeated ones count once, and a null role
    or text is an empty one. Conversations without an id belong to no pair and
    form one of their own.

    Texts of pairs that fit in one part are moved once. What a part needs to know
    of earlier ones is found from hashes.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    said = messages.select(
        # As a field, a null id equals another one in joins too.
        F.struct("conv_id").alias("pair"),
        turn.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("print"),
        "in_chosen",
        "in_rejected",
    )
    said = said.join(_numbered(said), ["pair", "turn", "role", "print"], "left")
    message = F.struct("turn", "role", "text", "in_chosen", "in_rejected")
    parts = said.groupBy("pair", F.coalesce("part", F.lit(0).cast("long")).alias("part")).agg(
        F.collect_set(message).alias("messages"), F.min("forked").alias("forked")
    )

    def side(flag: str) -> Column:
        own = F.filter("messages", lambda m: m[flag])
        return F.array_sort(F.array_distinct(F.transform(own, lambda m: F.struct(m["turn"], m["role"], m["text"]))))

    parts = parts.select("pair", "part", "forked", side("in_chosen").alias("chosen"), side("in_rejected").alias("rejected"))
    lone = F.concat(F.array_except("chosen", "rejected"), F.array_except("rejected", "chosen"))
    fork = F.array_min(F.transform(lone, lambda m: m["turn"]))
    parts = parts.withColumn("fork", F.coalesce("forked", fork))

    def common(m: Column) -> Column:
        return F.col("fork").isNull() | (m["turn"] < F.col("fork"))

    def completion(name: str) -> Column:
        return _segments(F.filter(name, lambda m: ~common(m))).alias(name)

    prompt = F.array_join(F.transform(_segments(F.filter("chosen", common)), lambda s: s["text"]), "").alias("prompt")
    return parts.select("pair.conv_id", "part", prompt, completion("chosen"), completion("rejected"))
