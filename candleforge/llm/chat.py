"""Chat transcripts from reply trees.

Every root-to-leaf path of a tree of messages is a conversation. Paths are found by self-joins that double their reach
each time; the best ones by score are formatted with a template that marks each turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleforge.llm.columns import let
from candleforge.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
#: Paths of more messages than this are refused; a reply that leads into a circle of parents has no end.
MOST_MESSAGES = 1 << 21
#: Strings that steer a chat model: they are changed inside texts by a backslash after their first character.
CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)(", r"\\(\\*)(", 1), "$1$2$3")


def paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, up): each message of each root-to-leaf path, ``up`` steps above the leaf.

    ``messages``: tree_id, message_id (unique in its tree), parent_id. A message whose parent is null or missing is a
    root. Messages in a circle of parents are on no path.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    inner = nodes.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = nodes.join(inner, ["tree_id", "message_id"], "left_anti")
    found = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps, reach = stored(nodes.join(known, ["tree_id", "parent_id"], "left_semi").select("tree_id", "message_id", "parent_id"), "jumps"), 1
    while not jumps.isEmpty():
        further = found.join(jumps, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.col("parent_id").alias("message_id"), (F.col("up") + reach).alias("up"))
        found = stored(found.union(further), "paths")
        next_jump = jumps.select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("above"))
        jumps = stored(jumps.join(next_jump, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("above").alias("parent_id")), "jumps")
        reach *= 2
        if reach >= MOST_MESSAGES:
            if not leaves.join(jumps, ["tree_id", "message_id"], "left_semi").isEmpty():
                raise ValueError(f"a path has more than {reach} messages, or leads into a circle of parents")
            break
    return found


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each tree, each formatted: tree_id, leaf_id, rank, formatted, loss_spans.

    ``messages``: tree_id, message_id, parent_id, role, text, score. A path's score is the mean of its messages' scores
    (null: 0); ties go to the smaller leaf_id. Rows without a tree_id belong to no tree and are left out. Null texts and roles count as empty; line breaks in roles become spaces.
    ``loss_spans`` are the (start, length) of the assistant's texts in ``formatted``, from 1 and in characters.
    """
    members = paths(messages)
    scores = members.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
    scores = scores.groupBy("tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).drop("score")
    # Texts are fetched for the chosen paths only.
    members = members.join(chosen, ["tree_id", "leaf_id"]).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    role = F.regexp_replace(F.coalesce("role", F.lit("")), "\n", " ")
    turn = F.struct((-F.col("up")).alias("at"), escape(role).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    whole = members.groupBy("tree_id", "leaf_id", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    marked = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n")))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, t: let(
            s["at"] + len(START) + F.length(t["role"]) + 1,
            lambda start: F.struct(
                (start + F.length(t["text"]) + len(END) + 1).alias("at"),
                F.when(t["role"] == "assistant", F.concat(s["spans"], F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length"))))).otherwise(s["spans"]).alias("spans"),
            ),
        ),
        lambda s: s["spans"],
    )
    return whole.select("tree_id", "leaf_id", "rank", F.array_join(marked, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation, as they were before escaping."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    bodies = let(parts, lambda p: F.slice(p, F.lit(1), F.size(p) - 1))
    plain = F.transform(bodies, lambda b: F.substring(b, F.lit(len(START) + 1), F.length(b)))
    return F.transform(plain, lambda b: let(F.instr(b, F.lit("\n")), lambda at: F.struct(unescape(F.substring(b, F.lit(1), at - 1)).alias("role"), unescape(F.substring(b, at + 1, F.length(b))).alias("text"))))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def reply_chain(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as trees of one branch: each row answers the one before it.

    Rows of the same turn follow each other by role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.withColumn("message_id", F.row_number().over(order).cast("long"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.select(F.col("conv_id").alias("tree_id"), "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))
