"""Turn trees of chat messages into training conversations.

A message may have several replies, so a tree holds one conversation per leaf.  Self-joins that double
their reach each time give every message its depth and the summed score of its path from the root; the
best leaves are chosen by that score, and the same joins, read backwards, list the messages above each.
A chosen path becomes one text in a template with marked turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import save

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """Text that cannot hold a control string: each ``<|`` gets a backslash between its characters.

    ``<\\|`` gets a second one, and so on, so that ``unescaped`` finds every text again.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def conversation_tree(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Linear conversations as message trees in which every message replies to the one before it.

    Turns with equal or null numbers are put in order of role and text.
    """
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(turn_col, "role", "text")).cast("long")
    return turns.select(F.col(id_col).alias("tree_id"), place.alias("message_id"), "role", "text").select(
        "*", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score")
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree.

    Returns ``tree_id, branch`` (from 1), ``message_id, place`` (from 1 at the root).  Paths rank by
    summed score, then length, then the smaller leaf id; a null score counts zero.  A message whose
    parent is not in its tree is a root.  Message ids are unique in a tree; messages that lead to no
    root, because they reply to each other in a circle, are left out.
    """
    spark = messages.sparkSession
    keys = ["tree_id", "message_id"]
    known = messages.select("tree_id", F.col("message_id").alias("above"), F.lit(True).alias("found"))
    reached = save(
        spark,
        messages.select(*keys, F.col("parent_id").alias("above"), F.coalesce("score", F.lit(0.0)).alias("score"))
        .join(known, ["tree_id", "above"], "left")
        .select(*keys, F.when(F.col("found"), F.col("above")).alias("above"), "score", F.lit(1).alias("depth")),
        "message-links",
    )
    total = reached.count()
    complete, steps = reached.filter("above is null"), []
    # Only messages that have not reached their root yet take part in the next, doubled step.
    while (climbing := reached.filter("above is not null")).limit(1).count() and 1 << len(steps) <= total:
        steps.append(climbing)
        upper = complete.unionByName(climbing).select(
            "tree_id",
            F.col("message_id").alias("above"),
            F.col("above").alias("next"),
            F.col("score").alias("more"),
            F.col("depth").alias("further"),
        )
        reached = save(
            spark,
            climbing.join(upper, ["tree_id", "above"]).select(
                *keys,
                F.col("next").alias("above"),
                (F.col("score") + F.col("more")).alias("score"),
                (F.col("depth") + F.col("further")).alias("depth"),
            ),
            "message-links",
        )
        complete = complete.unionByName(reached.filter("above is null"))
    parents = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("depth"), "message_id")
    paths = (
        complete.join(parents, keys, "left_anti")
        .withColumn("branch", F.row_number().over(order))
        .filter(F.col("branch") <= branches)
        .select(*keys, "branch", F.col("depth").alias("place"))
    )
    for power, climbing in reversed(list(enumerate(steps))):
        higher = (
            paths.join(climbing.select(*keys, "above"), keys)
            .select("tree_id", F.col("above").alias("message_id"), "branch", (F.col("place") - (1 << power)).alias("place"))
        )
        paths = save(spark, paths.unionByName(higher), "paths")
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One training text per chosen path of ``messages(tree_id, message_id, parent_id, role, text, score)``.

    Returns ``tree_id, branch, text`` and ``loss_spans``: start (from 0) and length, in code points, of
    each text by ``learn_from``, the only parts a model should learn to write.  A null text or role is
    empty; roles are percent-encoded, texts escaped, so ``read_turns`` gives both back exactly.
    """
    body = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = best_paths(messages, branches).join(
        messages.select("tree_id", "message_id", "role", head.alias("head"), body.alias("body")), ["tree_id", "message_id"]
    )
    path = Window.partitionBy("tree_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("head") + F.length("body") + len(TURN_END)
    end = F.sum(length).over(path)
    learnt = F.when(
        F.col("role") == learn_from,
        F.struct((end - len(TURN_END) - F.length("body")).alias("start"), F.length("body").cast("long").alias("length")),
    )
    return (
        turns.select(
            "tree_id", "branch", "place", F.concat("head", "body", F.lit(TURN_END)).alias("turn"), learnt.alias("span")
        )
        .groupBy("tree_id", "branch")
        .agg(F.array_sort(F.collect_list(F.struct("place", "turn", "span"))).alias("turns"))
        .select(
            "tree_id",
            "branch",
            F.array_join("turns.turn", "").alias("text"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(
            F.url_decode(F.substring_index(F.substring(t, len(TURN_START) + 1, 1 << 30), "\n", 1)).alias("role"),
            unescaped(F.regexp_replace(t, r"^[^\n]*\n", "")).alias("text"),
        ),
    )


def read_learnt(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    spans = F.transform(loss_spans, lambda s: unescaped(F.substr(text, s["start"] + 1, s["length"])))
    return F.array_join(spans, "")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe each result, read back from the formatted text.

    Per ``conv_id``: the number of turns, a SHA-256 over role and text of all turns, the code points and
    SHA-256 of the text to learn from, and the length of the whole.
    """
    formatted = format_conversations(conversation_tree(turns))
    read = formatted.select(
        F.col("tree_id").alias("conv_id"),
        read_turns(F.col("text")).alias("turns"),
        read_learnt(F.col("text"), F.col("loss_spans")).alias("learnt"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
