"""Reply trees turned into training conversations with a mask of the text to learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import run_folder

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on: no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def branches(replies: DataFrame, tree: str = "tree", node: str = "node", parent: str = "parent",
             score: str = "score", best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each reply tree, by their mean score: ``tree``, ``leaf``, ``node``
    and ``above``, the number of replies between the node and the leaf.

    ``node`` must be unique over the whole table; a reply whose parent is null or missing is a root. Null
    scores are left out of the mean, and paths without a score come last; ties go to the smaller leaf.

    Paths grow from the leaves by repeated self-joins. Every round doubles the steps that one join takes, so a
    tree of depth d needs log2(d) rounds, each written to the shared folder. Replies in a circle have no root:
    they raise an error.
    """
    spark, folder = replies.sparkSession, run_folder(replies.sparkSession, "branches")
    nodes = replies.select(F.col(tree).alias("tree"), F.col(node).alias("node"), F.col(parent).alias("parent"),
                           F.col(score).cast("double").alias("score"))
    known = nodes.select(F.col("node").alias("up"))
    leaves = nodes.join(nodes.select(F.col("parent").alias("node")).distinct(), "node", "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    steps = nodes.select("node", F.col("parent").alias("up")).join(known, "up").select("node", "up")
    length = 1
    limit = nodes.count()
    while True:
        steps.write.parquet(f"{folder}/steps-{length}")
        steps = spark.read.parquet(f"{folder}/steps-{length}")
        if steps.isEmpty():
            break
        if length > limit:
            raise ValueError("some replies answer each other in a circle")
        further = paths.join(steps, "node").select("tree", "leaf", F.col("up").alias("node"),
                                                   (F.col("above") + length).alias("above"))
        paths.union(further).write.parquet(f"{folder}/paths-{length}")
        paths = spark.read.parquet(f"{folder}/paths-{length}")
        steps = steps.join(steps.select(F.col("node").alias("up"), F.col("up").alias("top")), "up").select(
            "node", F.col("top").alias("up"))
        length *= 2
    means = (paths.join(nodes.select("node", "score"), "node").groupBy("tree", "leaf").agg(F.avg("score").alias("mean")))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc_nulls_last("mean"), "leaf"))
    chosen = means.withColumn("rank", rank).where(F.col("rank") <= best).select("leaf")
    return paths.join(chosen, "leaf").select("tree", "leaf", "node", "above")


def format_conversations(replies: DataFrame, tree: str = "tree", node: str = "node", parent: str = "parent",
                         role: str = "role", text: str = "text", score: str = "score", best: int = 1,
                         learn: str = "assistant") -> DataFrame:
    """One training text for each of the ``best`` branches of each reply tree (see :func:`branches`).

    A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break; control
    strings inside roles and texts are escaped reversibly. Returns ``tree``, ``leaf``, ``formatted`` and
    ``loss``: ``start`` (from 0) and ``length`` in code points of every text to learn, those of role ``learn``.
    Null roles and texts are empty ones.
    """
    messages = replies.select(F.col(node).alias("node"), F.coalesce(role, F.lit("")).alias("role"),
                              F.coalesce(text, F.lit("")).alias("text"))
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    turns = branches(replies, tree, node, parent, score, best).join(messages, "node").select(
        "tree", "leaf", "above", (F.col("role") == learn).alias("learnt"), head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head"))
    span = F.struct(F.col("start").cast("long").alias("start"), F.length("body").cast("long").alias("length"))
    all_turns = F.array_sort(F.collect_list(F.struct("start", "turn")))
    spans = F.array_sort(F.collect_list(F.when(F.col("learnt"), span)))
    return placed.groupBy("tree", "leaf").agg(
        F.array_join(F.transform(all_turns, lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation."""
    raw = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(raw, lambda t: F.struct(
        _unescape_role(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before they were escaped."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def as_replies(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Linear conversations as reply trees: every row answers the one before it.

    Rows go by turn, null turns last, then by role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy(id_col).orderBy(F.asc_nulls_last(turn_col), "role", "text")
    numbered = conversations.select(id_col, "role", "text", F.row_number().over(order).alias("n"))

    def key(n: Column) -> Column:
        return F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("null")), n.cast("string"))

    return numbered.select(F.col(id_col).alias("tree"), key(F.col("n")).alias("node"),
                           F.when(F.col("n") > 1, key(F.col("n") - 1)).alias("parent"), "role", "text",
                           F.lit(1.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result."""
    done = format_conversations(as_replies(conversations)).withColumns(
        {"turns": read_turns(F.col("formatted")), "learnt": F.array_join(read_loss(F.col("formatted"), F.col("loss")), "")})
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
