"""A prefix trie of conversations: which beginnings they share, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import run_folder

STRETCH = 16  # turns and ids are handled in stretches of two to this power
LANES = ["k1", "k2", "k3", "k4"]


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``conv_id`` as a long, ``depth`` (1 for a conversation's first turn), ``role`` and ``text``.

    Turns go by ``turn_col``, nulls first, then by role and text; null roles and texts are empty. Repeated rows are
    turns of their own. Rows without an id are left out.

    Rows are sorted over all tasks and counted from each task's first row on, so that a very long conversation
    is not numbered in one task. The sorted rows are written, which fixes what each task counted.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    path = f"{run_folder(turns.sparkSession, 'turns')}/sorted"
    rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    rows = turns.sparkSession.read.parquet(path)
    within = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    sizes = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")
    starts = sizes.select("conv_id", "part", before.alias("before"))
    return rows.withColumn("within", within).join(starts, ["conv_id", "part"]).select(
        "conv_id", (F.col("before") + F.col("within")).alias("depth"), "role", "text")


def _key(depth: Column, lanes: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, *lanes).cast("binary")))


def _prefixes(numbered: DataFrame) -> DataFrame:
    """Each turn as the end of a prefix: ``node`` and ``parent`` name the prefix with and without it, ``size`` and
    ``above`` are the code points in its text and in the texts before it.

    Prefixes are equal if their names are. A name digests four sums over its turns' hashes, which hold their
    places; sums of stretches are added up first, so no task runs through a whole long conversation.
    """
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    turns = numbered.select("conv_id", F.col("depth").cast("long").alias("depth"), F.length("text").cast("long").alias("size"),
                            F.shiftright("depth", STRETCH).alias("stretch"), *[h.alias(k) for k, h in zip(LANES, halves)])
    added = [*LANES, "size"]
    sums = turns.groupBy("conv_id", "stretch").agg(*[F.sum(c).alias(c) for c in added])
    before = Window.partitionBy("conv_id").orderBy("stretch")
    sums = sums.select("conv_id", "stretch", *[(F.sum(c).over(before) - F.col(c)).alias(f"{c}_before") for c in added])
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    running = {f"{c}_here": F.sum(c).over(within) + F.col(f"{c}_before") for c in added}
    turns = turns.join(sums, ["conv_id", "stretch"]).withColumns(running)
    return turns.select(
        "conv_id", "stretch", "depth", _key(F.col("depth"), [F.col(f"{k}_here") for k in LANES]).alias("node"),
        _key(F.col("depth") - 1, [F.col(f"{k}_here") - F.col(k) for k in LANES]).alias("parent"), "size",
        (F.col("size_here") - F.col("size")).alias("above"))


def conversation_trie(numbered: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all beginnings of conversations, and where each conversation ends in it.

    ``numbered`` holds turns as :func:`number_turns` gives them; ``ids`` may name, as ``conv_id``, conversations that
    have no turns. The first table has one row for each different sequence of first turns, the empty one included:
    ``node`` and ``parent`` (their names), ``conv_id`` and ``depth`` (it consists of that conversation's first turns;
    the smallest id is given), ``parent_conv_id``, ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (childless nodes below, or itself) and ``saved_tokens``: what its subtree's texts are shorter, in code
    points, than if every conversation held its own copy. The second has a ``node`` for each ``conv_id``. Without
    conversations, both are empty.

    Identical conversations collapse into one weighted sequence first. Sequences that begin no other are the leaves;
    weights are then added up over the prefixes of the sequences alone.
    """
    spark, folder = numbered.sparkSession, run_folder(numbered.sparkSession, "trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prefixes = stored(_prefixes(numbered), "prefixes")
    root = _key(F.lit(0), [F.lit(0)] * len(LANES))
    zero = F.lit(0).cast("long")
    ends = prefixes.select("conv_id", F.struct("depth", "node", (F.col("above") + F.col("size")).alias("total")).alias("end"))
    if ids is not None:
        ends = ends.union(ids.select(F.col("conv_id").cast("long"), F.struct(zero, root, zero)).where("conv_id is not null"))
    ends = stored(ends.groupBy("conv_id").agg(F.max("end").alias("end")).select("conv_id", "end.*"), "ends")
    inner = prefixes.select(F.col("parent").alias("node")).distinct()
    whole = ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"),
                                     F.max("depth").alias("last"), F.max("total").alias("total"))
    leaves = whole.join(inner, "node", "left_anti").select("node", F.lit(1).alias("leaf"))
    sequences = stored(whole.join(leaves, "node", "left").drop("node"), "sequences")

    def along(sequences: DataFrame) -> DataFrame:
        """Every prefix of every sequence, the empty one first."""
        tops = sequences.select("*", zero.alias("depth"), root.alias("node"), F.lit(None).cast("binary").alias("parent"),
                                zero.alias("size"), zero.alias("above"))
        parts = sequences.withColumn("stretch", F.explode(F.sequence(zero, F.shiftright("last", STRETCH))))
        return tops.unionByName(parts.join(prefixes, ["conv_id", "stretch"]).drop("stretch"))

    # The sequence with the smallest id owns a node. What it owns of its own path begins somewhere and runs to the end,
    # so the text before that place is enough to count each node's text once.
    nodes = stored(along(sequences).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.min("above").alias("above")), "nodes")
    owned = nodes.groupBy("conv_id").agg(F.min("above").alias("others"))
    shares = sequences.join(owned, "conv_id", "left").withColumn("others", F.coalesce("others", "total"))
    saved = F.col("weight") * (F.col("total") - F.col("above")) - (F.col("total") - F.greatest("others", "above"))
    savings = along(shares).groupBy("node").agg(F.sum(saved).alias("saved_tokens"))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(savings, "node").join(children, "node", "left"), "counted")
    # Nodes with a thousandth of all nodes as children are a thousand at most, and small enough to send to every task;
    # the children of all others are few enough to meet them in one.
    parents = counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowd = F.col("n_children") * 1000 >= counted.count()
    crowded, others = (parents.where(test).drop("n_children") for test in (crowd, ~crowd))
    near = counted.join(F.broadcast(crowded), "parent", "left")
    found = near.where("parent_conv_id is not null or parent is null").unionByName(
        near.where("parent_conv_id is null and parent is not null").drop("parent_conv_id").join(others, "parent"))
    return found.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                        F.coalesce("n_leaves", zero).alias("n_leaves"), "saved_tokens"), ends.select("node", "conv_id")


def digest_ids(ends: DataFrame, key: str = "node", id_col: str = "conv_id", name: str = "ends_sha256") -> DataFrame:
    """For each ``key``, the SHA-256 of its ids in ascending order, as decimal numbers with commas between.

    Many tasks turn stretches of ids into text; one task for each key only runs over the finished texts, however
    many ids there are.
    """
    ids = F.transform(F.array_sort(F.collect_list(id_col)), lambda i: i.cast("string"))
    texts = ends.groupBy(key, F.shiftright(id_col, STRETCH).alias("stretch")).agg(F.array_join(ids, ",").alias("ids"))
    dealt = texts.select(key, "stretch", "ids").repartition(key).sortWithinPartitions(key, "stretch")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digester = None, None
        for batch in batches:
            keys, found = [], []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if digester is not None and node == last:
                    digester.update(b",")
                else:
                    if digester is not None:
                        keys.append(last)
                        found.append(digester.hexdigest())
                    last, digester = node, hashlib.sha256()
                digester.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())], ["key", "digest"])
        if digester is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digester.hexdigest()])], ["key", "digest"])

    return dealt.mapInArrow(digest, "key binary, digest string").toDF(key, name)


def trie_report(numbered: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`conversation_trie`, each with a digest of the conversations that end there."""
    nodes, ends = conversation_trie(numbered, ids)
    nobody = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(digest_ids(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
