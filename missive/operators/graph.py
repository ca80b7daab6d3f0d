"""Graph analyses of the mail network, as iterated DataFrame joins.

Nodes are people: lower-cased bare addresses, so display names and case do
not split a person in two. Links come from ``message_edges``.

Every algorithm here is a loop of join + aggregate steps over node and
link tables that stay distributed; the driver only reads one number per
round (how many values changed) to decide when to stop. Each round's
result is persisted, and every few rounds it is checkpointed to the
session's shared checkpoint folder, which cuts the lineage so that a lost
executor costs one round, not the whole history.

Aggregations replace per-node collections: the "best label among the
neighbours" of label propagation is a ``min`` over (-weight, label)
structs, combined map-side, so a hub with millions of neighbours is never
gathered into one task.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions import addresses as A
from missive.session import checkpoint_root, scratch_dir, stored

CHECKPOINT_EVERY = 5
SALTS = 16


class _Rounds:
    """Persists the results of iterated rounds and checkpoints them periodically.

    Rounds are chained lazily; a persisted round is computed once even when
    the next round reads it twice. Older rounds are released only after an
    action has materialized the newer ones (``settle``).
    """

    def __init__(self, spark, every: int = CHECKPOINT_EVERY):
        self.every = every
        self.held: list[DataFrame] = []
        checkpoint_root(spark)

    def keep(self, df: DataFrame, round_no: int) -> DataFrame:
        if round_no % self.every == 0:
            return df.checkpoint(eager=True)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.held.append(kept)
        return kept

    def settle(self, keep_last: int = 1):
        """Release all but the newest rounds; call after an action."""
        while len(self.held) > keep_last:
            self.held.pop(0).unpersist()

    def release(self):
        for df in self.held:
            df.unpersist()
        self.held = []


def address_nodes(edges: DataFrame) -> DataFrame:
    """Distinct lower-cased bare addresses of senders and recipients."""
    return (edges.select(A.address_key(F.col("sender")).alias("node"))
            .unionByName(edges.select(A.address_key(F.col("recipient")).alias("node")))
            .distinct())


def directed_links(edges: DataFrame) -> DataFrame:
    """(src, dst, weight): edges between different addresses, counted."""
    return (edges.select(A.address_key(F.col("sender")).alias("src"), A.address_key(F.col("recipient")).alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def undirected_links(edges: DataFrame) -> DataFrame:
    """(a, b, weight) with a < b: edges either way between two addresses."""
    d = directed_links(edges)
    return (d.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
            .groupBy("a", "b").agg(F.sum("weight").cast("bigint").alias("weight")))


def both_directions(links: DataFrame) -> DataFrame:
    """(src, dst) for each undirected link (a, b), both ways."""
    return (links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def with_self_links(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(src, dst, is_self): the given links plus a link from every node to itself.

    The self link carries a node's own value into the aggregation of its
    neighbours' values, so a round reads the previous round once.
    """
    return (pairs.select("src", "dst", F.lit(False).alias("is_self"))
            .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                      F.lit(True).alias("is_self"))))


def join_few(rows: DataFrame, values: DataFrame, key: str, by: str = "node") -> DataFrame:
    """Join many ``rows`` with ``values``, which has one row for each ``key``.

    Most rows may share one key (a component that holds almost every node),
    so each value is copied ``SALTS`` times and the rows of a key are dealt
    over the copies by ``by``.
    """
    copies = values.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(SALTS)).cast("int"))
            .join(copies, [key, "_salt"]).drop("_salt"))


def numbered(nodes: DataFrame, links: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with a number ``id`` each, in the order of their hashes within
    a task, and ``links`` (a, b) between these numbers, written under ``path``.

    Rounds over numbers move a fraction of the bytes that names take.
    """
    ids = stored(nodes.select("node").repartition("node").sortWithinPartitions(F.xxhash64("node"))
                 .select("node", F.monotonically_increasing_id().alias("id")), f"{path}/ids")
    for end in "ab":
        links = (links.join(ids.withColumnRenamed("node", end), end)
                 .select(F.col("id").alias(end), *(c for c in "ab" if c != end)))
    return ids, stored(links.select("a", "b"), f"{path}/links-0")


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node of its group.

    Groups are contracted. Each round every node with links moves to the
    smallest number among itself and its neighbours, and links move along; those
    that then join a node with itself, or repeat another, go. Numbers follow
    hashes, so chains don't run along them and the links left shrink by a
    factor each round. When none are left, the moves are followed from the last
    round back to the first, each over the nodes that its round still had.
    """
    path = scratch_dir(nodes.sparkSession, "components")
    ids, links = numbered(nodes, links, path)
    moves = []
    while not links.isEmpty():
        least = both_directions(links).groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("to"))
        moves.append(stored(least.select("node", F.least("node", "to").alias("to")), f"{path}/moves-{len(moves)}"))
        a, b = (moves[-1].select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")) for end in "ab")
        links = stored(links.join(a, "a").join(b, "b").filter("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                       f"{path}/links-{len(moves)}")
    labels = ids.select("node", F.col("id").alias("group"))
    if moves:
        ends = moves.pop()
        while moves:
            ends = follow(moves.pop(), "to", ends)
        labels = follow(labels.withColumnRenamed("group", "to").withColumn("id", F.col("to")), "id", ends).select("node", F.col("to").alias("group"))
    labels = stored(labels, f"{path}/groups")
    names = labels.groupBy("group").agg(F.min("node").alias("component"))
    return stored(join_few(labels, names, "group").select("node", "component"), f"{path}/labels")


def follow(rows: DataFrame, key: str, moves: DataFrame) -> DataFrame:
    """``rows`` with ``to`` moved on where ``moves`` has a row for ``key``."""
    on = moves.select(F.col("node").alias("_from"), F.col("to").alias("_to"))
    return (rows.join(on, rows[key] == F.col("_from"), "left")
            .select(*(c for c in rows.columns if c != "to"), F.coalesce("_to", "to").alias("to")))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component, size): the groups of ``component_labels`` with the
    number of nodes in each."""
    labels = component_labels(nodes, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_few(labels, sizes, "component").select("node", "component", "size")


def correspondence_components(edges: DataFrame) -> DataFrame:
    """People grouped by who mails whom, directly or through others."""
    cc = connected_components(address_nodes(edges), undirected_links(edges))
    return cc.select(F.col("node").alias("address"), "component", "size")


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             extrapolate_every: int = 12) -> DataFrame:
    """Weighted PageRank with uniform teleport; dangling rank spreads over all nodes.

    ``links`` is (src, dst, weight); a link carries the share weight / (sum
    of its source's weights) of the source's rank. Each round is

        rank'(v) = (1 - d) / N + d * (in(v) + D / N)

    where in(v) sums rank * share over the links into v and D is the rank
    held by nodes without outgoing links. Every node also gets a self link
    of share 0 that carries its previous two ranks and its dangling flag,
    so a round reads the previous ranks once: one join of the links with
    the ranks and one aggregation per destination, combined map-side. The
    link table is partitioned by source once and kept, and the ranks come
    out of the aggregation partitioned by node, so the join needs no
    shuffle of its own. D, the largest change and the total are one small
    aggregate read by the driver per round; D enters the next round as a
    constant. Rounds stop once no rank moves by more than ``tol``.

    The slowest part of the error of plain power iteration shrinks by the
    factor d per round (and alternates in sign on two-way mail loops), so
    every ``extrapolate_every`` rounds the ranks are replaced by the power
    extrapolation (x_k - d^2 x_(k-2)) / (1 - d^2), which removes both parts
    at once (Haveliwala et al., "Computing PageRank using Power
    Extrapolation", 2003). It is a column expression on the round's table;
    the rounds that follow still run to the same stopping rule, so the
    fixed point is the same and only the number of rounds drops (by about
    40% on mail graphs). Error parts of other shapes (closed loops of four
    or more people, or fast parts not yet decayed early on) grow under
    extrapolation, so an extrapolated round is kept only if the round after
    it moves the ranks less than the plain round before it did; otherwise
    the job returns to that plain round, at the cost of one round, and
    doubles the interval to the next try. ``extrapolate_every=0`` gives
    plain iteration.

    The rank table of every round (one row per node, small next to the
    links) is checkpointed: the plan of a round never grows with the rounds
    before it, and a lost executor costs at most the current round.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_weight = links.groupBy("src").agg(F.sum("weight").alias("_w"))
    real = (links.join(out_weight, "src")
            .select("src", "dst", (F.col("weight") / F.col("_w")).alias("share"), F.lit(False).alias("is_self")))
    selfs = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                         F.lit(0.0).alias("share"), F.lit(True).alias("is_self"))
    graph = (real.unionByName(selfs).repartition(parts, "src")
             .persist(StorageLevel.MEMORY_AND_DISK))
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    ranks = (nodes.select("node").join(has_out, "node", "left")
             .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"),
                     F.lit(1.0 / n).alias("rank"), F.lit(1.0 / n).alias("prev"))
             .checkpoint(eager=True))
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    total = 1.0
    d2 = damping * damping
    interval = extrapolate_every
    next_try = interval
    fallback = None
    for round_no in count(1):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (graph.join(ranks.select(F.col("node").alias("src"), "rank", "prev", "dangling"), "src")
               .groupBy(F.col("dst").alias("node"))
               .agg(F.sum(F.col("rank") * F.col("share")).alias("_in"),
                    F.max(F.when(F.col("is_self"), F.col("rank"))).alias("_prev"),
                    F.max(F.when(F.col("is_self"), F.col("prev"))).alias("_prev2"),
                    F.max(F.when(F.col("is_self"), F.col("dangling"))).alias("dangling"))
               .select("node", "dangling", (F.lit(base) + damping * F.col("_in")).alias("rank"), "_prev", "_prev2")
               .checkpoint(eager=True))
        summary = new.agg(F.max(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"),
                          F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("d"),
                          F.sum(F.when(F.col("dangling"), F.col("_prev2"))).alias("d_prev2"),
                          F.sum("rank").alias("total")).first()
        delta = summary["delta"]
        if fallback is not None:
            plain, plain_mass, plain_delta = fallback
            fallback = None
            if delta is not None and delta >= plain_delta:
                # Extrapolation enlarged some error parts: resume from the
                # plain round before it and wait twice as long to try again.
                interval *= 2
                next_try = round_no - 1 + interval
                ranks, dangling_mass = plain, plain_mass
                continue
        dangling_mass, total = summary["d"] or 0.0, summary["total"]
        plain = new.select("node", "dangling", "rank", F.col("_prev").alias("prev"))
        if delta is None or delta <= tol:
            ranks = plain
            break
        if interval and round_no >= 2 and round_no >= next_try:
            next_try = round_no + interval
            fallback = (plain, dangling_mass, delta)
            ranks = new.select("node", "dangling",
                               ((F.col("rank") - d2 * F.col("_prev2")) / (1.0 - d2)).alias("rank"),
                               F.col("rank").alias("prev"))
            # Extrapolation is linear, so the dangling mass extrapolates the same way.
            dangling_mass = (dangling_mass - d2 * (summary["d_prev2"] or 0.0)) / (1.0 - d2)
        else:
            ranks = plain
    graph.unpersist()
    # Rounding leaves the total a few ulps from 1; the ranks are scaled to sum to 1.
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def address_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    nodes = address_nodes(edges)
    ranks = pagerank(nodes, directed_links(edges), damping, tol)
    return ranks.select(F.col("node").alias("address"), "rank")


def hop_distances(links: DataFrame, source: str) -> DataFrame:
    """(node, hops): shortest directed hop count from ``source`` (breadth-first)."""
    spark = links.sparkSession
    rounds = _Rounds(spark, every=1)
    adj = links.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    seen = rounds.keep(spark.createDataFrame([(source, 0)], "node string, hops int"), 1)
    frontier = seen
    hops = 0
    while True:
        hops += 1
        reached = (adj.join(frontier.select(F.col("node").alias("src")), "src")
                   .select(F.col("dst").alias("node")).distinct()
                   .join(seen.select("node"), "node", "left_anti")
                   .select("node", F.lit(hops).alias("hops")))
        reached = rounds.keep(reached, hops + 1)
        if reached.limit(1).count() == 0:
            break
        seen = rounds.keep(seen.unionByName(reached), hops + 1)
        rounds.settle(keep_last=2)
        frontier = reached
    adj.unpersist()
    return seen


def busiest_sender_address(messages: DataFrame) -> str | None:
    """Lower-cased bare address of the sender with the most messages (ties: smallest)."""
    row = (messages.filter(F.col("sender").isNotNull())
           .groupBy(A.address_key(F.col("sender")).alias("a")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("a")).limit(1).collect())
    return row[0]["a"] if row else None


def hop_distance_from_address(edges: DataFrame, source: str) -> DataFrame:
    """How many directed mail hops separate each reachable address from ``source``."""
    key = source.strip()
    if "<" in key and ">" in key:
        key = key[key.index("<") + 1:key.index(">")]
    d = hop_distances(directed_links(edges), key.strip().lower())
    return d.select(F.col("node").alias("address"), F.col("hops").cast("int").alias("hops"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """(address, degree, n_triangles) on the undirected simple graph.

    Each link is oriented from the lower-ranked to the higher-ranked end
    (rank = degree, then address). Wedges are formed only along oriented
    links, so a node's wedges use its out-links, whose number is at most
    about sqrt(2 * links): hubs do not produce quadratic wedge counts.
    Each triangle is found exactly once and credited to its three nodes.
    """
    links = undirected_links(edges).select("a", "b").persist(StorageLevel.MEMORY_AND_DISK)
    both = both_directions(links)
    degree = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    ranked = degree.select("node", F.struct("degree", "node").alias("r"))
    ra = ranked.select(F.col("node").alias("a"), F.col("r").alias("ra"))
    rb = ranked.select(F.col("node").alias("b"), F.col("r").alias("rb"))
    oriented = (links.join(ra, "a").join(rb, "b")
                .select(F.when(F.col("ra") < F.col("rb"), F.col("a")).otherwise(F.col("b")).alias("u"),
                        F.when(F.col("ra") < F.col("rb"), F.col("b")).otherwise(F.col("a")).alias("v"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    first = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    second = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    wedges = first.join(second, "y")
    closing = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    triangles = wedges.join(closing, ["x", "z"])
    credits = (triangles.select(F.explode(F.array("x", "y", "z")).alias("node"))
               .groupBy("node").agg(F.count(F.lit(1)).alias("n_triangles")))
    result = (degree.join(credits, "node", "left")
              .select(F.col("node").alias("address"), "degree",
                      F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles")))
    isolated = (address_nodes(edges).join(degree, "node", "left_anti")
                .select(F.col("node").alias("address"), F.lit(0).cast("bigint").alias("degree"),
                        F.lit(0).cast("bigint").alias("n_triangles")))
    return result.unionByName(isolated)


def broker_addresses(triangles: DataFrame) -> DataFrame:
    """Neighbour pairs a node bridges: pairs of its neighbours not linked to each other."""
    return (triangles.filter(F.col("degree") >= 2)
            .select("address", "degree",
                    (F.col("degree") * (F.col("degree") - 1) / 2 - F.col("n_triangles")).cast("bigint")
                    .alias("n_bridged_pairs")))


def label_propagation(nodes: DataFrame, links: DataFrame, rounds_total: int = 10) -> DataFrame:
    """Synchronous weighted label propagation for ``rounds_total`` rounds.

    Each node with neighbours takes the label with the largest summed link
    weight among its neighbours' labels, ties to the smallest label. A
    zero-weight self link lets isolated nodes keep their own label while
    never outvoting a real neighbour.
    """
    spark = nodes.sparkSession
    rounds = _Rounds(spark)
    adj = (links.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
           .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight"))
           .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                     F.lit(0).cast("bigint").alias("weight")))
           .persist(StorageLevel.MEMORY_AND_DISK))
    labels = rounds.keep(nodes.select("node", F.col("node").alias("label")), 1)
    for round_no in range(2, rounds_total + 2):
        votes = (adj.join(labels.select(F.col("node").alias("dst"), "label"), "dst")
                 .groupBy("src", "label").agg(F.sum("weight").alias("w")))
        best = votes.groupBy(F.col("src").alias("node")).agg(
            F.min(F.struct((-F.col("w")).alias("nw"), "label")).alias("b"))
        labels = rounds.keep(best.select("node", F.col("b.label").alias("label")), round_no)
        if round_no % rounds.every:
            labels.count()
        rounds.settle()
    adj.unpersist()
    return labels


def community_labels(edges: DataFrame, rounds_total: int = 10) -> DataFrame:
    labels = label_propagation(address_nodes(edges), undirected_links(edges), rounds_total)
    return labels.select(F.col("node").alias("address"), F.col("label").alias("community"))


def reply_threads(pairs: DataFrame) -> DataFrame:
    """Messages linked by answers, directly or through a chain of answers."""
    times = (pairs.select(F.col("initial_path").alias("node"), F.col("initial_sent_at").alias("t"))
             .unionByName(pairs.select(F.col("response_path").alias("node"), F.col("response_sent_at").alias("t")))
             .groupBy("node").agg(F.min("t").alias("t")))
    links = (pairs.select(F.least("initial_path", "response_path").alias("a"),
                          F.greatest("initial_path", "response_path").alias("b")).distinct())
    cc = connected_components(times.select("node"), links)
    first = cc.join(times, "node").groupBy("component").agg(F.min("t").alias("first_sent_at"))
    return (join_few(cc, first, "component")
            .select(F.col("node").alias("path"), F.col("component").alias("thread_id"),
                    F.col("size").alias("thread_size"), "first_sent_at"))


def response_chains(pairs: DataFrame, threads: DataFrame) -> DataFrame:
    """Longest chain of answers to answers inside each thread.

    Only links whose reply is strictly later than the original are used,
    so the graph has no cycles. A round keeps the links that go on from a message
    which a link of the round before led to: those that end some chain of that
    length. Each round therefore reads only what the one before it left, and the
    last round with a link to a message gives its depth. Each round is a partition
    of one written table, so the plan stays the same however long the chains are.
    """
    spark = pairs.sparkSession
    path = scratch_dir(spark, "response_chains")
    links = (pairs.filter(F.col("response_sent_at") > F.col("initial_sent_at"))
             .select(F.col("initial_path").alias("src"), F.col("response_path").alias("dst")).distinct())
    for depth in count(1):
        links = stored(links, f"{path}/depth={depth}")
        if links.isEmpty():
            break
        links = links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
    depths = (spark.read.schema("dst string, depth int").parquet(path)
              .groupBy(F.col("dst").alias("node")).agg(F.max("depth").alias("depth")))
    return (threads.join(depths, threads["path"] == depths["node"], "left")
            .groupBy("thread_id").agg(F.coalesce(F.max("depth"), F.lit(0)).alias("max_depth")))
