"""The friend graph: edges, triangles, components, PageRank and suggestions.

Friend lists are per distinct user_id: the friends text split on commas,
pieces trimmed, empty pieces and ``None`` dropped.  The undirected graph G
has the distinct user ids as vertices and an edge between two different
users when either lists the other.

Iterative algorithms run as a short driver loop of distributed steps; each
step's result is checkpointed to the shared folder (reliable checkpoints),
so lineage stays short and a lost executor never forces a replay from the
start.  Only scalars (a convergence measure) come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.categories import id_list
from bizlens.operators.shared import best_by_shared_partners, number_ids, with_ids
from bizlens.sources.raw import read_raw
from bizlens.workspace import cut_lineage

#: So few edges are quicker to join in one task than to shuffle.
FEW_EDGES = 200_000


def listings(users: DataFrame) -> DataFrame:
    """(src, dst): src lists dst, once per pair, never itself."""
    u = users.select("user_id", "friends").dropDuplicates(["user_id"])
    return (
        u.select(F.col("user_id").alias("src"), F.explode(F.array_distinct(id_list("friends"))).alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )


def vertices(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def friend_edges(users: DataFrame) -> DataFrame:
    """One row per unordered listed pair: whether the listing is mutual and
    whether both ids are users."""
    known = vertices(users).withColumn("dst_known", F.lit(True))
    lst = listings(users).join(known, F.col("dst") == F.col("id"), "left")
    pairs = lst.select(
        F.least("src", "dst").alias("user_a"), F.greatest("src", "dst").alias("user_b"), "src",
        F.coalesce("dst_known", F.lit(False)).alias("dst_known"),
    )
    return pairs.groupBy("user_a", "user_b").agg(
        (F.count("src") == 2).alias("mutual"),
        F.bool_or("dst_known").alias("both_known"),
    )


def graph_edges(users: DataFrame) -> DataFrame:
    """Undirected edges of G as (a, b) with a < b."""
    return friend_edges(users).where("both_known").select(F.col("user_a").alias("a"), F.col("user_b").alias("b"))


def _both_ways(edges: DataFrame) -> DataFrame:
    """(u, v) and (v, u) for each edge (a, b), in the partition of the edge."""
    return edges.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))


def friend_triangles(users: DataFrame) -> DataFrame:
    """Degree, triangles and local clustering coefficient per user.

    Edges are oriented from the lower to the higher (degree, id) end, so a
    vertex's out-neighbours number at most about sqrt(2m).  Each edge then
    compares the lists of both its ends; what they have in common closes a
    triangle, found exactly once, at its lowest vertex.  Lists of numbers are shuffled, not pairs of ids.
    """
    numbered, adj = numbered_graph(users)
    adj = cut_lineage(adj)
    deg = adj.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    ranked = adj.join(deg, "u").join(deg.select(F.col("u").alias("v"), F.col("d").alias("dv")), "v")
    out = cut_lineage(ranked.where(F.struct("d", "u") < F.struct("dv", "v")).groupBy("u").agg(F.collect_list("v").alias("out")))
    met = out.where(F.size("out") > 1).select("u", F.explode("out").alias("v"), F.col("out").alias("theirs")) \
        .join(out.withColumnRenamed("u", "v"), "v").select("u", "v", F.array_intersect("theirs", "out").alias("closing")).where(F.size("closing") > 0)
    found = lambda vertex, n: F.struct(vertex.alias("number"), n.alias("n"))
    per_vertex = met.select(F.inline(F.concat(
        F.array(found(F.col("u"), F.size("closing")), found(F.col("v"), F.size("closing"))), F.transform("closing", lambda w: found(w, F.lit(1)))))) \
        .groupBy("number").agg(F.sum("n").alias("triangles"))
    d = F.coalesce(F.col("d"), F.lit(0))
    t = F.coalesce(F.col("triangles"), F.lit(0))
    return (
        numbered
        .join(deg.withColumnRenamed("u", "number"), "number", "left")
        .join(per_vertex, "number", "left")
        .select(
            F.col("id").alias("user_id"), d.alias("degree"), t.alias("triangles"),
            F.when(d >= 2, t / (d * (d - 1) / 2.0)).alias("clustering"),
        )
    )


def _with_least_neighbour(adjacent: DataFrame, edges: int) -> DataFrame:
    """``adjacent`` (u, v) with mv, the least v of each u; ``edges`` is the number of edges.

    Vertices with more than a 500th of all edges, at most about 1,000, are
    broadcast, so that a star's centre doesn't gather its rows in one task.
    Up to ``FEW_EDGES`` edges are in one partition already and stay there.
    """
    if edges <= FEW_EDGES:
        return adjacent.select("u", "v", F.min("v").over(Window.partitionBy("u")).alias("mv"))
    least = adjacent.groupBy("u").agg(F.min("v").alias("mv"), F.count(F.lit(1)).alias("d"))
    limit = max(1_000, edges // 500)
    hubs = F.broadcast(least.where(F.col("d") > limit).select("u", F.col("mv").alias("hub_mv")))
    marked = adjacent.join(hubs, "u", "left")
    others = least.where(F.col("d") <= limit).select("u", "mv")
    return marked.where("hub_mv is not null").select("u", "v", F.col("hub_mv").alias("mv")).unionByName(
        marked.where("hub_mv is null").select("u", "v").join(others, "u"))


def connected_components(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component_id): the smallest id in each vertex's component.

    Alternates the large-star and small-star steps (Kiveris et al., 2014)
    until the edge set stops changing; it then links every vertex straight
    to its component's minimum.  Rounds grow with log(n), not the diameter.
    Up to ``FEW_EDGES`` edges stay in one partition, which spares each round its shuffles.
    """
    e = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    e = cut_lineage(e)
    while True:
        size = e.count()
        if size <= FEW_EDGES:
            e = e.coalesce(1)
        large = _with_least_neighbour(_both_ways(e), size).where(F.col("v") > F.col("u")).select(
            F.col("v").alias("a"), F.least("u", "mv").alias("b"))
        d2 = _both_ways(large.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        small = _with_least_neighbour(d2.where(F.col("v") < F.col("u")), size)
        # The least neighbour itself is linked to the vertex, the others to the least one.
        star = small.select(F.when(F.col("v") == F.col("mv"), F.col("u")).otherwise(F.col("v")).alias("x"), F.col("mv").alias("y"))
        new = cut_lineage(star.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        same = new.coalesce(1) if size <= FEW_EDGES else new
        changed = not (same.join(e, ["a", "b"], "left_anti").isEmpty() and e.join(same, ["a", "b"], "left_anti").isEmpty())
        e = new
        if not changed:
            break
    label = e.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
    return vertex_ids.join(label, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id"))


def friend_components(users: DataFrame) -> DataFrame:
    """Each user with its component (smallest member id) and the component's size."""
    comp = connected_components(vertices(users), graph_edges(users))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select(F.col("id").alias("user_id"), "component_id", "component_size")


def friend_pagerank(users: DataFrame, damping: float = 0.85, tol: float = 1e-6,
                    max_iter: int = 500, per_checkpoint: int = 10) -> DataFrame:
    """PageRank over directed listings u -> v (v a user, v != u), with the rank
    of users who list nobody spread evenly over all users; ranks sum to 1.

    Because that spread and the teleport are both uniform, the PageRank
    vector is the solution x of x = (1 - d)/N + d * P'x (users listing
    nobody pass nothing on), scaled to sum 1.  Each iteration is then one
    join and one aggregate over the previous vector, with no global scalar,
    so ``per_checkpoint`` iterations are planned per Spark job.  Iteration
    stops when no user's value changes by more than ``tol`` of itself, whatever
    the number of users; the remaining error is at most d/(1 - d) times that.
    A RuntimeError tells that ``max_iter`` iterations weren't enough.
    """
    v = cut_lineage(vertices(users))
    n = v.count()
    known = v.select(F.col("id").alias("dst"))
    e = listings(users).join(known, "dst", "left_semi")
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    e = cut_lineage(e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w")))
    base = (1.0 - damping) / n
    x = cut_lineage(v.select("id", F.lit(1.0 / n).alias("x")))

    def step(cur: DataFrame) -> DataFrame:
        contrib = e.join(cur.select(F.col("id").alias("src"), "x"), "src") \
            .groupBy("dst").agg(F.sum(F.col("x") * F.col("w")).alias("c"))
        return v.join(contrib.withColumnRenamed("dst", "id"), "id", "left") \
            .select("id", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("x"))

    def scaled(cur: DataFrame) -> DataFrame:
        total = cur.agg(F.sum("x").alias("t")).withColumn("k", F.lit(1))
        return cur.withColumn("k", F.lit(1)).join(F.broadcast(total), "k") \
            .select("id", (F.col("x") / F.col("t")).alias("rank"))

    for _ in range(0, max_iter, per_checkpoint):
        cur = x
        for _ in range(per_checkpoint - 1):
            cur = step(cur)
        before = cut_lineage(cur)
        x = cut_lineage(step(before))
        change = x.join(before.withColumnRenamed("x", "old"), "id") \
            .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        if change is None or change < tol:
            return scaled(x).select(F.col("id").alias("user_id"), "rank")
    raise RuntimeError(f"ranks still change after {max_iter} iterations")


def numbered_graph(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users with their numbers (id, number), and the edges of G between numbers, both ways (u, v)."""
    numbered = number_ids(vertices(users))
    a, b = (numbered.select(F.col("id").alias(x), F.col("number").alias(f"{x}_number")) for x in "ab")
    edges = graph_edges(users).join(a, "a").join(b, "b").select(F.col("a_number").alias("a"), F.col("b_number").alias("b"))
    return numbered, _both_ways(edges)


def friend_recommendations(users: DataFrame, k: int = 5, min_common: int = 2) -> DataFrame:
    """Up to ``k`` non-friends per user sharing at least ``min_common`` friends,
    by common friends descending, then id.

    Friend lists, not pairs of users, are shuffled (see ``bizlens.operators.shared``).
    """
    numbered, adjacent = numbered_graph(users)
    links = adjacent.select(F.col("u").alias("item"), F.col("v").alias("partner"))
    best = best_by_shared_partners(links, k, min_common, friends=True)
    return with_ids(best, numbered, "user_id", "candidate_id").select("user_id", "rank", "candidate_id", F.col("shared").alias("common_friends"))


def run_friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    return friend_edges(read_raw(spark, folder, "users"))


def run_friend_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return friend_triangles(read_raw(spark, folder, "users"))


def run_friend_components(spark: SparkSession, folder: str) -> DataFrame:
    return friend_components(read_raw(spark, folder, "users"))


def run_friend_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return friend_pagerank(read_raw(spark, folder, "users"))


def run_friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return friend_recommendations(read_raw(spark, folder, "users"))
