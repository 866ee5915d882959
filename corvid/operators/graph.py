"""Graph operators over adjacency lines ``node neighbour neighbour ...``.

Degrees, edge lists and links are single aggregates.  The iterative
algorithms (reachability, components, PageRank) run one distributed step per
round, keep only the rows that changed as the next round's input, and write
each round's state to the session's checkpoint folder so the plan never
grows with the number of rounds and a lost executor recomputes one round at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.ordering import global_rank
from corvid.session import scratch_path
from corvid.sources.staging import stage

# Neighbours kept in one list; a node with more has several lists.
LIST_SIZE = 10_000


class _Rounds:
    """Writes each round's state as Parquet under the checkpoint folder and
    reads it back, which cuts the lineage (the plan never grows with the
    rounds, and a lost executor recomputes at most one round).  Folders of
    rounds no longer needed are removed; all of them were made by this run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.count = 0
        self.live: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/round-{self.count:06d}"
        df.write.mode("errorifexists").parquet(path)
        self.live.append(path)
        return self.spark.read.parquet(path)

    def release(self, keep: DataFrame | None = None, *kept: DataFrame) -> None:
        """Delete every round folder that none of ``kept`` reads."""
        needed = set()
        for df in (keep, *kept):
            if df is not None:
                needed.update(df.inputFiles())
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in list(self.live):
            # The run folder name is unique, so its last two path parts
            # identify the round whatever URI form the files are listed in.
            marker = "/".join(path.rstrip("/").split("/")[-2:]) + "/"
            if any(marker in f for f in needed):
                continue
            hp = jvm.org.apache.hadoop.fs.Path(path)
            hp.getFileSystem(conf).delete(hp, True)
            self.live.remove(path)


def line_degrees(lines: DataFrame, value: str = "value") -> DataFrame:
    """Degree per head node, splitting each line at every single space.

    The first field names the node and every further field, empty ones
    included, adds one; so a line adds its number of spaces.  Counting spaces
    needs no array per line, which matters for hub lines of many thousands of
    neighbours."""
    v = F.col(value)
    spaces = F.length(v) - F.length(F.replace(v, F.lit(" "), F.lit("")))
    return (lines.select(F.substring_index(v, " ", 1).alias("id"), spaces.alias("_d"))
            .groupBy("id").agg(F.sum("_d").cast("bigint").alias("connections")))


def _trimmed(lines: DataFrame, value: str = "value") -> DataFrame:
    t = F.trim(F.col(value))
    return lines.select(t.alias("_t")).where(F.col("_t") != "")


def line_degrees_trimmed(lines: DataFrame, value: str = "value") -> DataFrame:
    """Degree per head node with outer spaces trimmed, runs of spaces read as
    one separator and blank lines skipped."""
    t = _trimmed(lines, value)
    return (t.select(F.substring_index("_t", " ", 1).alias("id"),
                     F.regexp_count(F.col("_t"), F.lit(" +")).alias("_d"))
            .groupBy("id").agg(F.sum("_d").cast("bigint").alias("connections")))


def edge_list(lines: DataFrame, value: str = "value") -> DataFrame:
    """Directed edges (src, dst) with their number of occurrences ``n``; self
    loops kept; a head with no neighbour gives no edge."""
    # Split once per line into a column: an expression inside the generator's
    # output would be re-evaluated for every neighbour of a long hub line.
    fields = _trimmed(lines, value).select(F.split(F.col("_t"), " +", -1).alias("_f"))
    return (fields.select(F.col("_f")[0].alias("src"), F.posexplode("_f").alias("_pos", "dst"))
            .where(F.col("_pos") > 0)
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def graph_nodes(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every node id named on a line: heads and neighbours."""
    t = _trimmed(lines, value)
    return t.select(F.explode(F.split(F.col("_t"), " +", -1)).alias("id")).distinct()


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs {a, b} (a < b) of edges, self loops dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def both_directions(links: DataFrame) -> DataFrame:
    """Each link as two directed rows (src, dst)."""
    return (links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def undirected_degree(links: DataFrame) -> DataFrame:
    """Number of distinct other nodes each node is linked with."""
    ends = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def triangle_counts(links: DataFrame) -> DataFrame:
    """Per linked node its degree, the triangles it is a corner of, and the
    share of its pairs of neighbours that are linked (null with one neighbour).

    Every link points from the end with fewer links to the end with more.  Each
    node then points at no more than the square root of twice the links, hubs
    included, and a triangle is found once: where both ends of a link point at
    the same third node."""
    links = stage(links, "links")
    # Numbers in order of degree say which end has fewer links, and lists of them
    # are a fraction of the size of lists of ids.
    degrees = stage(global_rank(undirected_degree(links), [("degree", True), ("id", True)], name="number"), "degrees")
    a, b = (degrees.select(F.col("id").alias(end), F.col("number").alias(f"_{end}")) for end in "ab")
    pointed = stage(links.join(a, "a").join(b, "b").select(F.least("_a", "_b").alias("low"),
                                                           F.greatest("_a", "_b").alias("high")), "pointed")
    out = stage(pointed.groupBy("low").agg(F.collect_set("high").alias("_out")), "out")
    common = (pointed.join(out, "low")
              .join(out.select(F.col("low").alias("high"), F.col("_out").alias("_far")), "high")
              .select("low", "high", F.array_intersect("_out", "_far").alias("_third"))
              .where(F.size("_third") > 0))

    def corner(node, n):
        return F.struct(node.alias("number"), n.cast("bigint").alias("n"))

    met = F.size("_third")
    corners = F.concat(F.array(corner(F.col("low"), met), corner(F.col("high"), met)),
                       F.transform("_third", lambda node: corner(node, F.lit(1))))
    counts = common.select(F.inline(corners)).groupBy("number").agg(F.sum("n").alias("_n"))
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return degrees.join(counts, "number", "left").select(
        "id", "degree", n.alias("triangles"), F.try_divide(n.cast("double"), pairs).alias("clustering"))


def core_numbers(links: DataFrame) -> DataFrame:
    """Degree and core number of every linked node: the greatest k for which it
    is in a set of nodes that each have k links within the set.

    Every node starts from its degree and then counts, round by round, for how
    many of its neighbours the estimate is still high enough: k neighbours of
    at least k support an estimate of k.  Estimates only fall, and once none
    does they are the core numbers.

    Nodes are numbered and keep lists of their neighbours' numbers, so a round
    moves one short list per node and then one estimate per end of a link.  No
    round collects the estimates to hand every task a copy."""
    rounds = _Rounds(links.sparkSession, "cores")
    links = rounds.save(links)
    state = rounds.save(undirected_degree(links).select(
        F.monotonically_increasing_id().alias("node"), "id", "degree", F.col("degree").alias("core")))
    neighbours = rounds.save(_neighbour_lists(links, state))
    falling = True
    while falling:
        known = state.select("node", F.col("core").alias("value")).hint("merge")
        told = neighbours.join(known, "node").select(F.explode("others").alias("node"), "value")
        # Dealt by node once, for the counts, the window and the join below.
        counts = told.repartition("node").groupBy("node", "value").agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("value")))
        supported = (counts.withColumn("k", F.least("value", at_least))
                     .groupBy("node").agg(F.max("k").alias("_supported")))
        after = rounds.save(state.join(supported.hint("merge"), "node").select(
            "node", "id", "degree", F.least("core", "_supported").alias("core"),
            (F.col("_supported") < F.col("core")).alias("_fell")))
        falling = not after.where("_fell").isEmpty()
        state = after.drop("_fell")
        rounds.release(state, neighbours)
    rounds.release(state)
    return state.select("id", "degree", "core")


def _neighbour_lists(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Numbers of the neighbours of every node, as rows (node, others).  A hub
    has several rows, of about ``LIST_SIZE`` neighbours each."""
    a, b = (nodes.select(F.col("id").alias(end), F.struct("node", "degree").alias(f"_{end}")).hint("merge")
            for end in "ab")
    ends = F.array(F.struct("_a.node", "_a.degree", F.col("_b.node").alias("other")),
                   F.struct("_b.node", "_b.degree", F.col("_a.node").alias("other")))
    part = F.pmod("other", F.ceil(F.col("degree") / LIST_SIZE)).alias("part")
    return (links.join(a, "a").join(b, "b").select(F.inline(ends))
            .groupBy("node", part).agg(F.collect_list("other").alias("others")).drop("part"))


def _adjacency(rounds: "_Rounds", links: DataFrame) -> DataFrame:
    """Both directions of every link, written once as Parquet.

    It is deliberately not kept hash-partitioned by source: a hub holding a
    large share of all links would then sit in one task every round.  Each
    round's join shuffles instead, where adaptive execution splits a skewed
    partition (or broadcasts the small side)."""
    return rounds.save(both_directions(links))


def hops_from(spark: SparkSession, links: DataFrame, start: str) -> DataFrame:
    """Breadth-first search over undirected ``links`` from ``start``: the least
    number of links to every reachable node (``start`` itself at 0).

    Each round joins only the newest frontier to the adjacency and removes
    nodes already reached; the search ends when a round reaches no new node.
    Every frontier is written once, as its own folder; the nodes reached so
    far are read as the union of those folders, so a round writes only what
    it newly reaches."""
    rounds = _Rounds(spark, "hops")
    adjacency = _adjacency(rounds, links)
    frontier = rounds.save(spark.createDataFrame([(start, 0)], "id string, hops int"))
    layers = [rounds.live[-1]]
    hop = 0
    while True:
        hop += 1
        visited = spark.read.parquet(*layers)
        reached = (frontier.join(adjacency, frontier["id"] == adjacency["src"])
                   .select(F.col("dst").alias("id")).distinct()
                   .join(visited.select("id"), "id", "left_anti")
                   .withColumn("hops", F.lit(hop)))
        frontier = rounds.save(reached)
        if frontier.isEmpty():
            break
        layers.append(rounds.live[-1])
    result = spark.read.parquet(*layers)
    rounds.release(result)
    return result


def component_stars(links: DataFrame) -> tuple[DataFrame, int]:
    """The least node of the connected component of every node that has a
    link to another node, as rows (id, component), and the number of rounds.

    ``links`` holds columns a and b in any order; loops and repeats are
    ignored.  Each round rewires links in two steps: every node points its
    larger neighbours at the least node it knows (large star), then every
    node points its smaller neighbours and itself at the least of them
    (small star).  Components shrink to stars around their least node in a
    number of rounds logarithmic in their size, whatever order the ids have
    along a path.  The loop ends when a round changes nothing."""
    rounds = _Rounds(links.sparkSession, "stars")

    def oriented(df: DataFrame) -> DataFrame:
        return (df.where(F.col("a") != F.col("b"))
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)),
                            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = rounds.save(oriented(links))
    before, done = state(stars), 0
    while before[0]:
        done += 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        large = rounds.save(oriented(both.join(least, "a").where(F.col("b") > F.col("a"))
                                     .select(F.col("b").alias("a"), F.col("_least").alias("b"))))
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        stars = rounds.save(oriented(
            small.unionByName(least.select("a", F.col("_least").alias("b")))))
        rounds.release(stars)
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()), done


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the least node id (code-point order) of its
    connected component, and the component's size; a node without links is a
    component of its own."""
    linked, _ = component_stars(links)
    labels = (nodes.join(linked, "id", "left")
              .select("id", F.coalesce("component", "id").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id", "component", "component_size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_rounds: int = 500) -> DataFrame:
    """PageRank over ``edges`` (src, dst) among ``nodes``, dangling nodes
    spreading their rank evenly; iterates until no rank changes by more than
    ``tol`` relative, and raises if ``max_rounds`` rounds do not get there.

    Edges carry 1 / out-degree of their source and are written once; each
    round joins them to the ranks (a shuffle in which adaptive execution
    splits a hub's skewed partition; ranks are never collected to hand every
    task a copy), sums contributions per target with
    map-side partial sums, and one small aggregate gives both the
    convergence test and the dangling mass for the next round."""
    spark = nodes.sparkSession
    rounds = _Rounds(spark, "pagerank")
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = rounds.save(links.join(out, "src")
                           .select("src", "dst", (1.0 / F.col("_out")).alias("w")))
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    node_ids = rounds.save(nodes.select("id").distinct().join(has_out, "id", "left")
                           .select("id", F.col("_has_out").isNull().alias("dangling")))
    n, n_dangling = node_ids.agg(F.count(F.lit(1)), F.count_if("dangling")).first()
    if n == 0:
        return node_ids.select("id", F.lit(None).cast("double").alias("rank"))
    ranks = rounds.save(node_ids.select("id", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = n_dangling / n
    for _ in range(max_rounds):
        contrib = (weighted.join(ranks.select(F.col("id").alias("src"), "rank").hint("merge"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("_in")))
        teleport = (1.0 - damping) / n + damping * dangling_mass / n
        new = rounds.save(
            ranks.join(contrib.hint("merge"), "id", "left")
            .select("id", "dangling", F.col("rank").alias("_old"),
                    (F.lit(teleport) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank")))
        change, dangling_mass = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()
        ranks = new.drop("_old")
        rounds.release(ranks, weighted)
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds "
                           f"(last relative change {change:.3g})")
    rounds.release(ranks)
    return ranks.select("id", "rank")
