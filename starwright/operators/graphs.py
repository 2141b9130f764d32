"""Parent-child hierarchies of any depth, and connected components.

Hierarchies are given as *links*, an adjacency list with one row per ``node`` and its ``parent`` (another node or null).
Cycles are allowed. Each iteration multiplies the distance covered, so the number of iterations is logarithmic
in the depth. Each iteration's output replaces the previous one in the shared scratch directory.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import null_to_zero
from starwright.operators.integrity import require_unique
from starwright.operators.relational import lookup_join, union_by_name
from starwright.sources.scratch import materialize, materialize_and_count

_JUMPS_PER_PASS = 3


def parent_links(members: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Build a dimension's adjacency list, setting unmatched parents to null. Raises if ``key`` has duplicates."""
    require_unique(members, [key], "The hierarchy")
    nodes = members.select(F.col(key).alias("node"), F.col(parent_col).alias("_named"))
    parents = members.select(F.col(key).alias("_named"), F.col(key).alias("parent"))
    return materialize(
        nodes.join(parents, "_named", "left").select("node", "parent"), "links"
    )


def trace_to_root(links: DataFrame) -> DataFrame:
    """Trace every node up to its root or to the cycle it leads into.

    Returns ``node`` with

    * ``looped``: whether the path enters a cycle,
    * ``top``: the root node, or the smallest node in the cycle,
    * ``depth``: the number of edges to the root or to the first cycle node reached,
    * ``hops``: the number of edges to ``top``.
    """
    walks, cycles = _traverse_and_detect_cycles(links)
    rooted = walks.where("ended").select(
        "node",
        F.lit(False).alias("looped"),
        F.col("at").alias("top"),
        F.col("hops").alias("depth"),
        "hops",
    )
    if cycles is None:
        return rooted
    cycle_forest = _break_cycles(
        walks.where(~F.col("ended")).select("node", "parent"), cycles
    )
    cycle_entries = next(
        state
        for state, active_count in _iterate_pointer_jumps(cycle_forest)
        if not active_count
    )
    cyclic = cycle_entries.join(cycles.withColumnRenamed("node", "at"), "at").select(
        "node",
        F.lit(True).alias("looped"),
        F.col("loop").alias("top"),
        F.col("hops").alias("depth"),
        (F.col("hops") + F.col("hops_to_smallest")).alias("hops"),
    )
    return union_by_name([rooted, cyclic])


def paths_from_root(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its root-to-node ``path``, excluding cycle nodes and their descendants."""
    walks, _ = next(_iterate_jumps_past_roots(links))
    iterations = _iterate_pointer_jumps(
        walks.where("ended").select("node", "parent"),
        trail=F.array("node"),
        extend=lambda path, ancestor_path: F.concat(ancestor_path, path),
    )
    walks = next(state for state, active_count in iterations if not active_count)
    return walks.select(
        "node",
        F.coalesce(F.array_prepend("trail", F.col("at")), F.array("at")).alias("path"),
    )


def transitive_closure(links: DataFrame) -> DataFrame:
    """Return every (``descendant``, ``ancestor``) pair, including self-pairs, with its shortest ``distance``."""
    descendant = F.col("node").alias("descendant")
    pairs = union_by_name(
        [
            links.select(
                descendant, F.col("node").alias("ancestor"), F.lit(0).alias("distance")
            ),
            links.where(F.col("parent") != F.col("node")).select(
                descendant,
                F.col("parent").alias("ancestor"),
                F.lit(1).alias("distance"),
            ),
        ]
    )
    # The closure is complete up to distance `depth`. Each node has at most one ancestor at that distance,
    # and inherits that node's ancestors.
    depth, frontier_size = 1, True
    while frontier_size:
        frontier = pairs.where(F.col("distance") == depth).select(
            "descendant", F.col("ancestor").alias("_via")
        )
        ancestors = pairs.where(F.col("distance") > 0).withColumnRenamed(
            "descendant", "_via"
        )
        new_pairs = (
            frontier.join(ancestors, "_via")
            .withColumn("distance", F.col("distance") + depth)
            .drop("_via")
        )
        grouped_pairs = union_by_name([pairs, new_pairs]).groupBy(
            "descendant", "ancestor"
        )
        depth *= 2
        pairs, frontier_size = materialize_and_count(
            grouped_pairs.agg(F.min("distance").alias("distance")),
            "closure",
            F.col("distance") == depth,
            pairs,
        )
    return pairs


def subtree_totals(
    links: DataFrame, values: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over each node and its descendants. ``values`` must have one row per ``node``.

    Nodes in a cycle are descendants of each other and share one total. The transitive closure is never
    built: after iteration k, a node holds the total of the top 2^k levels of its subtree and propagates
    it to its ancestor 2^k levels up.
    """
    _, cycles = _traverse_and_detect_cycles(links)
    state = _break_cycles(links, cycles).join(values.select("node", *measures), "node")
    state, active_count = materialize_and_count(
        state, "subtrees", F.isnotnull("parent")
    )
    while active_count:
        grandparents = state.select(
            F.col("node").alias("parent"), F.col("parent").alias("_further")
        )
        children = state.where(F.isnotnull("parent"))
        contributions = [
            state.where(F.isnull("parent")),
            children.join(grandparents, "parent").select(
                "node", F.col("_further").alias("parent"), *measures
            ),
            children.select(F.col("parent").alias("node"), *measures),
        ]
        totals = (
            union_by_name(contributions)
            .groupBy("node")
            .agg(F.max("parent").alias("parent"), *_sum_measures(measures))
        )
        state, active_count = materialize_and_count(
            totals, "subtrees", F.isnotnull("parent"), state
        )
    totals = state.drop("parent")
    if cycles is None:
        return totals
    cycle_totals = (
        totals.join(cycles, "node").groupBy("loop").agg(*_sum_measures(measures))
    )
    cycle_node_totals = lookup_join(cycles, cycle_totals, ["loop"]).select(
        "node", *measures
    )
    return union_by_name([totals.join(cycles, "node", "anti"), cycle_node_totals])


def shared_value_edges(
    members: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build edges connecting members that share a non-null value in any of ``columns``.

    Each member is linked to the smallest key with the same value, so n members produce n edges instead of n squared.
    """
    unpivoted = members.unpivot(key, list(columns), "_column", "_value").where(
        F.isnotnull("_value")
    )
    hubs = unpivoted.groupBy("_column", "_value").agg(
        F.min(key).alias("_hub"), F.count("*").alias("_members")
    )
    return lookup_join(
        unpivoted, hubs.where(F.col("_members") > 1), ["_column", "_value"], "inner"
    ).select(key, "_hub")


def label_components(
    members: DataFrame, key: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col`` with the smallest ``key`` in each member's connected component. ``edges`` has two ID columns.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Neither step increases the edge count.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("high"),
        F.least(*edges.columns).alias("low"),
    ]
    edges = edges.select(*endpoints).where(F.col("high") != F.col("low")).distinct()
    edges, changed_count = materialize_and_count(edges, "edges", F.lit(True))
    while changed_count:
        stars = _small_star(_large_star(edges.select("high", "low")))
        stars = stars.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
        edges, changed_count = materialize_and_count(
            stars, "edges", F.col("moved"), edges
        )
    labels = edges.select(F.col("high").alias(key), F.col("low").alias(label_col))
    return members.join(labels, key, "left").withColumn(
        label_col, F.coalesce(label_col, key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("_smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("_smallest", "low").alias("low"),
        F.isnotnull("_smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("_smallest"))
    is_min_edge = F.col("low") == F.col("_smallest")
    return lookup_join(edges, min_neighbours, ["high"]).select(
        F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("_smallest").alias("low"),
        (F.col("moved") | ~is_min_edge).alias("moved"),
    )


def _iterate_pointer_jumps(
    links: DataFrame,
    trail: Column | None = None,
    extend: Callable[[Column, Column], Column] = F.coalesce,
) -> Iterator[tuple[DataFrame, int]]:
    """Run pointer jumping, yielding each node's walk and the number of walks not yet ``ended`` after every iteration.

    ``at`` is the node reached after ``hops`` edges; a jump appends that node's own walk.
    ``trail`` initializes an accumulator over the visited nodes, and ``extend`` merges the accumulators of two walks.
    If ``extend`` returns null, the current accumulator is kept.
    """
    has_parent = F.isnotnull("parent")
    walks = links.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("at"),
        has_parent.cast("bigint").alias("hops"),
        (~has_parent).alias("ended"),
        F.when(has_parent, F.lit(True) if trail is None else trail).alias("trail"),
    )
    while True:
        jump_targets = walks.select(
            F.col("node").alias("at"),
            F.struct("at", "hops", "ended", "trail").alias("next"),
        )
        active_walks = walks.where(~F.col("ended"))
        for _ in range(_JUMPS_PER_PASS):
            active_walks = active_walks.join(jump_targets, "at", "left").select(
                "node",
                "parent",
                F.col("next.at").alias("at"),
                (F.col("hops") + F.col("next.hops")).alias("hops"),
                F.col("next.ended").alias("ended"),
                F.coalesce(extend(F.col("trail"), F.col("next.trail")), "trail").alias(
                    "trail"
                ),
            )
        updated_walks = union_by_name([walks.where("ended"), active_walks])
        walks, active_count = materialize_and_count(
            updated_walks, "walks", ~F.col("ended"), walks
        )
        yield walks, active_count


def _iterate_jumps_past_roots(
    links: DataFrame, **kwargs
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the iterations of ``_iterate_pointer_jumps`` once only walks that lead into a cycle remain active.

    Depths are contiguous, so if no walk reaches a root in one iteration, none will in a later one.
    """
    prev_active_count = None
    for walks, active_count in _iterate_pointer_jumps(links, **kwargs):
        if active_count in (0, prev_active_count):
            yield walks, active_count
        prev_active_count = active_count


def _traverse_and_detect_cycles(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Traverse the hierarchy until every walk has reached a root or completed a cycle.

    Returns the walks and the cycle nodes (``node``, ``loop``, ``hops_to_smallest``), or None if there are no cycles.
    """

    def merge_min_node(current_min: Column, next_min: Column) -> Column:
        candidate = F.struct(
            next_min["node"].alias("node"),
            (F.col("hops") + next_min["hops"]).alias("hops"),
        )
        return F.when(next_min["node"] < current_min["node"], candidate)

    # The trail tracks the smallest node visited and the hop count at its first visit.
    initial_trail = F.struct(
        F.col("parent").alias("node"), F.lit(1).cast("bigint").alias("hops")
    )
    for walks, active_count in _iterate_jumps_past_roots(
        links, trail=initial_trail, extend=merge_min_node
    ):
        if not active_count:
            return walks, None
        active_walks = walks.where(~F.col("ended"))
        candidates = active_walks.join(
            active_walks.select(F.col("at").alias("node")).distinct(), "node", "semi"
        )
        is_min_node = F.col("trail.node") == F.col("node")
        # The nodes that active walks point to are exactly the cycle nodes once no two share a parent.
        # Every cycle is fully traversed once each recorded minimum is also the minimum of its own walk.
        only_cycle_nodes, fully_traversed = candidates.agg(
            F.count_distinct("parent") == F.count("*"),
            F.count_distinct("trail.node") == F.count_if(is_min_node),
        ).first()
        if only_cycle_nodes and fully_traversed:
            hops = F.when(is_min_node, 0).otherwise(F.col("trail.hops"))
            cycles = candidates.select(
                "node",
                F.col("trail.node").alias("loop"),
                hops.alias("hops_to_smallest"),
            )
            return walks, materialize(cycles, "loops")


def _break_cycles(links: DataFrame, cycles: DataFrame | None) -> DataFrame:
    """Set the parent of every cycle node to null, turning the graph into a forest."""
    if cycles is None:
        return links
    return links.join(cycles, "node", "left").select(
        "node", F.when(F.isnull("loop"), F.col("parent")).alias("parent")
    )


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [null_to_zero(F.sum(name)).alias(name) for name in measures]
