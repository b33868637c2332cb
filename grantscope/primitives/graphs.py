"""Graph algorithms over an edge table with the string columns ``src`` and ``dst``.

Every loop checkpoints its state to shared storage and runs to completion, with no
limit on path length. High-degree nodes are handled by partial aggregation and
:func:`join_skewed`.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.primitives.joins import join_skewed, bloom_prefilter, union_by_name
from grantscope.workspace import cached, checkpoint, checkpoint_with_counts

_PAGE_RANK_STEPS_PER_CHECKPOINT = 5
_EXPECTED_FAN_OUT = 8


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse every edge by swapping ``src`` and ``dst``."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def propagate(
    seeds: DataFrame,
    edges: DataFrame,
    per: Sequence[str] = (),
    least: Sequence[str] = ("hops",),
) -> DataFrame:
    """Propagate the ``seeds`` rows from their ``node`` along the edges, incrementing ``hops`` if present.

    For each node and each value of the ``per`` columns, keeps the minimum message, ordered by the
    ``least`` columns. Any extra columns in ``edges`` split the graph into independent layers
    and must be included in ``per``.

    Each iteration propagates only the rows improved by the previous one, and adds shortcut edges of twice
    the length. A chain of n edges therefore takes about log n iterations, unless high-degree nodes prevent
    shortcuts. An iteration computes its messages once, shuffles only the existing rows they might replace,
    and writes only the rows they improve.
    """
    layer_cols = [name for name in edges.columns if name not in ("src", "dst")]
    shortcuts, counts = checkpoint_with_counts(
        edges.where("src != dst").distinct().withColumn("length", F.lit(1))
    )
    edge_count = shortcut_count = counts["rows"]
    edge_levels = [shortcuts]
    state_keys = [*per, "node"]

    def min_per_key(df: DataFrame) -> DataFrame:
        # False sorts first, so a message that ties with an existing row does not count as an improvement.
        return (
            df.groupBy(*state_keys)
            .agg(F.min(F.struct(*least, "new")).alias("_least"))
            .select(*state_keys, "_least.*")
        )

    frontiers = [seeds.select(*state_keys, *least)]
    frontier_size = edge_count
    while True:
        messages = join_skewed(
            frontiers[-1].withColumnRenamed("node", "src"),
            union_by_name(edge_levels),
            [*layer_cols, "src"],
        ).selectExpr(
            *per,
            "dst AS node",
            "true AS new",
            *("hops + length AS hops" if name == "hops" else name for name in least),
        )
        visited = union_by_name(frontiers).withColumn("new", F.lit(False))
        with cached(min_per_key(messages)) as messages:
            candidates = bloom_prefilter(
                visited, messages, state_keys, _EXPECTED_FAN_OUT * frontier_size
            )
            improved, counts = checkpoint_with_counts(
                min_per_key(union_by_name([candidates, messages]))
                .where("new")
                .drop("new")
            )
        if not (frontier_size := counts["rows"]):
            return checkpoint(min_per_key(visited).drop("new"))
        frontiers.append(improved)
        if 0 < shortcut_count <= 2 * edge_count and 2 ** len(edge_levels) <= edge_count:
            shortcuts, counts = checkpoint_with_counts(
                _double_jumps(shortcuts, layer_cols)
            )
            shortcut_count = counts["rows"]
            edge_levels.append(shortcuts)


def _degrees(edges: DataFrame, layer_cols: Sequence[str] = ()) -> DataFrame:
    return (
        edges.select(
            *layer_cols, F.posexplode(F.array("src", "dst")).alias("side", "node")
        )
        .groupBy(*layer_cols, "node")
        .agg(
            F.expr("count_if(side = 0) AS out_links"),
            F.expr("count_if(side = 1) AS in_links"),
        )
    )


def _double_jumps(edges: DataFrame, layer_cols: Sequence[str]) -> DataFrame:
    """Combine consecutive edge pairs into shortcuts, skipping high-degree nodes where the join would explode.

    The result has at most twice as many rows as ``edges``. Omitting a shortcut does not affect reachability.
    """
    eligible_nodes = _degrees(edges, layer_cols).where(
        "least(in_links, out_links) = 1 OR greatest(in_links, out_links) = 2"
    )
    join_keys = [*layer_cols, "node"]
    incoming_edges = join_skewed(
        edges.withColumnRenamed("dst", "node"), eligible_nodes, join_keys, "left_semi"
    )
    paths = join_skewed(
        incoming_edges.drop("length"), edges.withColumnRenamed("src", "node"), join_keys
    )
    return (
        paths.selectExpr(*layer_cols, "src", "dst", "2 * length AS length")
        .where("src != dst")
        .distinct()
    )


def _random_order_key(node_col: str, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key. A string seed is not inlined, so generated code is reused."""
    return F.xxhash64(node_col, F.lit(str(seed)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``group_id`` (the minimum node) and ``group_size``, ignoring direction and self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the minimum hash, and the contracted graph replaces the original. The graph shrinks by a constant
    factor in each iteration, regardless of its topology.
    """
    current_edges = checkpoint(edges.where("src != dst").select("src", "dst"))
    levels = []
    for iteration in count():
        endpoints = [
            F.struct(
                _random_order_key(endpoint, iteration), F.col(endpoint).alias("node")
            )
            for endpoint in ("src", "dst")
        ]
        representatives = checkpoint(
            current_edges.select(
                F.explode(F.array("src", "dst")).alias("node"),
                F.least(*endpoints).alias("candidate"),
            )
            .groupBy("node")
            .agg(F.min("candidate")["node"].alias("label"))
        )
        levels.append(representatives)
        current_edges, counts = checkpoint_with_counts(
            _with_endpoint_labels(current_edges, representatives)
            .where("src_label != dst_label")
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
            .distinct()
        )
        if not counts["rows"]:
            break

    labels = levels.pop()
    for representatives in reversed(levels):
        labels = join_skewed(
            representatives, labels.toDF("label", "final"), ["label"], "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return _labels_to_components(checkpoint(labels))


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``group_id`` and ``group_size`` for strongly connected components that contain a cycle.

    Each node is labelled with its lowest-hashed descendant and its lowest-hashed ancestor. If both
    are the same pivot, the node belongs to that pivot's component. Edges between nodes with different
    labels cannot be on a cycle and are dropped; the search repeats on the remaining edges.
    """
    edges = checkpoint(edges.select("src", "dst").distinct())
    remaining = edges.where("src != dst")
    label_batches = [
        edges.where("src = dst").selectExpr(
            "src AS node", "CAST(NULL AS STRING) AS label"
        )
    ]
    for iteration in count():
        remaining, edge_count = _trim_dangling_edges(remaining)
        if not edge_count:
            break
        same_label_edges = _with_endpoint_labels(
            remaining, _label_pivots(remaining, iteration)
        ).where("src_label = dst_label")
        is_resolved = F.col("src_label.ancestor") == F.col("src_label.descendant")
        label_batches.append(
            same_label_edges.where(is_resolved).selectExpr(
                "src AS node", "src_label.ancestor AS label"
            )
        )
        remaining = same_label_edges.where(~is_resolved).select("src", "dst")
    labels = (
        union_by_name(label_batches)
        .groupBy("node")
        .agg(F.coalesce(F.max("label"), "node").alias("label"))
    )
    return _labels_to_components(checkpoint(labels))


def _trim_dangling_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges incident to source or sink nodes, repeating while a pass removes more than 20% of the edges."""
    edges, counts = checkpoint_with_counts(edges)
    edge_count = counts["rows"]
    previous_count = float("inf")
    while 0 < edge_count < 0.8 * previous_count:
        internal_nodes = _degrees(edges).where("in_links > 0 AND out_links > 0")
        for endpoint in ("src", "dst"):
            edges = join_skewed(
                edges,
                internal_nodes.selectExpr(f"node AS {endpoint}"),
                [endpoint],
                "left_semi",
            )
        edges, counts = checkpoint_with_counts(edges)
        edge_count, previous_count = counts["rows"], edge_count
    return edges, edge_count


def _label_pivots(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-hashed ancestor and descendant, itself included."""
    layered_edges = union_by_name(
        [
            edges.withColumn("forward", F.lit(True)),
            reverse_edges(edges).withColumn("forward", F.lit(False)),
        ]
    )
    seeds = (
        layered_edges.select("forward", F.explode(F.array("src", "dst")).alias("node"))
        .distinct()
        .withColumns(
            {"priority": _random_order_key("node", seed), "pivot": F.col("node")}
        )
    )
    pivots = propagate(
        seeds, layered_edges, per=["forward"], least=["priority", "pivot"]
    )
    ancestor = F.max(F.when(F.col("forward"), F.col("pivot"))).alias("ancestor")
    descendant = F.max(F.when(~F.col("forward"), F.col("pivot"))).alias("descendant")
    return pivots.groupBy("node").agg(F.struct(ancestor, descendant).alias("label"))


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a table of ``node`` and ``label``."""
    for endpoint in ("src", "dst"):
        edges = join_skewed(
            edges,
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            [endpoint],
        )
    return edges


def _labels_to_components(labels: DataFrame) -> DataFrame:
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed(labels, components, ["label"]).drop("label")


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` from each unique ``node`` until the parent is null or not in the table.

    Returns ``node``, the ``parent`` and ``payload`` of the last link reached, and ``hops``, the
    number of links in the chain. All three are null for a chain that leads into a cycle. Uses pointer
    jumping, so each iteration doubles the distance covered.
    """
    state, counts = checkpoint_with_counts(
        links.select(
            "node",
            "parent",
            "payload",
            F.lit(1).alias("hops"),
            F.isnull("parent").alias("ended"),
        ),
        open=~F.col("ended"),
    )
    resolved_batches = [state.where("ended")]
    while counts["open"]:
        unresolved = state.where("NOT ended")
        targets = union_by_name([*resolved_batches, unresolved]).select(
            F.col("node").alias("parent"),
            F.struct("parent", "payload", "hops", "ended").alias("target"),
        )
        at_root = F.isnull("target")
        state, counts = checkpoint_with_counts(
            join_skewed(unresolved, targets, ["parent"], "left").select(
                "node",
                F.when(at_root, F.col("parent"))
                .otherwise(F.col("target.parent"))
                .alias("parent"),
                F.when(at_root, F.col("payload"))
                .otherwise(F.col("target.payload"))
                .alias("payload"),
                (F.col("hops") + F.zeroifnull("target.hops")).alias("hops"),
                (at_root | F.col("target.ended")).alias("ended"),
            ),
            open=~F.col("ended"),
            ended=F.col("ended"),
        )
        # Each iteration resolves at least the shortest remaining chain, so no progress means only cycles are left.
        if not counts["ended"]:
            break
        resolved_batches.append(state.where("ended"))
    return union_by_name(
        [*resolved_batches, state.where("NOT ended").select("node")]
    ).drop("ended")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``score`` and ``in_links`` after exactly ``iterations`` PageRank steps from scores of 1.

    Dangling nodes distribute their score across all nodes, so scores sum to the node count. Each
    iteration gives every node the same base score and propagates the rest along edges. The final score
    is therefore a weighted sum of *flows*: the distribution of one unit per node after 0, 1, 2...
    hops. Flows need no global aggregation between iterations and vanish unless fed by a cycle, so later
    iterations touch few nodes. The weights are derived from the flow totals at the end.
    """
    distinct_edges = checkpoint(
        edges.where("src != dst").select("src", "dst").distinct()
    )
    degrees = checkpoint(_degrees(distinct_edges))
    transitions = checkpoint(
        join_skewed(
            distinct_edges.withColumnRenamed("src", "node"), degrees, ["node"]
        ).select("node", "dst", (damping / F.col("out_links")).alias("share"))
    )
    initial_flow = degrees.select(
        "node", "in_links", F.lit(1.0).alias("flow"), F.lit(0).alias("moves")
    )
    flows = union_by_name(
        [initial_flow, *_flows(initial_flow, transitions, iterations)]
    )
    flow_totals = dict(flows.groupBy("moves").agg(F.sum("flow")).collect())

    base_scores = [1.0]
    for iteration in range(1, iterations + 1):
        propagated_mass = sum(
            base_scores[iteration - hops] * flow_totals.get(hops, 0.0)
            for hops in range(1, iteration + 1)
        )
        base_scores.append(1.0 - propagated_mass / flow_totals.get(0, 1.0))
    weight = F.lit(base_scores[::-1])[F.col("moves")]
    return flows.groupBy("node").agg(
        F.sum(weight * F.col("flow")).alias("score"),
        F.max("in_links").alias("in_links"),
    )


def _flows(flow: DataFrame, transitions: DataFrame, iterations: int) -> list[DataFrame]:
    checkpointed, pending = [], []
    for hops in range(1, iterations + 1):
        flow = (
            join_skewed(transitions, flow, ["node"])
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.sum(F.col("flow") * F.col("share")).alias("flow"),
                (F.max("moves") + 1).alias("moves"),
            )
        )
        pending.append(flow)
        if len(pending) == _PAGE_RANK_STEPS_PER_CHECKPOINT or hops == iterations:
            batch, counts = checkpoint_with_counts(
                union_by_name(pending), flowing=F.col("moves") == hops
            )
            checkpointed.append(batch)
            if not counts["flowing"]:
                break
            flow = batch.where(F.col("moves") == hops)
            pending = []
    return checkpointed
