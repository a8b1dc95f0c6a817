"""Exact near-duplicate vectors by dual traversal of cover trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverline.llm.components import connected_components
from riverline.llm.storage import read, stored
from riverline.llm.vectors import matrix, usable
from riverline.session import ship_package

COSINE = 0.98
VECTORS_PER_NODE = 1024
#: Vectors from which the top of the trees is chosen; every vector is then placed in it.
TOP_SAMPLE = 8192
LINKED = "node long, links long, reached long"


@dataclass
class Node:
    """A ball around one of its points; its children's balls have at most half its level's radius."""

    center: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray, level: float = 2.0) -> Node:
    """Cover tree of unit vectors: each level's centres lie within half the radius of the level above."""
    center = points[members[0]]
    distance = np.linalg.norm(points[members] - center, axis=1)
    node = Node(center, float(distance.max()), members)
    if len(members) == 1 or node.radius < 1e-6:
        return node
    while level / 2 >= node.radius:
        level /= 2
    rest = members
    while len(rest):
        near = np.linalg.norm(points[rest] - points[rest[0]], axis=1) <= level / 2
        near[0] = True
        node.children.append(cover_tree(points, rest[near], level / 2))
        rest = rest[~near]
    return node


def close_pairs(points: np.ndarray, one: Node, other: Node, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs between two trees with at least ``cosine``, each once if both are the same tree.

    Two balls whose centres lie further apart than their radii and the
    threshold distance together hold no pair and are left whole.
    """
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    first, second = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    stack = [(one, other)]
    while stack:
        a, b = stack.pop()
        if not a.children and not b.children:
            found = points[a.members] @ points[b.members].T >= cosine
            i, j = np.nonzero(np.triu(found, 1) if a is b else found)
            first.append(a.members[i])
            second.append(b.members[j])
            continue
        left, right = a.children or [a], b.children or [b]
        x, y = np.stack([n.center for n in left]), np.stack([n.center for n in right])
        apart = np.sqrt(np.maximum(0, 2 - 2 * x @ y.T))
        near = apart <= np.array([n.radius for n in left])[:, None] + np.array([n.radius for n in right]) + reach
        if a is b:
            near &= np.tri(len(left), dtype=bool)
        stack += [(left[i], right[j]) for i, j in zip(*np.nonzero(near), strict=True)]
    return np.concatenate(first), np.concatenate(second)


def _unit_links(table: pa.Table, cosine: float) -> pa.Table:
    """Links of each vector in one pair of tree nodes, and the smallest vector reached by them."""
    table = table.sort_by("node")
    points, nodes, copies = matrix(table["embedding"]), table["node"].to_numpy(), table["copies"].to_numpy()
    points = points / np.abs(points).max(axis=1, keepdims=True)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    sides = [np.flatnonzero(table["part"].to_numpy() == p) for p in np.unique(table["part"].to_numpy())]
    trees = [cover_tree(points, side) for side in sides]
    expected = table["parts"][0].as_py()
    i, j = close_pairs(points, trees[0], trees[-1], cosine) if len(trees) == expected else (np.empty(0, int),) * 2
    links = np.zeros(len(nodes), np.int64)
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    labels = np.arange(len(nodes))
    while True:
        new = labels.copy()
        np.minimum.at(new, i, labels[j])
        np.minimum.at(new, j, labels[i])
        if (new == labels).all():
            break
        labels = new
    has = links > 0
    return pa.table({"node": nodes[has], "links": links[has], "reached": nodes[labels[has]]})


def top_centers(vectors: DataFrame, reach: float) -> DataFrame:
    """Give each vector its ``cell``: the nearest of a label's top centres, about one per ``VECTORS_PER_NODE`` vectors.

    Vectors of one label have one length.
    Centres are chosen from a sample of at most ``TOP_SAMPLE`` vectors, each
    the furthest from those before. Cells that stay larger are cut later.
    """
    spark = vectors.sparkSession
    sizes = {x["label"]: x["n"] for x in vectors.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n")).limit(TOP_SAMPLE).collect()}
    sample = vectors.orderBy(F.xxhash64("node")).limit(TOP_SAMPLE).select("label", "embedding").toArrow()
    labels, points = np.array(sample["label"].to_pylist()), matrix(sample["embedding"])
    widths = np.array([len(x) for x in sample["embedding"]])
    if len(points):
        points = points / np.linalg.norm(points, axis=1, keepdims=True)
    centers: dict[object, np.ndarray] = {}
    for label in np.unique(labels):
        own = points[labels == label][:, : widths[labels == label][0]]
        chosen, gap = [0], np.linalg.norm(own - own[0], axis=1)
        while len(chosen) < min(len(own), sizes.get(label, 1) // VECTORS_PER_NODE + 1) and gap.max() > reach:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, np.linalg.norm(own - own[chosen[-1]], axis=1))
        centers[label.item()] = own[chosen]
    shared = spark.sparkContext.broadcast(centers)

    def place(batches):
        for batch in batches:
            rows, cells, away = matrix(batch.column(2)), np.zeros(len(batch), np.int32), np.full(len(batch), 2.0)
            rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            own = np.array(batch.column(1).to_pylist())
            for label in np.unique(own) if len(batch) else ():
                if label.item() in shared.value:
                    at = own == label
                    known = shared.value[label.item()]
                    cosines = rows[at, : known.shape[1]] @ known.T
                    cells[at] = cosines.argmax(axis=1)
                    away[at] = np.sqrt(np.maximum(0, 2 - 2 * cosines.max(axis=1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(away)], [*batch.schema.names, "cell", "away"])

    schema = f"node long, label {dict(vectors.dtypes)['label']}, embedding array<double>, copies long, cell int, away double"
    placed = stored(vectors.select("node", "label", "embedding", "copies").mapInArrow(place, schema), "placed-vectors")
    rows = [(k, i, c.tolist()) for k, v in centers.items() for i, c in enumerate(v)]
    return placed, spark.createDataFrame(rows, f"label {dict(vectors.dtypes)['label']}, cell int, center array<double>")


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and components of all rows of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors of equal, known label are linked from ``cosine`` on. Returns
    ``n_links``, ``component_id`` (the smallest ``vec_id`` reachable) and
    ``kept`` for each row. Vectors that are null, empty or zero, or hold null
    or non-finite components, link with nothing, and vectors of different
    length never with each other. Equal vectors are compared once and counted
    as often as they occur. An empty table gives an empty table.

    The top of each label's tree deals the vectors into cells. Pairs of cells
    that the covering radii cannot tell apart meet in tasks of bounded size,
    which build the lower levels and traverse both trees at once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    reach = float(np.sqrt(2 - 2 * cosine))
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    valid = usable("embedding") & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    # Each length of a label counts as a label of its own.
    label = F.concat(F.size("embedding").cast("string"), F.lit(":"), F.col("label").cast("string")).alias("label")
    keyed = vectors.select(
        "vec_id", label, F.when(valid, doubles).alias("embedding"), F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding").alias("key_b")
    )
    keys = ["label", "key_a", "key_b"]
    known = keyed.where("embedding is not null").groupBy(*keys).agg(F.min("vec_id").alias("node"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    known = stored(known, "distinct-vectors")
    placed, centers = top_centers(known, reach)
    cells = placed.groupBy("label", "cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / VECTORS_PER_NODE).cast("int").alias("cuts"))
    parts = stored(
        cells.join(centers, ["label", "cell"], "left").withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).withColumn("part", F.xxhash64("label", "cell", "cut")),
        "tree-nodes",
    )
    a, b = parts.alias("a"), parts.alias("b")
    product = F.aggregate(F.zip_with("a.center", "b.center", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * product))
    near = F.coalesce(apart <= F.col("a.radius") + F.col("b.radius") + reach + 1e-6, F.lit(True))
    pairs = a.join(b, F.col("a.label") == F.col("b.label")).where((F.col("a.part") <= F.col("b.part")) & near)
    units = pairs.select(
        F.xxhash64("a.part", "b.part").alias("unit"), F.when(F.col("a.part") == F.col("b.part"), 1).otherwise(2).alias("parts"),
        F.explode(F.array_distinct(F.array("a.part", "b.part"))).alias("part"),
    )
    cut = placed.join(cells.select("label", "cell", "cuts"), ["label", "cell"]).withColumn("part", F.xxhash64("label", "cell", F.pmod(F.xxhash64("node"), "cuts").cast("int")))
    rows = cut.select("node", "embedding", "copies", "part").join(units, "part")
    linked = stored(rows.groupBy("unit").applyInArrow(lambda table: _unit_links(table, cosine), LINKED), "vector-links")
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(linked.select(F.col("node").alias("u"), F.col("reached").alias("v")))
    result = known.select(*keys, "node", "copies").join(counts, "node", "left").join(components, "node", "left")
    result = stored(result.select(*keys, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")), "vector-results")
    whole = keyed.withColumn("usable", F.col("embedding").isNotNull()).drop("embedding").join(result, keys, "left")
    component = F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id"))
    links = F.when(F.col("usable"), F.col("links")).otherwise(F.lit(0)).cast("long")
    return whole.select("vec_id", links.alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings of equal label."""
    return linked_vectors(read(spark, folder, "embeddings"))
