"""Near-duplicate embeddings: every pair of equal label above a cosine.

Vectors are scaled to length one, so a cosine bound is a bound on distance. The
join is exact. Pivots cut the space of each label into cells, a vector's home
being the cell of its nearest pivot. A neighbour within distance r of a vector
at distance d from its nearest pivot is, by the triangle inequality, no further
than d + 2r from its own distance to that pivot; so a vector also visits each
cell whose pivot is at most 2r further away than its own. Each cell then counts
the neighbours of its residents, on its own. Crowded cells are dealt out in
blocks, every block of residents meeting every block of the cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import Forest, components
from tarmac.session import stored

#: Rows of one side that meet in one task.
BLOCK = 4096
#: Distinct vectors for each pivot, and pivots at most, as every task gets them all.
ROWS_PER_PIVOT, PIVOTS = 16 * BLOCK // 4, 256


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of equal length as rows of length one, and whether each can be one.

    A vector that is null, empty or zero, or holds a null or a value that is not
    finite, cannot.
    """
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.fill_null(vectors.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    width = int(size.max(initial=0))
    rows = np.zeros((len(size), width))
    rows[np.arange(width) < size[:, None]] = flat
    largest = np.abs(rows).max(1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    rows[~good] = 0
    rows[good] /= largest[good, None]  # first, so that no square over- or underflows
    rows[good] /= np.sqrt((rows[good] ** 2).sum(1, keepdims=True))
    return rows, good


def count_links(
    residents: np.ndarray, members: np.ndarray, weights: np.ndarray, names: tuple[np.ndarray, np.ndarray], cosine: float
) -> tuple[np.ndarray, Forest]:
    """Summed weights of each resident's neighbours, and edges that connect all that are linked."""
    total, forest = np.zeros(len(residents), np.int64), Forest()
    rows = max(1, (1 << 18) // max(1, len(members)))
    for start in range(0, len(residents), rows):
        near = residents[start : start + rows] @ members.T >= cosine
        total[start : start + rows] = near @ weights
        a, b = np.nonzero(near)
        forest.add(names[0][a + start], names[1][b])
    return total, forest


def link_embeddings(
    vectors: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    rows_per_pivot: int = ROWS_PER_PIVOT, block: int = BLOCK,
) -> DataFrame:
    """(key, n_links, component_id, kept) for each row of `vectors`.

    Rows are linked if their labels are equal and their cosine is at least
    `cosine`, between 0 and 1. n_links counts the other rows linked directly,
    component_id is the smallest key reachable by links, and kept marks the row
    that bears it. Null labels link with nothing, and nor do vectors that are
    null, empty or zero or hold a null or a value that is not finite, or vectors
    of different lengths. Keys are distinct integers.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.xxhash64(vector).alias("h1"), F.hash(vector).alias("h2"),
        F.col(vector).alias("v"), F.coalesce(fine & F.col(label).isNotNull(), F.lit(False)).alias("fine"),
    )
    # Equal vectors of a label are one class, named by its smallest key, so copies are compared once.
    same = ["label", "h1", "h2"]
    classes = stored(
        rows.where("fine").groupBy(*same).agg(F.min("id").alias("class"), F.count("*").alias("n"), F.first("v").alias("v")), "vector-classes"
    )
    count = classes.count()
    seeds = classes.orderBy(F.xxhash64("class"), "class").limit(min(PIVOTS, -(-count // rows_per_pivot)))
    pivots = [unit_rows(pa.array([r["v"]]))[0][0] for r in seeds.select("v").collect()]
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    reach = 2 * np.sqrt(2 - 2 * cosine) + 1e-9

    def deal(batches):
        for batch in batches:
            unit, _ = unit_rows(batch.column("v"))
            size = pc.list_value_length(batch.column("v")).to_numpy()
            far = np.full((len(unit), len(shared.value)), np.inf)
            for i, pivot in enumerate(shared.value):
                own = size == len(pivot)
                far[own, i] = np.sqrt(np.maximum(0, 2 - 2 * unit[own][:, : len(pivot)] @ pivot))
            far[np.isinf(far).all(1), 0] = 0  # lengths without a pivot share the first cell
            row, cell = np.nonzero(far <= far.min(1, keepdims=True) + reach)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(take) for c in ("label", "class", "n", "v")]
                + [pa.array(size[row].astype(np.int32)), pa.array(cell.astype(np.int32)), pa.array(cell == far.argmin(1)[row])],
                names=["label", "class", "n", "v", "size", "cell", "resident"],
            )

    kind, values = (classes.schema[c].dataType.simpleString() for c in ("label", "v"))
    dealt = stored(
        classes.select("label", "class", "n", "v").mapInArrow(
            deal, f"label {kind}, class long, n long, v {values}, size int, cell int, resident boolean"
        ), "vector-cells",
    )
    place = ["label", "size", "cell"]
    blocks = lambda c: F.ceil(F.sum(c) / block).cast("int")
    crowd = stored(
        dealt.groupBy(*place).agg(blocks(F.col("resident").cast("int")).alias("rows"), blocks(F.lit(1)).alias("columns")).where("rows > 0"), "cells"
    )
    dealt = dealt.join(crowd, place)
    others = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    some = lambda c: F.pmod(F.xxhash64("class"), F.col(c)).cast("int")
    columns = [*place, "class", "n", "v"]
    left = dealt.where("resident").select(*columns, F.lit(True).alias("left"), some("rows").alias("i"), others("columns").alias("j"))
    right = dealt.select(*columns, F.lit(False).alias("left"), others("rows").alias("i"), some("columns").alias("j"))

    def meet(table: pa.Table) -> pa.Table:
        unit, _ = unit_rows(table.column("v"))
        name, n = table.column("class").to_numpy(), table.column("n").to_numpy()
        is_left = table.column("left").to_numpy()
        a, b = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        total, forest = count_links(unit[a], unit[b], n[b], (name[a], name[b]), cosine)
        own = np.isin(name[a], name[b])  # each vector is its own neighbour where it meets itself
        nodes, roots = forest.edges()
        return pa.table({
            "class": np.concatenate([name[a], nodes]),
            "links": np.concatenate([total - own, np.zeros(len(nodes), np.int64)]),
            "root": pa.array(np.concatenate([name[a], roots])),
        })

    met = stored(
        left.unionByName(right).groupBy(*place, "i", "j").applyInArrow(meet, "class long, links long, root long"), "vector-links"
    )
    links = met.groupBy("class").agg(F.sum("links").alias("links"))
    tied = components(met.where("class != root").select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = stored(
        classes.select(*same, "class").join(links, "class").join(tied, F.col("class") == F.col("node"), "left").select(
            *same, "links", F.coalesce("component", "class").alias("component")
        ), "vector-components",
    )
    known = rows.where("fine").select("id", *same).join(named, same).select("id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where(~F.col("fine")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(alone).select(
        F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
