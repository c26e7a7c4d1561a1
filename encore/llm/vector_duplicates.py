"""Groups of nearly equal embedding vectors by sorted projection passes.

In each pass a vector's key is a string of random hash bits, each the side of a random
plane on which it lies.  Vectors sorted by that key stand near similar ones, so each is
compared with the next ``WINDOW`` of its order only.  Pairs that reach the threshold link
their vectors; links of all passes together make the groups.

A tight group of any size is counted without comparing its pairs: two vectors within half
the threshold's angle of the group's centre are surely linked.  Only groups with members
further out go through the passes again, each group on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.graph import components
from encore.llm.tables import python_ready, saved

WINDOW = 64
KEY_BITS = 64
#: Share of pairs exactly at the threshold that all passes together should bring within a window.
RECALL = 0.97
#: Rows of a pass sorted in one task; a pair cut apart by the edge of a task meets in another pass.
TASK_ROWS = 100_000
#: Angles closer to a bound than this (radians) are compared instead of counted.
ROUNDING = 1e-6


def passes_needed(rows: int, cosine: float) -> int:
    """Passes until a pair at the threshold has met with a chance of ``RECALL``.

    Of a sorted order's rows, those that share log2(rows / WINDOW) leading bits fill a window.
    """
    same_side = 1 - math.acos(cosine) / math.pi
    met = same_side ** max(0.0, math.log2(max(rows, 1) / WINDOW))
    return 1 if met >= RECALL else math.ceil(math.log(1 - RECALL) / math.log(1 - met))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose vectors are equally long."""
    sizes = np.diff(batch.column("vector").offsets.to_numpy())
    for size in np.unique(sizes):
        yield batch if (sizes == size).all() else batch.filter(pa.array(sizes == size))


def _sorted_passes(vectors: DataFrame, passes: int) -> DataFrame:
    """Each vector once per pass, in the order of its group, pass and key."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _by_size(whole):
                rows = unit_vectors(batch.column("vector"))
                for turn in range(passes):
                    planes = np.random.default_rng([turn, rows.shape[1]]).standard_normal((rows.shape[1], KEY_BITS))
                    keys = np.packbits(rows @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)
                    columns = [pa.array(np.full(len(rows), turn, np.int32)), pa.array(keys.view(np.int64)), *batch.columns]
                    yield pa.RecordBatch.from_arrays(columns, ["turn", "key", *batch.schema.names])

    kinds = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    rows = vectors.mapInArrow(keyed, f"turn int, key long, {kinds}")
    order = ["part", F.size("vector"), "turn", "key", "id"]
    parts = max(1, vectors.count() * passes // TASK_ROWS)
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def _neighbours(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows of a sorted order with the positions (x, y) of linked pairs at most a window apart."""
    before = None
    for whole in batches:
        for batch in _by_size(whole):
            table = pa.Table.from_batches([batch])
            if before is not None and len(before) and len(before["vector"][0]) == len(table["vector"][0]):
                table = pa.concat_tables([before, table])
            fresh = len(table) - batch.num_rows
            rows = unit_vectors(table["vector"].combine_chunks())
            turn, part, ids = (table[c].to_numpy() for c in ("turn", "part", "id"))
            found = []
            for step in range(1, min(WINDOW + 1, len(table))):
                x = np.arange(max(0, fresh - step), len(table) - step)
                y = x + step
                near = np.einsum("ij,ij->i", rows[x], rows[y]) >= cosine
                near &= (turn[x] == turn[y]) & (part[x] == part[y]) & (ids[x] != ids[y])
                found.append((x[near], y[near]))
            if found:
                yield table, *(np.concatenate(side) for side in zip(*found, strict=True))
            before = table.slice(max(0, len(table) - WINDOW))


def _forest(size: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which of the links (x, y) are enough to connect what all of them connect."""
    top = list(range(size))

    def find(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    needed = np.zeros(len(x), bool)
    for k, (i, j) in enumerate(zip(x.tolist(), y.tolist(), strict=True)):
        i, j = find(i), find(j)
        if i != j:
            top[i], needed[k] = j, True
    return needed


def _linked(vectors: DataFrame, passes: int, cosine: float, wanted: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Distinct pairs (a, b), a < b, that a pass brings together and ``wanted`` keeps."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, x, y in _neighbours(batches, cosine):
            keep = wanted(table, x, y)
            ids = table["id"].to_numpy()
            a, b = ids[x[keep]], ids[y[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return _sorted_passes(vectors, passes).mapInArrow(compare, "a long, b long").distinct()


def vector_groups(rows: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Per vec_id: n_links (vectors linked directly), component_id (smallest vec_id of its group) and kept.

    ``rows`` has vec_id and embedding; other columns are ignored.  Vectors are linked by a
    cosine of at least ``cosine``.  Null and zero vectors, and those that hold null or
    non-finite numbers, have no links; neither have vectors of different sizes.  Rows that
    repeat a vec_id count as one vector.  Rows without a vec_id are left out.
    """
    ids = rows.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    vectors = python_ready(ids).where(usable).withColumn("part", F.lit(0).cast("long"))
    passes = passes_needed(vectors.count(), cosine)
    links = saved(_linked(vectors, passes, cosine, lambda table, x, y: _forest(len(table), x, y)), "vector-links")
    groups = components(links)

    # Members near their group's centre are all linked to one another.
    members = saved(vectors.drop("part").join(groups, "id").dropDuplicates(["id"]), "group-members")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    units = members.select("id", "component", F.transform("vector", lambda v: v / length).alias("unit"))
    size = members.agg(F.max(F.size("vector"))).first()[0] or 0
    centres = units.groupBy("component").agg(F.array(*[F.sum(F.get("unit", F.lit(i))) for i in range(size)]).alias("centre"))

    def dot(a: str, b: str) -> F.Column:
        return F.aggregate(F.zip_with(a, b, lambda v, w: F.coalesce(v * w, F.lit(0.0))), F.lit(0.0), lambda total, v: total + v)

    angle = F.acos(F.least(F.lit(1.0), dot("unit", "centre") / F.sqrt(dot("centre", "centre"))))
    placed = units.join(centres, "component").select("id", "component", (angle <= math.acos(cosine) / 2 - ROUNDING).alias("central"))
    placed = saved(placed.withColumn("central", F.coalesce("central", F.lit(False))), "group-places")
    counts = placed.groupBy("component").agg(F.count_if("central").alias("centrals"), F.count("*").alias("size"))

    # Pairs with a member further out are looked for once more, within their group.
    loose = members.join(counts.where("centrals < size").select("component"), "component").join(placed.select("id", "central"), "id")
    loose = saved(loose.select("id", "vector", F.col("component").alias("part"), "central"), "loose-members")

    def further_out(table: pa.Table, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        central = table["central"].to_numpy()
        return ~(central[x] & central[y])

    pairs = saved(_linked(loose, passes, cosine, further_out), "loose-links")
    others = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("others"))
    linked = placed.join(counts, "component").join(others, "id", "left").select(
        "id", "component", (F.when(F.col("central"), F.col("centrals") - 1).otherwise(0) + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    result = ids.select("id").distinct().join(linked, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def vector_group_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all embeddings linked by a cosine of 0.9 or more."""
    return vector_groups(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
