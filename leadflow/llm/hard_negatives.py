"""Hard negatives for contrastive training, found through trees of anchors.

A hard negative of an anchor and one of its positives is a row of another label whose
score lies in a window just below the positive's. Anchors are joined to spanning trees of
near neighbours. A row's score at an anchor differs from that at the anchor's parent by at
most the length of the edge times the row's norm, so most rows are ruled out by the
bounds that the parent has left, and only those whose bounds overlap a window are scored.

The rows stay where they are: each pass takes several trees, of a bounded number of
anchors together, to all rows. Tasks return the few best rows for each anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.vectors import is_usable, whole_numbers
from leadflow.sources.workspace import new_run_dir, persist

#: About as many anchors form a tree, and as many trees go through the rows together.
TREE_ANCHORS = 1_000
PASS_TREES = 16
#: Rows are scored in slices of this many, which bounds the memory for their bounds.
SLICE = 2_048


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree from the first point: the order in which points join it,
    and each point's parent (-1 for the first) and distance from there."""
    parent = np.full(len(points), -1)
    gap = np.full(len(points), np.inf)
    outside = np.ones(len(points), bool)
    order = np.zeros(len(points), np.int64)
    here = 0
    for place in range(len(points)):
        order[place], outside[here] = here, False
        away = ((points - points[here]) ** 2).sum(axis=1)
        nearer = outside & (away < gap)
        gap[nearer], parent[nearer] = away[nearer], here
        here = int(np.argmin(np.where(outside, gap, np.inf)))
    gap[0] = 0
    return order, parent, np.sqrt(gap)


class AnchorTree:
    """Anchors of one tree, each after its parent."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order, parent, gap = spanning_tree(points)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.parent = np.where(parent[order] < 0, -1, place[parent[order]])
        self.gap = gap[order]
        self.last_child = np.arange(len(order))
        np.maximum.at(self.last_child, self.parent[1:], np.arange(1, len(order)))

    def scores(self, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor, the rows that can score between ``low`` and ``high``, and their scores.

        ``low`` may be raised between two anchors.
        """
        norms = np.sqrt((points**2).sum(axis=1))
        bounds = {}
        for at, parent in enumerate(self.parent):
            if parent < 0:
                least, most = np.full(len(points), -np.inf), np.full(len(points), np.inf)
            else:
                # A little more than the exact bound, for rounding.
                slack = self.gap[at] * norms * (1 + 1e-9) + 1e-6
                least, most = bounds[parent][0] - slack, bounds[parent][1] + slack
                if self.last_child[parent] == at:
                    del bounds[parent]
            rows = np.flatnonzero((most >= low[at]) & (least <= high[at]))
            found = points[rows] @ self.points[at]
            if self.last_child[at] > at:
                least[rows] = most[rows] = found
                bounds[at] = least, most
            yield at, rows, found


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, best first; at equal scores, smaller ids come first."""
    if len(scores) > 8 * count:
        keep = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            yield part.column("id").to_numpy(), part.column("label").to_numpy(), whole_numbers(part.column("vector"), size)


def _positives(rows: DataFrame, trees: list[AnchorTree], size: int, count: int) -> DataFrame:
    """The best ``count`` rows of an anchor's label, for each anchor. A tree's anchors share a label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[(np.empty(0), np.empty(0, np.int64))] * len(tree.ids) for tree in trees]
        floors = [np.full(len(tree.ids), -np.inf) for tree in trees]
        for ids, labels, points in _slices(batches, size):
            groups = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
            for tree, kept, floor in zip(trees, best, floors):
                group = groups.get(tree.labels[0], np.empty(0, np.int64))
                for at, chosen, scores in tree.scores(points[group], floor, np.full(len(floor), np.inf)):
                    new = (scores >= floor[at]) & (ids[group[chosen]] != tree.ids[at])
                    if new.any():
                        kept[at] = _merged(kept[at], scores[new], ids[group[chosen[new]]], count)
                        if len(kept[at][0]) == count:
                            floor[at] = kept[at][0][-1]
        yield from _found({(anchor,): own for tree, kept in zip(trees, best) for anchor, own in zip(tree.ids, kept)}, ["anchor_id"])

    return _ranked(rows.mapInArrow(search, "anchor_id long, score long, id long"), ["anchor_id"], count)


def _merged(before: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``count`` of the (scores, ids) from before and the new ones together."""
    scores, ids = np.concatenate([before[0], scores]), np.concatenate([before[1], ids])
    first = _best(scores, ids, count)
    return scores[first], ids[first]


def _found(best: dict, names: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each of the (scores, ids) of every key; ``names`` are those of the key's parts."""
    if best:
        sizes = [len(scores) for scores, _ in best.values()]
        columns = dict(zip(names, np.repeat(np.array(list(best), np.int64), sizes, axis=0).T))
        columns["score"] = np.concatenate([scores for scores, _ in best.values()]).astype(np.int64)
        columns["id"] = np.concatenate([ids for _, ids in best.values()])
        yield pa.RecordBatch.from_pydict(columns)


def _ranked(found: DataFrame, group: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _negatives(rows: DataFrame, trees: list[AnchorTree], positives: dict, size: int, count: int, low: int, high: int) -> DataFrame:
    """The best ``count`` rows of other labels in the window of each anchor and positive.

    ``positives``: the (id, score) pairs of each anchor.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [[[(i, low * s, high * s) for i, s in positives.get(a, ()) if low * s <= high * s] for a in tree.ids.tolist()] for tree in trees]
        least = [np.array([min((w[1] for w in own), default=np.inf) for own in tree]) / 100 for tree in windows]
        most = [np.array([max((w[2] for w in own), default=-np.inf) for own in tree]) / 100 for tree in windows]
        best = {}
        for ids, labels, points in _slices(batches, size):
            for number, tree in enumerate(trees):
                for at, chosen, scores in tree.scores(points, least[number], most[number]):
                    inside = (scores >= least[number][at]) & (scores <= most[number][at]) & (labels[chosen] != tree.labels[at])
                    if not inside.any():
                        continue
                    scores, names = scores[inside], ids[chosen[inside]]
                    for positive, bottom, top in windows[number][at]:
                        own = (100 * scores >= bottom) & (100 * scores <= top)
                        if own.any():
                            key = tree.ids[at], positive
                            best[key] = _merged(best.get(key, (np.empty(0), np.empty(0, np.int64))), scores[own], names[own], count)
        yield from _found(best, ["anchor_id", "positive_id"])

    return _ranked(rows.mapInArrow(search, "anchor_id long, positive_id long, score long, id long"), ["anchor_id", "positive_id"], count)


def mine_hard_negatives(
    df: DataFrame, is_anchor, *, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    size: int = 64, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    Scores are inner products of components that count as ``floor(256 * x)``. An anchor's positives are
    its ``positives`` best other rows of the same label; their negatives are the
    ``negatives`` best rows that score ``low`` to ``high`` percent of the positive. Smaller ids
    come first at equal scores. ``is_anchor`` is a condition on the columns of ``df``.

    Rows without an id or a label, and those whose vector is null, has another number of
    components than ``size`` or a null or non-finite one, take no part. Of rows that share an
    id, the one with the smallest label and vector counts. Without anchors the result is empty.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.
    """
    spark = df.sparkSession
    run = new_run_dir(spark, "hard-negatives")
    usable = df.select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector"), size))
    rows = persist(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), f"{run}/rows")
    anchors = rows.where("is_anchor").drop("is_anchor")
    trees = round(anchors.count() / TREE_ANCHORS + 0.5)
    anchors = anchors.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(max(trees, 1))))
    passes = []
    for first in range(0, trees, PASS_TREES):
        own = anchors.where(F.col("tree").between(first, first + PASS_TREES - 1)).toArrow()
        if own.num_rows:
            passes.append(f"{run}/negatives-{first}")
            _pass_negatives(rows.drop("is_anchor"), own, size, positives, negatives, low, high).write.parquet(passes[-1])
    return spark.read.schema(_RESULT).parquet(*passes) if passes else spark.createDataFrame([], _RESULT)


def _pass_negatives(rows: DataFrame, anchors: pa.Table, size: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The result for the anchors of one pass through the rows."""
    ids, labels, tree = (anchors.column(name).to_numpy() for name in ("id", "label", "tree"))
    points = whole_numbers(anchors.column("vector").combine_chunks(), size)
    whole = [AnchorTree(ids[own], labels[own], points[own]) for own in (tree == t for t in np.unique(tree))]
    of_label = [AnchorTree(t.ids[own], t.labels[own], t.points[own]) for t in whole for own in (t.labels == label for label in np.unique(t.labels))]
    known = {}
    for row in _positives(rows, of_label, size, positives).collect():
        known.setdefault(row["anchor_id"], []).append((row["id"], row["score"]))
    scores = rows.sparkSession.createDataFrame([(a, i, s) for a, own in known.items() for i, s in own], "anchor_id long, positive_id long, positive_score long")
    found = _negatives(rows, whole, known, size, negatives, low, high).join(scores, ["anchor_id", "positive_id"])
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
