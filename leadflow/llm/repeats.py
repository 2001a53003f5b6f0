"""Remove long passages that an earlier document already has.

A window is ``width`` consecutive words of one document. Every word inside a window
whose words also start in a document with a smaller doc_id is removed.

The windows are the suffixes of the corpus, cut at the depth that matters, and the
work is that of a suffix tree built part by part:

1. Suffixes are split by prefix into groups that fit in memory. A prefix is as
   short as its frequency allows: one word if few suffixes start with it, else two
   words, and so on up to the whole window. One pass counts hashed prefixes.
2. Each group is sorted, which puts the leaves below each internal node of depth
   ``width`` side by side. Such a node is a repeat; its smallest doc_id keeps it.
3. The repeats found in a group travel packed, many documents to a row, so the number of
   rows doesn't grow with the groups that a document has suffixes in. Where all repeats of
   a document meet, consecutive ones become passages: its removed words.

A passage that a large part of the corpus shares can't be split by any prefix. It is
thinned before the shuffle instead: of the documents that a task reads together,
only the smallest doc_id with a window has to be compared with other tasks'.

Suffixes travel as 56-bit hashes beside the group that their prefix gives.
Null texts have no words. Rows that share a doc_id count as one document, so they
never remove words from each other; each of them loses the words found for either.
A document without a doc_id comes after the others: a hash of its text, from 2**62 on,
stands in.
"""

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.llm.texts import (
    mix,
    pack,
    read_table,
    slices,
    unpack,
    window_hashes,
    window_starts,
    word_hashes,
)

WINDOW_WORDS = 13
#: Prefix lengths in words; the last resort is the whole window.
PREFIX_WORDS = (1, 2, 4)
PREFIX_CELLS = 4096
#: Suffixes that a group should hold; about 40 bytes each while it is sorted.
GROUP_SUFFIXES = 1_500_000
#: Groups whose repeats meet in one place; often few of their suffixes are repeats.
GROUPS_TOGETHER = 4
#: Documents that a task compares among themselves before the shuffle.
_SLICES_TOGETHER = 4

SUFFIXES = "part int, doc_ids binary, counts binary, positions binary, hashes binary"


def _cells(words: np.ndarray, length: int) -> np.ndarray:
    return (window_hashes(words, length, seed=length) % np.uint64(PREFIX_CELLS)).astype(np.int64)


def _order_id() -> Column:
    """The doc_id, or what stands in for it."""
    low = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    return F.coalesce(F.col("doc_id").cast("long"), low.bitwiseOR(F.lit(1 << 62)))


def prefix_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many suffixes fall in each cell of hashed prefixes, by prefix length."""

    def count(batches):
        totals = np.zeros((len(PREFIX_WORDS), PREFIX_CELLS), np.int64)
        for part in slices(batches):
            words, counts = word_hashes(part.column("text"))
            whole = window_starts(counts, width)
            for k, length in enumerate(PREFIX_WORDS):
                totals[k] += np.bincount(_cells(words, length)[whole], minlength=PREFIX_CELLS)
        rows = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(rows), pa.array(totals.ravel()[rows])], ["cell", "n"])

    summed = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(len(PREFIX_WORDS) * PREFIX_CELLS, np.int64)
    for row in summed.collect():  # one row for each cell, however large the corpus
        out[row.cell] = row.n
    return out.reshape(len(PREFIX_WORDS), PREFIX_CELLS)


def _row(part: int, doc_ids: np.ndarray, positions: np.ndarray, hashes: np.ndarray | None) -> tuple:
    """Suffixes in (document, position) order as one row."""
    first = np.flatnonzero(np.r_[True, doc_ids[1:] != doc_ids[:-1]])
    steps = np.diff(positions, prepend=0)
    steps[first] = positions[first]
    counts = np.diff(np.r_[first, len(doc_ids)])
    return part, pack(doc_ids[first], 8), pack(counts, 4), pack(steps, 4), None if hashes is None else pack(hashes, 7)


def _rows(parts: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, hashes: np.ndarray | None = None) -> list[tuple]:
    """Suffixes in (document, position) order as one row for each part."""
    order = np.argsort(parts, kind="stable")
    parts, doc_ids, positions = parts[order], doc_ids[order], positions[order]
    hashes = None if hashes is None else hashes[order]
    bounds = np.r_[0, np.flatnonzero(parts[1:] != parts[:-1]) + 1, len(parts)]
    return [
        _row(int(parts[low]), doc_ids[low:high], positions[low:high], None if hashes is None else hashes[low:high])
        for low, high in zip(bounds[:-1], bounds[1:])
        if high > low
    ]


def _columns(rows: list[tuple]) -> dict[str, pa.Array]:
    kinds = [pa.int32(), *[pa.binary()] * 4]
    names = [field.split()[0] for field in SUFFIXES.split(", ")]
    return {name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(zip(names, kinds))}


def _suffixes(doc_ids: bytes, counts: bytes, positions: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts, steps = unpack(counts, 4), unpack(positions, 4)
    ends = np.cumsum(counts)
    sums = np.cumsum(steps)
    before = np.r_[0, sums[ends[:-1] - 1]]
    return np.repeat(unpack(doc_ids, 8), counts), sums - np.repeat(before, counts)


def _repeated(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Which suffixes lie below a node that also has a smaller doc_id."""
    order = np.lexsort((doc_ids, hashes))
    sorted_hashes, sorted_docs = hashes[order], doc_ids[order]
    node = np.flatnonzero(np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]])
    smallest = np.repeat(sorted_docs[node], np.diff(np.r_[node, len(order)]))
    out = np.empty(len(order), bool)
    out[order] = sorted_docs > smallest
    return out


def _split(docs: DataFrame, width: int, n_groups: int, crowded: np.ndarray) -> DataFrame:
    """Rows of suffixes by group, and rows without hashes: repeats already found."""

    def compare(held):
        hashes, parts, doc_ids, positions = map(np.concatenate, zip(*held))
        order = np.lexsort((positions, doc_ids))
        hashes, parts, doc_ids, positions = (x[order] for x in (hashes, parts, doc_ids, positions))
        found = _repeated(hashes, doc_ids)
        rows = []
        if found.any():
            # Found repeats go along to the group of their first document.
            rows.append(_row(int(doc_ids[found][0] % n_groups), doc_ids[found], positions[found], None))
        rows += _rows(parts[~found], doc_ids[~found], positions[~found], hashes[~found])
        return pa.record_batch(_columns(rows))

    def split(batches):
        held = []
        for part in slices(batches):
            words, counts = word_hashes(part.column("text"))
            whole = window_starts(counts, width)
            prefix = window_hashes(words, width, seed=99)
            for k in reversed(range(len(PREFIX_WORDS))):
                rare = ~crowded[k][_cells(words, PREFIX_WORDS[k])]
                prefix = np.where(rare, mix(window_hashes(words, PREFIX_WORDS[k], seed=98)), prefix)
            firsts = np.cumsum(counts) - counts
            held.append(
                (
                    window_hashes(words, width)[whole] & np.uint64((1 << 56) - 1),
                    (prefix[whole] % np.uint64(n_groups)).astype(np.int32),
                    np.repeat(part.column("doc_id").to_numpy(), counts)[whole],
                    (np.arange(len(words)) - np.repeat(firsts, counts))[whole],
                )
            )
            if len(held) == _SLICES_TOGETHER:
                if sum(len(x[0]) for x in held):
                    yield compare(held)
                held = []
        if sum(len(x[0]) for x in held):
            yield compare(held)

    return docs.mapInArrow(split, SUFFIXES)


def repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """One row for each document with windows that an earlier one has.

    doc_id is the document's, or what stands in for it. ``passages`` has the first and
    the last position of each run of such windows, as pairs of 32-bit integers.
    """
    docs = docs.select(_order_id().alias("doc_id"), "text")
    counts = prefix_counts(docs, width)
    n_groups = max(1, -(-int(counts[0].sum()) // GROUP_SUFFIXES))
    n_homes = -(-n_groups // GROUPS_TOGETHER)

    def find(table: pa.Table) -> pa.Table:
        doc_ids, positions, hashes, found = [], [], [], []
        for row in table.to_pylist():
            own, at = _suffixes(row["doc_ids"], row["counts"], row["positions"])
            known = row["hashes"] is None
            (found if known else doc_ids).append(own if not known else (own, at))
            if not known:
                positions.append(at)
                hashes.append(unpack(row["hashes"], 7))
        if doc_ids:
            doc_ids, positions, hashes = map(np.concatenate, (doc_ids, positions, hashes))
            repeated = _repeated(hashes, doc_ids)
            found.append((doc_ids[repeated], positions[repeated]))
        doc_ids, positions = map(np.concatenate, zip(*found))
        order = np.lexsort((positions, doc_ids))
        doc_ids, positions = doc_ids[order], positions[order]
        homes = (mix(doc_ids.view(np.uint64)) % np.uint64(n_homes)).astype(np.int32)
        return pa.table(_columns(_rows(homes, doc_ids, positions)))

    def join(table: pa.Table) -> pa.Table:
        found = [_suffixes(row["doc_ids"], row["counts"], row["positions"]) for row in table.to_pylist()]
        doc_ids, positions = map(np.concatenate, zip(*found))
        order = np.lexsort((positions, doc_ids))
        doc_ids, positions = doc_ids[order], positions[order]
        other = np.r_[True, doc_ids[1:] != doc_ids[:-1]]
        starts = np.flatnonzero(other | np.r_[True, positions[1:] > positions[:-1] + 1])
        passages = np.stack([positions[starts], positions[np.r_[starts[1:], len(positions)] - 1]], axis=1).astype("<i4")
        first = np.flatnonzero(other[starts])
        blobs = [passages[low:high].tobytes() for low, high in zip(first, np.r_[first[1:], len(starts)])]
        return pa.table({"doc_id": pa.array(doc_ids[starts[first]]), "passages": pa.array(blobs, pa.binary())})

    suffixes = _split(docs, width, n_groups, counts > GROUP_SUFFIXES // 4)
    found = suffixes.groupBy("part").applyInArrow(find, SUFFIXES).drop("hashes")
    return found.groupBy("part").applyInArrow(join, "doc_id long, passages binary")


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS, with_rows: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row of ``docs``.

    ``kept_text`` has the words that stay, with one space between them. ``with_rows``
    adds the text as it was and ``row``, a struct of the other columns, which saves a
    join with ``docs``.
    """
    extra = ["text", "row"] if with_rows else []
    row = F.struct(*(name for name in docs.columns if name != "text")).alias("row")
    docs = docs.select(F.col("doc_id").cast("long"), "text", *([row] if with_rows else []))
    found = repeated_passages(docs, width).withColumnRenamed("doc_id", "order_id")

    def cut(batches):
        for part in slices(batches):
            n_words, n_removed, texts = [], [], []
            for text, passages in zip(part.column("text").to_pylist(), part.column("passages").to_pylist()):
                words = (text or "").encode().split()  # at ASCII white space
                n_words.append(len(words))
                if passages:
                    starts, ends = np.frombuffer(passages, "<i4").reshape(-1, 2).T
                    last = len(words) - width  # another text with this doc_id may be longer
                    ends = np.minimum(ends, last)[starts <= last] + width
                    starts = starts[starts <= last]
                    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
                    kept = np.cumsum(edges)[: len(words)] == 0
                    words = [word for word, stays in zip(words, kept) if stays]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch(
                [
                    part.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(texts, pa.string()),
                    *map(part.column, extra),
                ],
                [*names, *extra],
            )

    names = ["doc_id", "n_words", "n_removed", "kept_text"]
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string")
    joined = docs.withColumn("order_id", _order_id()).join(found, "order_id", "left")
    return joined.mapInArrow(cut, StructType(schema.fields + [docs.schema[name] for name in extra]))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
