"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes the set of its word shingles. Documents with equal sets are one
   node from here on, so exact copies cost nothing.
2. ``MINIMA`` hash functions give the minima of each set. Groups of ``BAND_ROWS``
   minima are bands: sets that agree in a whole band share a bucket. Of each minimum
   only the low ``BITS`` bits are kept, packed into one signature.
3. In a bucket, signatures are compared by counting equal bit groups, corrected for
   those that agree by chance. First each set is paired with the most central one.
   Pairs are links if their full sets are similar enough, and links give components.
   A large bucket is dealt into blocks of about ``BLOCK_SETS`` sets, fewer if they are
   large: each block has its own centre, and the centres are paired with the most central
   of them.
4. Then sets of different components are compared, block with block, so no possible link
   between them goes unchecked. The full sets of those that may have one are brought
   together and compared in place. Only links that join components are returned: a large
   family of copies gives few, however many of its sets are almost similar enough.
5. Connected components of all links are the groups of near duplicates.

A set pair at the threshold shares no bucket with a chance below 1 in 100,000, and
is estimated more than ``MARGIN`` too low with a chance below 1 in 100,000 (for
thresholds of 80% and more). Sets that share
several buckets are paired in their first common one. It is told by 32 bits of each
bucket's key: sets that are alike often agree in the low bits of a band without
sharing its bucket.

Texts of fewer words than a shingle have one shingle, their whole word sequence. Texts
without words, null ones too, have none and are linked with nothing.

Rows are told apart by their texts, not by doc_id alone: of rows that repeat id and text
one is kept, and different texts that share an id are grouped each for itself. A row
without doc_id comes after all others of its group.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.components import connected_components
from leadflow.llm.texts import mix, read_table, slices, window_hashes, window_starts, word_hashes
from leadflow.sources.workspace import new_run_dir, persist

MINIMA = 256
BITS = 4
BANDS = 30
BAND_ROWS = 5
BLOCK_SETS = 1000
BLOCK_SHINGLES = 4_000_000
MARGIN = 0.12
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, (2, MINIMA), dtype=np.uint64) | np.uint64(1)
_LOW_BIT_OF_GROUP = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of all texts as hashes, and how many each text has."""
    words, counts = word_hashes(texts, lower=True)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = window_starts(counts, width)
    hashes, owner_of = [window_hashes(words, width)[whole]], [owner[whole]]
    for fewer in range(1, width):
        short = window_starts(counts, fewer) & (counts[owner] == fewer)
        hashes.append(window_hashes(words, fewer, seed=fewer)[short])
        owner_of.append(owner[short])
    hashes, owner = np.concatenate(hashes), np.concatenate(owner_of)
    # Sort by text, then hash; 40 bits of the hash do, as equal ones stay together.
    order = np.argsort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Each text's set size, set identity (two hashes), signature and band keys.

    ``codes`` has the low 32 bits of all band keys.
    """

    def sign(batches):
        for part in slices(batches):
            shingles, sizes = shingle_sets(part.column("text"), width)
            filled = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            minima = np.zeros((len(sizes), MINIMA), np.uint32)
            identity = np.zeros((2, len(sizes)), np.uint64)
            if len(filled):
                for k in range(MINIMA):
                    hashed = ((shingles ^ _MULTIPLIERS[0, k]) * _MULTIPLIERS[1, k]) >> np.uint64(32)
                    minima[filled, k] = np.minimum.reduceat(hashed, starts)
                identity[0, filled] = np.add.reduceat(shingles, starts)
                identity[1, filled] = np.add.reduceat(mix(shingles), starts)
            low = (mix(minima.astype(np.uint64)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
            packed = (low[:, 0::2] << 4) | low[:, 1::2]
            keys = np.empty((len(sizes), BANDS), np.uint64)
            for band in range(BANDS):
                rows = minima[:, band * BAND_ROWS : (band + 1) * BAND_ROWS].astype(np.uint64)
                keys[:, band] = band
                for k in range(BAND_ROWS):
                    keys[:, band] = mix(keys[:, band] ^ rows[:, k])
            offsets = pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32())
            yield pa.record_batch(
                [
                    part.column("doc_id"),
                    part.column("text_hash"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(identity[0].view(np.int64)),
                    pa.array(identity[1].view(np.int64)),
                    pa.array([row.tobytes() for row in packed], pa.binary()),
                    pa.array([row.tobytes() for row in keys.astype("<u4")], pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "signature", "codes", "bands"],
            )

    schema = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, signature binary, codes binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sign, schema)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Of packed signatures: the share of equal groups, less those equal by chance."""
    other = one ^ many
    other = other | (other >> np.uint64(1))
    other = (other | (other >> np.uint64(2))) & _LOW_BIT_OF_GROUP
    equal = 1 - np.bitwise_count(other).sum(axis=-1, dtype=np.int64) / MINIMA
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def first_common_band(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The first band in which the codes of each set agree with ``one``."""
    return (one == many).argmax(axis=1)


def pairs_with_centre(rows: dict[str, np.ndarray], least: float) -> Iterator[tuple]:
    """Each set with the one most like the others (measured on 64 of them).

    The centre of a block is also paired with itself, which tells it to the next search.
    """
    packed, ids = rows["signature"], rows["set_id"]
    centre = 0
    if len(ids) > 2:
        step = -(-len(ids) // 64)
        centre = int(np.argmax(sum(estimated_similarity(one, packed) for one in packed[::step])))
    near = estimated_similarity(packed[centre], packed) >= least
    near[centre] = rows["blocks"][0] > 1
    yield ids[near], np.full(near.sum(), ids[centre])


def possible_links(rows: dict[str, np.ndarray], least: float) -> Iterator[tuple]:
    """Every probe with the sets of other components that may be similar enough, as places in ``rows``.

    Sets that share several buckets are compared in that of their first common band.
    """
    others = np.flatnonzero(~rows["probe"])
    outside, set_ids, signatures, codes = (rows[name][others] for name in ("outside", "set_id", "signature", "codes"))
    for at in np.flatnonzero(rows["probe"]):
        near = (rows["component"][others] != rows["component"][at]) & (~outside | (set_ids < rows["set_id"][at]))
        near = np.flatnonzero(near & (estimated_similarity(rows["signature"][at], signatures) >= least))
        near = near[first_common_band(rows["codes"][at], codes[near]) == rows["band"][at]]
        if len(near):
            yield at, others[near]


def links_across(rows: dict[str, np.ndarray], least: float, percent: int) -> Iterator[tuple]:
    """Links that join different components, told by the full sets.

    Sets that earlier links have joined are not compared again.
    """
    component, set_ids = rows["component"].copy(), rows["set_id"]
    ends = np.cumsum([len(own) for own in rows["shingles"]])
    shingles = np.unique(np.concatenate(rows["shingles"]), return_inverse=True)[1]
    shingles = np.split(shingles, ends[:-1])
    of_probe = np.zeros(ends[-1], bool)
    for at, near in possible_links({**rows, "component": component}, least):
        of_probe[shingles[at]] = True
        for other in near:
            if component[other] != component[at]:
                common = np.count_nonzero(of_probe[shingles[other]])
                if 100 * common >= percent * (len(shingles[at]) + len(shingles[other]) - common):
                    component[component == component[other]] = component[at]
                    yield set_ids[[at]], set_ids[[other]]
        of_probe[shingles[at]] = False


def _column(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name)
    if name in ("signature", "codes"):
        kind = np.uint64 if name == "signature" else "<u4"
        size = MINIMA * BITS // 64 if name == "signature" else BANDS
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, size)
    if name == "shingles":
        out = np.empty(len(column), object)
        for k, own in enumerate(column):
            out[k] = own.values.to_numpy()
        return out
    return column.to_numpy()


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[dict[str, np.ndarray]]]]:
    """Rows sorted by ``part``, as tables of whole parts and as the columns of each part."""
    held = None
    for batch in _with_end(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
        if held is None or not held.num_rows:
            continue
        parts = held.column("part").to_numpy()
        bounds = np.r_[np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]), len(parts)]
        if batch is not None:  # the last part may go on in the next batch
            bounds = bounds[:-1]
        whole = held.slice(0, bounds[-1])
        if whole.num_rows:
            rows = {name: _column(whole, name) for name in whole.column_names}
            yield whole, [{name: values[low:high] for name, values in rows.items()} for low, high in zip(bounds[:-1], bounds[1:])]
        held = held.slice(bounds[-1])


def _by_part(dealt: DataFrame) -> DataFrame:
    return dealt.repartition("part").sortWithinPartitions("part")


def bucket_pairs(dealt: DataFrame, pair: Callable, least: float) -> DataFrame:
    """Pairs (a, b) of sets that ``pair`` finds among the rows of each ``part``."""

    def search(batches):
        for _, parts in _whole_parts(batches):
            found = [pairs for rows in parts for pairs in pair(rows, least)]
            if found:
                a, b = map(np.concatenate, zip(*found))
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return _by_part(dealt).mapInArrow(search, "a long, b long").distinct()


def with_possible_links(dealt: DataFrame, least: float) -> DataFrame:
    """The rows of each ``part`` that may have a link to another component."""

    def choose(batches):
        for whole, parts in _whole_parts(batches):
            chosen = [np.zeros(len(rows["part"]), bool) for rows in parts]
            for rows, of_part in zip(parts, chosen):
                for at, near in possible_links(rows, least):
                    of_part[at] = of_part[near] = True
            yield from whole.filter(pa.array(np.concatenate(chosen))).to_batches()

    return _by_part(dealt).mapInArrow(choose, dealt.schema)


def in_blocks(members: DataFrame) -> DataFrame:
    """Sets by block of their bucket, for ``pairs_with_centre``."""
    return members.select(F.xxhash64("key", "block").alias("part"), "blocks", "set_id", "signature")


def block_against_block(placed: DataFrame) -> DataFrame:
    """Sets of buckets with several components, for ``possible_links``.

    Probes are the sets outside a bucket's largest component. Each block of them meets
    each block of the whole bucket in one part.
    """
    counted = placed.groupBy("key", "blocks", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("key", "blocks").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("n_outside")
    )
    probe_blocks = F.ceil(F.col("n_outside") * F.col("blocks") / F.col("n")).cast("int").alias("probe_blocks")
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    largest = largest.where("n_outside > 0").select("key", "largest", probe_blocks, block)
    mixed = placed.join(largest, ["key", "block"]).withColumn("outside", F.col("component") != F.col("largest"))
    columns = ["band", "set_id", "component", "outside", "signature", "codes"]
    every = F.explode(F.sequence(F.lit(0), F.col("probe_blocks") - 1)).alias("against")
    others = mixed.select("key", "block", every, F.lit(False).alias("probe"), *columns)
    own = F.pmod(F.xxhash64("set_id", F.lit("probe")), F.col("probe_blocks")).cast("int").alias("against")
    probes = mixed.where("outside").select("key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), own, F.lit(True).alias("probe"), *columns)
    return others.union(probes).select(F.xxhash64("key", "block", "against").alias("part"), "probe", *columns)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one, other = (sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}")) for name in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(one, "a").join(other, "b").where(100 * common >= percent * union).select("a", "b")


def links_between_components(placed: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all components with similar sets.

    ``placed`` has the sets of each bucket with their component, ``full`` their shingles.
    """
    least = percent / 100 - MARGIN
    possible = with_possible_links(block_against_block(placed), least)
    return bucket_pairs(possible.join(full, "set_id"), partial(links_across, percent=percent), least)


def _in_buckets(sets: DataFrame) -> DataFrame:
    """The sets of every bucket that has several, with the block each is dealt to."""
    keyed = sets.select("set_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("n_shingles")).where("n > 1").select("key", blocks)
    keyed = keyed.drop("n_shingles")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int").alias("block")
    return keyed.join(shared, "key").select("*", block).join(sets.select("set_id", "signature", "codes"), "set_id")


def full_sets(texts: DataFrame, width: int) -> DataFrame:
    """set_id and shingles of texts with a set_id."""

    def shingles(batches):
        for part in slices(batches):
            flat, sizes = shingle_sets(part.column("text"), width)
            offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            yield pa.record_batch([part.column("set_id"), pa.ListArray.from_arrays(offsets, pa.array(flat.view(np.int64)))], ["set_id", "shingles"])

    return texts.mapInArrow(shingles, "set_id long, shingles array<long>")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and kept of every row."""
    spark = docs.sparkSession
    save = lambda df, name: persist(df, new_run_dir(spark, f"near-duplicates-{name}"))
    signed = save(signatures(docs, width).withColumn("row", F.monotonically_increasing_id()), "signatures")
    identity = ["set_a", "set_b", "n_shingles"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "text_hash"))
    sets = signed.where("n_shingles > 0").groupBy(*identity).agg(
        first.alias("first"), *(F.first(name).alias(name) for name in ("signature", "codes", "bands"))
    )
    # Numbered in the order of their first rows, so the smallest set of a group has its first row.
    sets = save(sets.orderBy("first").withColumn("set_id", F.monotonically_increasing_id()), "sets")
    members = save(_in_buckets(sets), "buckets")
    compared = sets.join(members.select("set_id").distinct(), "set_id").select("set_id", "first.doc_id", "first.text_hash")

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("own_hash"))
    texts = texts.join(compared, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))).select("set_id", "text")
    full = save(full_sets(texts, width).dropDuplicates(["set_id"]), "shingles")

    least = percent / 100 - MARGIN
    near = save(bucket_pairs(in_blocks(members), pairs_with_centre, least), "pairs")
    centres = members.where("blocks > 1").join(near.where("a = b").select(F.col("a").alias("set_id")), "set_id")
    centres = centres.withColumn("block", F.lit(-1)).withColumn("blocks", F.lit(1))
    near = near.where("a < b").union(bucket_pairs(in_blocks(centres), pairs_with_centre, least)).distinct()
    links = save(confirmed(near, full, percent), "links")
    known = connected_components(links).select(F.col("node").alias("set_id"), "component")
    placed = members.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    components = connected_components(links.union(links_between_components(placed, full, percent)))

    of_set = sets.join(components, F.col("set_id") == F.col("node"), "left").select(
        *identity, F.col("first.row").alias("first_row"), "set_id", F.coalesce("component", "set_id").alias("component")
    )
    heads = sets.select(F.col("set_id").alias("component"), F.col("first.doc_id").alias("component_id"))
    of_set = of_set.join(heads, "component")
    is_first = (F.col("set_id") == F.col("component")) & (F.col("row") == F.col("first_row"))
    return signed.join(of_set, identity, "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce(is_first, F.lit(True)).alias("kept"),
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row.

    Documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` per cent of their union in common. component_id is the smallest
    doc_id that links lead to, the document itself included. One row of each group
    is kept, one with that doc_id.
    """
    return _grouped(docs, width, percent).drop("text_hash")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group: one with the smallest doc_id."""
    rows = _grouped(docs, width, percent).where("n_shingles > 0").groupBy("doc_id", "text_hash")
    rows = rows.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("NOT kept OR n > 1")
    rows = persist(rows, new_run_dir(docs.sparkSession, "near-duplicates-copies"))
    same = lambda other: docs["doc_id"].eqNullSafe(other["doc_id"]) & (F.xxhash64(docs["text"]) == other["text_hash"])
    left = docs.join(rows, same(rows), "left_anti")
    repeated = rows.where("kept")
    if repeated.isEmpty():
        return left
    return left.union(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)
