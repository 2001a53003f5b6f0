"""Score texts with an n-gram model held in log-frequency Bloom filters.

Learning counts two things over all training texts: every token, exactly, and every
sequence of ``ORDER`` tokens with its context (the tokens before the last), to the
next power of two. A sequence seen c times is entered in a Bloom filter once for each
level up to log2(c) + 1, so its count is read back by asking for level after level.

The probability of a token t after a context h is

    (count(h t) + PRIOR * base(t)) / (count(h) + PRIOR)

with the smoothed frequency of t as base(t). Counts of sequences are rounded down
and those of contexts up, so that probabilities after a context add up to 1 at most
(but for the filter's rare false hits).

Tables and filters are cut by hash into parts, and parts are grouped into blocks of at
most ``BLOCK_BYTES``. One block at a time is broadcast and scores all texts. A score
is a sum of logarithms, each of which needs one part only, so the sums of the blocks
add up. Sequences go to the part of their last token, or, for the few tokens that are
frequent, to one of their own; each block has the counts of those tokens.

Tokens are words, lower-cased A-Z, and one end for each text. A null text counts as
empty: it has its end only. Rows that share a doc_id add up to one score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.texts import mix, pack, read_table, slices, unpack, word_hashes
from leadflow.sources.workspace import new_run_dir, persist

ORDER = 3
PRIOR = 5.0
BITS_PER_ENTRY = 12
PROBES = 7
#: Text that gives one part of the tables, and the most that is broadcast at once.
PART_TEXT_BYTES = 12 << 20
BLOCK_BYTES = 128 << 20
#: A token is frequent if it makes up this share of all; so there are few of them.
FREQUENT_SHARE = 1 / 20_000

_START, _END = np.uint64(3), np.uint64(7)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KEY = np.uint64((1 << 40) - 1)
COUNTED = "part int, keys binary, counts binary, contexts binary, context_counts binary"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts, the hash of each one's context, tokens by text."""
    words, counts = word_hashes(texts, lower=True)
    tokens = np.insert(words, np.cumsum(counts), _END)
    counts = counts + 1
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    contexts = np.zeros(len(tokens), np.uint64)
    for back in range(ORDER - 1, 0, -1):
        before = np.where(place >= back, np.roll(tokens, back), _START)
        contexts = mix(contexts * _FACTOR + before)
    return tokens, contexts, counts


@dataclass
class Frequent:
    """Frequent tokens, sorted, with their counts; totals of all tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def places(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each token is in the list, and whether it is there at all."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return at, self.tokens[at] == tokens

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))


def sequence_parts(tokens: np.ndarray, sequences: np.ndarray, frequent: np.ndarray, n_parts: int) -> np.ndarray:
    return (np.where(frequent, sequences, tokens) % np.uint64(n_parts)).astype(np.int32)


def _by_part(parts: np.ndarray, keys: np.ndarray, width: int) -> dict[int, tuple[bytes, bytes]]:
    """Different keys and their counts, packed, by part."""
    order = np.lexsort((keys, parts))
    parts, keys = parts[order], keys[order]
    fresh = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])])
    counts = np.diff(np.r_[fresh, len(keys)])
    parts, keys = parts[fresh], keys[fresh]
    bounds = np.r_[np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]), len(parts)]
    return {int(parts[a]): (pack(keys[a:b], width), pack(counts[a:b], 4)) for a, b in zip(bounds[:-1], bounds[1:])}


def _summed(table: pa.Table, keys: str, counts: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their summed counts, over all rows of a part."""
    rows = [(k, c) for k, c in zip(table.column(keys).to_pylist(), table.column(counts).to_pylist()) if k]
    if not rows:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    all_keys = np.concatenate([unpack(k, width) for k, _ in rows]).view(np.uint64)
    all_counts = np.concatenate([unpack(c, 4) for _, c in rows])
    order = np.argsort(all_keys)
    all_keys = all_keys[order]
    fresh = np.flatnonzero(np.r_[True, all_keys[1:] != all_keys[:-1]])
    return all_keys[fresh], np.add.reduceat(all_counts[order], fresh)


def token_table(training: DataFrame, n_parts: int) -> DataFrame:
    """Every different token with its count, packed by part."""

    def count(batches):
        for piece in slices(batches):
            tokens, _, _ = tokens_of(piece.column("text"))
            found = _by_part((tokens % np.uint64(n_parts)).astype(np.int32), tokens, 8)
            yield pa.record_batch(
                [pa.array(list(found), pa.int32()), *(pa.array(list(x), pa.binary()) for x in zip(*found.values()))], ["part", "keys", "counts"]
            )

    def add(table: pa.Table) -> pa.Table:
        tokens, counts = _summed(table, "keys", "counts", 8)
        return pa.table(
            {
                "part": pa.array([table.column("part")[0].as_py()], pa.int32()),
                "tokens": pa.array([tokens.tobytes()], pa.binary()),
                "token_counts": pa.array([counts.tobytes()], pa.binary()),
                "n": pa.array([int(counts.sum())], pa.int64()),
                "distinct": pa.array([len(tokens)], pa.int64()),
            }
        )

    counted = training.select("text").mapInArrow(count, "part int, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(add, "part int, tokens binary, token_counts binary, n long, distinct long")


def frequent_tokens(table: DataFrame) -> Frequent:
    total, distinct = table.agg(F.sum("n"), F.sum("distinct")).first()
    least = max(1, int((total or 0) * FREQUENT_SHARE))

    def pick(batches):
        for batch in batches:
            for tokens, counts in zip(batch.column("tokens").to_pylist(), batch.column("token_counts").to_pylist()):
                tokens, counts = np.frombuffer(tokens, np.int64), np.frombuffer(counts, np.int64)
                yield pa.record_batch([pa.array(tokens[counts >= least]), pa.array(counts[counts >= least])], ["token", "n"])

    # At most 1 / FREQUENT_SHARE rows, whatever the corpus.
    rows = table.select("tokens", "token_counts").mapInArrow(pick, "token long, n long").collect()
    tokens = np.array([row.token for row in rows], np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return Frequent(tokens[order], np.array([row.n for row in rows], np.int64)[order], total or 0, distinct or 0)


def _positions(keys: np.ndarray, level: int, probe: int) -> np.ndarray:
    return mix(keys * _FACTOR + np.uint64(level * 64 + probe))


def log_frequency_filter(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY) -> bytes:
    """A Bloom filter with an entry for each key and level, at least one byte long."""
    levels = np.frexp(counts.astype(float))[1]  # 1 for 1, 2 for 2-3, 3 for 4-7, ...
    size = 8 * max(1, int(levels.sum()) * bits_per_entry // 8)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        own = keys[levels >= level]
        for probe in range(PROBES):
            bits[(_positions(own, level, probe) % np.uint64(size)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def sequence_filters(training: DataFrame, frequent: Frequent, n_parts: int, bits_per_entry: int) -> DataFrame:
    """For each part a filter of its sequences and one of its contexts."""

    def count(batches):
        for piece in slices(batches):
            tokens, contexts, _ = tokens_of(piece.column("text"))
            sequences = mix(contexts * _FACTOR + tokens)
            parts = sequence_parts(tokens, sequences, frequent.places(tokens)[1], n_parts)
            found = _by_part(parts, sequences & _KEY, 5)
            before = _by_part((contexts % np.uint64(n_parts)).astype(np.int32), contexts & _KEY, 5)
            names = sorted(found.keys() | before.keys())
            columns = zip(*((*found.get(part, (None, None)), *before.get(part, (None, None))) for part in names))
            yield pa.record_batch(
                [pa.array(names, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], [f.split()[0] for f in COUNTED.split(", ")]
            )

    def enter(table: pa.Table) -> pa.Table:
        part = pa.array([table.column("part")[0].as_py()], pa.int32())
        sequences = log_frequency_filter(*_summed(table, "keys", "counts", 5), bits_per_entry)
        contexts = log_frequency_filter(*_summed(table, "contexts", "context_counts", 5), bits_per_entry)
        return pa.table([part, pa.array([sequences], pa.binary()), pa.array([contexts], pa.binary())], ["part", "sequences", "contexts"])

    counted = training.select("text").mapInArrow(count, COUNTED)
    return counted.groupBy("part").applyInArrow(enter, "part int, sequences binary, contexts binary")


class Filters:
    """The filters of several parts, asked together."""

    def __init__(self, by_part: dict[int, bytes], n_parts: int):
        self.bits = np.frombuffer(b"".join(by_part.values()), np.uint8)
        self.sizes = np.zeros(n_parts, np.int64)
        self.sizes[list(by_part)] = [len(own) for own in by_part.values()]
        self.starts = np.zeros(n_parts, np.int64)
        self.starts[list(by_part)] = np.cumsum(self.sizes[list(by_part)]) - self.sizes[list(by_part)]

    def levels(self, keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The highest level up to which each key is entered, 0 for none."""
        out = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level in range(1, 64):
            for probe in range(PROBES):
                own = parts[left]
                at = (_positions(keys[left], level, probe) % (self.sizes[own] * 8).astype(np.uint64)).astype(np.int64)
                left = left[(self.bits[self.starts[own] + (at >> 3)] >> (at & 7)) & 1 == 1]
                if not len(left):
                    return out
            out[left] = level
        return out


@dataclass
class Block:
    """What a pass over the texts needs of some parts."""

    parts: np.ndarray  # whether each part is in this block
    tokens: np.ndarray
    counts: np.ndarray
    sequences: Filters
    contexts: Filters
    frequent: Frequent

    def token_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of tokens that are frequent or in this block's parts, else 0."""
        at, known = self.frequent.places(tokens)
        out = np.where(known, self.frequent.counts[at] if len(self.frequent.counts) else 0, 0)
        if len(self.tokens):
            at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
            out = np.where(self.tokens[at] == tokens, self.counts[at], out)
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """By text: tokens, and the block's parts of known tokens, base and score."""
        tokens, contexts, sizes = tokens_of(texts)
        n_parts = np.uint64(len(self.parts))
        different, at = np.unique(tokens, return_inverse=True)
        counts = self.token_counts(different)[at]
        frequent = self.frequent.places(different)[1][at]
        base = self.frequent.base(counts)
        own = self.parts[(tokens % n_parts).astype(np.int64)]

        sequences = mix(contexts * _FACTOR + tokens)
        parts = sequence_parts(tokens, sequences, frequent, len(self.parts))
        here = np.flatnonzero(self.parts[parts])
        levels = self.sequences.levels(sequences[here] & _KEY, parts[here])
        score = np.zeros(len(tokens))
        score[here] = np.log10(np.where(levels, 2.0 ** (levels - 1), 0) + PRIOR * base[here])

        parts = (contexts % n_parts).astype(np.int64)
        here = np.flatnonzero(self.parts[parts])
        levels = self.contexts.levels(contexts[here] & _KEY, parts[here])
        score[here] -= np.log10(2.0**levels - 1 + PRIOR)

        starts = np.cumsum(sizes) - sizes
        add = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        return sizes, add((own & (counts > 0)).astype(np.int64)), add(np.where(own, np.log10(base), 0.0)), add(score)


def _blocks(tokens: DataFrame, filters: DataFrame) -> list[list[int]]:
    """Parts in groups of at most ``BLOCK_BYTES``, or of one part."""
    size = lambda df, *names: df.select("part", sum(F.octet_length(name) for name in names).alias("size"))
    sizes = size(tokens, "tokens", "token_counts").union(size(filters, "sequences", "contexts"))
    groups: list[list[int]] = [[]]
    filled = 0
    # One short row for each part.
    for row in sizes.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect():
        if groups[-1] and filled + row.size > BLOCK_BYTES:
            groups.append([])
            filled = 0
        groups[-1].append(row.part)
        filled += row.size
    return groups


def _load_block(tokens: DataFrame, filters: DataFrame, group: list[int], n_parts: int, frequent: Frequent) -> Block:
    """The tables of some parts, read column by column so that few copies exist at once."""
    in_block = np.zeros(n_parts, bool)
    in_block[group or slice(None)] = True

    def column(table: DataFrame, name: str) -> dict[int, bytes]:
        rows = table.where(F.col("part").isin(group) & F.col(name).isNotNull()).select("part", name)
        return {row[0]: bytes(row[1]) for row in rows.toLocalIterator()}

    def asked(name: str) -> Filters:
        empty = log_frequency_filter(np.empty(0, np.uint64), np.empty(0, np.int64))
        return Filters({part: empty for part in np.flatnonzero(in_block).tolist()} | column(filters, name), n_parts)

    sequences, contexts = asked("sequences"), asked("contexts")
    by_part = column(tokens, "tokens")
    listed = np.frombuffer(b"".join(by_part.values()), np.uint64)
    counts_by_part = column(tokens, "token_counts")
    counts = np.frombuffer(b"".join(counts_by_part[part] for part in by_part), np.int64)
    order = np.argsort(listed)
    return Block(in_block, listed[order], counts[order], sequences, contexts, frequent)


def score_texts(docs: DataFrame, training: Column, bits_per_entry: int = BITS_PER_ENTRY) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` tells which rows of ``docs`` (doc_id, text) the model learns from.
    base_score uses the smoothed frequencies of the tokens alone.
    """
    spark = docs.sparkSession
    save = lambda df, name: persist(df, new_run_dir(spark, f"language-model-{name}"))
    learned = docs.where(training)
    text_bytes = learned.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 + text_bytes // PART_TEXT_BYTES
    tokens = save(token_table(learned, n_parts), "tokens")
    frequent = frequent_tokens(tokens)
    filters = save(sequence_filters(learned, frequent, n_parts, bits_per_entry), "filters")
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    sums = None
    for number, group in enumerate(_blocks(tokens, filters)):
        block = spark.sparkContext.broadcast(_load_block(tokens, filters, group, n_parts, frequent))

        def score(batches, block=block, first=number == 0):
            for piece in slices(batches):
                n_tokens, *rest = block.value.score(piece.column("text"))
                n_tokens = n_tokens if first else np.zeros_like(n_tokens)
                yield pa.record_batch([piece.column("doc_id"), *map(pa.array, (n_tokens, *rest))], [f.split()[0] for f in schema.split(", ")])

        part_sums = save(texts.mapInArrow(score, schema), "sums")
        block.destroy()
        sums = part_sums if sums is None else sums.union(part_sums)
    total = F.lit(frequent.total).cast("long").alias("train_tokens")
    names = ("n_tokens", "n_known", "base_score", "score")
    added = sums.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in names))
    return added.select("doc_id", "n_tokens", "n_known", total, "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a model of four fifths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
