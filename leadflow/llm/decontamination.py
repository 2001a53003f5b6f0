"""Find benchmark passages in a corpus by broadcast word windows.

Texts and benchmark items are lower-cased (A-Z) and cut into words of letters,
digits and non-ASCII characters. The windows of all items (``WINDOW_WORDS``
consecutive words, or the whole item if it has fewer) form a hash table that is
broadcast. Every window of every text is looked up there by its hash; a hit counts
only if the words themselves are equal.

A broadcast holds at most ``BLOCK_WINDOWS`` windows. A larger benchmark is cut by
hash into blocks of that size, each matched against all texts.

Null texts and items have no words. Rows that share a doc_id count as one
document. An item without an id flags words, but isn't listed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.texts import read_table

WINDOW_WORDS = 10
BLOCK_WINDOWS = 500_000
#: Texts are searched in pieces that start so many words apart. Each window carries its
#: piece along until it is compared, so the cost of a text grows with its length only.
PIECE_WORDS = 100
#: Everything in ASCII but digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PIECE = r"(?:[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++){1,%d}+" % PIECE_WORDS
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, NOT_WORD), "")


def words_of(text: Column) -> Column:
    return _split(_lowered(text))


def _pieces(text: Column) -> Column:
    """(first, words) of every piece of a text: how many words come before, and
    its own ``PIECE_WORDS`` with those behind that a window can reach."""
    def with_next(pieces: Column) -> Column:
        return F.transform(
            pieces,
            lambda words, at: F.struct(
                (at * PIECE_WORDS).alias("first"), F.concat(words, F.slice(F.coalesce(F.get(pieces, at + 1), F.array()), 1, WINDOW_WORDS - 1)).alias("words")
            ),
        )

    split = F.transform(F.regexp_extract_all(_lowered(text), F.lit(_PIECE), F.lit(0)), _split)
    # An array of one, so that the text is cut once and not for each piece.
    return F.transform(F.array(split), with_next)[0]


def _windows(words: Column, width: int) -> Column:
    """(hash, at, width) of every window of ``width`` words that starts in a piece."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.least(F.size(words) - width + 1, F.lit(PIECE_WORDS))))
    hashed = F.transform(
        starts, lambda at: F.struct(F.xxhash64(F.slice(words, at, width)).alias("hash"), at.alias("at"), F.lit(width).alias("width"))
    )
    return F.coalesce(hashed, F.array())


def benchmark_windows(items: DataFrame) -> DataFrame:
    """One row for each different window: hash, width, window, item_ids."""
    words = items.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    return (
        words.withColumn("width", width)
        .withColumn("at", F.explode(F.expr("sequence(1, size(words) - width + 1)")))
        .withColumn("window", F.slice("words", F.col("at"), F.col("width")))
        .groupBy("window", "width")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("window"))
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids and spans of every document.

    ``docs`` has doc_id and text, ``items`` item_id and text. A span is the
    position of a hit window's first word and its width; spans may overlap.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(items).select("hash", "width", "window", "item_ids")
    sizes = windows.groupBy("width").count().collect()  # WINDOW_WORDS rows at most
    blocks = max(1, -(-sum(row["count"] for row in sizes) // BLOCK_WINDOWS))
    # Each document also gets one entry of width 0, which every block matches, so
    # documents without a hit stay in the result.
    every = spark.createDataFrame([(0, 0, [], [])], windows.schema)
    pieces = docs.select(F.col("doc_id").cast("long"), _pieces(F.col("text")).alias("pieces"))
    last = F.try_element_at("pieces", F.lit(-1))
    n_words = F.coalesce(last["first"] + F.size(last["words"]), F.lit(0)).alias("n_words")
    texts = pieces.select("doc_id", n_words, F.explode_outer("pieces").alias("piece")).select(
        "doc_id", "n_words", F.coalesce("piece.first", F.lit(0)).alias("first"), F.coalesce("piece.words", F.array()).alias("words")
    )
    itself = F.array(F.struct(F.lit(0).cast("long").alias("hash"), F.lit(0).alias("at"), F.lit(0).alias("width")))
    entries = F.concat(F.when(F.col("first") == 0, itself).otherwise(F.array()), *(_windows(F.col("words"), row["width"]) for row in sizes))
    scanned = texts.withColumn("entry", F.explode(entries)).select("doc_id", "n_words", "first", "words", "entry.*")

    def matched(block: int) -> DataFrame:
        own = windows.where(F.pmod("hash", F.lit(blocks)) == block).union(every)
        same = (F.col("d.hash") == F.col("w.hash")) & (F.col("d.width") == F.col("w.width"))
        equal = F.when(F.col("d.width") == 0, True).otherwise(F.slice("words", F.greatest("at", F.lit(1)), F.col("d.width")) == F.col("window"))
        return (
            scanned.alias("d")
            .join(F.broadcast(own).alias("w"), same & equal)
            .select("doc_id", "n_words", (F.col("first") + F.col("at")).alias("at"), "d.width", "item_ids")
        )

    hits = reduce(DataFrame.union, (matched(block) for block in range(blocks)))
    spans = F.array_sort(F.collect_set(F.when(F.col("width") > 0, F.struct("at", "width"))))
    # Spans are sorted by start, so each adds what lies behind the furthest end yet.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, span: F.struct(
            (seen["words"] + F.greatest(F.lit(0), span["at"] + span["width"] - F.greatest(span["at"], seen["end"]))).alias("words"),
            F.greatest(seen["end"], span["at"] + span["width"]).alias("end"),
        ),
        lambda seen: seen["words"],
    )
    return (
        hits.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
        .select("doc_id", F.col("n_words").cast("long"), covered.cast("long").alias("n_hit"), "item_ids", "spans")
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with any benchmark item.

    Each row is judged by its own text, also if it has no doc_id or shares one.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    hit = contamination(docs.select(row.alias("doc_id"), "text"), items).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"))
    return docs.join(hit, row == F.col("hit_id"), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
