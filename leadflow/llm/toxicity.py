"""Toxicity scores from a weighted lexicon, learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts to Latin
ones, digits and signs that stand for letters to those letters. The lexicon holds
words and word beginnings that are much more frequent in toxic documents, weighted
by log odds, and exceptions: whole words that start like an entry but occur in
clean documents as often as elsewhere. An Aho-Corasick automaton finds all of them
in one pass over a text. Each word counts with its heaviest entry, unless it is an
exception. A logistic curve over the total, as it is and divided by the text's
length, turns it into a score from 0 to 1.

The lexicon and the curve are fitted on at most ``TRAINING_DOCS`` labelled
documents, drawn by hash; scores cover every text. A null text counts as empty and
gets the score of a text without entries. Without labels of both kinds every score
is 0.
"""

import re
from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.texts import read_table, slices

TRAINING_DOCS = 16_000
MAX_ENTRIES = 4_000
PREFIX_LENGTHS = range(4, 9)
#: An entry is in at least this many toxic documents, and its log odds reach this.
MIN_TOXIC_DOCS = 6
MIN_WEIGHT = 2.0

#: Letters of other scripts, signs and digits, each with the letter it passes for.
LOOKALIKES = {
    **dict(zip("аеорсухіѕјкмтнвԁ", "aeopcyxisjkmthbd")),  # Cyrillic
    **dict(zip("αεοικνρτυχ", "aeoikvptux")),  # Greek
    **dict(zip("013457@$", "oieast" + "as")),  # digits and signs
    **{chr(0xFF41 + k): chr(ord("a") + k) for k in range(26)},  # full-width letters
}
INVISIBLE = "­​‌‍⁠﻿"
_FOLD = str.maketrans(LOOKALIKES) | {ord(c): None for c in INVISIBLE}
_GAP = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Folded words, each between single spaces."""
    return f" {_GAP.sub(' ', (text or '').lower().translate(_FOLD)).strip()} "


def term_counts(training: DataFrame) -> DataFrame:
    """How many toxic and clean documents have each word and word beginning."""

    def count(batches):
        for part in slices(batches):
            seen = Counter(), Counter()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                words = set(fold(text).split())
                starts = {f" {word[:n]}" for word in words for n in PREFIX_LENGTHS if len(word) >= n}
                seen[toxic].update(starts)
                seen[toxic].update(f" {word} " for word in words)
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)], ["term", "clean", "toxic"])

    counted = training.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long")
    return counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Terms with their weights; an exception has the weight 0."""
    totals = {row.toxic: row["count"] for row in training.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {}
    weight = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    counts = term_counts(training).where("toxic + clean >= 3").withColumn("weight", weight)
    counts = counts.persist()
    strong = (F.col("toxic") >= MIN_TOXIC_DOCS) & (F.col("weight") >= MIN_WEIGHT)
    entries = counts.where(strong).orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term").limit(MAX_ENTRIES)
    lexicon = {row.term: row.weight for row in entries.select("term", "weight").collect()}
    starts = [term for term in lexicon if not term.endswith(" ")]
    begins = F.lit(False)
    for n in PREFIX_LENGTHS:
        own = [term for term in starts if len(term) == n + 1]
        if own:
            begins = begins | F.substring("term", 1, n + 1).isin(own)
    harmless = counts.where(F.col("term").endswith(" ") & (F.col("weight") < 0.5) & begins)
    exceptions = harmless.orderBy(F.desc("clean"), "term").limit(MAX_ENTRIES).select("term").collect()
    counts.unpersist()
    return lexicon | {row.term: 0.0 for row in exceptions}


class Matcher:
    def __init__(self, lexicon: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            self.automaton.add_word(term, (len(term), weight))
        self.automaton.make_automaton()
        self.empty = not lexicon

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Total weight, total by length, heaviest word."""
        folded = fold(text)
        words: dict[int, float] = {}
        if not self.empty:
            for end, (length, weight) in self.automaton.iter(folded):
                start = end - length
                known = words.get(start, -1.0)
                words[start] = 0.0 if weight == 0.0 or known == 0.0 else max(weight, known)
        total = sum(words.values())
        return np.log1p(total), total / np.sqrt(1 + folded.count(" ")), max(words.values(), default=0.0)


def _with_features(docs: DataFrame, lexicon: dict[str, float], *kept: str) -> DataFrame:
    def measure(batches):
        matcher = Matcher(lexicon)
        for part in slices(batches):
            found = np.array([matcher.features(text) for text in part.column("text").to_pylist()], float).reshape(-1, 3)
            yield pa.record_batch([*(part.column(name) for name in kept), *map(pa.array, found.T.copy())], [*kept, "total", "density", "heaviest"])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"{name} {kinds[name]}" for name in kept), "total double", "density double", "heaviest double"])
    return docs.select("text", *kept).mapInArrow(measure, schema)


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * beta
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta += np.linalg.solve(curvature, slope)
    return beta


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of every text; ``labels`` has doc_id and toxic (0 or 1)."""
    drawn = (
        labels.where(F.col("toxic").isin(0, 1))
        .select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(TRAINING_DOCS)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    training = texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).persist()
    # The curve is fitted on other documents than the lexicon, or it would trust
    # entries that are there by chance.
    for_lexicon = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) > 0
    lexicon = learn_lexicon(training.where(for_lexicon))
    rows = _with_features(training.where(~for_lexicon), lexicon, "toxic").collect() if lexicon else []
    training.unpersist()
    if len({row.toxic for row in rows}) < 2:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    known = np.array([tuple(row) for row in rows], float)
    base, *slopes = map(float, fit_curve(known[:, 1:], known[:, 0]))
    logit: Column = F.lit(base)
    for name, slope in zip(("total", "density", "heaviest"), slopes):
        logit = logit + F.col(name) * slope
    return _with_features(texts, lexicon, "doc_id").select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out of the fitting."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
