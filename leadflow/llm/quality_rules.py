"""Quality rules for documents: a decision list learned from labelled ones.

``text_statistics`` measures every text with built-in functions. Sequential
covering then learns rules for poor documents: a rule is a conjunction of
thresholds on rates ("symbols a word >= 0.4 and ..."), grown one threshold at a
time on two thirds of the labelled rows, pruned on the other third, and kept if it
is right often enough there; rows it covers leave before the next rule is grown.
Each step needs only one histogram, which Spark counts over all labelled rows. The
rules come out as one ordered conditional expression.

Words are runs of characters other than ASCII white space. A null text has none
and fails the base rules. Without labelled poor documents there are no rules, and
the base rules alone decide.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.texts import read_table
from leadflow.sources.workspace import new_run_dir, persist

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BINS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
#: A rule must be right for this part of the pruning rows that it covers.
MIN_PRECISION = 0.9
MIN_COVERED = 5

#: What rules may test, each from the counts of ``text_statistics``.
RATES = {
    "symbols a word": "n_symbols / greatest(n_words, 1)",
    "exclamation marks a word": "n_exclamations / greatest(n_words, 1)",
    "capitals a character": "n_capitals / greatest(word_chars, 1)",
    "digits a character": "n_digits / greatest(word_chars, 1)",
    "characters a word": "word_chars / greatest(n_words, 1)",
    "repeated words": "n_repeat_words / greatest(n_words, 1)",
    "repeated lines": "n_dup_lines / greatest(n_lines, 1)",
    "words a line": "n_words / greatest(n_lines, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and counts of words, characters, lines and repeats of each text.

    A repeated word lies in a window of three words that the text has twice or
    more. Windows are compared by 64-bit hashes: after sorting, equal ones are
    neighbours, and the positions of those tell how many words they cover.
    ``text_hash`` tells rows apart that have no doc_id or share one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select("*", F.array_remove(F.split("text", SPACE_RUN), "").alias("words"))
    hashed = split.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[0-9]")).alias("n_digits"),
        F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "").alias("lines"),
        F.when(
            F.size("words") >= 3,
            F.expr("transform(sequence(0, size(words) - 3), i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i))"),
        ).alias("windows"),
    )
    ordered = hashed.select("*", F.array_sort("windows").alias("sorted")).drop("windows")
    repeated = ordered.select(
        "*",
        F.expr(
            "array_sort(transform(filter(sorted, (w, k) -> w.h <=> get(sorted, k - 1).h OR w.h <=> get(sorted, k + 1).h), w -> w.i))"
        ).alias("at"),
    )
    covered = F.expr("aggregate(transform(at, (p, k) -> least(3, coalesce(get(at, k + 1) - p, 3))), 0, (n, x) -> n + x)")
    return repeated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_exclamations",
        "n_capitals",
        "n_digits",
        "text_hash",
    )


@dataclass(frozen=True)
class Condition:
    """A threshold on one rate: at or above it, or below it."""

    rate: str
    bin: int
    above: bool
    threshold: float

    def on_bins(self) -> Column:
        own = F.col("bins")[list(RATES).index(self.rate)]
        return own >= self.bin if self.above else own < self.bin

    def on_statistics(self) -> Column:
        value = F.expr(RATES[self.rate])
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>=' if self.above else '<'} {self.threshold:.4g}"


def _bin(rate: str, edges: list[float]) -> Column:
    """How many edges are not above a rate."""
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= F.expr(rate)))


def _all(conditions: list[Condition], how: str) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & getattr(condition, how)()
    return out


def _best_condition(rows: DataFrame, edges: list[list[float]], conditions: list[Condition]) -> Condition | None:
    """The threshold that gains most, from one histogram of all rows left."""
    counted = (
        rows.where(~F.col("pruning") & _all(conditions, "on_bins"))
        .select("poor", F.posexplode("bins").alias("rate", "bin"))
        .groupBy("rate", "bin")
        .agg(F.count_if("poor").alias("poor"), F.count("*").alias("all"))
        .collect()  # 4 * BINS rows a rate at most
    )
    total_poor = sum(row.poor for row in counted if row.rate == 0)
    total = sum(row.all for row in counted if row.rate == 0)
    if not total_poor or total_poor == total:
        return None
    best, most = None, 0.0
    for index, name in enumerate(RATES):
        own = {row.bin: row for row in counted if row.rate == index}
        poor = n = 0
        for at in range(1, len(edges[index]) + 1):
            if at - 1 in own:
                poor, n = poor + own[at - 1].poor, n + own[at - 1].all
            for above, p, a in ((False, poor, n), (True, total_poor - poor, total - n)):
                # Gain in precision, weighted by the poor documents still covered.
                gain = p * (p / a - total_poor / total) if a else 0.0
                if gain > most:
                    best, most = Condition(name, at, above, edges[index][at - 1]), gain
    return best


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Rules for poor documents, from statistics with a boolean column ``poor``.

    Thresholds are quantiles of each rate, over all rows and over the poor ones: a
    rate that is 0 for most documents has its other values in few quantiles of all
    rows. Null labels aren't used.
    """
    known = labelled.where(F.col("poor").isNotNull())
    points = [k / BINS for k in range(1, BINS)]
    rates = [F.expr(rate) for rate in RATES.values()]
    measured = [*rates, *(F.when(F.col("poor"), rate) for rate in rates)]
    quantiles = known.agg(*(F.percentile_approx(rate, points).alias(str(k)) for k, rate in enumerate(measured))).first()
    if quantiles[0] is None:
        return []
    edges = [sorted({*own, *(of_poor or [])}) for own, of_poor in zip(quantiles[: len(rates)], quantiles[len(rates) :])]
    bins = F.array(*(_bin(rate, own) for rate, own in zip(RATES.values(), edges)))
    rows = known.select("poor", bins.alias("bins"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning"))
    rows = persist(rows, new_run_dir(labelled.sparkSession, "quality-labels"))
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS and (condition := _best_condition(rows, edges, rule)):
            rule.append(condition)
        if not rule:
            break
        # Prune: the shortest start of the rule that is right most often.
        counts = [(F.count_if(_all(rule[:n], "on_bins") & F.col("poor")), F.count_if(_all(rule[:n], "on_bins"))) for n in range(1, len(rule) + 1)]
        seen = rows.where("pruning").agg(*(c.alias(f"{k}") for k, c in enumerate(sum(counts, ())))).first()
        right = [seen[2 * n] / seen[2 * n + 1] if seen[2 * n + 1] else 0.0 for n in range(len(rule))]
        length = max(range(len(rule)), key=lambda n: (round(right[n], 2), -n))
        if right[length] < MIN_PRECISION or seen[2 * length + 1] < MIN_COVERED:
            break
        rules.append(rule[: length + 1])
        rows = rows.where(~_all(rules[-1], "on_bins"))
    return rules


def decision(rules: list[list[Condition]]) -> Column:
    """The rules in order as one conditional: the first that holds rejects."""
    kept = F.when(F.lit(False), False)
    for rule in rules:
        kept = kept.when(_all(rule, "on_statistics"), False)
    return kept.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of all documents with ``base_failed`` and ``kept``.

    ``labels`` has doc_id and quality (1 good, 0 poor).
    """
    statistics = persist(text_statistics(docs), new_run_dir(docs.sparkSession, "text-statistics"))
    poor = labels.select(F.col("doc_id").cast("long"), (F.col("quality") == 0).alias("poor"))
    rules = learn_rules(statistics.join(poor, "doc_id"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~failed & decision(rules))


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that all rules keep, each judged by its own text."""
    kept = judge(docs, labels).where("kept").select(F.col("doc_id").alias("kept_id"), "text_hash")
    own_text = F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == kept["text_hash"]
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & own_text, "left_semi")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the base rules and the learned rules keep."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
