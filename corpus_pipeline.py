"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what the next one works on; all but
the last return the columns of ``documents``.
"""

import os

from pyspark.sql import functions as F

from leadflow.llm import decontamination, near_duplicates, packing, quality_rules, repeats
from leadflow.llm.texts import read_table
from leadflow.sources.workspace import new_run_dir, persist


def good_documents(spark, docs, sf_dir):
    """Documents that the base rules and the learned quality rules keep."""
    return quality_rules.without_poor(docs, read_table(spark, sf_dir, "labels"))


def different_documents(spark, docs, sf_dir):
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_repeats(spark, docs, sf_dir):
    """Documents without the passages that earlier ones have, if anything is left.

    A text that loses nothing stays as it is, white space included.
    """
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("text"))}
    new["n_chars"] = F.when(changed, F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    left = repeats.remove_repeats(docs, with_rows=True).where(~changed | (F.col("kept_text") != ""))
    return left.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def without_benchmarks(spark, docs, sf_dir):
    """Documents that hold no passage of a benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark, docs, sf_dir):
    """Full training sequences of what is left."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("repeated passages", without_repeats),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark, sf_dir):
    """All stages in order, each on the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = persist(stage(spark, docs, sf_dir), new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}"))
    return STAGES[-1][1](spark, docs, sf_dir)
