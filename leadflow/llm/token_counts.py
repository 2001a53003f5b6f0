"""Token counts of whole texts, however long, with a SentencePiece model.

A text of ordinary length is encoded in one call. A huge one is encoded in
overlapping chunks, so that memory stays bounded, and the chunks are spliced
where that provably gives the tokens of the whole text.

Why a splice is right: byte-pair encoding merges neighbours by rank alone, so a
token sequence is the encoding of its text exactly when every pair of adjacent
tokens is the encoding of that pair's text. If two overlapping chunks contain
the same token at the same place, then in "tokens of the first chunk up to and
with it, tokens of the second chunk after it" each adjacent pair comes from one
of the two encodings. Where the chunks share no token, the second one is started
earlier, again and again, at worst from the start of the text.

Null texts count as empty and have no tokens. Repeated rows are counted each.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.texts import read_table, slices

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_BYTES = 256 << 10
OVERLAP_BYTES = 512


@lru_cache(maxsize=2)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _character_start(text: bytes, at: int) -> int:
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _tokens(model, text: bytes, start: int, stop: int) -> list[tuple[int, int, int]]:
    """(first byte, end, id) of every token of a part of the text."""
    pieces = model.encode(text[start:stop].decode(), return_type="proto", num_threads=1).pieces
    return [(start + p.begin, start + p.end, p.id) for p in pieces]


def encode_long(model, text: str, chunk_bytes: int = CHUNK_BYTES, overlap_bytes: int = OVERLAP_BYTES) -> np.ndarray:
    """The token ids of a whole text, encoded chunk by chunk."""
    data = text.encode()
    reached = _character_start(data, min(chunk_bytes, len(data)))
    held = _tokens(model, data, 0, reached)
    done = []
    while reached < len(data):
        stop = _character_start(data, min(reached + chunk_bytes, len(data)))
        places = {token: k for k, token in enumerate(held)}
        overlap, common = overlap_bytes, None
        while common is None and overlap < chunk_bytes:
            following = _tokens(model, data, _character_start(data, reached - overlap), stop)
            # A chunk's first token lacks its true left neighbour, and the bytes
            # of one character share a place, so neither proves anything.
            common = next(
                (
                    k
                    for k, token in enumerate(following)
                    if k and token[1] > token[0] and token in places and not model.is_byte(token[2])
                ),
                None,
            )
            overlap *= 4
        if common is None:  # no overlap within a chunk is long enough
            return encode_long(model, text, 4 * chunk_bytes, overlap_bytes)
        kept = places[following[common]] + 1
        done.append(np.array([token[2] for token in held[:kept]], np.int32))
        held, reached = following[common + 1 :], stop
    done.append(np.array([token[2] for token in held], np.int32))
    return np.concatenate(done)


def count_tokens(docs: DataFrame, model_path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs`` (doc_id, text).

    Texts of more than ``chunk_bytes`` go through ``encode_long``.
    """

    def count(batches):
        model = load_model(model_path)
        for part in slices(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            sizes = [len(text.encode()) for text in texts]
            tokens = np.zeros(len(texts), np.int64)
            short = [k for k, size in enumerate(sizes) if size <= chunk_bytes]
            encoded = model.encode([texts[k] for k in short], return_type="numpy", num_threads=1)
            tokens[short] = [len(ids) for ids in encoded]
            for k, size in enumerate(sizes):
                if size > chunk_bytes:
                    tokens[k] = len(encode_long(model, texts[k], chunk_bytes))
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
