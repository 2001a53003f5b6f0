"""Pack documents into full training sequences of several context sizes.

Each document's ids (its tokens and an end mark) are cut into whole windows of
the largest context, and the rest is routed to the smallest context that holds
it. Every tier is then packed: a document opens a window of its tier, and the gap
behind it is filled from the same tier or shorter ones, whole documents first, a
cut one only to close the gap. Windows are therefore full; what is left at the end
of a task becomes windows of smaller powers of two, so nothing is padded.

Sequences of one context are dealt to steps of ``STEP_TOKENS`` tokens each, so
that every step of a training run costs the same.

Each task packs the rows of its own input split as they stream past and holds one
slice of texts at a time: no shuffle, and no state beyond a task. A null text
counts as empty and still gives its end mark. Repeated rows are packed each.
"""

import os
import zlib
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.texts import read_table, slices

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CONTEXTS = (4096, 2048, 1024, 512)
STEP_TOKENS = 1 << 16
#: A worker stops to remember words when it knows this many (about 100 MB).
REMEMBERED_WORDS = 500_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_id long"
)


class WordEncoder:
    """Encode texts word by word, remembering the ids of words already seen.

    The vocabulary's rules drop white space and never join across it, so the
    words between ASCII white space can be encoded one at a time. New words are
    encoded together, with a control character as a word of its own between them.
    """

    MARK = "\x01"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark_id,) = self._ids(self.MARK)
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)  # of the remembered words, one after another
        self.ends = np.zeros(1, np.int64)  # and where each one's end

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids at hand, and where those of each word begin and end."""
        new = [word for word in words if word not in self.places]
        plain = [word for word in new if self.MARK not in word]
        parts = [self.ids]
        ends = [self.ends]
        for low in range(0, len(plain), 1000):
            ids = self._ids(f" {self.MARK} ".join([*plain[low : low + 1000], ""]))
            marks = np.flatnonzero(ids == self.mark_id)
            parts.append(np.delete(ids, marks))
            ends.append(ends[-1][-1] + marks - np.arange(len(marks)))
        for word in new:
            if self.MARK in word:
                parts.append(self._ids(word))
                ends.append(ends[-1][-1:] + len(parts[-1]))
                plain.append(word)
        ids, ends = np.concatenate(parts), np.concatenate(ends)
        known = len(self.places)
        self.places.update(zip(plain, range(known, known + len(plain))))
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if known < REMEMBERED_WORDS:
            self.ids, self.ends = ids, ends
        else:
            for word in plain:
                del self.places[word]
        return ids, ends[at], ends[at + 1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        ids, begins, ends = self._look_up(coded.dictionary.to_pylist())
        order = coded.indices.to_numpy()
        lengths = (ends - begins)[order]
        stops = np.cumsum(lengths)
        total = int(stops[-1]) if len(stops) else 0
        flat = ids[np.repeat(begins[order] - (stops - lengths), lengths) + np.arange(total)]
        offsets = words.offsets.to_numpy()
        return flat, np.diff(np.concatenate([[0], stops])[offsets - offsets[0]])


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return WordEncoder(path)


class Packer:
    """Windows of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, task: int, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS):
        self.contexts = contexts
        self.step_tokens = step_tokens
        self.waiting = {size: deque() for size in contexts}
        self.next_id = task << 32
        self.next_step = task << 32
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        largest = self.contexts[0]
        whole = len(ids) - len(ids) % largest
        for start in range(0, whole, largest):
            self._close(largest, [(doc_id, start, ids[start : start + largest], len(ids))])
        self._route((doc_id, whole, ids[whole:], len(ids)))

    def _route(self, piece: tuple) -> None:
        if len(piece[2]):
            size = min(size for size in self.contexts if size >= len(piece[2]))
            self.waiting[size].append(piece)

    def _fill(self, gap: int, tier: int) -> tuple | None:
        """The piece that goes into a gap: a whole one if any tier has it."""
        donors = [self.waiting[size] for size in self.contexts if size <= tier and self.waiting[size]]
        for pieces in donors:
            if len(pieces[0][2]) <= gap:
                return pieces.popleft()
        if not donors:
            return None
        doc_id, start, ids, doc_tokens = donors[-1].popleft()
        self._route((doc_id, start + gap, ids[gap:], doc_tokens))
        return doc_id, start, ids[:gap], doc_tokens

    def pack(self) -> None:
        """Close all windows that the waiting pieces can fill."""
        for size in self.contexts:
            while self.waiting[size]:
                window, gap = [], size
                while gap and (piece := self._fill(gap, size)):
                    window.append(piece)
                    gap -= len(piece[2])
                if gap:  # too little is left; it waits for more
                    for piece in window:
                        self._route(piece)
                    break
                self._close(size, window)

    def finish(self) -> None:
        """Pack the last pieces into windows of descending powers of two."""
        self.pack()
        rest = deque(piece for size in self.contexts for piece in self.waiting[size])
        left = sum(len(piece[2]) for piece in rest)
        while left:
            size = gap = min(self.contexts[0], 1 << (left.bit_length() - 1))
            window = []
            while gap:
                doc_id, start, ids, doc_tokens = rest.popleft()
                if len(ids) > gap:
                    rest.appendleft((doc_id, start + gap, ids[gap:], doc_tokens))
                window.append((doc_id, start, ids[:gap], doc_tokens))
                gap -= len(window[-1][2])
            self._close(size, window)
            left -= size

    def _close(self, size: int, window: list[tuple]) -> None:
        step, tokens = self.open_steps.get(size, (-1, self.step_tokens))
        if tokens + size > self.step_tokens:
            step, tokens = self.next_step, 0
            self.next_step += 1
        self.open_steps[size] = step, tokens + size
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((doc_id, start, len(ids), crc, doc_tokens, self.next_id, offset, size, step))
            offset += len(ids)
        self.next_id += 1

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 9
        self.rows = []
        kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each piece of a document and the place it has in a sequence."""

    def pack(batches):
        encoder = load_encoder(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId())
        for part in slices(batches):
            flat, counts = encoder.encode(part.column("text"))
            end = np.array([END_ID], np.uint32)
            stop = np.cumsum(counts)
            for doc_id, low, high in zip(part.column("doc_id").to_pylist(), stop - counts, stop):
                packer.add(doc_id, np.concatenate([flat[low:high], end]))
            packer.pack()
            yield packer.taken()
        packer.finish()
        yield packer.taken()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of full training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
