"""Binary files of token ids, in ascending order of document.

Documents are range-partitioned and sorted by key, encoded, and written as frames.  A
frame holds the ids of some whole documents, packed into 64-bit words
(:mod:`encore.llm.packed_ids`):

* eight numbers of 8 bytes: MAGIC, task, ids of the task before this frame, documents,
  ids, words, blocks, escapes;
* per document its key and its number of ids, 8 bytes each;
* where each block starts among the words, 8 bytes each;
* the words and the escapes, 8 bytes each.

All numbers are little-endian.  A line break follows each frame, and a file holds a few
frames, so files go through Spark's own text sink and whole-file source, on any storage.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import packed_ids
from encore.llm.word_arrays import byte_classes, lower_ascii, split_words, text_slices

MAGIC = int.from_bytes(b"ids-s8b1", "little")
HEADER = 8
FRAMES_PER_FILE = 8
NO_KEY = -(1 << 63)  # stands for a NULL key

# Words end at white space and between a letter and one of these marks.
_BYTES = byte_classes(b" \t\n\r", range(97, 123), b".,;:!?", others=3)
_CUTS = ((1, 2), (2, 1))
_PLAIN = re.compile("[a-zà-öø-ÿ]+")
_KNOWN_WORDS = 300_000
_AT_ONCE = 10_000


class WordEncoder:
    """Encodes many texts with a tokenizer that drops white space, ignores case and never
    joins a letter to a mark, so that each distinct word needs encoding once.

    The tokenizer's special tokens count where they stand in a text, as the library has it.
    """

    def __init__(self, tokenizer: str):
        self._library = Tokenizer.from_str(tokenizer)
        suffix = json.loads(tokenizer)["model"]["end_of_word_suffix"]
        self._last = np.zeros(self._library.get_vocab_size(), dtype=bool)  # pieces that end a word
        for piece, i in self._library.get_vocab().items():
            self._last[i] = piece.endswith(suffix)
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of some words.  Those of letters alone are encoded as one text and told
        apart by the pieces that end a word."""
        found = {}
        plain, others = [], []
        for word in words:
            (plain if _PLAIN.fullmatch(word) else others).append(word)
        for first in range(0, len(plain), _AT_ONCE):
            some = plain[first:first + _AT_ONCE]
            ids = np.array(self._library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = (np.flatnonzero(self._last[ids]) + 1) * 4
            packed = ids.tobytes()
            found |= {w: packed[a:b] for w, a, b in zip(some, [0, *ends.tolist()], ends.tolist())}
        for word, encoding in zip(others, self._library.encode_batch_fast(others, add_special_tokens=False)):
            found[word] = np.array(encoding.ids, dtype=np.uint32).tobytes()
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, each followed by ``end_id``, and the number of ids of each."""
        if b"<|" not in data.tobytes():  # special tokens are not the same in lower case
            data = lower_ascii(data)
        words = split_words(data, offsets, _BYTES, _CUTS)
        codes, distinct = words.encoded()
        spelled = distinct.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, spelled))
        new = self._learn([w for w, known in zip(spelled, ids) if known is None])
        ids = [new[w] if known is None else known for w, known in zip(spelled, ids)] + [np.uint32(end_id).tobytes()]
        if len(self._known) < _KNOWN_WORDS:
            self._known |= new
        codes = np.insert(codes, words.bounds[1:], len(spelled))  # the end of each text as one more word
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        first = np.cumsum(lengths) - lengths
        taken = lengths[codes]
        ends = np.cumsum(taken)
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        places = np.repeat(first[codes] - (ends - taken), taken) + np.arange(int(taken.sum()))
        return flat[places], np.diff(np.append(0, ends[words.bounds[1:] + np.arange(len(offsets) - 1)]))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python process."""
    return WordEncoder(tokenizer)


def _frame(task: int, before: int, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    packed = packed_ids.pack(ids.astype(np.uint64))
    header = [MAGIC, task, before, len(keys), len(ids), len(packed.words), len(packed.starts), len(packed.escapes)]
    return b"".join(np.asarray(part).astype(kind).tobytes() for part, kind in (
        (header, "<i8"), (keys, "<i8"), (lengths, "<i8"), (packed.starts, "<i8"), (packed.words, "<u8"),
        (packed.escapes, "<u8")))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode each document and write all ids to a new folder.  NULL and empty texts have
    the end id only; NULL keys come first, and repeated rows are all written."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys = batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(1)):
                ids, lengths = _encoder(tokenizer).encode(data, offsets, end_id)
                frame = _frame(task, before, keys[first:first + len(lengths)], lengths, ids)
                before += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    rows = docs.select(F.col(key_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(framed, "frame binary") \
        .select(F.col("frame").cast("string")).write.option("maxRecordsPerFile", FRAMES_PER_FILE).text(path)


def _frames(content: bytes) -> Iterator[tuple[np.ndarray, memoryview]]:
    """The header and the rest of each frame in a file."""
    at = 0
    while at < len(content):
        header = np.frombuffer(content, "<i8", HEADER, at)
        if header[0] != MAGIC:
            raise ValueError("not a file of token ids")
        _, _, _, n_docs, _, n_words, n_blocks, n_escapes = header.tolist()
        end = at + 8 * (HEADER + 2 * n_docs + n_blocks + n_words + n_escapes)
        yield header, memoryview(content)[at + 8 * HEADER:end]
        at = end + 1


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: ``key``, ``start`` (the number of ids of
    all documents before it), ``n_tokens`` and ``ids``, as little-endian 32-bit numbers."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [header for content in batch.column(0) for header, _ in _frames(content.as_buffer())]
            yield pa.RecordBatch.from_arrays([pa.array([int(h[k]) for h in heads], pa.int64()) for k in (1, 4)],
                                             ["task", "n"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for header, body in _frames(content.as_buffer()):
                    yield _documents(header, body)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    sizes = files.mapInArrow(totals, "task long, n long").groupBy("task").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row a task
    offsets = sizes.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return files.mapInArrow(documents, "task long, key long, start long, n_tokens long, ids binary") \
        .join(F.broadcast(offsets), "task") \
        .select(F.nullif("key", F.lit(NO_KEY)).alias("key"), (F.col("start") + F.col("offset")).alias("start"),
                "n_tokens", "ids")


def _documents(header: np.ndarray, body: memoryview) -> pa.RecordBatch:
    _, task, before, n_docs, n_ids, n_words, n_blocks, _ = header.tolist()
    keys, lengths, starts, words, escapes = np.split(
        np.frombuffer(body, "<i8"), np.cumsum([n_docs, n_docs, n_blocks, n_words]))
    ids = packed_ids.unpack(packed_ids.Packed(words.view("<u8"), starts, escapes.view("<u8"), n_ids)).astype("<u4")
    ends = np.cumsum(lengths)
    offsets = np.append(0, 4 * ends).astype(np.int32)
    column = pa.Array.from_buffers(pa.binary(), n_docs, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
    return pa.RecordBatch.from_arrays([pa.array(np.full(n_docs, task)), pa.array(keys), pa.array(before + ends - lengths),
                                       pa.array(lengths), column], ["task", "key", "start", "n_tokens", "ids"])
