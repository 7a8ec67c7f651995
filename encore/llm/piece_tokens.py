"""Encoding and decoding text with a SentencePiece model of the merge (BPE) type.

The encoder finds the merge result without merging the text.  Aho-Corasick
matching lists the pieces that start at each character; a scan takes the longest
one that is compatible with the piece before it, and steps back to shorter ones
when it gets stuck.  Two adjacent pieces are compatible when merging their joined
text gives just these two pieces again.  A text's encoding is the one sequence of
pieces in which all neighbours are compatible, so every position has at most one
valid way to be reached, and a bit per position remembers those that failed.

Characters outside the vocabulary become their UTF-8 bytes.  White space can only
start a piece, so words are encoded on their own and short ones are remembered.  If
no piece joins a letter to a punctuation mark, words are cut there too.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

SPACE = "▁"
_CACHED_CHARS = 48
_CACHED_ITEMS = 400_000
_IDS_AT_ONCE = 500_000
_NEVER = float("-inf")
_OUTSIDE = -1  # stands for a character outside the vocabulary
_LETTER, _MARK = "[A-Za-zÀ-ɏ]", r"[!-/:-@\[-`{-~]"


class PieceCodec:
    """Encoder and decoder of one model; holds tables and caches only."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.end_id = library.eos_id()
        self._ids: dict[str, int] = {}
        self._rank: dict[str, float] = {}
        self._bytes = [b""] * size
        self._byte_ids = [0] * 256
        self._pieces = [library.id_to_piece(i) for i in range(size)]
        matcher = ahocorasick.Automaton()
        for i, piece in enumerate(self._pieces):
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                self._byte_ids[value] = i
                self._bytes[i] = bytes([value])
            elif library.is_unknown(i):
                self._bytes[i] = " ⁇ ".encode()
            elif not library.is_control(i):
                self._ids[piece] = i
                self._rank[piece] = library.get_score(i)
                self._bytes[i] = piece.replace(SPACE, " ").encode()
                if len(piece) > 1:
                    matcher.add_word(piece, i)
        matcher.make_automaton()
        self._matcher = matcher
        self._single = {piece: [i] for piece, i in self._ids.items() if len(piece) == 1}  # needs no matching
        self._lengths = [len(piece) for piece in self._pieces] + [1]  # the last is that of _OUTSIDE
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self._ids):
            raise ValueError("pieces with white space inside or with line breaks are not supported")
        joined = re.compile(f"{_LETTER}{_MARK}|{_MARK}{_LETTER}")
        cuts = "" if any(map(joined.search, self._ids)) else \
            f"{SPACE}*{_LETTER}++(?={_MARK})|{SPACE}*{_MARK}++(?={_LETTER})|"
        self._words = re.compile(f"\n+|{cuts}{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self._end = np.int32(self.end_id).tobytes()
        self._known: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}
        self._seams: dict[int, tuple] = {}

    def _merge(self, text: str) -> tuple[list[str], list[tuple[str, float]], list[tuple[str, float]]]:
        """Plain merging: always join the best-scored adjacent pair, leftmost first.

        Also returns what stood at the left and at the right edge over time, each
        with the score of the merge that took it in.
        """
        parts = list(text)
        lefts, rights = [], []
        while len(parts) > 1:
            score, at = max((self._rank.get(parts[k] + parts[k + 1], _NEVER), -k) for k in range(len(parts) - 1))
            if score == _NEVER:
                break
            at = -at
            if at == 0:
                lefts.append((parts[0], score))
            if at == len(parts) - 2:
                rights.append((parts[-1], score))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts, lefts + [(parts[0], _NEVER)], rights + [(parts[-1], _NEVER)]

    def _edges(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        found = self._seams.get(piece)
        if found is None:
            parts, lefts, rights = self._merge(self._pieces[piece])
            # A piece that merging cannot produce fits next to nothing.
            found = self._seams[piece] = (lefts, rights) if len(parts) == 1 else ([], [])
        return found

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives the two pieces."""
        pair = left << 32 | right
        fits = self._fits.get(pair)
        if fits is None:
            a, b = self._pieces[left], self._pieces[right]
            if b[0] == SPACE:
                # Runs of spaces have equal scores, so their order in time is not that of the scores.
                fits = self._merge(a + b)[0] == [a, b]
            else:
                fits = self._seam_holds(self._edges(left)[1], self._edges(right)[0])
            if len(self._fits) < _CACHED_ITEMS:
                self._fits[pair] = fits
        return fits

    def _seam_holds(self, rights: list[tuple[str, float]], lefts: list[tuple[str, float]]) -> bool:
        """Replay the merges next to the seam: it holds when no pair across it
        scores better than the merges that take its two parts away."""
        rank = self._rank
        for x, x_taken in rights:
            for y, y_taken in lefts:
                score = rank.get(x + y)
                if score is not None and score > x_taken and score >= y_taken:
                    return False
        return bool(rights) and bool(lefts)

    def _encode_word(self, word: str) -> list[int]:
        lengths, fits, size = self._lengths, self._fits, len(word)
        single = self._single.get
        starts: list[list[int]] = [[*single(c, ())] for c in word]  # the pieces that start at each character, shortest first
        for end, piece in self._matcher.iter(word):
            starts[end + 1 - lengths[piece]].append(piece)
        failed = bytearray(size // 8 + 1)  # a bit for each position from which no way leads to the end
        taken: list[int] = []
        at, before, options = 0, _OUTSIDE, starts[0]
        while at < size:
            if not starts[at]:
                taken.append(before := _OUTSIDE)
                at += 1
                options = starts[at] if at < size else ()
                continue
            for piece in reversed(options):
                after = at + lengths[piece]
                if failed[after >> 3] >> (after & 7) & 1:
                    continue
                if before != _OUTSIDE:
                    fit = fits.get(before << 32 | piece)
                    if not (self._compatible(before, piece) if fit is None else fit):
                        continue
                taken.append(piece)
                at, before = after, piece
                options = starts[at] if at < size else ()
                break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = taken.pop()
                at -= lengths[last]
                before = taken[-1] if taken else _OUTSIDE
                options = starts[at][:starts[at].index(last)]
        if _OUTSIDE not in taken:
            return taken
        ids: list[int] = []
        at = 0
        for piece in taken:
            if piece == _OUTSIDE:
                ids += [self._byte_ids[b] for b in word[at].encode("utf-8", "replace")]
            else:
                ids.append(piece)
            at += lengths[piece]
        return ids

    def _packed_word(self, word: str) -> bytes:
        ids = array("i", self._encode_word(word)).tobytes()
        if len(self._known) < _CACHED_ITEMS and len(word) <= _CACHED_CHARS:
            self._known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text with the end id last; NULL counts as empty."""
        known, new = self._known.get, self._packed_word
        words = self._words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join([known(word) or new(word) for word in words]) + self._end, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space set before the first word."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per Python process and model."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` without its text, as struct ``row``, with the text's piece ids
    (``ids``, the end id last) and the text that these decode to (``decoded``).

    NULL and empty texts have only the end id, which decodes to ''.  Results leave in small
    runs of rows, so a task holds the ids of a few texts at a time.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            first, ids, size = 0, [], 0
            for k, text in enumerate(batch.column("text")):
                ids.append(coder.encode(text.as_py()))
                size += len(ids[-1])
                if size > _IDS_AT_ONCE or k == batch.num_rows - 1:
                    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("row").slice(first, len(ids)), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                         pa.array([coder.decode(i) for i in ids], pa.string())], ["row", "ids", "decoded"])
                    first, ids, size = k + 1, [], 0

    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["row"]]).add("ids", ArrayType(IntegerType())).add("decoded", "string")
    return rows.mapInArrow(encoded, schema)
