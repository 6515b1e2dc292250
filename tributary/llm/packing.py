"""Pack tokenised examples into training sequences: vector bin packing with cuts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sequences' worth of tokens that a task gathers before it packs them.
POOL = 256
#: Words whose token ids a Python worker remembers.
REMEMBERED = 400_000
#: Marks between a Latin letter or digit and a blank, which are always tokens of their own.
MARKS = re.compile(r"[!-/:-@[-`{-~](?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ].)[!-/:-@[-`{-~]*(?= )")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and case.

    Such a tokenizer treats the words between blanks apart from one another, so each different
    word is encoded once and then looked up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.place: dict[bytes, int] = {}
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.first, self.count, self.uses = np.zeros((3, REMEMBERED * 2), np.int32)

    def _forget(self) -> None:
        """Keeps the words that were used again, if that frees half the room; else none."""
        again = [w for w, k in self.place.items() if self.uses[k] > 1]
        again = again if len(again) <= REMEMBERED // 2 else []
        at = np.array([self.place[w] for w in again], np.int64)
        first, count = self.first[at], self.count[at]
        kept = self._joined(at)
        self.place = dict(zip(again, range(len(again))))
        self.used = len(kept)
        self.ids[: self.used] = kept
        self.uses[:] = 0
        self.first[: len(at)], self.count[: len(at)] = np.cumsum(count) - count, count

    def _learn(self, words: list[bytes]) -> None:
        at = len(self.place)
        if at + len(words) > len(self.first):
            more = np.zeros((3, at + len(words)), np.int32)
            self.first, self.count, self.uses = (np.concatenate(x) for x in zip((self.first, self.count, self.uses), more))
        found = []
        for k in range(0, len(words), 4000):  # encodings are far larger than their ids
            some = [w.decode() for w in words[k : k + 4000]]
            found += [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        end = self.used + int(count.sum())
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : end] = np.fromiter(chain.from_iterable(found), np.uint32, end - self.used)
        self.first[at : at + len(found)] = self.used + np.cumsum(count) - count
        self.count[at : at + len(found)] = count
        self.place.update(zip(words, range(at, at + len(found))))
        self.used = end

    def _joined(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, one after another."""
        count = self.count[at]
        ends = np.cumsum(count, dtype=np.int64)
        return self.ids[np.repeat(self.first[at] - ends + count, count) + np.arange(count.sum())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not texts:
            return []
        if len(self.place) > REMEMBERED or self.used > 8 * REMEMBERED:
            self._forget()
        raw = [MARKS.sub(r" \g<0>", t.replace("\n", " ")).encode() for t in texts]
        # ASCII capitals are levelled here, but not beside combining marks, which could merge with them
        raw = [r if b"\xcc" in r or b"\xcd" in r else r.lower() for r in raw]
        words = b" ".join(raw).split(b" ")
        at = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            unknown = [words[k] for k in new.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            at[new] = np.fromiter(map(self.place.__getitem__, unknown), np.int64, len(new))
        self.uses[at] += 1
        ids = self._joined(at)
        last = np.cumsum([r.count(b" ") + 1 for r in raw])
        return np.split(ids, np.cumsum(self.count[at], dtype=np.int64)[last[:-1] - 1])


@lru_cache(1)
def encoder_of(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share, with the words it has met."""
    return WordEncoder(path)


@dataclass
class Piece:
    """Tokens from ``start`` to ``end`` of an example, of which those from ``answer`` on bear loss."""

    example: int
    start: int
    end: int
    answer: int

    @property
    def loss(self) -> int:
        return self.end - max(self.start, min(self.answer, self.end))

    def split(self, length: int) -> tuple[Piece, Piece]:
        middle = self.start + length
        return Piece(self.example, self.start, middle, self.answer), Piece(self.example, middle, self.end, self.answer)


@dataclass
class Packer:
    """Places pieces into sequences, one sequence at a time."""

    limits: Limits
    pieces: list[Piece] = field(default_factory=list)

    def vectors(self, pieces: list[Piece]) -> np.ndarray:
        top = self.limits
        return np.array([(p.end - p.start, 1, p.loss) for p in pieces], float) / (top.tokens, top.segments, top.loss_tokens)

    def _head(self, piece: Piece, room: np.ndarray) -> int:
        """Tokens of a piece's beginning that fit the room."""
        tokens, loss = round(room[0] * self.limits.tokens), round(room[2] * self.limits.loss_tokens)
        free = max(0, min(piece.answer, piece.end) - piece.start)
        return min(tokens, piece.end - piece.start, free + loss)

    def sequences(self, rest: int) -> Iterator[list[Piece]]:
        """Packs until at most ``rest`` tokens are left over.

        The next piece is the one whose vector of tokens, segments and loss-bearing tokens has
        the largest dot product with the room left. If none fits, the largest is cut to fit.
        """
        waiting = self.pieces
        vectors = self.vectors(waiting) if waiting else np.zeros((0, 3))
        left = sum(p.end - p.start for p in waiting)
        alive = np.ones(len(waiting), bool)
        while left > rest:
            room, chosen = np.ones(3), []
            while room[0] > 1e-9 and room[1] > 1e-9 and alive.any():
                fits = alive & (vectors <= room + 1e-9).all(axis=1)
                score = np.where(fits if fits.any() else alive, vectors @ room, -1.0)
                at = int(score.argmax())
                piece = waiting[at]
                if fits[at]:
                    alive[at] = False
                else:
                    length = self._head(piece, room)
                    if not length:
                        break
                    piece, waiting[at] = piece.split(length)
                    vectors[at] = self.vectors([waiting[at]])[0]
                chosen.append(piece)
                room = room - self.vectors([piece])[0]
                left -= piece.end - piece.start
            yield chosen
        self.pieces = [p for p, keep in zip(waiting, alive) if keep]


def unpadded(sequence: list[Piece], tokens: int) -> Iterator[list[Piece]]:
    """A full sequence as it is; any other cut into lengths that are powers of two.

    Batches are padded to the full length or, for shorter sequences, to a power of two, so that
    neither kind needs padding.
    """
    left = sum(p.end - p.start for p in sequence)
    pieces = list(reversed(sequence))
    while left:
        room = length = left if left == tokens else 1 << (left.bit_length() - 1)
        part = []
        while room:
            piece = pieces.pop()
            if piece.end - piece.start > room:
                piece, later = piece.split(room)
                pieces.append(later)
            part.append(piece)
            room -= piece.end - piece.start
        left -= length
        yield part


SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(
    docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 2, text: str = "text", prompt: str | None = None
) -> DataFrame:
    """The pieces of all documents, placed in sequences within ``limits``.

    An example is its token ids (file ``tokenizer``, no special tokens) and ``end_id``. With
    ``prompt``, that column's tokens come first and bear no loss. Every token lies in exactly
    one piece. Returns a row per piece: doc_id, start (tokens of the example before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (place in the
    sequence). NULL texts are empty and give ``end_id`` alone; repeated rows and NULL ids are
    packed like any other; an empty table gives an empty table; other columns are ignored.

    Each task packs its own partition, a pool of some 256 sequences at a time, so nothing is
    shuffled, and a task that is run again gives the same sequences.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")]
    if prompt:
        columns.append(F.coalesce(prompt, F.lit("")).alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_of(tokenizer), Packer(limits)
        examples: dict[int, tuple[int | None, np.ndarray]] = {}
        gathered, seen = 0, 0
        sequence_id = TaskContext.get().partitionId() << 36

        def flush(rest: int) -> pa.RecordBatch:
            nonlocal sequence_id
            rows = []
            for sequence in packer.sequences(rest):
                for part in unpadded(sequence, limits.tokens):
                    offset = 0
                    for p in part:
                        doc, ids = examples[p.example]
                        rows.append((doc, p.start, p.end - p.start, ids[p.start : p.end].tobytes(), len(ids), sequence_id, offset))
                        offset += p.end - p.start
                    sequence_id += 1
            held = {p.example for p in packer.pieces}
            for key in [k for k in examples if k not in held]:
                del examples[key]
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            kinds = [pa.binary() if c == "ids" else pa.int64() for c in names]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200).to_pydict()
                answers = encoder.encode(part["text"])
                prompts = encoder.encode(part["prompt"]) if prompt else [np.zeros(0, np.uint32)] * len(answers)
                for doc, before, ids in zip(part["doc_id"], prompts, answers):
                    whole = np.concatenate([before, ids, [end_id]]).astype("<u4")
                    examples[seen] = doc, whole
                    packer.pieces.append(Piece(seen, 0, len(whole), len(before)))
                    seen, gathered = seen + 1, gathered + len(whole)
                if gathered >= POOL * limits.tokens:
                    yield flush(limits.tokens * 8)
                    gathered = 0
        yield flush(0)
        batch = part = None  # a worker lives on after its task, and so would their memory
        pa.default_memory_pool().release_unused()

    return docs.select(*columns).mapInArrow(run, SCHEMA)
