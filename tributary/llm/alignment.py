"""Alignment of two tokenizers: where their tokens end together, and which tokens go together.

Texts are encoded and aligned in Arrow tables inside the tasks; Spark adds up what they count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import pin, small_side

#: Characters of text that are encoded at once; a longer text is encoded alone.
AT_ONCE = 1_000_000
#: How byte-level tokenizers split texts before they merge letters.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters with which byte-level vocabularies write bytes.

    Visible Latin letters stand for themselves, all other bytes for the letters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level tokenizer from a JSON file; texts get a blank in front.

    Its merges must be ranked like its ids, so that ids alone define it; the faster encoder that
    takes nothing else is used then.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        kept = json.loads(Tokenizer.from_file(path).to_str())
        ids, merges, split = kept["model"]["vocab"], kept["model"]["merges"], kept["pre_tokenizer"]
        merged = [ids[a + b] for a, b in merges]
        if merged != sorted(merged) or kept["normalizer"] or (split["type"], split["use_regex"]) != ("ByteLevel", True):
            raise ValueError(f"{path} is no byte-level tokenizer with merges in the order of its ids")
        letters = byte_letters()
        special = {t["id"] for t in kept["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): k for token, k in ids.items() if k not in special}
        self.encoding = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        tokens = {k: token for token, k in ranks.items()}
        self.tokens = pa.array([tokens.get(k, b"") for k in range(max(tokens) + 1)], pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A piece tokenizer with byte fallback from a model file; it puts the blank in front itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.tokens = pa.array(
            [bytes([int(p[3:-1], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)], pa.binary()
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Side:
    """The tokens of some texts under one tokenizer, and where each ends, in bytes of all texts."""

    ids: pa.Array
    text_of: pa.Array
    ends: pa.Array
    starts: np.ndarray

    @staticmethod
    def of(lists: pa.ListArray, tokens: pa.Array) -> Side:
        ids = lists.flatten()
        sizes = pc.binary_length(tokens).take(ids).cast(pa.int64())
        return Side(ids, pc.list_parent_indices(lists), pc.cumulative_sum(sizes), np.append(0, np.cumsum(pc.list_value_length(lists))))

    def table(self, name: str) -> pa.Table:
        return pa.table({"end": self.ends, "text": self.text_of, name: self.ids, f"nth_{name}": pa.array(np.arange(len(self.ids)))})


def _spelt(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """What the tokens of each text say together."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.flatten())), b"")


class Aligner:
    """Aligns the tokens of two tokenizers."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer):
        self.first, self.second = first, second
        self.width = max(len(first.tokens), len(second.tokens))
        self.printed = pa.array([f"{k}{mark}" for mark in ",|;" for k in range(self.width)])

    def align(self, texts: list[str]) -> pa.Table:
        """A row per text: n_a, n_b, n_groups, groups and links (a, b, n), see :func:`align`."""
        kind = pa.list_(pa.int32())
        a, b = pa.array(self.first.encode(texts), kind), pa.array(self.second.encode(texts), kind)
        whole = pa.array([(" " + t).encode() if t else None for t in texts], pa.binary())
        same = pc.and_(pc.equal(_spelt(a, self.first.tokens), whole), pc.equal(_spelt(b, self.second.tokens), whole)).fill_null(False)
        none = pa.scalar([], kind)
        a, b = pc.if_else(same, a, none), pc.if_else(same, b, none)
        left, right = Side.of(a, self.first.tokens), Side.of(b, self.second.tokens)
        # texts follow one another and are as long in both, so an end names its text and place
        ends = left.table("a").join(right.table("b").drop_columns("text"), "end", join_type="inner", use_threads=False)
        ends = ends.sort_by([("nth_a", "ascending"), ("nth_b", "ascending")])
        cuts = ends["end"].to_numpy()
        cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])[: len(cuts)]]
        counted = ends.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
        links = pa.StructArray.from_arrays([counted["a"].combine_chunks(), counted["b"].combine_chunks(), counted["count_all"].combine_chunks()], ["a", "b", "n"])
        firsts = np.searchsorted(counted["text"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
        text_ends = np.append(0, left.ends.to_numpy())[left.starts]
        return pa.table({
            "n_a": pc.list_value_length(a).cast(pa.int64()), "n_b": pc.list_value_length(b).cast(pa.int64()),
            "n_groups": np.diff(np.searchsorted(cuts, text_ends, "right")),
            "groups": self._groups(left, right, cuts), "links": pa.ListArray.from_arrays(firsts, links),
        })

    def _groups(self, left: Side, right: Side, cuts: np.ndarray) -> pa.Array:
        """The groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        of_a, of_b = (np.searchsorted(cuts, s.ends.to_numpy()) for s in (left, right))
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (of_a, of_b))
        printed = np.zeros(len(of_a) + len(of_b), np.int64)
        printed[np.arange(len(of_a)) + np.searchsorted(of_b, of_a, "left")] = left.ids.to_numpy() + last_a * self.width
        printed[np.arange(len(of_b)) + np.searchsorted(of_a, of_b, "right")] = right.ids.to_numpy() + last_b * 2 * self.width
        parts = pa.ListArray.from_arrays((left.starts + right.starts).astype(np.int32), self.printed.take(pa.array(printed)))
        return pc.utf8_rtrim(pc.binary_join(parts, ""), ";")


@lru_cache(1)
def aligner_of(first: str, second: str) -> Aligner:
    """The aligner that all tasks of a Python worker share."""
    return Aligner(ByteTokenizer(first), PieceTokenizer(second))


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows with at most AT_ONCE characters, or of one row."""
    sizes, start, held = pc.utf8_length(texts).fill_null(0).to_pylist(), 0, 0
    for k, size in enumerate(sizes):
        if k > start and held + size > AT_ONCE:
            yield start, k - start
            start, held = k, 0
        held += size
    if len(sizes) > start:
        yield start, len(sizes) - start


def align(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text", order: str = "doc_id") -> DataFrame:
    """The tokens of each text under two tokenizers, cut where tokens of both end together.

    ``byte_file`` is the JSON file of a byte-level tokenizer (A), ``piece_file`` the model of a
    piece tokenizer with byte fallback (B). Both read a blank before the text, and names of
    special tokens are plain text. Returns ``order`` as doc_id, n_a, n_b (tokens), n_groups,
    groups (``a1,a2|b1;a3|b2,b3``) and links (a, b, n): which tokens end together how often.

    NULL and empty texts have no tokens, nor have texts that the tokens of either don't spell
    out byte by byte. Repeated rows and NULL ids are rows like any other, an empty table gives an
    empty table, and other columns are left out.
    """
    schema = "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(byte_file, piece_file)
        for batch in batches:
            for start, length in _slices(batch["text"]):
                part = batch.slice(start, length)
                found = aligner.align([t or "" for t in part["text"].to_pylist()])
                yield from found.add_column(0, "doc_id", part["doc_id"]).to_batches()
        batch = part = found = None  # a worker lives on after its task, and so would their memory
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(order).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often two tokens end together, and whether no other ``a`` does so with ``b`` more often."""
    counts = pin(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def agreement(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of the links.

    n_best counts links that are the most frequent ones of their B token, count_sum adds up how
    often each link's pair occurs in all texts. ``aligned`` is read several times: pin it first.
    """
    rows = aligned.withColumn("nth_row", F.monotonically_increasing_id())
    counts = small_side(pin(pair_counts(aligned)), 2_000_000)
    sums = rows.select("nth_row", F.inline("links")).join(counts, ["a", "b"]).groupBy("nth_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.join(sums, "nth_row", "left").select(*[c for c in aligned.columns if c != "links"], *zero)
