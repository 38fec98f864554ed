"""Pack tokenised documents into as few fixed-length training sequences as possible.

Placement follows the sum-of-squares rule: each piece goes where, afterwards,
the squared numbers of open sequences per remaining gap add up to the least.
That keeps gaps of all sizes in stock, so later pieces find one that fits, and
closes a sequence exactly whenever it can.

Pieces are dealt to groups of bounded size, each packed by one task, so the
work grows with the data and only the last sequences of a group stay part-full.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The most words whose ids a worker remembers, and pieces that one task packs.
REMEMBERED = 400_000
GROUP_PIECES = 100_000


class _Unsplittable(Exception):
    """White space next to a space: the text's words can't be encoded one by one."""


class Encoder(dict):
    """Token ids of texts as little-endian bytes, by a byte-level BPE vocabulary file.

    A token never reaches over a single space between two words, so texts are
    encoded word by word and the ids of words are remembered. The vocabulary's
    added tokens get their own ids wherever they stand in a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        self._added = {token["content"]: struct.pack("<I", token["id"]) for token in content.get("added_tokens") or []}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        # the file writes bytes that aren't printable as characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain}
        shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(shown.__getitem__, token)): i for token, i in vocabulary.items() if set(token) <= shown.keys()}
        ranks = {token: i for token, i in ranks.items() if len(token) == 1 or token.decode("utf-8", "replace") not in self._added}
        self._coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _encoded(self, text: str) -> bytes:
        return np.array(self._coder.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        ids = self._encoded(" " + word)
        if "\n" not in word:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if self._at_added and any(token in text for token in self._added):
            parts = self._at_added.split(text)  # every second one is an added token
            return b"".join(self._added[part] if i % 2 else self._plain(part) for i, part in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace():
            return self._encoded(text)
        try:
            return self._encoded(first) + b"".join(map(self.__getitem__, words))
        except _Unsplittable:
            return self._encoded(text)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)


def piece_batches(path: str, size: int, end_id: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each document (doc_id, text) into pieces of at most ``size`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(path), struct.pack("<I", end_id)
        for batch in batches:
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                tokens = coder.encode(value.as_py() or "") + end
                n = len(tokens) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    part = tokens[4 * a : 4 * b]
                    rows.append(row)
                    piece.append(i)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece.

    Pieces of half a sequence or more go first, the longest ahead; the others
    follow as they come, so that small pieces of every length stay at hand to
    fill the gaps.

    Moving a sequence from gap g to gap h changes the sum of squares by
    2 * (open[h] - open[g] + 1); closing it, or opening one, drops a term.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, np.int64)
    opened = 0
    for i in np.argsort(np.where(2 * lengths >= size, -lengths, 0), kind="stable"):
        n = int(lengths[i])
        gaps = count[n:size]
        cost = np.where(gaps > 0, 2 * (count[: size - n] - gaps + 1), np.iinfo(np.int64).max)
        if n < size and gaps[0]:
            cost[0] = 1 - 2 * gaps[0]
        fresh = 2 * count[size - n] + 1 if n < size else 0
        best = int(np.argmin(cost)) if n < size else 0
        if n < size and cost[best] <= fresh:
            gap = n + best
            at = waiting[gap].pop()
            count[gap] -= 1
        else:
            gap, at, opened = size, opened, opened + 1
        sequence[i], offset[i] = at, size - gap
        if gap > n:
            waiting[gap - n].append(at)
            count[gap - n] += 1
    return sequence, offset


def packed(
    docs: DataFrame, vocabulary: str | None = None, size: int = 1024, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``size`` ids.

    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; also the ``ids``
    if wanted. A document is the ids of its whole ``text`` and ``end_id``; only
    one longer than ``size`` is cut, and then its first piece may be the short
    one. A null or empty text is its ``end_id`` alone. Repeated rows are packed
    as often as they occur. ``vocabulary`` is the path of a byte-level BPE file
    that every worker can open; it defaults to byte_bpe_50k.json in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    pieces = stored(rows.mapInArrow(piece_batches(path, size, end_id, with_ids), schema), "pieces")
    groups, columns = -(-pieces.count() // GROUP_PIECES) or 1, pieces.columns

    def placed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, part["offset"] = pack(part["length"].to_numpy(), size)
        part["sequence_id"] = part.pop("part").astype("int64") * (1 << 32) + sequence
        return part[[*columns, "sequence_id", "offset"]]

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(placed, f"{schema}, sequence_id long, offset long")
