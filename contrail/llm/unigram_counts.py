"""Token counts under a unigram vocabulary, without producing the tokens.

A SentencePiece vocabulary is read as a unigram model: of all ways to write a
word as pieces, the one with the highest sum of scores counts. An Aho-Corasick
automaton lists the pieces at each place of a word, and dynamic programming
carries only the best score and its number of pieces. Ties go the tokenizer's
way: to the piece that starts first, by sums in single precision.

Words begin at spaces, and a run of spaces belongs to the word after it, as
there are pieces for runs. No piece reaches into the next word, and workers
remember the counts of words, so the cost lies in a corpus's distinct words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
WORD = re.compile(" ( *[^ ]*)")
#: The most words whose counts a worker remembers.
REMEMBERED = 1_000_000
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


def default_vocabulary() -> str:
    """piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words_of(text: str) -> list[str]:
    """The words of a text, each without the space before it but with any further ones."""
    if not text:
        return []
    text = text.replace(SPACE_MARK, " ")
    return WORD.findall(" " + text) if "  " in text or text[0] == " " else text.split(" ")


def marked(word: str) -> str:
    """A word as the vocabulary writes it."""
    return SPACE_MARK + word.replace(" ", SPACE_MARK)


class Counter(dict):
    """How many pieces each word has; ``counter[word]`` works out new words when asked."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}
        self._unknown = np.float32(min(pieces.values())) - np.float32(UNKNOWN_PENALTY)
        self._known = {piece for piece in pieces if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        written = marked(word)
        count = self._count(written) if self._known.issuperset(written) else self._count_unknown(written)
        if "\n" not in word:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        best, count = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for end, (length, score) in self._pieces.iter(word):  # longest first at each end
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[end + 1 - length] + 1
        return count[-1]

    def _count_unknown(self, word: str) -> int:
        """The same for words with characters outside the vocabulary, which count by their bytes."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self._pieces.iter(word):
            ending[end].append(match)
        best, count = [np.float32(0)], [0]
        for end, matches in enumerate(ending):
            ways = [(best[end + 1 - n] + np.float32(score), count[end + 1 - n] + 1) for n, score in matches]
            if word[end] not in self._known:
                ways.append((best[end] + self._unknown, count[end] + len(word[end].encode("utf-8", "replace"))))
            total, pieces = max(ways, key=lambda way: way[0])  # the first of equals
            best.append(total)
            count.append(pieces)
        return count[-1]

    def of_text(self, text: str) -> int:
        """The number of pieces of a whole text; none if it is empty."""
        return sum(map(self.__getitem__, words_of(text)))


@lru_cache(maxsize=1)
def counter(path: str) -> Counter:
    """One counter per worker process and file."""
    return Counter(path)


def count_batches(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the text in the last column by its number of tokens."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = counter(path)
        for batch in batches:
            counts = [words.of_text(t.as_py() or "") for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], [*batch.schema.names[:-1], "n_tokens"])

    return counted


def counted_tokens(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), vocabulary: str | None = None) -> DataFrame:
    """The ``keep`` columns and ``n_tokens``, the tokens of each whole ``text``.

    One row per input row; null and empty texts have none. ``vocabulary`` is
    the path of a SentencePiece file that every worker can open.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(count_batches(vocabulary or default_vocabulary()), f"{kept}, n_tokens long")
