"""Several different segmentations of a text into subwords, drawn at random.

Training on varied segmentations makes a model less dependent on one spelling
of a word. All ways to write a text as pieces of a vocabulary form a lattice. To
draw k of them without repetition, each would get its log-probability plus
Gumbel noise, and the k highest win.

A best-first search finds them without listing all. The highest noisy value in a
set of segmentations is itself Gumbel distributed around the log-probability of
the whole set, so it is drawn first, and the segmentation that has it after that.
The rest of the set then splits by the first piece that differs from the one
found. Each part gets a noisy maximum below the last value, and the part with
the highest is opened next. Noisy values are kept as times, exp(-value), at which
a set of probability p is reached after an exponential wait of mean 1/p.

Numpy draws the pieces and searches for many texts at once, over the lattices of
their different words. With each sample comes its
inclusion probability given the first value that did not make it, which turns
sums over samples into unbiased estimates. The noise depends only on the seed
and the row's key, so reruns agree.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text_arrays import mix
from contrail.llm.unigram_counts import SPACE_MARK, default_vocabulary, words_of

#: Texts are handled together up to so many characters; a longer one is handled alone.
SLICE_CHARS = 2_000_000
#: The words that are drawn at once.
BLOCK_WORDS = 1 << 15
#: Sets whose log-probability is lower than that of the set they split from by this much count as
#: empty: no random double would ever choose them.
NEGLIGIBLE = 40.0

#: Numbers that keep the noise for different purposes apart, and mix the characters of a piece.
_WORD, _SAMPLE, _STEP, _SEARCH, _CHAR = np.array(
    [[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9], [0xD6E8FEB86659FD93], [0xA0761D6478BD642F]], np.uint64
)

#: Piece ids, log-probability, and the logarithm of the inclusion probability.
Sample = tuple[np.ndarray, float, float]


def _fraction(bits: np.ndarray) -> np.ndarray:
    """The upper bits as a number above 0 and below 1."""
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """A random number above 0 and below 1 for each seed."""
    return _fraction(mix(seeds))


def _log_inclusion(logp: float, time: float) -> float:
    """The log-probability that a segmentation is reached before ``time``."""
    above = logp + math.log(time)
    return above if above < -30 else math.log(-math.expm1(-math.exp(min(above, 700.0))))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def _utf8_size(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


def _hashes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """64-bit hashes of all runs of 1, 2, ... ``longest`` characters."""
    single = mix(codes + _SEARCH)
    total = single
    yield total
    for n in range(1, min(longest, len(codes))):
        total = total[:-1] * _CHAR + single[n:]
        yield total


class Pieces:
    """A SentencePiece vocabulary whose pieces follow Zipf's law by rank."""

    def __init__(self, path: str, sharpness: float):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        usable = [i for i in range(model.get_piece_size()) if not special(i)]
        ranked = sorted(usable, key=lambda i: -model.get_score(i))
        texts = [model.id_to_piece(i) for i in ranked]
        self.longest = max(map(len, texts))
        hashes = np.array([list(_hashes(_codes(text), len(text)))[-1][0] for text in texts])
        order = np.argsort(hashes)
        scale = math.log(math.log(len(ranked) + 1) + 1)
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        self.ids = np.array(ranked, np.int32)[order]
        self.scores = -sharpness * (np.log(order + 2) + scale)
        #: How many pieces have the same upper bits of their hashes, at most; whether any has them, and the first.
        sharing = np.bincount((hashes >> np.uint64(45)).view(np.int64), minlength=1 << 19)
        self.most_sharing = int(sharing.max())
        self.maybe = sharing > 0
        self.first_piece = (np.cumsum(sharing) - sharing).astype(np.int32)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.byte_score = -sharpness * (math.log(len(ranked) + 2) + scale)

    def matches(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For pieces of 1, 2, ... characters: the places where one begins, and which."""
        for hashes in _hashes(codes, self.longest):
            upper = (hashes >> np.uint64(45)).view(np.int64)
            at = np.flatnonzero(self.maybe[upper])
            piece, hashes = self.first_piece[upper[at]], hashes[at]
            for _ in range(1, self.most_sharing):
                piece += self.hashes[piece] < hashes
            equal = self.hashes[piece] == hashes
            yield at[equal].astype(np.int32), piece[equal]

    def with_bytes(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary, written as ~code, by their bytes; ``ends`` move along."""
        outside = ids < 0
        codes = ~ids[outside]
        size = np.ones(len(ids), np.int64)
        size[outside] = _utf8_size(codes)
        written = np.repeat(ids, size)
        text = codes.astype("<u4").tobytes().decode("utf-32-le")
        written[np.repeat(outside, size)] = self.byte_ids[np.frombuffer(text.encode(), np.uint8)]
        return written, np.concatenate(([0], np.cumsum(size)))[ends]


class Lattice:
    """All ways to write some words as pieces.

    The words stand in one string, and every character is a place. A way is a
    piece from one place to another; those from one place stand together, with
    their probabilities given that the place is reached. No way leaves the
    place behind a word.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        text = "".join([f" {word}\0" for word in words]).replace(" ", SPACE_MARK)
        codes = _codes(text)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 2
        behind = np.cumsum(size) - 1
        left = np.repeat(behind, size) - np.arange(len(text))

        found = list(pieces.matches(codes))
        outside = left > 0
        if found:
            outside[found[0][0]] = False
        at = np.flatnonzero(outside)
        #: How many ways leave each place, and the first of them.
        self.n_ways = np.zeros(len(text), np.int32)
        for places, _ in found:
            self.n_ways[places] += 1
        self.n_ways[at] += 1
        self.first = np.cumsum(self.n_ways, dtype=np.int32) - self.n_ways
        n = int(self.n_ways.sum())
        self.end, self.ids, score = np.empty(n, np.int32), np.empty(n, np.int32), np.empty(n)
        free = self.first.copy()
        while found:  # the longest from each place first
            length = len(found)
            places, piece = found.pop()
            way = free[places]
            self.end[way], self.ids[way], score[way] = places + length, pieces.ids[piece], pieces.scores[piece]
            free[places] += 1
        way = free[at]
        self.end[way], self.ids[way], score[way] = at + 1, ~codes[at].astype(np.int32), pieces.byte_score * _utf8_size(codes[at])
        self.start = np.repeat(np.arange(len(text), dtype=np.int32), self.n_ways)

        # sum up over all ways to the end of a word, for the last places of all words first
        places = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")[len(words) :]
        n_ways = self.n_ways[places]
        head = np.cumsum(n_ways) - n_ways
        ways = np.repeat(self.first[places] - head.astype(np.int32), n_ways) + np.arange(n, dtype=np.int32)
        ending, scores = self.end[ways], score[ways]
        level = np.append(np.flatnonzero(np.diff(left[places], prepend=0)), len(places))
        edge = np.append(head, n)
        after = np.zeros(len(text))
        for a, b in zip(level[:-1], level[1:], strict=True):
            first, last = edge[a], edge[b]
            after[places[a:b]] = np.logaddexp.reduceat(scores[first:last] + after[ending[first:last]], head[a:b] - first)
        self.logp = score + after[self.end] - after[self.start]

        #: The probability of all ways from the same place up to this one.
        self.upto = np.exp(self.logp)
        several = np.flatnonzero(self.n_ways > 1)
        for nth in range(1, int(self.n_ways.max(initial=1))):
            several = several[self.n_ways[several] > nth]
            now = self.first[several] + nth
            self.upto[now] += self.upto[now - 1]
        self.upto[(self.first + self.n_ways - 1)[self.n_ways > 0]] = 2.0
        #: The first way from the place where each ends, or -1 at the end of a word.
        self.then = np.where(self.n_ways > 0, self.first, np.int32(-1))[self.end]
        self.first_way = self.first[behind + 1 - size]

    def others(self, ways: np.ndarray) -> np.ndarray:
        """The probability of all other ways from the place of each, exact also where it is tiny."""
        n = self.n_ways[self.start[ways]]
        head = np.cumsum(n) - n
        all_ways = np.repeat(self.first[self.start[ways]] - head, n) + np.arange(n.sum())
        p = np.exp(self.logp[all_ways])
        p[all_ways == np.repeat(ways, n)] = 0.0
        return np.add.reduceat(p, head) if len(ways) else p

    def walk(self, way: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw ways to the end of each word: all in order, and where each word's begin.

        ``way`` is the first way from the place where to start, or -1 at the end of a word.
        """
        way = way.copy()
        who, taken, count = np.arange(len(way)), [], np.zeros(len(way) + 1, np.int64)
        while True:
            going = np.flatnonzero(way >= 0)
            if len(going) < len(way):
                way, who, seeds = way[going], who[going], seeds[going]
            if not len(way):
                break
            seeds = seeds * _CHAR + _STEP
            drawn = _fraction(seeds)
            over = np.flatnonzero(drawn >= self.upto[way])
            while len(over):
                way[over] += 1
                over = over[drawn[over] >= self.upto[way[over]]]
            taken.append((who, way))
            count[who + 1] = len(taken)
            way = self.then[way]
        begin = np.cumsum(count)
        ways = np.empty(begin[-1], np.int32)
        for step, (who, way) in enumerate(taken):
            ways[begin[who] + step] = way
        return ways, begin

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw ways for whole words, by their numbers."""
        blocks = range(0, len(words), BLOCK_WORDS)
        drawn = [self.walk(self.first_way[words[i : i + BLOCK_WORDS]], seeds[i : i + BLOCK_WORDS]) for i in blocks]
        count = [np.diff(begin) for _, begin in drawn]
        return np.concatenate([np.zeros(0, np.int32), *(ways for ways, _ in drawn)]), np.cumsum(np.concatenate([[0], *count]))

    def other_ways(self, steps: np.ndarray, earlier: np.ndarray, at: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Another way from the place of each of the steps ``at``, and the probability of those left after it.

        The way of a step is taken already, as are those of the steps to which ``earlier`` leads from it.
        """
        place = self.start[steps[at]]
        first, row = self.first[place], np.arange(len(at))
        nth = np.arange(self.n_ways[place].max(initial=0))
        there = nth < self.n_ways[place][:, None]
        p = np.exp(self.logp[np.where(there, first[:, None] + nth, 0)]) * there
        taken = row
        while len(at):
            p[taken, steps[at] - first[taken]] = 0.0
            at = earlier[at]
            taken, at = taken[at >= 0], at[at >= 0]
        upto = np.cumsum(p, axis=1)
        way = np.count_nonzero(upto <= drawn[:, None] * upto[:, -1:], axis=1)
        p[row, way] = 0.0
        return (first + way).astype(np.int32), p.sum(axis=1)


class Drawn:
    """One segmentation of many words, drawn independently of each other."""

    def __init__(self, lattice: Lattice, words: np.ndarray, noise: np.ndarray):
        self.ways, self.begin = lattice.draw(words, noise)
        self.logp = np.concatenate(([0.0], np.cumsum(lattice.logp[self.ways])))


def _joined(*parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each text a stretch of every array, given by starts and sizes, in turn; and where each text's begin."""
    begin = np.concatenate(([0], np.cumsum(sum(size for _, _, size in parts))))
    joined, to = np.empty(begin[-1], np.int32), begin[:-1]
    for values, start, size in parts:
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        joined[np.repeat(to, size) + nth] = values[np.repeat(start, size) + nth]
        to = to + size
    return joined, begin


class Steps(NamedTuple):
    """Steps of segmentations: the way, the log-probability before it, its word, and an earlier step from the same place or -1."""

    way: np.ndarray
    before: np.ndarray
    word: np.ndarray
    earlier: np.ndarray


class Closed(NamedTuple):
    """Closed sets of segmentations, each known by the step at which it leaves one found before.

    They have the number of the text, where the step stands among all, its number
    in the segmentation, and the time of the set.
    """

    text: np.ndarray
    at: np.ndarray
    number: np.ndarray
    time: np.ndarray

    def soonest(self) -> np.ndarray:
        """Where the set with the lowest time of each text stands, for the texts that have any."""
        least = np.full(self.text.max(initial=-1) + 1, math.inf)
        np.minimum.at(least, self.text, self.time)
        at = np.flatnonzero(self.time == least[self.text])
        return at[np.unique(self.text[at], return_index=True)[1]]


def _search(lattice: Lattice, drawn: list[Drawn], bounds: np.ndarray, seeds: np.ndarray) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """Different segmentations of each text: ways, log-probability, log-inclusion.

    The words of text i are ``bounds[i]`` to ``bounds[i + 1]``. Each of ``drawn``
    supplies those of one more segmentation of every text, from where it leaves an
    earlier one. Only the first steps are kept, as all sets that leave later count as empty.
    """
    found: list[list[tuple[np.ndarray, float]]] = [[] for _ in seeds]
    whole, real = np.zeros(0, np.int64), np.zeros(0)
    steps, closed = Steps(np.zeros(0, np.int32), real, whole, whole), Closed(whole, whole, whole, real)
    for nth, free in enumerate(drawn):
        if nth == 0:
            text, split = np.arange(len(seeds)), np.full(len(seeds), -1)
            noise = mix(seeds + _SEARCH)
            time, first, reached = -np.log(_uniform(noise)), np.zeros(len(seeds)), np.zeros(len(seeds))
            word, own = bounds[:-1], []
        else:
            opened = closed.soonest()
            text, at, split, time = (column[opened] for column in closed)
            closed = Closed(*(np.delete(column, opened) for column in closed))
            noise = mix(seeds[text] + np.uint64(nth + 1) * _SEARCH)
            way, left = lattice.other_ways(steps.way, steps.earlier, at, _uniform(noise))
            rest, begin = lattice.walk(lattice.then[way], noise + _WORD)
            first = steps.before[at] + lattice.logp[way]
            reached = first + np.diff(np.concatenate(([0.0], np.cumsum(lattice.logp[rest])))[begin])
            word = steps.word[at] + 1
            one = np.ones(len(way), np.int64)
            own = [(steps.way, at - split, split), (way, np.arange(len(way)), one), (rest, begin[:-1], np.diff(begin))]

        # go on with the words drawn, of which only likely steps are kept
        tail, end = free.begin[word], free.begin[bounds[text + 1]]
        likely = np.searchsorted(-free.logp, NEGLIGIBLE - first + reached - free.logp[tail])
        ways, begin = _joined(*own, (free.ways, tail, np.clip(likely, tail, end) - tail))
        joint = begin[:-1] + sum(size for _, _, size in own)
        logp = reached + free.logp[end] - free.logp[tail]
        for i, a, b, c, d, p in zip(*(x.tolist() for x in (text, begin[:-1], joint, tail, end, logp)), strict=True):
            found[i].append((np.concatenate((ways[a:b], free.ways[c:d])), p))

        # close the sets that leave this segmentation behind the step at which it left another, and there
        row = np.repeat(np.arange(len(text)), np.diff(begin))
        number = np.arange(len(ways)) - begin[row]
        before = np.concatenate(([0.0], np.cumsum(lattice.logp[ways])))
        before = before[:-1] - before[begin[row]]
        ended = np.concatenate(([0], np.cumsum(lattice.then[ways] < 0)))
        earlier, mass = np.full(len(ways), -1), np.zeros(len(ways))
        behind = np.flatnonzero((number > split[row]) & (before > first[row] - NEGLIGIBLE))
        mass[behind] = lattice.others(ways[behind])
        if nth:
            earlier[begin[:-1] + split], mass[begin[:-1] + split] = at, left
        mass *= np.exp(before)
        sets = np.flatnonzero(mass > 1e-300)  # the time of any other would be infinite
        row_of, number_of = row[sets], number[sets]
        waits = -np.log(_uniform(noise[row_of] + (number_of + 1).astype(np.uint64) * _STEP))
        new_sets = Closed(text[row_of], len(steps.way) + sets, number_of, time[row_of] + waits / mass[sets])
        new_steps = Steps(ways, before, bounds[text[row]] + ended[:-1] - ended[begin[row]], earlier)
        closed = Closed(*map(np.concatenate, zip(closed, new_sets)))
        steps = Steps(*map(np.concatenate, zip(steps, new_steps)))

    passed_over = np.full(len(seeds), math.inf)
    soonest = closed.soonest()
    passed_over[closed.text[soonest]] = closed.time[soonest]
    for samples, time in zip(found, passed_over.tolist(), strict=True):
        yield [(path, logp, _log_inclusion(logp, time)) for path, logp in samples]


def sampled(pieces: Pieces, texts: list[str], seeds: np.ndarray, k: int) -> Iterator[list[Sample]]:
    """Up to ``k`` different segmentations of each text, the highest noisy value first.

    A character outside the vocabulary has the id ~code; ``with_bytes`` replaces it.
    """
    index: defaultdict[str, int] = defaultdict(count().__next__)
    words, ends = [], [0]
    for text in texts:
        words += map(index.__getitem__, words_of(text))
        ends.append(len(words))
    lattice = Lattice(pieces, list(index))
    bounds = np.array(ends)
    size = np.diff(bounds)
    nth = (np.arange(len(words)) - np.repeat(bounds[:-1], size)).astype(np.uint64)
    noise = np.repeat(mix(seeds), size) + nth * _WORD
    numbers = np.array(words, np.int64)
    drawn = [Drawn(lattice, numbers, mix(noise + np.uint64(i) * _SAMPLE)) for i in range(k)]
    for found in _search(lattice, drawn, bounds, seeds):
        yield [(lattice.ids[path], logp, inclusion) for path, logp, inclusion in found]


@lru_cache(maxsize=1)
def vocabulary_pieces(path: str, sharpness: float) -> Pieces:
    """The pieces, read once by each worker process."""
    return Pieces(path, sharpness)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts up to ``SLICE_CHARS`` at a time, with the row of the first."""
    first, size, held = 0, 0, []
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        if held and size + len(text) > SLICE_CHARS:
            yield first, held
            first, size, held = row, 0, []
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def sample_batches(path: str, sharpness: float, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last two columns, a seed and the text, by one row for each sample."""

    def batches_of_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary_pieces(path, sharpness)
        for batch in batches:
            seeds = batch.column(batch.num_columns - 2).to_numpy().view(np.uint64)
            for first, texts in _slices(batch.column(batch.num_columns - 1)):
                found = list(sampled(pieces, texts, seeds[first : first + len(texts)], k))
                rows = np.repeat(np.arange(first, first + len(texts)), [len(samples) for samples in found])
                ids, logp, inclusion = zip(*chain.from_iterable(found), strict=True)
                ids, ends = pieces.with_bytes(np.concatenate(ids), np.cumsum([0, *map(len, ids)]))
                made = {
                    "sample": pa.array([i for samples in found for i in range(1, len(samples) + 1)], pa.int32()),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    "log_probability": pa.array(logp, pa.float64()),
                    "inclusion": pa.array(np.exp(inclusion)),
                    "log_inclusion": pa.array(inclusion, pa.float64()),
                }
                kept = [column.take(pa.array(rows)) for column in batch.columns[:-2]]
                yield pa.RecordBatch.from_arrays([*kept, *made.values()], [*batch.schema.names[:-2], *made])

    return batches_of_samples


def sampled_segmentations(
    rows: DataFrame, key: tuple[str, ...], k: int = 3, sharpness: float = 1.0, seed: int = 0, vocabulary: str | None = None
) -> DataFrame:
    """The ``key`` columns, ``sample`` (from 1), ``ids``, ``log_probability``, ``inclusion`` and ``log_inclusion``.

    Each whole ``text`` gives ``k`` different segmentations, the highest noisy
    value first, or all that it has if fewer. A null or empty text has one, of no
    pieces. In long texts ``inclusion`` is too small for a double; its logarithm
    isn't. Rows with equal keys and texts give equal samples. A higher
    ``sharpness`` favours likely segmentations. ``decoded`` turns ids back.
    """
    text = F.col("text").cast("string").alias("text")
    chosen = rows.select(*key, F.xxhash64(F.lit(seed), *key).alias("seed"), text)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-2])
    made = "sample int, ids array<int>, log_probability double, inclusion double, log_inclusion double"
    return chosen.mapInArrow(sample_batches(vocabulary or default_vocabulary(), sharpness, k), f"{kept}, {made}")


def decoded(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``rows`` with a ``text`` column that their ``ids`` stand for."""
    path = vocabulary or default_vocabulary()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary_pieces(path, 1.0).model
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [model.decode(i.as_py() or []) if i.as_py() else "" for i in ids]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    bare = rows.drop("text")
    return bare.mapInArrow(joined, bare.withColumn("text", F.lit("")).schema)
