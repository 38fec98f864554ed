"""Document quality by weak supervision.

Each rule looks at one measure of a text and votes "good", votes "bad" or
abstains. No rule decides alone: expectation-maximisation over the votes of
all documents estimates how often each rule votes how on good and on bad
documents, and from that follows each document's probability of being good.

Votes are counted per distinct combination before anything leaves the
cluster. Their number is bounded by 3 to the power of the number of rules,
whatever the number of documents, so the fit is a few milliseconds on the
driver and uses every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.llm.text_arrays import LEADING, SPACE, Texts, byte_flags, text_slices, windows

SYMBOLS = byte_flags(b"#*$%&|<>")
UPPER = byte_flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER_CASE = byte_flags(b"abcdefghijklmnopqrstuvwxyz")
MARKS = byte_flags(b"!?")
NEWLINE = byte_flags(b"\n")
REPEAT_WINDOW = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_lower",
    "n_marks",
    "n_distinct_words",
)
MEASURES_SCHEMA = ", ".join(f"{name} long" for name in MEASURES)


def _marked(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)))
    return np.diff(sums[bounds])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def _measure(texts: Texts) -> np.ndarray:
    """One row per text and one column per measure."""
    data, bounds = texts.data, texts.bounds
    starts, ends = texts.spans(SPACE)
    words = texts.hashes(starts, ends)
    at = texts.per_text(starts)
    own = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(at)) * np.uint64(0xD6E8FEB86659FD93)

    runs, first = windows(words, at, REPEAT_WINDOW)
    again = first[_repeated(runs ^ own[first])]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    line_starts, line_ends = texts.spans(NEWLINE)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    lines_at = texts.per_text(line_starts)
    line_text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(lines_at))
    line_keys = texts.hashes(line_starts, line_ends) ^ (line_text * np.uint64(0xD6E8FEB86659FD93))

    return np.stack(
        [
            np.diff(at),
            _marked(LEADING[data] & ~SPACE[data], bounds),
            _marked(SYMBOLS[data], bounds),
            _marked(_later_copies(line_keys), lines_at),
            _marked(repeated, at),
            np.diff(lines_at),
            _marked(UPPER[data], bounds),
            _marked(LOWER_CASE[data], bounds),
            _marked(MARKS[data], bounds),
            _marked(~_later_copies(words ^ own), at),
        ],
        axis=1,
    )


def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its measures."""
    for batch in batches:
        found = [_measure(part) for part in text_slices(batch.column(batch.num_columns - 1))]
        table = np.concatenate(found) if found else np.zeros((0, len(MEASURES)), np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(table[:, i]) for i in range(len(MEASURES)))],
            [*batch.schema.names[:-1], *MEASURES],
        )


def text_measures(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the measures of every whole ``text``; null counts as empty."""
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(measure_batches, ", ".join([*kept, MEASURES_SCHEMA]))


def votes() -> dict[str, Column]:
    """The rules: 1 for a good document, -1 for a bad one, 0 to abstain.

    Each looks for one kind of fault and abstains without it, as the lack of a
    fault says little; only the last also votes "good". Rules on the same
    fault would count it twice, so there is one for each.
    """
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    faulty = lambda test: F.when(test, -1).otherwise(0)
    upper = F.try_divide(F.col("n_upper"), F.col("n_upper") + F.col("n_lower"))
    length = share("word_chars", "n_words")
    prose = length.between(3, 10) & (F.col("n_words") >= 50) & (share("n_symbols", "n_words") <= 0.02)
    return {
        "symbols": faulty(share("n_symbols", "n_words") >= 0.1),
        "repeats": faulty(share("n_repeat_words", "n_words") > 0.3),
        "capitals": faulty(upper >= 0.4),
        "marks": faulty(share("n_marks", "n_words") >= 0.25),
        "word_length": faulty((length < 2) | (length > 20)),
        "too_short": faulty(F.col("n_words") < 20),
        "prose": F.when(prose, 1).otherwise(0),
    }


#: How often a rule is believed to vote bad, abstain and vote good, before any vote is
#: counted: on good documents, then on bad ones.
BELIEVED = np.array([[0.005, 0.495, 0.5], [0.3, 0.5, 0.2]])


def fit_votes(
    patterns: np.ndarray, counts: np.ndarray, trust: float = 0.1, rounds: int = 500
) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote combinations.

    Returns the log-odds of a good document before any vote, and for each
    rule what a bad vote, an abstention and a good vote add to them. What is
    believed of the rules counts like ``trust`` times as many documents as
    there are. Faults rarely meet in one document, so agreement between rules
    alone would not tell a rare fault from chance.
    """
    is_vote = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    can = is_vote.max(0)[None] > 0  # a vote that a rule never casts says nothing of the others
    believed = np.where(can, BELIEVED[:, None, :], 1e-9)
    believed = believed / believed.sum(2, keepdims=True)
    given, good, imagined = believed, 0.85, trust * counts.sum() + 1
    for _ in range(rounds):
        joint = np.einsum("prv,crv->pc", is_vote, np.log(given)) + np.log([good, 1 - good])
        belief = np.exp(joint - joint.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        weight = belief * counts[:, None]
        expected = np.einsum("pc,prv->crv", weight, is_vote) + imagined * believed
        updated = expected / expected.sum(2, keepdims=True)
        good = float((weight[:, 0].sum() + 0.85 * imagined) / (counts.sum() + imagined))
        moved = np.abs(updated - given).max()
        given = updated
        if moved < 1e-9:
            break
    return math.log(good / (1 - good)), np.log(given[0] / given[1])


def good_probability(measures: DataFrame) -> Column:
    """The probability of a good document, from the votes on all of ``measures``."""
    rules = votes()
    counted = measures.groupBy(*(rule.alias(name) for name, rule in rules.items())).count().collect()
    if not counted:
        return F.lit(None).cast("double")
    patterns = np.array([[row[name] for name in rules] for row in counted])
    before, adds = fit_votes(patterns, np.array([row["count"] for row in counted], dtype=float))
    odds = F.lit(before)
    for rule, (bad, none, good) in zip(rules.values(), adds.tolist(), strict=True):
        odds = odds + F.when(rule == 1, good).when(rule == -1, bad).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def _decided(measures: DataFrame, probability: Column, least: float) -> DataFrame:
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = measures.withColumn("good_probability", probability).withColumn("base_failed", failed)
    return rows.withColumn("kept", ~failed & (F.col("good_probability") >= least))


def quality(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), least: float = 0.5) -> DataFrame:
    """The ``keep`` columns, the measures, ``good_probability``, ``base_failed`` and ``kept``.

    One row per input row. ``base_failed`` marks texts of fewer than 20 words
    and those with over 30 % of their words in repeated passages; they are
    never kept. Of the others, those with a probability of ``least`` or more
    are. Null and empty texts have no words and fail. Repeated rows are judged
    alike, and other columns of ``docs`` play no part.
    """
    measures = stored(text_measures(docs, keep), "text-measures")
    return _decided(measures, good_probability(measures), least)


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``quality`` keeps, with all their columns.

    The texts are measured twice, once for the votes and once for the
    decision, rather than written to disk in between.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    probability = good_probability(text_measures(rows, keep=()))
    return _decided(text_measures(rows, keep=("row",)), probability, least).where("kept").select("row.*")
