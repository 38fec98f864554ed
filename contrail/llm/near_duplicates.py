"""Groups of near-duplicate documents, from MinHash bands and odd sketches.

A document is the set of its runs of five words. The search has three steps,
none of which looks at all pairs of a group:

1. Documents with equal sets form one node. MinHash values of each node are
   combined into bands, and nodes that share a band are candidates. The number
   of bands follows from the wanted similarity, so that a pair at the
   threshold is missed once in a million times.
2. An odd sketch keeps, for 512 positions, whether an even or odd number of
   MinHash samples fell there. Two sketches differ in few bits only if the sets
   are very similar, which settles most false candidates with 64 bytes each.
3. What is left is confirmed on the full sets. First each node is held against
   one other of its group; only where nodes that share a band are still in
   different groups, further pairs follow. Every link between different groups
   is found this way, while links inside a group need no further look.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.llm.text_arrays import SPACE, Texts, mix, text_slices, windows
from contrail.operators.components import connected_components

WORDS = 5
ROWS = 5
SKETCH_BITS = 512
MISSED = 1e-6
SIGNATURE = "n_shingles long, set_a long, set_b long, sketch array<long>, bands array<long>"


def bands_for(percent: int) -> int:
    """How many bands of ``ROWS`` values miss a pair at the threshold once in a million."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def sketch_limit(percent: int) -> int:
    """The most bits in which sketches of a linked pair differ, six deviations out."""
    samples, apart = bands_for(percent) * ROWS, 1 - percent / 100
    differing = samples * apart + 6 * math.sqrt(samples * apart * (1 - apart))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS)) + 12)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text one after the other, and where each text's begin.

    Letters A-Z count as a-z. A text of fewer than five words is one run.
    """
    starts, ends = texts.spans(SPACE)
    words, at = texts.hashes(starts, ends, lower=True), texts.per_text(starts)
    runs, first = windows(words, at, WORDS)
    cuts = np.searchsorted(first, at)
    counts = np.diff(at)
    sets = [np.unique(runs[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for i in np.flatnonzero((counts > 0) & (counts < WORDS)):
        whole, _ = windows(words[at[i] : at[i + 1]], np.array([0, counts[i]]), int(counts[i]))
        sets[i] = mix(whole + np.uint64(counts[i]))
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), bounds


def _signatures(texts: Texts, bands: int) -> tuple[np.ndarray, ...]:
    shingles, bounds = shingle_sets(texts)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    n, samples = len(full), bands * ROWS
    prints, sketches = np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), SKETCH_BITS // 64), np.int64)
    keys = np.zeros((len(texts), bands), np.uint64)
    if n:
        at = bounds[full]
        prints[0, full] = np.add.reduceat(mix(shingles), at)
        prints[1, full] = np.bitwise_xor.reduceat(mix(shingles + np.uint64(0x51ED27)), at)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        factors = mix(np.arange(1, samples + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        least = np.stack([np.minimum.reduceat(short * f, at) for f in factors])
        numbered = mix(least + (np.arange(1, samples + 1, dtype=np.uint64) << np.uint64(32))[:, None])
        places = (numbered % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(n) * SKETCH_BITS
        odd = (np.bincount(places.ravel(), minlength=n * SKETCH_BITS) & 1).astype(np.uint8)
        sketches[full] = np.packbits(odd.reshape(n, SKETCH_BITS), axis=1).view(np.int64)
        keys[full] = mix(numbered.reshape(bands, ROWS, n).sum(axis=1, dtype=np.uint64)).T
    return sizes, prints[0], prints[1], sketches, keys


def _rows(table: np.ndarray) -> pa.Array:
    """A two-dimensional array as one list for each row."""
    ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel().view(np.int64)))


def signature_batches(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the text in the last column by its signature."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for part in text_slices(batch.column(1)):
                sizes, a, b, sketches, keys = _signatures(part, bands)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.first, len(part)), pa.array(sizes), pa.array(a.view(np.int64)),
                     pa.array(b.view(np.int64)), _rows(sketches), _rows(keys)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
                )

    return signed


def confirmed_batches(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs (src, dst, src_text, dst_text) whose full sets are similar enough."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (2, 3):
                sets = []
                for part in text_slices(batch.column(column)):
                    shingles, bounds = shingle_sets(part)
                    sets += [shingles[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                sides.append(sets)
            linked = []
            for a, b in zip(*sides, strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both) > 0)
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return confirmed


def _confirmed(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) that the full texts confirm."""
    with_texts = pairs.join(texts.toDF("src", "src_text"), "src").join(texts.toDF("dst", "dst_text"), "dst")
    with_texts = with_texts.select("src", "dst", "src_text", "dst_text")
    return with_texts.mapInArrow(confirmed_batches(percent), pairs.select("src", "dst").schema)


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to one row for each distinct word run."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            shingles, bounds = shingle_sets(part)
            of = pa.array(np.repeat(np.arange(part.first, part.first + len(part)), np.diff(bounds)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), pa.array(shingles.view(np.int64))], ["node", "shingle"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to each text's distinct word runs as one list."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            shingles, bounds = shingle_sets(part)
            runs = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), runs], ["node", "runs"])


def _alone(texts: DataFrame) -> DataFrame:
    """(node, alone): how many word runs of each text none of the others has."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    runs = texts.mapInArrow(_shingle_rows, f"node {id_type}, shingle long")
    own = runs.groupBy("shingle").agg(F.count("node").alias("n"), F.min("node").alias("node")).where("n = 1")
    return own.groupBy("node").agg(F.count("n").alias("alone"))


def _bits_apart(a: str, b: str) -> Column:
    words = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)]
    return sum(words[1:], words[0])


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    Documents are linked if the runs of five words that both have are at least
    ``percent`` % of those that either has. ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``kept`` marks that document. Null and
    empty texts have no runs and are linked with nothing. Rows that repeat a
    ``doc_id`` count as that document; a row without ``doc_id`` is kept, with
    no component.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    signed = stored(rows.mapInArrow(signature_batches(bands_for(percent)), f"doc_id {id_type}, {SIGNATURE}"), "signatures")

    key = ["n_shingles", "set_a", "set_b"]
    full = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = full.groupBy(*key).agg(
        F.min("doc_id").alias("node"), F.min_by(F.struct("sketch", "bands"), "doc_id").alias("own")
    )
    nodes = stored(nodes.select(*key, "node", "own.sketch", "own.bands"), "distinct-sets")

    links = _links(rows, nodes, percent)
    groups = nodes.select(*key, "node").join(connected_components(links), "node", "left")
    groups = groups.select(*key, F.coalesce("component", "node").alias("component_id"))
    found = signed.select("doc_id", *key).join(groups, key, "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _possible(percent: int) -> Column:
    """Whether src and dst can be linked at all.

    What both have is at most what each shares with any other text, which
    rules out texts with many changes of their own; the sketches must agree.
    """
    most = F.least("src_common", "dst_common")
    enough = 100 * most >= percent * (F.col("src_n_shingles") + F.col("dst_n_shingles") - most)
    return enough & (_bits_apart("src_sketch", "dst_sketch") <= sketch_limit(percent))


def _mixed_bands(sizes: DataFrame) -> DataFrame:
    """(band, main, least): the largest group of each band that has several.

    Of equally large ones it is that with the highest id, so that it is the
    same whenever this is computed.
    """
    main = F.max(F.struct("n", "group"))["group"].alias("main")
    found = sizes.groupBy("band").agg(main, F.min("least").alias("least"), F.count("n").alias("n"))
    return found.where("n > 1").drop("n")


def _links(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between nodes, enough to join all that belong together."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    several = members.groupBy("band").agg(F.count("node").alias("n")).where("n > 1")
    shared = stored(members.join(several.drop("n"), "band"), "shared-bands")
    # a merge join at every size: what these ids weigh grows with the data
    wanted = shared.select(F.col("node").alias("doc_id")).distinct().hint("merge")
    texts = stored(docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text"), "texts")

    common = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    facts = nodes.select("node", "sketch", "n_shingles").join(_alone(texts), "node", "left")
    facts = facts.select("node", "sketch", "n_shingles", common.alias("common")).where(100 * common >= percent * F.col("n_shingles"))
    facts = stored(facts.join(shared.select("node").distinct(), "node", "left_semi"), "shared-texts")
    side = lambda name: facts.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in facts.columns[1:]))

    # in each band, the text with the fewest changes of its own is the likeliest to be linked with the others
    typical = F.struct((F.col("common") / F.col("n_shingles")).alias("part"), F.col("node"))
    placed = shared.join(facts.drop("sketch"), "node")
    heads = placed.groupBy("band").agg(F.max(typical)["node"].alias("dst"))
    pairs = placed.select("band", F.col("node").alias("src")).join(heads, "band").where("src != dst").select("src", "dst").distinct()
    near = pairs.join(side("src"), "src").join(side("dst"), "dst").where(_possible(percent))
    near = near.select("src", "dst", _bits_apart("src_sketch", "dst_sketch").alias("bits"))
    nearest = near.groupBy("src").agg(F.min(F.struct("bits", "dst")).alias("best")).select("src", "best.dst")
    links = stored(_confirmed(texts, nearest, percent), "links")

    # where texts that share a band are still apart, every pair across is compared in full
    grouped = placed.select("band", "node", "n_shingles", "common").join(connected_components(links), "node", "left")
    grouped = stored(grouped.withColumn("group", F.coalesce("component", "node")).drop("component"), "grouped-bands")
    sizes = grouped.groupBy("band", "group").agg(F.count("node").alias("n"), F.min("n_shingles").alias("least"))
    apart = grouped.join(_mixed_bands(sizes), "band")
    smallest_union = F.col("n_shingles") + F.col("least") - F.col("common")
    strays = apart.where((F.col("group") != F.col("main")) & (100 * F.col("common") >= percent * smallest_union))
    strays = stored(strays.select("band", F.col("node").alias("src"), F.col("group").alias("src_group")), "strays")
    others = apart.join(strays.select("band").distinct(), "band", "left_semi")
    others = others.select("band", "main", F.col("node").alias("dst"), F.col("group").alias("dst_group"))

    compared = others.select(F.col("dst").alias("doc_id")).distinct()
    id_type = texts.schema["doc_id"].dataType.simpleString()
    runs = texts.join(compared, "doc_id", "left_semi").mapInArrow(_set_rows, f"node {id_type}, runs array<long>")
    runs = stored(runs, "compared-sets")
    strays = strays.join(side("src"), "src").join(runs.toDF("src", "src_runs"), "src")
    others = others.join(side("dst"), "dst").join(runs.toDF("dst", "dst_runs"), "dst")
    across = (F.col("src_group") != F.col("dst_group")) & ((F.col("dst_group") == F.col("main")) | (F.col("dst") < F.col("src")))
    both = F.size(F.array_intersect("src_runs", "dst_runs"))
    linked = 100 * both >= percent * (F.col("src_n_shingles") + F.col("dst_n_shingles") - both)
    more = strays.join(others, "band").where(across & _possible(percent) & linked).select("src", "dst").distinct()
    return links.unionByName(stored(more, "more-links"))
