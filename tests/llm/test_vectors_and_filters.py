"""Whitening, embedding near-duplicates and the filter audit against brute force, on made-up rows."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from contrail.llm import filter_audit, lattice_duplicates, whitening

VECTORS = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def vector_table(spark, rows):
    """Vectors with further columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, VECTORS).withColumns({"x": F.lit("a"), "n": F.lit(1), "ball": F.lit(2), "vector": F.lit(None)})


def test_scatter_is_exact():
    rng = np.random.default_rng(1)
    for low, high, n in ((-40, 40, 1000), (0, 1, 5), (7, 8, 70), (-(2**45), 2**45, 130)):
        table = rng.integers(low, high, size=(n, 6))
        sums, products = whitening.scatter(table)
        whole = table.astype(object)
        assert (sums == whole.sum(axis=0)).all() and (products == whole.T @ whole).all()


def test_whitening_against_plain_numpy(spark):
    rng = np.random.default_rng(2)
    table = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    table[300:] = table[7]  # equal vectors count once
    rows = [(i, v.tolist(), 0) for i, v in enumerate(table)] + [(5, table[5].tolist(), 0)]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [NAN], [INF] * 6, [1e30] * 6, [1.0] * 5]
    vectors = vector_table(spark, rows + [(1000 + i, v, 1) for i, v in enumerate(odd)])
    fit = whitening.fitted(vectors, components=4)
    found = whitening.whitened(vectors, fit, keep=("vec_id", "x")).toPandas()
    assert len(found) == 401 and fit.n == 300 and fit.identity_error < 1e-9

    steps = np.floor(64 * table.astype(float))
    distinct = np.unique(steps, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    assert np.allclose(fit.explained, values[::-1][:4] / values.sum())
    expected = (steps - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = np.stack(found.sort_values("vec_id").drop_duplicates("vec_id").whitened)
    assert np.allclose(rows * np.sign((rows * expected).sum(axis=0)), expected)
    whole = ((300 * steps - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found.drop_duplicates("vec_id").sort_values("vec_id").deviation] == [int(w) for w in whole]


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], [(1, None, 0)]):
        vectors = vector_table(spark, rows)
        fit = whitening.fitted(vectors)
        assert fit.explained == () and all(r.whitened == [] for r in whitening.whitened(vectors, fit).collect())


def test_nearest_lattice_points():
    rng, steps = np.random.default_rng(3), lattice_duplicates.minimal_vectors()
    assert len(steps) == 240 and np.allclose(np.square(steps).sum(axis=1), 2)
    points = rng.normal(scale=3, size=(2000, 8))
    nearest = lattice_duplicates.nearest_lattice_points(points)
    assert ((2 * nearest) % 2 == (2 * nearest[:, :1]) % 2).all() and (nearest.sum(axis=1) % 2 == 0).all()
    gap = np.square(points - nearest).sum(axis=1)
    assert all((gap <= np.square(points - nearest - step).sum(axis=1) + 1e-9).all() for step in steps)


def test_near_duplicate_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    single = unit(rng.normal(size=(400, 48)))
    aside = rng.normal(size=(400, 48))
    aside = unit(aside - (aside * single).sum(axis=1, keepdims=True) * single)
    barely = 0.9301 * single + math.sqrt(1 - 0.9301**2) * aside  # just similar enough
    copies = np.repeat(single[:1], 150, axis=0)
    near = unit(single[1] + 0.02 * rng.normal(size=(300, 48)))  # a large group of near copies
    wide = unit(single[2] + 0.045 * rng.normal(size=(120, 48)))  # some linked, some not
    table = (np.vstack([single, barely, copies, near, wide]) * rng.uniform(0.5, 2, size=(1370, 1))).astype(np.float32)
    labels = rng.integers(2, size=1370)
    labels[400:800] = labels[:400]
    order = rng.permutation(1370)
    rows = [(int(i), table[j].tolist(), int(labels[j])) for i, j in enumerate(order)]
    odd = [(None, 0), ([0.0] * 48, 0), ([NAN] * 48, 1), ([1.0] * 47 + [None], 1), (table[0].tolist(), None), ([1.0, 2.0], 0)]
    rows += [(5000 + i, v, label) for i, (v, label) in enumerate(odd)] + [rows[3], (None, table[0].tolist(), 0), (None, None, None)]
    found = lattice_duplicates.near_duplicate_vectors(vector_table(spark, rows)).toPandas()
    known = found.dropna(subset="vec_id").set_index("vec_id").sort_index()
    assert len(found) == 1378 and found.kept[found.vec_id.isna()].all() and known.index.is_unique
    assert (known.n_links.iloc[1370:] == 0).all() and known.kept.iloc[1370:].all()

    exact = unit(table[order].astype(float))
    linked = (exact @ exact.T >= 0.93) & (labels[order][:, None] == labels[order]) & ~np.eye(1370, dtype=bool)
    links = known.n_links.iloc[:1370].to_numpy()
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.998 * linked.sum()
    alone = (linked.sum(axis=1) == 1) & (order < 800)
    assert links[alone].sum() >= 0.985 * alone.sum()  # pairs at the limit are the hardest to find
    group = np.arange(1370)
    while True:
        least = np.where(linked, group[None, :], 1370).min(axis=1).clip(max=group)
        if (least == group).all():
            break
        group = least
    assert (known.component_id.iloc[:1370].to_numpy() == group).mean() >= 0.985
    assert (known.kept == (known.component_id == known.index)).all()


def test_no_vectors(spark):
    assert lattice_duplicates.near_duplicate_vectors(vector_table(spark, [])).count() == 0


def removed_one_by_one(rows, labels):
    """Each order of the filters applied to every row in turn: the counts per part, order and step."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = []
    for doc_id, text, source in rows:
        text = text or ""
        words = text.split()
        tests = [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            any(c in "#$%&*|" for c in text), doc_id is not None and first[text] < doc_id,
        ]
        failed.append((source or "", {f for f, test in zip("ABCDE", tests, strict=True) if test}, labels.get(doc_id, (None, None))))
    counts = {}
    for part in {f[0] for f in failed}:
        own = [f for f in failed if f[0] == part]
        credit = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                credit[f] += len(out)
                fails = [d for d in own if f in d[1]]
                counts[part, "".join(order), step] = [
                    len(left), len(out), len(fails) - len(out), sum(len(d[1]) == 1 for d in fails),
                    sum(d[2][0] == 1 for d in out), sum(d[2][1] == 1 for d in out),
                ]
        for (of, order, step), row in counts.items():
            if of == part:
                row.append(credit[order[step - 1]])
    return counts


def test_filter_audit_one_by_one(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "é" * 30, "word " * 60, "Aa " * 100_000]
    for _ in range(150):
        words = [rng.choice("abcdefgh") + str(rng.randint(0, rng.choice((20, 900)))) for _ in range(rng.choice((30, 49, 50, 80)))]
        text = rng.choice((" ", "\n", "\t ")).join(words)
        texts.append(text.upper() if rng.random() < 0.2 else text + " #" if rng.random() < 0.2 else text)
    texts += rng.choices(texts, k=100)
    rows = [(i, t, rng.choice(("a", "a", "b", "", None))) for i, t in enumerate(texts)]
    rows += [rows[9], (None, texts[9], "a"), (None, "", "b")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 250, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"part": F.lit(1), "failed": F.lit("x"), "quality": F.lit(1)})
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, known).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == removed_one_by_one(rows, labels)
    assert filter_audit.filter_interactions(docs.limit(0), known).count() == 0
