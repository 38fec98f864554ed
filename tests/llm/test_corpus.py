"""The corpus operators against brute force, round trips and held-out rows, on small made-up texts."""

import base64
import bz2
import gzip
import itertools
import math
import os
import random
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import (
    near_duplicates, page_text, pseudonyms, quality_votes, queries, secret_scan, segmentations, sequence_packing,
    toxicity, unigram_counts, vector_search,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choice(("ra", "to", "mi", "sel", "un")) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows and columns with names that operators use."""
    rng = random.Random(3)
    texts = [None, "", " \n ", "one two", prose(rng, 30_000), prose(rng, 80), prose(rng, 80), "  café \U0001f600"]
    rows = [(i, t, None, "s", None) for i, t in enumerate(texts)] + [(5, texts[5], None, "s", None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return docs.withColumns({"n_words": F.lit(1), "score": F.lit("x"), "kept": F.lit(0), "row": F.lit(0), "_found": F.lit(2)})


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for docs in (odd_documents, odd_documents.limit(0)):
        n = docs.count()
        classifier = toxicity.fitted(docs, labels, F.lit(True))
        assert quality_votes.quality(docs).count() == n
        assert toxicity.toxicity(docs, classifier).where("score between 0 and 1").count() == n
        assert near_duplicates.near_duplicates(docs).count() == n
        assert secret_scan.secrets(docs).count() == n
        assert secret_scan.without_secrets(docs).count() == n
        assert pseudonyms.pseudonymised(docs, "k").columns == [*docs.columns, "n_replaced"]
        assert unigram_counts.counted_tokens(docs).count() == n
        assert segmentations.sampled_segmentations(docs, ("doc_id",), k=1).count() == n
        assert sequence_packing.packed(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        assert quality_votes.good_documents(docs).columns == docs.columns
        pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
        assert page_text.main_text(pages).count() == n
    vectors = spark.createDataFrame([(1, None), (2, []), (3, [0.0, 0.0]), (4, [float("nan"), 1.0])], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vectors, F.lit(True)).count() == 0


def test_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    part = prose(rng, 12)
    texts = [f"{part} # x{i}\n{part}\n\n{part} y$$ {prose(rng, i)}\n{part}" for i in range(30)] + ["a  b", "\n\n"]
    found = {r.doc_id: r for r in quality_votes.quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        runs = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        repeated = {j + k for j in range(len(words) - 7) if runs[tuple(words[j : j + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    base = prose(rng, 150).split(" ")
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(40)]
    for edits in range(60):  # copies with ever more changed words
        words = list(base)
        for at in rng.sample(range(150), edits % 8):
            words[at] = f"new{edits}"
        texts.append(" ".join(words).upper())
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), g, i == g) for i, g in enumerate(group)
    }


def test_main_group_of_a_band_does_not_depend_on_row_order(spark):
    rows = [("a", 1, 5, 9), ("a", 2, 5, 8), ("a", 3, 4, 7), ("b", 1, 5, 9)]
    for order in itertools.permutations(rows):
        sizes = spark.createDataFrame(order, "band string, group long, n long, least long").coalesce(1)
        assert [tuple(r) for r in near_duplicates._mixed_bands(sizes).collect()] == [("a", 2, 7)]


def test_toxicity_on_held_out_documents(spark, data_dir):
    scores = queries.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = scores.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in rows}
    assert n.get((0, 1), 0) <= 0.01 * n[0, 0]
    assert n[1, 1] >= 0.8 * (n[1, 1] + n.get((1, 0), 0))  # learned from about 350 examples in four languages


def test_secrets_behind_layers():
    plain = "password=abcdefgh123"  # made up for the test
    quoted = urllib.parse.quote(plain, safe="")
    packed = base64.b64encode(gzip.compress(quoted.encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in plain)
    for hidden in (quoted, packed, escaped, base64.b64encode(packed.encode()).decode()):
        assert secret_scan.all_spans(f"see {hidden} now") == ([], [("assign", 4, 4 + len(hidden))])
    assert secret_scan.all_spans(f"x {plain}") == ([("assign", 2, 22)], [])
    assert secret_scan.redacted(f"x {plain} y", [("assign", 2, 22)]) == "x [assign] y"


def test_secrets_in_wrapped_repeated_and_embedded_layers():
    plain = "password=abcdefgh123"  # made up for the test, as is the text around it
    rng = random.Random(8)
    lines = base64.encodebytes(gzip.compress(f"{prose(rng, 60)} {plain} {prose(rng, 60)}".encode())).decode().strip()
    assert lines.count("\n") > 2
    twice = base64.b64encode(gzip.compress(zlib.compress(bz2.compress(plain.encode())))).decode()
    token = base64.urlsafe_b64encode(plain.encode()).decode().rstrip("=")
    for before, hidden, after in (
        ("see\n", lines, "\nnow"), ("", lines.replace("\n", "\r\n"), ""), ("key: ", lines, "."),
        ("see ", twice, " now"), ("https://a.com/v1/", token, "/more"), ("file-", token, "_v2 now"),
    ):
        found = secret_scan.all_spans(before + hidden + after)
        assert found == ([], [("assign", len(before), len(before) + len(hidden))]), (before, found)


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    text = "+1 (486) 555-3535, 4539 1488 0343 6467, 10.0.0.7, 2024-02-29, 123-45-6789 and 1234567812345678"  # made up
    docs = spark.createDataFrame([(1, text), (2, "again 10.0.0.7.")], "doc_id long, text string")
    hidden = pseudonyms.pseudonymised(docs, "key")
    first, second = (r.text for r in hidden.orderBy("doc_id").collect())
    assert [c if not c.isdigit() else "0" for c in first.split(", 10.")[0][:20]] == [c if not c.isdigit() else "0" for c in text[:20]]
    assert second.removeprefix("again ").rstrip(".") in first and "10.0.0.7" not in first
    assert first.endswith("1234567812345678")  # fails the check digit, so it is no card
    assert [r.text for r in pseudonyms.pseudonymised(hidden, "key", back=True).orderBy("doc_id").collect()] == [text, "again 10.0.0.7."]


def test_cards_next_to_other_numbers_get_pseudonyms(spark):
    card, other = "4111 1111 1111 1111", "5500005555555559"  # made up for the test, as are the texts
    texts = ["4111111111111111 123", f"{card} 12/27", f"2 {other}", f"order 12345678 {card}", f"{card} 486 555-3535 {other}"]
    hidden = pseudonyms.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key")
    found = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert not any(card in text or card.replace(" ", "") in text or other in text for text in found)
    assert found[0].endswith(" 123") and found[1].endswith(" 12/27") and found[2].startswith("2 ")
    assert found[3].startswith("order 12345678 ") and "555-3535" not in found[4]
    assert [len(text) for text in found] == [len(text) for text in texts]


def test_main_text():
    page = (
        "<html><body><nav><a>Home</a></nav>{}<article><h1>T &amp; U</h1><p>One  two<br>three.<p>Four <b>five</b>.</article>"
        "<div class='comments'><p>Nice!</p></div><footer>Legal</footer><script>var p = '<p>no</p>'</script></body></html>"
    )
    model = page_text.fitted([page.format(f"<div class='ad'>Buy {i}</div>") for i in range(20)])
    blocks = page_text.blocks(page.format(""))
    assert [text for (_, text), keep in zip(blocks, model.chosen([blocks])[0], strict=True) if keep] == ["T & U", "One two three.", "Four five."]


def test_network_is_fitted_on_different_pages(spark):
    texts = [f"<p>page {i}</p>" for i in range(50) for _ in range(500 if i < 5 else 1)] + [None]
    sample = page_text.sample_pages(spark.createDataFrame([(text,) for text in texts], "html string"))
    assert sorted(sample) == sorted(set(texts) - {None})


def test_names_around_the_article_do_not_make_it_side_matter():
    page = (
        "<html class='no-menu'><body class='has-sidebar'><div class='layout with-sidebar'><main><article><p>One two three four.</p></article>"
        "</main><div class='sidebar'><div class='post'>Teaser</div></div></div><div class='comments'><div class='content'>Nice</div></div></body></html>"
    )
    assert [(text, page_text.told(path)) for path, text in page_text.blocks(page)] == [
        ("One two three four.", 1.0), ("Teaser", 0.0), ("Nice", 0.0)
    ]


def test_counts_and_samples_of_subwords():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = unigram_counts.default_vocabulary()
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the same vocabulary as a unigram model
    exact, counter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()), unigram_counts.Counter(path)
    for word in ("the", "station", "onereneation", "Hello", "cafés", "inn"):
        assert counter[word] == len(exact.nbest_encode_as_pieces(word, 2)[0])
    for text, n in (("x" + 8 * " " + "y", 3), ("x" + 20 * " " + "y", 4), ("  x", 2), ("x   ", 2), ("x y", 2)):
        assert counter.of_text(text) == n


def samples_of(pieces, texts, k, first_seed=0):
    """Piece ids, log-probability and inclusion probability of each text's samples."""
    seeds = np.arange(first_seed, first_seed + len(texts), dtype=np.uint64)
    return [
        [(tuple(pieces.with_bytes(ids, [0])[0].tolist()), logp, math.exp(q)) for ids, logp, q in found]
        for found in segmentations.sampled(pieces, texts, seeds, k)
    ]


def all_segmentations(pieces, text):
    """The probability of every way to write a short text of known characters, listed by trying all cuts."""
    ids = {pieces.model.id_to_piece(int(i)): (int(i), score) for i, score in zip(pieces.ids, pieces.scores, strict=True)}
    listed = {(): 0.0}
    for word in text.split(" "):
        word, ways = "▁" + word, []
        for cuts in itertools.product((False, True), repeat=len(word) - 1):
            bounds = [0, *(i for i, cut in enumerate(cuts, 1) if cut), len(word)]
            parts = [word[i:j] for i, j in itertools.pairwise(bounds)]
            if all(part in ids for part in parts):
                ways.append((tuple(ids[part][0] for part in parts), sum(ids[part][1] for part in parts)))
        total = math.log(sum(math.exp(score) for _, score in ways))
        listed = {done + more: p + score - total for done, p in listed.items() for more, score in ways}
    return {found: math.exp(p) for found, p in listed.items()}


def test_samples_of_subwords():
    pieces = segmentations.Pieces(unigram_counts.default_vocabulary(), 1.0)
    text = "Hello the  world \n ქა\0 😀"
    (samples,) = samples_of(pieces, [text], 5)
    assert len({ids for ids, _, _ in samples}) == 5 and [samples] == samples_of(pieces, [text], 5)
    assert {pieces.model.decode(list(ids)) for ids, _, _ in samples} == {text}
    run = pieces.model.piece_to_id("▁" * 8)
    assert any(run in ids for found in samples_of(pieces, ["x" + 8 * " " + "y"] * 200, 5) for ids, _, _ in found)
    assert samples_of(pieces, [""], 3) == [[((), 0.0, 1.0)]]


@pytest.mark.parametrize("sharpness", [1.0, 0.3, 4.0])
def test_samples_match_a_listing_of_all_segmentations(sharpness):
    pieces, n = segmentations.Pieces(unigram_counts.default_vocabulary(), sharpness), 4_000
    for text in ("then", "in on"):
        exact = all_segmentations(pieces, text)
        everything = samples_of(pieces, [text], len(exact) + 3)[0]
        assert {ids: pytest.approx(math.exp(logp)) for ids, logp, _ in everything} == exact
        assert all(inclusion == 1 for _, _, inclusion in everything)
        found = samples_of(pieces, [text] * n, 2)
        first, both = Counter(x[0][0] for x in found), Counter((x[0][0], x[1][0]) for x in found)
        for a, p in exact.items():
            assert abs(first[a] / n - p) < 5 * math.sqrt(p / n) + 1e-3
            for b, q in exact.items():  # the second is drawn from what the first leaves
                together = 0.0 if a == b else p * q / sum(other for ids, other in exact.items() if ids != a)
                assert abs(both[a, b] / n - together) < 5 * math.sqrt(together / n) + 1e-3
        if sharpness < 4:
            estimate = np.mean([sum(math.exp(logp) / inclusion for _, logp, inclusion in x) for x in found])
            assert abs(estimate - 1) < 0.05  # all segmentations together have probability 1


def test_samples_do_not_depend_on_the_texts_beside_them():
    rng = random.Random(6)
    pieces = segmentations.Pieces(unigram_counts.default_vocabulary(), 1.0)
    texts = [prose(rng, rng.randint(0, 300)) for _ in range(60)] + ["x" * 5_000, "\n" * 3_000]
    together = samples_of(pieces, texts, 3)
    alone = [samples_of(pieces, [text], 3, first_seed=i)[0] for i, text in enumerate(texts)]
    assert [[ids for ids, _, _ in found] for found in together] == [[ids for ids, _, _ in found] for found in alone]
    for text, found in zip(texts, together, strict=True):
        assert all(pieces.model.decode(list(ids)) == text for ids, _, _ in found)


def test_more_texts_take_no_more_walks(monkeypatch):
    """Texts are searched together, so array operations don't multiply with their number."""
    rng, walks, walk = random.Random(8), [], segmentations.Lattice.walk
    monkeypatch.setattr(segmentations.Lattice, "walk", lambda *args: walks.append(1) or walk(*args))
    pieces = segmentations.Pieces(unigram_counts.default_vocabulary(), 1.0)
    texts = [prose(rng, 20) for _ in range(100)]
    needed = []
    for some in (texts[:2], texts):
        walks.clear()
        assert all(len({ids for ids, _, _ in found}) == 3 for found in samples_of(pieces, some, 3))
        needed.append(len(walks))
    assert needed[0] == needed[1]


def test_whole_documents_are_segmented(spark, data_dir):
    samples = queries.segmentation_samples(spark, f"{data_dir}/sf0.001").cache()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    decoded = segmentations.decoded(samples).select("doc_id", "text", "log_inclusion").collect()
    assert {r.doc_id for r in decoded} == set(texts)
    assert all(r.text == texts[r.doc_id] and math.isfinite(r.log_inclusion) for r in decoded)


def test_packing(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.choice((5, 100, 400, 1500))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sequence_packing.packed(docs, with_ids=True).orderBy("sequence_id", "offset").collect()
    filled = Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id] and r.length == len(r.ids)
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024 and len(filled) <= 1.03 * sum(filled.values()) / 1024 + 1
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [] for i in range(300)}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += r.ids
    assert all(ids[i] == [*plain.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts))


def test_added_tokens_get_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder, end = Tokenizer.from_file(path), sequence_packing.Encoder(path), "<|endoftext|>"
    for text in (end, f"one two {end} three", f"{end}{end}\n\n  x  {end}  ", f"a<|endoftext|{end}|>", "<|endoftext |>"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_nearest_vectors_against_brute_force(spark):
    table = np.random.default_rng(5).normal(size=(3000, 24)).astype(np.float32)
    table[100:400] = table[99]  # a third of a block of equal vectors
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0).toPandas()
    exact, hits = table.astype(float), 0
    for query, rows in found.groupby("query_id"):
        near = exact @ exact[query]
        near[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(near, 9)))[:20]
        assert list(rows.sort_values("rank")["rank"]) == list(range(1, 21))
        hits += len(set(best) & set(rows.vec_id))
    assert hits >= 0.9 * 20 * 150


def test_quality_against_labels(spark, data_dir):
    judged = queries.document_quality(spark, f"{data_dir}/sf0.1").where("not base_failed")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    n = {(r["quality"], r["kept"]): r["count"] for r in judged.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert n.get((1, False), 0) <= 0.01 * n[1, True]
    assert n[0, False] >= 0.9 * (n[0, False] + n.get((0, True), 0))


def test_mail_addresses_with_very_long_domains(spark):
    # made-up addresses; the last has 100,000 parts
    texts = ["to a.b@mail.example.org.", "x@y.co 2", "x@y", "q@" + "a." * 100_000 + "com end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.pseudonymised(docs, "key").collect()}
    assert [found[i][1] for i in range(4)] == [1, 1, 0, 1] and found[2][0] == "x@y"
    assert found[0][0].endswith("@mail.invalid.") and found[1][0].endswith("@mail.invalid 2") and found[3][0].endswith("@mail.invalid end")
