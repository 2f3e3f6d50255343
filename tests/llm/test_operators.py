"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import copy
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from lakemart.llm import bit_slices, byte_pairs, fingerprints, language_model, languages, line_labels, mixing, private_data, quality, queries, sequences, simhash, url_filter
from lakemart.llm.components import connected_components
from lakemart.llm.text import lower_words


def test_token_ids_equal_the_public_encoder(odd_docs):
    encoder = byte_pairs.BytePairEncoder(open(queries.rank_file(), "rb").read())
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    coded = byte_pairs.decode(byte_pairs.encode(odd_docs, queries.rank_file()), queries.rank_file())
    once = byte_pairs.round_trip(odd_docs, queries.rank_file())
    assert sorted(map(str, once.collect())) == sorted(map(str, coded.select(once.columns).collect()))
    for r in coded.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == public.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()


def test_bit_slices_equal_plain_distances():
    draw = np.random.default_rng(1)
    groups = np.sort(draw.integers(0, 12, 900))
    bits = draw.integers(0, 2, (30, 64))[draw.integers(0, 30, 900)] ^ (draw.random((900, 64)) < 0.03)
    found = bit_slices.linked_rows(groups, np.packbits(bits, axis=1).astype(np.uint8), 3)
    near = ((bits[:, None] != bits[None]).sum(axis=2) <= 3) & (groups[:, None] == groups[None])
    root = np.arange(900)
    while ((below := np.where(near, root[None], 900).min(axis=1)) != root).any():
        root = below
    assert (found == root).all()


@pytest.mark.parametrize("bucket_rows", [simhash.BUCKET_ROWS, 5])
def test_near_duplicates_equal_all_pairs(spark, bucket_rows):
    draw = random.Random(2)
    prints = [draw.getrandbits(64) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for p in prints for _ in range(8)]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(dict.fromkeys(prints))]
    links = simhash.near_links(spark.createDataFrame(rows, "id bigint, fingerprint bigint"), 3, bucket_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    values, root = list(dict.fromkeys(prints)), list(range(len(rows)))
    for _ in range(9):
        root = [min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 3) for a in values]
    assert [found.get(i, i) for i in range(len(rows))] == root


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 80), (5, 5)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 80: 80, 90: 80}


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(3)
    lengths, moves = np.array([3, 0, 5, 1]), draw.normal(size=(3, 3))
    scores = draw.normal(size=(9, 3))
    labels, start = sequences.viterbi(scores, lengths, moves), 0
    for n in lengths:
        rows = scores[start : start + n]
        paths = np.indices((3,) * int(n)).reshape(n, -1).T if n else np.zeros((1, 0), int)
        value = [sum(rows[i, x] for i, x in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths]
        assert labels[start : start + n].tolist() == paths[int(np.argmax(value))].tolist()
        start += n


def test_repeated_words_equal_window_counts():
    draw = random.Random(5)
    for _ in range(60):
        found = [draw.choice([b"a", b"b"]) for _ in range(draw.randint(0, 60))]
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        covered = {i + k for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for k in range(8)}
        assert line_labels.repeated_words(found) == len(covered)


def test_line_rules_tell_good_from_bad(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet").toPandas()
    judged = queries.line_quality(spark, sf).toPandas().merge(labels, on="doc_id")
    judged = judged[~judged.base_failed]
    assert (judged.kept == (judged.quality == 1)).mean() > 0.95
    assert judged[judged.quality == 1].kept.mean() > 0.98


def test_languages_and_quality_of_held_out_documents(spark, sf):
    docs = pd.read_parquet(f"{sf}/documents.parquet")
    found = queries.document_languages(spark, sf).toPandas().merge(docs, on="doc_id")
    assert (found.lang_pred == found.lang)[found.held_out].mean() > 0.97
    scored = queries.document_quality(spark, sf).toPandas().merge(pd.read_parquet(f"{sf}/labels.parquet"), on="doc_id")
    assert (scored.predicted == scored.quality)[scored.held_out].mean() > 0.95


def test_language_spans_of_a_mixed_text(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    model = languages.fit(docs)
    some = {r.lang: " ".join(r.text.split()[:80]) for r in docs.where("length(text) > 900").dropDuplicates(["lang"]).collect()}
    lengths, labels, _ = languages.spans([some["de"] + " " + some["fr"]], languages.WordScores(model))
    assert lengths.tolist() == [160]
    assert np.mean([model.names[i] == "de" for i in labels[:80]]) > 0.9
    assert np.mean([model.names[i] == "fr" for i in labels[80:]]) > 0.9


def test_language_model_beats_word_counts_where_it_never_learned(spark, sf):
    scored = queries.document_log_probabilities(spark, sf).toPandas()
    held = scored[scored.held_out]
    assert held.score.sum() > held.base_score.sum()
    docs = pd.read_parquet(f"{sf}/documents.parquet").set_index("doc_id").text
    counts = Counter(w for i, h in zip(scored.doc_id, scored.held_out) if not h for w in [*lower_words(docs[i]), b""])
    total, row = sum(counts.values()), held.iloc[0]
    base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*lower_words(docs[row.doc_id]), b""])
    assert row.base_score == pytest.approx(base)


def test_language_model_scores_a_document_alike_alone_and_among_others(monkeypatch):
    model, random = language_model.RecurrentModel(np.arange(5000, 0, -1)), np.random.default_rng(3)
    lengths = np.array([1, 70, 3, 25])
    tokens = random.integers(0, model.OTHER + 1, lengths.sum())
    monkeypatch.setattr(language_model, "FLUSH", 16)  # several blocks of steps
    together = np.split(model.score(tokens, lengths, 5), np.cumsum(lengths)[:-1])
    for some, found in zip(np.split(tokens, np.cumsum(lengths)[:-1]), together):
        assert np.allclose(found, model.score(some, np.array([len(some)]), 5), atol=1e-4)


def test_language_model_learns_from_every_document(spark):
    # Made-up texts: a pair of words that only stands in one long document among 3,000 short ones.
    rows = [(i, "so it goes on") for i in range(3_000)] + [(3_000, "left right " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4).cache()
    counts = language_model.count_words(docs).cache()
    vocabulary, model = language_model.fit(docs, counts)
    seen = language_model.learn_pass(docs.select("text"), vocabulary.words, copy.deepcopy(model), 1)
    assert seen == vocabulary.total == 3_000 * 5 + 40_001
    tests = spark.createDataFrame([(0, "left right " * 20), (1, "left left right right " * 10)], docs.schema)
    scores = {r.doc_id: r.score for r in language_model.score(tests, counts, vocabulary, model).collect()}
    assert scores[0] > scores[1] + 10


def test_fingerprints_stay_alike_under_few_edits():
    draw = random.Random(6)
    text = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(400))
    other = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(400))
    edited = text[:900] + "new " + text[900:]
    a, b, c = fingerprints.embed([text, edited, other])
    assert (a != b).mean() < 0.15 < 0.35 < (a != c).mean()


def test_banded_search_finds_near_copies(spark, odd_docs):
    prints = fingerprints.fingerprints(odd_docs.where("length(text) > 100"))
    found = {(r["query"], r.doc_id) for r in fingerprints.verified(prints, prints.where("doc_id = 49")).collect()}
    assert found == {(49, 10)}


def test_next_row_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 3)
    rows = spark.range(50).select((F.col("id") * 7).alias("doc_id"), F.col("id").cast("string").alias("text")).repartition(4)
    found = {r.text: r.next_text for r in fingerprints.with_next(rows, ["text"]).collect()}
    assert found == {str(i): str((i + 1) % 50) for i in range(50)}


def test_packed_texts_are_small(odd_docs):
    found = fingerprints.packed_fingerprints(odd_docs)
    assert {r.doc_id: zlib.decompress(r.packed).decode() for r in found.collect()} == {r.doc_id: r.text or "" for r in odd_docs.collect()}
    sizes = found.agg(F.sum(F.octet_length("text")).alias("plain"), F.sum(F.octet_length("packed")).alias("packed")).first()
    assert 2 * sizes.packed < sizes.plain


def test_edited_texts_end_in_the_next_document(spark, odd_docs, tmp_path):
    odd_docs.dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tmp_path}/documents.parquet").collect()}
    keys = sorted(texts)
    edited = {}
    for key, after in zip(keys, [*keys[1:], keys[0]]):
        half = len(texts[key]) // 2
        edited[key] = texts[key][: len(texts[key]) - half] + texts[after][:half]
    found = queries.fingerprints_under_edits(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.edited_sha256 for r in found} == {k: hashlib.sha256(x.encode()).hexdigest() for k, x in edited.items()}


def test_mix_meets_its_targets(odd_docs):
    mixed = mixing.mix(odd_docs).toPandas()
    docs = odd_docs.toPandas()
    assert mixed["size"].sum() == sum(len((x or "").encode().split()) for x in docs.text)
    assert (mixed.taken <= 2 * mixed["size"]).all()
    named = mixed.merge(docs[["doc_id", "source"]].drop_duplicates(), on="doc_id")
    sources = named.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), largest=("size", "max"))
    assert sources.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.largest).all()
    again = mixing.mix(odd_docs.repartition(2)).toPandas()
    assert sorted(zip(mixed.doc_id, mixed.taken)) == sorted(zip(again.doc_id, again.taken))


def test_no_block_of_a_source_is_large_at_any_weight(spark):
    for weight in (1.0, 0.2, 0.001):
        draws = spark.range(20_000).select((-F.log((F.col("id") + 0.5) / 20_000) / weight).alias("draw"))
        assert draws.groupBy(mixing.block_of(F.col("draw"))).count().agg(F.max("count")).first()[0] < 20


def test_corpus_stages_keep_documents_without_or_with_shared_ids(spark):
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(12)]
    rows = [(None if i < 6 else 7, x, "en", "s", len(x)) for i, x in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[7]], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").cache()
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    mixed = corpus_pipeline.mix_sources(spark, kept, "").collect()
    assert {r.text for r in mixed} == set(texts) and len(mixed) == 18


def test_personal_data_spans_equal_the_plain_patterns(spark):
    # Made-up personal data, glued together at random.
    pieces = ["a@b.c", "_x@y.z", "@", "1.2.3.4", ".5", "999.1.1.1", "4111 1111 1111 1111", " ", "+1 (017) 555-7713", "+", "é", "😀", "12", "x@y", "\n"]
    draw = random.Random(7)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(150)] + ["1 " * 20_000, None]
    found = private_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind: str, value: str) -> bool:
        digits = [int(x) for x in value if x.isdigit()]
        total = sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(digits)))
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    for r in found.collect():
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, texts[r.doc_id] or "") if right(k, m[0])]
        assert [tuple(s) for s in r.base_spans] == want
        assert set(want) <= {tuple(s) for s in r.spans}


def test_redaction_leaves_the_rest_alone(spark):
    # Invented address and numbers.
    docs = spark.createDataFrame([("é mail a@b.com or +1 (017) 555-7713, 4111 1111 1111 1111 at 1.2.3.4!",), ("No data 12.",), (None,)], "text string")
    found = [r.text for r in private_data.redact(docs, private_data.SpanModel({})).collect()]
    assert found == ["é mail <email> or <phone>, <card> at <ip>!", "No data 12.", None]


def test_redaction_replaces_exactly_the_reported_spans(spark):
    # Made-up addresses and numbers, some of them within others.
    pieces = ["+49 30 192.168.1.100", "a@b.org", " 10.0.0.1@x.de ", "😀é ", "text, ", "4111 1111 1111 1111 ", "(030) 55 77 13", "\n"]
    draw = random.Random(8)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 40))) for _ in range(60)] + ["a@b.org, " * 1_500, "+49 30 192.168.1.100", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    redacted = {r.doc_id: r.text for r in private_data.redact(docs).collect()}
    for r in private_data.find(docs).collect():
        text, out, at = texts[r.doc_id], "", 0
        for kind, start, end in sorted(map(tuple, r.spans), key=lambda s: (s[1], -s[2])):
            if start >= at:
                out += f"{text[at:start]}<{kind}>"
            at = max(at, end)
        assert redacted[r.doc_id] == (text if text is None else out + text[at:])
    assert redacted[61] == "<phone>"


HELPERS = ["row", "digest", "copies", "kept", "given", "found", "spans", "pii_gaps", "place", "key", "part", "component_id", "next", "taken", "label", "picked"]


def test_given_columns_stay_whatever_they_are_called(spark, labels, tmp_path):
    draw = random.Random(9)
    rows = [(i, " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)), "en", "s", 359) for i in range(7, 19)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    named = docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in HELPERS}).cache()
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    frames = [stage(spark, named, str(tmp_path)) for _, stage in corpus_pipeline.STAGES[:-1]]
    frames += [fingerprints.with_next(named, ["text"]), private_data.redact(named), languages.identify(named, languages.fit(named))]
    for frame in frames:
        found = frame.collect()
        assert found and all(r[name] == f"{name} {r.doc_id}" for r in found for name in HELPERS)
    none = [stage(spark, named.limit(0), str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    none += [byte_pairs.round_trip(named.limit(0), queries.rank_file()), url_filter.judge(spark.createDataFrame([], "url string"), url_filter.fit(url_filter.labelled_urls(spark)))]
    assert all(frame.isEmpty() for frame in none)


def test_url_verdicts(spark):
    urls = ["https://a.EXAMPLE.net/en/1?x", "http://b.net/x", "http://example.com/de/1", "http://q.org/fr/", "http://free-casino-bets.test/en/1", "http://www.library-journal.test/en/1", "nothing", None, "http://notexample.com/de/1"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    judged = url_filter.judge(pages, url_filter.fit(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [r.rule for r in judged] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert [r.verdict for r in judged[:6]] == ["allow", "block", "block", "allow", "block", "allow"]
    assert (judged[0].host, judged[0].path) == ("a.example.net", "/en/1")
    assert {(r.host, r.path) for r in judged[6:8]} == {("", "")}


def test_url_classifier_on_hosts_it_never_saw(spark):
    # Invented hosts; none is in the training table.
    hosts = {"block": ["poker-casino", "cheap-viagra", "payday-cash", "porn-videos", "spam-clicks"], "allow": ["evening-tribune", "city-library", "county-museum", "anderson", "gardening-society"]}
    assert not {x for some in hosts.values() for x in some} & {*url_filter.BLOCKED, *url_filter.ALLOWED}
    pages = spark.createDataFrame([(f"http://www.{x}.test/en/12", label) for label, some in hosts.items() for x in some], "url string, label string")
    judged = url_filter.judge(pages, url_filter.fit(url_filter.labelled_urls(spark))).collect()
    assert [r.url for r in judged if r.verdict != r.label] == []


@pytest.mark.parametrize("which", ["odd_docs", "no_docs"])
def test_operators_take_odd_and_empty_tables(which, labels, request):
    docs = request.getfixturevalue(which)
    rows = docs.count()
    lines = line_labels.judge(docs, line_labels.fit(docs, labels))
    named = languages.identify(docs, languages.fit(docs))
    good = quality.score(docs, quality.fit(docs, labels))
    alike = simhash.near_duplicates(docs)
    counts = language_model.count_words(docs).cache()
    scored = language_model.score(docs, counts, *language_model.fit(docs, counts))
    pairs = fingerprints.with_next(fingerprints.fingerprints(docs), ["fingerprint"])
    for frame in (lines, named, good, alike, scored, pairs, mixing.mix(docs), private_data.find(docs), private_data.redact(docs)):
        assert len(frame.collect()) == rows
    if rows:
        assert {r.lang_pred for r in named.where("text is null or trim(text) = ''").collect()} == {"und"}
        assert all(0 <= r.score <= 1 for r in good.collect())
        same = {r.doc_id: r.component_id for r in alike.collect()}
        assert same[0] == same[1] == 0 and same[47] == same[48] == 9


def test_tokenizer_folder_is_a_setting():
    assert queries.rank_file().startswith(os.environ["TOKENIZER_DIR"])
