"""The corpus operators against plain versions of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlet.llm import bpe, html, labelled, minhash, mixing, pii, quality_model, quality_rules, substrings, toxicity, vectors
from martlet.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ta", "ri", "mo", "ne", "lu", "sk"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Nulls, empty texts, copies, near copies, a shared passage and a long text."""
    base = [" ".join(prose(i, 60 + i)) for i in range(12)]
    near = base[3].split()
    near[30] = "changed"
    shared = " ".join(prose(99, 20))
    texts = [*base, None, "", "  \n", base[3], " ".join(near), f"{shared} {base[5][:90]}", f"x y {shared} z", "one two", "one two", " ".join(prose(7, 30_000))]
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"s{i % 2}") for i, t in enumerate(texts)], DOCS)


def test_personal_data_is_found_and_redacted(spark):
    # Invented addresses and numbers; the card and account numbers are the usual test ones.
    rows = [
        (1, "mail é a@b.org, c@d.e.com_f@g.de or 1.2.3.4 and 300.1.1.1", "[EMAIL]"),
        (2, "pay 4111 1111 1111 1111 not 4111 1111 1111 1112", "[CARD]"),
        (3, "+1 (269) 555-3296 4111111111111111", "[PHONE] [CARD]"),
        (4, "IBAN DE89370400440532013000 not DE88370400440532013000", "[IBAN]"),
        (5, "call 415-555-1234 but keep part 415-555-1234", "[PHONE]"),
        (6, None, None),
        (7, "", ""),
    ]
    found = {r.doc_id: r for r in pii.redact(spark.createDataFrame([(i, t, "kept") for i, t, _ in rows], "doc_id long, text string, spans string")).collect()}
    assert all(r.spans == "kept" for r in found.values())
    assert found[1].text == "mail é [EMAIL], [EMAIL][EMAIL] or [IP] and 300.1.1.1"
    assert found[2].text == "pay [CARD] not 4111 1111 1111 1112"
    assert found[3].text == "[PHONE] [CARD]"
    assert found[4].text == "IBAN [IBAN] not DE88370400440532013000"
    assert found[5].text.startswith("call [PHONE]")
    assert found[6].text is None and found[7].text == ""


def test_secrets_need_a_word_that_names_them(spark):
    # Made-up tokens.
    code = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"
    rows = [(f'token = "{code}" end',), (f"commit {code} end",), ("the token authenticationisalongword",)]
    texts = [r.text for r in pii.redact(spark.createDataFrame(rows, "text string")).collect()]
    assert texts == ['token = "[SECRET]" end', rows[1][0], rows[2][0]]


def test_a_text_with_very_many_matches_is_redacted_in_seconds(spark):
    # Invented addresses.
    rows = spark.createDataFrame([(" ".join(f"user{i}@mail.test" for i in range(50_000)),)], "text string")
    began = time.monotonic()
    assert pii.redact(rows).first().text == " ".join(["[EMAIL]"] * 50_000)
    assert time.monotonic() - began < 60


def test_text_statistics_equal_a_plain_count(documents):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(words, words[1:], words[2:], strict=False))
        times, covered = Counter(triples), set()
        for i, t in enumerate(triples):
            covered |= {i, i + 1, i + 2} if times[t] > 1 else set()
        return len(words), sum(map(len, words)), len(covered)

    for r in quality_rules.with_statistics(documents).collect():
        assert (r.n_words, r.word_chars, r.n_repeat_words) == count(r.text)


def test_quality_rules_reject_outliers_and_short_texts(spark):
    rows = [(i, " ".join(prose(i, 100 + i % 50)), "en", "a") for i in range(300)] + [(900, " ".join(w + "$$$" for w in prose(1, 100)), "en", "a"), (901, None, None, None)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert not kept[900] and not kept[901] and sum(kept.values()) == 300


def test_raking_meets_all_marginals(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), ("b", "x", 20), ("b", "y", 40)], "s string, l string, tokens long")
    rows = mixing.rake(cells, {"s": {"a": 0.5, "b": 0.5}, "l": {"x": 0.7, "y": 0.3}}, ("s", "l")).collect()
    assert sum(r.weight for r in rows) == pytest.approx(100)
    assert sum(r.weight for r in rows if r.s == "a") == pytest.approx(50, rel=1e-3)
    assert sum(r.weight for r in rows if r.l == "x") == pytest.approx(70, rel=1e-3)


def test_mixing_keeps_every_row(documents):
    rows = mixing.mix(documents).collect()
    assert len(rows) == documents.count() and all(0 <= r.probability <= 1 for r in rows)
    assert mixing.mix(documents.limit(0)).count() == 0


def test_the_mixture_stage_stores_the_target_shares(spark):
    """A tenth of the documents has another source, a fifth another language and an eighth is tables."""
    rows = [(None if i % 7 == 0 else i, f"{i:07} " + ("| a " if i % 8 == 3 else "word ") * 40, "de" if i % 5 == 0 else "en", "rare" if i % 10 < 1 else "common") for i in range(20_000)]
    given = spark.createDataFrame(rows, DOCS)
    stored = corpus_pipeline.mix_sources(spark, given, "")
    assert stored.columns == given.columns

    def shares(docs, trait):
        tokens = dict(docs.groupBy(trait).agg(F.sum(mixing.tokens_of(F.col("text")))).collect())
        return {k: n / sum(tokens.values()) for k, n in tokens.items()}

    for trait in (F.col("source"), F.col("lang"), mixing.topic_of(F.col("text"))):
        powers = {k: share**mixing.TEMPERATURE for k, share in shares(given, trait).items()}
        assert shares(stored, trait) == pytest.approx({k: x / sum(powers.values()) for k, x in powers.items()}, abs=0.006)


def test_components_equal_a_plain_union(spark):
    draw = random.Random(4)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(500 + i, 501 + i) for i in range(40)]
    root: dict[int, int] = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(x, x) == find(x) for x in root)


def test_groups_equal_those_of_all_links(spark, monkeypatch):
    """Many texts that are alike but not linked stand beside the few that are."""
    monkeypatch.setattr(minhash, "PART", 25)
    base, draw, texts = prose(1, 150), random.Random(5), []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(150), draw.choice([1, 3, 4, 5, 6])):
            words[at] = f"w{i}x{at}"
        texts.append(" ".join(words + words[: 20 * (i % 2)]))
    left, right = np.triu_indices(len(texts), 1)
    split = [minhash.split_words(pa.array([texts[i] for i in side], pa.large_string())) for side in (left, right)]
    linked = minhash.similarity(*split) >= minhash.THRESHOLD
    group = np.arange(len(texts))
    for a, b in zip(left[linked], right[linked], strict=True):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    assert 1 < len(set(group)) < len(texts)
    rows = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: r.group_id for r in rows} == dict(enumerate(group))


def test_near_duplicates_are_grouped(documents):
    group = {r.doc_id: r.group_id for r in minhash.mark_duplicates(documents).collect()}
    assert group[15] == group[16] == 3 and group[20] == 19
    assert all(group[i] == i for i in group if i not in (15, 16, 20))


def test_shared_passages_are_removed_from_later_documents(documents):
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in documents.collect()}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][k : k + 13]), i)
    for r in substrings.remove_repeats(documents).collect():
        words, gone = texts[r.doc_id], set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < r.doc_id:
                gone |= set(range(k, k + 13))
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed) == (len(words), len(gone))


@pytest.fixture(scope="module")
def repeated(spark):
    """Repeated rows, rows without an id, and an id with two texts."""
    a, b, c, d = (" ".join(prose(i, 80)) for i in range(4))
    rows = [(1, a), (2, a), (2, a), (2, a), (3, b), (3, b), (4, f"{b} more"), (4, f"{b} more"), (None, a), (None, a), (None, c), (5, c), (6, d), (6, a), (7, None), (7, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3), (a, b, c, d)


def test_one_of_repeated_rows_is_kept_and_all_without_an_id(repeated):
    documents, (a, b, c, d) = repeated
    rows = minhash.mark_duplicates(documents).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in documents.collect())
    kept = Counter((r.doc_id, r.text) for r in rows if r.kept)
    # Of the two texts of 6 one is compared; the other one stays in any case.
    assert kept.pop((6, d)) == 1 and kept.pop((6, a), 1) == 1
    assert kept == {(1, a): 1, (3, b): 1, (None, a): 2, (None, c): 1, (5, c): 1, (7, None): 1}
    assert all(r.group_id == {2: 1, 4: 3}.get(r.doc_id, r.doc_id) for r in rows if r.doc_id != 6)


def test_repeated_rows_keep_their_text_once_and_all_without_an_id(repeated):
    documents, (a, b, c, d) = repeated
    rows = substrings.remove_repeats(documents).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in documents.collect())
    left = Counter((r.doc_id, r.text) for r in rows if r.text)
    assert left == {(1, a): 1, (3, b): 1, (4, "more"): 1, (None, a): 2, (None, c): 1, (5, c): 1, (6, d): 1}


def test_vectors_link_as_in_a_full_comparison(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(400, 16))
    rows[200:300] = rows[:100] + draw.normal(scale=0.04, size=(100, 16))
    rows[300:340] = rows[0] + draw.normal(scale=0.02, size=(40, 16))
    table = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(rows)]
    table += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, table[0][1], None), (904, [1.0], 1), (None, table[0][1], 0)]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    got = vectors.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()
    found = {r.vec_id: r.n_links for r in got}
    assert [(r.n_links, r.component_id, r.kept) for r in got if r.vec_id is None] == [(0, None, True)]
    assert [found[i] for i in range(400)] == (linked.sum(1) - 1).tolist()
    assert all(found[i] == 0 for i in range(900, 905))


def test_tokens_equal_the_tokenizer_and_decode(spark, documents, ranks):
    import tiktoken

    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    odd = ["".join(draw.choice(" \n a.1'sé😀") for _ in range(40)) for _ in range(200)] + ["ab" * 400, " " * 50]
    rows = documents.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    rows = rows.withColumn("ids", bpe.encode(spark, rows.text, ranks))
    for r in rows.withColumn("back", bpe.decode(spark, rows.ids, ranks)).collect():
        assert r.ids == known.encode_ordinary(r.text or "") and r.back == (r.text or "").encode()


def test_main_text_leaves_out_what_surrounds_it():
    page = """<header><a href=/>Home</a></header><div class="wrap"><div><h2>Title &amp; more</h2><p>First, with commas, and text.<p>Second   para
    graph<script>x("</p>")</script></div><div class="sidebar">Popular</div></div><section id=comments><p>I disagree, strongly, with all of it.</p></section><footer>c"""
    assert html.main_text(page) == "Title & more\nFirst, with commas, and text.\nSecond para graph"
    assert html.main_text("") == "" and html.main_text("plain") == "plain"


def test_words_in_a_class_never_drop_the_main_text():
    text = "A sentence, long enough, that says something. " * 5
    article = f"<article><div class=article-header><h1>Title</h1></div><p>{text}</p></article>"
    comments = f"<div id=comments><article class=comment><p>{text}</p></article></div>"
    for name in ("has-sidebar", "no-sidebar", "has-header", "nav-open"):
        assert html.main_text(f"<div class={name}>{article}{comments}</div>") == f"Title\n{text.strip()}"
        assert html.main_text(f"<div class='{name}'><p>{text}</p></div><p>Imprint</p>").startswith(text.strip())


def test_a_short_section_beside_the_best_one_is_main_text():
    text = "A sentence, long enough, that says something. " * 3
    links = "<div><p><a href=/a>One, of many</a></p><p><a href=/b>Another, of many</a></p></div>"
    page = f"<body><section>{f'<p>{text}</p>' * 3}</section><section><p>The end, {text}</p></section>{links}</body>"
    assert html.main_text(page).split("\n") == [text.strip()] * 3 + [f"The end, {text.strip()}"]


def test_models_tell_labels_apart_in_texts_they_never_saw(spark):
    # "grobian" stands for an insult; the last letters vary as in misspellings.
    def text(i: int, bad: bool) -> str:
        words = prose(i, 80)
        return " ".join([*words[:40], f"grobian{'abcdefgh'[i % 8]}", *words[40:]] if bad else words)

    rows = [(i, text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    texts, labels = pa.array([t for _, t, _ in rows], pa.large_string()), np.array([y for _, _, y in rows], float)
    weights, constant = toxicity.train(texts[:200], labels[:200])
    assert ((toxicity.probabilities(texts[200:], weights, constant) >= 0.5) == labels[200:]).mean() > 0.95

    shouted = pa.array([t.upper() + "!!" if y else t for _, t, y in rows], pa.large_string())
    machine = quality_model.train(shouted[:200], labels[:200])
    assert ((machine(shouted[200:]) >= 0.5) == labels[200:]).mean() > 0.95
    scored = labelled.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), machine).collect()
    assert all(0 <= r.score <= 1 for r in scored)


def test_empty_tables_give_empty_results(documents):
    none = documents.limit(0)
    for operator in (minhash.mark_duplicates, substrings.remove_repeats, quality_rules.judge, pii.redact):
        assert operator(none).isEmpty()
