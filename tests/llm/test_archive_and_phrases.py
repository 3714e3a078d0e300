"""The web archive, the resampling and the phrase operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from martlet.llm import phrases, resampling, warc
from martlet.llm.transducer import Transducer, beginnings, union
from martlet.llm.words import lowered

DATE = "2024-05-01T00:00:00Z"


def test_archive_gives_back_every_record_and_stores_equal_pages_once(spark, tmp_path):
    long, other = "<p>é" + "x" * 1200, "<p>\r\n\r\nWARC/1.0 " + "y" * 1000
    pages = [(1, "http://a/1", long), (5, "http://a/5", long), (None, "u", long), (3, "a\r\nWARC-Type: no", long), (3, None, other), (3, None, other)]
    pages += [(7, "s", "short"), (8, "s", "short"), (9, "s", None), (10, "s", "")]
    rows = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload string")
    path = str(tmp_path / "archive")
    warc.store(rows, path, DATE)
    assert spark.read.parquet(f"{path}/payloads").count() == 4

    def expected(page, html):
        data = (html or "").encode()
        latest = max((p for p, _, h in pages if h == html and p is not None), default=None)
        revisit = len(data) >= 1000 and page != latest
        return (page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", latest if revisit else None, data)

    found = warc.records(spark, path)
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in found.collect()]
    assert sorted(got, key=str) == sorted((expected(p, h) for p, _, h in pages), key=str)

    # The files hold the same headers, and the payloads of all but the revisits.
    warc.write_files(found, str(tmp_path / "files"))
    back = sorted((bytes(r.header), bytes(r.payload)) for r in warc.read_files(spark, str(tmp_path / "files")).collect())
    assert back == sorted((bytes(r.header), b"" if r.record_type == "revisit" else bytes(r.payload)) for r in found.collect())
    assert warc.records(spark, _archive(spark, [], tmp_path)).count() == 0


def _archive(spark, pages, tmp_path):
    path = str(tmp_path / f"archive-{len(pages)}")
    warc.store(spark.createDataFrame(pages, "page_id long, url string, html string"), path, DATE)
    return path


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    path = _archive(spark, [(1, "u", "whole")], tmp_path)
    damaged = spark.read.parquet(f"{path}/payloads").selectExpr("address", "cast('other' as binary) payload")
    damaged.write.parquet(f"{path}-damaged/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{path}-damaged/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc.records(spark, f"{path}-damaged").collect()


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("longest", [1, 2])
def test_weights_and_draws_equal_a_plain_version(spark, longest):
    draw = random.Random(longest)
    common = ["the", "Of", "Ärger", "x1"]
    texts = [" ".join(draw.choice(common) if draw.random() < 0.6 else f"w{draw.randint(0, 300)}é" for _ in range(draw.randint(0, 90))) for _ in range(60)]
    texts += [None, "", ", . !", "a-b_c\x00d 7É", texts[4], "long " * 5000]
    target = ["the x1 the Ärger", "w7é of the", None]

    def features(text):
        words = WORD.findall(lower(text))
        return words + ([f"{a} {b}" for a, b in zip(words, words[1:], strict=False)] if longest == 2 else [])

    def counts(rows):
        return Counter(zlib.crc32(f.encode()) % 500 for text in rows for f in features(text))

    s, t = counts(texts), counts(target)
    size, goal = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (size + 500) / ((s[b] + 1) * (goal + 500)))) for b in range(500)]

    def score(i):
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        return weight[i] + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    weight = [sum(gain[zlib.crc32(f.encode()) % 500] for f in features(text)) for text in texts]
    enough = [i for i, text in enumerate(texts) if len(WORD.findall(lower(text))) >= 20]
    ranks = {i: k + 1 for k, i in enumerate(sorted(enough, key=lambda i: (-score(i), i))[: len(enough) * 30 // 100])}

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weighed = resampling.weigh(docs, spark.createDataFrame([(x,) for x in target], "text string"), longest, 500)
    got = resampling.draw(weighed, 30, "7").collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in got) == [(i, len(features(x)), weight[i], score(i)) for i, x in enumerate(texts)]
    assert {r.doc_id: r.rank for r in got if r["rank"]} == ranks


def test_drawing_from_nothing_gives_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw(resampling.weigh(docs, docs), 10, "7").count() == 0


def test_automata_keep_their_weights_and_share_states():
    draw = random.Random(3)
    parts = [Counter(tuple(draw.choice([b"a", b"b", b"c\x00", b"d"]) for _ in range(draw.randint(1, 4))) for _ in range(200)) for _ in range(3)]
    built = [Transducer.loads(Transducer.build(sorted(p.items())).dumps()) for p in parts]
    assert [dict(t.items()) for t in built] == [dict(p) for p in parts]
    total = sum(parts, Counter())
    together = Transducer.build(union(built))
    assert list(together.items()) == sorted(total.items())
    assert all(together.weight(s) == n for s, n in total.items()) and together.weight((b"e",)) == 0
    ends = Transducer.build([((x, b"of", b"the"), 1) for x in (b"a", b"b", b"c")])
    assert len(ends.states) == 4
    sums = dict(beginnings(sorted(total.items()), 5, 1))
    plain = Counter()
    for s, n in total.items():
        for size in range(1, len(s) + 1):
            plain[s[:size]] += n
    assert sums == {s: n for s, n in plain.items() if n >= 5}


def plain_collocations(rows, least, most):
    n, f = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                f.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    phrases_of = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    found = []
    for (lang, words), a in phrases_of.items():
        covers = lambda w: any(w[i : i + len(words)] == words for i in range(len(w) - len(words) + 1))
        if any(m == lang and len(w) > len(words) and b >= a and covers(w) for (m, w), b in phrases_of.items()):
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, " ".join(words), a, f[lang, words[:k]], f[lang, words[k:]], n[lang], score))
    out = []
    for lang in n:
        ranked = sorted((x for x in found if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))[:most]
        out += [(lang, i + 1, *x[1:]) for i, x in enumerate(ranked)]
    return sorted(out)


def test_collocations_equal_a_plain_version(spark, monkeypatch):
    draw = random.Random(8)
    common = ["of", "The", "and", "in", "é", "a\x01", "new york city", "as well as", "New York"]
    make = lambda n: "".join(draw.choice(common) + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(n))
    rows = [(make(draw.randint(0, 60)), draw.choice(["en", "de", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), (" . ", "xx"), (make(4000), "en"), *[rows[0]] * 9]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    monkeypatch.setattr(phrases, "RANGE_WORDS", 2000)
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=8, most=40).collect())
    assert got == plain_collocations(rows, 8, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_a_few_texts_are_lowered_without_the_rest_of_their_buffer():
    texts = pa.array(["x" * 5000, "Ab", "ÉD", "y" * 5000], pa.large_string())
    part = lowered(texts[1:3])
    assert part.to_pylist() == ["ab", "Éd"]
    assert part.buffers()[2].size == 5
    assert lowered(texts[:0]).to_pylist() == []
