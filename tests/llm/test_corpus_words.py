"""Collocations and spelling variants against counting by hand, and language identification on texts not learned from."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmstat.llm import collocations, language_id, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _collocations(rows, longest, fewest, top):
    """All phrases counted and scored one by one."""
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        within = {
            p[i : i + size]
            for p, a in candidates.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if a >= f[p[i : i + size]]
        }
        scored = []
        for p in candidates.keys() - within:
            a = candidates[p]
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def phrase_rows():
    draw = random.Random(3)
    words = ["a", "b", "c", "d", "É", "é", "x y", "New", "york", "CITY"]
    rows = []
    for _ in range(150):
        pieces = [" ".join(draw.choices(words, weights=range(10, 0, -1), k=draw.randrange(12))) for _ in range(5)]
        rows.append((draw.choice([". ", "\n", "\t", ";  "]).join(pieces), draw.choice(["en", "fr", None])))
    rows += [("in the City of New York  today", "en")] * 30
    return rows + [(None, "en"), ("", None), (" .. ", "de")]


def test_collocations_equal_counting_by_hand(spark, phrase_rows):
    docs = spark.createDataFrame([(*row, 1, "z") for row in phrase_rows], "body string, tongue string, n int, phrase string")
    got = collocations.collocations(docs, "body", "tongue", longest=5, fewest=8, top=40)
    assert sorted(tuple(r) for r in got.collect()) == _collocations(phrase_rows, 5, 8, 40)
    assert collocations.collocations(docs.limit(0), "body", "tongue").count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_counted(spark, monkeypatch):
    kept, tables = collocations.stored, {}
    monkeypatch.setattr(collocations, "stored", lambda df, name: tables.setdefault(name, kept(df, name)))
    docs = spark.createDataFrame([("a b, b c, c d. d e f g", "en")] * 50 + [("a b c d", "en")] * 3, "text string, lang string")
    found, _ = collocations.frequent_phrases(docs, longest=4, fewest=50)
    expected = {"a": 53, "b": 103, "c": 103, "d": 103, "e": 50, "f": 50, "g": 50, "a b": 53, "b c": 53, "c d": 53}
    expected |= dict.fromkeys(["d e", "e f", "f g", "d e f", "e f g", "d e f g"], 50)
    assert {r.phrase: r.n for r in found.collect()} == expected
    assert {r.phrase for r in tables["phrase-runs"].collect()} == {"", *expected}


def test_split_and_handed_on_subtrees_keep_all_counts(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 5)
    monkeypatch.setattr(collocations, "RUN", 7)
    draw = random.Random(4)
    trie, total, expected = collocations.PhraseTrie(), Counter(), Counter()
    for turn in range(30):
        words = draw.choices([b"a", b"b", b"c", b"d"], k=100)
        trie.add(words, 4)
        expected.update(b" ".join(words[i : i + k]) for k in (2, 3, 4) for i in range(101 - k))
        for run in trie.spill(20 if turn < 29 else 0):
            assert run
            for phrase, n in run:
                total[phrase] += n
    assert total == expected


def test_blocks_hold_every_word_once(phrase_rows, monkeypatch):
    rows = [(text or "", lang or "und") for text, lang in phrase_rows]
    batch = pa.RecordBatch.from_pydict({"text": [t for t, _ in rows], "lang": [lang for _, lang in rows]})
    expected = Counter((lang, w.encode()) for t, lang in rows for w in re.findall("[^ \t.,;:!?\n-\r]+", t.translate(LOWER)))
    for size in (1, 50, 1 << 21):
        monkeypatch.setattr(collocations, "BLOCK", size)
        found, codes = Counter(), {}
        for lang, block in collocations.blocks(batch):
            for start, end, code in zip(block.starts, block.ends, block.codes):
                word = lang, block.text[start:end]
                found[word] += 1
                assert codes.setdefault(word, code) == code
        assert found == expected and len(set(codes.values())) == len(codes)


def _variants(texts, min_length, min_count, ratio):
    """All words compared with all others."""
    counted = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    words = {w: n for w, n in counted.items() if len(w) >= min_length and n >= min_count}

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return sorted(out, key=lambda r: r[0])


def test_spelling_variants_equal_comparing_all_words(spark):
    draw = random.Random(5)
    stems = ["".join(draw.choices("aabcdeéßz", k=draw.randrange(4, 9))) for _ in range(40)]
    words = []
    for stem in stems:
        words += [stem] * draw.choice([2, 40, 400])
        for _ in range(12):
            at = draw.randrange(len(stem))
            words += [stem[:at] + draw.choice(["", "a", "É", "zz"]) + stem[at + draw.randrange(2) :]] * draw.choice([1, 2, 4, 30])
    words += ["aaaaaaaa"] * 3 + ["aaaaaaa"] * 40 + ["b" * 30000] * 2 + ["b" * 29999] * 30
    words += ["chained"] * 400 + ["chaine"] * 40 + ["chain"] * 4
    draw.shuffle(words)
    texts = [" ".join(words[i::50]) for i in range(50)] + [None, "", "1 2 3"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = sorted((tuple(r) for r in spelling.spelling_variants(docs, min_length=4).collect()), key=lambda r: r[0])
    assert got == _variants(texts, 4, 2, 10)
    assert any(r[1] and r[1] != r[2] for r in got)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tongues(spark):
    draw = random.Random(6)
    parts = {"en": ["th", "the", "ing", "ow", "ly"], "de": ["sch", "ung", "ei", "ä", "ch"], "ru": ["про", "ст", "ой", "ы"]}
    rows = []
    for i in range(600):
        lang = draw.choice(list(parts))
        text = " ".join("".join(draw.choices(parts[lang], k=draw.randrange(1, 5))) for _ in range(draw.randrange(3, 60)))
        rows.append((i, text, lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_texts_not_learned_from(spark, tongues):
    test = F.col("doc_id") % 5 == 0
    found = language_id.with_language(tongues.where(test), tongues.where(~test))
    rows = found.select("lang", "language.*").toDF("true_lang", "lang", "score", "bits", "accepted").collect()
    assert sum(r.true_lang == r.lang for r in rows) >= 0.98 * len(rows)
    assert sum(r.accepted for r in rows) >= 0.9 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_defined_language(spark, tongues):
    texts = [None, "", "12 :-)", "\0\U0001f600", "ΑΒΓ δεζηθικλμνξοπρστυφχψω" * 40, "the thing", "the thing", "thing " * 300000]
    rows = spark.createDataFrame([(t, "x", "y") for t in texts], "body string, lang string, language string")
    found = language_id.with_language(rows, tongues, "body")
    assert found.columns == ["body", "lang", "language"]
    got = {r.body: r.language for r in found.collect()}
    assert found.count() == len(texts)
    assert [got[t].lang for t in texts[:4]] == ["und"] * 4 and {got[t].score for t in texts[:4]} == {0.0}
    assert not got[texts[4]].accepted and not got[None].accepted
    assert got["the thing"].lang == got[texts[-1]].lang == "en"
    untaught = language_id.with_language(rows, tongues.limit(0), "body")
    assert {r.language.lang for r in untaught.collect()} == {"und"}
    assert language_id.with_language(rows.limit(0), tongues, "body").count() == 0


def test_chances_of_the_next_character_sum_to_one(tongues):
    rows = tongues.toPandas()
    langs, codes, counts = [], [], []
    for lang, group in rows.groupby("lang"):
        found, n = np.unique(language_id.sequences(list(group.text))[0], return_counts=True)
        langs, codes, counts = langs + [lang] * len(n), codes + [found], counts + [n]
    models = language_id.build_models(np.array(langs, object), np.concatenate(codes), np.concatenate(counts))
    letters = models.codes[0]
    for context in ("the", " th", "зщж"):
        before = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        total = np.exp2(models.log_probabilities(np.uint64(before) | letters)).sum(axis=0)
        # One more character stands for all that were never seen.
        assert np.all((total > 0.9) & (total < 1.0001))
