"""Encoding, extraction and scanning against plain implementations and exact round trips."""

from __future__ import annotations

import os
import random
import time
from hashlib import sha1
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from firmstat.llm import byte_bpe, license_scan, main_text, rans, token_files, web_packages
from firmstat.llm.byte_bpe import ByteBpe, PieceEncoder, default_rank_file, encode_documents, encode_piece, parse_ranks
from firmstat.llm.pretokens import PATTERN, WordCache

ODD_TEXTS = [None, "", " ", "\n", "a  b", "a\n\n b \t", "x \n y", "it's I'LL", "\x01 a", "naïve 日本語 🙂🙂", "a" * 5000, "tab\tx y"]


@pytest.fixture(scope="module")
def public_encoding():
    with open(default_rank_file(), "rb") as source:
        ranks = parse_ranks(source.read())
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def odd_docs(spark):
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choices("ab \n\t's1.é", k=30)) for _ in range(200)]
    # Made up for the test: random signs, a repeated row, a row without an id and a clashing column.
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "\n", "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_bpe_equals_the_public_library(spark, odd_docs, public_encoding):
    encoded = encode_documents(odd_docs)
    rows = encoded.withColumn("decoded", ByteBpe(spark).decode(F.col("ids"))).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.ids == public_encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_documents(odd_docs.limit(0)).count() == 0


def test_merges_take_the_lowest_rank_first_and_the_leftmost_of_equals():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 300}
    assert encode_piece(b"aaa", ranks) == [2, 0]
    assert encode_piece(b"aaab", ranks) == [2, 3]
    assert encode_piece(b"baab", ranks) == [1, 300]


def test_pieces_encoded_together_equal_those_encoded_alone():
    draw = random.Random(5)
    for _ in range(200):
        # Made-up vocabularies, most of which no training would give: merges may make pairs of lower rank.
        tokens = sorted({b"a", b"b", b"c", *(bytes(draw.choices(b"abc", k=draw.randint(2, 4))) for _ in range(20))})
        draw.shuffle(tokens)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        pieces = [bytes(draw.choices(b"abc", k=draw.randint(1, 25))) for _ in range(30)] + [b"a" * 300]
        together = PieceEncoder(ranks).encode(pieces)
        assert [np.frombuffer(ids, "<i4").tolist() for ids in together] == [encode_piece(piece, ranks) for piece in pieces]
    with pytest.raises(KeyError):
        PieceEncoder({b"a": 0}).encode([b"ax"])


def test_forgetting_words_changes_no_ids(public_encoding):
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("aeinst.,'1", k=draw.randint(1, 6))) for _ in range(50)) for _ in range(100)]
    texts += [text for text in ODD_TEXTS if text is not None] + texts[:20]
    encode = lambda pieces: [np.array(public_encoding.encode_ordinary(piece), "<i4").tobytes() for piece in pieces]
    cache = WordCache(encode, limit=300)
    found = [np.frombuffer(ids, "<i4").tolist() for text in texts for ids in cache.ids([text])]
    assert found == [public_encoding.encode_ordinary(text) for text in texts]


def test_runs_of_white_space_are_cut_alike_after_they_were_seen(public_encoding):
    encode = lambda pieces: [np.array(public_encoding.encode_ordinary(piece), "<i4").tobytes() for piece in pieces]
    cache = WordCache(encode)
    texts = ["a\n\nb", "c\n\n\nd", " \tx\u00a0 y", "naïve, naïve", "naïve naïve."]
    for _ in range(2):
        found = [np.frombuffer(ids, "<i4").tolist() for text in texts for ids in cache.ids([text])]
        assert found == [public_encoding.encode_ordinary(text) for text in texts]


def test_entropy_coding_round_trip():
    draw = np.random.default_rng(1)
    for n in (1, rans.BLOCK_IDS, rans.BLOCK_IDS + 1):
        ids = (draw.zipf(1.4, n) % 50_000).astype(np.int32)
        table = rans.frequency_table(np.bincount(ids))
        assert table.sum() == 1 << rans.SCALE_BITS
        assert (rans.decode_blocks(rans.encode_blocks(ids, table), table)[:n] == ids).all()


def test_token_files_hold_all_documents_in_order(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(token_files.default_tokenizer_file())
    model.encode_special_tokens = True
    manifest = token_files.write_token_files(odd_docs, str(tmp_path), file_ids=500)
    assert manifest.count() > 3
    found = token_files.read_token_digests(manifest, "bigint").orderBy("start").collect()
    expected, start = [], 0
    for row in odd_docs.orderBy("doc_id").collect():
        ids = np.array([*model.encode(row.text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        expected.append((row.doc_id, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted((r.doc_id if "doc_id" in r else r.id, r.n_tokens, r.ids_crc32) for r in found if r.id is not None) == sorted(
        e for e in expected if e[0] is not None
    )
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert found[-1].start + found[-1].n_tokens == start


def test_a_damaged_token_file_is_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words to keep")], "doc_id long, text string")
    path = token_files.write_token_files(docs, str(tmp_path)).first()["path"]
    with open(path, "r+b") as file:
        file.seek(os.path.getsize(path) - 20)
        file.write(b"\0\0\0\0")
    from pyarrow import fs

    with fs.LocalFileSystem().open_input_file(path) as source, pytest.raises(ValueError):
        token_files.TokenFile(source)


def test_archives_keep_equal_pages_once(spark, tmp_path):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/ b\n", page), (7, None, page), (3, "http://c", page), (4, "http://d", None), (5, "e", ""), (6, "f", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in web_packages.read_packages(web_packages.write_packages(pages, str(tmp_path))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 7), 3: ("revisit", 7), 7: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), sha1(payload).hexdigest())


def test_zip64_directories_are_read(tmp_path):
    import zipfile

    from pyarrow import fs

    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as package:
        for i in range(66_000):
            package.writestr(f"m{i}", b"")
        package.writestr("last", b"found")
    with fs.LocalFileSystem().open_input_file(str(path)) as source:
        at, length = web_packages.stored_members(source)["last"]
        assert source.read_at(length, at) == b"found"


def test_main_text_leaves_everything_else_out(spark):
    long = "Running text " * 10
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
    <div class="cookie notice">We use <b>cookies</b></div><article><h1>Title &amp; more</h1><p>One<br>two <b>three</b>
    <div class="ad">Buy</div><p>{long}</p><form><input>Search</form><p>End.</article>
    <section id="comments"><article class="comment">{long * 9}</article></section><aside>{long * 9}</aside><footer>&copy;</footer>"""
    assert main_text.main_text(page) == f"Title & more\n\nOne two three\n\n{long.strip()}\n\nEnd."
    assert main_text.main_text(f"<div id=menu>x</div><div><p>{long}</p><p>Short.</p></div><div class=footer>y") == f"{long.strip()}\n\nShort."
    pages = spark.createDataFrame([(None,), ("",), ("<p",), ("<article>a < b &lt; c</article>",)], "html string")
    assert [r[0] for r in pages.select(main_text.extract_main_text(F.col("html"))).collect()] == ["", "", "", "a < b < c"]


def test_main_text_is_whole_across_gaps_and_nested_articles():
    long, adverts = ("Running text " * 10).strip(), "<div class=ad>Buy</div>" * 3
    assert main_text.main_text(f"<article><p>Start.</p>{adverts}<p>{long}</p></article>") == f"Start.\n\n{long}"
    assert main_text.main_text(f"<main><h1>Title</h1><p>Lead.</p><article><p>{long}</p></article></main>") == f"Title\n\nLead.\n\n{long}"
    assert main_text.main_text(f"<div><p>Start.</p>{adverts}<p>{long}</p></div>{adverts}<div>Other</div>") == f"Start.\n\n{long}"
    assert main_text.main_text("<div><p>Short.</p><p>Page.</p></div>") == "Short.\n\nPage."


def test_surging_text_decides_where_the_main_text_is():
    long, teaser = ("Running text " * 10).strip(), "<article><h2>More</h2><p>Read on.</p></article>"
    assert main_text.main_text(f"{teaser * 30}<div><p>{long}</p><p>End.</p></div>{teaser}") == f"{long}\n\nEnd."
    assert main_text.main_text(f"{teaser}<article><p>{long}</p><p>End.</p></article>{teaser}") == f"{long}\n\nEnd."
    assert main_text.main_text(f"<p>Welcome.</p>{teaser}") == "More\n\nRead on."
    assert main_text.main_text(f"<div class=ad>{long}</div><article><h1>News</h1><p>Brief.</p></article>") == "News\n\nBrief."
    titled = f"<header>Site</header><article><header><h1>Title</h1><nav>Menu</nav></header><p>{long}</p></article>"
    assert main_text.main_text(titled) == f"Title\n\n{long}"


@pytest.mark.parametrize("unclosed", ["<a ", '<a "', "<a '\"", "</ ", "<div>", "<div></span>", '<p class="x>', "<article><div class=ad>"])
def test_time_grows_with_the_page_and_not_faster(unclosed):
    # Made up for the test: long pages of broken markup.
    def seconds(length):
        page = unclosed * (length // len(unclosed)) + "<p>" + "Running text " * 10
        begun = time.process_time()
        assert main_text.main_text(page).startswith("Running text")
        return time.process_time() - begun

    assert seconds(800_000) < 40 * max(seconds(100_000), 0.02)


@pytest.mark.parametrize("name", ["content has-sidebar", "no-comments", "comments-open", "layout sidebar-right", "widget"])
def test_wrappers_of_the_main_text_stay(name):
    long = ("Running text " * 10).strip()
    aside = f"<div class='widget sidebar'>{long[:40]}</div>"
    assert main_text.main_text(f"<div class='{name}'><article><p>{long}</p></article>{aside}</div>") == long
    assert main_text.main_text(f"<main><div class='{name}'><p>{long}</p>{aside}</div></main>") == long
    assert main_text.main_text(f"<form><div class='{name}'><p>{long}</p>{aside}</div></form>") == long


def test_licenses_inside_longer_texts_are_found(spark):
    mit = next(text for name, kind, text in license_scan.TEMPLATES if (name, kind) == ("MIT", "text"))
    prose = "\n\n".join(f"Plain{i} words{i} about{i} the weather{i} and a river{i}." for i in range(40)) + "\n\n"
    paragraphs = mit.replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    # Made up for the test: a licence in its usual paragraphs, a notice within a line, and neither.
    texts = [prose + paragraphs + "\n\n" + prose, "Copyright 2020 Example Authors. Released under the MIT License.", prose + "The license was released."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(docs, license_scan.template_table(spark)).collect()
    assert {(r.id, r.license, r.kind) for r in found} == {(0, "MIT", "text"), (1, "MIT", "notice")}
    assert all(max(r.dice for r in found if r.id == i) == 1 for i in (0, 1))


def test_every_template_matches_itself_best(spark):
    docs = spark.createDataFrame([(i, f"Read this first. {t} Thanks to all.") for i, (_, _, t) in enumerate(license_scan.TEMPLATES)], "doc_id long, text string")
    found = license_scan.scan_licenses(docs, license_scan.template_table(spark)).collect()
    best = {}
    for row in found:
        best[row.id] = max(best.get(row.id, (0, "")), (row.dice, row.license))
    assert [best[i][1] for i in range(len(license_scan.TEMPLATES))] == [name for name, _, _ in license_scan.TEMPLATES]


def test_license_scan_equals_brute_force(spark):
    mit = next(text for name, kind, text in license_scan.TEMPLATES if (name, kind) == ("MIT", "text"))
    texts = [None, "", "Prose.\nreleased under the MIT  license!\nMore prose", mit, mit.replace(". ", ".\n"), mit.replace("Software", "Program"), "Licensed under", "the license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    templates = license_scan.template_table(spark)
    found = {(r.id, r.license, r.kind) for r in license_scan.scan_licenses(docs, templates).collect()}
    assert (2, "MIT", "notice") in found and {(3, "MIT", "text"), (4, "MIT", "text")} <= found
    assert {i for i, *_ in found} <= {2, 3, 4, 5}
    assert license_scan.scan_licenses(docs.limit(0), templates).count() == 0


def test_long_batches_are_decoded_in_slices(monkeypatch):
    monkeypatch.setattr(byte_bpe, "GROUP_CHARS", 100)
    texts = pa.array(["a" * 30, None, "", "é" * 250, *["b" * 10] * 50])
    slices = list(byte_bpe._slices(texts))
    assert pa.concat_arrays(slices).equals(texts)
    assert len(slices) > 5 and max(sum(len(t or "") for t in s.to_pylist()) for s in slices) <= 350
    assert [len(s) for s in byte_bpe._slices(texts[:0])] == [0]
