"""Operators that judge or transform one text at a time, against plain versions and known texts."""

import gzip
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import byte_bpe, language, main_text, repetition, web_archive
from millrace.llm.pretokenize import piece_starts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the tests: odd white space, contractions, other scripts, long runs, nothing at all.
ODD_TEXTS = [None, "", " ", "\n\n  x", "it's we'll 'tis ''s", "déjà vu 中文 12 34", "a b c", "x" * 3000, "ab " * 2000,
             "it's it's it's", "\x00\x1f", "🙂🙂 ok", "  leading", "trailing  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def odd(spark):
    # the columns clash with names that the operators add
    rows = [(i, text, "mine", 7) for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS[:3]])]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_words int")


def test_pieces_follow_the_split_pattern():
    import regex
    rng = random.Random(5)
    texts = ["".join(rng.choice("abst'  \n\t12.,'relvmdé中") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    joined, starts, first = piece_starts(texts)
    for k, text in enumerate(texts):
        own = [joined[starts[i]:starts[i + 1]] for i in range(first[k], first[k + 1] - 1)]
        assert own == regex.findall(PATTERN, text)


def test_encoding_equals_the_library_and_decodes(odd):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(odd, byte_bpe.default_ranks())
    rows = byte_bpe.decode_ids(encoded, byte_bpe.default_ranks()).collect()
    assert len(rows) == odd.count()
    bpe = byte_bpe.ByteBpe(ranks)
    for row in rows:
        text = row.text or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        import numpy as np
        span = bpe.decode_span(np.array(row.token_ids, int), np.array(row.byte_ends, int), 2, 9)
        assert span == text.encode()[2:9]


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(inside)]


def test_repetition_measures_equal_a_plain_count(odd):
    rows = repetition.judge_repetition(odd).collect()
    assert len(rows) == odd.count()
    for row in rows:
        assert [row[name] for name in repetition.COUNTS] == _plain_counts(row.text or "")


def test_quality_rules_keep_prose_and_reject_noise(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(200))
    texts = {"prose": prose, "footer": prose + "\nall rights reserved" * 2, "symbols": prose.replace(" ", " | "),
             "loop": "buy this now today " * 60, "short": "too few words"}
    rows = repetition.judge_repetition(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert {row.name for row in rows if row.kept} == {"prose", "footer"}


def test_repeated_passages_are_rejected(spark):
    # made-up words; three tenths of the second text are one passage said twice
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(7)) for _ in range(200)]
    texts = {"prose": words, "repeated": words[:170] + words[:30]}
    rows = {name: " ".join(own) for name, own in texts.items()}
    found = {row.name: row for row in repetition.judge_repetition(spark.createDataFrame(list(rows.items()), "name string, text string")).collect()}
    assert found["prose"].kept and not found["repeated"].kept and not found["repeated"].base_failed


def test_documents_in_unlearned_scripts_are_dropped(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    # made up for the test: everyday sentences in scripts that no labelled document uses
    foreign = ["Сегодня утром мы долго гуляли по старому городу и пили горячий чай у реки", "今天早上我们在老城里散步然后在河边喝了热茶",
               "مشينا هذا الصباح طويلا في المدينة القديمة وشربنا الشاي قرب النهر", "Σήμερα το πρωί περπατήσαμε πολύ στην παλιά πόλη και ήπιαμε ζεστό τσάι",
               "הבוקר טיילנו זמן רב בעיר העתיקה ושתינו תה חם ליד הנהר", "आज सुबह हम पुराने शहर में देर तक घूमे और नदी के किनारे गर्म चाय पी",
               "오늘 아침 우리는 오래된 도시를 오래 걷고 강가에서 뜨거운 차를 마셨다", "เช้านี้เราเดินเล่นในเมืองเก่าและดื่มชาร้อนริมแม่น้ำ"]
    rows = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(foreign)], documents.schema)
    kept = corpus_pipeline.keep_known_languages(spark, documents.union(rows), sf001)
    assert [row.text for row in kept.where("doc_id < 0").collect()] == []
    assert kept.count() > 0.98 * documents.count()


def test_language_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = language.held_out(F.col("doc_id"), 4, 2)
    model = language.train_languages(documents.where(~held_out), per_language=100, landmarks=100)
    rows = language.identify_language(documents.where(held_out & F.col("lang").isNotNull()), model).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row.lang_score <= 1 for row in rows)


def test_language_of_texts_without_letters_or_training(spark, odd):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "x", None)],
                                     "doc_id long, text string, lang string")
    found = {row.text: row for row in language.identify_language(odd, language.train_languages(labelled)).collect()}
    assert found[None].lang_pred == found[" "].lang_pred == language.UNKNOWN and found[""].lang_score == 0
    assert found["  leading"].lang_pred in ("en", "de")
    nothing = language.train_languages(labelled.limit(0))
    assert {row.lang_pred for row in language.identify_language(odd, nothing).collect()} == {language.UNKNOWN}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=/a>News</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice">We use cookies on this site</div>
<article><h1>A &amp; B</h1><p>First   paragraph with <b>bo</b>ld words<br>and a break.<p>x &lt; y, é&eacute;.
<script>var t="</p>";</script><form><p>Your name</form><section id="comments"><p>I liked this article very much indeed</p></section>
</article><aside><p>Other things that you may like to read today</aside><footer>(c) T</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = [(1, PAGE), (2, None), (3, ""), (4, "<div"), (5, "plain words only"), (1, PAGE), (6, "<article><p>" + "long text " * 20_000)]
    df = spark.createDataFrame([(*page, "old") for page in pages], "page_id long, html string, text string")
    rows = [(row.page_id, row.text) for row in main_text.extract_main_text(df).collect()]
    main = "A & B\n\nFirst paragraph with bold words and a break.\n\nx < y, éé."
    assert sorted(rows, key=lambda row: row[0]) == [(1, main), (1, main), (2, ""), (3, ""), (4, "<div"), (5, "plain words only"),
                                                    (6, ("long text " * 20_000).strip())]


def test_article_inside_wrappers_named_after_furniture():
    text = "<p>The first paragraph of the article is long enough to be read.<p>The second one is as long as the first, or longer."
    main = "The first paragraph of the article is long enough to be read.\n\nThe second one is as long as the first, or longer."
    side = "<div class='sidebar'><p>Other things that you may like to read today</div>"
    foreign = "<div class='comment-list'><article><p>I liked this article very much indeed</article></div>"
    pages = [f"<div class='layout has-sidebar'><article>{text}</article>{side}</div>", f"<div id=no-sidebar>{text}</div>{side}",
             f"<div class='page-header-fixed'><main>{text}</main>{side}{foreign}</div>", f"<form id=page><article>{text}{foreign}</article></form>{foreign}",
             f"<div class='site-footer'><p>All rights are reserved by the owner of the site</div><article>{text}</article>"]
    assert main_text.main_texts(pages) == [main] * len(pages)


LONG = "These words belong to a text that somebody wrote to be read from its first line to the last one."


@pytest.mark.parametrize("page, main", [
    ('<article><p>A</p><svg class="i"/><p>B</p></article>', "A\n\nB"),
    ("<article><p>A</p><button/><p>B</p><button>Buy<div>now</div></button></article>", "A\n\nB"),
    ("<article><p>A</p><video src=x><p>B</p></article>", "A\n\nB"),
    ("<article><p>A</p><script src=x /><p>B</p><script>if (a < b) '<p>C</p>'</script></article>", "A\n\nB"),
    (f"<article><div class='entry-header'><h1>Title</h1></div><p>{LONG}</p></article>", f"Title\n\n{LONG}"),
    (f"<article><p>{LONG}</p><p class='comment-on-law'>{LONG}</p></article>", f"{LONG}\n\n{LONG}"),
    (f"<body><div id='social-policy'><h1>Policy</h1><p>{LONG}</p></div>", f"Policy\n\n{LONG}"),
    (f"<div class=x>Get more news today</div><article><p>{LONG}</p></article><div>All rights are ours</div>", LONG),
    (f"<article><p>{LONG}</p></article><div class='comment-list'><p>{LONG}</p></div>", LONG)])
def test_pages_of_many_layouts(page, main):
    assert main_text.main_texts([page]) == [main]


def test_words_and_links_decide():
    """The same page without any named element: only the number of words and links tell its parts apart."""
    menu = "".join(f"<div><a href=/{i}>Part {i}</a></div>" for i in range(4))
    assert main_text.main_texts([f"{menu}<div>{LONG}</div><div>{LONG}</div>{menu}"]) == [f"{LONG}\n\n{LONG}"]
    linked = f"<div><a href=/>{LONG}</a></div>"
    assert main_text.main_texts([f"{menu}{linked}{linked}{menu}"]) == [""]
    # inside furniture, only a long block among long ones counts
    assert main_text.main_texts([f"<div class=widget><p>{LONG}</p></div>"]) == [""]
    assert LONG * 9 in main_text.main_texts([f"<div class=widget><p>{LONG * 9}</p><p>{LONG * 9}</p></div>"])[0]


def test_tree_beats_the_furniture_flag_on_pages_left_out():
    """Trained on half of the labelled pages, the tree is right more often on the other half than names alone."""
    rows, labels = main_text.labelled_pages()
    pages = np.cumsum((rows[:, 2] == 0) & (rows[:, 3] == 0))  # the first block of a page has none before it
    train = pages % 2 == 0
    tree = main_text.grow_tree(rows[train], labels[train])
    right = ((tree.predict(rows[~train]) > 0.5) == labels[~train]).mean()
    names = ((rows[~train][:, main_text.FEATURES.index("in_furniture")] == 0) == labels[~train]).mean()
    assert right > 0.85 and right > names


def test_archive_derivatives_refer_to_their_source(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Own: a\r\n\r\n<p>caf\xe9</p><p>two"
    source = web_archive.build_record("response", "urn:uuid:1", [("WARC-Target-URI", "http://a.example/"), ("WARC-Date", "2026-01-01T00:00:00Z")],
                                      "application/http; msgtype=response", http)
    image = source.replace(b"text/html; charset=latin-1", b"image/png")
    rows = [(source,), (None,), (b"",), (b"no record",), (source.replace(b"WARC-Type: response", b"WARC-Type: request"),), (image,)]
    found = web_archive.build_derivatives(spark.createDataFrame(rows, "record binary"))
    records = found.collect()
    assert sorted(row.record_type for row in records) == ["conversion", "metadata", "metadata"]
    for row in records:
        headers, block = web_archive.split_record(bytes(row.record))
        assert row.refers_to == "urn:uuid:1" and web_archive.field(headers, "WARC-Refers-To") == "<urn:uuid:1>"
        assert row.block_digest == web_archive.digest(block) and row.http_status == 200 and row.target_uri == "http://a.example/"
        if row.record_type == "conversion":
            assert block.decode() == "café\ntwo"
        else:
            assert b"http-header-x-own: a" in block
    names = web_archive.write_archive(found, str(tmp_path / "out"))
    written = b"".join(gzip.decompress((tmp_path / "out" / name).read_bytes()) for name in names)
    assert sorted(written.split(b"WARC/1.1")) == sorted(b"".join(bytes(row.record) for row in records).split(b"WARC/1.1"))


@pytest.mark.parametrize("coding, pack, text", [
    ("gzip", gzip.compress, "café"), ("x-gzip", lambda body: gzip.compress(body[:3]) + gzip.compress(body[3:]), "café"),
    ("deflate", zlib.compress, "café"), ("deflate", lambda body: zlib.compress(body)[2:-4], "café"),
    ("gzip", lambda body: body, "café"), ("identity", lambda body: body, "café"), ("deflate, gzip", lambda body: gzip.compress(zlib.compress(body)), "café"),
    ("br", lambda body: b"\x8b\x01\x80" + body, None), ("gzip", lambda body: b"\xff\x00" + body, None), ("gzip", lambda body: b"", "")])
def test_payload_codings(coding, pack, text):
    assert web_archive.payload_text([("Content-Encoding", coding), ("Content-Type", "text/plain")], pack("café".encode())) == text
