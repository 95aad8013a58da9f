"""Main texts, web archives and benchmark items."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import random
import re
import zipfile
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from monthcast.llm.decontamination import find_benchmark_items
from monthcast.llm.page_text import content_side, extract_text, learn_name_costs, main_text
from monthcast.llm.web_archives import UNPACK_BYTES, _records, page_record_id, read_archives, record_ranges, stored_members, write_archives

#: A made-up page with every kind of boilerplate around and within its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><a href=/>Site</a><ul class=menu><li><a href=a>Home</a><li><a href=b>About</a></ul></header>
<div class="cookie-notice">We use cookies. <button>OK</button></div>
<div id=wrap><div id=content><h1>A &amp; title</h1><p>First paragraph with &eacute; and <b>bold</b>text,
  long enough to be read as prose by anyone.<p>Short.<div class="ad">Buy now!</div>
<p title="a > b">Second&nbsp;  paragraph goes on for a while, with commas, and ends here.<!-- no --></p>
<ul><li>One thing<li>Another <a href=x>thing</a></ul></div>
<aside><h3>Related</h3><a href=1>Other story</a></aside>
<section id="comments"><h2>Comments</h2><div><p>I think that this is a very good article and I learned much from it.</p></div></section></div>
<form><label>Email</label><input><textarea>text</textarea></form><footer>&copy; 2024 Site</footer></body></html>"""


def test_main_text_leaves_out_boilerplate():
    assert main_text(PAGE).split("\n") == [
        "A & title",
        "First paragraph with é and boldtext, long enough to be read as prose by anyone.",
        "Short.",
        "Second paragraph goes on for a while, with commas, and ends here.",
        "One thing",
        "Another thing",
    ]


@pytest.mark.parametrize("html", [None, "", " ", "<", "<p", "<script>x", "<!-- x", "</p></p>", "<nav><a href=x>Menu</a></nav>"])
def test_pages_without_content(html):
    assert main_text(html) in ("", "<", "<p")


@pytest.mark.parametrize(
    "before",
    [
        "<div class=search><input list=a><datalist id=a><option value=a><option value=b></datalist></div>",
        '<div><svg class="icon" /></div>',
        "<div><svg><path d=x></div>",
        "<div><button>Go</div>",
        "<select><option>One<option>Two</select>",
        "<iframe src='x' />",
        "<noscript><p>Please turn on scripts to read this page, or use another browser.</p></noscript>",
    ],
)
@pytest.mark.parametrize("after", ["", "<div><svg><title>Icon</title><path/></svg><button>Top</button><select><option>x</option></select></div>"])
def test_text_after_silent_elements_is_kept(before, after):
    text = "The first paragraph of an article, long enough to be read as prose by anyone."
    assert main_text(f"<body>{before}<article><p>{text}</p><p>{text}</p></article>{after}</body>") == f"{text}\n{text}"


def test_silent_elements_within_a_sentence():
    formula = "<math><semantics><mrow><mi>a</mi><mspace/><mo>=</mo><mn>2</mn></mrow><annotation>a = 2</annotation></semantics></math>"
    html = f"<article><p>Let {formula} hold, <button><div>Copy</div></button>then choose <select><option>A<option>B</select>one of them.</p></article>"
    assert main_text(html) == "Let a=2 hold, then choose one of them."


def test_extract_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "u"), (1, PAGE, "u"), (2, None, None)], "page_id long, html string, body string")
    rows = extract_text(pages).collect()
    assert [(r["page_id"], r["body"], r["text"] == main_text(PAGE)) for r in rows] == [(1, "u", True), (1, "u", True), (2, None, False)]
    assert extract_text(pages.limit(0)).collect() == []
    assert main_text("<p>" + "word " * 200_000 + "</p>").count("word") == 200_000


def test_names_of_boilerplate_are_learned_from_what_hosts_repeat(spark):
    """Made-up German hosts: the text in ``seitenleiste`` comes back on each page, that in ``beitrag`` does not."""
    draw = random.Random(4)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(n))

    def page(aside, number):
        parts = f'<div class="beitrag nr{number}"><p>{prose(30)}</p><p>{prose(30)}</p></div>'
        return f'<body class=seite><div id=huelle>{parts}<div class="seitenleiste"><p>{aside}</p></div></div></body>'

    rows = []
    for host in range(25):
        aside = prose(15)
        rows += [(f"https://H{host}.example/{i}", page(aside, i)) for i in range(3)]
    # One page each, copies of one page, and pages without address or text tell nothing.
    rows += [(f"http://single{i}.example", '<div class="einzeln"><p>a b c</p></div>') for i in range(25)]
    rows += [(f"http://copies{i}.example/{k}", '<div class="kopie"><p>a b c</p></div>') for i in range(25) for k in "ab"]
    rows += [(None, rows[0][1]), ("no address", rows[0][1]), ("http://a.example", None), ("http://[", "")]
    pages = spark.createDataFrame(rows, "url string, html string")
    learned = learn_name_costs(pages.repartition(5))
    assert learned == {"seitenleiste": pytest.approx(math.log(1 / 26))}
    text = rows[0][1]
    aside = re.search("seitenleiste\"><p>(.*?)</p>", text)[1]
    assert aside in main_text(text)
    found = extract_text(pages.limit(1), learned=learned).collect()[0]["text"]
    assert found == "\n".join(re.findall("<p>(.*?)</p>", text)[:2])
    assert learn_name_costs(pages, most_names=0) == learn_name_costs(pages.limit(0)) == learn_name_costs(pages, min_hosts=26) == {}


def test_cut_is_minimal():
    draw = random.Random(8)
    for _ in range(60):
        n = draw.randrange(1, 9)
        preferences = [draw.uniform(-3, 3) for _ in range(n)]
        edges = {(a, b): draw.uniform(0, 2) for b in range(n) for a in range(b) if draw.random() < 0.5}

        def cost(sides, preferences=preferences, edges=edges):
            against = sum(abs(p) for p, side in zip(preferences, sides, strict=True) if side != (p > 0))
            return against + sum(c for (a, b), c in edges.items() if sides[a] != sides[b])

        assert cost(content_side(preferences, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


def test_archives_round_trip(spark, out_dir):
    long, other = "<p>é</p>" * 200, "<p>b</p>" * 200
    rows = [(1, "http://a.example/x y\r\n", long), (2, None, long), (3, "http://b.example/", long), (4, "u", None)]
    rows += [(5, "u", "short"), (6, "u", "short"), (7, "u", other), (7, "u", other)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    archives = write_archives(pages.repartition(3), out_dir)
    assert sum(r["records"] for r in archives.collect()) == len(rows)
    found = {r["record_id"]: r for r in read_archives(archives).collect()}
    for i, _, html in rows:
        row, payload = found[page_record_id(i)], (html or "").encode()
        revisit = i in (1, 2)
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == (page_record_id(3) if revisit else None)
        assert (row["payload_digest"], row["payload_bytes"]) == (hashlib.sha1(payload).hexdigest(), len(payload))
        assert row["payload"] == (None if revisit else payload)
        assert row["intact"] is (None if revisit else True)
    assert read_archives(write_archives(pages.limit(0), out_dir)).collect() == []


ADDRESSES = [
    "http://[abc/x", "http://a]b/", "http://[::1]/", "//", "", " ", "http://a b/\tc", "\x00\x1f", "http://例え.テスト/ü?q=é#ñ",
    "mailto:someone", "http://a:port/", "%zz", "x" * 5000,
]


def test_adjacent_members_unpack_one_by_one():
    draw = random.Random(2)
    records = [draw.randbytes(n) for n in (0, 1, UNPACK_BYTES - 23, UNPACK_BYTES, 3, 5 * UNPACK_BYTES + 7, 0, 2)]
    packed = [gzip.compress(record) for record in records]
    assert list(_records(b"".join(packed))) == records
    assert list(_records(b"".join(packed[::-1]))) == records[::-1]
    assert list(_records(b"")) == []


def test_archives_take_any_address(spark, out_dir):
    """Made-up addresses that no browser would accept."""
    pages = spark.createDataFrame([(i, url, f"<p>{i}</p>") for i, url in enumerate(ADDRESSES)], "page_id long, url string, html string")
    read = {r["record_id"]: r["payload"] for r in read_archives(write_archives(pages.repartition(2), out_dir)).collect()}
    assert read == {page_record_id(i): f"<p>{i}</p>".encode() for i in range(len(ADDRESSES))}


def test_zip64_directory(monkeypatch):
    """A package whose sizes and places are all given as 64-bit numbers is read the same."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    held = io.BytesIO()
    line = '{}) 2024 {{"url": "u", "offset": "{}", "length": "{}", "filename": "data.warc.gz"}}\n'
    with zipfile.ZipFile(held, "w") as package:
        package.writestr("note.txt", "x" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("archive/data.warc.gz", "0123456789" * 3)
        package.writestr("indexes/index.cdxj", line.format("b", 10, 5) + line.format("a", 0, 10) + line.format("c", 20, 10))
    file = pa.PythonFile(io.BytesIO(held.getvalue()), "r")
    assert [m.name for m in stored_members(file)] == ["archive/data.warc.gz", "indexes/index.cdxj"]
    assert [file.read_at(size, at) for at, size in record_ranges(file)] == [b"012345678901234", b"0123456789"]
    with pytest.raises(ValueError, match="ZIP"):
        stored_members(pa.PythonFile(io.BytesIO(b"no archive"), "r"))


QUESTION = "If {} has {} apples and gives {} {} kg of them, how many apples does {} have left? Explain."


def test_reparameterised_items_are_found(spark):
    benchmark = spark.createDataFrame(
        [(1, QUESTION.format("Anna", 12, "Bob", 5, "Anna")), (2, None), (3, "too short")], "item_id long, text string"
    )
    other = "Words before. " + QUESTION.format("Peter", 99, "Mary", "3.5", "Peter").upper().replace("PETER", "Peter").replace("MARY", "Mary")
    docs = spark.createDataFrame(
        [
            (1, QUESTION.format("Anna", 12, "Bob", 5, "Anna")),
            (2, other),
            # The last name no longer stands for the first one.
            (3, QUESTION.format("Peter", 99, "Mary", 3, "Mary")),
            (4, "If Anna has no idea of how many apples Bob owns, she may ask him."),
            (5, None),
            (None, "- " + QUESTION.format("Anna", 12, "Bob", 5, "Anna")),
            (7, "12 13 14 15 16 17 18 19 20 21 22 23"),
        ],
        "doc_id long, text string",
    )
    found = {(r["doc_id"], r["item_id"]): r["exact"] for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(1, 1): True, (2, 1): False, (None, 1): True}
    assert find_benchmark_items(docs, benchmark.limit(0)).collect() == []
    assert find_benchmark_items(docs.limit(0), benchmark).collect() == []


def test_the_nearest_of_like_items_is_named(spark):
    """Made-up questions that differ in their numbers and names only."""
    question = "A shop in {} sells {} boxes with {} pens each, so how many pens does the owner sell in a normal week?"
    filled = [("Leeds", 3, 12), ("York", 7, 20), ("Derby", 5, 40)]
    items = [(i, question.format(*slots)) for i, slots in enumerate(filled)]
    texts = [(10, "Try this. " + items[1][1]), (11, question.format("Derby", 5, 41)), (12, question.format("Bath", 8, 90))]
    found = find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"], r["exact"]) for r in found.collect()} == {(10, 1, True), (11, 2, False), (12, 0, False)}


def test_every_item_of_a_template_is_found(spark, monkeypatch):
    """Made-up questions from one template, two of them in one text and one under two ids."""
    question = "A shop in {} sells {} boxes with {} pens each, so how many pens does the owner sell in a normal week?"
    filled = [("Leeds", 3, 12), ("York", 7, 20), ("Derby", 5, 40), ("York", 7, 20)]
    items = spark.createDataFrame([(i, question.format(*slots)) for i, slots in enumerate(filled)], "item_id long, text string")
    texts = [(10, f"{question.format(*filled[0])} And then. {question.format(*filled[2])}"), (11, question.format(*filled[1]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for size in (1 << 20, 100):
        monkeypatch.setattr("monthcast.llm.decontamination.BLOCK_BYTES", size)
        found = {(r["doc_id"], r["item_id"], r["exact"]) for r in find_benchmark_items(docs, items).collect()}
        assert found == {(10, 0, True), (10, 2, True), (11, 1, True), (11, 3, True)}


def test_short_items_and_items_of_numbers_are_found_unchanged(spark):
    """Made-up questions with too few words for a template."""
    items = [(1, "What is 12 + 7 - 3 * 4 + 18 / 6 - 2 + 9?"), (2, "What is 15 + 7 - 3 * 4 + 18 / 6 - 2 + 1?"), (3, "Who wrote Hamlet?")]
    texts = [(i, f"Now answer this: {text} Take your time.") for i, text in items]
    texts += [(4, "What is 31 + 8 - 5 * 2 + 11 / 7 - 4 + 6?"), (5, "Who wrote Macbeth?"), (6, f"{items[1][1]} {items[0][1]}")]
    found = find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    expected = {(1, 1), (2, 2), (3, 3), (6, 1), (6, 2)}
    assert {(r["doc_id"], r["item_id"], r["exact"]) for r in found.collect()} == {(*pair, True) for pair in expected}


def test_benchmark_blocks_give_the_same_items(spark, monkeypatch):
    draw = random.Random(9)
    items = [(i, " ".join("".join(draw.choices("abcdef", k=4)) for _ in range(20))) for i in range(30)]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in items], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr("monthcast.llm.decontamination.BLOCK_BYTES", 1000)
    assert {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs, benchmark).collect()} == {(i, i) for i in range(30)}


def test_a_passage_of_many_items_is_no_evidence(spark):
    """Made-up items with one opening; a text with the opening alone holds none of them."""
    draw = random.Random(4)
    opening = "read the passage below with care and then choose the one answer that"
    items = [(i, f"{opening} {' '.join(''.join(draw.choices('abcdefgh', k=5)) for _ in range(12))}") for i in range(2000)]
    texts = [(1, f"as they say {opening} you like best"), (2, f"so {items[77][1]} it said"), (3, f"{items[5][1]} {items[6][1]}")]
    benchmark = spark.createDataFrame([*items, (3000, opening)], "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(texts, "doc_id long, text string"), benchmark.where("item_id < 3000"))
    assert {(r["doc_id"], r["item_id"], r["matched_words"]) for r in found.collect()} == {(2, 77, 25), (3, 5, 25), (3, 6, 25)}
    # An item that consists of the opening has nothing else to be found by.
    found = find_benchmark_items(spark.createDataFrame(texts[:1], "doc_id long, text string"), benchmark)
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 3000)]


def test_unchanged_items_match_brute_force(spark):
    """Texts of few different words, so that items share many passages."""
    draw = random.Random(6)
    window, common = 3, 2
    items = [(i, " ".join(draw.choices("abcde", k=draw.randrange(3, 14)))) for i in range(40)]
    docs = [(i, " ".join(draw.choices("abcde", k=draw.randrange(40)))) for i in range(60)]

    def windows(words):
        return [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]

    holders = Counter(w for text in {text for _, text in items} for w in set(windows(text.split())))
    expected = set()
    for item, text in items:
        words = text.split()
        own = {w for w in windows(words) if holders[w] <= common} or set(windows(words))
        evidence = {k + j for k, w in enumerate(windows(words)) if w in own for j in range(window)}
        for doc, held in docs:
            there, matched = held.split(), set()
            for shift in range(-len(words), len(there)):
                same = [0 <= k + shift < len(there) and there[k + shift] == w for k, w in enumerate(words)]
                for k, w in enumerate(windows(words)):
                    if w in own and all(same[k : k + window]):
                        start, end = k, k + window
                        while start and same[start - 1]:
                            start -= 1
                        while end < len(words) and same[end]:
                            end += 1
                        matched |= set(range(start, end))
            if len(matched & evidence) >= 0.5 * len(evidence):
                expected.add((doc, item, len(matched)))
    found = find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
        spark.createDataFrame(items, "item_id long, text string"),
        window=window,
        common=common,
    )
    assert len(expected) > 100
    assert {(r["doc_id"], r["item_id"], r["matched_words"]) for r in found.collect()} == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<b>" * 100_000 + "<p>some text here</p>" * 1000, "\n".join(["some text here"] * 1000)),
        ("<p>first text here</p>" + '<p title="a' * 100_000, None),
        ("<p>first text here</p>" + '<i ">" ' * 100_000, None),
        ("<i>" * 50_000 + "</u>x" * 50_000, "x" * 50_000),
        ("<div>" * 50_000 + "<x/>y" * 50_000, "y" * 50_000),
    ],
    ids=["unclosed tags", "open quotes", "signs in quotes", "stray end tags", "self-closed tags"],
)
def test_badly_formed_pages_take_seconds(html, text):
    """Made-up pages on which looking around from each tag again would take hours."""
    found = main_text(html)
    assert found == text if text else found.startswith("first text here")
