"""Passages, lines and near duplicates against brute force over small made-up collections."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from monthcast.llm.components import connected_components
from monthcast.llm.line_runs import remove_repeated_runs
from monthcast.llm.passages import level_lengths, remove_repeated_passages
from monthcast.llm.simhash import close_pairs, group_near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def collection(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Made-up texts: random words with shared passages, copies, blanks, one very long text and a null."""
    draw = random.Random(seed)
    vocabulary = ["a", "of", "it", "straße", "naïve", "x-1", "THE", "the", "日本", "end."]
    shared = [" ".join(draw.choices(vocabulary, k=40)) for _ in range(3)]
    texts = []
    for _ in range(40):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randrange(30))) for _ in range(3)]
        parts.insert(draw.randrange(3), draw.choice(shared)[draw.randrange(50) :])
        texts.append(draw.choice([" ", "\n", "\t \x0b"]).join(parts))
    texts += [texts[3], texts[3], None, "", " \n ", "one", " ".join(draw.choices(vocabulary, k=20_000))]
    ids: list[int | None] = list(range(len(texts)))
    draw.shuffle(ids)
    return [*zip(ids, texts, strict=True), (None, texts[3]), (ids[3], texts[3])]


@pytest.fixture(scope="module")
def texts(spark):
    # The extra columns bear names that the operators use themselves.
    rows = [(i, t, 1, "x") for i, t in collection()]
    return spark.createDataFrame(rows, "doc_id long, text string, rid int, key string")


def without_repeats(rows, window):
    first: dict[tuple, float] = {}
    order = [(float("inf") if i is None else i, i, WORDS.findall(t or "")) for i, t in rows]
    for rank, _, words in order:
        for k in range(len(words) - window + 1):
            part = tuple(words[k : k + window])
            first[part] = min(first.get(part, float("inf")), rank)
    out = []
    for rank, i, words in order:
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < rank:
                gone[k : k + window] = [True] * window
        out.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("window", [5, 13, 30])
def test_passages_match_brute_force(texts, window):
    got = [tuple(r) for r in remove_repeated_passages(texts, window=window).collect()]
    assert sorted(got, key=str) == sorted(without_repeats(collection(), window), key=str)


def test_levels_double_up_to_the_window():
    assert level_lengths(13) == [7, 13]
    assert level_lengths(50) == [7, 13, 25, 50]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).collect() == []
    assert remove_repeated_runs(empty).collect() == []
    assert group_near_duplicates(empty).collect() == []


def fingerprint(text: str, width: int = 3) -> int:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    base = [draw.choices("abcdefghijkl", k=400) for _ in range(4)]
    rows = []
    for i in range(120):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = "other"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (None, "one two"), (203, "ONE two"), (203, "ONE two")]
    prints = [(i, fingerprint(t or "")) for i, t in rows]
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    def rank(i):
        return float("inf") if i is None else i

    for a, p in prints:
        for b, q in prints:
            if (p ^ q).bit_count() <= 2:
                low, high = sorted((find(a), find(b)), key=rank)
                root[high] = low
    expected = [(i, p - (1 << 64) * (p >> 63), find(i)) for i, p in prints]
    got = [tuple(r) for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len({c for _, _, c in got}) > 3


def test_large_group_gets_few_links(spark):
    """All 2,081 values within two bits of one fingerprint are linked without forming all pairs."""
    values = {0, *(1 << a for a in range(64)), *(1 << a | 1 << b for a in range(64) for b in range(a))}
    prints = spark.createDataFrame([(v - (1 << 64) * (v >> 63),) for v in values], "fp long")
    links = close_pairs(prints)
    assert links.count() <= 65 * len(values)
    assert connected_components(links).select("root").distinct().count() == 1
    with pytest.raises(ValueError, match="max_distance"):
        close_pairs(prints, 3)


@pytest.mark.parametrize("crowd", [1, 5, 10_000])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_close_fingerprints_match_brute_force(spark, crowd, distance):
    """However many fingerprints share a segment's value, the same ones end up together."""
    draw = random.Random(8)
    values = set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(draw.choice([3, 40])):
            values.add(value)
            value ^= 1 << draw.randrange(64)
            # Half of these differ from the last one in two bits, or in their second half entirely.
            value ^= draw.choice([0, 1 << draw.randrange(64), draw.getrandbits(32)])
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    links = {(min(r), max(r)) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), distance, crowd).collect()}
    assert links <= near
    assert _groups(links) == _groups(near)


def _groups(pairs):
    member = {}
    for a, b in pairs:
        merged = member.get(a, {a}) | member.get(b, {b})
        member |= dict.fromkeys(merged, merged)
    return {frozenset(group) for group in member.values()}


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id * 7 % 300 AS a", "(id * 7 + 7) % 300 AS b").where("a < b OR b > 0")
    labels = connected_components(edges).collect()
    assert {r["root"] for r in labels} == {0}
    assert len(labels) == 300


def test_line_runs(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\nb\nc\nd\ny"),
        (3, "q\nq\nq\nq\nq\nq\nq"),
        (4, None),
        (5, "\n\n"),
        (7, "a\n\nb\nc \n\nz"),
        (8, "b\nc\ne"),
        (1, "a\nb\nc\nd"),
        (None, "b\nc\nd"),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lines int")
    got = [(r["doc_id"], r["n_lines"], r["n_removed"], r["kept_text"]) for r in remove_repeated_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (1, 4, 0, "a\nb\nc\nd"),
            (1, 4, 0, "a\nb\nc\nd"),
            (2, 5, 3, "x\ny"),
            (3, 7, 4, "q\nq\nq"),
            (4, 1, 0, ""),
            (5, 1, 0, "\n\n"),
            (7, 4, 3, "z"),
            (8, 3, 0, "b\nc\ne"),
            (None, 3, 3, ""),
        ],
        key=str,
    )


@pytest.mark.parametrize("width", [1, 2, 4])
def test_line_runs_match_brute_force(spark, width):
    draw = random.Random(width)
    rows = [(i, "\n".join(draw.choices("abcde", k=draw.randrange(12)))) for i in range(60)]
    first: dict[tuple, tuple] = {}
    for i, text in rows:
        lines = text.split("\n")
        for k in range(len(lines) - width + 1):
            first.setdefault(tuple(lines[k : k + width]), (i, k))
    expected = []
    for i, text in rows:
        lines = text.split("\n")
        gone = set()
        for k in range(len(lines) - width + 1):
            j, at = first[tuple(lines[k : k + width])]
            if (j, at) != (i, k):
                gone |= set(range(max(k, at + width) if i == j else k, k + width))
        expected.append((i, "\n".join(line for k, line in enumerate(lines) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_runs(docs, min_lines=width).select("doc_id", "kept_text").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_short_runs_with_many_words(spark):
    """One or two lines that occurred before go if they hold enough words, other short repeats stay."""
    long, half, rest, few = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("a", 6), ("b", 3), ("c", 4), ("d", 2)))
    rows = [
        (1, f"{long}\n{few}\nx\n{half}\n{rest}"),
        (2, long),
        (3, f"y\n{half}  \n{rest}\nz"),
        (4, f"{half}\ny\n{rest}\n{few}"),
        (5, f"{long}\n{few}"),
        (6, f"new\n{long}\n{long}\nnew"),
        (7, "\n".join(["e " * 6] * 3)),
    ]
    got = remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_lines=3, min_words=6)
    assert {r["doc_id"]: r["kept_text"] for r in got.collect()} == {
        1: rows[0][1],
        2: "",
        3: "y\nz",
        4: rows[3][1],
        5: "",
        6: "new\nnew",
        7: "e " * 6,
    }


def test_one_text_of_very_many_lines(spark):
    """Takes seconds; comparing every line with every other would take hours."""
    text = "\n".join(f"line {i}" for i in range(150_000))
    docs = spark.createDataFrame([(1, text), (2, "new\n" + text)], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in remove_repeated_runs(docs).collect()}
    assert got == {1: (0, text), 2: (150_000, "new")}
