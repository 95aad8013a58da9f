"""Finds benchmark items in documents, also when their numbers or names were changed.

Texts are brought into a canonical form: words in lower case without
punctuation, with numbers, names and units replaced by placeholders of their
type. Windows of this template are matched by hash against those of the
benchmark. Where they match, the replaced words must correspond: each word of
the item always stands for the same word of the document, and the other way
round. From there a match is extended both ways. An item counts as found if
matches cover enough of it.

Passages that many items share, such as a common opening, are no evidence for
any of them. Only the other windows are searched for, and only the words in
these count, unless an item has no others.

Where most of a window is replaced, its template says too little. Such windows,
and items shorter than a window, are matched by their unchanged words.

Documents are read once. A filter of bounded size tells which of them can hold
a benchmark window; these meet the benchmark in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.blocks import search_blocks
from monthcast.llm.tables import restored_id, stored, texts_by_id
from monthcast.llm.words import belongs, find_words, mix, pieces, span_hashes, utf8, whole, window_hashes

#: Bytes of benchmark text that a task holds, and of documents that it compares with them, at the least.
BLOCK_BYTES, VISITOR_BYTES = 16 << 20, 8 << 20

#: Bits of the filter for each benchmark window, and at most; each window sets one bit for each of the shifts.
_BITS_EACH, _MOST_BITS, _SHIFTS = 128, 1 << 28, (0, 18, 36)

UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g gram grams kg kilogram kilograms lb lbs pound "
    "pounds oz ounce ounces ml cl l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hr "
    "hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur gbp percent "
    "degree degrees kmh mph"
).split()

_NUMBER, _NAME, _UNIT = (mix(np.array([n], np.uint64))[0] for n in (101, 102, 103))


def _in(signs: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(signs)] = True
    return table


_CAPITALS, _SMALL, _DIGITS = (_in(bytes(range(ord(a), ord(b) + 1))) for a, b in ("AZ", "az", "09"))
_SPACES = _in(b" \t\n\x0b\f\r")
_SIGNS = ~(_CAPITALS | _SMALL | _DIGITS | _SPACES) & (np.arange(256) < 128)
_STOPS = _in(b".!?:\n\"")
_UNIT_HASHES = None


class Template(NamedTuple):
    """Canonical words: their template hashes, their own hashes, whether they are slots, and each text's first word."""

    forms: np.ndarray
    values: np.ndarray
    slots: np.ndarray
    first: np.ndarray


def _unit_hashes() -> np.ndarray:
    global _UNIT_HASHES
    if _UNIT_HASHES is None:
        words = find_words(pa.array([" ".join(UNITS)]))
        _UNIT_HASHES = span_hashes(words.data, words.starts, words.ends)
    return _UNIT_HASHES


def canonical(texts: pa.Array) -> Template:
    """The texts' words without punctuation and case, numbers, names and units marked as slots.

    A number has a digit and no more than two letters. A name is capitalised,
    but not throughout, and does not begin a sentence. A unit is one of
    ``UNITS`` after a number.
    """
    data, offsets = utf8(texts)
    keep = ~_SIGNS[data]
    moved = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=moved[1:])
    plain = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(moved[offsets]), pa.py_buffer(np.ascontiguousarray(data[keep]))
    )
    words = find_words(plain)
    values = span_hashes(words.data, words.starts, words.ends, fold=True)
    counts = []
    for table in (_DIGITS, _CAPITALS, _SMALL | (np.arange(256) >= 192)):
        sums = np.zeros(len(words.data) + 1, np.int64)
        np.cumsum(table[words.data], out=sums[1:])
        counts.append(sums[words.ends] - sums[words.starts])
    digits, capitals, small = counts
    number = (digits > 0) & (capitals + small <= 2)
    after_number = np.zeros(len(number), bool)
    after_number[1:] = number[:-1]
    unit = after_number & np.isin(values, _unit_hashes())
    # A sentence begins where a stop lies between the word and the one before it.
    stops = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_STOPS[data], out=stops[1:])
    places = np.flatnonzero(keep)
    starts, ends = places[words.starts], places[words.ends - 1]
    begins = np.ones(len(starts), bool)
    begins[1:] = stops[starts[1:]] > stops[ends[:-1]]
    begins[words.first[:-1][words.counts > 0]] = True
    name = ~begins & _CAPITALS[words.data[words.starts]] & (small > 0) & ~number if len(starts) else begins
    forms = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], values)
    return Template(forms, values, number | unit | name, words.first)


class _Index(NamedTuple):
    """Windows of a benchmark in order of their hashes, with their places."""

    keys: np.ndarray
    places: np.ndarray


class _Windows(NamedTuple):
    """Windows of one length: their hashes and places, and whether they match unchanged words only."""

    length: int
    unchanged: bool
    keys: np.ndarray
    places: np.ndarray

    def only(self, chosen: np.ndarray) -> _Windows:
        return self._replace(keys=self.keys[chosen], places=self.places[chosen])


class _Block(NamedTuple):
    """Part of a benchmark: its template, item ids, and indexes of its windows.

    ``group`` has, for each item, the first item that differs from it only in
    what fills the slots; ``alike`` has all items of each such group. Template
    windows are listed for the first item of a group. ``unchanged`` has, by
    length, the windows of all items that only match word for word. ``counts``
    marks the words of the listed windows, which decide if an item is found.
    """

    template: Template
    ids: np.ndarray
    group: np.ndarray
    alike: dict[int, np.ndarray]
    index: _Index
    unchanged: dict[int, _Index]
    counts: np.ndarray


def _templates(template: Template, n: int) -> _Windows:
    """The windows in which at least half of the words are no slots."""
    places = whole(template.first, n)
    slots = np.concatenate([[0], np.cumsum(template.slots)])
    places = places[2 * (slots[places + n] - slots[places]) <= n]
    return _Windows(n, False, window_hashes(template.forms, n)[places], places)


def _unchanged(template: Template, n: int) -> _Windows:
    """All windows of ``n`` words as they are."""
    places = whole(template.first, n)
    return _Windows(n, True, window_hashes(template.values, n, seed=1 + n)[places], places)


def _item_windows(template: Template, n: int) -> list[_Windows]:
    """The windows that items are found by: templates where these say enough, else unchanged words; short items as a whole."""
    sizes = np.diff(template.first)
    out = [_templates(template, n)]
    for length in {n, *sizes[(sizes > 0) & (sizes < n)].tolist()}:
        found = _unchanged(template, length)
        short = sizes[_texts_at(template, found.places)] == length
        out.append(found.only(~np.isin(found.places, out[0].places) if length == n else short))
    return out


def _block(items: pa.Table, n: int) -> _Block:
    items = items.select(["item", "body", "own"]).sort_by("item").combine_chunks()
    texts, own = (items[c].chunk(0) for c in ("body", "own"))
    template = canonical(texts)
    # Of items that differ only in what fills their slots, the windows of the first are enough.
    shapes: dict[bytes, list[int]] = {}
    for i, (a, b) in enumerate(zip(template.first[:-1], template.first[1:], strict=True)):
        _, order = np.unique(template.values[a:b], return_inverse=True)
        seen: dict[int, int] = {}
        pattern = [seen.setdefault(v, len(seen)) for v in order.tolist()]
        shape = template.forms[a:b].tobytes() + np.array(pattern, np.int64).tobytes()
        shapes.setdefault(shape, []).append(i)
    alike = {members[0]: np.array(members) for members in shapes.values()}
    group = np.zeros(len(texts), np.int64)
    for first, members in alike.items():
        group[members] = first
    counts = np.zeros(len(template.forms), bool)
    index, unchanged = _index(np.zeros(0, np.uint64), np.zeros(0, np.int64)), {}
    for found in _item_windows(template, n):
        found = found.only(belongs(_texts_at(template, found.places), found.keys, own))
        counts[np.add.outer(found.places, np.arange(found.length)).ravel()] = True
        if found.unchanged and len(found.keys):
            unchanged[found.length] = _index(found.keys, found.places)
        elif not found.unchanged:
            listed = np.isin(_texts_at(template, found.places), list(alike))
            index = _index(found.keys[listed], found.places[listed])
    return _Block(template, items["item"].to_numpy(), group, alike, index, unchanged, counts)


def _index(keys: np.ndarray, places: np.ndarray) -> _Index:
    order = np.argsort(keys, kind="stable")
    return _Index(keys[order], places[order])


def _texts_at(template: Template, places: np.ndarray) -> np.ndarray:
    """The numbers of the texts that hold the words at ``places``."""
    return np.searchsorted(template.first, places, side="right") - 1


def _hits(index: _Index, keys: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of equal windows in the texts and in the benchmark."""
    if len(index.keys):
        low = np.searchsorted(index.keys, keys, side="left")
        for i in np.flatnonzero(index.keys[np.minimum(low, len(index.keys) - 1)] == keys):
            for at in index.places[low[i] : np.searchsorted(index.keys, keys[i], side="right")].tolist():
                yield int(places[i]), at


def _corresponds(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether equal words on one side always face equal words on the other."""
    pairs = len(set(zip(left.tolist(), right.tolist(), strict=True)))
    return pairs == len(np.unique(left)) == len(np.unique(right))


def _nearest(block: _Block, items: np.ndarray, slots: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of items alike, those that agree with most of the values found in their slots, and in which slots each agrees.

    If none agrees in any slot, the first one stands for all, with those of the same text.
    """
    first, held = block.template.first, block.template.values
    agreed = held[first[items][:, None] + slots] == values
    count = agreed.sum(axis=1)
    best = count == count.max()
    if len(slots) and not count.any():
        words = np.arange(first[items[0] + 1] - first[items[0]])
        best = (held[first[items][:, None] + words] == held[first[items[0]] + words]).all(axis=1)
    return items[best], agreed[best]


def _extended(block: _Block, item: int, words: np.ndarray, template: Template, row: int, begin: int) -> np.ndarray:
    """The matched words of an item with those next to them whose templates match too."""
    start, end = block.template.first[item : item + 2].tolist()
    low, high = max(0, int(template.first[row]) - begin), min(end - start, int(template.first[row + 1]) - begin)
    differs = np.ones(end - start, bool)
    differs[low:high] = block.template.forms[start + low : start + high] != template.forms[begin + low : begin + high]
    stretch = np.cumsum(differs)
    return np.flatnonzero(~differs & np.isin(stretch, stretch[words]))


def _found(block: _Block, template: Template, n: int) -> Iterator[tuple[int, int, bool, int, int, int, int]]:
    """Text, item, whether all slots are unchanged, words matched, words of the item, and those that count as evidence: matched and all."""
    first = block.template.first
    # By text and group of items, then by where the item would begin in the text: the matching windows' first words,
    # for the whole group (-1) or for the item whose unchanged words they hold.
    matches: dict[tuple[int, int], dict[int, dict[int, list[int]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))

    def match(index: _Index, keys: np.ndarray, places: np.ndarray, unchanged: bool) -> None:
        for place, at in _hits(index, keys, places):
            item = int(_texts_at(block.template, at))
            start = at - int(first[item])
            row = int(_texts_at(template, place))
            matches[row, int(block.group[item])][place - start][item if unchanged else -1].append(start)

    found = _templates(template, n)
    match(block.index, found.keys, found.places, False)
    for length, index in block.unchanged.items():
        found = _unchanged(template, length)
        match(index, found.keys, found.places, True)
    covered: dict[tuple[int, int], tuple[set[int], set[int]]] = defaultdict(lambda: (set(), set()))
    for (row, group), begins in matches.items():
        length = np.arange(min(n, int(first[group + 1] - first[group])))
        for begin, windows in begins.items():
            own = {item: np.unique(np.add.outer(starts, length)) for item, starts in windows.items()}
            shared = own.pop(-1, np.zeros(0, np.int64))
            # With a word beyond the matching windows that does not correspond, the windows alone still may.
            for shared in (_extended(block, group, shared, template, row, begin), shared) if len(shared) else ():
                slots = shared[block.template.slots[first[group] + shared]]
                if _corresponds(block.template.values[first[group] + slots], template.values[begin + slots]):
                    break
                shared = shared[:0]
            if not len(shared) and not own:
                continue
            words = np.unique(np.concatenate([shared, *own.values()]))
            slots = words[block.template.slots[first[group] + words]]
            items = block.alike[group] if len(shared) else np.array(sorted(own))
            for item, agreed in zip(*_nearest(block, items, slots, template.values[begin + slots]), strict=True):
                words = np.union1d(shared, own.get(int(item), shared))
                matched, unchanged = covered[row, int(item)]
                matched.update(words.tolist())
                if agreed[np.isin(slots, words)].all():
                    unchanged.update(words.tolist())
    for (row, item), (matched, unchanged) in covered.items():
        counts = block.counts[first[item] : first[item + 1]]
        evidence = int(counts[list(matched)].sum())
        yield row, int(block.ids[item]), matched == unchanged, len(matched), len(counts), evidence, int(counts.sum())


def _item_rows(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds a hash of each item's template, its number of words and the hashes of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            template = canonical(piece["body"])
            forms = np.split(template.forms, template.first[1:-1])
            shapes = [int.from_bytes(hashlib.blake2b(f.tobytes(), digest_size=8).digest(), "big", signed=True) for f in forms]
            found = _item_windows(template, n)
            keys = np.concatenate([w.keys for w in found]).view(np.int64)
            texts = np.concatenate([_texts_at(template, w.places) for w in found])
            order = np.argsort(texts, kind="stable")
            offsets = np.searchsorted(texts[order], np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.record_batch(
                {
                    "item": piece["item"],
                    "body": piece["body"],
                    "shape": pa.array(shapes, pa.int64()),
                    "words": np.diff(template.first),
                    "keys": pa.ListArray.from_arrays(offsets, keys[order]),
                }
            )

    return run


def _with_own_windows(items: DataFrame, common: int) -> DataFrame:
    """Adds the windows that no more than ``common`` templates share (``own``), or all if an item has no such window."""
    windows = items.select("item", "shape", F.explode("keys").alias("key"))
    holders = windows.groupBy("key", "shape").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        windows.join(stored(holders.where(F.col("n") > common).select("key"), "common-windows"), "key")
        .groupBy("item")
        .agg(F.collect_set("key").alias("shared"))
    )
    own = F.array_except("keys", F.coalesce("shared", F.array().cast("array<long>")))
    return items.join(shared, "item", "left").select(
        "item", "body", "shape", "words", F.when(F.size(own) > 0, own).otherwise(F.col("keys")).alias("own")
    )


def _filter(windows: DataFrame) -> np.ndarray:
    """A Bloom filter of the hashes in column ``key``; its size is bounded however many there are."""
    n = windows.count()
    bits = min(_MOST_BITS, max(1 << 16, 1 << (_BITS_EACH * n).bit_length()))
    key = F.col("key")
    places = F.array(*(F.shiftrightunsigned(key, shift).bitwiseAND(bits - 1) for shift in _SHIFTS))
    words = (
        windows.select(F.explode(places).alias("at"))
        .groupBy(F.shiftright("at", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 AS int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(bits >> 6, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _in_filter(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    hit = np.ones(len(keys), bool)
    for shift in _SHIFTS:
        at = (keys >> np.uint64(shift)) & np.uint64(64 * len(held) - 1)
        hit &= (held[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return hit


def _candidates(texts: DataFrame, held: np.ndarray, n: int, lengths: list[int]) -> DataFrame:
    """The documents with windows that the filter knows, and these windows' hashes."""
    sent = texts.sparkSession.sparkContext.broadcast(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            template = canonical(piece["body"])
            keys, rows = [], []
            for found in (_templates(template, n), *(_unchanged(template, length) for length in lengths)):
                hit = _in_filter(sent.value, found.keys)
                keys.append(found.keys[hit].view(np.int64))
                rows.append(_texts_at(template, found.places[hit]))
            pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(keys)], axis=1), axis=0)
            chosen, starts = np.unique(pairs[:, 0], return_index=True)
            offsets = np.append(starts, len(pairs)).astype(np.int32)
            kept = piece.take(pa.array(chosen))
            yield pa.record_batch(
                {"rid": kept["rid"], "body": kept["body"], "keys": pa.ListArray.from_arrays(offsets, np.ascontiguousarray(pairs[:, 1]))}
            )

    return texts.mapInArrow(run, "rid long, body string, keys array<long>")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_share: float = 0.5,
    long_match: int = 50,
    common: int = 10,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Lists the benchmark items that documents contain, word for word or with other numbers and names.

    Templates match in windows of ``window`` words. An item is found in a
    document if consistent matches cover at least ``min_share`` of its words,
    or ``long_match`` of them. Words that lie only in windows which more than
    ``common`` templates share do not count, unless the item has no others.
    Returns a row per document and item: both ids, ``matched_words``,
    ``item_words`` and ``exact`` (no slot was changed).

    Of items that are the same but for what fills their slots, each place in a
    document is listed with the nearest, and with all of them at equal
    distance. A place that agrees with none in any slot is listed with the one
    with the smallest id, and those of the same text. Items of fewer words than
    a window are found where all their words stand unchanged, and so are windows
    of which more than half is numbers, names and units. Null and empty texts
    hold nothing. Rows with equal ids are one document. A null id is returned
    as null. Other columns are ignored. Ids must be whole numbers.
    """
    # Equal items are searched for once, under the smallest of their ids.
    given = texts_by_id(benchmark, item_column, text_column)
    texts = stored(given.groupBy("body").agg(F.min("rid").alias("item")), "item-texts")
    ids = given.join(texts, "body").select("item", F.col("rid").alias("item_rid")).distinct()
    prepared = texts.mapInArrow(_item_rows(window), "item long, body string, shape long, words long, keys array<long>")
    items = stored(_with_own_windows(stored(prepared.where("words > 0"), "items"), common), "benchmark")
    held_bytes, *_ = items.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()
    short = [row["words"] for row in items.where(F.col("words") < window).select("words").distinct().collect()]
    # Items alike are compared with each other, so they belong in one block.
    blocks = 1 + held_bytes // BLOCK_BYTES
    items = items.withColumn("part", F.pmod("shape", F.lit(blocks)).cast("int"))
    windows = items.select(F.explode("own").alias("key"), "part").distinct()

    held = _filter(windows.select("key").distinct())
    found = stored(_candidates(texts_by_id(docs, id_column, text_column), held, window, [window, *short]), "candidates")
    found = found.withColumn("row", F.monotonically_increasing_id())
    # Each block comes in several copies, among which its visitors are dealt.
    size, *_ = found.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()
    copies = 1 + size // max(VISITOR_BYTES, 4 * held_bytes // blocks)
    parts = found.select("row", F.explode("keys").alias("key")).join(windows, "key").groupBy("row").agg(F.collect_set("part").alias("parts"))
    copy = F.pmod(F.xxhash64("rid", "row"), F.lit(copies)).cast("int")
    visitors = (
        found.join(parts, "row")
        .select("rid", "body", copy.alias("copy"), F.explode("parts").alias("part"))
        .select("rid", "body", (F.col("part") * copies + F.col("copy")).cast("int").alias("block"))
    )
    data = items.select("item", "body", "own", "part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")).select(
        "item", "body", "own", (F.col("part") * copies + F.col("copy")).cast("int").alias("block")
    )
    schema = pa.schema([*((c, pa.int64()) for c in ("rid", "item", "matched_words", "item_words")), ("exact", pa.bool_())])

    def search(block: _Block, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for piece in pieces(iter([batch]), "body"):
            doc_ids = piece["rid"].to_pylist()
            rows = [
                {"rid": doc_ids[row], "item": item, "matched_words": matched, "item_words": words, "exact": same}
                for row, item, same, matched, words, evidence, all_evidence in _found(block, canonical(piece["body"]), window)
                if evidence >= min(long_match, min_share * all_evidence) and evidence
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    matches = search_blocks(
        data,
        visitors,
        blocks * copies,
        lambda rows: _block(rows, window),
        search,
        "rid long, item long, matched_words long, item_words long, exact boolean",
    )
    return (
        matches.groupBy("rid", "item")
        .agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words"), F.max("exact").alias("exact"))
        .join(ids, "item")
        .select(
            restored_id().alias(id_column), restored_id("item_rid").alias(item_column), "matched_words", "item_words", "exact"
        )
    )
