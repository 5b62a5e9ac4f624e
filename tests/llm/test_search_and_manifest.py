"""Search, decontamination and the manifest against plain Python versions.

All texts here are made up for the tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from martlane.llm.decontamination import find_contamination
from martlane.llm.lexical_search import rank_documents
from martlane.llm.merkle import FIELDS, lower_cased_leaf, merkle_manifest

LONG = " ".join(f"w{i % 37}" for i in range(5000))
DOCS = [(1, None), (2, ""), (3, "one TWO three"), (4, LONG), (4, LONG), (5, "é É one-two " * 50), (6, "a " * 40),
        (None, "one two three four five"), (7, "x " + " ".join(f"w{i}" for i in range(9))),
        (8, " ".join(f"w{i}" for i in range(10))), (9, "One, two; THREE!")]
ITEMS = [(1, "one two"), (2, " ".join(f"w{i}" for i in range(15))), (3, "a " * 12), (3, "a " * 12), (4, None),
         (5, "é É one two é É one two é É one two"), (6, "five")]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))


def _ranked(docs, items, top):
    bags = [(d, Counter(_words(t))) for d, t in docs]
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    for item in {i for i, _ in items}:
        terms = {w for i, t in items if i == item for w in _words(t)}
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms & set(bag))
            scores += [(-score, doc is None, doc)] * (score > 0)
        yield from ((item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1))


def _contaminated(docs, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if held := windows.get(tuple(words[i:i + length])):
                    hit.update(range(i, i + length))
                    found |= held
        yield doc, len(words), len(hit), len(found), sorted(found), bool(hit)


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root of ``nodes`` and for each the siblings before and after it, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, run in enumerate(members):
            begin = i // 8 * 8
            for leaf in run:
                paths[leaf].append(("".join(nodes[begin:i]), "".join(nodes[i + 1:begin + 8])))
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        members = [sum(members[i:i + 8], []) for i in range(0, len(members), 8)]
    return nodes[0], paths


def _manifest(rows):
    leaf = lambda row: _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    languages = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0])):
        languages.setdefault(row[2], []).append(row)
    trees = [_tree([leaf(r) for r in part]) for part in languages.values()]
    root, upper = _tree([subroot for subroot, _ in trees]) if trees else (None, [])
    for part, (subroot, paths), above in zip(languages.values(), trees, upper, strict=True):
        for row, path in zip(part, paths, strict=True):
            changed = row[4] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            node = leaf((*row[:4], _lower(row[4]) if changed else row[4]))
            for before, after in path + above:
                node = _hash(before, node, after)
            yield (row[0], leaf(row), subroot, root, _hash(*(b + a for b, a in path + above)), node, node == root)


def _same(found, expected):
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame([(*row, "x", 1) for row in DOCS], "doc_id long, text string, item string, hash int"),
            spark.createDataFrame(ITEMS, "item_id long, text string"))


@pytest.mark.parametrize("top", [2, 10])
def test_search(tables, top):
    docs, items = tables
    _same(rank_documents(docs, items, top), _ranked(DOCS, ITEMS, top))
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_search_in_passes(tables, monkeypatch):
    monkeypatch.setattr("martlane.llm.lexical_search.PASS_TERMS", 8)
    _same(rank_documents(*tables), _ranked(DOCS, ITEMS, 10))


def test_contamination(tables):
    docs, items = tables
    _same(find_contamination(docs, items), _contaminated(DOCS, ITEMS))
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_contamination_in_passes(tables, monkeypatch):
    monkeypatch.setattr("martlane.llm.decontamination.PASS_FINGERPRINTS", 3)
    _same(find_contamination(*tables), _contaminated(DOCS, ITEMS))


def test_search_and_contamination_of_given_tables(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()]
    _same(rank_documents(docs, items), _ranked(*rows, 10))
    _same(find_contamination(docs, items), _contaminated(*rows))


@pytest.mark.parametrize(("count", "languages"), [(0, 1), (1, 1), (9, 1), (70, 3), (40, 20)])
def test_manifest(spark, count, languages):
    texts = [None, "", "lower", "Some TEXT", "É"]
    rows = [(i, None if i % 7 == 0 else f"s{i}", None if i % languages == 1 else f"l{i % languages}", i % 3 or None, texts[i % 5])
            for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    _same(merkle_manifest(docs.select("*", *(docs.text.alias(c) for c in ("tree", "place"))), lower_cased_leaf()), _manifest(rows))
    assert merkle_manifest(docs).where("not verified").count() == 0
    assert set(FIELDS) == set(docs.columns)
