"""Corpus operators against plain Python on small rows.

All texts here are made up for the tests, secrets included.
"""

import hashlib
import os
import random
import re
import string
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlane.llm.exact_dedup import exact_duplicates, without_copies
from martlane.llm.jaccard_join import _linked, similar_documents, without_near_copies
from martlane.llm.mixing import mix_counts, mixed_documents, permuted
from martlane.llm.packing import pack_documents
from martlane.llm.quality import fit_quality, keep_good, score_quality
from martlane.llm.secrets import find_secrets
from martlane.llm.staging import new_folder
from martlane.llm.token_files import document_digests, write_token_files
from martlane.llm.toxicity import fit_toxicity, score_toxicity
from martlane.llm.url_templates import judge_urls
from martlane.llm.version_sketch import _PIECES, compare_versions
from martlane.llm.word_tokens import WordTokenizer, read_tokenizer

LONG = "a very long text with many words " * 3000
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", " ", "one", "one", "One  two\nthree", "One two three", LONG, BASE, BASE + " more",
         BASE.replace("word30", "other"), "Ünï ΣΑΣ é. <|endoftext|>x", "日本語、テスト。", "one two three four"]
SCHEMA = "doc_id long, text string, source string, row string, key int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "x", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_copies(docs, none):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for r in exact_duplicates(docs).collect():
        same = [i for i, t in enumerate(plain) if t == plain[r.doc_id]]
        assert tuple(r) == (r.doc_id, same[0], len(same), r.doc_id == same[0],
                            hashlib.sha256(plain[r.doc_id].encode()).hexdigest())
    assert without_copies(docs.union(docs)).count() == len(set(plain))
    assert exact_duplicates(none).count() == 0


def test_token_files_and_packing(spark, docs, none, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
    folder = new_folder(spark, "test")
    write_token_files(docs, folder, tokenizer)
    got = sorted(map(tuple, document_digests(spark, folder).collect()))
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert got == [(i, starts[i], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)]
    pieces = pack_documents(docs, tokenizer, max_length=64).orderBy("doc_id", "start").collect()
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 for r in pieces)
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    assert [[x for r in pieces if r.doc_id == i for x in r.ids] for i in range(len(TEXTS))] == ids
    assert pack_documents(none, tokenizer).count() == 0


def test_spellings_of_a_word_are_encoded_once(tokenizer, monkeypatch):
    encoded, learn = [], WordTokenizer._learn
    monkeypatch.setattr(WordTokenizer, "_learn", lambda self, words: (encoded.extend(words), learn(self, words)))
    words, library = WordTokenizer(read_tokenizer(tokenizer), 2), Tokenizer.from_file(tokenizer)
    for text in ("Stone stone, STONE.", " stone.\n", "stone"):
        ids, ends = words.encode(pa.array([text.encode(), None]))
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2, 2]
        assert ends.tolist() == [len(ids) - 1, len(ids)]
    assert encoded == [b"stone"]


def test_odd_words_have_the_ids_of_the_library(tokenizer):
    words, library = WordTokenizer(read_tokenizer(tokenizer), 2), Tokenizer.from_file(tokenizer)
    texts = ["\u0130, a\u0130. H\u0331, \u00c9t\u00e9. E\u0301t\u00e9,", "\u03a3\u0391\u03a3, \u0958, a\u0958.", "x\x00y, \x00 .", ". , .. a.,",
             "\u00a0a,\u2003B.", "it's IT'S, 12,5. <|endoftext|> <|EndOfText|>,", "\u0416\u0443\u043a, \u0416\u0423\u041a."]
    ids, ends = words.encode(pa.array([t.encode() for t in texts]))
    got = [part.tolist() for part in np.split(ids, ends[:-1])]
    assert got == [[*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, none, width, percent):
    sets = []
    for text in TEXTS:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    low = list(range(len(sets)))
    for _ in sets:
        for a, b in combinations(range(len(sets)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    got = sorted(map(tuple, similar_documents(docs, width, percent).collect()))
    assert got == [(i, len(s), low[i]) for i, s in enumerate(sets)]
    assert similar_documents(none).count() == 0


def _groups(texts, width, percent):
    """The smallest number reachable by links from each text, by all pairs."""
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    low = list(range(len(texts)))
    links = [(a, b) for a, b in combinations(low, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("block", [4, 512])
def test_large_groups_and_chains(spark, monkeypatch, block):
    """Near copies of one text, and chains in which only neighbours link."""
    monkeypatch.setattr("martlane.llm.jaccard_join.BLOCK_SETS", block)
    draw, words = random.Random(5), [f"w{i}" for i in range(90)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(30)]
    for chain in range(3):
        base = [f"c{chain}x{i}" for i in range(80)]
        for step in range(20):
            base[4 * step:4 * step + 3] = [f"new{chain}x{step}x{i}" for i in range(3)]
            texts.append(" ".join(words[:40] + base))
    texts += [" ".join(words[:60] + [f"own{i}x{j}" for j in range(draw.randrange(5, 60))]) for i in range(30)]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.component_id for r in similar_documents(docs).orderBy("doc_id").collect()]
    assert got == _groups(texts, 5, 80)


def test_large_common_parts_are_counted_exactly():
    shared, size = 720_009, 800_010 - 720_009
    sets = [np.arange(shared, dtype=np.uint64), np.arange(shared + size, dtype=np.uint64)]
    assert _linked(sets, 90).tolist() == [0, 0]
    assert _linked([sets[0][1:], sets[1]], 90).tolist() == [0, 1]


def test_copies_are_dropped_by_row(spark):
    rows = [(1, "a", 0), (1, "b", 1), (2, "b", 2), (2, "c", 3), (3, "x y", 4), (3, "x  y", 5), (None, "a", 6), (None, None, 7), (4, "", 8)]
    kept = without_copies(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.text or "" for r in kept.collect()) == ["", "a", "b", "c", kept.where("doc_id = 3").first().text]
    assert kept.where("row in (6, 7)").count() == 0


def test_near_copies_are_dropped_by_row(spark):
    near = BASE + " more"
    rows = [(2, near), (1, BASE), (2, "a text of its own"), (None, near), (None, "another text"), (3, ""), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = without_near_copies(docs.withColumn("row", F.lit("extra")))
    assert {r.row for r in kept.collect()} == {"extra"}
    kept = kept.drop("row")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[1], rows[2], *rows[4:]]))


def test_mixing(spark, docs, none):
    order = spark.range(37).select(permuted(F.col("id"), F.lit(37), F.lit(1)).alias("i")).collect()
    assert sorted(r.i for r in order) == list(range(37))
    rows = mix_counts(docs).collect()
    assert all(0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mix_counts(docs).collect()))
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r.size for r in rows)) < 1000
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mix_counts(none).count() == 0


def test_mixed_texts_are_unbroken_parts(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(300 + 517 * i)), f"s{i % 3}") for i in range(12)]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) > 12 and all(f" {r.text} " in f" {rows[r.doc_id][1]} " for r in mixed)


def test_secrets(spark, none):
    texts = ["é API_key = 'abcd1234efgh' end", "token: secret: abcdefghijk", "AKIA" + "Z" * 12, "f" * 31, "x" + "0f" * 20, None]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = [r.base_spans for r in found.orderBy("doc_id").collect()]
    assert spans == ["assign:2:25", "", "access:0:16", "", "hex:1:41", ""]
    assert find_secrets(none).count() == 0


def test_secrets_against_a_plain_search(spark):
    """Texts put together from made-up secrets, near misses and fillers, one of them
    with thousands of matches."""
    draw = random.Random(5)
    parts = ["password = hunter2hunter2", "token:short", "API-KEY='Zz/9+8_7.6=5'", "AKIA" + "Q7" * 8, "AKIAQ", "0af9" * 8, "0af9" * 7,
             "secret=AKIA" + "W" * 16, "passwd:" + "be" * 20, "é", "日本", "\n", "apikey", "=", "some_ordinary_identifier_name"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " ", "\t"]) for _ in range(n)) for n in [*range(60), 6000]]
    patterns = [("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
                ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = [(m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(patterns)
                 for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
        assert found[i].base_spans == ",".join(f"{patterns[rank][0]}:{start}:{end}" for start, rank, end in sorted(spans))
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(s[1] == rank for s in spans) for rank in range(3)]
        added = [tuple(map(int, s.split(":")[1:])) for s in found[i].spans.split(",") if s.startswith("random")]
        assert not any(start < end_ and begin < end for start, end in added for begin, _, end_ in spans[:500])


def test_secrets_of_every_alphabet(spark):
    """Random strings, made up here, are found in each alphabet; names are not."""
    draw = random.Random(3)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = {"HEX": digits + "ABCDEF", "base32": upper + "234567", "lower": lower + digits, "upper": upper + digits,
                 "base62": lower + upper + digits, "base64": lower + upper + digits + "+/", "url": lower + upper + digits + "-_"}
    rows = [(name, "see " + "".join(draw.choices(letters, k=length)) + " there")
            for name, letters in alphabets.items() for length in (24, 40) for _ in range(100)]
    names = ["HTTP_CONNECTION_TIMEOUT_SECONDS", "getElementsByClassName", "org/apache/spark/sql/functions", "-" * 40,
             "internationalization", "Donaudampfschifffahrtsgesellschaft", "anticonstitutionnellement", "2023-06-30-12-00-00",
             "AbstractSingletonProxyFactoryBean", "wp-content/uploads/2019/11/header", "1234567890123456", "A" * 30]
    rows += [("name", f"see {name} there") for name in names]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {name: [] for name in [*alphabets, "name"]}
    for r in find_secrets(docs).collect():
        found[rows[r.doc_id][0]].append("random:4:" in r.spans)
    assert not any(found.pop("name"))
    assert {name: np.mean(hits) for name, hits in found.items() if np.mean(hits) < 0.97} == {}


def test_versions(docs, none):
    rows = {r.doc_id: r for r in compare_versions(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, new, following = (set(re.findall(_PIECES, t)) for t in (text, edited, after))
        shared = lambda other: len(own & other) / len(own | other) if own | other else 1.0
        assert rows[i].near_edited == pytest.approx(shared(new))
        assert rows[i].near_next == pytest.approx(shared(following))
    assert rows[3].fingerprint == rows[4].fingerprint
    assert compare_versions(none).count() == 0


def test_urls(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x/")]
    urls = [None, "no scheme", "http://WWW.bad.ORG/x/1?q#f", "http://bad.org/y", "http://notbad.org?x", "http://a.net/x/2", ""]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("", "", None), ("", "", None), ("www.bad.org", "/x/1", "bad.org/x/"), ("bad.org", "/y", "org/"),
        ("notbad.org", "", None), ("a.net", "/x/2", None), ("", "", None)]
    assert [r.verdict for r in rows[2:4]] == ["block", "allow"]


def test_urls_of_small_sections(spark):
    """A section counts by its own urls, however many others its host has."""
    rules = [("allow", "org", "/"), ("block", "org", "/es/")]
    urls = [f"http://x.org/{part}/{i}" for part in ("es", "en", "fr") for i in range(40)]
    urls += [f"http://big.net/{part}/{i}" for part in ["es", *(f"s{n}" for n in range(40))] for i in range(10)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("host = 'big.net'")
    assert {(r.template, r.verdict) for r in rows.collect()} == {
        ("/es/*", "block"), *((f"/s{n}/*", "allow") for n in range(40))}


def test_urls_that_part_at_a_deep_level(spark):
    rules = [("allow", "org", "/"), ("block", "org", "/a/b/c/d/bad/")]
    urls = [f"http://{host}/a/b/c/d/{part}/{i}" for host in ("x.org", "y.net") for part in ("bad", "good", "fine") for i in range(20)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("host = 'y.net'")
    assert {(r.template, r.verdict) for r in rows.collect()} == {
        ("/a/b/c/d/bad/*", "block"), ("/a/b/c/d/good/*", "allow"), ("/a/b/c/d/fine/*", "allow")}


def test_repeated_urls_share_a_verdict(spark, none):
    """A deep url that comes many times takes no more levels than one that comes once."""
    rules = [("allow", "org", "/"), ("block", "org", "/bad/")]
    deep = "http://y.net/bad/" + "/".join(f"d{i}" for i in range(300))
    urls = [deep] * 50 + [f"http://x.org/{part}/{i}" for part in ("bad", "good") for i in range(20)] + ["http://y.net/good/1"] * 3
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls) and len({r.page_id for r in rows}) == len(urls)
    assert {(r.template == r.path, r.verdict) for r in rows if r.path == deep[12:]} == {(True, "block")}
    assert {r.verdict for r in rows if r.host == "y.net" and r.path == "/good/1"} == {"allow"}
    assert judge_urls(none.selectExpr("doc_id AS page_id", "text AS url"), rules).count() == 0


def test_classifiers_on_held_out_texts(spark, none):
    rows = [(i, f"some usual text {i % 7} about topic {i % 11} and place {i % 13} " * 3
             + ("dreadful nonsense! " * 3 if i % 2 else "pleasant report. " * 3)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, LONG)], "doc_id long, text string").withColumn("target", F.lit("x"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, label int")
    quality = fit_quality(docs, labels, "label")
    scores = {r.doc_id: r.score for r in score_quality(docs, quality).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    assert keep_good(docs, quality, 0.5).columns == docs.columns
    toxic = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels, "label")).collect()}
    assert len(toxic) == docs.count() and all(0 <= s <= 1 for s in toxic.values())
    one_class = fit_quality(docs, labels.where("label = 1"), "label")
    assert score_quality(none, one_class).count() == 0
