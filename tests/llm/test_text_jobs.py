"""Jobs over document texts, against plain versions on small made-up rows."""

import math
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import language, language_model, licenses, mixing, near_duplicates, packing, sharding

SCHEMA = "doc_id long, text string, lang string, source string, size long, mix string, language string, kept boolean"
SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed):
    r = random.Random(seed)
    return [f"{r.choice('bdfgklmnprst')}{r.choice('aeiou')}{r.choice('bdfgklmnprst')}{r.randrange(40)}" for _ in range(n)]


def odd_rows():
    """Made up for the tests: nulls, empty, very long, near-equal and repeated texts; columns that clash with results."""
    base = words(200, 1)
    near = base[:100] + ["Changed"] + base[101:]
    far = base[:100] + words(100, 2)
    texts = [None, "", "  \n", "!?", "one two", "ONE two", " ".join(base), " ".join(base), " ".join(near).upper(), " ".join(far),
             " ".join(words(40_000, 3)), "ünï çödé x 漢字 é."]
    rows = [(k, t, ["en", None, "fr"][k % 3], ["a", "b", None][k % 3]) for k, t in enumerate(texts)]
    rows += [(6, " ".join(base), "en", "a"), (None, "null id", None, None), (None, None, None, None)]
    return [(*r, 1, "x", "y", False) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0 for r in rows)
    found, ids = Counter(), b""
    for r in rows:  # pieces of a document follow one another
        assert r.start * 4 == len(ids)
        ids += r.ids
        if len(ids) == 4 * r.doc_tokens:
            found[r.doc_id, tuple(np.frombuffer(ids, "<u4").tolist())] += 1
            ids = b""
    assert found == Counter((r[0], (*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2)) for r in odd_rows())
    assert packing.pack(empty).count() == 0


def test_word_encoding_equals_the_tokenizer():
    """Odd words are made up for the test: special tokens, letters that grow in lower case, joined marks, unusual spaces."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["", "  ", "<|endoftext|> x", "a<|startoftext|>b <|ENDOFTEXT|>", "don't 12ab é́ É İ ǅ ﬁ ΑΣ ΟΔΟΣ.", " x　y z\x1f 'LL it'S", "\x01 a", "e ́a end.", "½ Ⅻ १२ a,b c;; 😀😀 漢字",
             " ".join(words(300, 5)) + ", " + " ".join(words(300, 6))]
    encoder = packing.WordEncoder(open(path, encoding="utf-8").read())
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    for group in [[t] for t in texts] + [texts, [t for t in texts if "<|" not in t and "\x01" not in t]]:
        flat, counts = encoder.encode(pa.array(group, pa.string()), 2)
        assert flat.tolist() == [i for t in group for i in want[texts.index(t)]] and counts.sum() == len(flat)


def test_a_very_long_text_takes_bounded_memory():
    """One text of 50 MB is packed, and its words hashed, in a process of at most 1,500 MB."""
    code = """
import os, resource, sys
import pyarrow as pa
from starloom.llm import packing, words
text = pa.array([" ".join(f"word{k % 7919} and{k % 104729}" for k in range(3_000_000))])
assert 48e6 < text.nbytes
encoder = packing.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
flat, counts = encoder.encode(text, 2)
assert counts[0] == len(flat) > 6e6
assert len(words.scan(text).hashes) == 6_000_000
print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1000)
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    used = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True).stdout
    assert int(used) < 1500


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 1000])
def test_binary_lengths(n):
    lengths = packing.binary_lengths(n, 64)
    assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)


def shingles(text):
    own = SPACES.findall((text or "").lower())
    return frozenset(tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))) if own else frozenset()


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(odd_rows())
    for r in odd_rows()[:12]:
        alike = [s[0] for s in odd_rows()[:12] if r[1] and shingles(r[1]) and 100 * len(shingles(r[1]) & shingles(s[1])) >= 85 * len(shingles(r[1]) | shingles(s[1]))]
        assert (got[r[0]].component_id, got[r[0]].n_shingles) == (min(alike, default=r[0]), len(shingles(r[1])))
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 6, 9, 10, 11]
    assert near_duplicates.near_duplicate_groups(empty).count() == near_duplicates.without_near_duplicates(empty).count() == 0


def test_a_large_group_in_small_blocks_keeps_its_links(spark):
    """A chain in which only neighbours are similar enough, compared in blocks of a few documents."""
    chain = words(1000, 5)
    texts = [(k, " ".join(chain[4 * k:4 * k + 200])) for k in range(100)]
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), block_rows=8, block_bytes=20_000).collect()
    assert {r.component_id for r in rows} == {0}


def test_mixing_meets_its_targets(spark, docs, empty):
    r = random.Random(4)
    rows = [(k, " ".join(["w"] * r.randrange(1, 60)), "abcd"[min(3, int(r.expovariate(1)))]) for k in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(frame, weights=(5, 2, 1)).select("source", "mix.*").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for m in mixed:
        sizes[m.source] += m.size
        taken[m.source] += m.taken
        target[m.source] = m.target
        assert m.taken <= 3 * m.size
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, wanted in target.items():
        assert wanted <= 3 * sizes[source] + 1e-6 and abs(taken[source] - wanted) <= 60
    again = mixing.mix_sources(frame.repartition(5)).select("doc_id", "mix.taken").collect()
    assert sorted(again) == sorted(mixing.mix_sources(frame).select("doc_id", "mix.taken").collect())
    odd = mixing.mix_sources(docs)
    assert odd.count() == len(odd_rows()) and odd.columns == [c for c in docs.columns if c != "mix"] + ["mix"]
    assert mixing.mix_sources(empty).count() == 0


def test_documents_are_mixed_as_often_as_they_should_be(spark):
    """Each of 600 sources repeats one draw over the same 25 documents; every second source is to give three times as much."""
    liked = [1, 2, 4, 8, 16]
    rows = [(s * 25 + k, " ".join(["w"] * (4 + k // 5)), f"{s:03}", float(liked[k % 5]), 1, 2, 3) for s in range(600) for k in range(25)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double, step int, copies int, _size int")
    mixed = mixing.mix_sources(frame, weights=(3, 1), preference="liked")
    assert mixed.columns == [*frame.columns, "mix"] and mixed.first().copies == 2
    found = defaultdict(list)
    for m in mixed.select("doc_id", "source", "liked", "mix.*").collect():
        found[int(m.source) % 2, m.liked].append((m.copies, m.expected))
    for half in (0, 1):
        times = [found[half, float(x)][0][1] for x in liked]
        assert all(b == pytest.approx(min(3, 2 * a)) for a, b in zip(times, times[1:])) and times[0] < times[-1]
        for x, expected in zip(liked, times):
            copies = [c for c, _ in found[half, float(x)]]
            assert set(copies) <= {math.floor(expected), math.ceil(expected)}
            assert sum(copies) / len(copies) == pytest.approx(expected, abs=0.06)


def test_shards_hold_near_equal_bytes(spark, docs, empty):
    r = random.Random(6)
    rows = [(k, "x" * r.randrange(100) + str(k // 2), r.choice(["en", "de"]), r.choice("abc")) for k in range(4000)]
    shards = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=7).collect()
    load, slots, place = Counter(), defaultdict(list), defaultdict(set)
    for s in shards:
        load[s.shard] += s.size
        slots[s.shard].append(s.slot)
        place[s.text_crc32].add(s.shard)
    assert len(load) == 7 and max(load.values()) < 1.03 * min(load.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(len(p) > 1 for p in place.values()) < 10
    odd = sharding.shard_documents(docs, shards=3).collect()
    assert sorted((x.doc_id or -1, x.size, x.text_crc32) for x in odd) == sorted(
        (d[0] or -1, len((d[1] or "").encode()) + 16, zlib.crc32((d[1] or "").encode())) for d in odd_rows())
    assert sharding.shard_documents(empty, shards=3).count() == 0


def test_languages_of_held_out_texts(spark, docs, empty):
    """Made-up languages: each prefers its own letters; the first two are of one family."""
    r = random.Random(7)
    letters = {"en": "abcdefg", "de": "bcdefgh", "fr": "mnopqrs"}
    text = lambda lang: " ".join("".join(r.choice(letters[lang]) for _ in range(5)) for _ in range(60))
    rows = [(k, text(lang), lang) for k, lang in enumerate(list(letters) * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 120"))
    judged = language.identify(frame.where("doc_id >= 120"), model).select("lang", F.col("language.lang").alias("found"), "language.score").collect()
    assert sum(j.lang == j.found for j in judged) >= 0.95 * len(judged)
    assert all(0 <= j.score <= 1 for j in judged)
    odd = {j.doc_id: j.found for j in language.identify(docs, model).select("doc_id", F.col("language.lang").alias("found")).collect()}
    assert [k for k, v in odd.items() if v == "und"] == [0, 1, 2, 3, None]
    assert language.train(empty) is None and language.identify(empty, None).count() == 0
    assert {x.language.lang for x in language.identify(docs, None).collect()} == {"und"}


def plain_bigrams(texts):
    """The chance of a word after another, from dictionaries."""
    pairs, context = Counter(), Counter()
    for text in texts:
        own = ["<start>", *SPACES.findall(text or ""), "<end>"]
        pairs.update(zip(own, own[1:]))
        context.update(own[:-1])
    before = Counter(w for _, w in pairs)

    def less(n, counts):
        of = Counter(counts.values())
        if not all(of[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 0.75, 0.9][min(n, 3)]
        return n and min(n, 3) - (min(n, 3) + 1) * of[1] / (of[1] + 2 * of[2]) * of[min(n, 3) + 1] / of[min(n, 3)]

    def single(w):
        return (before[w] - less(before[w], before) + sum(less(n, before) for n in before.values()) / (len(before) + 1)) / len(pairs)

    def chance(v, w):
        left = sum(less(n, pairs) for (x, _), n in pairs.items() if x == v)
        return (pairs[v, w] - less(pairs[v, w], pairs) + left * single(w)) / context[v] if context[v] else single(w)
    return chance


def test_bigram_model(spark, docs, empty):
    texts = ["a b a b c", "a b d", "b a", None, "c c c a", "a b c d e f g a b", *(["k l"] * 2), *(["l m"] * 3), *(["m n o"] * 4)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(frame)
    known = Counter(w for t in texts for w in [*SPACES.findall(t or ""), "<end>"])
    assert (model.tokens, model.vocabulary) == (sum(known.values()), len(known))
    ask = spark.createDataFrame([(0, ""), (1, "A z")], "doc_id long, text string")
    nothing, two = sorted(language_model.score(ask, model).collect())
    assert (nothing.n_tokens, nothing.n_known, two.n_tokens, two.n_known) == (1, 1, 3, 2)
    plain = [math.log10((known[w] + 0.5) / (model.tokens + 0.5 * (len(known) + 1))) for w in ("a", "z", "<end>")]
    assert two.base_score == pytest.approx(sum(plain))
    chance = plain_bigrams(texts)
    assert sum(chance("a", w) for w in [*known, "z"]) == pytest.approx(1)
    assert two.score == pytest.approx(sum(math.log10(chance(*p)) for p in [("<start>", "a"), ("a", "z"), ("z", "<end>")]))
    assert language_model.score(docs, language_model.train(docs)).count() == len(odd_rows())
    untaught = language_model.train(empty)
    assert untaught.tokens == 0 and language_model.score(empty, untaught).count() == 0
    assert all(math.isfinite(r.score) for r in language_model.score(docs, untaught).collect())


def test_bigram_model_takes_bounded_memory(spark, monkeypatch):
    rows = [(k, " ".join(words(300, k))) for k in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    whole = language_model.train(frame)
    monkeypatch.setattr(language_model, "_RANGE_BYTES", 4096)
    parts = language_model.train(frame)
    assert whole.shards == 1 and parts.shards == -(-sum(len(t) for _, t in rows) // 4096)
    texts = pa.array([t for _, t in rows])
    for one, other in zip(whole.score(texts), parts.score(texts)):
        assert one == pytest.approx(other)
    own = parts.pairs[min(parts.pairs)].path.rpartition("/")[0].removeprefix("file:")
    assert own not in Path("/proc/self/maps").read_text()  # no range stays mapped


def test_licenses_are_found_where_they_stand(spark, docs, empty):
    filler = " ".join(words(300, 8))
    changed = licenses.TEMPLATES["MIT"].replace("free of charge", "at no charge").replace("\"Software\"", "'Software'")
    texts = [filler, f"{filler} {changed} {filler}", "x Released under the MIT License. y Released under the MIT License. z", "the MIT School", None, ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert Counter((f.doc_id, f.license) for f in found) == {(1, "MIT"): 1, (2, "MIT notice"): 2}
    for f in found:
        passage = texts[f.doc_id].encode()[f.start_byte:f.end_byte].decode()
        assert passage.startswith(("Permission", "Released")) and passage.endswith(("Software", "License")) and f.coverage > 0.9
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(empty).count() == 0


def test_licenses_are_told_from_their_relatives(spark):
    """Every template has its own name; relatives without a template have none."""
    unknown = ["Licensed under the Apache License, Version 1.1.", "Released under the MIT No Attribution License.", "Released under the Example License.",
               "This work is licensed under the GNU Free Documentation License, version 3.", "Licensed under CC BY 9.0."]
    texts = [(text, name) for name, text in licenses.TEMPLATES.items()] + [(text, None) for text in unknown]
    texts.append(("This is licensed under the GNU General Public License, version 2", "GPL-2.0 notice"))
    found = licenses.find_licenses(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((f.doc_id, f.license) for f in found) == [(k, name) for k, (_, name) in enumerate(texts) if name]


def test_licenses_among_common_words_are_whole(spark):
    common = "The rest of the text is here to be read by all of the people in the work, and this is the use of it under the terms."
    texts = [f"{common} {text} {common}" for text in licenses.TEMPLATES.values()]
    twice = "Published under the MIT License. Released under the MIT License."
    found = licenses.find_licenses(spark.createDataFrame([*enumerate(texts), (-1, twice)], "doc_id long, text string")).collect()
    assert sorted((f.start_byte, f.end_byte) for f in found if f.doc_id == -1) == [(10, 31), (33, 63)]
    whole = {f.doc_id: (f.license, f.coverage, texts[f.doc_id].encode()[f.start_byte:f.end_byte].decode()) for f in found if f.doc_id >= 0}
    assert whole == {k: (name, 1.0, text.rstrip("./")) for k, (name, text) in enumerate(licenses.TEMPLATES.items())}


def test_alignment_rises_in_both():
    pairs = licenses.aligned([1, 2, 9, 3, 4, 2, 5], [1, 2, 3, 2, 4, 5])
    assert pairs == sorted(pairs) and len(pairs) == 5
