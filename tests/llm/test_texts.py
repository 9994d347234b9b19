"""Operators on document texts against plain Python versions, on small rows made up here."""

import hashlib
import itertools
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from caseflow.llm import byte_bpe, components, decontamination, line_dedup, quality, simhash

ODD_TEXTS = [None, "", " ", "\n", "a", "A b", "one two three", "\t x \r\n y \x0b z ", "é É ß 漢字 don't", "a" * 5000, "x y " * 4000, "0123 ### |||"]


def rows(spark, texts, **more):
    """A table of documents with ids from 0, a clashing column and odd rows."""
    data = [(i, t, "en", "taken", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, ids string, n_words int").repartition(3)


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


@pytest.fixture(scope="module")
def prose():
    """Made-up texts with exact copies, near copies and shared passages."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passages = ["\n".join(line(rng.randint(8, 40)) for _ in range(3)) for _ in range(4)]
    texts = []
    for i in range(60):
        parts = [line(rng.randint(1, 60)) for _ in range(rng.randint(1, 8))]
        if i % 3 == 0:
            parts.insert(rng.randint(0, len(parts)), passages[i % 4])
        texts.append("\n".join(parts))
    texts += texts[:5] + [texts[7].replace("w1 ", "v1 "), texts[8] + " end", ("short line\n" * 40).strip(), line(70) + "\n\n" + line(70)]
    return ODD_TEXTS + texts


def test_prefix_table_matches_merging_and_edits(spark):
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file)
    encoder = byte_bpe.TextEncoder(ranks)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choices(letters, k=80)) for letters in ["ab \n\t'sre1 ", "é漢 　\x1c\x85٣²'ll", "  \n\nx", "the in."] for _ in range(50)]
    for text in [t for t in ODD_TEXTS if t is not None] + texts:
        packed = encoder.encode(text)
        assert [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)] == expected.encode_ordinary(text)
        assert encoder.decode(packed).decode() == text
    for _ in range(60):
        data = "".join(rng.choices("ab  the1\né漢s", k=rng.randint(0, 900))).encode()
        start = rng.randint(0, len(data))
        stop, new = min(len(data), start + rng.randint(0, 5)), rng.randbytes(rng.randint(0, 6))
        edited = byte_bpe.PrefixEncoding(encoder.vocabulary, data)
        edited.replace(start, stop, new)
        fresh = byte_bpe.PrefixEncoding(encoder.vocabulary, data[:start] + new + data[stop:])
        assert edited.last == fresh.last and edited.tokens() == fresh.tokens()
        edited.append(b" more")
        assert edited.last == byte_bpe.PrefixEncoding(encoder.vocabulary, edited.data).last


def test_encoding_a_table(spark):
    df = byte_bpe.encode_and_decode(rows(spark, ODD_TEXTS))
    assert df.columns == ["doc_id", "text", "lang", "ids", "n_words", "decoded"]
    found = df.collect()
    assert len(found) == len(ODD_TEXTS)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in found)
    assert byte_bpe.encode_and_decode(rows(spark, ["x"]).where("false")).count() == 0


def slow_fingerprint(text):
    found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words(text)]
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_search(ids, linked):
    """The smallest id reachable from each id."""
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_near_duplicates_match_all_pairs(spark, prose):
    prints = {i: slow_fingerprint(t) for i, t in enumerate(prose)}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups_by_search(prints, links)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(rows(spark, prose)).collect()}
    assert found == {i: (prints[i], expected[i]) for i in prints}
    kept = simhash.keep_one_of_each_group(rows(spark, prose))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(rows(spark, ["x"]).where("false")).count() == 0


def test_links_of_close_numbers_match_all_pairs(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(6)]
    numbers = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.5) << rng.randrange(64) for c in centres for _ in range(40)})
    signed = {n: n - 2**64 if n >> 63 else n for n in numbers}
    df = spark.createDataFrame([(signed[n],) for n in numbers], "fingerprint long")
    links = simhash.fingerprint_links(df, max_bits=2, tile_rows=16)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    expected = groups_by_search(numbers, [(a, b) for a, b in itertools.combinations(numbers, 2) if (a ^ b).bit_count() <= 2])
    for a, b in itertools.combinations(numbers, 2):
        assert (expected[a] == expected[b]) == (found.get(signed[a], signed[a]) == found.get(signed[b], signed[b]))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(50)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(201)}) == 1 and len({found[1000 + i] for i in range(50)}) == 1
    assert found[0] != found[1000] and len(found) == 251


def test_quality_counts_match_plain_python(spark, prose):
    found = {r.doc_id: r for r in quality.judge_quality(rows(spark, prose)).collect()}
    assert len(found) == len(prose)
    for i, text in enumerate(prose):
        own, text = words(text), text or ""
        lines = [line for line in text.split("\n") if words(line)]
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        repeated = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
        covered = {k + j for k, w in enumerate(windows) if w in repeated for j in range(5)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own))
        assert not (row.kept and row.base_failed)


def test_quality_verdict_by_language(spark):
    """Made-up texts: plain sentences stay; shouting, word lists and symbols go."""
    rng = random.Random(2)
    common = quality.COMMON_WORDS["en"].split()
    rare = ["".join(rng.choices("aeioustrnl", k=7)) for _ in range(900)]
    plain = [" ".join(rng.choice(common) if rng.random() < 0.35 else rng.choice(rare) for _ in range(150)) for _ in range(40)]
    junk = [plain[0].upper(), " | ".join(rng.sample(rare, 150)), " ".join(w + "###" for w in rng.sample(rare, 100))]
    found = {r.doc_id: r.kept for r in quality.judge_quality(rows(spark, plain + junk)).collect()}
    assert [i for i, kept in sorted(found.items()) if not kept] == [40, 41, 42]
    unknown = quality.judge_quality(rows(spark, plain).withColumn("lang", F.lit(None).cast("string")))
    assert unknown.where("kept and common_distance is null").count() == len(plain)
    assert quality.judge_quality(rows(spark, plain).where("false")).count() == 0


@pytest.mark.parametrize("kind", ["symbols", "shouting", "word lists"])
def test_junk_in_a_third_of_the_rows_is_not_typical(spark, kind):
    """Made-up texts: plain sentences of many lengths stay and all junk goes, however much there is of it."""
    rng = random.Random(6)
    common = quality.COMMON_WORDS["en"].split()
    rare = ["".join(rng.choices("aeioustrnl", k=7)) for _ in range(900)]
    plain = [" ".join(rng.choice(common) if rng.random() < 0.35 else rng.choice(rare) for _ in range(rng.randint(60, 400))) for _ in range(60)]
    make = {
        "symbols": lambda text: " ".join(w + rng.choice(["###", "$$$", "&&&"]) for w in text.split()),
        "shouting": lambda text: " ".join(w.upper() + "!!" for w in text.split()),
        "word lists": lambda text: " | ".join(rng.sample(rare, 40)),
    }[kind]
    found = quality.judge_quality(rows(spark, plain + [make(text) for text in plain[:30]])).where("kept").collect()
    assert sorted(r.doc_id for r in found) == list(range(60))


def lines_without_repeats(texts, least_words):
    """Delete every line that lies in a run of enough words whose equal came earlier."""
    lines = [[(at, x) for at, x in enumerate(t.split("\n")) if words(x)] for t in texts]
    order = sorted(range(len(texts)))
    first, runs = {}, []
    for doc in order:
        for start in range(len(lines[doc])):
            for stop in range(start + 1, len(lines[doc]) + 1):
                run = lines[doc][start:stop]
                if sum(len(words(x)) for _, x in run) >= least_words:
                    content = tuple(x for _, x in run)
                    if first.setdefault(content, (doc, start)) != (doc, start):
                        runs.append((doc, {at for at, _ in run}))
    gone = {doc: set() for doc in order}
    for doc, found in runs:
        gone[doc] |= found
    return {doc: "\n".join(x for at, x in enumerate(texts[doc].split("\n")) if at not in gone[doc]) for doc in order}


def test_repeated_runs_match_all_runs(spark, prose):
    texts = [t or "" for t in prose]
    expected = lines_without_repeats(texts, 50)
    found = {r.doc_id: r for r in line_dedup.remove_repeated_runs(rows(spark, prose), least_words=50).collect()}
    assert len(found) == len(prose) and found[0].text is None
    assert {i: r.text or "" for i, r in found.items()} == expected
    assert sum(r.removed_lines for r in found.values()) > 20
    assert line_dedup.remove_repeated_runs(rows(spark, ["x"]).where("false")).count() == 0


def test_benchmark_spans_match_a_plain_search(spark, prose):
    rng = random.Random(9)
    items = [(i, " ".join(words(rng.choice(prose[12:]))[5 : 5 + n]).upper() + "!") for i, n in enumerate([3, 13, 20, 40, 5, 30, 13, 25])]
    items += [(8, items[2][1]), (9, None), (10, ""), (None, "w1 w2"), (11, "not in any text at all or anywhere else")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"block_bytes": 900}):
        found = {r.doc_id: r for r in decontamination.mark_contaminated(rows(spark, prose), benchmark, **options).collect()}
        assert len(found) == len(prose)
        hits = 0
        for i, text in enumerate(prose):
            own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            covered, by_item = set(), set()
            for item, passage in items:
                wanted = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (passage or "").lower())
                size = min(13, len(wanted))
                windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
                at = [k for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in windows] if item is not None else []
                covered |= {k + j for k in at for j in range(size)}
                by_item |= {item} if at else set()
            row = found[i]
            assert (row.n_words, row.n_hit) == (len(own), len(covered))
            assert {s.item_id for s in row.benchmark_spans} == by_item
            assert row.contaminated == (len(covered) > 0 and 20 * len(covered) >= len(own))
            hits += len(covered)
        assert hits > 100
    assert decontamination.mark_contaminated(rows(spark, prose), benchmark.where("false")).where("contaminated").count() == 0
