"""Shards, token files and archives, checked by exact laws and round trips on small rows made up here."""

import os
import random
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F

from caseflow.llm import queries, sharding, token_orc, warc_zip
from caseflow.session import new_work_dir

TEXTS = [None, "", "a b", "Hello, world!!  it's 42", "é É 漢字 \x1c ٣² <|endoftext|>", "word " * 3000, "a b"]


def test_draws_follow_the_hypergeometric_law():
    rng = random.Random(4)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 6) < 0.05 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.1
    assert [sharding.draw_hypergeometric(rng, *x) for x in [(0, 5, 3), (5, 0, 3), (4, 4, 8), (3, 9, 0)]] == [0, 3, 4, 0]
    large = sharding.draw_hypergeometric(rng, 10**12, 39 * 10**12, 10**9)
    assert abs(large - 10**9 / 40) < 10 * (10**9 / 40) ** 0.5


def test_matrix_has_exact_margins():
    matrix = sharding.communication_matrix([5, 0, 11, 7], [6, 6, 6, 5], seed=1)
    assert [sum(line) for line in matrix] == [5, 0, 11, 7]
    assert [sum(column) for column in zip(*matrix)] == [6, 6, 6, 5]


@pytest.mark.parametrize("rows", [0, 3, 1003])
def test_shards_are_exact_and_repeatable(spark, rows):
    df = spark.range(rows).select(F.when(F.col("id") > 1, F.col("id")).alias("doc_id"), F.lit("x").alias("_order"), F.lit("y").alias("count"))
    found = [r.asDict() for r in sharding.shuffle_into_shards(df, shards=10).collect()]
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sum(map(len, slots.values())) == rows
    assert all(sorted(own) == list(range(len(own))) and rows // 10 <= len(own) <= -(-rows // 10) for own in slots.values())
    again = [r.asDict() for r in sharding.shuffle_into_shards(df.repartition(7), shards=10).collect()]
    assert sorted(map(str, found)) == sorted(map(str, again))
    if rows > 1000:  # neighbours part: no shard holds a run of the input
        assert len({r["shard"] for r in found if r["doc_id"] and r["doc_id"] < 60}) == 10


def test_checksums_are_those_of_the_texts_in_the_shards(spark, folders, monkeypatch):
    """Texts replaced on their way into the shards show in size and checksum."""
    deal = sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda df, **more: deal(df, **more).withColumn("text", F.lit("other")))
    found = queries.sharded_documents(spark, folders["sf0.001"]).select("size", "text_crc32").distinct().collect()
    assert [tuple(r) for r in found] == [(21, zlib.crc32(b"other"))]


def test_token_files_give_back_the_tokenizer_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("ab' .\n\tÉé1９漢́ -", k=50)) for _ in range(80)]
    path = new_work_dir(spark, "test") + "/tokens"
    token_orc.write_token_ids(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), path, file, end_id=2)
    stored = token_orc.read_token_ids(spark, path)
    found = {r.doc_id: r for r in token_orc.with_starts(stored.withColumn("n_tokens", F.size("ids").cast("long")).withColumn("crc", token_orc.ids_crc32(F.col("ids")))).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].ids, found[i].start, found[i].crc) == (ids, start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [r.doc_id for r in token_orc.read_token_ids(spark, path, wanted=[3]).collect()] == [3]
    order = [orc.read_table(os.path.join(path.removeprefix("file:"), f))["doc_id"].to_pylist() for f in sorted(os.listdir(path.removeprefix("file:"))) if f.endswith(".orc")]
    assert sum(order, []) == list(range(len(texts)))


def test_new_words_of_letters_skip_normalizing_and_cutting():
    """They make up nearly all new words, and passing them through the whole tokenizer takes several times as long."""
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.encode_special_tokens = True
    passed = []

    class Watched:
        normalizer, pre_tokenizer, model = whole.normalizer, whole.pre_tokenizer, whole.model

        def encode(self, text, **more):
            passed.append(text)
            return whole.encode(text, **more)

    text = "Unhabitten ñandúes, ΩΜΈΓΑ Жёлтый. unhabitten H\u0331a 7\u2003ΑΣ \u0958. 7\u2003ΑΣ"
    found = token_orc.WordTokenizer(Watched()).encode(pa.array([text, ""]), end_id=2)
    assert found.to_pylist() == [[*whole.encode(text, add_special_tokens=False).ids, 2], [2]]
    assert passed == [",", ".", "H\u0331a", "7\u2003ΑΣ", "\u0958."]


def test_a_word_is_looked_up_once_whatever_marks_follow():
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = token_orc.WordTokenizer(whole)
    texts = [
        "zorbel zorbel, zorbel. zorbel; zorbel!?",
        "it's. o's,'s x'.s <|endoftext|>. a.b,c 3.5% \u0130. H\u0331. \u0958. \u1e96, \u03a3\u03b1\u03a3. \u00c9t\u00e9, e\u0301. a.\u0301 b=\u0338.",
    ]
    expected = [[*whole.encode(text, add_special_tokens=False).ids, 2] for text in texts]
    assert words.encode(pa.array(texts), end_id=2).to_pylist() == expected
    assert [word for word in words.words if "zorbel" in word] == ["zorbel"]


def test_zip64_directory(tmp_path, monkeypatch):
    """Low limits make the zip module write 64-bit entries for small members."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    with zipfile.ZipFile(tmp_path / "a.zip", "w", zipfile.ZIP_STORED) as archive:
        archive.comment = b"PK and more"
        for i in range(5):
            archive.writestr(f"m{i}", str(i) * 30)
    store, inner = warc_zip.file_system(str(tmp_path / "a.zip"))
    with store.open_input_file(inner) as file:
        members = warc_zip.read_directory(file)
        assert [file.read_at(m.size, warc_zip.member_start(file, m)) for m in members.values()] == [str(i).encode() * 30 for i in range(5)]


def test_archives_give_back_all_pages(spark):
    pages = [(0, "http://a.example/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (3, "u", ""), (None, "u", "<p>é</p>"), (4, "v\r\nX: 1", "a\r\n\r\nb" * 9000), (None, "w", "alone")]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload string")
    archives = warc_zip.write_archives(df, new_work_dir(spark, "test") + "/warc")
    found = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload).decode()) for r in warc_zip.read_archives(archives).collect()), key=str)
    assert found == sorted(
        [(0, "response", None, 9, "<p>é</p>"), (1, "revisit", 0, 9, None), (2, "response", None, 0, b""), (3, "revisit", 2, 0, None)]
        + [(None, "revisit", 0, 9, None), (4, "response", None, 54000, "a\r\n\r\nb" * 9000), (None, "response", None, 5, "alone")],
        key=str,
    )
    one = archives.first()["archive"]
    store, inner = warc_zip.file_system(one)
    with store.open_input_file(inner) as file:
        start, lines = warc_zip.read_index(file)
    assert warc_zip.read_record(one, start + lines[-1]["offset"], lines[-1]["length"])["page_id"] == lines[-1]["page"]
    assert warc_zip.read_archives(warc_zip.write_archives(df.where("false"), new_work_dir(spark, "test") + "/warc")).count() == 0
