"""Each operator against a plain version on a few made-up rows.

The rows hold NULL, empty and very long texts, ties, repeated rows and a column whose
name clashes with an operator's own.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm import (
    byte_bpe, decontamination, quality_rules, repeated_passages, similar_documents,
    token_counts, token_shards, warc,
)
from meterline.llm.components import connected_components
from meterline.llm.texts import SPLIT_PATTERN, split_pieces, tokenizer_file


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgé") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    prose = [" ".join(draw.choice(words) for _ in range(draw.randint(20, 120))) for _ in range(25)]
    near = prose[0].split(" ")
    near[10] = "changed"
    return [
        *prose, None, "", "  \n\t ", "one two", prose[0], " ".join(near), prose[1] + "\n" + prose[2],
        "Spam! " * 50, "a # b | c $ " * 30, "x" * 20_000, "<|endoftext|> 漢字 😀\x00 don't", prose[3][:250] * 3,
    ]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t, 7) for i, t in enumerate(texts)] + [(0, texts[0], 7)]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long").repartition(3)


def test_quality_rules(docs, rows):
    ledger = quality_rules.evaluate_rules(docs).cache()
    expected = Counter()
    for i, text, _ in rows:
        words = (text or "").split()
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        expected[i, len(words), sum(map(len, words)), len(inside)] += 1
    got = ledger.select("doc_id", "n_words", "word_chars", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == expected
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == {r.doc_id for r in ledger.where(quality_rules.passes(quality_rules.PROSE_POLICY)).collect()}
    assert 0 in kept and 26 not in kept
    effects = quality_rules.ablations(ledger, [quality_rules.PROSE_POLICY]).collect()
    few = next(r for r in effects if r.rule == "few_words")
    assert few.n_broken == ledger.where("n_words < 10").count() and few.n_only <= few.n_broken


def test_token_counts_and_ids(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows}
    assert len(counted) == len(rows) and {r.doc_id: r.n_tokens for r in counted} == expected

    tiktoken = pytest.importorskip("tiktoken")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={}
    )
    encoded = byte_bpe.encode_documents(docs, ranks)
    decoded = encoded.withColumn("text", byte_bpe.decode(F.col("token_ids"), ranks)).collect()
    texts = {i: t or "" for i, t, _ in rows}
    assert all(r.token_ids == plain.encode_ordinary(texts[r.doc_id]) for r in decoded)
    assert all(bytes(r.text) == texts[r.doc_id].encode() for r in decoded)


def test_pieces_merged_side_by_side_equal_pieces_merged_alone():
    regex = pytest.importorskip("regex")
    codec = byte_bpe.Codec(tokenizer_file("byte_bpe_50k.tiktoken"))
    draw = random.Random(5)
    texts = ["", "\x00", "a" * 63, "a" * 65, " " * 40, *(
        "".join(draw.choices("ab 'sthe1\n\r\t\x1c\x1f\x00._!" + "é漢" * (i % 2), k=draw.randrange(90))) for i in range(3000)
    )]
    for text, packed in zip(texts, codec.encode(texts), strict=True):
        pieces = regex.findall(SPLIT_PATTERN, text)
        assert split_pieces(text) == pieces
        alone = [i for piece in pieces for i in byte_bpe.merge_piece(piece.encode(), codec.ranks)]
        assert np.frombuffer(packed, "<i4").tolist() == alone


def test_benchmark_passages(spark, docs, rows):
    texts = [t for _, t, _ in rows]
    passage = " ".join(texts[4].split()[3:17]).upper().replace("É", "é")
    items = spark.createDataFrame([(1, passage), (2, "one, TWO"), (None, None), (3, "")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items)
    hits = {
        r.doc_id: (r.items, r.n_hit)
        for r in found.withColumn("n_hit", decontamination.words_covered(F.col("spans"))).collect() if r.spans
    }
    assert hits == {4: (["1"], 14), 28: (["2"], 2)}
    assert decontamination.drop_contaminated(docs, items).count() == len(rows) - 2


def test_repeated_passages(docs, rows):
    data = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(b[k : k + 200] for _, b in data for k in range(len(b) - 199))
    expected = Counter()
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected[i, np.frombuffer(b, np.uint8)[~gone].tobytes()] += 1
    found = repeated_passages.find_repeats(docs)
    left = found.select("doc_id", repeated_passages.without(F.col("body"), F.col("spans")).alias("left"))
    assert Counter((r.doc_id, bytes(r.left)) for r in left.collect()) == expected


def test_a_phrase_amid_many_texts_is_not_a_repeat(spark):
    draw = random.Random(8)
    footer = "".join(draw.choices("abcdefgh ", k=190))
    texts = ["".join(draw.choices("ijklmnop ", k=300)) + footer + "".join(draw.choices("ijklmnop ", k=300)) for _ in range(3000)]
    texts += [text[:600] + "".join(draw.choices("qrst", k=200)) for text in texts[:2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    repeats = repeated_passages.find_repeats(docs)
    # Surroundings are counted, never brought together in one task by their phrase.
    assert "MapInArrow" not in repeats._jdf.queryExecution().toString()
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in repeats.collect() if r.spans}
    assert found == {i: [(0, 600)] for i in (0, 1, 3000, 3001)}


def test_similar_documents(docs, rows):
    linked = similar_documents.link_similar(docs, width=4, percent=85).collect()
    assert len(linked) == len(rows)
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {r.id: r.component_id for r in linked} == root
    assert {r.id: r.n_shingles for r in linked} == {i: len(s) for i, s in sets.items()}


def test_documents_delivered_twice_stay_once(spark):
    texts = [t for t in made_up_texts()[:25] if len(t) > 250]
    a, b, c, d = texts[:4]
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, "another text under that id"), (4, d + " more")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string").repartition(3)
    kept = similar_documents.keep_one_of_each(docs)
    expected = Counter([(1, a, "x"), (2, b, "x"), (None, c, "x"), (3, d, "x"), (3, "another text under that id", "x")])
    assert Counter(map(tuple, kept.collect())) == expected
    assert Counter(map(tuple, repeated_passages.drop_repeats(kept).collect())) == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b")
    assert {r.root for r in connected_components(links).collect()} == {0}


def test_warc_round_trip(spark, docs, rows, scratch_dir):
    pages = docs.withColumn("url", F.concat(F.lit("http://x/"), "doc_id"))
    warc.write_warc(warc.page_records(pages, key="doc_id", html="text"), f"{scratch_dir}/warc")
    records = warc.read_warc(spark, f"{scratch_dir}/warc")
    firsts = {}
    for i, text, _ in rows:
        firsts.setdefault((text or "").encode(), i)
    got = records.collect()
    assert len(got) == len(rows)
    for r in got:
        i = int(r.record_id.rsplit(":", 1)[1])
        payload = (rows[i][1] or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload)
        assert r.record_type == ("response" if firsts[payload] == i else "revisit")
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    assert records.where("record_type = 'revisit' AND target_uri LIKE 'http%'").count() == sum(
        r.record_type == "revisit" for r in got
    )


def test_token_shards(docs, rows, scratch_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    shards = token_shards.write_shards(docs, f"{scratch_dir}/ids", tokenizer_file("word_bpe_49k.json"))
    got = sorted(token_shards.read_shards(shards, f"{scratch_dir}/ids").collect(), key=lambda r: r.start)
    start = 0
    for r, (i, text, _) in zip(got, sorted(rows, key=lambda row: row[0]), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r.key, r.start, r.n_tokens, zlib.crc32(r.ids)) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_part_of_a_packed_document():
    ids = np.random.default_rng(3).integers(2, 12, 30_000)
    ids[[9_999, 29_999]] = 1
    shard = token_shards.Shard(token_shards.shard_bytes([4, None], [10_000, 20_000], ids, 1))
    assert shard.keys == [4, None] and len(shard.symbols) < len(ids)
    assert (shard.document(1, 50, 777) == ids[10_050:10_777]).all()
