"""The filtering steps in turn on made-up documents: what must go goes, all else stays whole."""

from __future__ import annotations

import random

import corpus_pipeline
from meterline.llm import byte_bpe, repeated_passages
from meterline.llm.texts import Remembered, tokenizer_file


def prose(draw: random.Random, n_words: int) -> str:
    return " ".join("".join(draw.choice("abcdefghiklmnoprstué") for _ in range(draw.randint(2, 9))) for _ in range(n_words))


def test_pipeline_keeps_clean_texts_whole(spark, tmp_path):
    draw = random.Random(12)
    clean = [prose(draw, 90) for _ in range(8)] + [f"kept � mark {prose(draw, 60)}"]
    passage, question = "漢" + prose(draw, 60), prose(draw, 15)
    near = clean[0].split(" ")
    near[5] = "changed"
    marked = [f"own � start {i} {prose(draw, 40)} " for i in range(2)]
    rows = [(i, text) for i, text in enumerate(clean)]
    rows += [(20, " ".join(near)), (21, clean[1]), (None, clean[2]), rows[3], (30, "few words"), (31, None), (32, "")]
    rows += [(40, marked[0] + passage), (41, marked[1] + passage), (50, f"{prose(draw, 40)} {question} {prose(draw, 40)}")]
    docs = spark.createDataFrame([(i, t, {"k": 1}, "x") for i, t in rows], "doc_id long, text string, tags map<string,int>, row string")
    benchmark = spark.createDataFrame([("q", question), (None, None)], "item_id string, text string")

    for name, table in (("full", docs), ("empty", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        benchmark.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        left = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert left.columns == [*docs.columns, "token_ids"]
        got = {r.doc_id: r for r in left.collect()}
        if table is not docs:
            assert not got
            continue
        assert sorted(got) == [*range(len(clean)), 40, 41] and left.count() == len(got)
        assert [got[i].text for i in range(len(clean))] == clean
        # One of the two keeps the passage they share.
        texts = {i: got[i].text for i in (40, 41)}
        with_passage = [i for i, text in texts.items() if text == marked[i - 40] + passage]
        assert len(with_passage) == 1
        other = 81 - with_passage[0]
        # A repeated passage may take the characters before it that also repeat.
        assert marked[other - 40].startswith(texts[other]) and len(marked[other - 40]) - len(texts[other]) <= 2
        vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
        again = left.select("text", "token_ids", byte_bpe.encode_and_decode(left.text, vocabulary).alias("both"))
        assert all(bytes(r.both.decoded) == r.text.encode() and r.both.ids == r.token_ids for r in again.collect())


def test_one_place_of_each_repeated_string_stays(spark):
    draw, length = random.Random(4), 12
    parts = ["".join(draw.choice("ab") for _ in range(draw.randint(5, 40))) for _ in range(12)]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 6))) for _ in range(60)] + ["a" * 90, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    order = {r.doc_id: r.own for r in docs.selectExpr("doc_id", "xxhash64(doc_id, coalesce(text, '')) AS own").collect()}
    places = sorted((order[i], at, i) for i, text in enumerate(texts) for at in range(len(text or "") - length + 1))
    seen, covered = set(), {i: set() for i in order}
    for _, at, i in places:
        string = texts[i][at : at + length]
        if string in seen:
            covered[i].update(range(at, at + length))
        seen.add(string)
    for row in repeated_passages.find_repeats(docs, length, keep_one=True).collect():
        assert {b for s in row.spans for b in range(s.start, s.end)} == covered[row.doc_id]


def test_one_pass_encodes_and_decodes(spark):
    texts = ["don't 漢字 😀", "", None, "x" * 3000, "a b"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    both = byte_bpe.encode_and_decode(docs.text, vocabulary)
    for row in docs.select("text", both.alias("c"), byte_bpe.encode(docs.text, vocabulary).alias("ids")).collect():
        assert bytes(row.c.decoded) == (row.text or "").encode() and row.c.ids == row.ids


def test_only_the_results_in_use_are_remembered():
    first, second = Remembered(1 << 20), Remembered(1 << 20)
    first.open().update(dict.fromkeys(range(50)))
    assert len(first.open()) == 50
    second.open()[1] = 1
    assert not first and len(second) == 1
    second.update(dict.fromkeys(range(100)))
    assert not second.open()
