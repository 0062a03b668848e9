"""Token files, packing and mixing: round trips and exact rules."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import encoding, mixing, packing, token_files

TEXTS = [
    None, "", " ", "a", " lead", "two  spaces", "end ", "line\n\n next \n\n last\n ", "Ünï code   x", "it's 12,5 %",
    "<|endoftext|> plain", "a  <|endoftext|>  b<|endoftext|>.", "End<|startoftext|>ing", "<|ENDOFTEXT|>", "x<|endoftext|><|endoftext|>", "tab\t \t end", "word " * 3000, "A B\r\nC",
]
DOCS = "doc_id long, text string, length long, sequence_id string"


def whole_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name, cut", [("byte_bpe_50k.json", "before spaces"), ("word_bpe_49k.json", "at spaces")])
def test_stretches_give_the_ids_of_whole_texts(name, cut):
    encoder = encoding.Encoder(encoding.definition(os.path.join(os.environ["TOKENIZER_DIR"], name)), cut)
    for text in TEXTS:
        assert [*np.frombuffer(encoder.encode(text), "<u4"), 2] == whole_ids(name, text), repr(text)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 // 8) * bits
    assert (token_files.unpack(packed, bits, 0, 1001) == ids).all()
    assert (token_files.unpack(packed, bits, 13, 500) == ids[13:500]).all()


def test_token_files_read_back(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(10 * i, t, 1, "x") for i, t in enumerate(TEXTS)], DOCS).repartition(4)
    token_files.write_token_files(docs, scratch_dir, path, "at spaces")
    want, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = np.array(whole_ids("word_bpe_49k.json", text), "<u4")
        want.append((10 * i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.describe_tokens(spark, scratch_dir).collect())) == want
    some = token_files.read_tokens(spark, scratch_dir, 30, 50).orderBy("doc_id").collect()
    assert [(r.doc_id, r.ids) for r in some] == [(10 * i, whole_ids("word_bpe_49k.json", TEXTS[i])) for i in (3, 4, 5)]


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS * 3)], DOCS).repartition(3)
    rows = packing.pack_documents(docs, path, "before spaces").collect()
    sequences = {}
    for r in rows:
        ids = np.array(whole_ids("byte_bpe_50k.json", TEXTS[r.doc_id % len(TEXTS)]), "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    total = 3 * sum(len(whole_ids("byte_bpe_50k.json", t)) for t in TEXTS)
    assert sum(r.length for r in rows) == total
    assert len(sequences) <= -(-total // 1024) + 1


def test_configurations_hold_the_histogram():
    counts = np.random.default_rng(2).integers(0, 400, 129)
    counts[0] = 0
    plan = packing.configurations(counts, 128)
    held = np.zeros(129, int)
    for chosen, times in plan:
        assert sum(length * n for length, n in chosen.items()) <= 128
        for length, n in chosen.items():
            held[length] += n * times
    assert (held == counts).all()
    assert sum(t for _, t in plan) <= 1.02 * (counts * np.arange(129)).sum() / 128 + 1
    assert sum(t for _, t in plan) <= sum(t for _, t in packing.best_fit(counts, 128))


def test_few_pieces_are_packed_by_configurations_too():
    random_ = np.random.default_rng(37)
    counts = np.zeros(101, int)
    lengths = random_.choice(np.arange(15, 60), 5, replace=False)
    counts[lengths] = random_.integers(50, 400, 5)
    plan = packing.configurations(counts, 100)
    assert all(sum(t * chosen.get(n, 0) for chosen, t in plan) == counts[n] for n in range(101))
    assert sum(t for _, t in plan) < 0.97 * sum(t for _, t in packing.best_fit(counts, 100))


def test_sources_reach_their_targets(spark):
    rows = [(i, "w " * (1 + i % 50), s) for i, s in enumerate(["b"] * 900 + ["a"] * 300 + [None] * 20 + ["c"] * 2)]
    rows += [(5000, None, "a"), (5001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = mixing.copies_by_source(docs).collect()
    assert len(got) == len(rows)
    targets, taken = {}, {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        targets[r.source] = r.target
        taken[r.source] = taken.get(r.source, 0) + r.taken
    total = sum(r.size for r in got)
    assert sum(targets.values()) == pytest.approx(total)
    assert targets[None] == 3 * sum(r.size for r in got if r.source is None) and targets["empty"] == 0
    assert all(abs(taken[s] - t) <= max(0.03 * t, 50) for s, t in targets.items())
    assert sorted(map(str, mixing.copies_by_source(docs.repartition(2)).collect())) == sorted(map(str, got))


def test_long_documents_do_not_move_a_source_from_its_target(spark):
    sizes = {"a": [2000] + [8] * 1000, "b": [90, 80, 70, 5, 4, 3, 3, 1, 1] * 3, "c": [*range(1, 400)], "d": [700] * 9 + [1] * 300}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, all_sizes in sizes.items() for n in all_sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2):
        got = mixing.copies_by_source(docs, seed=seed).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
        assert len(got) == 4 and all(abs(r.taken - r.target) <= 0.02 * r.target for r in got), got


def test_targets_equal_those_shared_out_step_by_step(spark):
    sizes = [("a", 10, 1.0), ("b", 500, 2.0), ("c", 20, 3.0), ("d", 4000, 1.0), (None, 7, 2.0), ("e", 0, 3.0)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long, weight double")).collect()}
    want, free = {}, dict((s, (n, w)) for s, n, w in sizes)
    left = sum(n for _, n, _ in sizes)
    while free:
        level = left / sum(w for _, w in free.values())
        full = {s: 3.0 * n for s, (n, w) in free.items() if w * level > 3 * n}
        if not full:
            want |= {s: w * level for s, (_, w) in free.items()}
            break
        want |= full
        left -= sum(full.values())
        free = {s: v for s, v in free.items() if s not in full}
    assert got == pytest.approx(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.copies_by_source(docs).count() == 0
    assert packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
