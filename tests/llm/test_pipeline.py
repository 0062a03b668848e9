"""Stages of the corpus pipeline on tables that hold some rows twice."""

import random

import corpus_pipeline
from tidepool.llm import mixing

DOCS = "doc_id long, text string, source string"


def test_repeated_rows_stay_once(spark):
    # Texts made up for this test; row 2 was loaded twice, and id 5 names two texts.
    rows = [(1, "Blue É", "a"), (2, "blue É", "a"), (2, "blue É", "a"), (3, None, "b"), (4, "", None), (5, "red", "a"), (5, "green", "a"), (6, "RED", "b")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = corpus_pipeline.drop_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == [(2, "blue É", "a"), (4, "", None), (5, "green", "a"), (6, "RED", "b")]


def test_mix_gives_each_row_its_own_copies(spark):
    rows = [(i // 2, "w " * (1 + i % 7 // 2), "ab"[i % 3 // 2]) for i in range(400)] + [(900, "w w", None)] * 2
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    copies = mixing.copies_by_source(docs).groupBy("source").sum("copies", "taken").collect()
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    got = mixed.groupBy("source").agg({"*": "count"}).collect()
    assert mixed.columns == docs.columns
    assert dict(map(tuple, got)) == {r.source: r["sum(copies)"] for r in copies if r["sum(copies)"]}
    sizes = mixed.groupBy("source").agg(mixing.F.sum(mixing.document_size(mixed.text))).collect()
    assert dict(map(tuple, sizes)) == {r.source: r["sum(taken)"] for r in copies if r["sum(copies)"]}


def words(low, high):
    return " ".join(f"w{n}" for n in range(low, high))


def test_one_of_each_group_of_near_copies_stays(spark):
    # Texts made up for this test: 2 and 7 differ from 5 at their ends, 9 shares only half of it.
    rows = [(5, words(0, 60), "a"), (2, words(0, 61), "b"), (7, words(1, 60), None), (9, words(30, 90), "a"), (3, None, "a"), (4, "", "a"), (6, "one two", "a")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [2, 3, 4, 6, 9]
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_toxic_documents_go_and_others_stay(spark, scratch_dir):
    # Texts made up for this test, with harmless words in place of insults.
    pick = random.Random(2)

    def text(toxic):
        plain = [f"plain{pick.randrange(200)}" for _ in range(60)]
        return " ".join(plain[:30] + toxic * [f"vile{pick.randrange(5)}" for _ in range(12)] + plain[30:])

    rows = [(n, text(n % 4 == 0), "a") for n in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", "b")], DOCS).repartition(3)
    spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(500)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    got = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [n for n in range(600) if n % 4] + [1000, 1001]


def test_packed_sequences_have_no_gaps(spark):
    rows = [(1, words(0, 900), "a"), (2, None, "a"), (3, "", None), (4, "one two", "b")]
    got = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {r.doc_id for r in got} == {1, 2, 3, 4}
    for sequence in {r.sequence_id for r in got}:
        end = 0
        for piece in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 1024
