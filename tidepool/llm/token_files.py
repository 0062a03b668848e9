"""Token files: documents as ids of the fewest bits, in blocks that can be read alone.

A row of a token file is one block: documents in ascending order, the offset
where each one ends, and their ids, each in the same number of bits. Eight ids
always fill whole bytes, so numpy reads any stretch of a block without going
through what precedes it. Spark writes and commits the files, so they can lie
in any store that it reaches.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.encoding import definition, encoder, vocabulary_bits
from tidepool.runtime import new_run_dir
from tidepool.sources.tables import read_input

BLOCK_IDS = 1 << 18
BLOCK = pa.schema(
    [(c, pa.int64()) for c in ("shard", "before", "first_doc", "last_doc")]
    + [("bits", pa.int32()), ("docs", pa.binary()), ("ends", pa.binary()), ("total", pa.int64()), ("ids", pa.binary())]
)
BLOCK_DDL = "shard long, before long, first_doc long, last_doc long, bits int, docs binary, ends binary, total long, ids binary"


def _lanes(bits: int) -> Iterator[tuple[int, int, int, int]]:
    """For each of eight ids: its number, first byte, shift in it, and number of bytes it touches."""
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        yield k, byte, shift, (shift + bits + 7) // 8


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store every id in ``bits`` bits; the last group is filled up with zeros."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for k, byte, shift, touched in _lanes(bits):
        value = groups[:, k] << np.uint64(shift)
        for j in range(touched):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a packed block."""
    low, high = start // 8, -(-stop // 8)
    groups = np.frombuffer(packed, np.uint8, (high - low) * bits, low * bits).reshape(-1, bits)
    out = np.empty((high - low, 8), "<u4")
    mask = np.uint64((1 << bits) - 1)
    for k, byte, shift, touched in _lanes(bits):
        value = np.zeros(len(groups), np.uint64)
        for j in range(touched):
            value |= groups[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & mask
    return out.reshape(-1)[start - 8 * low : stop - 8 * low]


def _blocks(tokenizer: str, cut: str, end_id: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer, cut).encode, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        docs, parts, held, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // 4 for p in parts], dtype=np.int64)
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = dict(shard=shard, before=before, first_doc=docs[0], last_doc=docs[-1], bits=bits)
            row |= dict(docs=np.array(docs, np.int64).tobytes(), ends=ends.tobytes(), total=held, ids=pack(ids, bits))
            return pa.RecordBatch.from_pylist([row], BLOCK)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                parts.append(encode(text.as_py()) + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    before += held
                    docs, parts, held = [], [], 0
        if docs:
            yield block()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, cut: str = "nowhere", end_id: int = 2) -> None:
    """Encode documents and write them to ``path`` in ascending order of doc_id.

    ``docs`` has doc_id (never null) and text; other columns are ignored. Every
    document ends in ``end_id``; a null or empty text is that id alone.
    """
    tokenizer = definition(tokenizer_path)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranged = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ranged.mapInArrow(_blocks(tokenizer, cut, end_id, vocabulary_bits(tokenizer)), BLOCK_DDL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """Read documents back as doc_id and ids; with ``low`` and ``high``, only blocks with such doc_ids are opened."""
    blocks = _between(spark.read.schema(BLOCK_DDL).parquet(path), low, high)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, _, _, ids in _documents(batches):
            if (low is None or doc >= low) and (high is None or doc <= high):
                yield pa.RecordBatch.from_arrays([pa.array([doc]), pa.array([ids.astype(np.int32)])], ["doc_id", "ids"])

    return blocks.mapInArrow(run, "doc_id long, ids array<int>")


def _between(blocks: DataFrame, low: int | None, high: int | None) -> DataFrame:
    if low is not None:
        blocks = blocks.where(F.col("last_doc") >= low)
    return blocks if high is None else blocks.where(F.col("first_doc") <= high)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Each document's doc_id, shard, ids before it in the shard, and ids."""
    for batch in batches:
        for r in batch.to_pylist():
            ends = np.frombuffer(r["ends"], np.int64).tolist()
            ids = unpack(r["ids"], r["bits"], 0, ends[-1])
            for doc, start, end in zip(np.frombuffer(r["docs"], np.int64).tolist(), [0, *ends], ends):
                yield doc, r["shard"], r["before"] + start, ids[start:end]


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc, shard, at, len(ids), zlib.crc32(ids.tobytes())) for doc, shard, at, ids in _documents([batch])]
        names = ["doc_id", "shard", "at", "n_tokens", "ids_crc32"]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def describe_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: ids of all documents before it, its ids, and their checksum."""
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    shards = blocks.groupBy("shard").agg(F.min("first_doc").alias("first"), F.sum("total").alias("size"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    found = blocks.mapInArrow(_summary, "doc_id long, shard long, at long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select("doc_id", (F.col("earlier") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files of the lower-case vocabulary and describe what the files hold."""
    path = new_run_dir(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_input(spark, tables_dir, "documents"), path, vocabulary, "at spaces")
    return describe_tokens(spark, path)
