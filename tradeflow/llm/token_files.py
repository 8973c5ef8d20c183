"""Token-id files in patched frame-of-reference blocks.

A token store is a Parquet folder whose rows are chunks of whole documents in
id order.  A chunk's ids are cut into blocks of ``BLOCK_IDS``.  A block holds
the differences to its smallest id, packed at the width that most of them need;
the few larger ones are listed after it with their positions.  Each chunk keeps
the byte offset of every block, so a range of ids is read without the rest.

A block is laid out little-endian: smallest id (4 bytes), ids (2), exceptions
(2), width in bits (1), packed differences, exception positions (2 each),
exception differences (4 each).
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 4096
CHUNK_IDS = 1 << 17
PACKED_SHARE = 0.95  # of a block's ids, at least, fit its width
CACHED_WORDS = 5 << 18
HEADER = struct.Struct("<IHHB")

# The split rule of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class LooseSpace(Exception):
    """A space that does not begin a word."""


class Encoder(dict):
    """Ids of whole texts from the tokenizers library, each distinct word looked up once.

    With a byte-level BPE no token crosses from a word into the space before
    the next one, so words are encoded one by one and kept here as bytes.
    Texts with loose spaces take the library's own path from end to end, and
    so do words with rare letters or added tokens.  Words are kept up to a
    fixed number; frequent ones come early.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.spaced = ["\0", *(token for token in added if " " in token)]
        self.rare = regex.compile("|".join(["[\u0250-\U0010FFFF]", *map(regex.escape, added)]))
        # Printable stand-ins of the 256 bytes in the vocabulary.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in plain]
        self.letters = {byte: byte for byte in plain} | {byte: 256 + i for i, byte in enumerate(others)}

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[:1] == " " and not word[1:2].strip():
            raise LooseSpace
        if self.rare.search(word):
            ids = self._whole(word)
        elif word.strip(" ").isalpha() or len(pieces := PIECES.findall(word)) == 1:
            spelled = word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.library.model.tokenize(spelled)]).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, pieces))
        if len(self) < CACHED_WORDS and len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        try:
            if any(token in text for token in self.spaced):
                raise LooseSpace
            ids = b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
        except LooseSpace:
            ids = self._whole(text)
        return np.frombuffer(ids, np.uint32)


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The Python worker's encoder, kept from task to task."""
    return Encoder(path)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most 65,535 ids."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype(">u4")
    fits = int(np.partition(rest.astype(np.uint32), int(PACKED_SHARE * (len(ids) - 1)))[int(PACKED_SHARE * (len(ids) - 1))])
    width = fits.bit_length()
    large = np.flatnonzero(rest >= (1 << width))
    lane = 16 if width <= 16 else 32
    bits = np.unpackbits(rest.astype(f">u{lane // 8}").view(np.uint8)).reshape(-1, lane)[:, lane - width :]
    head = HEADER.pack(least, len(ids), len(large), width)
    return head + np.packbits(bits).tobytes() + large.astype("<u2").tobytes() + rest[large].astype("<u4").tobytes()


def unpack_block(data: bytes, offset: int = 0) -> np.ndarray:
    least, count, exceptions, width = HEADER.unpack_from(data, offset)
    at = offset + HEADER.size
    size = (count * width + 7) // 8
    lane = 16 if width <= 16 else 32
    bits = np.zeros((count, lane), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, at)
    bits[:, lane - width :] = np.unpackbits(packed, count=count * width).reshape(count, width)
    ids = np.packbits(bits).view(f">u{lane // 8}").astype(np.uint32)
    large = np.frombuffer(data, "<u2", exceptions, at + size)
    ids[large] = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
    return ids + np.uint32(least)


def read_ids(data: bytes, blocks: list[int], start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a chunk, from the blocks that hold them alone."""
    if stop <= start:
        return np.zeros(0, np.uint32)
    first = start // BLOCK_IDS
    found = np.concatenate([unpack_block(data, blocks[i]) for i in range(first, (stop - 1) // BLOCK_IDS + 1)])
    return found[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]


def write_tokens(documents: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``END_ID``, and write a token store in id order.

    Null texts are empty; a null id comes first; rows with the same id follow
    each other in text order.  Other columns are ignored.  An empty table
    gives an empty store.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"shard int, start long, ids array<{kind}>, sizes array<long>, blocks array<int>, data binary"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start, held, owners = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0, [], []

        def chunk() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            packed = [pack_block(tokens[i : i + BLOCK_IDS]) for i in range(0, len(tokens), BLOCK_IDS)]
            blocks = np.cumsum([0, *map(len, packed[:-1])])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()), pa.array([start]),
                    pa.ListArray.from_arrays(pa.array([0, len(owners)], pa.int32()), pa.concat_arrays(owners)),
                    pa.array([[len(ids) for ids in held]], pa.list_(pa.int64())),
                    pa.array([blocks.tolist()], pa.list_(pa.int32())), pa.array([b"".join(packed)]),
                ],
                ["shard", "start", "ids", "sizes", "blocks", "data"],
            )

        size = 0
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                held.append(np.append(encode(text.as_py()), np.uint32(END_ID)))
                owners.append(batch.column("id").slice(row, 1))
                size += len(held[-1])
                if size >= CHUNK_IDS:
                    yield chunk()
                    start, size, held, owners = start + size, 0, [], []
        if held:
            yield chunk()

    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(task, schema).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in a token store, from its decoded ids.

    ``start`` counts the ids of all documents before it in the whole store.
    """
    store = spark.read.parquet(path)
    kind = store.schema["ids"].dataType.elementType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                data, blocks, sizes = one["data"].as_py(), one["blocks"].as_py(), one["sizes"].as_py()
                ends = np.cumsum(sizes)
                tokens = read_ids(data, blocks, 0, int(ends[-1])).astype("<u4")
                sums = [crc32(tokens[end - size : end]) for end, size in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([one["shard"].as_py()] * len(sizes), pa.int32()), one["ids"].values,
                        pa.array(one["start"].as_py() + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64()),
                    ],
                    ["shard", "id", "start", "n_tokens", "ids_crc32"],
                )

    documents = store.mapInArrow(task, f"shard int, id {kind}, start long, n_tokens long, ids_crc32 long")
    length = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    shards = store.select("shard", length.alias("length")).groupBy("shard").agg(F.sum("length").alias("length"))
    before = F.sum("length").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return documents.join(shards, "shard").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenize(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write documents to a new token store in the shared work folder and report what it holds."""
    path = new_work_dir(spark, "tokens")
    write_tokens(documents, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_documents(spark, path).withColumnRenamed("id", "doc_id")


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum in a token store written from all documents."""
    return tokenize(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
