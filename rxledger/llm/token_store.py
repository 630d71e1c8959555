"""Store token ids in compressed binary files that allow reading any document with one small request.

Each document's token ids are serialized as little-endian integers and compressed into a separate zstandard frame.
Short frames compress poorly alone, so all frames share a dictionary trained on token id arrays. A store contains:

- ``dictionary.zdict``;
- ``tokens/NAME.bin``, a shard's frames in ascending document id order, readable with ``zstd -d -D dictionary.zdict``;
- ``tokens/NAME.idx``, a Parquet file with each frame's ``doc_id``, ``offset``, ``length`` and ``n_tokens``, whose
  metadata holds the dictionary's SHA-256 and the integer type;
- ``shards-ID/``, a Parquet table with each shard's name, document id range and global token offset;
- ``manifest.json``, which references that table and is written last.

Tasks read and write shards through PyArrow's file systems (local, HDFS, S3, GCS, Azure). Each task attempt uses a
unique shard name and only shards listed in the table are valid, so a lost executor can't corrupt the store.
"""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxledger.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffers,
    chunk_by_size,
    chunk_texts,
)
from rxledger.llm.rows import doc_key, sanitize_text
from rxledger.llm.token_ids import Encoder, Vocabulary
from rxledger.runtime import new_id
from rxledger.sources import files

DECODE_BATCH_TOKENS = 2**20

_SHARD_SCHEMA = pa.schema(
    {
        "number": pa.int32(),
        "name": pa.string(),
        **dict.fromkeys(
            ["first_id", "last_id", "documents", "tokens", "bytes"], pa.int64()
        ),
    }
)
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "offset", "length", "n_tokens"], pa.int64())
)

# Batches of consecutive documents, as (document ids, token id array per document).
EncodedBatches = Iterator[tuple[pa.Array, list[np.ndarray]]]


@dataclass(frozen=True)
class StoreSettings:
    """Compression and sharding settings for a token store.

    The dictionary is trained on at most ``sample_documents`` whole texts, each no larger than ``sample_text_bytes``.
    ``shards`` defaults to the number of input partitions.
    """

    dictionary_bytes: int = 64 * 2**10
    sample_documents: int = 2_000
    sample_text_bytes: int = 8 * 2**10
    level: int = 3
    shards: int | None = None


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe="/:@"))


def _as_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> EncodedBatches:
    encoder = Encoder(vocabulary)
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            # Copy the ids, since a zero-copy slice would keep the whole batch in memory.
            yield pa.concat_arrays([batch["id"][chunk]]), encoder.encode(
                batch["text"][chunk]
            )


def _train_dictionary(
    texts: DataFrame, vocabulary: Vocabulary, settings: StoreSettings
) -> bytes:
    """Train a compression dictionary on a sample of short documents. Return empty bytes if there is too little data."""
    sample_key = F.pmod(F.xxhash64("id", "digest"), F.lit(2**40))
    fraction = 2 * settings.sample_documents / max(texts.count(), 1)
    candidates = texts.where(
        (sample_key < fraction * 2**40)
        & (F.octet_length("text") <= settings.sample_text_bytes)
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, token_arrays in _encode_batches(batches, vocabulary):
            yield pa.record_batch({"ids": [ids.tobytes() for ids in token_arrays]})

    sample = (
        candidates.orderBy(sample_key)
        .limit(settings.sample_documents)
        .mapInArrow(serialize, "ids binary")
    )
    training_data = sorted(bytes(row.ids) for row in sample.collect())
    with suppress(zstandard.ZstdError):
        dictionary = zstandard.train_dictionary(
            settings.dictionary_bytes, training_data, k=256, d=6, level=settings.level
        )
        return dictionary.as_bytes()
    return b""


@dataclass(frozen=True)
class _ShardIO:
    """Reads and writes the shards of one store, on an executor or the driver."""

    folder: str
    dictionary: bytes

    def write(self, batches: EncodedBatches, level: int, shard_number: int) -> dict:
        """Stream sorted documents into a new shard and return its metadata."""
        fs, root = _resolve_file_system(self.folder)
        fs.create_dir(f"{root}/tokens")
        name = f"{shard_number:06}-{uuid.uuid4().hex[:12]}"
        index_batches = []
        bytes_written = 0
        compressor = zstandard.ZstdCompressor(
            level, _as_dictionary(self.dictionary), write_checksum=True
        )
        with fs.open_output_stream(f"{root}/tokens/{name}.bin") as output:
            for doc_ids, token_arrays in batches:
                frames = [compressor.compress(ids.tobytes()) for ids in token_arrays]
                offsets = bytes_written + sizes_to_offsets(
                    [len(frame) for frame in frames]
                )
                bytes_written += output.write(b"".join(frames))
                index_columns = [
                    doc_ids,
                    offsets[:-1],
                    np.diff(offsets),
                    [len(ids) for ids in token_arrays],
                ]
                index_batches.append(pa.record_batch(index_columns, _INDEX_SCHEMA))
        index = pa.Table.from_batches(index_batches)
        metadata = {
            "dictionary_sha256": self.sha256,
            "dtype": token_arrays[0].dtype.str,
        }
        pq.write_table(
            index.replace_schema_metadata(metadata),
            f"{root}/tokens/{name}.idx",
            filesystem=fs,
        )
        first_id, last_id = pc.min_max(index["doc_id"]).as_py().values()
        totals = {
            "documents": len(index),
            "tokens": pc.sum(index["n_tokens"]).as_py(),
            "bytes": bytes_written,
        }
        return {
            "number": shard_number,
            "name": name,
            "first_id": first_id,
            "last_id": last_id,
            **totals,
        }

    def read(self, name: str, doc_id: int | None = None) -> EncodedBatches:
        """Yield a shard's document ids and token arrays in bounded batches, optionally filtered by ``doc_id``."""
        fs, root = _resolve_file_system(self.folder)
        with fs.open_input_file(f"{root}/tokens/{name}.idx") as source:
            index = pq.ParquetFile(source).read(use_threads=False)
        if index.schema.metadata[b"dictionary_sha256"].decode() != self.sha256:
            raise ValueError(
                f"The shard {name} in {self.folder} was written with another dictionary."
            )
        dtype = index.schema.metadata[b"dtype"].decode()
        if doc_id is not None:
            index = index.filter(pc.equal(index["doc_id"], doc_id))
        decompressor = zstandard.ZstdDecompressor(_as_dictionary(self.dictionary))
        with fs.open_input_file(f"{root}/tokens/{name}.bin") as source:
            for index_batch in (
                index[chunk]
                for chunk in chunk_by_size(
                    index["n_tokens"].to_numpy(), DECODE_BATCH_TOKENS
                )
            ):
                bounds = sizes_to_offsets(index_batch["length"].to_numpy()).tolist()
                data = source.read_at(bounds[-1], index_batch["offset"][0].as_py())
                frames = (
                    decompressor.decompress(data[start:end])
                    for start, end in zip(bounds, bounds[1:])
                )
                yield index_batch["doc_id"].combine_chunks(), [
                    np.frombuffer(frame, dtype) for frame in frames
                ]

    @property
    def sha256(self) -> str:
        """SHA-256 digest that identifies the dictionary."""
        return hashlib.sha256(self.dictionary).hexdigest()


class TokenStore:
    """Reader for a completed store. Opening fails if the store is incomplete or its dictionary checksum doesn't match."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.manifest = files.read_json(spark, f"{self.folder}/manifest.json")
        if self.manifest is None:
            raise FileNotFoundError(
                f"There is no token store in {folder}, or the job that wrote it didn't finish."
            )
        self._files = _ShardIO(
            self.folder,
            files.read_bytes(spark, f"{self.folder}/dictionary.zdict") or b"",
        )
        if self._files.sha256 != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"The token store in {folder} was written with another dictionary."
            )

    def shards(self) -> DataFrame:
        """Return the shard metadata table, with one row per shard."""
        return self.spark.read.parquet(f"{self.folder}/{self.manifest['shard_table']}")

    def read(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian uint32)."""
        shard_io = self._files

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                start = shard["start"]
                for doc_ids, token_arrays in shard_io.read(shard["name"]):
                    bounds = sizes_to_offsets([len(ids) for ids in token_arrays])
                    ids = from_byte_buffers(
                        np.concatenate(token_arrays).astype("<u4"),
                        4 * bounds.astype(np.int32),
                        pa.binary(),
                    )
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "start": start + bounds[:-1], "ids": ids}
                    )
                    start += bounds[-1]

        partitioned_shards = self.shards().repartitionById(
            max(self.manifest["shards"], 1), "number"
        )
        return partitioned_shards.mapInArrow(
            read_shards, "doc_id bigint, start bigint, ids binary"
        )

    def lookup(self, doc_id: int) -> list[np.ndarray]:
        """Return the token ids of all documents with ``doc_id``, reading only their frames."""
        candidate_shards = (
            self.shards()
            .where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
            .orderBy("number")
        )
        shard_batches = (
            self._files.read(shard.name, doc_id) for shard in candidate_shards.collect()
        )
        return [
            ids
            for _, token_arrays in chain.from_iterable(shard_batches)
            for ids in token_arrays
        ]


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: StoreSettings = StoreSettings(),
) -> TokenStore:
    """Tokenize every row and write a store to ``folder``, which must not already contain a completed store.

    Null and empty texts are encoded as just the end-of-document id. Null ids sort first, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Other columns are ignored. ``docs`` is evaluated several
    times, so it should be materialized.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.read_json(spark, f"{folder}/manifest.json") is not None:
        raise FileExistsError(f"There already is a token store in {folder}.")
    texts = docs.select(
        doc_key(id_col, text_col).alias("doc"), sanitize_text(text_col).alias("text")
    ).select("doc.*", "text")
    shard_io = _ShardIO(folder, _train_dictionary(texts, vocabulary, settings))
    files.write_bytes(spark, f"{folder}/dictionary.zdict", shard_io.dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_batches(batches, vocabulary)
        if first_batch := next(encoded, None):
            shard = shard_io.write(
                chain([first_batch], encoded),
                settings.level,
                TaskContext.get().partitionId(),
            )
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)

    num_shards = settings.shards or max(docs.rdd.getNumPartitions(), 1)
    sorted_texts = texts.repartitionByRange(
        num_shards, "id", "digest"
    ).sortWithinPartitions("id", "digest")
    # An unpartitioned window is safe here because there is only one row per shard.
    token_offset = F.sum("tokens").over(Window.orderBy("number")) - F.col("tokens")
    shards = sorted_texts.mapInArrow(
        write_shard, from_arrow_schema(_SHARD_SCHEMA)
    ).withColumn("start", token_offset)
    shard_table = f"shards-{new_id()}"
    shards.write.parquet(f"{folder}/{shard_table}")

    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("documents", "tokens", "bytes")
    )
    totals = (
        spark.read.schema(shards.schema)
        .parquet(f"{folder}/{shard_table}")
        .agg(F.count("*").alias("shards"), *sums)
    )
    checksums = {
        "dictionary_sha256": shard_io.sha256,
        "tokenizer_sha256": vocabulary.sha256,
    }
    manifest = {
        **checksums,
        "end_id": vocabulary.end_id,
        "shard_table": shard_table,
        **totals.first().asDict(),
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)
    return TokenStore(spark, folder)
