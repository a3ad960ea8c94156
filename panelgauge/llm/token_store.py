"""On-disk token ID storage, with one Zstandard frame per document and a shared trained dictionary.

Short documents compress poorly on their own, and multi-document frames prevent random access. A
shared dictionary gives both good compression and single-seek reads. A store directory contains:

- `dictionary.zdict`: the dictionary, trained on serialised token ID arrays.
- `frames/*.zst`: shards sorted by `doc_id`. Each starts with a skippable frame holding the
  dictionary's SHA-256, so `zstd -d -D dictionary.zdict` can decompress it directly.
- `index/`: Parquet, with the shard, byte offset and length of each document's frame.
- `shards/`: Parquet, with the global token offset of each shard.
- `manifest.json`: the dictionary hash, token ID dtype and end token ID. It is written last.
"""

from __future__ import annotations

import hashlib
import json
import logging
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelgauge.errors import PanelError
from panelgauge.llm.arrays import (
    unflatten_lists,
    cuts,
    lengths_to_offsets,
    run_offsets,
    iter_slices,
)
from panelgauge.llm.columns import normalised_text
from panelgauge.llm.sampling import sample_documents
from panelgauge.llm.sharing import share
from panelgauge.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    Vocabulary,
    get_ids_sql_type,
    pack_ids,
)
from panelgauge.runtime import broadcast_if_small
from panelgauge.sources import files

log = logging.getLogger(__name__)

# Dictionary training needs many samples, so long token ID arrays are chunked to this size.
SAMPLE_BYTES = 4 << 10

INDEX_SCHEMA = (
    "doc_id BIGINT, shard STRING, offset BIGINT, length BIGINT, start_in_shard BIGINT,"
    " n_tokens BIGINT"
)
SHARDS_SCHEMA = "shard STRING, shard_start BIGINT"
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
READ_BYTES = 4 << 20
MAX_BROADCAST_SHARDS = 1_000_000


class TokenStoreError(PanelError):
    """Raised when the output directory is not empty or a store's files are inconsistent."""


@dataclass(frozen=True)
class CompressionConfig:
    """Frame compression settings. These do not affect the token IDs that are read back.

    The dictionary is trained on up to `sample_docs` full documents, regardless of their length.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_docs: int = 2000


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. Its directory must be accessible to PyArrow on every executor.

    If `dictionary_trained` is false, there was too little training data and the dictionary holds
    raw token IDs.
    """

    folder: str
    dictionary_sha256: str
    id_layout: str
    end_id: int
    dictionary_trained: bool = True

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> TokenStore:
        manifest = json.loads(files.read_text(spark, f"{store_dir}/manifest.json"))
        return cls(files.qualify_path(spark, store_dir), **manifest)

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each document's frame location and global token offset (`start`)."""
        frames_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")
        shards_df = spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.folder}/shards")
        joined_df = frames_df.join(
            broadcast_if_small(shards_df, MAX_BROADCAST_SHARDS), "shard"
        )
        start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
        return joined_df.select(
            "doc_id", start, "n_tokens", "shard", "offset", "length"
        )

    def read(self, entries: DataFrame, *, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_ids` for the given index entries.

        Only the requested frames are read, and adjacent frames are coalesced into one request. If
        `packed` is true, the IDs are returned as a binary column of little-endian 32-bit integers.
        """

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(self.dictionary())
            for frame_group in chain.from_iterable(
                map(_group_contiguous_frames, batches)
            ):
                ids = self._read_stretch(frame_group, decompressor)
                counts = ids.value_lengths().cast(pa.int64())
                batch = frame_group.select(["doc_id", "start"]).append_column(
                    "n_tokens", counts
                )
                yield batch.append_column("token_ids", pack_ids(ids) if packed else ids)

        schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids {get_ids_sql_type(packed)}"
        locations_df = entries.select("doc_id", "start", "shard", "offset", "length")
        return locations_df.mapInArrow(read_frames, schema)

    def dictionary(self) -> zstandard.ZstdCompressionDict:
        filesystem, root = _file_system(self.folder)
        with filesystem.open_input_file(f"{root}/dictionary.zdict") as source:
            content = source.read()
        if hashlib.sha256(content).hexdigest() != self.dictionary_sha256:
            raise TokenStoreError(
                f"the dictionary in {self.folder} is not the manifest's"
            )
        return zstandard.ZstdCompressionDict(content)

    @property
    def header(self) -> bytes:
        digest = bytes.fromhex(self.dictionary_sha256)
        return struct.pack("<II", SKIPPABLE_FRAME_MAGIC, len(digest)) + digest

    def _read_stretch(self, frame_group: pa.RecordBatch, decompressor) -> pa.ListArray:
        filesystem, root = _file_system(self.folder)
        shard = frame_group["shard"][0].as_py()
        bounds = lengths_to_offsets(frame_group["length"].to_numpy())
        with filesystem.open_input_file(f"{root}/frames/{shard}") as source:
            if source.read(len(self.header)) != self.header:
                raise TokenStoreError(f"{shard} was written with another dictionary")
            content = source.read_at(bounds[-1], frame_group["offset"][0].as_py())
        buffers = [
            decompressor.decompress(content[start:end])
            for start, end in pairwise(bounds)
        ]
        ids = np.frombuffer(b"".join(buffers), self.id_layout)
        return unflatten_lists(
            ids.astype(np.int32),
            lengths_to_offsets(list(map(len, buffers))) // ids.itemsize,
        )


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenStore:
    """Encode each text with `tokenizers`, append `end_id`, and write the IDs to a new store.

    Null or empty text is stored as just `end_id`. Every row gets exactly one frame, regardless of
    length. Rows are sorted by `doc_id`, with nulls first and ties broken by text hash. Empty input
    produces an empty store. Other columns are ignored.

    Each task attempt writes its own file, and the index references only files from attempts that
    Spark commits, so executor loss leaves at worst an orphaned file.
    """
    spark = docs.sparkSession
    if files.list_child_names(spark, store_dir):
        raise TokenStoreError(f"{store_dir} is not empty")
    store_dir = files.qualify_path(spark, store_dir)
    id_dtype = "<u2" if max(len(vocabulary.tokens) - 1, end_id) < 1 << 16 else "<u4"
    texts_df = docs.select(
        F.col("doc_id").cast("long"), normalised_text().alias("text")
    )

    serialise = _make_serialiser(vocabulary, id_dtype, end_id)
    dictionary, is_trained = _train_dictionary(texts_df, serialise, compression)
    filesystem, root = _file_system(store_dir)
    filesystem.create_dir(f"{root}/frames")
    with filesystem.open_output_stream(f"{root}/dictionary.zdict") as sink:
        sink.write(dictionary)
    store = TokenStore(
        store_dir, hashlib.sha256(dictionary).hexdigest(), id_dtype, end_id, is_trained
    )

    sort_keys = ("doc_id", F.xxhash64("text"))
    load_vocabulary = share(spark, vocabulary)
    texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).mapInArrow(
        lambda batches: _write_shard(
            store, load_vocabulary(), compression.level, batches
        ),
        INDEX_SCHEMA,
    ).write.parquet(f"{store_dir}/index")

    # The unpartitioned window is safe because it only sees one row per write task.
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{store_dir}/index")
    totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shard_start = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    totals_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{store_dir}/shards"
    )

    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    files.create_text(
        spark, f"{store_dir}/manifest.json", json.dumps(manifest, indent=2)
    )
    return store


def _make_serialiser(vocabulary: Vocabulary, id_dtype: str, end_id: int) -> Callable:
    """Return a function that encodes texts and serialises their token IDs to bytes."""
    tokenizer = Tokenizer.from_str(vocabulary.source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_bytes = np.array([end_id], id_dtype).tobytes()

    def encode_all(strings: list[str]) -> np.ndarray:
        # Encode one string per call so the tokenizer only uses the task's own core.
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in strings
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), np.int32
        )

    def serialise(texts: pa.Array) -> list[bytes]:
        packed = pack_ids(vocabulary.encode_with(encode_all, texts), id_dtype)
        return pc.binary_join_element_wise(packed, end_bytes, b"").to_pylist()

    return serialise


def _train_dictionary(
    texts_df: DataFrame, serialise: Callable, compression: CompressionConfig
) -> tuple[bytes, bool]:
    """Return the dictionary bytes and whether training succeeded, falling back to raw samples."""
    sampled_texts = (
        sample_documents(texts_df, compression.sample_docs)
        .toArrow()["text"]
        .combine_chunks()
    )
    samples = [
        ids[start : start + SAMPLE_BYTES]
        for ids in chain.from_iterable(map(serialise, iter_slices(sampled_texts)))
        for start in range(0, len(ids), SAMPLE_BYTES)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=200, d=6, level=compression.level
        )
    except zstandard.ZstdError as exc:
        log.warning(
            "the %d samples serve as the dictionary themselves: %s", len(samples), exc
        )
        return b"".join(samples)[: compression.dictionary_bytes], False
    return dictionary.as_bytes(), True


def _write_shard(
    store: TokenStore,
    vocabulary: Vocabulary,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard and yield its index entries."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    serialise = _make_serialiser(vocabulary, store.id_layout, store.end_id)
    compressor = zstandard.ZstdCompressor(
        level, store.dictionary(), write_checksum=True
    )
    shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    filesystem, root = _file_system(store.folder)
    with filesystem.open_output_stream(
        f"{root}/frames/{shard}", compression=None
    ) as sink:
        bytes_written, tokens_written = sink.write(store.header), 0
        for batch in chain([first_batch], batches):
            frame_lengths, token_counts = [], []
            for texts in iter_slices(batch["text"], ENCODING_SLICE_BYTES):
                buffers = serialise(texts)
                frames = list(map(compressor.compress, buffers))
                sink.write(b"".join(frames))
                frame_lengths += map(len, frames)
                token_counts += [
                    len(ids) // np.dtype(store.id_layout).itemsize for ids in buffers
                ]
            *byte_offsets, bytes_written = (
                bytes_written + lengths_to_offsets(frame_lengths)
            ).tolist()
            *token_offsets, tokens_written = (
                tokens_written + lengths_to_offsets(token_counts)
            ).tolist()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard, len(batch)),
                    "offset": byte_offsets,
                    "length": frame_lengths,
                    "start_in_shard": token_offsets,
                    "n_tokens": token_counts,
                }
            )


def _group_contiguous_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries into contiguous, single-shard byte ranges of up to about `READ_BYTES`."""
    lengths = entries["length"].to_numpy()
    shard_bounds = run_offsets(entries["shard"].dictionary_encode().indices.to_numpy())
    contiguous_bounds = run_offsets(
        entries["offset"].to_numpy() - lengths_to_offsets(lengths)[:-1]
    )
    bounds = np.unique(
        np.concatenate([shard_bounds, contiguous_bounds, cuts(lengths, READ_BYTES)])
    )
    return (entries[start:end] for start, end in pairwise(bounds))


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
