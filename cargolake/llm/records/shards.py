"""Write a corpus as record shards from the executors, and read it back in order or shuffled.

Each task attempt writes to unique file names. ``manifest.json`` is written last and lists only the
shards from successful attempts, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from cargolake.llm.records.framing import (
    INDEX_ENTRY_DTYPE,
    CorruptRecordError,
    pack_record,
    unpack_record,
)
from cargolake.llm.support import ragged
from cargolake.llm.support.steps import get_shuffle_partitions
from cargolake.llm.support.workers import Batches, prepare_workers
from cargolake.sources.files import join_path, exists, read_json, write_json
from cargolake.sources.transfer import worker_uri

SHARD_BYTES = 256 << 20

_MANIFEST = "manifest.json"
_CHUNK_BYTES = 2 << 20
_INDEX_SCHEMA = (
    "record bigint, start bigint, shard string, offset bigint, length bigint"
)


class Shard(NamedTuple):
    """Manifest entry for a record file and its index: record and token counts and global offsets."""

    name: str
    records: int
    tokens: int
    records_before: int
    tokens_before: int


def write_records(
    docs_df: DataFrame,
    directory: str,
    column: str = "ids",
    encode: Callable[[pa.Array], pa.Array] | None = None,
    end_id: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> list[Shard]:
    """Write one record per row, in ascending ``doc_id`` order, and return the shards.

    ``column`` holds either lists of token ids or text that ``encode`` tokenizes after the sort.
    ``end_id`` is appended to each list, and null lists are treated as empty. Null document ids sort
    first. Ties are broken by a content hash, which also distributes duplicate ids across tasks.
    Raises an error if a token is null or negative, or if ``directory`` already has a manifest.
    The directory must be accessible from the executors through ``pyarrow.fs``.
    """
    spark = docs_df.sparkSession
    if exists(spark, join_path(directory, _MANIFEST)):
        raise FileExistsError(f"{directory} already holds records")
    prepare_workers(spark)
    uri = _resolve_location(spark, directory)

    def write_shards(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        frames = _iter_frames(batches, encode, end_id)
        for shard_idx, first_frame in enumerate(frames):
            name = f"shard-{partition_id:07d}-{shard_idx:05d}-{uuid.uuid4().hex[:12]}"
            num_records, num_tokens = _write_shard(
                uri, name, chain([first_frame], frames), shard_bytes
            )
            yield pa.record_batch(
                {"name": [name], "records": [num_records], "tokens": [num_tokens]}
            )

    sorted_df = docs_df.select("doc_id", column).orderBy("doc_id", xxhash64(column))
    shard_stats_df = sorted_df.mapInArrow(
        write_shards, "name string, records bigint, tokens bigint"
    )
    shards, records_before, tokens_before = [], 0, 0
    for name, num_records, num_tokens in sorted(shard_stats_df.collect()):
        shards.append(
            Shard(name, num_records, num_tokens, records_before, tokens_before)
        )
        records_before = records_before + num_records
        tokens_before = tokens_before + num_tokens
    write_json(
        spark, join_path(directory, _MANIFEST), [shard._asdict() for shard in shards]
    )
    return shards


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Return each record's number (``record``), global token offset (``start``) and frame location."""
    manifest = read_json(spark, join_path(directory, _MANIFEST))
    if manifest is None:
        raise FileNotFoundError(f"{directory} holds no finished set of records")
    prepare_workers(spark)
    uri = _resolve_location(spark, directory)
    shards = [Shard(**shard) for shard in manifest]

    def read_index_entries(batches: Batches) -> Batches:
        for batch in batches:
            for shard_idx in batch["id"].to_pylist():
                yield _read_shard_index(uri, shards[shard_idx])

    return spark.range(0, len(shards), 1, max(len(shards), 1)).mapInArrow(
        read_index_entries, _INDEX_SCHEMA
    )


def read_records(
    spark: SparkSession,
    directory: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``record``, ``start``, ``doc_id`` and ``ids`` for every record, verifying checksums.

    With ``shuffle_seed``, records are returned in a random order that depends only on the seed. Only
    the index is shuffled; each frame is then fetched by offset. With ``packed``, ``ids`` is binary
    instead of an array: little-endian 32-bit integers, matching a tensor's memory layout.
    """
    index_df = read_index(spark, directory)
    uri = _resolve_location(spark, directory)
    if shuffle_seed is not None:
        sort_keys = [xxhash64("record", lit(shuffle_seed)), "record"]
        partitioned_df = index_df.repartitionByRange(
            get_shuffle_partitions(index_df), *sort_keys
        )
        index_df = partitioned_df.sortWithinPartitions(sort_keys)

    def fetch_records(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for chunk_slice in ragged.iter_weighted_slices(
                batch["length"].to_numpy(), _CHUNK_BYTES
            ):
                chunk = batch[chunk_slice]
                doc_ids, token_ids = zip(
                    *map(unpack_record, _fetch_frames(fs, root, chunk))
                )
                payload_columns = [
                    pa.array(doc_ids, pa.int64()),
                    _to_arrow_array(token_ids, packed),
                ]
                columns = [chunk["record"], chunk["start"], *payload_columns]
                yield pa.record_batch(columns, ["record", "start", "doc_id", "ids"])

    ids_type = "binary" if packed else "array<int>"
    return index_df.mapInArrow(
        fetch_records, f"record long, start long, doc_id long, ids {ids_type}"
    )


def _to_arrow_array(sequences: tuple[np.ndarray, ...], packed: bool) -> pa.Array:
    flat_tokens = np.concatenate(sequences, dtype="<u4")
    offsets = ragged.lengths_to_offsets(list(map(len, sequences)))
    if packed:
        return ragged.from_bytes(
            flat_tokens.view(np.uint8), offsets * flat_tokens.itemsize
        ).cast(pa.binary())
    return ragged.to_lists(flat_tokens.view(np.int32), offsets)


def _iter_frames(
    batches: Batches, encode: Callable | None, end_id: int | None
) -> Iterator[tuple[bytes, int]]:
    """Yield the serialized frame and token count for each row."""
    end_tokens = np.array([] if end_id is None else [end_id], np.uint32)
    for doc_ids, content in (batch.columns for batch in batches):
        token_lists = encode(content) if encode else content
        flat_tokens = token_lists.flatten()
        if flat_tokens.null_count or pc.any(pc.less(flat_tokens, 0)).as_py():
            raise ValueError("token ids cannot be null or negative")
        sequences = np.split(
            flat_tokens.cast(pa.int32()).to_numpy(),
            ragged.list_offsets(token_lists)[1:-1],
        )
        for doc_id, token_ids in zip(doc_ids.to_pylist(), sequences):
            yield pack_record(doc_id, np.concatenate([token_ids, end_tokens])), len(
                token_ids
            ) + len(end_tokens)


def _write_shard(
    uri: str, name: str, frames: Iterable[tuple[bytes, int]], shard_bytes: int
) -> tuple[int, int]:
    """Write frames until the shard reaches ``shard_bytes``, and return its record and token counts."""
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    offset, total_tokens, index = 0, 0, [(0, 0)]
    with fs.open_output_stream(
        f"{root}/{name}.records", buffer_size=_CHUNK_BYTES
    ) as file:
        for frame, num_tokens in frames:
            offset, total_tokens = offset + file.write(frame), total_tokens + num_tokens
            index.append((offset, total_tokens))
            if offset >= shard_bytes:
                break
    with fs.open_output_stream(f"{root}/{name}.index") as file:
        file.write(np.array(index, INDEX_ENTRY_DTYPE).tobytes())
    return len(index) - 1, total_tokens


def _read_shard_index(uri: str, shard: Shard) -> pa.RecordBatch:
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{root}/{shard.name}.index") as file:
        content = file.read()
    if len(content) != (shard.records + 1) * INDEX_ENTRY_DTYPE.itemsize:
        raise CorruptRecordError(
            f"the index of {shard.name} does not match the manifest"
        )
    index = np.frombuffer(content, INDEX_ENTRY_DTYPE)
    return pa.record_batch(
        {
            "record": shard.records_before + np.arange(shard.records),
            "start": shard.tokens_before + index["tokens"][:-1],
            "shard": pa.repeat(shard.name, shard.records),
            "offset": index["offset"][:-1],
            "length": np.diff(index["offset"]),
        }
    )


def _fetch_frames(
    fs: FileSystem, root: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing contiguous frames into a single read."""
    lengths = entries["length"].to_numpy()
    run_keys = entries["offset"].to_numpy() - ragged.lengths_to_offsets(lengths)[:-1]
    locations = zip(
        entries["shard"].to_pylist(), run_keys, entries["offset"].to_pylist(), lengths
    )
    for (shard_name, _), contiguous_entries in groupby(locations, itemgetter(0, 1)):
        *_, offsets, sizes = zip(*contiguous_entries)
        with fs.open_input_file(f"{root}/{shard_name}.records") as file:
            content = file.read_at(sum(sizes), offsets[0])
        bounds = ragged.lengths_to_offsets(sizes).tolist()
        yield from (content[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _resolve_location(spark: SparkSession, directory: str) -> str:
    uri = worker_uri(spark, directory)
    if uri is None:
        raise ValueError(f"executors cannot open {directory} with pyarrow")
    return uri
