"""Find every substring of a given length that occurs more than once in the corpus.

A single suffix array for the corpus would need eight bytes per byte of text. Instead, it is built
in shards partitioned by anchor, after two lossless reductions:

* runs of suffixes with a globally unique anchor are skipped, since they cannot have a match;
* identical pieces (the substrings spanned by runs) are deduplicated and carry a copy count.

Hot anchors that still have too many pieces for one task, such as boilerplate in many different
contexts, are split again using longer n-grams. The final n-gram size is the full substring length,
where each anchor identifies one piece. Each pass emits the *unique* suffixes. These have a single
location, so results never need to be joined back to every copy of a frequent passage.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cargolake.functions.columns import ColumnOrName, as_column
from cargolake.llm.repeats.anchors import find_anchor_runs
from cargolake.llm.repeats.suffix_sort import flag_repeated_suffixes
from cargolake.llm.support import ragged
from cargolake.llm.support.documents import KEY_COLUMNS, KEY_DDL, with_document_key
from cargolake.llm.support.steps import (
    materialize_and_release_shuffles,
    get_shuffle_partitions,
)
from cargolake.llm.support.workers import Batches, prepare_workers
from cargolake.operators.joins import lookup_join

MIN_BYTES = 400
ANCHOR_PIECES = 512

# Location of a text segment. The position is null if the segment represents multiple copies.
_POSITION_COLUMNS = [*KEY_COLUMNS, "position"]
_POSITION_DDL = f"{KEY_DDL}, position bigint"
_RANGES_TYPE = "array<struct<start: bigint, stop: bigint>>"


def find_repeats(
    docs_df: DataFrame, min_bytes: int = MIN_BYTES, anchor_pieces: int = ANCHOR_PIECES
) -> DataFrame:
    """Return each row as a ``doc`` struct, along with the duplicated ``spans`` of its text.

    A span is a maximal UTF-8 byte range ``[start, stop)`` covered by substrings of ``min_bytes``
    bytes that also occur elsewhere: in the same text (overlaps included) or in any other row
    (duplicate rows included). All occurrences are reported, including the first. Null and short
    texts have no spans. ``anchor_pieces`` bounds per-task memory and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    prepare_workers(docs_df.sparkSession)
    keyed_df = with_document_key(docs_df, "text")
    num_bytes = coalesce(octet_length("doc.text"), lit(0))
    segments_df = keyed_df.filter(num_bytes >= min_bytes).select(
        *KEY_COLUMNS,
        lit(0).cast("bigint").alias("position"),
        lit(1).cast("bigint").alias("copies"),
        col("doc.text").cast("binary").alias("bytes"),
    )
    unique_ranges_df = (
        reduce(
            DataFrame.unionByName,
            _find_unique_suffix_ranges(segments_df, min_bytes, anchor_pieces),
        )
        .groupBy(KEY_COLUMNS)
        .agg(sort_array(flatten(collect_list("unique"))).alias("unique"))
    )
    repeated_suffix_ranges = _complement_ranges(
        col("unique"), num_bytes - min_bytes + 1
    )
    repeated_byte_ranges = transform(
        repeated_suffix_ranges, lambda run: _range(run.start, run.stop + min_bytes - 1)
    )
    spans = _complement_ranges(
        _complement_ranges(repeated_byte_ranges, num_bytes), num_bytes
    )
    return keyed_df.join(
        materialize_and_release_shuffles(unique_ranges_df), KEY_COLUMNS, "left"
    ).select("doc", spans.alias("spans"))


def remove_repeats(docs_df: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's text.

    Characters split by a span boundary are also removed. Documents with no text left are dropped;
    null and empty inputs are unchanged. ``n_chars``, if present, is recomputed for modified texts.
    """
    has_repeats = F.size("spans") > 0
    remaining_text = col("rest").cast("string")
    deduplicated_df = find_repeats(docs_df, min_bytes).withColumn(
        "rest", remove_spans("doc.text", "spans", valid_utf8=True)
    )
    updated_doc = col("doc").withField("text", remaining_text)
    if "n_chars" in docs_df.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(remaining_text).cast(docs_df.schema["n_chars"].dataType)
        )
    doc = when(has_repeats, updated_doc).otherwise(col("doc")).alias("doc")
    return (
        deduplicated_df.filter(~has_repeats | (remaining_text != ""))
        .select(doc)
        .select("doc.*")
    )


def remove_spans(
    text: ColumnOrName, spans: ColumnOrName, valid_utf8: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``, dropping partial characters if ``valid_utf8``."""

    @arrow_udf("binary")
    def cut_spans(texts: pa.Array, retained_ranges: pa.Array) -> pa.Array:
        results = []
        for text_bytes, ranges in zip(texts.to_pylist(), retained_ranges.to_pylist()):
            parts = (
                text_bytes[byte_range["start"] : byte_range["stop"]]
                for byte_range in ranges
            )
            if valid_utf8:
                parts = (part.decode(errors="ignore").encode() for part in parts)
            results.append(b"".join(parts))
        return pa.array(results, pa.binary())

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    cut_spans_udf = cut_spans.asNondeterministic()
    return cut_spans_udf(
        as_column(text).cast("binary"),
        _complement_ranges(as_column(spans), octet_length(text)),
    )


def _find_unique_suffix_ranges(
    segments_df: DataFrame, length: int, anchor_pieces: int
) -> Iterator[DataFrame]:
    """Yield DataFrames whose union lists the ranges of suffixes with a unique ``length``-byte prefix."""
    for gram in sorted({max(length // 4, 1), length - length // 8, length}):
        unique_runs_df = materialize_and_release_shuffles(
            _find_unique_anchor_runs(segments_df, length, gram)
        )
        yield _to_document_offsets(unique_runs_df, col("lone"))
        pieces_df = materialize_and_release_shuffles(
            _distinct_pieces(
                segments_df.join(unique_runs_df, _POSITION_COLUMNS, "left"),
                length,
                gram,
            )
        )
        anchor_counts_df = pieces_df.groupBy("anchor").count()
        hot_anchors_df = materialize_and_release_shuffles(
            anchor_counts_df.filter(col("count") > anchor_pieces).select("anchor")
        )
        if gram == length or hot_anchors_df.isEmpty():
            yield _find_unique_suffixes(pieces_df, length)
            return
        join_hot_anchors = partial(
            lookup_join, pieces_df, hot_anchors_df, "anchor", spread_by="bytes"
        )
        yield _find_unique_suffixes(join_hot_anchors("left_anti"), length)
        segments_df = join_hot_anchors("left_semi").drop("anchor")


def _find_unique_anchor_runs(
    segments_df: DataFrame, length: int, gram: int
) -> DataFrame:
    """Return each segment's runs whose anchor occurs only once, without shuffling any text."""

    def extract_runs(batches: Batches) -> Batches:
        for batch in batches:
            segment_metadata = batch.select([*_POSITION_COLUMNS, "copies"])
            data, offsets = ragged.to_bytes(batch["bytes"])
            for segment_indices, starts, stops, anchors in find_anchor_runs(
                data, offsets, length, gram
            ):
                yield _take_with_columns(
                    segment_metadata,
                    segment_indices,
                    start=starts,
                    stop=stops,
                    anchor=anchors,
                )

    runs_df = segments_df.mapInArrow(
        extract_runs,
        f"{_POSITION_DDL}, copies bigint, start bigint, stop bigint, anchor bigint",
    )
    unique_runs_df = _sum_copies_by_key(
        runs_df, ["anchor"], [*_POSITION_COLUMNS, "start", "stop"]
    ).filter("copies = 1")
    sorted_ranges = sort_array(collect_list(struct("start", "stop")))
    return unique_runs_df.groupBy(_POSITION_COLUMNS).agg(sorted_ranges.alias("lone"))


def _distinct_pieces(segments_df: DataFrame, length: int, gram: int) -> DataFrame:
    """Extract and deduplicate the text of runs that are not already marked unique in ``lone``."""
    candidate_ranges = _complement_ranges(
        col("lone"), octet_length("bytes") - length + 1
    ).alias("undecided")
    pieces_df = (
        segments_df.select(*_POSITION_COLUMNS, "copies", "bytes", candidate_ranges)
        .filter(F.size("undecided") > 0)
        .mapInArrow(
            partial(_extract_pieces, length=length, gram=gram),
            f"{_POSITION_DDL}, start bigint, copies bigint, anchor bigint, bytes binary",
        )
        .withColumn("position", col("position") + col("start"))
    )
    distinct_df = _sum_copies_by_key(pieces_df, ["anchor", "bytes"], _POSITION_COLUMNS)
    return distinct_df.withColumn("position", when(col("copies") == 1, col("position")))


def _extract_pieces(batches: Batches, length: int, gram: int) -> Batches:
    for batch in batches:
        data, offsets = ragged.to_bytes(batch["bytes"])
        range_rows = batch["undecided"].value_parent_indices().to_numpy()
        starts, stops = (
            column.to_numpy() for column in batch["undecided"].flatten().flatten()
        )
        candidate_texts = _slice_bytes(
            data, offsets[range_rows] + starts, stops - starts + length - 1
        )
        for runs in find_anchor_runs(*ragged.to_bytes(candidate_texts), length, gram):
            piece_rows = range_rows[runs.segment]
            piece_starts = starts[runs.segment] + runs.start
            pieces = _slice_bytes(
                data,
                offsets[piece_rows] + piece_starts,
                runs.stop - runs.start + length - 1,
            )
            # Deduplicate before the shuffle, since periodic text produces many identical pieces.
            pieces = pieces.dictionary_encode()
            _, first_indices = np.unique(pieces.indices, return_index=True)
            copy_counts = np.bincount(
                pieces.indices, batch["copies"].to_numpy()[piece_rows]
            )
            yield _take_with_columns(
                batch.select(_POSITION_COLUMNS),
                piece_rows[first_indices],
                start=piece_starts[first_indices],
                copies=copy_counts.astype(np.int64),
                anchor=runs.anchor[first_indices],
                bytes=pieces.dictionary,
            )


def _find_unique_suffixes(pieces_df: DataFrame, length: int) -> DataFrame:
    """Find the unique suffixes in ``pieces_df``, building one suffix array per few megabytes of text."""

    def find_unique_in_shards(batches: Batches) -> Batches:
        for shard in ragged.rebatch_by_group(batches, "anchor"):
            text, offsets = ragged.to_bytes(shard["bytes"])
            suffix_counts = np.diff(offsets) - length + 1
            suffix_offsets = ragged.concat_ranges(offsets[:-1], suffix_counts)
            piece_indices = ragged.parent_indices(suffix_counts)
            is_single_copy = np.repeat(shard["copies"].to_numpy() == 1, suffix_counts)
            is_unique = is_single_copy & ~flag_repeated_suffixes(
                text, suffix_offsets, length
            )
            run_starts = ragged.run_starts(piece_indices, is_unique)
            run_lengths = ragged.run_lengths(piece_indices, is_unique)
            run_starts, run_lengths = (
                run_starts[is_unique[run_starts]],
                run_lengths[is_unique[run_starts]],
            )
            starts = suffix_offsets[run_starts] - offsets[piece_indices[run_starts]]
            yield _take_with_columns(
                shard.select(_POSITION_COLUMNS),
                piece_indices[run_starts],
                start=starts,
                stop=starts + run_lengths,
            )

    partitioned_df = pieces_df.repartition(
        get_shuffle_partitions(pieces_df), "anchor"
    ).sortWithinPartitions("anchor")
    runs_df = partitioned_df.mapInArrow(
        find_unique_in_shards, f"{_POSITION_DDL}, start bigint, stop bigint"
    )
    return _to_document_offsets(runs_df, array(struct("start", "stop")))


def _sum_copies_by_key(
    df: DataFrame, keys: list[str], passthrough_columns: list[str]
) -> DataFrame:
    """Sum ``copies`` per key. ``passthrough_columns`` are only meaningful where the sum is 1."""
    passthrough_aggs = (F.min(name).alias(name) for name in passthrough_columns)
    return df.groupBy(keys).agg(F.sum("copies").alias("copies"), *passthrough_aggs)


def _to_document_offsets(segments_df: DataFrame, ranges: Column) -> DataFrame:
    position = col("position")
    doc_ranges = transform(
        ranges, lambda run: _range(run.start + position, run.stop + position)
    )
    return segments_df.select(*KEY_COLUMNS, doc_ranges.alias("unique"))


def _complement_ranges(ranges: Column, size: Column) -> Column:
    """Return the complement of sorted ``ranges`` within ``[0, size)``, treating null as empty."""
    ranges = coalesce(ranges, array().cast(_RANGES_TYPE))
    starts = array_prepend(ranges["stop"], lit(0).cast("bigint"))
    stops = array_append(ranges["start"], size.cast("bigint"))
    return F.filter(zip_with(starts, stops, _range), lambda gap: gap.start < gap.stop)


def _range(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([data[start:stop].tobytes() for start, stop in bounds], pa.binary())


def _take_with_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Select the rows of ``batch`` at ``row_indices`` and append ``columns``."""
    return pa.record_batch(
        dict(zip(batch.schema.names, batch.take(row_indices).columns)) | columns
    )
