"""Count repeated content for hosts with too many pages for a single task.

Pages are parsed in their input partitions and stored in slices, which may span hosts. Each slice is a file in the
shared folder, so its pages are never shuffled. Token windows are keyed by a hash of their tokens and host. Page counts
per window are computed within each slice, summed across all slices and mapped back to each slice.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rackledger.llm.arrays import (
    assign_buckets,
    distinct,
    list_array,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
)
from rackledger.llm.html_blocks import Block, Zone, extract_visible_blocks
from rackledger.llm.runtime import choose_num_partitions, stage
from rackledger.llm.shards import read_rows, write_rows
from rackledger.llm.texts import Words, as_bytes, iter_chunks, split_words
from rackledger.sources import files
from rackledger.sources.workspace import scratch_folder

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "zone": pa.int8(),
        "container": pa.uint32(),
        "linked": pa.bool_(),
    }
)
_WINDOW_BATCH_SCHEMA = "slice long, bucket int, windows array<long>, pages array<int>"
_BYTES_PER_BUCKET = 8 << 20
# The hashes are larger than the pages, so aggregate the hash range in several passes, each freeing its shuffle files.
_BYTES_PER_PASS = 32 << 20
_MAX_PASSES = 3


def tokenize_blocks(blocks: Iterable[tuple[int, bytes]]) -> Words:
    """Tokenize blocks given as ``(container, text)`` pairs."""
    # Emit block boundaries as tokens so that a run of short menu entries forms a long substring.
    return split_words([b"<%d %b >" % block for block in blocks])


class Slice:
    """A stored batch of parsed pages. ``rows`` holds each page's ``page_id``, ``url``, ``host`` and ``blocks``."""

    def __init__(self, uri: str):
        self.rows = read_rows(uri)
        self._blocks = self.rows["blocks"].flatten()
        self._offsets = self.rows["blocks"].offsets.to_numpy()

    def pages(self) -> list[tuple[Block, ...]]:
        texts, zones, containers, link_flags = (
            field.to_pylist() for field in self._blocks.flatten()
        )
        blocks = tuple(map(Block, texts, map(Zone, zones), containers, link_flags))
        return [blocks[start:end] for start, end in pairwise(self._offsets)]

    def windows(self, length: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens and the start index, hash and page index of each sliding window that fits within a page.

        The hashes and page indices end with one empty window per page, used to count the pages of each host.
        """
        containers = self._blocks.field("container").to_numpy()
        texts = self._blocks.field("text")
        tokens = tokenize_blocks(
            zip(containers.tolist(), texts.to_numpy(zero_copy_only=False))
        )
        page_indices = offsets_to_row_indices(tokens.offsets[self._offsets])
        host_hashes = np.array(
            [xxh3_64_intdigest(host) for host in as_bytes(self.rows["host"])], np.uint64
        )
        num_windows = max(len(page_indices) - length + 1, 0)
        hashes = host_hashes[page_indices[:num_windows]]
        for offset in range(length):
            hashes = mix64(hashes ^ tokens.hashes[offset : offset + num_windows])
        starts = np.flatnonzero(
            page_indices[:num_windows] == page_indices[length - 1 :]
        )
        return (
            tokens,
            starts,
            np.append(hashes[starts], host_hashes),
            np.append(page_indices[starts], np.arange(len(host_hashes))),
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def parse_into_slices(
    pages: DataFrame, slice_pages: int, slice_bytes: int
) -> DataFrame:
    """Parse pages into slice files and return each ``slice`` with its ``uri`` and ``counted`` row indices.

    ``counted`` lists the pages that remain after deduplicating by host and visible content.
    """
    folder = files.canonical(pages.sparkSession, scratch_folder(pages.sparkSession))

    def write_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, slice_pages)
            for batch in batches
            for start in range(0, len(batch), slice_pages)
        ):
            for rows, html_docs in iter_chunks(chunk["html"], slice_bytes):
                parsed = [
                    extract_visible_blocks(html.decode(errors="replace"))
                    for html in html_docs
                ]
                slice_rows = (
                    chunk[rows]
                    .drop_columns("html")
                    .append_column("blocks", pa.array(parsed, pa.list_(_BLOCK_TYPE)))
                )
                digests = [
                    xxh3_128_digest(repr(page).encode())
                    for page in zip(as_bytes(slice_rows["host"]), parsed)
                ]
                yield pa.record_batch(
                    {"uri": [write_rows(folder, slice_rows)], "digests": [digests]}
                )

    slices_df = pages.mapInArrow(write_slices, "uri string, digests array<binary>")
    slices_df = stage(slices_df.withColumn("slice", F.monotonically_increasing_id()))
    digests_df = slices_df.select(
        "slice", F.posexplode("digests").alias("row", "digest")
    )
    deduped_df = (
        digests_df.groupBy("digest")
        .agg(F.min(F.struct("slice", "row")).alias("place"))
        .select("place.*")
    )
    counted_rows_df = deduped_df.groupBy("slice").agg(
        F.sort_array(F.collect_list("row")).alias("counted")
    )
    joined_df = slices_df.join(counted_rows_df.hint("shuffle_hash"), "slice", "left")
    return stage(
        joined_df.select(
            "slice", "uri", F.coalesce("counted", F.array()).alias("counted")
        )
    )


def _count_pages_per_window(
    hashes: np.ndarray, page_indices: np.ndarray, page_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and the number of pages in ``page_mask`` that contain each."""
    unique_indices, ranks = distinct(hashes)
    pairs = np.sort((ranks * len(page_mask) + page_indices)[page_mask[page_indices]])
    return hashes[unique_indices], np.bincount(
        pairs[run_start_mask(pairs)] // len(page_mask), minlength=len(unique_indices)
    )


def _sum_page_counts(parcels: pa.Table) -> pa.Table:
    windows = parcels["windows"].combine_chunks()
    page_counts = parcels["pages"].combine_chunks()
    _, ranks = distinct(windows.flatten().to_numpy())
    totals = np.bincount(ranks, page_counts.flatten().to_numpy()).astype(np.int64)[
        ranks
    ]
    offsets = windows.offsets.to_numpy()
    return parcels.select(["slice", "bucket"]).append_column(
        "pages", list_array(totals, offsets - offsets[0])
    )


def compute_window_totals(
    slices_df: DataFrame, length: int, html_bytes: int
) -> DataFrame:
    """Return one row per ``slice`` and hash ``bucket``, with each window's page count across all slices in ``pages``.

    Concatenating a slice's buckets in order gives the counts for its distinct windows in ascending hash order.
    """
    num_passes = min(_MAX_PASSES, html_bytes // _BYTES_PER_PASS + 1)
    num_partitions = choose_num_partitions(
        slices_df.sparkSession, html_bytes // num_passes, _BYTES_PER_BUCKET
    )

    def aggregate_pass(pass_index: int) -> DataFrame:
        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                page_slice = Slice(row["uri"])
                _, _, hashes, page_indices = page_slice.windows(length)
                in_pass = (
                    assign_buckets(hashes, num_passes * num_partitions)
                    // num_partitions
                    == pass_index
                )
                page_mask = np.isin(np.arange(len(page_slice.rows)), row["counted"])
                windows, page_counts = _count_pages_per_window(
                    hashes[in_pass], page_indices[in_pass], page_mask
                )
                buckets = assign_buckets(windows, num_passes * num_partitions)
                offsets = run_offsets(buckets)
                yield pa.record_batch(
                    {
                        "slice": np.full(len(offsets) - 1, row["slice"]),
                        "bucket": buckets[offsets[:-1]],
                        "windows": list_array(windows.view(np.int64), offsets),
                        "pages": list_array(page_counts.astype(np.int32), offsets),
                    }
                )

        partial_counts_df = slices_df.mapInArrow(
            emit_partial_counts, _WINDOW_BATCH_SCHEMA
        ).repartition(num_partitions, "bucket")
        return stage(
            partial_counts_df.groupBy("bucket").applyInArrow(
                _sum_page_counts, "slice long, bucket int, pages array<long>"
            )
        )

    return reduce(DataFrame.unionByName, map(aggregate_pass, range(num_passes)))
