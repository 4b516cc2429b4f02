"""Extract the main text of web pages by detecting content repeated across a host's pages.

A suffix array is built over the concatenated token streams of a host's pages. Suffixes with a common prefix are
adjacent, which gives the number of distinct pages containing each long substring. Blocks covered by repeated substrings
are removed as site template, and the unique blocks between them are kept. A container that often holds repeated content
is treated as a template slot (for ads or notices), and even page-specific content is removed from it.

Repetition alone can't distinguish a user comment from an article, since both are unique, or a template from a passage
shared by a few articles. Markup is therefore used where available: marked boilerplate is excluded, and a block inside
the article is removed only if it appears on nearly every page.

Hosts too large for one task are classified by the same rules, using counts aggregated across all of their slices.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rackledger.llm.arrays import (
    distinct,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from rackledger.llm.html_blocks import Block, Zone, extract_visible_blocks
from rackledger.llm.html_slices import (
    Slice,
    iter_rows,
    parse_into_slices,
    tokenize_blocks,
    compute_window_totals,
)
from rackledger.llm.runtime import choose_num_partitions, prepare_session, stage, staged
from rackledger.llm.texts import Words, as_bytes

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_BYTES_PER_TASK = 16 << 20
_TEXT_SCHEMA = "page_id long, url string, text string"
_CONTAINER_STATS_FIELDS = ("pages", "bodies", "blocks", "repeats")
_CONTAINER_STATS_TYPE = pa.struct(
    {
        "host": pa.string(),
        **dict.fromkeys(("container", *_CONTAINER_STATS_FIELDS), pa.int64()),
    }
)
_FLAGS_TYPE = pa.list_(pa.bool_())
_CLASSIFICATION_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "repeated": _FLAGS_TYPE,
        "site_wide": _FLAGS_TYPE,
        "tallies": pa.list_(_CONTAINER_STATS_TYPE),
    }
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for template detection.

    A block is repeated if ``min_tokens``-token substrings found on multiple pages cover at least a ``covered`` fraction
    of it. It is site-wide if they appear on at least a ``site_share`` fraction of the pages, and on at least
    ``site_pages`` pages. A container on that many pages is a template slot if at least a ``slot_share`` fraction of its
    blocks are repeated.
    """

    min_tokens: int = 5
    covered: float = 0.8
    site_share: float = 0.8
    site_pages: int = 5
    slot_share: float = 0.5


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling, and return the suffix array and ranks."""
    _, ranks = distinct(tokens)
    prefix_length = 1
    while prefix_length < depth:
        shift = min(prefix_length, depth - prefix_length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-shift] = ranks[shift:] + 1
        _, ranks = distinct(ranks * (len(ranks) + 1) + next_ranks)
        prefix_length += shift
    return (
        np.sort(ranks * len(ranks) + np.arange(len(ranks))) % max(len(ranks), 1),
        ranks,
    )


def count_repeating_pages(
    tokens: np.ndarray, page: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return, for each token, the highest page count of any substring of at least ``min_tokens`` that contains it."""
    suffixes, ranks = build_suffix_array(tokens, min_tokens)
    within_page = (
        np.append(page, np.full(min_tokens, -1))[min_tokens - 1 :][: len(page)] == page
    )
    suffixes = suffixes[within_page[suffixes]]
    page_counts = np.bincount(
        ranks[suffixes][run_start_mask(ranks[suffixes], page[suffixes])],
        minlength=len(ranks),
    )
    return _max_over_covering_windows(page_counts[ranks] * within_page, min_tokens)


def _max_over_covering_windows(
    window_counts: np.ndarray, min_tokens: int
) -> np.ndarray:
    max_counts = window_counts.copy()
    for shift in range(1, min_tokens):
        np.maximum(max_counts[shift:], window_counts[:-shift], out=max_counts[shift:])
    return max_counts


class _ClassifiedBlock(NamedTuple):
    block: Block
    repeated: bool
    site_wide: bool


def _compute_block_flags(
    page_counts: np.ndarray,
    stream: Words,
    num_host_pages: int | np.ndarray,
    rules: TemplateRules,
) -> Iterator[list[bool]]:
    """Yield the blocks' repeated flags, then their site-wide flags, given the page count of each token."""
    for min_pages in (
        2,
        np.maximum(rules.site_pages, rules.site_share * num_host_pages),
    ):
        yield (
            row_sums(page_counts >= min_pages, stream.offsets)
            >= rules.covered * np.diff(stream.offsets)
        ).tolist()


def _select_best_zone_blocks(
    pages: list[tuple[Block, ...]], repeated: list[bool], site_wide: list[bool]
) -> Iterator[list[_ClassifiedBlock]]:
    """Yield the blocks in each page's most likely content zone, with their flags."""
    classified_blocks = list(
        map(_ClassifiedBlock, chain.from_iterable(pages), repeated, site_wide)
    )
    for page, (start, end) in zip(
        pages, pairwise(counts_to_offsets([len(page) for page in pages]))
    ):
        best_zone = max([Zone.UNMARKED, *(block.zone for block in page)])
        yield [
            item
            for item in classified_blocks[start:end]
            if item.block.zone == best_zone
        ]


def _classify_blocks(
    pages: list[tuple[Block, ...]], rules: TemplateRules
) -> Iterator[list[_ClassifiedBlock]]:
    """Classify the blocks in each page's most likely content zone using the host's suffix array."""
    page_offsets = counts_to_offsets([len(page) for page in pages])
    stream = tokenize_blocks(
        (block.container, block.text) for page in pages for block in page
    )
    page_counts = count_repeating_pages(
        stream.hashes,
        offsets_to_row_indices(stream.offsets[page_offsets]),
        rules.min_tokens,
    )
    return _select_best_zone_blocks(
        pages, *_compute_block_flags(page_counts, stream, len(pages), rules)
    )


def _find_body_container(page: list[_ClassifiedBlock]) -> int | None:
    """Return the container with the most non-template text, as a fallback for pages without article markup."""
    content_lengths = Counter()
    for block, _, site_wide in page:
        content_lengths[block.container] += (
            0 if site_wide or block.linked else len(block.text)
        )
    return max(content_lengths, key=content_lengths.get, default=None)


def _compute_container_stats(
    pages: list[list[_ClassifiedBlock]],
) -> dict[int, tuple[int, int, int, int]]:
    """Return per-container counts: pages containing it, pages where it is the body, blocks, and repeated blocks."""
    block_counts = Counter(item.block.container for page in pages for item in page)
    repeat_counts = Counter(
        item.block.container for page in pages for item in page if item.repeated
    )
    page_counts = Counter(
        container
        for page in pages
        for container in {item.block.container for item in page}
    )
    body_counts = Counter(map(_find_body_container, pages))
    return {
        key: (count, body_counts[key], block_counts[key], repeat_counts[key])
        for key, count in page_counts.items()
    }


def _is_template_slot(
    stats: Iterable[int] | Iterable[Column], rules: TemplateRules
) -> bool | Column:
    pages, bodies, blocks, repeats = stats
    return (
        (pages >= rules.site_pages)
        & (pages > 2 * bodies)
        & (repeats >= rules.slot_share * blocks)
    )


def _slots(pages: list[list[_ClassifiedBlock]], rules: TemplateRules) -> set[int]:
    """Return template slots, such as ad units: containers that often hold repeated content and rarely the body."""
    return {
        container
        for container, stats in _compute_container_stats(pages).items()
        if _is_template_slot(stats, rules)
    }


def _select_main_blocks(page: list[_ClassifiedBlock], slots: set[int]) -> list[Block]:
    if page and page[0].block.zone == Zone.ARTICLE:
        return [item.block for item in page if not item.site_wide] or [
            item.block for item in page
        ]

    page = [item for item in page if item.block.container not in slots]
    body_container = _find_body_container(page)
    return [
        block
        for block, repeated, site_wide in page
        if not (
            site_wide if block.container == body_container else repeated or block.linked
        )
    ]


def _extract_page_text(page: list[_ClassifiedBlock], slots: set[int]) -> bytes:
    # A page with no content outside the slots uses a different layout, so retry without slot filtering.
    return b"\n".join(
        block.text
        for block in _select_main_blocks(page, slots)
        or _select_main_blocks(page, set())
    )


def _extract_host_texts(html_pages: list[bytes], rules: TemplateRules) -> list[bytes]:
    """Extract the main text of each page of one host. Pages with identical visible blocks are counted once."""
    parsed_pages = [
        tuple(extract_visible_blocks(html.decode(errors="replace")))
        for html in html_pages
    ]
    unique_pages = list(dict.fromkeys(parsed_pages))
    classified_pages = list(_classify_blocks(unique_pages, rules))
    slots = _slots(classified_pages, rules)
    text_by_page = {
        page: _extract_page_text(blocks, slots)
        for page, blocks in zip(unique_pages, classified_pages)
    }
    return [text_by_page[page] for page in parsed_pages]


@staged
def _classify_slice_blocks(
    slices: DataFrame, html_bytes: int, tasks: int, rules: TemplateRules
) -> DataFrame:
    """Compute each slice's block flags from host-level counts, plus container stats for its ``counted`` pages."""

    def classify_slice(slice_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        [row] = slice_table.to_pylist()
        page_slice = Slice(row["uri"])
        stream, starts, hashes, _ = page_slice.windows(rules.min_tokens)
        counts = (
            totals_table.sort_by("bucket")["pages"]
            .combine_chunks()
            .flatten()
            .to_numpy()[distinct(hashes)[1]]
        )
        window_counts = np.zeros(len(stream.hashes), np.int64)
        window_counts[starts], num_host_pages = np.split(counts, [len(starts)])

        pages = page_slice.pages()
        page_indices = offsets_to_row_indices(
            stream.offsets[counts_to_offsets([len(page) for page in pages])]
        )
        repeated, site_wide = _compute_block_flags(
            _max_over_covering_windows(window_counts, rules.min_tokens),
            stream,
            num_host_pages[page_indices],
            rules,
        )
        classified_pages = list(_select_best_zone_blocks(pages, repeated, site_wide))
        hosts = page_slice.rows["host"].to_pylist()
        pages_by_host = defaultdict(list)
        for index in row["counted"]:
            pages_by_host[hosts[index]].append(classified_pages[index])
        container_stats = [
            (host, key, *stats)
            for host, host_pages in pages_by_host.items()
            for key, stats in _compute_container_stats(host_pages).items()
        ]
        return pa.table(
            [[row["slice"]], [repeated], [site_wide], [container_stats]],
            schema=_CLASSIFICATION_SCHEMA,
        )

    totals = compute_window_totals(
        slices.repartition(tasks), rules.min_tokens, html_bytes
    )
    left, right = (
        df.repartition(tasks, "slice").groupBy("slice") for df in (slices, totals)
    )
    return left.cogroup(right).applyInArrow(
        classify_slice, from_arrow_schema(_CLASSIFICATION_SCHEMA)
    )


def _extract_slice_texts(
    slices: DataFrame, html_bytes: int, rules: TemplateRules
) -> DataFrame:
    """Extract the main text of each sliced page, with the same result as processing its whole host in one task."""
    num_partitions = choose_num_partitions(
        slices.sparkSession, html_bytes, _BYTES_PER_TASK
    )
    classifications = _classify_slice_blocks(slices, html_bytes, num_partitions, rules)
    container_stats = classifications.select("slice", F.inline("tallies"))
    slot_flags = container_stats.groupBy("host", "container").agg(
        _is_template_slot(map(F.sum, _CONTAINER_STATS_FIELDS), rules).alias("slot")
    )
    slot_containers = container_stats.join(
        slot_flags.where("slot"), ["host", "container"]
    )
    slots = slot_containers.groupBy("slice").agg(
        F.collect_list(F.struct("host", "container")).alias("slots")
    )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            page_slice, slots_by_host = Slice(row["uri"]), defaultdict(set)
            for slot in row["slots"] or ():
                slots_by_host[slot["host"]].add(slot["container"])
            classified_pages = _select_best_zone_blocks(
                page_slice.pages(), row["repeated"], row["site_wide"]
            )
            texts = [
                _extract_page_text(page, slots_by_host[host])
                for page, host in zip(
                    classified_pages, page_slice.rows["host"].to_pylist()
                )
            ]
            yield page_slice.rows.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    flags_and_slots = classifications.drop("tallies").join(
        slots.hint("shuffle_hash"), "slice", "left"
    )
    classified_slices = flags_and_slots.join(
        slices.select("slice", "uri").hint("shuffle_hash"), "slice"
    )
    return classified_slices.repartition(num_partitions).mapInArrow(
        extract_texts, _TEXT_SCHEMA
    )


def _extract_host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    slice_pages: int = 500,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, with one line per block.

    A host within both ``slice_pages`` and ``slice_bytes`` is processed in one task. Larger hosts are split into slices
    of about that size, whose counts are aggregated before blocks are classified, so neither limit affects the output.

    Null html produces empty text. Pages without a host are grouped as one host, and a single-page host is classified
    by markup alone. Duplicate rows are preserved and don't count as template repetition. Other columns are ignored.
    """
    prepare_session(pages.sparkSession)
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", _extract_host().alias("host")
    )
    host_sizes = stage(
        pages.groupBy("host").agg(
            F.count("*").alias("pages"), F.sum(F.octet_length("html")).alias("bytes")
        )
    )
    is_large = (F.col("pages") > slice_pages) | (F.col("bytes") > slice_bytes)
    large_hosts = stage(host_sizes.where(is_large).select("host"))
    totals = host_sizes.agg(
        F.sum("bytes"), F.sum(F.when(is_large, F.col("bytes"))), F.count_if(is_large)
    ).first()
    total_bytes, large_host_bytes, num_large_hosts = (total or 0 for total in totals)
    num_partitions = choose_num_partitions(
        pages.sparkSession, total_bytes - large_host_bytes, _BYTES_PER_TASK
    )

    def extract_texts(table: pa.Table) -> pa.Table:
        texts = _extract_host_texts(as_bytes(table["html"]), rules)
        return table.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    small_host_pages = pages.join(large_hosts, "host", "left_anti").repartition(
        num_partitions, "host"
    )
    texts = small_host_pages.groupBy("host").applyInArrow(extract_texts, _TEXT_SCHEMA)
    if not num_large_hosts:
        return texts
    slices = parse_into_slices(
        pages.join(large_hosts, "host", "left_semi"), slice_pages, slice_bytes
    )
    return texts.unionByName(_extract_slice_texts(slices, large_host_bytes, rules))
