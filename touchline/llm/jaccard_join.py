"""Exact Jaccard similarity join of documents on their word shingles, using prefix trees.

1. Shingles are ordered by ascending document frequency over the whole corpus. A shingle unique to one document
   only contributes to its set size, and documents with too many unique shingles are pruned immediately.
2. Documents with identical shingle sets are deduplicated to a single set.
3. Prefix filtering: two similar sets must share a shingle in their prefixes. All sets with a given prefix shingle
   are assigned to the cell of the lowest node id among them, so a cluster of near-duplicates is compared in a few
   cells rather than one per shingle.
4. Within a cell, sets are indexed in a trie and joined by traversing it (see ``prefix_tree``). A pair belongs to
   the cell of its first shared shingle, so it is found only once. Oversized cells are split into chunks of bounded
   size, and each pair of chunks is joined in a separate task.
5. Tasks emit link counts and a spanning forest instead of pairs, and the forests are merged with joins.

Deduplication needs the groups but not the link counts. It skips pairs already known to be in the same group,
so the cost of a very large near-duplicate cluster is linear in its size rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns
from touchline.llm import ragged
from touchline.llm.corpus import DOC_KEY, select_keyed_rows
from touchline.llm.counting import (
    BLOCK_BYTES,
    Block,
    KeyCounts,
    compute_global_counts,
    map_blocks_with_counts,
    build_word_blocks,
)
from touchline.llm.prefix_tree import IndexedSet, PrefixTree
from touchline.llm.words import chain_hashes
from touchline.operators.graphs import connected_components
from touchline.operators.ordering import first_row_per_group
from touchline.operators.sizing import broadcast_if_small, get_shuffle_partitions
from touchline.sources.scratch import ScratchWorkspace

_CHUNK_SHINGLES = 400_000
_SHINGLE_SET_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, digest_a bigint, digest_b bigint, shared array<bigint>"
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def jaccard_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = _CHUNK_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link each pair of rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are the distinct n-grams of ``width`` ASCII-lowercased words; a shorter text is a single shingle.
    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows linked to it, including exact duplicates).

    The threshold is inclusive. Null and empty texts have no shingles and no links. Duplicate rows link to
    each other. Rows with null ids are linked like any other, and a group with only null ids has a null
    ``component_id``. Empty input returns an empty result.
    """
    groups = _compute_groups(
        docs, width, threshold, chunk_shingles, block_bytes, count_links=True
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = _CHUNK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_groups`` group, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated, even if the text is empty.
    """
    groups = _compute_groups(
        docs, width, threshold, chunk_shingles, BLOCK_BYTES, count_links=False
    )
    retained_keys = groups.filter("is_first").selectExpr(
        "coalesce(doc_id, -1) AS id_key", "text_key"
    )
    rows = (
        select_keyed_rows(docs)
        .select(*DOC_KEY, "row")
        .join(retained_keys, DOC_KEY, "left_semi")
    )
    return first_row_per_group(rows, DOC_KEY, ["id_key"]).select("row.*")


def _compute_groups(
    docs: DataFrame,
    width: int,
    threshold: float,
    chunk_shingles: int,
    block_bytes: int,
    *,
    count_links: bool,
) -> DataFrame:
    """Assign each row to a group. Groups are always exact, but ``n_links`` is complete only with ``count_links``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with ScratchWorkspace(docs.sparkSession, "sets") as workspace:
        with ScratchWorkspace(docs.sparkSession, "shingles") as shingle_workspace:
            blocks = shingle_workspace.store(
                build_word_blocks(docs, block_bytes=block_bytes)
            )
            global_counts = compute_global_counts(
                blocks, partial(_document_frequencies, width), shingle_workspace
            )
            ordered_sets = map_blocks_with_counts(
                blocks,
                global_counts,
                partial(_build_ordered_sets, width, exact_threshold),
                _SHINGLE_SET_SCHEMA,
            )
            rows = workspace.store(
                ordered_sets.withColumn("row_id", F.monotonically_increasing_id())
            )
        distinct_sets = workspace.store(
            rows.filter("digest_a IS NOT NULL")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(*named_columns(node="min(row_id)", copies="count(*)"))
        )
        sets = rows.selectExpr("row_id AS node", "n_shingles", "shared").join(
            broadcast_if_small(distinct_sets.select("node", "copies")), "node"
        )
        edges = workspace.store(
            _join_sets(sets, exact_threshold, chunk_shingles, count_links, workspace)
        )
        return ScratchWorkspace(docs.sparkSession, "groups").store(
            _label_rows(rows, distinct_sets, edges, workspace)
        )


def _build_shingle_sets(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles, each document's distinct indices into them, and the set sizes."""
    remaining_words = np.repeat(np.cumsum(block.lengths), block.lengths) - np.arange(
        len(block.words)
    )
    shingles = block.words
    for offset in range(1, width):
        shingles = np.where(
            remaining_words > offset,
            chain_hashes(shingles, np.roll(block.words, -offset)),
            shingles,
        )
    counts = np.maximum(block.lengths - width + 1, block.lengths > 0)
    keys, indices = np.unique(
        ragged.gather_ranges(shingles, ragged.start_offsets(block.lengths), counts),
        return_inverse=True,
    )
    return keys, *ragged.distinct(indices, counts)


def _document_frequencies(width: int, block: Block) -> Iterator[KeyCounts]:
    keys, indices, _ = _build_shingle_sets(width, block)
    yield keys, np.bincount(indices)


def _min_overlap(size, threshold: Fraction):
    """Return the minimum number of shingles a set must share with another to reach ``threshold``."""
    return -(-size * threshold.numerator // threshold.denominator)


def _build_ordered_sets(
    width: int, threshold: Fraction, block: Block, totals: dict[int, np.ndarray]
) -> pa.Table:
    """Return each document's set size and, for join candidates, the set digest and shared shingles in global order.

    The top byte of each shingle is replaced by its log-scaled frequency, so a numeric sort gives the global order.
    """
    keys, indices, sizes = _build_shingle_sets(width, block)
    frequencies = totals.get(0, np.zeros(0, np.int64))
    n_shared = ragged.segment_sums(frequencies[indices] > 1, sizes)
    is_candidate = (sizes > 0) & (n_shared >= _min_overlap(sizes, threshold))
    starts = ragged.start_offsets(sizes)
    digests = np.zeros((len(sizes), 2), np.int64)
    shared = [np.zeros(0, np.int64)]
    for row in np.flatnonzero(is_candidate):
        key_indices = indices[starts[row] : starts[row] + sizes[row]]
        digests[row] = np.frombuffer(
            xxhash.xxh3_128_digest(keys[key_indices]), np.int64
        )
        key_indices = key_indices[frequencies[key_indices] > 1]
        frequency_bins = (
            np.minimum(6 * np.log2(frequencies[key_indices]), 255).astype(np.int64)
            - 128
        )
        shared.append(
            np.sort(frequency_bins << 56 | (keys[key_indices] >> 8).view(np.int64))
        )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text_key": block.text_keys,
            "n_shingles": sizes,
            **{
                name: pa.array(digest_half, mask=~is_candidate)
                for name, digest_half in zip(_DIGEST_COLUMNS, digests.T)
            },
            "shared": ragged.to_arrow(np.concatenate(shared), n_shared * is_candidate),
        }
    )


def _join_sets(
    sets: DataFrame,
    threshold: Fraction,
    chunk_shingles: int,
    count_links: bool,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return edges from ``node`` to an ``other`` node in the same component, with partial ``links`` counts.

    With ``count_links``, all pairs of chunks in a cell are joined. Otherwise each chunk is first joined with
    chunk 0, which is a sample of the cell and so connects its largest cluster. A second pass then joins only
    the unresolved pairs.
    """
    members = _assign_cells(sets, threshold, workspace)
    oversized_cells = workspace.store(
        members.groupBy("cell")
        .agg(*named_columns(chunks=f"ceil(sum(weight) / {chunk_shingles})"))
        .filter("chunks > 1")
    )
    chunked = (
        members.join(broadcast_if_small(oversized_cells), "cell", "left")
        .fillna({"chunks": 1})
        .selectExpr("*", "pmod(xxhash64(node), chunks) AS chunk")
    )
    if count_links or oversized_cells.isEmpty():
        return _meet(chunked.selectExpr("*", "chunks AS partners"), sets, threshold)
    sample_edges = workspace.store(
        _meet(
            chunked.selectExpr("*", "IF(chunk = 0, chunks, 1) AS partners"),
            sets,
            threshold,
        )
    )
    remaining_members = workspace.store(
        chunked.filter("chunk > 0")
        .join(
            connected_components(sample_edges.select("node", "other")), "node", "left"
        )
        .selectExpr(*members.columns, "coalesce(component, node) AS family")
    )
    return sample_edges.union(
        _meet(
            _rechunk_unresolved(remaining_members, chunk_shingles, workspace),
            sets,
            threshold,
        )
    )


def _assign_cells(
    sets: DataFrame, threshold: Fraction, workspace: ScratchWorkspace
) -> DataFrame:
    """Return one row per ``cell`` and ``node``, with its ``weight`` (shingle count) and ``anchors`` (prefix shingles)."""
    min_overlap = f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    prefixes = workspace.store(
        sets.selectExpr(
            "node",
            "size(shared) AS weight",
            f"explode(slice(shared, 1, size(shared) - {min_overlap} + 1)) AS anchor",
        )
    )
    anchor_cells = workspace.store(
        prefixes.groupBy("anchor")
        .agg(*named_columns(cell="min(node)", sets="count(*)"))
        .filter("sets > 1")
        .drop("sets")
    )
    return workspace.store(
        prefixes.join(anchor_cells, "anchor")
        .groupBy("cell", "node", "weight")
        .agg(*named_columns(anchors="collect_list(anchor)"))
    )


def _rechunk_unresolved(
    members: DataFrame, chunk_shingles: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Rechunk ``members`` so that all pairs in a cell are compared, except those within its largest ``family``."""
    cells = workspace.store(
        members.groupBy("cell", "family")
        .agg(*named_columns(weight="sum(weight)"))
        .groupBy("cell")
        .agg(
            *named_columns(
                largest="max_by(family, struct(weight, family))",
                inside=f"ceil(max(weight) / {chunk_shingles})",
                outside=f"ceil((sum(weight) - max(weight)) / {chunk_shingles})",
            )
        )
        .filter("outside > 0")
    )
    chunk_hash = "xxhash64(node, cell)"
    return members.join(broadcast_if_small(cells), "cell").selectExpr(
        "*",
        f"IF(family = largest, outside + pmod({chunk_hash}, inside), pmod({chunk_hash}, outside)) AS chunk",
        "IF(family = largest, outside, outside + inside) AS partners",
    )


def _meet(chunked: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each ``chunk`` with the first ``partners`` chunks of its cell, one pair of chunks per task."""
    replicated_sets = (
        chunked.select("cell", "node", "anchors", "chunk", "partners")
        .join(sets, "node")
        .selectExpr(
            "* EXCEPT (partners)", "explode(sequence(0L, partners - 1)) AS partner"
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(chunk, partner) AS stored",
            "greatest(chunk, partner) AS probing",
        )
    )
    task_keys = ["cell", "stored", "probing"]
    return (
        replicated_sets.repartition(
            get_shuffle_partitions(sets.sparkSession), *task_keys
        )
        .groupBy(*task_keys)
        .applyInArrow(
            lambda rows: _join_chunks(rows, threshold),
            "node bigint, other bigint, links bigint",
        )
    )


def _join_chunks(rows: pa.Table, threshold: Fraction) -> pa.Table:
    nodes, copies, chunks = (
        rows[name].to_numpy() for name in ("node", "copies", "chunk")
    )
    elements, lengths = ragged.from_arrow(rows["shared"])
    sets = list(
        map(
            IndexedSet,
            np.split(elements, np.cumsum(lengths)[:-1]),
            rows["n_shingles"].to_numpy().tolist(),
        )
    )
    build_rows, probe_rows = (
        np.flatnonzero(chunks == rows[side][0].as_py())
        for side in ("stored", "probing")
    )
    links = np.zeros(len(sets), np.int64)
    roots = nodes.copy()
    if len(build_rows) and len(probe_rows):
        tree = PrefixTree([sets[row] for row in build_rows])
        anchors = ragged.from_arrow(rows["anchors"])[0]
        for build_index, probe_indices in tree.join(
            [sets[row] for row in probe_rows], threshold, anchors
        ):
            row, matches = build_rows[build_index], probe_rows[probe_indices]
            # A chunk self-join yields every pair twice and matches every set with itself.
            matches = matches[(chunks[matches] != chunks[row]) | (matches > row)]
            if len(matches):
                links[row] += copies[matches].sum()
                links[matches] += copies[row]
                _union_components(roots, np.append(roots[matches], roots[row]))
    return pa.table(
        {"node": nodes[links > 0], "other": roots[links > 0], "links": links[links > 0]}
    )


def _union_components(roots: np.ndarray, roots_to_merge: np.ndarray) -> None:
    min_root = roots_to_merge.min()
    if min_root != roots_to_merge.max():
        roots[np.isin(roots, roots_to_merge[roots_to_merge != min_root])] = min_root


def _label_rows(
    rows: DataFrame,
    distinct_sets: DataFrame,
    found: DataFrame,
    workspace: ScratchWorkspace,
) -> DataFrame:
    link_counts = found.groupBy("node").agg(*named_columns(links="sum(links)"))
    labelled = workspace.store(
        rows.filter("digest_a IS NOT NULL")
        .join(distinct_sets, _DIGEST_COLUMNS)
        .join(
            workspace.store(
                link_counts.join(
                    connected_components(found.select("node", "other")), "node"
                )
            ),
            "node",
            "left",
        )
        .selectExpr(
            "doc_id",
            "text_key",
            "n_shingles",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    representatives = workspace.store(
        labelled.groupBy("component").agg(
            *named_columns(first="min(struct(doc_id IS NULL, doc_id, text_key))")
        )
    )
    doc_columns = ["doc_id", "text_key", "n_shingles"]
    grouped = labelled.join(representatives, "component").selectExpr(
        *doc_columns,
        "n_links",
        "first.doc_id AS component_id",
        "first.text_key = text_key AS is_first",
    )
    return grouped.union(
        rows.filter("digest_a IS NULL").selectExpr(*doc_columns, "0L", "doc_id", "true")
    )
