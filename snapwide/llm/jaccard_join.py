"""Near duplicates: documents whose sets of word n-grams overlap enough.

Two sets link when their Jaccard similarity reaches a given percentage. The
join is exact and works in three steps.

1. Candidates. Similar sets have similar sizes and differ in few elements. For
   each band of sizes, elements are dealt by hash into more parts than two
   similar sets of that band can differ in, so such sets agree on whole parts.
   Small parts, which unrelated sets may share, are left out as far as that
   allows. Sets that share a part are gathered into clusters.
2. Tiles. A cluster's sets are compared within tiles of a bounded number of
   rows and neighbouring sizes. Hashed bitmaps bound each overlap from above;
   only pairs that pass are intersected element by element. Pairs that are
   already connected are skipped, so a tile returns at most one link per row.
3. The links' connected components are the groups of near duplicates.

Equal sets are one node from the start, so exact copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwide.llm import words as W
from snapwide.llm.components import connected_components
from snapwide.llm.staging import join_counted, only_marked, stage

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of each text, sorted and distinct, one text after
    another; and where each text's begin. A text of fewer words has its whole
    sequence as one n-gram; one without words has none."""
    found = W.find_words(data, offsets)
    h, counts = found.hashes(), np.diff(found.first)
    chain, chains = h.copy(), []
    for n in range(1, size + 1):
        if n > 1:
            chain = W.mix(chain[:-1] * _STEP + h[n - 1:]) if len(chain) > 1 else chain[:0]
        chains.append(chain)
    sets = []
    for first, count in zip(found.first[:-1].tolist(), counts.tolist()):
        if count >= size:
            sets.append(np.unique(chains[-1][first:first + count - size + 1]))
        else:
            sets.append(chains[count - 1][first:first + 1] + np.uint64(count) if count else h[:0])
    return np.concatenate([*sets, h[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


@dataclass(frozen=True)
class Bands:
    """Size bands for a similarity of ``percent``, and the parts of each.

    A pair belongs to the band of its smaller set. Each differing element
    spoils one part at most, so of ``used`` + n parts, where ``used`` exceeds
    the largest possible difference, a pair agrees on n + 1. The largest of
    these is among the ``used`` largest parts of both sets."""

    percent: int
    edges: np.ndarray = field(init=False)
    parts: np.ndarray = field(init=False)
    used: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        edges, parts, used = [1], [], []
        while edges[-1] < 1 << 40:
            end = max(edges[-1] + 1, edges[-1] * 7 // 6)
            largest = (end - 1) * 100 // self.percent
            differ = (100 - self.percent) * (end - 1 + largest) // (100 + self.percent)
            edges.append(end)
            used.append(differ + 1 if differ else 0)
            parts.append(differ + 1 + -(-differ // 4))
        for name, values in (("edges", edges), ("parts", parts), ("used", used)):
            object.__setattr__(self, name, np.array(values, np.int64))

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1


def part_keys(sets: np.ndarray, first: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) such that two different, similar sets share a key."""
    sizes = np.diff(first)
    top, low = bands.of(sizes), bands.of(-(-sizes * bands.percent // 100))
    texts, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    mixed = W.mix(sets)
    for down in range(int((top - low).max(initial=0)) + 1):
        band = top - down
        used = np.flatnonzero((sizes > 0) & (band >= low) & (bands.used[band] > 0))
        if not len(used):
            continue
        text = np.repeat(used, sizes[used])
        at = np.arange(len(text)) + np.repeat(first[used] - (np.cumsum(sizes[used]) - sizes[used]), sizes[used])
        parts = bands.parts[band]
        part = ((sets[at] >> np.uint64(32)) * parts[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (part[1:] != part[:-1])]))
        sums, text, part = np.add.reduceat(mixed[at], start), text[start], part[start]
        order = np.lexsort((part, np.diff(np.append(start, len(at))), text))
        filled = np.bincount(text, minlength=len(sizes))
        behind = np.cumsum(filled)[text[order]] - np.arange(1, len(order) + 1)
        largest = order[behind < bands.used[band[text[order]]]]
        place = (band[text[largest]] << 40) + part[largest]
        texts.append(text[largest])
        keys.append(W.mix(sums[largest] + place.astype(np.uint64) * _STEP))
        missing = bands.used[band] - filled
        for sparse in used[missing[used] > 0].tolist():
            empty = np.setdiff1d(np.arange(parts[sparse]), part[text == sparse])[-missing[sparse]:]
            texts.append(np.full(len(empty), sparse))
            keys.append(W.mix(((band[sparse] << 40) + empty).astype(np.uint64) * _STEP + np.uint64(1)))
    return np.concatenate(texts), np.concatenate(keys)


#: Part keys that a task holds at once, of some thousand texts.
PART_KEYS = 1 << 19


def set_nodes(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A signed 64-bit name for each set; equal sets have equal names."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(sets ^ _STEP), dtype=np.uint64)])
    return W.mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, size: int, bands: Bands) -> DataFrame:
    """Per document: id, row key, node, set size, part keys and links. A
    part met again among the texts held at once becomes a link to its first
    node there, so of a popular part few rows are shuffled."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, found = 0, []
            for lo, hi, data, offsets in W.slices(batch.column(2)):
                sets, first = shingle_sets(data, offsets, size)
                text, key = part_keys(sets, first, bands)
                found.append((set_nodes(sets, first), np.diff(first), text + (lo - start), key))
                if sum(len(x[3]) for x in found) >= PART_KEYS or hi == len(batch):
                    yield signed(batch.slice(start, hi - start), *map(np.concatenate, zip(*found)))
                    start, found = hi, []

    def signed(batch: pa.RecordBatch, node: np.ndarray, sizes: np.ndarray, text: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        earlier = first[which]
        linked = node[text] != node[text[earlier]]
        links = np.unique(np.stack([text[linked], node[text[earlier]][linked]]), axis=1)
        keep = np.sort(first)
        keep = keep[np.argsort(text[keep], kind="stable")]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(node), pa.array(sizes),
             _lists(text[keep], key[keep].view(np.int64), len(node)), _lists(links[0], links[1], len(node))],
            ["id", "row_key", "node", "n", "keys", "links"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, row_key long, node long, n long, "
                                 "keys array<long>, links array<long>")


def _lists(rows: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    """Lists of the values of each row; ``rows`` ascend."""
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(count + 1)).astype(np.int32), pa.array(values))


def tile_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar within one tile. Not every similar
    pair is returned, but each is connected by the links."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, nodes = [sets[k] for k in order], nodes[order]
    sizes = np.array([len(s) for s in sets])
    bits = min(1 << 15, 1 << max(9, int(8 * sizes[-1] - 1).bit_length()))
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    row, bit = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) & np.uint64(bits - 1)
    np.bitwise_or.at(maps, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    group, links = np.arange(len(sets)), []
    for k in range(1, len(sets)):
        low = int(np.searchsorted(sizes, -(-sizes[k] * percent // 100)))
        others = low + np.flatnonzero(group[low:k] != group[k])
        if not len(others):
            continue
        common = maps[others] & maps[k]
        only_k = np.bitwise_count(maps[k] ^ common).sum(1, dtype=np.int64)
        only_other = np.bitwise_count(maps[others] ^ common).sum(1, dtype=np.int64)
        bound = np.minimum(sizes[k] - only_k, sizes[others] - only_other)
        possible = 100 * bound >= percent * (sizes[k] + sizes[others] - bound)
        others = others[possible][np.argsort(-bound[possible], kind="stable")]
        while len(others):
            other, others = others[0], others[1:]
            both = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
            if 100 * both >= percent * (sizes[k] + sizes[other] - both):
                links.append((int(nodes[k]), int(nodes[other])))
                group[group == group[other]] = group[k]
                others = others[group[others] != group[k]]
    return links


def _tiles(members: DataFrame, percent: int, rows: int) -> DataFrame:
    """``members`` (cluster, node, n) with a column ``tile``, one row for each
    tile that a node belongs to. Clusters of up to ``rows`` nodes are one tile.
    Of larger ones every band of sizes is cut into blocks of about that many
    nodes, and each pair of blocks of the same or neighbouring bands is a
    tile."""
    band = F.floor(F.ln(F.col("n").cast("double")) / -math.log(percent / 100) + 1e-9)
    sizes = (members.withColumn("band", band).groupBy("cluster", "band").agg(F.count(F.lit(1)).alias("size")))
    blocks = (sizes.groupBy("cluster").agg(
        F.sum("size").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("size") / rows)))).alias("blocks")))

    def meets(other: Column, own: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.coalesce(F.col("blocks")[other], F.lit(0)) - 1, F.lit(1)), lambda j: F.when(
            (other < F.col("band")) | ((other == F.col("band")) & (j < own)),
            F.concat_ws(".", other, j, "band", own)).otherwise(F.concat_ws(".", "band", own, other, j)))

    own = F.pmod("node", F.col("blocks")[F.col("band")])
    near = [F.when(F.coalesce(F.col("blocks")[F.col("band") + d], F.lit(0)) > 0, meets(F.col("band") + d, own))
            .otherwise(F.array().cast("array<string>")) for d in (-1, 0, 1)]
    return (members.withColumn("band", band).join(blocks, "cluster")
            .withColumn("tile", F.explode(F.when(F.col("total") <= rows, F.array(F.lit(""))).otherwise(F.concat(*near))))
            .select("cluster", "tile", "node", "row_key"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text", tile_rows: int = 2000) -> DataFrame:
    """One row per document: id, ``row_key`` (hash of id and text),
    ``n_shingles``, ``component_id``, the smallest id among all documents
    reachable by links, and ``first_key``, the row key of the document with it.

    Words are what ASCII blanks separate, with A-Z in lower case. Texts that
    are NULL or without words have no n-grams and link with nothing; their
    component is their own id. NULL ids take part but never name a group
    that has another id."""
    bands = Bands(percent)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"),
                       F.col(text_col).alias("text"))
    signed = stage(_signatures(rows, words, bands), "signatures")

    shared = (signed.select("node", F.explode("keys").alias("key")).repartition("key").sortWithinPartitions("key", "node"))
    links = (_neighbours(shared).unionByName(signed.select(F.col("node").alias("a"), F.explode("links").alias("b"))))
    clusters = connected_components(links).withColumnRenamed("component", "cluster")
    nodes = stage(signed.where("n > 0").groupBy("node").agg(
        F.count(F.lit(1)).alias("rows"), F.min("n").alias("n"),
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")).alias("first")), "nodes")
    members = stage(nodes.join(clusters, "node").select("cluster", "node", "n", "first.row_key"), "members")
    tiles = _tiles(members, percent, tile_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        nodes, sets = table.column("node").to_numpy(), []
        for texts in table.column("text").chunks:
            for _, _, data, offsets in W.slices(texts):
                found, first = shingle_sets(data, offsets, words)
                sets += [found[a:b] for a, b in zip(first[:-1], first[1:])]
        _, once = np.unique(nodes, return_index=True)
        found = tile_links(nodes[once], [sets[k] for k in once], percent)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    verified = (only_marked(rows.select("row_key", "text"), members, "row_key").join(tiles, "row_key")
                .select("cluster", "tile", "node", "text")
                .groupBy("cluster", "tile").applyInArrow(compare, "a long, b long"))
    linked = stage(nodes.join(connected_components(verified), "node").select("component", "node", "first"), "linked")
    firsts = stage(linked.groupBy("component").agg(F.count(F.lit(1)).alias("copies"), F.min("first").alias("lowest")),
                   "firsts")
    named = join_counted(linked.select("component", "node"), firsts, ["component"])
    groups = stage(nodes.join(named, "node", "left").select(
        "node", F.col("rows").alias("copies"), F.coalesce("lowest", "first").alias("lowest")), "groups")
    out = (F.col("id").alias(id_col), "row_key", F.col("n").alias("n_shingles"))
    documents = signed.select("id", "row_key", "node", "n")
    grouped = join_counted(documents.where("n > 0"), groups, ["node"]).select(
        *out, F.col("lowest.id").alias("component_id"), F.col("lowest.row_key").alias("first_key"))
    return grouped.unionByName(documents.where("n = 0").select(
        *out, F.col("id").alias("component_id"), F.col("row_key").alias("first_key")))


def _neighbours(shared: DataFrame) -> DataFrame:
    """Links between nodes that follow one another under the same key, from
    rows that are partitioned and sorted by key."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, node = np.zeros(1, np.int64), np.zeros(1, np.int64)
        some = False
        for batch in batches:
            keys = np.concatenate([key, batch.column(1).to_numpy()])[0 if some else 1:]
            nodes = np.concatenate([node, batch.column(0).to_numpy()])[0 if some else 1:]
            same = (keys[1:] == keys[:-1]) & (nodes[1:] != nodes[:-1])
            found = np.unique(np.stack([nodes[1:][same], nodes[:-1][same]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])
            key, node, some = keys[-1:], nodes[-1:], some or len(keys) > 0

    return shared.mapInArrow(pair, "a long, b long")
