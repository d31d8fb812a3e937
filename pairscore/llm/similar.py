"""Groups of near-duplicate documents, by Jaccard similarity of word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a group is everything that links connect.

*Count vectors* keep comparisons cheap.  Shingles are hashed into groups, and the
numbers per group are a point in space.  Two sets cannot share more shingles than
the sum of the smaller coordinates of their points.  An R-tree over the points
applies the same bound to whole boxes of documents.

One tree over everything would have to compare nearly all documents, as the bound
prunes little high up.  So trees are built among documents that agree in a band of
MinHash values.  Two documents that link agree in none of the ``BANDS`` bands with
a chance of at most 1 in 40 million; all other steps are exact but for 32-bit
fingerprints of shingles, of which two different ones are rarely equal.

Equal sets count once.  Each set is first compared with one pivot per band, which
connects most groups of copies; trees only compare sets that this left apart, and
the pairs are verified where the tree finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.columns import keyed_texts, mix, shingle_sets, text_slices
from pairscore.plans.sketches import connected_words
from pairscore.sources.stages import materialize, new_run_dir

#: Coordinates of the points in the trees, and documents per leaf and nodes per parent.
DIMENSIONS = 128
FAN_OUT = 32
#: Bands of MinHash values, and values per band.
BANDS = 32
BAND_VALUES = 3
#: Shingles of the queries, and of the targets, that are compared within one task at a time.
CELL_SHINGLES = 1 << 20
#: Fingerprints are looked up by so many of their bits before they are compared in full.
LOOKUP = 1 << 16


def linked(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether ``shared`` shingles make a similarity of 0.75: 4 shared >= 3 united."""
    return 7 * shared >= 3 * (size_a + size_b)


def set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit number per set of shingles, the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5DEECE66D)),
                                                     dtype=np.uint64)])
    sizes = np.diff(offsets).astype(np.uint64)
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes).view(np.int64)


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32)


def band_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``BANDS`` numbers per set; sets without shingles have zeros."""
    keys = np.zeros((len(offsets) - 1, BANDS), np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        prints, starts = fingerprints(shingles), offsets[filled]
        factors = np.random.default_rng(11).integers(0, 1 << 31, (BANDS, BAND_VALUES), np.uint32) * 2 + 1
        for band in range(BANDS):
            key = np.full(len(filled), band, np.uint64)
            for factor in factors[band]:
                key = mix(key + np.minimum.reduceat(prints * factor, starts) + np.uint64(1))
            keys[filled, band] = key
    return keys.view(np.int64)


class CountTree:
    """An R-tree, packed by size, over points of ``DIMENSIONS`` counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.lexsort((points[:, 0], sizes))
        #: Per level, from the documents up: upper corners of the boxes and their least sizes.
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FAN_OUT:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(corners), FAN_OUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def search(self, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``query, document`` that the bound does not rule out."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(points)), top), np.tile(np.arange(top), len(points))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[level]
            shared = np.minimum(points[query], corners[node]).sum(axis=1)
            kept = linked(shared, sizes[query], least[node])
            query, node = query[kept], node[kept]
            if level:
                below = len(self.levels[level - 1][0])
                query = np.repeat(query, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, node = query[node < below], node[node < below]
        return query, self.order[node]


def describe_documents(texts: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands`` of each document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, content in text_slices(batches):
            shingles, offsets = shingle_sets(content)
            keys = band_keys(shingles, offsets)
            ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
            yield pa.record_batch({
                "doc_id": part.column(0), "n_shingles": pa.array(np.diff(offsets)),
                "set_id": pa.array(set_ids(shingles, offsets)),
                "bands": pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))})

    return texts.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, bands array<long>")


def fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``set_id, prints``: the fingerprints of each text's shingles."""
    for _, content in text_slices(batches):
        shingles, offsets = shingle_sets(content)
        prints = fingerprints(shingles)
        yield pa.record_batch({
            "set_id": pa.array(set_ids(shingles, offsets)),
            "prints": pa.array([prints[a:b].tobytes() for a, b in zip(offsets, offsets[1:])],
                               pa.binary())})


class NearDuplicates:
    """One search; its intermediate tables lie in a folder of their own."""

    def __init__(self, documents: DataFrame) -> None:
        self.texts = keyed_texts(documents, "doc_id")
        self.folder = new_run_dir(documents.sparkSession, "near-duplicates")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self.folder}/{name}")

    def groups(self) -> DataFrame:
        """``doc_id, n_shingles, component_id`` of every document."""
        documents = self._keep(describe_documents(self.texts), "documents")
        sets = self._keep(
            documents.where("n_shingles > 0").groupBy("set_id").agg(
                F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
                F.first("bands").alias("bands")), "sets")
        shared = self._shared_bands(sets)
        needed = shared.select("set_id").distinct().join(sets, "set_id").select(
            F.col("doc_id").alias("key")).distinct()
        prints = self._keep(self.texts.join(needed, "key", "left_semi").select("key", "text")
                            .mapInArrow(fingerprint_rows, "set_id long, prints binary"), "prints")
        links = self._pivot_links(shared, prints)
        stars = self._stars(links)
        links = links.unionAll(self._tree_links(shared, stars, prints))
        components = self._components(links, stars)
        named = self._keep(
            sets.select("set_id", "doc_id").join(components, "set_id", "left")
            .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")), "named")
        least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        classes = self._keep(named.join(least, "component").select("set_id", "component_id"), "classes")
        # Sets without shingles are in no class, so their documents stay alone.
        return documents.join(classes, "set_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

    def _shared_bands(self, sets: DataFrame) -> DataFrame:
        """``band, set_id, n, pivot``: bands that several sets have; the pivot is one of these."""
        rows = sets.select(F.explode("bands").alias("band"), "set_id", "n")
        pivots = rows.groupBy("band").agg(
            F.min("set_id").alias("pivot"), F.max("set_id").alias("last"),
            F.min_by("n", "set_id").alias("pivot_n")).where("pivot < last").drop("last")
        return self._keep(rows.join(pivots, "band"), "shared")

    def _pivot_links(self, shared: DataFrame, prints: DataFrame) -> DataFrame:
        """``a, b``: pivots and the sets that link to them."""
        pairs = (shared.where("pivot < set_id and 4 * least(n, pivot_n) >= 3 * greatest(n, pivot_n)")
                 .select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct())
        for side in ("b", "a"):
            pairs = pairs.join(prints.select(F.col("set_id").alias(side),
                                             F.col("prints").alias(f"prints_{side}")), side)
        return self._keep(pairs.select("a", "b", "prints_a", "prints_b")
                          .mapInArrow(linked_pairs, "a long, b long"), "pivot-links")

    def _stars(self, links: DataFrame) -> DataFrame:
        """``set_id, star``: linked sets under the least pivot that is one or two links away."""
        nearest = self._keep(links.groupBy(F.col("b").alias("set_id")).agg(F.min("a").alias("star")),
                             "nearest")
        further = nearest.select(F.col("set_id").alias("star"), F.col("star").alias("further"))
        return self._keep(nearest.join(further, "star", "left").select(
            "set_id", F.coalesce("further", "star").alias("star")), "stars")

    def _tree_links(self, shared: DataFrame, stars: DataFrame, prints: DataFrame) -> DataFrame:
        """Links between sets that share a band but no star, found by count trees.

        Of each band's sets, those outside the largest star are queries and all are
        targets.  Both are dealt into cells of bounded size, so that every query meets
        every target in one cell.  Of bands that the same sets share, one is enough.
        """
        members = self._keep(
            shared.select("band", "set_id", "n").join(stars, "set_id", "left")
            .select("band", "set_id", "n", F.coalesce("star", "set_id").alias("star")), "members")
        sizes = members.groupBy("band", "star").agg(
            F.sum("n").alias("size"), F.count("*").alias("sets"),
            F.bit_xor(F.xxhash64("set_id")).alias("mark"))
        bands = sizes.groupBy("band").agg(
            F.max_by("star", F.struct("size", "star")).alias("largest"),
            F.ceil(F.sum("size") / CELL_SHINGLES).alias("across"),
            F.ceil((F.sum("size") - F.max("size")) / CELL_SHINGLES).alias("down"),
            F.sum("sets").alias("sets"), F.bit_xor("mark").alias("mark")).where("down > 0")
        bands = self._keep(
            bands.groupBy("sets", "mark").agg(
                F.min(F.struct("band", "largest", "across", "down")).alias("one")).select("one.*"), "bands")
        rows = members.join(bands, "band")

        def dealt(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
            names = ("row", "column") if query else ("column", "row")
            return rows.select(
                "band", "set_id", "star", F.lit(query).alias("query"),
                F.pmod(F.xxhash64("set_id"), own).alias(names[0]),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(names[1]))

        cells = dealt(rows, "across", "down", False).unionByName(
            dealt(rows.where("star != largest"), "down", "across", True))
        keys = ["band", "row", "column"]
        return self._keep(
            cells.join(prints, "set_id").repartition(*keys).sortWithinPartitions(*keys, "query")
            .mapInArrow(search_cells, "a long, b long").distinct(), "tree-links")

    def _components(self, links: DataFrame, stars: DataFrame) -> DataFrame:
        """``set_id, component`` of all linked sets; only links between stars are followed."""
        for side in ("a", "b"):
            links = links.join(stars.select(F.col("set_id").alias(side), F.col("star").alias(f"{side}_in")),
                               side, "left")
        edges = self._keep(
            links.select(F.lit(0).alias("all"), F.coalesce("a_in", "a").alias("w1"),
                         F.coalesce("b_in", "b").alias("w2")).where("w1 != w2").distinct(), "star-edges")
        joined = self._keep(connected_words(edges, f"{self.folder}/steps", "all").select(
            F.col("word").alias("star"), F.col("cluster").alias("component")), "joined-stars")
        # A star's own centre may be in no other star.
        members = stars.unionByName(joined.select(F.col("star").alias("set_id"), "star")
                                    .join(stars, "set_id", "left_anti"))
        return members.join(joined, "star", "left").select(
            "set_id", F.coalesce("component", "star").alias("component"))


def linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets of shingles have the similarity that makes a link."""
    for batch in batches:
        kept = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            kept.append(bool(linked(np.count_nonzero(both[1:] == both[:-1]), len(a), len(b))))
        yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(
            pa.array(kept, pa.bool_()))


def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell, from rows sorted by cell, targets first."""
    def found(cells: list[pa.Table]) -> pa.RecordBatch:
        pairs = [pair for cell in cells for pair in cell_links(cell)]
        return pa.record_batch({"a": pa.array([min(p) for p in pairs], pa.int64()),
                                "b": pa.array([max(p) for p in pairs], pa.int64())})

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        cell = np.column_stack([table[name].to_numpy() for name in ("band", "row", "column")])
        starts = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]).any(axis=1)]))
        # The last cell may go on in the next batch.
        rest = table.slice(starts[-1])
        yield found([table.slice(a, b - a) for a, b in zip(starts, starts[1:])])
    if rest is not None:
        yield found([rest])


def cell_links(cell: pa.Table) -> list[tuple[int, int]]:
    """Links that connect stars of one cell; a link between stars already connected is left out."""
    ids, star = cell["set_id"].to_numpy(), cell["star"].to_numpy().copy()
    n_targets = len(ids) - int(np.count_nonzero(cell["query"].to_numpy()))
    if not 0 < n_targets < len(ids):
        return []
    held = cell["prints"].to_pylist()
    sizes = np.array([len(row) // 4 for row in held])
    prints = np.frombuffer(b"".join(held), np.uint32)
    starts = np.cumsum(sizes) - sizes
    points = np.bincount(np.repeat(np.arange(len(ids)) * DIMENSIONS, sizes) + prints % DIMENSIONS,
                         minlength=len(ids) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.int32)
    places = (prints % LOOKUP).astype(np.int64)
    tree = CountTree(points[:n_targets], sizes[:n_targets])
    present, links = np.zeros(LOOKUP, bool), []
    for first in range(n_targets, len(ids), FAN_OUT):
        some = slice(first, first + FAN_OUT)
        near, target = tree.search(points[some], sizes[some])
        for query in np.unique(near):
            others, query = target[near == query], first + query
            others = others[star[others] != star[query]]
            if not len(others):
                continue
            own = slice(starts[query], starts[query] + sizes[query])
            present[places[own]] = True
            ends = np.cumsum(sizes[others])
            begins = ends - sizes[others]
            at = np.arange(ends[-1]) + np.repeat(starts[others] - begins, sizes[others])
            shared = np.add.reduceat(present[places[at]], begins, dtype=np.int64)
            present[places[own]] = False
            for other in others[linked(shared, sizes[query], sizes[others])]:
                if star[other] != star[query]:
                    both = np.isin(prints[starts[other]:starts[other] + sizes[other]], prints[own])
                    if linked(np.count_nonzero(both), sizes[query], sizes[other]):
                        links.append((int(ids[query]), int(ids[other])))
                        star[star == star[other]] = star[query]
    return links


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: each document's group, named by its smallest id.

    Texts shorter than five words are one shingle, their whole sequence.  Missing
    and empty texts have no shingles and are alone in their group.
    """
    return NearDuplicates(documents).groups()


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
