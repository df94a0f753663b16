"""Clusters near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets collapse into one node, regardless of the number of copies.
2. Nodes are hashed into MinHash LSH buckets. Each bucket's highest-degree node is its centre, and
   candidate edges connect the other nodes to it, forming a star graph instead of all pairs.
3. Each node is compared exactly with the centre it shares the most buckets with.
4. This resolves almost every star. In the rest, a bitmap filter selects the few nodes that may
   still match a member of another cluster, and those are compared exactly too.
5. Dissimilar pages that share a template can form an oversized star, where step 4 would compare
   all pairs. An exact prefix filter rebuckets these nodes by their rarest shingles, and step 4
   runs on the much smaller stars that result.

Two similar nodes that share any bucket therefore always end up connected, with no cap on bucket
size. Large stars are split into tiles of bounded size, and each tile emits fewer edges than it has
nodes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from stockloom.llm import minhash
from stockloom.llm.components import connected_components
from stockloom.llm.corpus import broadcast_if_small, select_with_original_row
from stockloom.llm.tasks import (
    Chunks,
    Columns,
    as_bytes,
    iter_chunks,
    map_chunks,
    map_groups,
)
from stockloom.operators.joins import lookup, prefilter_by_keys
from stockloom.operators.relational import (
    aggregate,
    derive,
    first_per_key,
    project,
    union_by_name,
)
from stockloom.sources.scratch import materialize

# Nodes sort by document id. The hash distinguishes different texts with the same id.
_NODE_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Per-node overhead on top of the text size. This bounds the number of short texts in a tile.
_NODE_BYTES = 2048
# Nodes that need only a few comparisons are partitioned into blocks up to this many times smaller.
_REFINEMENT_FACTOR = 64


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Rows with no words, null text or a null id are never
    linked. Rows with the same id are each evaluated on their own text. Empty input produces no
    rows, and additional columns may have any names.

    With the default bands, the LSH false negative rate is about 1 in 17,000 at a similarity of
    0.8, and negligible at 0.9. A tile holds up to two blocks of about `block_bytes` of text each.
    A star is oversized if more than `crowd` of its nodes are outside the centre's cluster.
    Neither setting reduces recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 6
    block_bytes: int = 2**24
    crowd: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words be at least 1"
            )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

        `component_id` is the minimum id in the row's connected component, including the row
        itself. `kept` is true if that is the row's own id.
        """
        return project(
            self._roots(_with_node_key(docs)),
            doc_id="node.doc_id",
            n_shingles="size",
            component_id="root.doc_id",
            kept="node.doc_id <=> root.doc_id",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row per component, the one with the minimum id, with all columns unchanged."""
        rows = _with_node_key(docs)
        eligible = self._roots(rows).filter("digest IS NOT NULL")
        node_stats = aggregate(
            eligible, ["node"], is_root="max(node = root)", copies="count(*)"
        )
        duplicate_nodes = materialize(node_stats.filter("NOT is_root OR copies > 1"))
        num_duplicates = duplicate_nodes.count()
        unique_rows = lookup(
            rows,
            broadcast_if_small(duplicate_nodes, num_duplicates),
            ["node"],
            "left_anti",
        )
        duplicate_roots = broadcast_if_small(
            duplicate_nodes.filter("is_root"), num_duplicates
        )
        duplicate_root_rows = lookup(rows, duplicate_roots, ["node"], "left_semi")
        deduplicated_roots = first_per_key(
            duplicate_root_rows, ["node"], ["to_json(original)"]
        )
        return unique_rows.union(deduplicated_roots).select("original.*")

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _roots(self, rows: DataFrame) -> DataFrame:
        """Return each row's `node`, `size`, `digest` and `root` (its component's minimum node)."""
        sketches = materialize(self._sketches(rows))
        eligible = sketches.filter("digest IS NOT NULL")
        nodes = aggregate(
            eligible,
            ["digest"],
            node="min(node)",
            weight="max(weight)",
            buckets="first(buckets)",
        )
        stars = _build_stars(
            project(nodes, "node", "weight", bucket="explode(buckets)", leads="true")
        )
        star_edges = self._confirmed(self._spoke_tiles(stars), rows)
        unresolved_tiles = self._open_tiles(
            self._without_crowds(stars, star_edges, rows)
        )
        cross_edges = self._confirmed(self._plausible(unresolved_tiles, eligible), rows)
        roots = connected_components(star_edges.union(cross_edges), "node", "label")
        roots_by_digest = project(
            nodes.join(roots, "node", "left"), "digest", root="coalesce(root, node)"
        )
        with_roots = lookup(
            sketches.select("node", "size", "digest"), roots_by_digest, ["digest"]
        )
        return derive(with_roots, root="coalesce(root, node)")

    def _sketches(self, rows: DataFrame) -> DataFrame:
        def compute_sketches(chunks: Chunks) -> Iterator[Columns]:
            for chunk in chunks:
                sets = minhash.build_shingle_sets(chunk["text"], self.shingle_words)
                yield {
                    "node": chunk["node"],
                    "weight": chunk["weight"],
                    "size": [len(members) for members in sets],
                    "digest": [xxh3_128_digest(members) for members in sets],
                    "buckets": list(
                        minhash.compute_lsh_buckets(
                            sets, self.bands, self.rows_per_band
                        )
                    ),
                    "bitmap": [minhash.parity_bitmap(members) for members in sets],
                }

        sketches = map_chunks(
            project(
                rows, "node", "text", weight=f"octet_length(text) + {_NODE_BYTES}L"
            ),
            compute_sketches,
            f"node {_NODE_TYPE}, weight bigint, size bigint, digest binary, buckets array<bigint>, "
            "bitmap binary",
        )
        return derive(
            sketches, digest="if(size > 0 AND node.doc_id IS NOT NULL, digest, NULL)"
        )

    def _spoke_tiles(self, stars: DataFrame) -> DataFrame:
        """Assign each node to one tile, along with the centre it shares the most buckets with."""
        best_centres = first_per_key(
            stars.filter("node != centre"), ["node"], ["shared DESC", "centre"]
        )
        block_count_expr = f"int(least(ceil(sum(weight) * {_REFINEMENT_FACTOR} / {self.block_bytes}), count(*)))"
        block_counts = aggregate(best_centres, ["centre"], blocks=block_count_expr)
        members = project(
            lookup(best_centres, block_counts, ["centre"]),
            "centre",
            "node",
            block="pmod(hash(node), blocks)",
        )
        centres = project(
            block_counts,
            "centre",
            node="centre",
            block="explode(sequence(0, blocks - 1))",
        )
        return project(
            union_by_name([members, centres]),
            "node",
            tile="xxhash64(centre, block)",
            label="node",
            turn="int(node != centre)",
        )

    def _without_crowds(
        self, stars: DataFrame, star_edges: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Return the members of unresolved stars, rebucketing oversized stars into new ones."""
        members = _label_star_members(stars, star_edges)
        unmatched_counts = aggregate(
            members.filter("NOT inside"), ["centre"], outsiders="count(*)"
        )
        unresolved = materialize(lookup(members, unmatched_counts, ["centre"], "inner"))
        oversized = unresolved.filter(f"outsiders > {self.crowd}")
        if oversized.isEmpty():
            return unresolved
        texts = _join_node_attributes(
            oversized.select("node", "weight").distinct(), rows.select("node", "text")
        )
        rebucketed = _label_star_members(
            _build_stars(self._rare_shingles(texts)), star_edges
        )
        return materialize(
            union_by_name([unresolved.filter(f"outsiders <= {self.crowd}"), rebucketed])
        )

    def _rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Emit as `bucket` each shingle that could be the rarest one a node shares with a match.

        This is prefix filtering. With shingles ordered rarest first, the overlap of two sets is
        bounded by either set's suffix from that shingle on, which caps the size of a match
        (`room`). For the smaller set, the cap is at least its own size (`leads`). A page whose
        unique content rules out any match never has `leads` set on a common shingle.
        """
        numerator, denominator = self._exact_threshold.as_integer_ratio()

        def extract_shingles(chunks: Chunks) -> Iterator[Columns]:
            for chunk in chunks:
                sets = minhash.build_shingle_sets(chunk["text"], self.shingle_words)
                shingles = [members.view(np.int64) for members in sets]
                yield {
                    "node": chunk["node"],
                    "weight": chunk["weight"],
                    "shingles": shingles,
                }

        sets = map_chunks(
            texts,
            extract_shingles,
            f"node {_NODE_TYPE}, weight bigint, shingles array<bigint>",
        )
        postings = project(
            materialize(sets),
            "node",
            "weight",
            size="size(shingles)",
            bucket="explode(shingles)",
        )
        shared_shingles = aggregate(postings, ["bucket"], holders="count(*)").filter(
            "holders > 1"
        )
        ranked = derive(
            lookup(postings, materialize(shared_shingles), ["bucket"], "inner"),
            rest="bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, bucket))",
            room=f"rest * {denominator + numerator} div {numerator} - size",
            leads="room >= size",
        )
        prefixes = materialize(
            ranked.filter(f"rest * {denominator} >= bigint(size) * {numerator}")
        )
        min_sizes = aggregate(
            prefixes.filter("leads"), ["bucket"], smallest="min(size)"
        )
        candidates = lookup(prefixes, min_sizes, ["bucket"], "inner").filter(
            "room >= smallest"
        )
        return candidates.select("node", "weight", "bucket", "leads")

    def _open_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that cover every node pair in a star, except pairs of `passive` nodes.

        The passive nodes are those in the centre's cluster or those without `leads`, whichever
        group is larger. This avoids all-pairs comparisons within a large near-duplicate cluster
        or among pages that share a template. Active and passive nodes are hash-partitioned into
        separate blocks, and each tile pairs an active block with another block.
        """
        by_cluster_expr = "count_if(inside) >= count_if(NOT leads)"
        star_stats = aggregate(
            members,
            ["centre"],
            by_class=by_cluster_expr,
            all_bytes="sum(weight)",
            active_bytes=f"if({by_cluster_expr}, sum(if(inside, 0, weight)), sum(if(leads, weight, 0)))",
        )
        # Size passive blocks to match the active blocks they are paired with, down to a minimum.
        max_bytes = self.block_bytes
        passive_size_expr = f"least(greatest(active_bytes, {max_bytes / _REFINEMENT_FACTOR}), {max_bytes})"
        block_counts = project(
            star_stats.filter("active_bytes > 0"),
            "centre",
            "by_class",
            actives=f"int(ceil(active_bytes / {max_bytes}))",
            passives=f"int(ceil((all_bytes - active_bytes) / {passive_size_expr}))",
        )
        # Passive blocks have negative ids.
        block_assignments = derive(
            lookup(members, block_counts, ["centre"], "inner"),
            passive="if(by_class, inside, NOT leads)",
            block="if(passive, -1 - pmod(hash(node), passives), pmod(hash(node), actives))",
        )
        partners_expr = (
            "array_remove(sequence(if(passive, 0, -passives), actives - 1), block)"
        )
        return project(
            derive(block_assignments, partner=f"explode({partners_expr})"),
            "node",
            tile="xxhash64(centre, least(block, partner), greatest(block, partner))",
            label="if(inside, centre, label)",
            turn="int(passive)",
        )

    def _plausible(self, tiles: DataFrame, sketches: DataFrame) -> DataFrame:
        """Filter each tile to rows whose bitmap is close to that of a row with another label."""
        threshold = self._exact_threshold

        def filter_candidates(chunk: pa.RecordBatch, groups: list[slice]) -> Columns:
            sizes = chunk["size"].to_numpy()
            bitmaps = as_bytes(chunk["bitmap"])
            cluster_ids = _cluster_indices(chunk)
            is_candidate = np.zeros(len(chunk), bool)
            for tile in groups:
                tile_columns = sizes[tile], bitmaps[tile], cluster_ids[tile]
                num_active = np.count_nonzero(chunk["turn"][tile].to_numpy() == 0)
                for query, candidates in minhash.iter_candidate_matches(
                    *tile_columns, threshold, num_active
                ):
                    is_candidate[tile][[query, *candidates]] = True
            return {
                name: chunk[name].filter(is_candidate)
                for name in ("node", "tile", "label", "turn")
            }

        return map_groups(
            _join_node_attributes(tiles, sketches.select("node", "size", "bitmap")),
            "tile",
            ["turn", "node"],
            filter_candidates,
            f"node {_NODE_TYPE}, tile bigint, label {_NODE_TYPE}, turn int",
        )

    def _confirmed(self, tiles: DataFrame, rows: DataFrame) -> DataFrame:
        """Compare full sets per tile and map each merged cluster to the earlier cluster's label."""
        threshold = self._exact_threshold
        width = self.shingle_words

        def verify_matches(chunk: pa.RecordBatch, groups: list[slice]) -> Columns:
            sets = [
                members
                for subchunk in iter_chunks([chunk])
                for members in minhash.build_shingle_sets(subchunk["text"], width)
            ]
            old_ids = _cluster_indices(chunk)
            new_ids = old_ids.copy()
            for tile in groups:
                minhash.merge_similar_clusters(sets[tile], new_ids[tile], threshold)
            labels = chunk["label"]
            merged_ids = np.unique(old_ids[old_ids != new_ids])
            return {
                "node": labels.take(merged_ids),
                "label": labels.take(new_ids[merged_ids]),
            }

        texts = _join_node_attributes(tiles, rows.select("node", "text"))
        schema = f"node {_NODE_TYPE}, label {_NODE_TYPE}"
        return materialize(
            map_groups(texts, "tile", ["turn", "node"], verify_matches, schema)
        )


def _with_node_key(docs: DataFrame) -> DataFrame:
    return derive(
        select_with_original_row(docs),
        node=f"CAST(struct(doc_id, xxhash64(text)) AS {_NODE_TYPE})",
    )


def _build_stars(node_buckets: DataFrame) -> DataFrame:
    """Pair each `node` with every `centre` of its buckets, even itself, and count shared buckets.

    `leads` is true for a pair if it is true for the node in any of those buckets.
    """
    shared_buckets = aggregate(node_buckets, ["bucket"], mates="count(*) - 1").filter(
        "mates > 0"
    )
    # Pick centres by collision count: an original collides with more edited copies than any copy.
    members = materialize(
        derive(
            lookup(node_buckets, shared_buckets, ["bucket"], "inner"),
            mates="sum(mates) OVER (PARTITION BY node)",
        )
    )
    centres = aggregate(members, ["bucket"], centre="max(struct(mates, node)).node")
    edges = lookup(members, centres, ["bucket"])
    agg_exprs = {"weight": "max(weight)", "leads": "any(leads)", "shared": "count(*)"}
    return materialize(aggregate(edges, ["node", "centre"], **agg_exprs))


def _label_star_members(stars: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add each star member's cluster as `label`, and set `inside` if it is the centre's cluster."""
    labelled = derive(
        lookup(stars, star_edges, ["node"]), label="coalesce(label, node)"
    )
    centre_labels = project(star_edges, centre="node", centre_label="label")
    return project(
        lookup(labelled, centre_labels, ["centre"]),
        "centre",
        "node",
        "weight",
        "leads",
        "label",
        inside="label = centre OR label <=> centre_label",
    )


def _join_node_attributes(tiles: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join `tiles` to `attributes` on `node`, first deduplicating `attributes` by node."""
    tiles = materialize(tiles)
    prefiltered = prefilter_by_keys(attributes, tiles, ["node"], tiles.count())
    return tiles.join(
        first_per_key(prefiltered, ["node"], ["node"]).hint("merge"), "node"
    )


def _cluster_indices(chunk: pa.RecordBatch) -> np.ndarray:
    """Return, for each row, the index of the first row with the same tile and label."""
    columns = [chunk["tile"], *chunk["label"].flatten()]
    keys = zip(*(column.to_numpy().tolist() for column in columns), strict=True)
    first_row_by_key: dict[tuple, int] = {}
    return np.array(
        [first_row_by_key.setdefault(key, row) for row, key in enumerate(keys)]
    )
