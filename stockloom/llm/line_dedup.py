"""Line-level deduplication using an incremental index that supports document inserts and deletes.

Exact tables store document-to-line references and each line's document frequency. Sharded cuckoo
filters store only the lines at or above the frequency threshold, at a few bytes each. They rule
out nearly all other lines map-side, so only candidates are shuffled for the exact lookup. When
deletes bring a line's count below the threshold, the line is removed from its filter.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_128_digest

from stockloom.llm.corpus import (
    broadcast_if_small,
    select_with_original_row,
    project_with_barrier,
    select_id_and_text,
)
from stockloom.llm.cuckoo import CuckooFilter
from stockloom.llm.tasks import Chunks, Columns, as_bytes, map_chunks, prepare_workers
from stockloom.operators.joins import lookup, prefilter_by_keys
from stockloom.operators.relational import aggregate, derive, project, union_by_name
from stockloom.sources.folders import Folder
from stockloom.sources.scratch import materialize

# The two halves of a line's 128-bit hash: `high` selects the shard and `low` is the filter key.
_HASH_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "doc_id bigint, high bigint, low bigint",
    "counts": "high bigint, low bigint, documents bigint",
    "filters": "shard bigint, slots binary",
}
_SETTINGS = ("min_documents", "min_length", "keys_per_shard", "shards", "repeated")
_SETTINGS_FILE = "index.json"
_MIN_SHARDS = 16


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least `min_length` code points is repeated if it occurs in at least
    `min_documents` documents. Rows with the same `doc_id`, including null, count as one document,
    so inserts are idempotent. Inserting an empty DataFrame is a no-op.

    An update scans the exact tables, but shuffles only the rows for the affected documents and
    lines, plus those of any shard whose filter must be rebuilt.
    """

    references: DataFrame
    # Signed deltas; summing a key's rows gives its document frequency.
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    min_length: int
    keys_per_shard: int
    shards: int = 0
    repeated: int = 0

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = 10,
        min_length: int = 1,
        keys_per_shard: int = 2**20,
    ) -> "LineIndex":
        """Create an empty index. The shard count doubles when shards outgrow `keys_per_shard`."""
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = (
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls(*tables, min_documents, min_length, keys_per_shard)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by `save`."""
        settings = json.loads(Folder(spark, path).read_text(_SETTINGS_FILE))
        tables = (
            spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, **settings)

    def save(self, path: str) -> None:
        """Compact the index and write it to a new directory. A partial write cannot be loaded."""
        compacted = replace(self, counts=self._totals().filter("documents > 0"))
        for name in _TABLE_SCHEMAS:
            getattr(compacted, name).write.parquet(f"{path}/{name}")
        settings = json.dumps({name: getattr(self, name) for name in _SETTINGS})
        Folder(self.counts.sparkSession, path).create_text(_SETTINGS_FILE, settings)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. To replace a document, delete it first."""
        min_length = self.min_length

        def extract_references(chunks: Chunks) -> Iterator[Columns]:
            for chunk in chunks:
                row_indices, _, high, low = _hash_lines(chunk["text"], min_length)
                yield {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "high": high,
                    "low": low,
                }

        docs = select_id_and_text(docs)
        incoming_refs = map_chunks(
            docs, extract_references, _TABLE_SCHEMAS["references"]
        )
        new_refs = materialize(
            incoming_refs.subtract(self._narrowed(self.references, docs, ["doc_id"]))
        )
        return replace(
            self._counted(new_refs, 1), references=self.references.unionByName(new_refs)
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by `doc_id`. The text column is not required."""
        doc_ids = materialize(project(docs, doc_id="bigint(doc_id)").distinct())
        doc_ids = broadcast_if_small(doc_ids, doc_ids.count())
        removed_refs, remaining_refs = (
            lookup(self.references, doc_ids, ["doc_id"], how, nulls_match=True)
            for how in ("left_semi", "left_anti")
        )
        return replace(
            self._counted(materialize(removed_refs), -1), references=remaining_refs
        )

    def repeated_keys(self) -> DataFrame:
        """Return the hash of each repeated key, with its document frequency as `documents`."""
        return self._totals().filter(f"documents >= {self.min_documents}")

    def deduplicate(self, docs: DataFrame, max_filter_bytes: int = 2**26) -> DataFrame:
        """Remove repeated lines, returning `doc_id`, `text`, `n_lines` and `n_dropped` per row.

        The input row is appended as the struct `original`. `n_lines` is the count before removal;
        null or empty text counts as one empty line, and text with every line removed becomes
        empty. Filters are broadcast up to `max_filter_bytes`. All lines in the remaining shards
        are checked against the exact table, so the limit does not affect the result.
        """
        rows = derive(select_with_original_row(docs), text_hash="xxhash64(text)")
        candidates = self._suspects(rows.drop("original"), max_filter_bytes)
        repeated_lines = lookup(
            candidates, self.repeated_keys(), _HASH_COLUMNS, "left_semi"
        )
        join_keys = ["doc_id", "text_hash"]
        drops_by_doc = materialize(
            aggregate(repeated_lines, join_keys, dropped="collect_set(line_no)")
        )
        drop_count = (
            aggregate(drops_by_doc, [], lines="coalesce(sum(size(dropped)), 0)")
            .first()
            .lines
        )
        annotated = project_with_barrier(
            lookup(
                rows,
                broadcast_if_small(drops_by_doc, drop_count),
                join_keys,
                nulls_match=True,
            ),
            "doc_id",
            "original",
            lines=r"split(text, '\n')",
            gone="coalesce(dropped, array())",
        )
        retained_expr = "array_except(sequence(0, size(lines) - 1), gone)"
        return project(
            annotated,
            "doc_id",
            text=rf"array_join(transform({retained_expr}, number -> lines[number]), '\n')",
            n_lines="bigint(size(lines))",
            n_dropped="bigint(size(gone))",
            original="original",
        )

    def _totals(self) -> DataFrame:
        return aggregate(self.counts, _HASH_COLUMNS, documents="sum(documents)")

    def _narrowed(self, table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
        """Prefilter an exact table by `keys`. Some non-matching rows may remain."""
        is_new_index = self.shards == 0
        return (
            table if is_new_index else prefilter_by_keys(table, keys, on, keys.count())
        )

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return project(keys, "low", shard=f"pmod(high, {self.shards})")

    def _counted(self, references: DataFrame, sign: int) -> "LineIndex":
        """Return an index with counts and filters updated for inserted or deleted references."""
        deltas = aggregate(references, _HASH_COLUMNS, change=f"{sign} * count(*)")
        affected_counts = self._narrowed(self.counts, references, _HASH_COLUMNS)
        previous_totals = aggregate(
            affected_counts, _HASH_COLUMNS, before="sum(documents)"
        )
        updates = materialize(
            deltas.join(previous_totals, _HASH_COLUMNS, "left").fillna(0, "before")
        )
        crossing_keys = updates.filter(
            f"(before >= {self.min_documents}) != (before + change >= {self.min_documents})"
        )
        num_repeated = self.repeated + sign * crossing_keys.count()
        required_shards = 2 ** math.ceil(
            math.log2(max(num_repeated / self.keys_per_shard, _MIN_SHARDS))
        )
        index = replace(
            self,
            counts=self.counts.unionByName(
                project(updates, *_HASH_COLUMNS, documents="change")
            ),
            shards=max(self.shards, required_shards),
            repeated=num_repeated,
        )
        if required_shards > self.shards:
            # Resharding redistributes the keys, which invalidates every existing filter.
            return replace(index, filters=index._built_filters())
        return replace(
            index,
            filters=index._completed(self._patched(crossing_keys, sign), crossing_keys),
        )

    def _patched(self, crossing_keys: DataFrame, sign: int) -> DataFrame:
        """Insert or delete the keys that crossed the threshold, dropping filters that overflow."""

        def update_filter(keys: pa.Table, stored_filter: pa.Table) -> pa.Table:
            if not keys.num_rows or not stored_filter.num_rows:
                return stored_filter
            cuckoo = CuckooFilter.from_bytes(stored_filter["slots"][0].as_py())
            if sign < 0:
                cuckoo.delete(keys["low"].to_numpy())
            elif not cuckoo.insert(keys["low"].to_numpy()):
                return stored_filter[:0]
            return _serialize_shard_filter(stored_filter, cuckoo)

        prepare_workers()
        shards = (
            self._sharded(crossing_keys)
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )
        return materialize(
            shards.applyInArrow(update_filter, _TABLE_SCHEMAS["filters"])
        )

    def _completed(self, filters: DataFrame, crossing_keys: DataFrame) -> DataFrame:
        """Return `filters` plus a new filter for each shard of `crossing_keys` that lacks one."""
        affected_shards = self._sharded(crossing_keys).select("shard").distinct()
        missing_shards = materialize(
            affected_shards.join(filters.select("shard"), "shard", "left_anti")
        )
        num_missing = missing_shards.count()
        if not num_missing:
            return filters
        counts = derive(self.counts, shard=f"pmod(high, {self.shards})")
        rebuild_counts = counts.join(
            broadcast_if_small(missing_shards, num_missing), "shard", "left_semi"
        )
        return union_by_name(
            [filters, replace(self, counts=rebuild_counts)._built_filters()]
        )

    def _built_filters(self) -> DataFrame:
        """Build a filter from the exact counts for each shard that has a repeated key."""

        def build_filter(keys: pa.Table) -> pa.Table:
            return _serialize_shard_filter(
                keys, CuckooFilter.holding(keys["low"].to_numpy())
            )

        prepare_workers()
        shards = self._sharded(self.repeated_keys()).groupBy("shard")
        return materialize(shards.applyInArrow(build_filter, _TABLE_SCHEMAS["filters"]))

    def _suspects(self, rows: DataFrame, max_filter_bytes: int) -> DataFrame:
        """Return the candidate lines that the broadcast filters cannot rule out."""
        filter_sizes = sorted(
            project(self.filters, "shard", size="length(slots)").collect()
        )
        running_totals = zip(
            filter_sizes, accumulate(row.size for row in filter_sizes), strict=True
        )
        shards_over_limit = (
            row.shard for row, total in running_totals if total > max_filter_bytes
        )
        shard_cutoff = next(shards_over_limit, self.shards)
        broadcast_filters = rows.sparkSession.sparkContext.broadcast(
            {
                shard: CuckooFilter.from_bytes(slots)
                for shard, slots in self.filters.filter(
                    f"shard < {shard_cutoff}"
                ).collect()
            }
        )
        shard_count = max(self.shards, 1)
        min_length = self.min_length

        def find_candidates(chunks: Chunks) -> Iterator[Columns]:
            for chunk in chunks:
                row_indices, line_numbers, high, low = _hash_lines(
                    chunk["text"], min_length
                )
                shards = high % shard_count
                is_candidate = shards >= shard_cutoff
                for shard, cuckoo in broadcast_filters.value.items():
                    in_shard = shards == shard
                    is_candidate[in_shard] = cuckoo.contains(low[in_shard])
                yield {
                    "doc_id": chunk["doc_id"].take(row_indices[is_candidate]),
                    "text_hash": chunk["text_hash"].take(row_indices[is_candidate]),
                    "line_no": line_numbers[is_candidate],
                    "high": high[is_candidate],
                    "low": low[is_candidate],
                }

        schema = "doc_id bigint, text_hash bigint, line_no int, high bigint, low bigint"
        return map_chunks(rows, find_candidates, schema)


def _serialize_shard_filter(group: pa.Table, cuckoo: CuckooFilter) -> pa.Table:
    return pa.table({"shard": group["shard"][:1], "slots": [cuckoo.to_bytes()]})


def _hash_lines(texts: pa.Array, min_length: int) -> tuple[np.ndarray, ...]:
    """Return the row index, line number and hash halves of each line that meets `min_length`."""
    row_indices, line_numbers, hashes = [], [], []
    for row_index, text in enumerate(as_bytes(texts)):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            # A code point takes at most four bytes, so only short keys need decoding.
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                row_indices.append(row_index)
                line_numbers.append(line_number)
                hashes.append(xxh3_128_digest(key))
    high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
    return np.array(row_indices, np.int32), np.array(line_numbers, np.int32), high, low
