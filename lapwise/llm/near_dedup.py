"""Group near-duplicate documents using `OrderMinHash`.

Groups are the connected components of a graph whose edges are pairs of texts that share a sketch
and pass alignment verification. They are computed without enumerating all such pairs:

1. Exact duplicates are collapsed into a single *node*.
2. Each node is verified against the most central node in each of its sketch buckets. This connects
   a near-duplicate group with only a few alignments per member.
3. Buckets that still span several groups, mostly texts with a passage in common, are resolved
   exactly. Two texts can align only if they share one of the rarest fifth of their k-mers (prefix
   filtering; Chaudhuri, Ganti and Kaushik, 2006), so only those pairs are compared, in rounds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    isnull,
    md5,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from lapwise.clustering.components import connected_components
from lapwise.llm.arrays import sequence_indices, run_starts
from lapwise.llm.buckets import join_within_buckets, round_ranges
from lapwise.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    SKETCH_SCHEMA,
    OrderMinHash,
    label_occurrences,
)
from lapwise.llm.tables import stage, unwrap_row
from lapwise.llm.text import chunk_slices, map_texts, text_or_empty
from lapwise.operators.keys import salted_lookup_join
from lapwise.runtime import ScratchScope

_EDGES_PER_TASK = 1 << 20
_POSTINGS_BYTES = 4 << 20
_POSTINGS_SCHEMA = "kmer bigint, lowest bigint, highest bigint, nodes array<bigint>"


def with_duplicate_groups(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id`` (the minimum ``doc_id``) and ``class_size`` for each row's duplicate group.

    Case and punctuation are ignored, and texts are compared in full regardless of length. Null,
    empty and wordless texts form one group. ``class_id`` is null only if every id in the group is
    null. All rows are retained and counted, including duplicates. Existing columns with the output
    names are overwritten. Empty input produces empty output.
    """
    rows = docs.select(struct("*").alias("row"), "doc_id", _digest().alias("digest"))
    grouped = salted_lookup_join(
        rows, _group_distinct_texts(docs, method), ["digest"], "doc_id"
    )
    return unwrap_row(grouped, "class_id", "class_size")


def duplicate_group_ids(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Like `with_duplicate_groups`, but ids and sizes only, so the final join shuffles no text."""
    rows = docs.select("doc_id", _digest().alias("digest"))
    grouped = salted_lookup_join(
        rows, _group_distinct_texts(docs, method), ["digest"], "doc_id"
    )
    return grouped.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one unchanged row per group, choosing the lowest id and breaking ties by hash."""
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    rank = struct(isnull("doc_id"), "doc_id", tiebreaker)
    rows = docs.select(
        struct("*").alias("row"), rank.alias("rank"), _digest().alias("digest")
    )
    exact_deduped = rows.groupBy("digest").agg(min_by("row", "rank").alias("row"))
    return unwrap_row(
        exact_deduped.join(
            _group_distinct_texts(docs, method).filter("stays"), "digest", "left_semi"
        )
    )


def _digest() -> Column:
    return unhex(md5(text_or_empty("text")))


def _group_distinct_texts(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Map each distinct text's ``digest`` to its group; ``stays`` marks the representative."""
    texts = docs.select(
        "doc_id", _digest().alias("digest"), text_or_empty("text").alias("text")
    )
    with ScratchScope() as scratch:
        nodes = stage(
            texts.withColumn(
                "sketched", map_texts(method.sketch, SKETCH_SCHEMA, "text")
            )
            .groupBy("digest")
            .agg(
                expr("min(doc_id) AS doc_id"),
                expr("count(*) AS copies"),
                expr("first(sketched) AS sketched"),
            )
            .selectExpr("digest", "doc_id", "copies", "sketched.*")
            .withColumn("node", monotonically_increasing_id())
        )
        labelled = _with_component(
            nodes.drop("sketches"), _ComponentFinder(texts, nodes, method).components()
        )
        groups = labelled.groupBy("component").agg(
            expr("min(struct(doc_id IS NULL, doc_id, digest)) AS head"),
            expr("sum(copies) AS class_size"),
        )
        result = salted_lookup_join(labelled, groups, ["component"], "node").selectExpr(
            "digest",
            "head.doc_id AS class_id",
            "class_size",
            "digest = head.digest AS stays",
        )
        return scratch.keep(stage(result))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node id for isolated nodes."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


class _ComponentFinder:
    """Finds the connected components of the sketched ``nodes``."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, method: OrderMinHash):
        self._method = method
        entries = nodes.selectExpr("node", "length", "explode(sketches) AS bucket")
        bucket_sizes = (
            entries.groupBy("bucket").agg(expr("count(*) AS size")).filter("size > 1")
        )
        members = salted_lookup_join(entries, bucket_sizes, ["bucket"], "node")
        self._members = stage(
            members.selectExpr("*", "sum(size) OVER (PARTITION BY node) AS pull")
        )
        candidates = nodes.join(
            self._members.select("node").distinct(), "node", "left_semi"
        )
        # Include doc_id in the join key to spread exact duplicates across tasks and avoid skew.
        join_condition = expr("t.digest = n.digest AND t.doc_id <=> n.doc_id")
        candidate_texts = texts.alias("t").join(candidates.alias("n"), join_condition)
        self._texts = stage(
            candidate_texts.select("node", "length", "sketches", "text").dropDuplicates(
                ["node"]
            )
        )

    def components(self) -> DataFrame:
        """Return each non-isolated ``node`` with its ``component``."""
        components = self._connected(self._aligned(self._pairs_with_centres()))
        members = stage(self._rare_kmer_members(components))
        for round_range in round_ranges(members.agg(F.max("size")).first()[0] or 0):
            pairs = stage(self._unsettled_pairs(members, components, round_range))
            if not pairs.isEmpty():
                components = self._connected(self._aligned(pairs).union(components))
        return components

    def _connected(self, edges: DataFrame) -> DataFrame:
        return stage(connected_components(stage(edges), _EDGES_PER_TASK))

    def _aligned(self, pairs: DataFrame) -> DataFrame:
        """Return the (``source``, ``target``) pairs whose texts pass alignment verification."""
        for side, other_side in [("source", "target"), ("target", "source")]:
            texts = self._texts.selectExpr(f"node AS {side}", f"text AS {side}_text")
            pairs = salted_lookup_join(pairs, texts, [side], other_side)
        verify_udf = arrow_udf(self._method.verify, "boolean")
        return pairs.filter(verify_udf("source_text", "target_text")).select(
            "source", "target"
        )

    def _can_reach(
        self, max_overlap: str, first_length: str, second_length: str
    ) -> str:
        required_overlap = (
            f"{self._method.threshold}d * greatest({first_length}, {second_length})"
        )
        return f"{max_overlap} >= {required_overlap} - {ROUNDING_TOLERANCE}"

    def _pairs_with_centres(self) -> DataFrame:
        """Pair nodes with each bucket's centre, the member with the largest sum of bucket sizes."""
        centres = self._members.groupBy("bucket").agg(
            expr("max(struct(pull, node, length)) top")
        )
        return stage(
            salted_lookup_join(self._members, centres, ["bucket"], "node")
            .filter("node != top.node")
            .filter(
                self._can_reach("least(length, top.length)", "length", "top.length")
            )
            .selectExpr("node AS source", "top.node AS target")
            .distinct()
        )

    def _rare_kmer_members(self, components: DataFrame) -> DataFrame:
        """Rebucket nodes from unresolved buckets by their rarest k-mers (prefix filtering).

        Only k-mers that occur in multiple components can merge them. ``room`` counts a node's
        cross-component k-mers from the current one onward, ordered rarest first. ``anchor`` is the
        bucket's largest component.
        """
        members = _with_component(self._members.filter("size > 2"), components)
        bucket_flags = members.groupBy("bucket").agg(
            expr("min(component) < max(component) AS mixed")
        )
        unresolved = salted_lookup_join(
            members, bucket_flags.filter("mixed"), ["bucket"], "node"
        )
        texts = stage(
            self._texts.join(unresolved.select("node", "component").distinct(), "node")
        )
        postings = texts.select("node", "component", "text").mapInArrow(
            partial(_build_postings, self._method), _POSTINGS_SCHEMA
        )
        cross_component_kmers = (
            postings.groupBy("kmer")
            .agg(
                expr("sum(size(nodes)) AS uses"),
                expr("min(lowest) < max(highest) AS mixed"),
            )
            .filter("mixed")
        )
        prefix_kmers = stage(
            salted_lookup_join(
                postings, stage(cross_component_kmers), ["kmer"], "nodes[0]"
            )
            .selectExpr("kmer AS bucket", "uses", "explode(nodes) AS node")
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY node ORDER BY uses DESC, bucket) room",
            )
            .join(texts.select("node", "component", "length"), "node")
            .filter(self._can_reach("room", "length", "length"))
        )
        bucket_stats = (
            prefix_kmers.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                expr("sum(count) AS size"),
                expr("count(*) AS components"),
                expr("max_by(component, struct(count, component)) AS anchor"),
            )
            .filter("components > 1")
        )
        prefix_members = salted_lookup_join(
            prefix_kmers, bucket_stats, ["bucket"], "node"
        )
        return prefix_members.select("bucket", "size", "anchor", "node", "room").join(
            texts.select("node", "length", "sketches"), "node"
        )

    def _unsettled_pairs(
        self, members: DataFrame, components: DataFrame, round_range: range
    ) -> DataFrame:
        """Return candidate pairs that share a sketch and could merge two components.

        At least one node in each pair is outside the anchor's component, so only those nodes are
        needed on the query side of the join.
        """
        candidates = _with_component(members, components)
        anchors = components.toDF("anchor", "anchored")
        queries = salted_lookup_join(
            candidates, anchors, ["anchor"], "node", "left"
        ).filter("component != coalesce(anchored, anchor)")
        max_overlap = "least(seeker.room, partner.room)"
        join_condition = f"""seeker.component != partner.component
            AND {self._can_reach(max_overlap, "seeker.length", "partner.length")}
            AND arrays_overlap(seeker.sketches, partner.sketches)"""
        endpoints = "seeker.node, partner.node"
        joined = join_within_buckets(queries, candidates, round_range, join_condition)
        return joined.selectExpr(
            f"least({endpoints}) AS source", f"greatest({endpoints}) AS target"
        ).distinct()


def _build_postings(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per k-mer: its posting list of nodes and min/max component ids."""
    for batch in batches:
        for rows in (
            batch[chunk] for chunk in chunk_slices(batch["text"], _POSTINGS_BYTES)
        ):
            sequences = [
                label_occurrences(doc_kmers) for doc_kmers in method.kmers(rows["text"])
            ]
            kmers = np.concatenate(sequences).view(np.int64)
            order = np.argsort(kmers)
            row_indices = sequence_indices([len(sequence) for sequence in sequences])[
                order
            ]
            starts = np.flatnonzero(run_starts(kmers[order]))
            components = rows["component"].to_numpy()[row_indices]
            offsets = np.append(starts, len(row_indices)).astype(np.int32)
            yield pa.record_batch(
                {
                    "kmer": kmers[order[starts]],
                    "lowest": np.minimum.reduceat(components, starts),
                    "highest": np.maximum.reduceat(components, starts),
                    "nodes": pa.ListArray.from_arrays(
                        offsets, rows["node"].take(row_indices)
                    ),
                }
            )
