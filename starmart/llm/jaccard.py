"""An exact Jaccard self-join on word shingles using prefix filtering (Xiao et al., 2008).

With all sets sorted rarest first, two similar sets must share one of their first few shingles. Only
these prefixes are joined, and a candidate pair must pass three filters at the matching shingle:

- **length**: the set sizes must be close enough to reach the similarity threshold;
- **position**: each set must have enough shingles from the match on to reach the required overlap;
- **suffix**: the sets must not differ in too many shingles. All shingles before the match differ.
  Those after it are hashed into 256 buckets, whose parities give a lower bound on the difference.

Each remaining pair is verified once against the two sets. Exact duplicates share a single node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.shingles import build_ordered_shingle_sets, text_digest
from starmart.operators.components import connected_components
from starmart.operators.frames import with_columns_no_inline, named_columns
from starmart.operators.joins import lookup
from starmart.scratch import materialize, temporary_folder
from starmart.tasks import Batches, Columns, map_batches

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# A shingle's postings are compared in tiles of roughly this many postings per side.
TILE_POSTINGS = 128
# Broadcast up to this many duplicate keys to avoid shuffling the documents when removing them.
BROADCAST_ROWS = 500_000

_TILE_GROWTH = 8
_PARITIES = [f"parity_{word}" for word in range(4)]
_FILTERED_ON = ["node", "size", "position", "reach", *_PARITIES]
_POSTING_SCHEMA = ", ".join(f"{name} bigint" for name in ["shingle", *_FILTERED_ON])
_SHINGLES_AT_ONCE = 2**18


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    Pairs have ``left_id < right_id``, ``intersection`` and ``union``, with each text identified by
    its minimum ``doc_id``. The mapping has ``doc_id, n_shingles, text_id``.
    The number of pairs can be quadratic; :func:`components` avoids enumerating them.
    """
    join = _Join.prepare(docs, threshold, width, folder=None)
    texts = materialize(join.texts())
    entries = join.contested(join.postings.withColumn("component", F.col("node")))
    edges = join.verified(join.candidates(entries))
    for side in "ab":
        edges = lookup(
            edges, texts.selectExpr(f"node AS {side}", f"first_id AS {side}_id"), side
        )
    id_exprs = "least(a_id, b_id) AS left_id", "greatest(a_id, b_id) AS right_id"
    pairs = edges.selectExpr(*id_exprs, "intersection", "`union`")
    members = lookup(join.documents, texts, "digest")
    return pairs, members.selectExpr(
        "doc_id", "n_shingles", f"{_doc_id_if_empty('first_id')} AS text_id"
    )


def components(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) per row.

    Two documents are connected if the Jaccard similarity of their sets is at least ``threshold``.
    A text that is null or has no words matches nothing, not even its exact duplicates. Rows with
    duplicate or null ids are separate documents; ``component_id`` is null only if all ids in the
    component are null. Other columns are ignored.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as folder:
        join = _Join.prepare(docs, threshold, width, folder)
        members = lookup(join.documents, join.led_texts(), "digest")
        component_expr = f"{_doc_id_if_empty('leader.first_id')} AS component_id"
        return materialize(members.selectExpr("doc_id", "n_shingles", component_expr))


def deduplicate(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` from each of the :func:`components`, unchanged.

    Rows without words are singleton components, so they are all kept.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as folder:
        join = _Join.prepare(docs, threshold, width, folder)
        nonempty = join.led_texts().filter("n_shingles > 0").select("digest", "leader")
        key_counts = lookup(
            join.documents.groupBy("digest", "doc_id").count(), nonempty, "digest"
        )
        is_leader = F.expr("digest = leader.digest AND doc_id <=> leader.first_id")
        duplicates = key_counts.withColumn("leads", is_leader).filter(
            "NOT leads OR count > 1"
        )
        duplicates = materialize(duplicates.select("digest", "doc_id", "leads"))

    n_duplicates, has_duplicate_leader = duplicates.selectExpr(
        "count(*)", "any(leads)"
    ).first()
    keyed = docs.select(text_digest(), "doc_id", F.struct("*").alias("row"))
    duplicate_keys = (
        F.broadcast(duplicates) if n_duplicates <= BROADCAST_ROWS else duplicates
    )
    flagged = lookup(
        keyed, duplicate_keys, ["digest", "doc_id"], "left", nulls_match=True
    )
    deduplicated = flagged.filter("leads IS NULL").select("row")
    if has_duplicate_leader:
        leaders = (
            flagged.filter("leads").groupBy("digest").agg(F.first("row").alias("row"))
        )
        deduplicated = deduplicated.union(leaders.select("row"))
    return deduplicated.select("row.*")


def _doc_id_if_empty(group_id_expr: str) -> str:
    return f"IF(n_shingles = 0, doc_id, {group_id_expr})"


@dataclass(frozen=True)
class _Join:
    """The similarity join's document, shingle set and posting tables, stored in ``folder``."""

    threshold: Fraction
    folder: str | None
    documents: DataFrame
    sets: DataFrame
    postings: DataFrame

    @classmethod
    def prepare(
        cls, docs: DataFrame, threshold: float, width: int, folder: str | None
    ) -> "_Join":
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle must have a word"
            )
        ratio = Fraction(threshold).limit_denominator(10**6)

        def generate_postings(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                sizes = batch["shared"].value_lengths().to_numpy()
                for row_slice in ragged.balanced_slices(sizes, _SHINGLES_AT_ONCE):
                    yield _build_prefix_postings(batch[row_slice], ratio)

        metadata = docs.select(
            "doc_id", text_digest(), F.octet_length("text").alias("n_bytes")
        )
        documents = materialize(metadata, folder)
        text_bytes = documents.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
        sets = build_ordered_shingle_sets(docs, text_bytes, width)
        can_match = F.size("shared") * F.lit(ratio.denominator).cast("bigint") >= (
            F.greatest("n_shingles", F.lit(1)) * ratio.numerator
        )
        sets = materialize(
            sets.withColumn("shared", F.when(can_match, F.col("shared"))), folder
        )
        eligible = sets.filter("shared IS NOT NULL").drop("digest")
        postings = materialize(
            map_batches(eligible, generate_postings, _POSTING_SCHEMA), folder
        )
        return cls(ratio, folder, documents, sets, postings)

    def texts(self) -> DataFrame:
        """Return ``digest, node, n_shingles, first_id`` (the minimum id) per distinct text."""
        min_ids = self.documents.groupBy("digest").agg(
            *named_columns(first_id="min(doc_id)")
        )
        return self.sets.drop("shared").join(min_ids, "digest")

    def led_texts(self) -> DataFrame:
        """Return :meth:`texts` with each component's ``leader``: the minimum id and its digest."""
        texts = materialize(
            _with_component(self.texts(), self._components()), self.folder
        )
        leader = "min(struct(first_id IS NULL AS nameless, first_id, digest))"
        return lookup(
            texts,
            texts.groupBy("component").agg(*named_columns(leader=leader)),
            "component",
        )

    def _components(self) -> DataFrame:
        """Compute ``(node, component)`` without comparing all pairs in a near-duplicate cluster.

        Each posting is first compared only with its shingle's hub: the posting with the lowest
        position, and thus the fewest rarer shingles. This connects most of each cluster. The final
        pass compares all pairs that are still in different components, so no connecting edge is
        missed. While there are too many such pairs, growing subsets are compared to merge
        components first.
        """
        hub_expr = f"min(struct(position, {', '.join(n for n in _FILTERED_ON if n != 'position')}))"
        hubs = self.postings.groupBy("shingle").agg(*named_columns(y=hub_expr))
        spokes = self.postings.select("shingle", F.struct(*_FILTERED_ON).alias("x"))
        compared = materialize(
            self._filtered(lookup(spokes, hubs, "shingle")), self.folder
        )
        labels = connected_components(self.verified(compared), self.folder)

        tile_budget = self.postings.count()
        for max_tiles in (_TILE_GROWTH**step for step in count()):
            entries = self.contested(_with_component(self.postings, labels))
            excess_expr = f"coalesce(sum(greatest(found_tiles - {max_tiles}, 0)), 0)"
            is_last = (
                entries.filter("NOT passive").selectExpr(excess_expr).first()[0]
                <= tile_budget
            )
            pairs = self.candidates(entries, None if is_last else max_tiles)
            pairs = materialize(
                lookup(pairs, compared, ["a", "b"], "left_anti"), self.folder
            )
            edges = materialize(self.verified(pairs).select("a", "b"), self.folder)
            if not edges.isEmpty():
                labels = connected_components(
                    labels.toDF("a", "b").union(edges), self.folder
                )
            if is_last:
                return labels
            compared = compared.union(pairs)

    def contested(self, postings: DataFrame) -> DataFrame:
        """Return the postings of shingles that span multiple components, with their tile counts.

        Postings in a shingle's largest component are ``passive``: they are matched but never probe.
        Postings that fail against the shingle's minimum ``size`` or maximum ``reach`` are pruned.
        """
        component_stats = postings.groupBy("shingle", "component").agg(
            *named_columns(entries="count(*)", size="min(size)", reach="max(reach)")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            *named_columns(
                largest="max(struct(entries, component)).component",
                probe_tiles=f"ceil((sum(entries) - max(entries)) / {TILE_POSTINGS})",
                found_tiles=f"ceil(sum(entries) / {TILE_POSTINGS})",
                least_size="min(size)",
                most_reach="max(reach)",
            )
        )
        entries = (
            lookup(postings, shingle_stats.filter("probe_tiles > 0"), "shingle")
            .filter("reach >= least_size AND size <= most_reach")
            .withColumn("passive", F.expr("component = largest"))
        )
        return materialize(entries, self.folder)

    def candidates(self, entries: DataFrame, max_tiles: int | None = None) -> DataFrame:
        """Return filtered cross-component pairs ``a < b`` from the :meth:`contested` postings.

        If set, ``max_tiles`` limits how many of each shingle's tiles are searched for matches.
        """
        # Tiles are small but expensive to process, so AQE must not coalesce them by size.
        n_partitions = int(
            entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_keys = ["shingle", "probe_tile", "found_tile"]

        def partition_by_tile(
            df: DataFrame, alias: str, side: str, other_side: str
        ) -> DataFrame:
            tiled = df.selectExpr(
                "shingle",
                f"shiftright(pmod(xxhash64(node), {2**32}) * {side}_tiles, 32) AS {side}_tile",
                f"explode(sequence(0L, {other_side}_searched - 1)) AS {other_side}_tile",
                f"struct({', '.join(_FILTERED_ON)}, component, passive) AS {alias}",
                f"{side}_searched",
            )
            return tiled.filter(f"{side}_tile < {side}_searched").repartition(
                n_partitions, *join_keys
            )

        limit_expr = f"least(found_tiles, {max_tiles})" if max_tiles else "found_tiles"
        entries = entries.select(
            "*", *named_columns(probe_searched="probe_tiles", found_searched=limit_expr)
        )
        probes = partition_by_tile(entries.filter("NOT passive"), "x", "probe", "found")
        matches = probes.join(
            partition_by_tile(entries, "y", "found", "probe"), join_keys
        )
        return self._filtered(matches.filter("y.passive OR x.component < y.component"))

    def _filtered(self, matches: DataFrame) -> DataFrame:
        """Return the distinct node pairs whose matched postings ``x`` and ``y`` pass all filters.

        The filters assume each match is the pair's first, so rejecting a later match is harmless.
        """
        num, denom = self.threshold.as_integer_ratio()
        hamming_distance = " + ".join(
            f"bit_count(x.{name} ^ y.{name})" for name in _PARITIES
        )
        length = f"{denom} * least(x.size, y.size) >= {num} * greatest(x.size, y.size)"
        position = "y.size <= x.reach AND x.size <= y.reach"
        suffix = f"""(x.position + y.position + {hamming_distance}) * {denom + num}
            <= (x.size + y.size) * {denom - num}"""
        filtered = matches.filter(
            f"x.node <> y.node AND {length} AND {position} AND {suffix}"
        )
        node_exprs = "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
        return filtered.selectExpr(*node_exprs).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return pairs ``(a, b)`` that meet the threshold, with ``intersection`` and ``union``."""
        num, denom = self.threshold.as_integer_ratio()
        sets = self.sets.filter("shared IS NOT NULL").select(
            "node", "n_shingles", "shared"
        )
        for side in "ab":
            pairs = lookup(pairs, sets.toDF(side, f"{side}_size", f"{side}_set"), side)
        return (
            with_columns_no_inline(
                pairs, intersection="bigint(size(array_intersect(a_set, b_set)))"
            )
            .selectExpr(
                "a", "b", "intersection", "a_size + b_size - intersection AS `union`"
            )
            .filter(f"{denom} * intersection >= {num} * `union`")
        )


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup(rows, labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _build_prefix_postings(sets: pa.RecordBatch, threshold: Fraction) -> Columns:
    """Build a posting for every shared shingle in each set's prefix.

    ``reach`` is the largest set size for which the remaining shingles can still meet the threshold.
    """
    num, denom = threshold.as_integer_ratio()
    shingles = sets["shared"].flatten().to_numpy()
    offsets = ragged.offsets_from_sizes(sets["shared"].value_lengths().to_numpy())
    row = ragged.segment_ids(offsets)
    size = sets["n_shingles"].to_numpy()[row]
    remaining = offsets[row + 1] - np.arange(len(row))
    prefix = np.flatnonzero(denom * remaining >= num * size)
    row = row[prefix]
    size = size[prefix]
    remaining = remaining[prefix]

    bucket_bits = np.zeros((len(_PARITIES), len(shingles)), np.int64)
    bucket_bits[(shingles >> 6) % len(_PARITIES), np.arange(len(shingles))] = 1 << (
        shingles & 63
    )
    cumulative_xor = np.bitwise_xor.accumulate(bucket_bits, axis=1)
    parities = cumulative_xor[:, offsets[row + 1] - 1] ^ cumulative_xor[:, prefix]
    return {
        "shingle": shingles[prefix],
        "node": sets["node"].to_numpy()[row],
        "size": size,
        "position": size - remaining,
        "reach": remaining * (denom + num) // num - size,
        **dict(zip(_PARITIES, parities, strict=True)),
    }
