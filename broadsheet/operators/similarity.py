"""Exact Jaccard similarity search among many small sets.

Candidates are generated by prefix filtering. With items sorted by ascending frequency, two similar sets share
their first few common items within short prefixes (Xiao et al., 2008; Wang, Li and Feng, 2012). Each small
combination of prefix items is a *signature*, and only sets in the same signature *bucket* are compared.

A set has many signatures, but few distinct leading items, its *anchors*. It is shuffled once per anchor, and its
signatures are generated and compared within the partition, so only similar pairs are emitted. If sets are too large
to replicate or an anchor is too frequent for one task, the signatures are shuffled instead, without the items.

A bucket with more than ``crowd_size`` sets is a *hot bucket* ("crowd" in method, attribute and column names). If its
members have little else in common, it is split by their next-rarest items. Otherwise, as with a million
near-duplicates of one headline, each member is first compared with a few neighbours, which takes linear time. Only
the unresolved pairs are then compared, in tiles of bounded size that emit just the pairs that can change the result.
Results do not depend on ``crowd_size``.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from broadsheet.functions.numbers import ceil_div, round_down
from broadsheet.operators.components import (
    symmetrise_edges,
    connected_components,
    extend_components,
    canonicalise_edges,
)
from broadsheet.operators.ranking import top_k
from broadsheet.operators.rows import empty_frame, union_all, with_column_evaluated_once
from broadsheet.operators.skew import (
    broadcast_if_small,
    build_heavy_key_predicate,
    lookup_join,
)
from broadsheet.session import shuffle_partitions
from broadsheet.storage.scratch import materialize, materialize_as_table

# A signature has three items if the smaller set has at most 16, two up to 128 and one beyond, which keeps
# signatures selective for small sets and limits their number for large ones.
_SIZE_LIMITS = (16, 128)
_MIN_OVERLAP = 3
_TILE_MEMBERS = 256
# Sets up to this size are shuffled to tiles with their items. Larger sets are in too many hot buckets for that.
_TILE_SET_ITEMS = 32
_MEMBERS_PER_SHARD = 100_000
# Target total item count across the signature rows of one task, so that its sort fits in memory.
_ITEMS_PER_TASK = 4_000_000


def _signature_width(size: Column) -> Column:
    return (
        when(size <= _SIZE_LIMITS[0], 3).when(size <= _SIZE_LIMITS[1], 2).otherwise(1)
    )


class JaccardIndex:
    """An index for finding pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` has a unique integer ``id`` and distinct ``items``, and is read twice. Similar sets must also
    share at least three items, which always holds for sets of four or more and a threshold above 1/3. With
    ``max_gap``, sets need an integer timestamp ``at``, and only those at most that far apart can match.
    """

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        max_gap: int | None = None,
        crowd_size: int = 64,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._threshold = threshold
        self._max_gap = max_gap
        self._crowd_size = crowd_size
        timestamped = sets.withColumn("at", lit(0)) if max_gap is None else sets
        self._sets = materialize_as_table(_encode_sets_by_frequency(timestamped))

        anchored = self._anchored()
        is_heavy = build_heavy_key_predicate(anchored, ["anchor"])
        can_replicate = (col("width") > 1) & (
            lit(True) if is_heavy is None else ~is_heavy
        )
        self._links, hot_buckets = self._meet_at_anchors(anchored.filter(can_replicate))
        members = union_all(
            [
                hot_buckets,
                self._shared(self._signatures(anchored.filter(~can_replicate))),
            ]
        )
        finalised = []
        unresolved_ids = broadcast_if_small(members.select("id").distinct())
        self._sets = materialize_as_table(
            self._sets.join(unresolved_ids, "id", "left_semi")
        )
        while not (
            hot_buckets := members.filter(col("members") > crowd_size)
        ).isEmpty():
            unsplit, refined = self._split(hot_buckets)
            finalised += [members.filter(col("members") <= crowd_size), unsplit]
            members = self._shared(refined)
        members = union_all([members, *finalised])
        self._small_groups = members.filter(col("members") <= crowd_size).withColumn(
            "until", col("at")
        )
        hot_buckets = members.filter(col("members") > crowd_size)
        self._crowds = hot_buckets if finalised and not hot_buckets.isEmpty() else None

    def clusters(self) -> DataFrame:
        """Return the ``cluster`` (connected component) of each ``id`` that is similar to at least one other."""
        return self._clusters(self._first_links(2))

    def clusters_per_span(self, spans: Sequence[Column]) -> DataFrame:
        """Cluster within overlapping time spans, returning ``id``, ``span`` (index into ``spans``) and ``cluster``.

        Each expression in ``spans`` maps ``at`` to a span number. Sets in the same span must be within ``max_gap``.
        All spans share the index, and a pair outside hot buckets is verified once for all its spans.
        """
        span_numbers = array(*spans)

        def explode_spans(df: DataFrame) -> DataFrame:
            exploded = df.select("*", posexplode(span_numbers).alias("span", "number"))
            columns = {"id": col("id") * len(spans) + col("span"), "at": col("number")}
            return exploded.withColumns(columns).drop("span", "number")

        edges = self._links.unionByName(
            self._verified(self._small_pairs(), ["at_a", "at_b"])
        )
        for side in ("a", "b"):
            edges = explode_spans(
                edges.withColumnsRenamed({side: "id", f"at_{side}": "at"})
            )
            edges = edges.withColumnsRenamed({"id": side, "at": f"at_{side}"})
        per_span_index = copy(self)
        per_span_index._max_gap, per_span_index._sets = 0, explode_spans(self._sets)
        if self._crowds is not None:
            per_span_index._crowds = explode_spans(self._crowds).withColumn(
                "signature", xxhash64("signature", "at")
            )
        edges = union_all(
            [
                edges.filter("at_a = at_b"),
                per_span_index._verified(per_span_index._crowd_neighbours(2)),
            ]
        )
        clusters = per_span_index._clusters(edges)
        return clusters.selectExpr(
            f"id div {len(spans)} AS id", f"id % {len(spans)} AS span", "cluster"
        )

    def nearest(self, k: int) -> DataFrame:
        """Return the ``k`` most similar ``other`` sets for each ``id``, with their ``similarity`` and ``rank``.

        Ties are broken by the lowest ``other``.
        """
        neighbours = _top_k_neighbours(
            _to_neighbour_candidates(self._first_links(k)), k
        )
        if self._crowds is None:
            return neighbours
        # The remaining steps need only the members of hot buckets and their current top-k neighbours.
        members = self._crowds.select("id").distinct().withColumn("crowded", lit(True))
        neighbours = materialize_as_table(neighbours.join(members, "id", "left"))
        unresolved, resolved = (
            neighbours.filter(predicate).drop("crowded")
            for predicate in ("crowded", "crowded IS NULL")
        )
        kth_similarities = unresolved.filter(col("rank") == k).select(
            "id", "similarity"
        )
        cutoff = least(
            *(coalesce(column, lit(0.0)) for column in ("x.standing", "y.standing"))
        )
        closer_pairs = self._verified(
            _select_top_k_candidates(
                self._open_pairs(kth_similarities, _similarity_upper_bound() > cutoff),
                k,
            )
        )
        return resolved.union(
            self._with_lowest_ties(
                _top_k_neighbours(
                    union_all([unresolved, _to_neighbour_candidates(closer_pairs)]), k
                ),
                k,
            )
        )

    def _first_links(self, num_neighbours: int) -> DataFrame:
        """Return the similar pairs outside hot buckets and among ``_crowd_neighbours``. May contain duplicates."""
        verified = self._verified(
            self._small_pairs().union(self._crowd_neighbours(num_neighbours))
        )
        return self._links.select(*verified.columns).union(verified)

    def _clusters(self, edges: DataFrame) -> DataFrame:
        components = connected_components(edges)
        if self._crowds is not None:
            components = materialize_as_table(components)
            large_components = (
                components.groupBy("component")
                .count()
                .filter(col("count") > self._crowd_size)
            )
            labels = lookup_join(
                components, large_components, ["component"], size="count"
            ).select("node", "component")
            is_unresolved = ~coalesce(
                col("x.standing") == col("y.standing"), lit(False)
            )
            components = extend_components(
                components,
                self._verified(
                    _select_bridge_pairs(self._open_pairs(labels, is_unresolved))
                ),
            )
        return components.toDF("id", "cluster")

    def _with_lowest_ties(self, neighbours: DataFrame, k: int) -> DataFrame:
        """Break ties at rank ``k`` by lowest id, given ``_top_k_neighbours`` output that has all closer matches.

        Hot bucket members are grouped by ``size`` and ``spare`` and probed in id order, in growing batches, by the
        sets whose k-th neighbour they could replace. For near-duplicates the first batch is enough. Groups that
        could exceed the k-th similarity were already compared in tiles.
        """
        offset, limit = 0, k + 1
        while True:
            neighbours = materialize_as_table(neighbours)
            lowest_ids = top_k(
                self._crowds, ["signature", "size", "spare"], ["id"], limit, "place"
            )
            candidates = lowest_ids.filter(f"place > {offset}").select(
                "signature", struct("id", "size", "spare").alias("y")
            )
            kth_neighbours = self._crowds.join(
                neighbours.filter(col("rank") == k), "id"
            )
            probes = kth_neighbours.select(
                "signature",
                struct("id", "size", "spare", "similarity", "other").alias("x"),
            )
            can_replace = (col("y.id") < col("x.other")) & (
                _similarity_upper_bound() == col("x.similarity")
            )
            pairs = (
                lookup_join(probes, candidates, ["signature"])
                .filter(can_replace)
                .selectExpr("x.id AS a", "y.id AS b")
            )
            if pairs.isEmpty():
                return neighbours
            neighbours = _top_k_neighbours(
                union_all(
                    [neighbours, _to_neighbour_candidates(self._verified(pairs))]
                ),
                k,
            )
            offset = limit
            limit = 8 * limit

    def _meet_at_anchors(self, anchored: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Partition by anchor and return the similar pairs outside hot buckets, and the rows of hot buckets.

        The pairs have the ``_verified`` schema plus timestamps, and the bucket rows have the ``_shared`` schema.
        All sets in a bucket have the same anchor, so only the first step shuffles. A pair is emitted
        only for the signature of its first common items.
        """
        choice_count = col("size") - self._least_overlap() - col("last") + 1.0
        signature_count = when(col("width") == 2, choice_count).otherwise(
            choice_count * (choice_count + 1) / 2
        )
        total_items = anchored.agg(F.sum(signature_count * col("size"))).first()[0] or 0
        num_partitions = max(
            shuffle_partitions(anchored.sparkSession),
            int(total_items / _ITEMS_PER_TASK),
        )
        # Recompute the columns derived from the items instead of shuffling them.
        derived_columns = {"anchor": get("items", "last"), "size": F.size("items")}
        repartitioned = (
            anchored.drop(*derived_columns)
            .repartition(num_partitions, derived_columns["anchor"])
            .withColumns(derived_columns)
        )
        signatures = self._signatures(repartitioned, "anchor", "items")

        bucket_window = Window.partitionBy("signature", "anchor")
        is_hot = col("members") > self._crowd_size
        set_struct = struct("size", "id", "spare", "at", "items")
        pairs = (
            signatures.withColumns(
                {
                    "members": count("*").over(bucket_window),
                    "useful": F.max("indexed").over(bucket_window),
                }
            )
            .filter((col("members") > 1) & col("useful"))
            .withColumn(
                "x",
                collect_list(when(col("indexed") & ~is_hot, set_struct)).over(
                    bucket_window
                ),
            )
            .withColumn("x", explode_outer("x"))
            .withColumn("y", set_struct)
        )
        size_sum = col("x.size") + col("y.size")
        overlap = F.size("common")
        is_ordered = struct("x.size", "x.id") < struct("y.size", "y.id")
        within_gap = F.abs(col("x.at") - col("y.at")) <= (self._max_gap or 0)
        candidates = pairs.filter(
            is_hot
            | (
                is_ordered
                & within_gap
                & self._is_enough(_overlap_upper_bound(), size_sum)
            )
        )
        compared = with_column_evaluated_once(
            candidates, "common", array_intersect("x.items", "y.items")
        )
        is_first_signature = get("common", col("width") - 1) == get("items", "last")

        endpoints = [struct(f"{side}.id", f"{side}.at") for side in ("x", "y")]
        edge = struct(
            least(*endpoints).alias("a"),
            greatest(*endpoints).alias("b"),
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
        member = struct(*signatures.drop("anchor", "items").columns, "members")
        results = compared.filter(
            is_hot | (is_first_signature & self._is_enough(overlap, size_sum))
        ).select(
            "anchor",
            when(~is_hot, edge).alias("link"),
            when(is_hot, member).alias("member"),
        )
        results = materialize_as_table(results.distinct().drop("anchor"))
        edges, hot_buckets = (
            results.filter(col(column).isNotNull()).select(f"{column}.*")
            for column in ("link", "member")
        )
        return (
            edges.selectExpr(
                "a.id AS a", "b.id AS b", "similarity", "a.at AS at_a", "b.at AS at_b"
            ),
            hot_buckets,
        )

    def _shared(self, signatures: DataFrame) -> DataFrame:
        """Keep the rows of buckets that can produce a candidate pair, adding the bucket size as ``members``."""
        buckets = signatures.groupBy("signature").agg(
            count("*").alias("members"), F.max("indexed").alias("useful")
        )
        shared_buckets = buckets.filter((col("members") > 1) & col("useful")).drop(
            "useful"
        )
        return materialize_as_table(
            lookup_join(signatures, shared_buckets, ["signature"], size="members")
        )

    def _split(self, hot_buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unsplit hot buckets, and refined signatures where splitting at least halves the pair count.

        Two similar members either share a further item or only the signature. Each member is therefore emitted with
        every possible next common item, and also with none if the signature alone can meet the threshold.
        """
        size = col("size")
        width = col("width")
        last = col("last")
        max_position = least(size - self._least_overlap() + width, size - 1)
        next_positions = concat(
            when(last < max_position, sequence(last + 1, max_position)).otherwise(
                array()
            ),
            when(self._least_overlap() <= width, array(size)).otherwise(array()),
        )
        exploded = hot_buckets.join(self._sets.select("id", "items"), "id").withColumn(
            "next", explode(next_positions)
        )
        refined_columns = {
            "crowd": col("signature"),
            "signature": xxhash64("signature", get("items", "next")),
            "width": width + (col("next") < size).cast("int"),
            "last": least("next", size - 1),
        }
        refined = materialize_as_table(
            self._with_reach(exploded.withColumns(refined_columns), "crowd", "members")
        )
        sub_buckets = refined.groupBy("crowd", "members", "signature").count()
        pair_counts = sub_buckets.groupBy("crowd", "members").agg(
            F.sum(col("count") * (col("count") - 1.0)).alias("pairs")
        )
        dense_buckets = pair_counts.filter(
            col("pairs") > F.pow("members", 2) / 2
        ).select("crowd", "members")
        dense_buckets = materialize_as_table(dense_buckets)
        unsplit = lookup_join(
            hot_buckets,
            dense_buckets.toDF("signature", "members"),
            ["signature"],
            "left_semi",
            "members",
        )
        return unsplit, lookup_join(
            refined.drop("members"), dense_buckets, ["crowd"], "left_anti", "members"
        ).drop("crowd")

    def _least_overlap(self) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return greatest(
            ceil_div(col("size") * numerator, denominator), lit(_MIN_OVERLAP)
        ).cast("int")

    def _with_reach(self, signatures: DataFrame, *extra_columns: str) -> DataFrame:
        """Add ``spare``, the maximum overlap a set can have if its signature holds the first common items.

        The smaller set of a pair must share more of its items, so only its ``indexed`` signatures are used.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        max_overlap = col("width") + col("size") - col("last") - 1
        bound_columns = {
            "spare": max_overlap,
            "indexed": max_overlap
            >= ceil_div(col("size") * 2 * numerator, numerator + denominator),
        }
        return signatures.select(
            "signature", "id", "size", "at", "width", "last", *extra_columns
        ).withColumns(bound_columns)

    def _anchored(self) -> DataFrame:
        """Return one row per set, signature ``width`` and ``anchor`` (the leading item, at position ``last``)."""
        size = col("size")
        min_overlap = self._least_overlap()
        slack = size - min_overlap

        df = self._sets.withColumn("size", F.size("items")).filter(
            col("unshared") <= slack
        )
        df = df.withColumn(
            "width",
            explode(sequence(_signature_width(size), _signature_width(min_overlap))),
        )
        df = df.withColumn("last", explode(sequence("unshared", slack)))
        return df.withColumn("anchor", get("items", "last"))

    def _signatures(self, anchored: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one row per set and signature of ``width`` items, with the final item at position ``last``."""
        width = col("width")
        slack = col("size") - self._least_overlap()

        df = anchored.withColumn("signature", xxhash64("width", "anchor"))
        # Choose items left to right, skipping at most `slack` of them in total.
        for num_chosen in range(1, _MIN_OVERLAP):
            next_positions = when(
                width > num_chosen, sequence(col("last") + 1, slack + num_chosen)
            ).otherwise(array("last"))
            df = df.withColumn("last", explode(next_positions))
            df = df.withColumn("signature", xxhash64("signature", get("items", "last")))

        df = self._with_reach(df, *extra_columns)
        return df if self._max_gap is None else self._per_period(df)

    def _per_period(self, df: DataFrame) -> DataFrame:
        """Hash the time period into each signature. Periods are sized so that a set's matches span at most two."""

        def period_start(offset: int) -> Column:
            return round_down(col("at") + offset, 2 * self._max_gap + 1)

        candidate_periods = array_distinct(
            array(period_start(-self._max_gap), period_start(self._max_gap))
        )
        df = df.withColumn(
            "period",
            explode(
                when(col("indexed"), candidate_periods).otherwise(
                    array(period_start(0))
                )
            ),
        )
        return df.withColumn("signature", xxhash64("signature", "period")).drop(
            "period"
        )

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (overlap >= _MIN_OVERLAP) & (
            overlap * (numerator + denominator) >= size_sum * numerator
        )

    def _meeting(self, df: DataFrame) -> DataFrame:
        """Self-join on signature, keeping pairs ``x`` (the smaller set) and ``y`` that can meet the threshold."""
        return (
            df.filter("indexed")
            .alias("x")
            .join(df.alias("y"), "signature")
            .filter(self._may_be_similar())
        )

    def _may_be_similar(self) -> Column:
        x_size, y_size = col("x.size"), col("y.size")
        gap = greatest(col("x.at") - col("y.until"), col("y.at") - col("x.until"))
        is_eligible = (x_size <= y_size) & (gap <= (self._max_gap or 0))
        return is_eligible & self._is_enough(_overlap_upper_bound(), x_size + y_size)

    def _small_pairs(self) -> DataFrame:
        """Return the candidate pairs ``a``, ``b`` from all buckets that are not hot."""
        return self._meeting(self._small_groups).select("x.id", "y.id").toDF("a", "b")

    def _crowd_neighbours(self, num_neighbours: int) -> DataFrame:
        """Pair each hot bucket member ``a`` with each of the next ``num_neighbours`` members ``b`` in sort order."""
        if self._crowds is None:
            return empty_frame(self._sets.sparkSession, "a bigint, b bigint")
        shard = pmod(
            xxhash64("signature", "id"), ceil_div(col("members"), _MEMBERS_PER_SHARD)
        )
        shard_window = Window.partitionBy("signature", "shard").orderBy(
            "at", "size", "spare", "id"
        )
        next_ids = array(
            *(
                lead("id", offset + 1).over(shard_window)
                for offset in range(num_neighbours)
            )
        )
        with_next_ids = self._crowds.withColumn("shard", shard).select(
            "id", next_ids.alias("ahead")
        )
        return with_next_ids.select("id", explode("ahead")).toDF("a", "b")

    def _open_pairs(self, state: DataFrame, is_unresolved: Column) -> DataFrame:
        """Apply ``_compared`` to the hot bucket pairs that are unresolved given each set's current ``state``.

        Members that agree on every column ``is_unresolved`` reads form a cohort. Cohort pairs are pruned first, and
        only the remaining ones are expanded, tile by tile. A pair may appear once for each hot bucket it shares.
        """
        cohort_keys = ["signature", "size", "spare", "indexed", "standing"]
        small_sets = self._sets.filter(F.size("items") <= _TILE_SET_ITEMS).select(
            "id", "items"
        )
        members = self._crowds.join(state.toDF("id", "standing"), "id", "left").join(
            small_sets, "id", "left"
        )
        members = materialize_as_table(
            members.select(*cohort_keys, "id", "at", "items")
        )
        members = members.withColumn("cohort", xxhash64(*cohort_keys))
        cohorts = members.groupBy("cohort", *cohort_keys).agg(
            count("*").alias("count"),
            F.min("at").alias("at"),
            F.max("at").alias("until"),
        )
        routed = lookup_join(
            members, self._routes(cohorts, is_unresolved), ["cohort"], size="count"
        )
        tile_keys = ["pool_x", "pool_y", "tile_x", "tile_y"]

        def build_join_side(side: str, other_side: str) -> DataFrame:
            return (
                routed.filter(col("side") == side)
                .withColumn(f"tile_{side}", pmod(xxhash64("id"), col(f"tiles_{side}")))
                .withColumn(
                    f"tile_{other_side}",
                    explode(sequence(lit(0), col(f"tiles_{other_side}") - 1)),
                )
                .repartition(shuffle_partitions(members.sparkSession), *tile_keys)
                .withColumn("until", col("at"))
                .alias(side)
            )

        is_ordered = (col("x.size") < col("y.size")) | (col("x.id") < col("y.id"))
        joined = (
            build_join_side("x", "y")
            .join(build_join_side("y", "x"), tile_keys)
            .filter(is_ordered & self._may_be_similar() & is_unresolved)
        )
        pairs = joined.select(
            *(
                f"{side}.{name}"
                for name in ("id", "at", "items", "standing")
                for side in ("x", "y")
            )
        )
        return self._compared(
            pairs.toDF(
                "a",
                "b",
                "at_a",
                "at_b",
                "items_a",
                "items_b",
                "standing_a",
                "standing_b",
            )
        )

    def _routes(self, cohorts: DataFrame, is_unresolved: Column) -> DataFrame:
        """Map each ``cohort`` to the pool pairs it is needed in, with its join ``side`` and their tile counts.

        A cohort that fills a tile gets its own pool. The smaller cohorts of a hot bucket share one, so that a member
        is shuffled once for all of them.
        """
        pool = when(col("count") >= _TILE_MEMBERS, col("cohort")).otherwise(
            col("signature")
        )
        tile_count = ceil_div(
            F.sum("count").over(Window.partitionBy("signature", "pool")), _TILE_MEMBERS
        )
        pooled = (
            cohorts.repartition("signature")
            .withColumn("pool", pool)
            .withColumn("tiles", tile_count)
        )
        sides = array(
            *(
                struct(lit(side).alias("side"), f"{side}.cohort", f"{side}.count")
                for side in ("x", "y")
            )
        )
        pool_columns = (
            col(f"{side}.{name}").alias(f"{name}_{side}")
            for name in ("pool", "tiles")
            for side in ("x", "y")
        )
        return (
            self._meeting(pooled)
            .filter(is_unresolved)
            .select(inline(sides), *pool_columns)
            .distinct()
        )

    def _verified(
        self, candidates: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the distinct candidate pairs ``a < b`` that meet the threshold, with their exact ``similarity``."""
        pairs = canonicalise_edges(candidates).distinct()
        for side in ("a", "b"):
            pairs = pairs.join(
                self._sets.drop("unshared").toDF(side, f"at_{side}", f"items_{side}"),
                side,
            )
        return self._compared(pairs).select("a", "b", "similarity", *extra_columns)

    def _compared(self, pairs: DataFrame) -> DataFrame:
        """Keep the similar ``pairs`` and add their ``similarity``.

        Pairs within ``max_gap`` whose items are missing are kept with a null similarity.
        """
        pairs_within_gap = pairs.filter(
            F.abs(col("at_a") - col("at_b")) <= (self._max_gap or 0)
        )
        with_overlap = with_column_evaluated_once(
            pairs_within_gap,
            "overlap",
            array_size(array_intersect("items_a", "items_b")),
        )
        overlap = col("overlap")
        size_sum = array_size("items_a") + array_size("items_b")
        filtered_pairs = with_overlap.filter(
            overlap.isNull() | self._is_enough(overlap, size_sum)
        )
        return filtered_pairs.withColumn("similarity", overlap / (size_sum - overlap))


def _overlap_upper_bound() -> Column:
    return least("x.spare", "y.spare")


def _similarity_upper_bound() -> Column:
    return _overlap_upper_bound() / (
        col("x.size") + col("y.size") - _overlap_upper_bound()
    )


def _to_neighbour_candidates(edges: DataFrame) -> DataFrame:
    return symmetrise_edges(edges).withColumnRenamed("node", "id")


def _top_k_neighbours(candidates: DataFrame, k: int, *extra_keys: Column) -> DataFrame:
    """Return the ``k`` most similar distinct ``other`` sets per ``id`` and ``extra_keys``, with their ``rank``."""
    # Duplicate candidates share a dense rank, so each task can apply the top-k limit before the shuffle.
    rank = dense_rank().over(
        Window.partitionBy("id", *extra_keys).orderBy(desc("similarity"), "other")
    )
    return (
        candidates.select("id", "other", "similarity", rank.alias("rank"))
        .filter(col("rank") <= k)
        .distinct()
    )


def _select_top_k_candidates(pairs: DataFrame, k: int) -> DataFrame:
    """From ``_open_pairs``, keep each set's top ``k`` pairs that reach its k-th similarity, and all unscored pairs."""
    directed_pairs = (
        expr(
            f"struct({side} AS id, {other_side} AS other, standing_{side} AS standing)"
        )
        for side, other_side in ("ab", "ba")
    )
    candidates = pairs.select("similarity", inline(array(*directed_pairs)))
    candidates = candidates.filter(
        coalesce(col("similarity") >= col("standing"), lit(True))
    )
    return (
        _top_k_neighbours(candidates, k, when(col("similarity").isNull(), col("other")))
        .select("id", "other")
        .toDF("a", "b")
    )


def _select_bridge_pairs(pairs: DataFrame) -> DataFrame:
    """From ``_open_pairs``, keep one pair between any two components or unlabelled sets, and all unscored pairs."""
    is_similar = col("similarity").isNotNull()
    endpoints = {
        f"end_{side}": coalesce(when(is_similar, col(f"standing_{side}")), side)
        for side in ("a", "b")
    }
    bridges = pairs.withColumns(endpoints).select(
        "a", "b", *endpoints, is_similar.alias("is_similar")
    )
    return bridges.dropDuplicates([*endpoints, "is_similar"])


def _encode_items(counts: DataFrame) -> DataFrame:
    """Assign each ``item`` an integer ``code`` in order of ``count``. Codes are consecutive to keep them compact."""
    sorted_counts = materialize(
        counts.orderBy("count", "item").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    # `place` holds the partition id in its high bits and the row number within the partition in the low 33 bits.
    partition_id = shiftright("place", 33)
    partition_sizes = dict(sorted_counts.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    code = get(lit(offsets), partition_id.cast("int")) + col("place") % 2**33
    return sorted_counts.select(
        "item",
        "count",
        code.cast("int" if offsets[-1] <= 2**31 else "long").alias("code"),
    )


def _encode_sets_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each set's items as integers, rarest first. The first ``unshared`` items occur in no other set."""
    exploded = sets.select("id", "at", explode("items").alias("item"))
    encoded = lookup_join(
        exploded,
        _encode_items(exploded.groupBy("item").count()),
        ["item"],
        size="count",
    )
    unshared_count = count_if(col("count") == 1).cast("int").alias("unshared")
    return encoded.groupBy("id", "at").agg(
        sort_array(collect_list("code")).alias("items"), unshared_count
    )
