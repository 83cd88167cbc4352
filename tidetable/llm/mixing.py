"""Weighted source mixing by Sainte-Laguë apportionment, using only built-in Spark functions.

The mixture consists of blocks with a fixed number of tokens. Blocks are allocated one at a time to
the source with the highest quotient ``target / (2 * allocated blocks + 1)``, and consecutive ranges
of blocks form the shards. Each shard therefore gets integer quotas that follow the weights, and
rounding errors do not accumulate across shards. A source fills its quotas with the first blocks of
its documents in a seeded order, and repeats a document only after all of them have been used.

The plan is computed on tables with one row per source, or per source and shard. The documents
themselves are hash-partitioned, so a source can be of any size.

A null text has no tokens, a long text may span several blocks and shards, and an empty input gives
an empty mixture. Extra columns do not affect the selection, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnan,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tidetable.llm.corpus import document_id, row_struct, word_count
from tidetable.llm.seeded_order import (
    with_seeded_order,
    compute_slice_offsets,
    with_position,
)
from tidetable.operators.joins import join_aggregates
from tidetable.scratch import materialize


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*[lit(float(weight)) for weight in weight_cycle])
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[source_index % len(weight_cycle)])
    )


@dataclass(frozen=True)
class Mixture:
    """A mixture of ``scale`` times the corpus tokens, with at most ``max_repeats`` epochs per source.

    ``weights`` has the columns ``source`` and ``weight``. A null source is treated like any other.
    Sources that are missing or have no positive weight are excluded, and duplicate entries are
    summed. Ties between quotients go to the source that sorts first.
    """

    weights: DataFrame
    scale: float = 1.0
    max_repeats: int = 1
    block_tokens: int = 1024
    shards: int = 16
    seed: int = 0

    def __post_init__(self):
        if self.scale < 0 or min(self.max_repeats, self.block_tokens, self.shards) < 1:
            raise ValueError(
                "max_repeats, block_tokens and shards start at 1, and scale at 0."
            )

    def select(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Compute the tokens sampled from each row; ``size`` is its token count (default: words).

        Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, the
        tokens ``taken`` including repeats, and ``portions``. Each portion is a sampled span with
        its ``shard``, zero-based ``repeat``, ``start`` in the document and length in ``tokens``.
        Rows with a null or duplicate id are treated as separate documents; a null size counts as 0.
        """
        return self._select(materialize(_select_doc_sizes(docs, size)))

    def apply(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return the rows of ``docs``, each repeated as many times as ``select`` samples it.

        Documents are never split: the one in which a source's last block ends is included if at
        least half of it is sampled. Documents without tokens are never included.
        """
        selected = self._select(_select_doc_sizes(docs, size, row_struct()))
        n_copies = expr("int(round(try_divide(taken, size)))")
        return selected.select("row", explode(array_repeat(lit(0), n_copies))).select(
            "row.*"
        )

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add a ``target`` token count to a table of ``source`` and ``source_size``.

        A source's shortfall is redistributed to the others by weight, until every target can be met.
        """
        weights = self.weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weight = when((col("weight") > 0) & ~isnan("weight"), col("weight"))
        capacity = col("source_size") * self.max_repeats
        # Water-filling: sources are exhausted in this order. Each row computes the tokens per unit
        # of weight for the remaining sources, assuming exactly the preceding ones are exhausted.
        # A wrong assumption underestimates that level, so the maximum is the correct one.
        exhaustion_order = Window.orderBy(capacity / weight, "source")
        preceding = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
        exhausted_tokens = F.sum(when(weight.isNotNull(), capacity)).over(preceding)
        level = try_divide(
            _aggregate_over_sources(F.sum("source_size")) * self.scale
            - coalesce(exhausted_tokens, lit(0)),
            _aggregate_over_sources(F.sum(weight))
            - coalesce(F.sum(weight).over(preceding), lit(0)),
        )
        target = least(
            capacity,
            coalesce(_aggregate_over_sources(F.max("level")) * weight, lit(0.0)),
        )
        return (
            join_aggregates(sources, weights, ["source"])
            .withColumn("level", level)
            .select("source", "source_size", target.cast("double").alias("target"))
        )

    def quotas(self, targets: DataFrame) -> DataFrame:
        """Return ``first_block`` and ``blocks`` per ``shard`` for each ``source`` with a target."""
        total_blocks = F.round(
            _aggregate_over_sources(F.sum("target")) / self.block_tokens
        ).cast("long")
        shares = targets.filter("target > 0").select(
            "source",
            "target",
            (col("target") / _aggregate_over_sources(F.sum("target"))).alias("share"),
            (_aggregate_over_sources(count("*")) / 2).alias("slack"),
            total_blocks.alias("all_blocks"),
        )
        # Apportion the cumulative block count (``seats``) at the end of each shard. Rounding shifts
        # each source by at most half a block, so nearly all blocks are guaranteed (``sure``) and
        # only a few candidates per source need to be ranked by quotient.
        shard_window = Window.partitionBy("shard")
        candidates = (
            shares.withColumn("shard", explode(sequence(lit(0), lit(self.shards - 1))))
            .withColumn("seats", expr(f"all_blocks * (shard + 1) div {self.shards}"))
            .withColumn(
                "sure", expr("greatest(0, floor(share * (seats - slack) - 0.5))")
            )
            .withColumn("open", col("seats") - F.sum("sure").over(shard_window))
            .withColumn(
                "held", expr("explode(sequence(sure, ceil(share * (seats + slack))))")
            )
        )
        quotient = expr("target / (2 * held + 1)")
        rank_window = shard_window.orderBy(quotient.desc(), asc_nulls_last("source"))
        prev_end = lag("end_block", default=0).over(
            Window.partitionBy("source").orderBy("shard")
        )
        return (
            candidates.withColumn("won", row_number().over(rank_window) <= col("open"))
            .groupBy("source", "shard")
            .agg((F.min("sure") + count_if("won")).alias("end_block"))
            .withColumn("first_block", prev_end)
            .selectExpr(
                "source", "shard", "first_block", "end_block - first_block AS blocks"
            )
        )

    def _select(self, doc_sizes: DataFrame) -> DataFrame:
        ordered = with_seeded_order(
            doc_sizes, ["source"], ["doc_id", "size"], self.seed
        )
        offsets = materialize(compute_slice_offsets(ordered, "size"))
        sources = offsets.groupBy("group.source").agg(
            F.sum("total").alias("source_size")
        )
        targets = materialize(self.targets(sources))
        quota = struct("shard", "first_block", "blocks")
        quotas = (
            self.quotas(targets)
            .groupBy("source")
            .agg(collect_list(quota).alias("quotas"))
        )
        plan = join_aggregates(targets, quotas, ["source"])

        # Join the plan to the documents by slice, so that a large source cannot cause skew.
        # Each slice carries only the quotas it overlaps, regardless of the number of shards.
        offsets = offsets.join(
            plan.withColumn("group", struct("source")).drop("source"), "group"
        )
        slice_quotas = array_distinct(self._portions("total")["quota"])
        positioned = with_position(
            ordered, offsets.withColumn("quotas", slice_quotas), "size", ["doc_id"]
        )
        portions = transform(
            self._portions("size"), lambda portion: portion.dropFields("quota")
        )
        sampled_tokens = expr(
            "aggregate(portions, 0L, (total, portion) -> total + portion.tokens)"
        )
        return (
            positioned.withColumn("portions", portions)
            .withColumn("taken", sampled_tokens)
            .drop("position", "quotas")
        )

    def _portions(self, size_col: str) -> Column:
        """Intersect each repeat of a row's ``size_col`` tokens with each quota of its source."""

        def intersect_quota(quota: Column, repeat: int) -> Column:
            row_start = col("position") + repeat * col("source_size")
            start = greatest(quota.first_block * self.block_tokens - row_start, lit(0))
            end = least(
                (quota.first_block + quota.blocks) * self.block_tokens - row_start,
                size_col,
            )
            return struct(
                quota.shard.alias("shard"),
                lit(repeat).alias("repeat"),
                start.alias("start"),
                (end - start).alias("tokens"),
                quota.alias("quota"),
            )

        def find_overlaps(repeat: int) -> Column:
            quotas = sort_array(coalesce("quotas", array()))
            return transform(quotas, lambda quota: intersect_quota(quota, repeat))

        return F.filter(
            concat(*map(find_overlaps, range(self.max_repeats))), lambda p: p.tokens > 0
        )


def _select_doc_sizes(
    docs: DataFrame, size: Column | None, *extra_cols: Column
) -> DataFrame:
    n_tokens = word_count() if size is None else greatest(size.cast("long"), lit(0))
    return docs.select(document_id(), "source", n_tokens.alias("size"), *extra_cols)


def _aggregate_over_sources(aggregate: Column) -> Column:
    """Evaluate an aggregate over a global window, for tables with one row per source."""
    return aggregate.over(Window.partitionBy())
