"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

Each source's documents are concatenated in seeded order into a circular word stream, which is read in fixed-size
blocks. The blocks of the whole mix are allocated to sources by highest quotient. Each source's allocation is split
into integer per-shard quotas, which are filled with consecutive blocks from a seeded starting block.

Blocks are never materialized. A document's stream offset and the quotas determine which words go to which shard.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
)

from tillhouse.functions.draws import draw
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.llm.documents import null_safe_join_key, word_count
from tillhouse.operators.frames import shuffle_partitions
from tillhouse.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weight: A source's weight, as an expression over `source`, `source_size` (in words) and `source_rank`
            (zero-based, in code point order, nulls last). Sources with a null or non-positive weight are excluded.
        budget: The size of the mix, as a multiple of the corpus size.
        max_epochs: The maximum number of times a word can be sampled.
        block_words: The block size in words, which sets the granularity at which targets are met.
        shards: The number of shards, each of which gets the same source proportions.
        seed: The random seed for block selection.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 64
    shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError(
                "the budget must not be negative, and epochs, block length and shards must be positive"
            )


def mix_sources(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Annotate each document with the excerpts sampled from it for the mix.

    Adds the document's `size` in words, its source's `source_size` and `target`, its `excerpts` (`shard`, zero-based
    `first_word`, `n_words`) and `taken`, their total length. A null `source` is treated as a separate source. Empty
    documents are never sampled, and duplicate rows count as separate documents.
    """
    # Bucket each source by the sort key's leading bits, which spreads out a skewed source while preserving the order.
    sort_key = draw(config.seed, "mix", "doc_id", "text")
    bucket_bits = (4 * shuffle_partitions(docs_df)).bit_length()
    bucket_key = null_safe_join_key(
        docs_df, source=col("source"), range=shiftright(sort_key, 64 - bucket_bits)
    )
    sized_df = docs_df.select(
        struct("*").alias("document"),
        bucket_key.alias("cell"),
        sort_key.alias("order"),
        word_count().alias("size"),
    )
    bucket_sizes_df = materialize(
        sized_df.groupBy("cell").agg(F.sum("size").alias("size")), "mix-cells"
    )
    sources_df = bucket_sizes_df.groupBy("cell.source").agg(
        F.sum("size").alias("source_size")
    )
    bucket_offsets_df = bucket_sizes_df.select(
        "cell", _cumulative_size_before("cell.source", "cell.range").alias("cell_start")
    )
    bucket_plan_df = bucket_offsets_df.join(
        apportion(sources_df, config), col("cell.source").eqNullSafe(col("source"))
    )
    doc_offsets_df = sized_df.withColumn(
        "start", _cumulative_size_before("cell", "order")
    ).join(bucket_plan_df, "cell")
    excerpts_df = doc_offsets_df.withColumn(
        "excerpts", _build_excerpts(col("cell_start") + col("start"), config)
    )
    sampled_words = aggregate(
        "excerpts.n_words", lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    added_cols = ["size", "source_size", "target", "excerpts"]
    input_cols = [
        col("document")[name].alias(name)
        for name in docs_df.drop(*added_cols, "taken").columns
    ]
    return excerpts_df.select(*input_cols, *added_cols, sampled_words.alias("taken"))


def expand_to_whole_documents(mixed_df: DataFrame) -> DataFrame:
    """Return the mix as whole documents, repeating each row `taken / size` times, rounded to the nearest integer.

    Only the documents at either end of a source's selection are partially sampled, so only those are rounded.
    """
    num_copies = coalesce_zero(F.round(try_divide("taken", "size"))).cast("int")
    repeated_df = mixed_df.withColumn(
        "taken", explode(array_repeat("taken", num_copies))
    )
    return repeated_df.drop("size", "source_size", "target", "excerpts", "taken")


def apportion(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Plan a mix from each `source` and its `source_size`.

    Adds each source's `target` in words, its number of `blocks`, and the `first_shard` its blocks are assigned to.
    """
    rank = row_number().over(_global_window().orderBy(asc_nulls_last("source"))) - 1
    targets_df = _compute_capped_targets(
        sources_df.withColumn("source_rank", rank), config
    )
    preceding_window = (
        _global_window()
        .orderBy("source_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_shard = coalesce_zero(F.sum("blocks").over(preceding_window)) % config.shards
    return (
        _allocate_blocks(targets_df, config.block_words)
        .withColumn("first_shard", first_shard)
        .drop("source_rank")
    )


def compute_shard_quotas(plan_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of `blocks` per `source` and `shard`. Shards differ by at most one, per source and in total."""
    shard_offset = col("turn")
    num_blocks = _count_blocks_before(shard_offset + 1, config) - _count_blocks_before(
        shard_offset, config
    )
    shard_offsets_df = plan_df.withColumn(
        "turn", explode(sequence(lit(0), lit(config.shards - 1)))
    )
    return shard_offsets_df.select(
        _shard_for_offset(shard_offset, config).alias("shard"),
        "source",
        num_blocks.alias("blocks"),
    )


def _compute_capped_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Split the budget by weight, redistributing anything above a source's epoch cap (water-filling).

    Sources reach their caps in order of size per unit weight. Assuming the first k are capped leaves the rest some
    number of words per unit weight, and the maximum of those numbers is the final level.
    """
    weighted_df = sources_df.withColumn(
        "weight", greatest(config.weight.cast("double"), lit(0.0))
    )
    cap = when(col("weight") > 0, col("source_size") * config.max_epochs).otherwise(0)
    ascending_window = _global_window().orderBy(
        try_divide("source_size", "weight"), "source_rank"
    )
    capped_words = coalesce_zero(
        F.sum(cap).over(ascending_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    descending_window = _global_window().orderBy(
        try_divide("source_size", "weight").desc(), desc("source_rank")
    )
    uncapped_weight = F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = F.sum("source_size").over(_global_window()) * float(config.budget)
    levels_df = weighted_df.withColumn(
        "level", try_divide(budget - capped_words, uncapped_weight)
    )
    target = least(cap, col("weight") * F.max("level").over(_global_window()))
    return levels_df.select(
        "source", "source_rank", "source_size", target.alias("target")
    )


def _allocate_blocks(targets_df: DataFrame, block_words: int) -> DataFrame:
    """Add `blocks`, as if assigning one block at a time to the source with the highest target / (2 * allocated + 1).

    Rounding changes a source's share by at most half a block, so with n sources the rounded shares of n / 2 fewer and
    n / 2 more blocks are lower and upper bounds. Only the quotients in between are ranked, with ties broken by source.
    """
    total_words = F.sum("target").over(_global_window())
    total_blocks = F.round(total_words / block_words)
    margin = count("*").over(_global_window()) / 2 + 1
    share = coalesce_zero(try_divide("target", total_words))
    min_blocks, max_blocks = (
        F.round(share * greatest(total_blocks + sign * margin, lit(0))).cast("long")
        for sign in (-1, 1)
    )
    bounds_df = targets_df.withColumns(
        {"house": total_blocks, "certain": min_blocks, "possible": max_blocks}
    )
    candidates_df = bounds_df.withColumn(
        "open", col("house") - F.sum("certain").over(_global_window())
    ).withColumn("held", explode(sequence("certain", "possible")))
    quotient_window = _global_window().orderBy(
        (col("target") / (2 * col("held") + 1)).desc(), "source_rank"
    )
    ranked_df = candidates_df.withColumn(
        "won", row_number().over(quotient_window) <= col("open")
    )
    return ranked_df.groupBy(*targets_df.columns).agg(
        (F.min("certain") + count_if("won")).alias("blocks")
    )


def _build_excerpts(start: Column, config: MixConfig) -> Column:
    """Build the per-shard excerpts of the document at word offset `start` in its source's stream."""
    stream_length = greatest("source_size", lit(1))
    block_words = config.block_words
    first_block = pmod(
        draw(config.seed, "first block", "source"),
        _integer_divide(stream_length + block_words - 1, block_words),
    )
    sampled_words = least(
        col("blocks") * block_words, col("source_size") * config.max_epochs
    )

    def build_epoch_excerpts(doc_start: Column) -> Column:
        low = greatest(doc_start, lit(0))
        high = least(doc_start + col("size"), sampled_words)

        def build_shard_excerpt(shard_offset: Column) -> Column:
            excerpt_start = greatest(
                low, _count_blocks_before(shard_offset, config) * block_words
            )
            n_words = (
                least(
                    high, _count_blocks_before(shard_offset + 1, config) * block_words
                )
                - excerpt_start
            )
            shard = _shard_for_offset(shard_offset, config)
            return struct(
                shard.alias("shard"),
                (excerpt_start - doc_start).alias("first_word"),
                n_words.alias("n_words"),
            )

        shard_offsets = sequence(
            _shard_offset_for_block(_integer_divide(low, block_words), config),
            _shard_offset_for_block(_integer_divide(high - 1, block_words), config),
        )
        return when(low < high, transform(shard_offsets, build_shard_excerpt))

    # Start at epoch -1, because the document in which the first block starts begins in the previous epoch.
    offset = pmod(start - first_block * block_words, stream_length)
    doc_starts = transform(
        sequence(lit(-1), lit(config.max_epochs - 1)),
        lambda epoch: offset + epoch * stream_length,
    )
    return flatten(array_compact(transform(doc_starts, build_epoch_excerpts)))


def _count_blocks_before(shard_offset: Column, config: MixConfig) -> Column:
    """Count a source's blocks assigned to shards before `shard_offset`, which is relative to its `first_shard`."""
    return shard_offset * _integer_divide(col("blocks"), config.shards) + least(
        shard_offset, col("blocks") % config.shards
    )


def _shard_offset_for_block(block_index: Column, config: MixConfig) -> Column:
    """Return the offset of the shard that a source's block is assigned to. Inverse of `_count_blocks_before`."""
    base_quota = _integer_divide(col("blocks"), config.shards)
    remainder = col("blocks") % config.shards
    return when(
        block_index < remainder * (base_quota + 1),
        _integer_divide(block_index, base_quota + 1),
    ).otherwise(_integer_divide(block_index - remainder, base_quota))


def _shard_for_offset(shard_offset: Column, config: MixConfig) -> Column:
    return ((col("first_shard") + shard_offset) % config.shards).cast("int")


def _global_window() -> WindowSpec:
    """Return a single-partition window, for DataFrames already aggregated to a few rows per source."""
    return Window.partitionBy()


def _cumulative_size_before(partition_col: str, order_col: str) -> Column:
    preceding_window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum("size").over(preceding_window))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
