"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

If a source's target is 2.4 times its word count, every document is included twice and the remainder
is sampled. Sampling is stratified by length with a fixed number of draws per stratum, which keeps
both the total word count and the length distribution close to their targets. Within a stratum, a
document's inclusion probability is proportional to its word count. Documents are ranked by random odds
divided by inclusion odds, and those with the smallest values are selected. Based on Rosén, "On sampling
with probability proportional to size" (1997).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import pushdown_barrier
from starload.llm.words import WORD
from starload.operators.joins import lookup
from starload.operators.ordered import group_sum, rows_before, sum_before, with_running
from starload.session import create_literal_df
from starload.sources.folders import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Lengths within a stratum differ by less than 20%, and a source has at most 125 strata.
_STRATA_PER_DOUBLING = 4

_STRATUM_COLUMNS = ["origin", "length_class"]


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources. `strata` holds each source's target and the rank cutoff for each length bucket."""

    docs: DataFrame
    sizes: DataFrame
    strata: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size` (in words), `source_size`, `target`, `taken` (in words) and `copies`."""
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return self._with_copies(self.sizes).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def documents(self) -> DataFrame:
        """Return each row once per sampled copy, with all columns unchanged."""
        copies_df = self._with_copies(
            _assign_strata(self.docs, F.struct("*").alias("row"))
        )
        return copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = F.when(_pareto_rank(self.seed) <= F.col("last_rank"), 1).otherwise(
            0
        )
        copies = F.when(
            F.col("size") > 0, F.col("whole_copies") + extra_copy
        ).otherwise(0)
        return lookup(df, self.strata, _STRATUM_COLUMNS).withColumn("copies", copies)


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample a mix of `share` times the corpus word count, allocated across `source` values by weight.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code point order. Each source is capped at `max_copies` times its word count, and the excess is
    redistributed to the others by weight. Null counts as its own source and sorts last. Null texts and texts with
    no words have size 0 and are never sampled. Texts are never truncated. Each random draw depends only on the
    seed, id and size, so reruns are deterministic and rows with the same source, id (including null) and size get
    the same number of copies. Other columns do not affect sampling. Empty input produces an empty mix.
    """
    sizes_df = materialize(_assign_strata(docs_df))
    size = F.col("size").cast("double")
    stratum_stats_df = sizes_df.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("members"),
        F.sum("size").alias("words"),
        F.sum(size * size).alias("squares"),
    )
    strata_desc = F.sort_array(
        F.collect_list(F.struct("length_class", "members", "words", "squares")),
        asc=False,
    )
    by_source = stratum_stats_df.groupBy("origin")
    sources_df = materialize(
        by_source.agg(F.sum("words").alias("source_size"), strata_desc.alias("strata"))
    )
    strata_df = materialize(
        _allocate_draws(
            _with_target(_with_weight(sources_df, weights), share, max_copies)
        )
    )

    candidates_df = lookup(sizes_df, strata_df.filter("draws > 0"), _STRATUM_COLUMNS)
    ranked_df = candidates_df.select(
        *_STRATUM_COLUMNS, "draws", _pareto_rank(seed).alias("last_rank")
    )
    indexed_df = with_running(
        ranked_df, {"place": rows_before()}, ["last_rank"], _STRATUM_COLUMNS
    )
    cutoffs_df = indexed_df.filter("place = draws - 1").select(
        *_STRATUM_COLUMNS, "last_rank"
    )
    return Mix(
        docs_df,
        sizes_df,
        materialize(
            strata_df.join(cutoffs_df, _STRATUM_COLUMNS, "left").hint("rebalance")
        ),
        seed,
    )


def _assign_strata(docs_df: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return each row's id, size and stratum. `origin` is a null-safe join key for the source that sorts nulls last."""
    source = F.col("source").cast("string")
    source_key = F.struct(
        source.isNull().alias("unnamed"), F.coalesce(source, F.lit("")).alias("name")
    )
    word_count = F.regexp_count(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)
    ).cast("bigint")
    sizes_df = docs_df.select(
        *passthrough_cols,
        "doc_id",
        source_key.alias("origin"),
        pushdown_barrier(size=word_count)
    )
    return sizes_df.withColumn(
        "length_class",
        F.coalesce(F.floor(_STRATA_PER_DOUBLING * F.log2("size")), F.lit(-1)),
    )


def _with_weight(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    if isinstance(weights, Mapping):
        source_keys = [
            {"unnamed": name is None, "name": name or ""} for name in weights
        ]
        rows = [
            {"origin": source_key, "weight": weight}
            for source_key, weight in zip(source_keys, values)
        ]
        weights_df = create_literal_df(
            sources_df.sparkSession,
            rows,
            "origin struct<unnamed boolean, name string>, weight double",
        )
        return sources_df.join(F.broadcast(weights_df), "origin", "left").fillna(
            {"weight": 0.0}
        )
    indexed_df = with_running(sources_df, {"number": rows_before()}, ["origin"])
    return materialize(
        indexed_df.withColumn(
            "weight", F.get(F.lit(values), (F.col("number") % len(values)).cast("int"))
        )
    )


def _with_target(sources_df: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by water-filling: equal words per unit weight, up to the source's cap.

    Sources reach their caps in order of words per unit weight. Each source gives a candidate level by assuming only
    the preceding sources are capped. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    word_budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    max_words = max_copies * F.col("source_size")
    weight = F.col("weight")
    aggregates = {
        "spent": sum_before(max_words),
        "spent_weight": sum_before(weight),
        "all_weight": group_sum(weight),
    }
    cumulative_df = with_running(
        sources_df.filter(weight > 0).drop("strata"),
        aggregates,
        [max_words / weight, "origin"],
    )
    words_per_weight = cumulative_df.agg(
        F.max(
            (word_budget - F.col("spent"))
            / (F.col("all_weight") - F.col("spent_weight"))
        )
    ).first()[0]
    return sources_df.withColumn(
        "target", F.least(max_words.cast("double"), weight * (words_per_weight or 0.0))
    )


def _allocate_draws(sources_df: DataFrame) -> DataFrame:
    """Compute the number of draws per stratum, carrying rounding error over to the next shorter stratum."""
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = (
            acc["owed"] + (sampling_rate - F.floor(sampling_rate)) * stratum["words"]
        )
        words_per_draw = F.try_divide(stratum["squares"], stratum["words"])
        draws = F.least(
            F.greatest(F.round(target_words / words_per_draw).cast("bigint"), F.lit(0)),
            stratum["members"],
        )
        allocated_words = F.least(draws * words_per_draw, stratum["words"])
        return F.struct(
            (target_words - allocated_words).alias("owed"),
            F.array_append(acc["draws"], draws).alias("draws"),
        )

    initial_state = F.struct(F.lit(0.0), F.array()).cast(
        "struct<owed: double, draws: array<bigint>>"
    )
    allocated_df = sources_df.withColumn(
        "draws", F.aggregate("strata", initial_state, allocate_stratum)["draws"]
    )
    source_cols = ["origin", "source_size", "target"]
    strata_df = allocated_df.select(
        *source_cols, F.inline(F.arrays_zip("strata", "draws"))
    )
    whole_copies = F.floor(sampling_rate).alias("whole_copies")
    return strata_df.select(
        *source_cols, "strata.length_class", "strata.words", "draws", whole_copies
    )


def _pareto_rank(seed: int) -> Column:
    """Return random odds divided by inclusion odds, which is 0 when the inclusion probability is 1."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    inclusion_prob = F.least(F.col("draws") * F.try_divide("size", "words"), F.lit(1.0))
    return uniform / (1 - uniform) * F.try_divide(1 - inclusion_prob, inclusion_prob)
