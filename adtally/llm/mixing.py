"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is the cumulative word count of its queue, including the document, divided by the source's target.
Sorting all queues by finish time interleaves the sources proportionally at every point, and the mix
is the prefix of that order that fits the budget. Both orderings are range-partitioned and their
running totals computed in parallel, so a dominant source does not cause skew.

The documents selected from a source are always a prefix of its queue. The plan therefore fits in
one row per source, and applying it needs no per-document join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.texts import document_key, text_or_empty, word_count
from adtally.operators.joins import join_null_safe
from adtally.operators.ordering import running_totals
from adtally.sources.scratch import materialize


def _shuffle_key(key: Column, epoch: Column, seed: int) -> Column:
    """Return a document's sort key within its source's queue, reshuffled for every epoch."""
    return F.struct(
        epoch.alias("epoch"), F.xxhash64(key, epoch, F.lit(seed)).alias("draw")
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing sources.

    ``sizes`` has one row per input row. ``sources`` has one row per source, with its ``weight``,
    ``source_size``, ``target`` and ``last_turn``, the last shuffle key selected. ``schedule`` is
    the training order: one row per selected document and epoch, with its virtual ``finish`` time
    and the cumulative word count ``mixed``.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame
    seed: int

    def _with_copies(self, df: DataFrame) -> DataFrame:
        cutoff = F.col("last_turn")
        in_last_epoch = _shuffle_key(F.col("key"), cutoff["epoch"], self.seed) <= cutoff
        copies = F.coalesce(cutoff["epoch"] + in_last_epoch.cast("int"), F.lit(0))
        return join_null_safe(df, self.sources, ["source"]).withColumn("copies", copies)

    def allotments(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and words and copies selected."""
        return self._with_copies(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row as many times as it is selected. ``docs`` must be the plan's input."""
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            F.col("source").cast("string"),
            document_key().alias("key"),
        )
        repeats = F.explode(F.array_repeat(F.lit(0), "copies"))
        return self._with_copies(keyed_docs).select("row", repeats).select("row.*")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    numbered = running_totals(
        sources, [F.col("source").asc_nulls_last()], {"place": F.lit(1)}
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit([*map(float, weights)])[weight_index].alias("weight")
    )


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing what a source cannot supply in ``max_epochs``.

    This is water-filling: sources are exhausted in order of supply per unit weight. Assuming that
    exactly the sources before a given one are exhausted yields a candidate level (words per unit
    weight) for the rest. The true level is the maximum of these candidates.
    """
    weight = F.col("weight")
    supply = F.col("source_size") * max_epochs
    totals = running_totals(
        sources.filter(weight > 0).withColumn("dry_at", supply / weight),
        ["dry_at", "source"],
        {"supplied": supply, "weighed": weight},
    )
    remaining_words = budget - (F.col("supplied") - supply)
    remaining_weight = F.col("weighed_overall") - F.col("weighed") + weight
    words_per_weight = (
        totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(supply.cast("double"), weight * words_per_weight)
    )


def _build_schedule(
    sizes: DataFrame, sources: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    words = F.col("words")
    entries = (
        sizes.groupBy("source", "key", "doc_id")
        .agg(F.sum("size").alias("words"))
        .withColumn("epoch", F.explode(F.lit([*range(max_epochs)])))
        .withColumn("turn", _shuffle_key(F.col("key"), F.col("epoch"), seed))
        .select("source", "doc_id", "words", "turn.*")
    )
    queues = running_totals(
        entries, ["epoch", "draw", "doc_id"], {"queued": words}, ["source"]
    )
    # Truncate each queue at its target so that no source overshoots by more than one document.
    with_finish_times = (
        join_null_safe(queues, sources.select("source", "target"), ["source"])
        .filter(F.col("queued") - words < F.col("target"))
        .select(*entries.columns, (F.col("queued") / F.col("target")).alias("finish"))
    )
    sort_columns = ["finish", "epoch", "draw", "source", "doc_id"]
    merged = running_totals(
        materialize(with_finish_times), sort_columns, {"mixed": words}
    )
    return merged.filter(F.col("mixed") - words / 2 <= budget).drop("mixed_overall")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Plan a mix by ``source`` with a budget of ``budget_ratio`` times the word count of ``docs``.

    ``weights`` has one row per ``source`` with its ``weight``; sources without a positive weight
    are excluded. Every source ends up within one document of its target, and no document is
    selected more than ``max_epochs`` times. The plan is deterministic given the rows and the seed.

    A null source is treated as a regular source. Null and empty texts have size 0, and a source
    with no words contributes nothing. Rows with the same id, text and source are queued as one
    document of their combined size. Ties in finish time are broken by the shuffled order. Empty
    input produces an empty mix.
    """
    sizes = materialize(
        docs.select(
            "doc_id",
            F.col("source").cast("string"),
            document_key().alias("key"),
            word_count(text_or_empty()).alias("size"),
        )
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_null_safe(
        source_sizes, weights.select("source", "weight"), ["source"], "left"
    )
    weighted = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    budget = budget_ratio * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    sources = _allocate_targets(weighted, budget, max_epochs)
    schedule = _build_schedule(sizes, sources, budget, max_epochs, seed)
    cutoffs = schedule.groupBy("source").agg(
        F.max(F.struct("epoch", "draw")).alias("last_turn")
    )
    sources = materialize(join_null_safe(sources, cutoffs, ["source"], "left"))
    return Mix(sizes, sources, schedule, seed)
