"""Mixing sources of documents to target weights, better documents first.

Each source gets a share of a word budget by its weight. A source whose share exceeds its
size is taken whole as often as it fits; the fraction that remains is a weighted random
sample without replacement (Efraimidis and Spirakis): every document draws an exponential key
divided by its quality weight, and documents are taken in the order of their keys until the
budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Words that one step of the key scale holds on average; see `mix_sources`.
STEP_WORDS = 20_000_000


def text_quality(text: str = "text") -> Column:
    """A cheap quality weight from 0.1 to 1: it falls with the share of symbols in the text."""
    symbols = F.regexp_count(text, F.lit(r"[|#*$%&<>!{}]"))
    return F.greatest(F.lit(0.1), 1 - 5 * F.coalesce(F.try_divide(symbols, F.length(text)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add each source's target: its part of `share` times all words.

    `sizes` has source and source_size, one row per source. Sources take the weights in turn,
    in the order of their names by code point with null last. No target exceeds `most` times
    its source's size: what is above is given to the other sources by weight, again and again
    until no target is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    # Targets are min(weight * level, most * size); the level at which they add up to the
    # budget follows from running sums over the sources by the level at which each is full.
    full = weighed.withColumn("_full", most * F.col("source_size") / F.col("_weight"))
    by_level = Window.orderBy("_full", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(everything)["_level"]
    return (
        full.withColumn("_level", left / F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.coalesce(level, F.lit(float("inf"))))
        .select("source", "source_size", F.least(F.col("_weight") * F.col("_level"), most * F.col("source_size")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, quality: Column | None = None, whole_rows: bool = False) -> DataFrame:
    """How many words of each document the mix takes: doc_id, source, size, source_size, target, taken.

    A document's size is its number of words, 0 if the text is null. `taken` counts repeats:
    a document of a source that is used one and a half times has its size once or twice; the
    last one drawn is taken in part, so that each source meets its target to within a word.
    Keys come from a hash of doc_id and text, so the same documents give the same mix in any
    order. Repeated rows are separate documents and share their fate. No rows give none.
    With `whole_rows`, a last column `row` holds each document's row of `docs`, which is then read
    again for it; store `docs` first if that is costly or may give other rows.

    Sizes are summed over steps of the keys first. Only the documents of the one step per
    source in which the budget ends are put in order, so a source may have any size.
    """
    quality = text_quality() if quality is None else quality
    uniform = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    measures = [
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / quality).alias("_key"),
    ]
    # Only these few numbers are stored; texts stay where they are until they are placed.
    drawn = staged(docs.select(*measures))
    total = drawn.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    steps = 16 + total // STEP_WORDS
    # 1 - exp(-key) is even over 0 to 1 for a quality of 1, and always grows with the key.
    step = F.floor((1 - F.exp(-F.col("_key"))) * steps)
    summed = staged(drawn.withColumn("_step", step).groupBy("source", "_step").agg(F.sum("size").alias("_sum")))
    sources = summed.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "_source")
    budget = F.floor("target") - F.col("_epochs") * F.col("source_size")
    by_step = Window.partitionBy("source").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    stepped = (
        summed.join(targets, F.expr("source <=> _source"))
        .drop("_source")
        .withColumn("_epochs", F.coalesce(F.floor(F.try_divide(F.floor("target"), "source_size")), F.lit(0)))
        .withColumn("_left", budget - F.coalesce(F.sum("_sum").over(by_step), F.lit(0)))
    )
    right = stepped.withColumnsRenamed({"source": "_source", "_step": "_at"})
    if whole_rows:
        drawn = docs.select(*measures, F.struct(*docs.columns).alias("row"))
    placed = drawn.withColumn("_step", step).join(right, F.expr("source <=> _source and _step = _at"))
    inner = Window.partitionBy("source").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ends_here = (F.col("_left") > 0) & (F.col("_left") < F.col("_sum"))
    within = placed.where(ends_here).withColumn("_part", F.col("_left") - F.coalesce(F.sum("size").over(inner), F.lit(0)))
    outside = placed.where(~ends_here).withColumn("_part", F.when(F.col("_left") > 0, F.col("size")).otherwise(0))
    part = F.greatest(F.lit(0), F.least("size", "_part"))
    taken = (F.col("_epochs") * F.col("size") + part).cast("long").alias("taken")
    return within.unionByName(outside).select("doc_id", "source", "size", "source_size", "target", taken, *(["row"] if whole_rows else []))


def take_words(mix: DataFrame) -> DataFrame:
    """Documents as a mix takes them: whole copies of a document, and its first words where the
    mix takes a part. `mix` comes from `mix_sources` with whole rows, whose columns are returned.
    Each row brings its own share, so doc_id may be null or repeated.
    """
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    repeated = mix.where("taken > 0").select("row", "size", "taken", F.explode(copies).alias("_copy"))
    left = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    ends_of_words = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    text = F.col("row")["text"]
    start = F.array_join(F.slice(F.split(text, ends_of_words), F.lit(1), left.cast("int")), "")
    cut = F.when(left < F.col("size"), start).otherwise(text).alias("text")
    return repeated.select(*[cut if c == "text" else F.col("row")[c].alias(c) for c in mix.schema["row"].dataType.names])
