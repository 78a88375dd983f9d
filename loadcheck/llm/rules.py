"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets a few measures, counted by Spark expressions over its whole text. A
measure rejects a document beyond a cutoff. The cutoffs are the strictest ones that are safe.
In each stratum of document lengths, half of the labelled good documents put all possible
sets of cutoffs in order, from the mildest to the strictest. The exact binomial test then says
for each set how unlikely the few rejected documents of the other half would be if the set
rejected more than the allowed share of good documents. As the order is fixed before the test
and each set rejects all that milder ones do, tests up to the first failure need no correction
for their number; the risk is divided by the number of strata only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcheck.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"
#: Cutoffs are quarters of an octave, from 1 down to 2**-10.
LEVELS = 40
#: Lengths in words that part the strata.
STRATA = (100, 1000)
#: The share of good documents that all measures together may reject, and the risk of error.
MOST_REJECTED, RISK = 0.01, 0.05


def _repeated_words() -> tuple[Column, Column, Column]:
    """Words covered by runs of five words that occur twice or more, from the array `words`.

    Each run is a hash with its place in the low bits; after sorting, equal runs are neighbours.
    """
    runs = F.expr(
        "if(n_words >= 5, transform(sequence(0, n_words - 5), i -> shiftleft(xxhash64("
        + ", ".join(f"get(words, i + {k})" for k in range(5))
        + "), place_bits) | i), array())"
    )
    same = "shiftright({0}, place_bits) = shiftright({1}, place_bits)"
    repeated = F.expr(
        f"array_sort(transform(filter(runs, (x, i) -> coalesce({same.format('x', 'get(runs, i - 1)')}, false)"
        f" or coalesce({same.format('x', 'get(runs, i + 1)')}, false)), x -> x & (shiftleft(1L, place_bits) - 1)))"
    )
    covered = F.expr(
        "aggregate(places, named_struct('last', -5L, 'n', 0L),"
        " (a, p) -> named_struct('last', p, 'n', a.n + least(5L, p - a.last)), a -> a.n)"
    )
    return runs, repeated, covered


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and counts over the whole text: n_words, word_chars (code points in words),
    n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (see above), n_marks (exclamation marks). A null text has none of them."""
    runs, repeated, covered = _repeated_words()
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    ).withColumn("n_words", F.size("words").cast("long"))
    placed = split.withColumn("place_bits", F.length(F.bin("n_words")).cast("int")).withColumn("runs", F.sort_array(runs))
    return placed.withColumn("places", repeated).select(
        "doc_id",
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_marks"),
    )


def _levels() -> Column:
    """The level of each measure of a document, from 0 (least suspicious) to LEVELS."""
    words = F.greatest("n_words", F.lit(1))
    shares = {
        "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "marks": F.col("n_marks") / words,
        "repeats": F.col("n_repeat_words") / words,
        "lines": F.col("n_dup_lines") / words,
        "long_words": F.col("word_chars") / words / 64,
        "short_words": words / F.greatest("word_chars", F.lit(1)),
    }
    level = {k: F.when(v > 0, F.least(F.lit(LEVELS), F.greatest(F.lit(0), LEVELS + F.floor(4 * F.log2(v))))).otherwise(0) for k, v in shares.items()}
    return F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("int").alias("level")) for k, v in level.items()])


def _stratum() -> Column:
    return sum(((F.col("n_words") >= n).cast("int") for n in STRATA), F.lit(0))


def binomial_tail(rejected: str, total: str, share: float) -> Column:
    """P(at most so many of `total` are rejected), if each is with probability `share`."""
    log = f"ln((double({total}) - k + 1) / k * {share} / (1 - {share}))"
    # The sum runs in logarithms, from no rejected document upwards: the terms grow.
    start = f"named_struct('term', {total} * ln(1 - {share}), 'sum', {total} * ln(1 - {share}))"
    step = f"named_struct('term', a.term + {log}, 'sum', greatest(a.sum, a.term + {log}) + ln(1 + exp(-abs(a.sum - a.term - {log}))))"
    return F.expr(f"aggregate(if({rejected} > 0, sequence(1L, {rejected}), array()), {start}, (a, k) -> {step}, a -> least(1.0D, exp(a.sum)))")


def certified_cutoffs(measured: DataFrame, labels: DataFrame, most: float = MOST_REJECTED, risk: float = RISK) -> DataFrame:
    """stratum, measure and cutoff: the lowest level that may be rejected; none if no level is safe.

    `labels` has doc_id and quality (1 for good); a doc_id with several labels is good if one
    of them says so. Only good documents are needed, and all of them count.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    halves = measured.join(good, "doc_id").select((F.xxhash64("doc_id") % 2 == 0).alias("orders"), _stratum().alias("stratum"), _levels().alias("levels"))
    counted = halves.where("orders").select("stratum", F.explode("levels").alias("l")).groupBy("stratum", "l.measure", "l.level").count()
    # `reached` counts the ordering half's documents at a level or above it.
    from_above = Window.partitionBy("stratum", "measure").orderBy(F.desc("level"))
    seen = staged(counted.withColumn("reached", F.sum("count").over(from_above)))
    by_stratum = seen.groupBy("stratum").agg(F.collect_list(F.struct("measure", "level", "reached")).alias("seen"))
    # A document's step is the least number reached at the level of one of its measures.
    reached = "coalesce(array_max(transform(filter(seen, s -> s.measure = l.measure and s.level >= l.level), s -> s.reached)), 0L)"
    steps = (
        halves.where("not orders")
        .join(F.broadcast(by_stratum), "stratum")
        .select("stratum", F.expr(f"array_min(transform(levels, l -> {reached}))").alias("step"))
        .groupBy("stratum", "step")
        .count()
    )
    every = Window.partitionBy("stratum")
    # `rejected` counts the documents of lower steps: those of this step are the first to stay.
    tested = steps.select(
        "stratum",
        "step",
        F.coalesce(F.sum("count").over(every.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("rejected"),
        F.sum("count").over(every).alias("total"),
    )
    unlikely = binomial_tail("rejected", "total", most) <= risk / (len(STRATA) + 1)
    safe = tested.where(F.col("rejected") < most * F.col("total")).where(unlikely).groupBy("stratum").agg(F.max("step").alias("step"))
    stay = seen.join(F.broadcast(safe.where("step > 0")), "stratum").where("reached >= step")
    return stay.groupBy("stratum", "measure").agg((F.max("level") + 1).alias("cutoff"))


def apply_rules(docs: DataFrame, labels: DataFrame, most: float = MOST_REJECTED) -> DataFrame:
    """The counts of `measure`, base_failed and kept for every document.

    base_failed: under 10 words, or over a fifth of them in repeated runs. Other documents are
    kept unless a measure reaches its certified cutoff; with too few labels to certify any,
    all are kept. `most` is the share of good documents that the measures may reject. Repeated rows are judged alike. Only doc_id and text of `docs` are used.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = staged(measure(docs)).withColumn("base_failed", failed)
    cutoffs = certified_cutoffs(measured.where("not base_failed"), labels, most)
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    judged = measured.withColumn("stratum", _stratum()).join(F.broadcast(by_stratum), "stratum", "left")
    beyond = F.exists(_levels(), lambda x: F.coalesce(x["level"] >= F.col("cutoffs")[x["measure"]], F.lit(False)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~beyond).drop("stratum", "cutoffs")
