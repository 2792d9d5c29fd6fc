"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix repeats its words. Of all rates
whose words add up to each source's target, entropy balancing takes those
closest to 1 in relative entropy. Their convex dual has one multiplier per
source, rates are exponentials of it, and Newton's method finds it from the
sources' word totals. Rates are then rounded to whole copies, so that each
source's copies add up to its target within a few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gleaner.llm.tables import corpus_table, written

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_AND_GAP = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
NEWTON_STEPS = 64
# The hash line has places of DIGITS digits, and each pass over it finds one. The
# last TIE_BITS tell rows of equal doc_id and size apart.
DIGIT_BITS = 10
DIGITS = 6
TIE_BITS = 20
# Largest fitting documents added before the hash line is searched again.
CORRECTIONS = 4


def word_count(text: Column) -> Column:
    """Words between ASCII white space: each becomes one letter, and letters are
    counted. ``regexp_count`` would hold every word of a text at once."""
    return F.length(F.regexp_replace(F.ltrim(text, F.lit(WHITE_SPACE)), WORD_AND_GAP, "x")).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Adds ``target`` to ``totals`` (source, total): the sources in order of
    code point, a missing one last, take ``weights`` in turn and share all
    words by them. No target exceeds ``most`` times its source's words; what is
    above goes to the others by weight.

    A source is full when the shared level (words per unit of weight) passes
    ``most * total / weight``. Sources fill in the order of that ratio, so the
    level is found from running sums instead of repeated sharing.
    """
    # One row per source: these windows span the list of sources, not documents.
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (totals.withColumn("weight", F.get(table, turn))
              .withColumn("fills_at", most * F.col("total") / F.col("weight")))
    everything = Window.partitionBy(F.lit(0))
    fuller = everything.orderBy("fills_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    before_words = F.coalesce(F.sum(most * F.col("total")).over(fuller), F.lit(0.0))
    before_weight = F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    ranked = ranked.withColumn("level", (F.sum("total").over(everything) - before_words)
                               / (F.sum("weight").over(everything) - before_weight))
    # The first source that its level doesn't fill sets the level for the rest.
    shared = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    return (ranked.withColumn("shared", shared)
            .withColumn("target", F.least(F.col("weight") * F.col("shared"), most * F.col("total")))
            .select("source", "total", "target"))


def _multiplier(total: Column, target: Column) -> Column:
    """Newton's iterations on the dual ``total * exp(m) - target * m``."""
    step = lambda m, _: m + F.greatest(F.least(target / (total * F.exp(m)) - 1, F.lit(1.0)), F.lit(-1.0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) a mix takes.

    Sizes are words between ASCII white space; null and empty texts have none
    and are never taken. The result depends only on the rows: documents of a
    source are taken in the order of a hash of doc_id, passing over those too
    long for what is left of the target, until none that is left out would fit.
    Rows that repeat a doc_id are separate documents. An empty table gives no rows; other columns
    are not read.

    Returns doc_id, size, source, source_size, target (of the source), rate,
    copies and taken (``copies * size``).
    """
    size = word_count(F.coalesce("text", F.lit("")))
    sized = written(docs.select("doc_id", "source", size.alias("size"))
                    .withColumn("row", F.monotonically_increasing_id())
                    .withColumn("place", _place()),
                    "document-sizes")

    totals = sized.groupBy("source").agg(F.sum("size").alias("total"))
    sources = (source_targets(totals, weights, most).filter("total > 0")
               .withColumn("rate", F.least(F.exp(_multiplier(F.col("total"), F.col("target"))), F.lit(most)))
               # Whole copies for all; the rest of the target is one more copy for some.
               .withColumn("whole", F.floor(F.col("rate") + 1e-9))
               .withColumn("open", F.greatest(F.col("target") - F.col("whole") * F.col("total"), F.lit(0.0))))
    sources = written(sources, "source-rates")
    joined = _with_sources(sized, _filled(sized, sources))
    chosen = F.coalesce(_is_taken(), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + chosen.cast("long")).otherwise(F.lit(0)).cast("long")
    return (joined.withColumn("copies", copies)
            .select("doc_id", "size", "source", F.coalesce("total", F.lit(0)).cast("long").alias("source_size"),
                    F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("rate", F.lit(0.0)).alias("rate"),
                    "copies", (F.col("copies") * F.col("size")).alias("taken")))


def _place() -> Column:
    by_document = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 64 - DIGIT_BITS * DIGITS + TIE_BITS)
    return F.shiftleft(by_document, TIE_BITS) + F.shiftrightunsigned(F.xxhash64("row"), 64 - TIE_BITS)


def _with_sources(sized: DataFrame, sources: DataFrame) -> DataFrame:
    renamed = sources.withColumnRenamed("source", "named")
    return sized.join(renamed, sized["source"].eqNullSafe(renamed["named"]), "left").drop("named")


def _is_taken() -> Column:
    in_span = F.exists("spans", lambda s: (F.col("place") >= s["low"]) & (F.col("place") < s["high"]) & (F.col("size") <= s["longest"]))
    return in_span | F.array_contains("picked", F.col("row"))


def _fitting(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents that aren't taken and fit into what is left of their source's target."""
    return _with_sources(sized, sources).filter((F.col("size") > 0) & (F.col("size") <= F.col("left")) & ~_is_taken())


def _filled(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds which documents of each source fill ``open``: those in ``spans`` of
    the hash line up to a length, and the rows in ``picked``.

    What is left shrinks below the length of the document that ended the last
    search, so a few searches do.
    """
    state = (sources.withColumn("left", F.col("open")).withColumn("next", F.lit(0).cast("long"))
             .withColumn("spans", F.array().cast("array<struct<low:bigint,high:bigint,longest:double>>"))
             .withColumn("picked", F.array().cast("array<bigint>")))
    while True:
        state = _take_in_order(sized, state)
        for _ in range(CORRECTIONS):
            largest = (_fitting(sized, state).groupBy("source")
                       .agg(F.max_by(F.struct("row", "size"), F.struct("size", "place", "row")).alias("pick")))
            found = written(state.join(largest, state["source"].eqNullSafe(largest["source"]), "left").select(state["*"], "pick"),
                            "source-corrections")
            if found.filter("pick is not null").isEmpty():
                return state
            state = (found.withColumn("left", F.col("left") - F.coalesce("pick.size", F.lit(0)))
                     .withColumn("picked", F.when(F.col("pick").isNull(), F.col("picked")).otherwise(F.concat("picked", F.array("pick.row"))))
                     .drop("pick"))


def _take_in_order(sized: DataFrame, state: DataFrame) -> DataFrame:
    """Take fitting documents from the place ``next`` on, up to the first that
    goes beyond ``left``; its place is the new ``next``.

    Each pass sums words by the next digit of the place within the span found
    so far, so no source is sorted or gathered in one task.
    """
    start = state.withColumn("low", F.col("next")).withColumn("high", F.lit(1 << (DIGIT_BITS * DIGITS))).withColumn("rest", F.col("left"))
    for digit in range(DIGITS):
        shift = DIGIT_BITS * (DIGITS - 1 - digit)
        words = (_fitting(sized, start).filter((F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")))
                 .groupBy("source", "rest", F.shiftright("place", shift).alias("part")).agg(F.sum("size").alias("words")))
        # At most 2^DIGIT_BITS parts a source are left here.
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
        ends = (words.withColumn("upto", upto).groupBy(F.col("source").alias("named"))
                .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))).alias("whole_parts"),
                     F.min(F.when(F.col("upto") > F.col("rest"), F.col("part"))).alias("part")))
        # The first part that doesn't fit as a whole is searched next; without one, all is taken.
        start = written(start.join(ends, start["source"].eqNullSafe(ends["named"]), "left")
                        .withColumn("rest", F.col("rest") - F.coalesce("whole_parts", F.lit(0)))
                        .withColumn("low", F.when(F.col("part").isNull(), F.col("high")).otherwise(F.greatest("low", F.shiftleft("part", shift))))
                        .withColumn("high", F.coalesce(F.shiftleft(F.col("part") + 1, shift), "high"))
                        .drop("named", "whole_parts", "part"), "source-spans")
    span = F.struct(F.col("next").alias("low"), F.col("low").alias("high"), F.col("left").alias("longest"))
    return (start.withColumn("spans", F.concat("spans", F.array(span))).withColumn("next", F.col("low")).withColumn("left", F.col("rest"))
            .drop("low", "high", "rest"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole document table at weights 5, 2, 1, at most threefold."""
    return mix_documents(corpus_table(spark, data_dir, "documents"))
