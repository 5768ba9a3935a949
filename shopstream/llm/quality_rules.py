"""Quality rules whose limits follow the data.

Every document is measured; for each language and source, mergeable quantile
sketches describe what is usual there, and a document that lies far outside is
rejected.  So a source of code listings may use more symbols than one of
novels, without anyone choosing a limit for either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.measures import text_measures
from shopstream.llm.shared import if_small

#: Signals per word, and how far above a group's median each is always tolerated.
SIGNALS = {
    "symbols": ("n_symbols", 0.15),
    "marks": ("n_marks", 0.3),
    "capitals": ("n_upper", 0.9),
    "repeats": ("n_repeat_words", 0.5),
    "stutters": ("n_stutter", 0.3),
}
#: A limit lies this many times the distance from lower quartile to median above the median.
#: Junk lies above the median, so it doesn't widen that distance, however much there is.
SPREADS = 6
#: Few rows say little about what is usual.  So a group's limits are drawn towards those of its
#: language, and a language's towards those of all rows; each time a group grows by this many rows,
#: the pull halves.
HALVING_ROWS = 20
_SKETCH_SIZE = 400


def _per_word(measures: str, amount: str) -> Column:
    return F.col(f"{measures}.{amount}") / F.greatest(F.col(f"{measures}.n_words"), F.lit(1))


def _limit(sketch: Column, tolerated: float) -> Column:
    lower, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
    return middle + F.greatest(F.lit(tolerated), SPREADS * (middle - lower))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Limits of each signal for each ``(lang, source)`` of ``measured``, which has a ``measures`` struct.

    Sketches are combined before the shuffle, so a source that holds most rows
    costs no more than others; those of languages and of all rows are merged
    from the group sketches.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("rows"),
        *[F.kll_sketch_agg_double(_per_word("measures", amount), F.lit(_SKETCH_SIZE)).alias(s) for s, (amount, _) in SIGNALS.items()],
    )
    merged = [F.kll_merge_agg_double(s, F.lit(_SKETCH_SIZE)).alias(s) for s in SIGNALS]
    levels = {
        "own": groups,
        "language": groups.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("rows").alias("rows"), *merged),
        "all": groups.agg(F.sum("rows").alias("rows"), *merged),
    }
    own, language, everything = (
        df.select(
            *[c for c in ("lang", "source", "of_lang") if c in df.columns],
            F.struct("rows", *[_limit(F.col(s), tolerated).alias(s) for s, (_, tolerated) in SIGNALS.items()]).alias(level),
        )
        for level, df in levels.items()
    )
    pull = lambda level: F.pow(F.lit(0.5), F.col(f"{level}.rows") / HALVING_ROWS)
    drawn = lambda level, signal, wider: F.col(f"{level}.{signal}") * (1 - pull(level)) + wider * pull(level)
    return (
        own.join(language, F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(F.broadcast(everything))  # a single row
        .select(
            "lang",
            "source",
            F.struct(
                *[drawn("own", s, drawn("language", s, F.col(f"all.{s}"))).alias(s) for s in SIGNALS]
            ).alias("limits"),
        )
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words repeated.  A
    document is kept if it passes that and exceeds no limit of its group.
    """
    of = limits.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits")
    words, repeats = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    usual = F.lit(True)
    for signal, (amount, _) in SIGNALS.items():
        usual = usual & (_per_word("measures", amount) <= F.col(f"limits.{signal}"))
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    return (
        measured.join(if_small(of), same, "left")
        .withColumn("base_failed", (words < 50) | (100 * repeats > 50 * words))
        .withColumn("kept", ~F.col("base_failed") & usual)
        .drop("limit_lang", "limit_source", "limits")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source``) that pass, with all their columns.

    Missing texts count as empty and fail; rows with a missing language or
    source form groups of their own; repeated rows are judged alike.  The
    texts are measured twice, once for the limits and once for the verdict,
    which costs less than storing a copy of them.
    """
    measured = docs.select(F.struct("*").alias("doc"), "lang", "source", text_measures(F.col("text")).alias("measures"))
    limits = adaptive_limits(docs.select("lang", "source", text_measures(F.col("text")).alias("measures")))
    return judge(measured, limits).where("kept").select("doc.*")
