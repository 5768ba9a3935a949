"""Document quality from a text's own signs and from the company it keeps.

A classifier reads signs of the text.  Its verdicts are summed for each site
and each section of a site, and shrunk: a section with few documents is judged
like its site, a site with few documents like all documents.  How strongly is
estimated from how much sites differ (empirical Bayes).  A document's score
joins its own evidence with what its section says about it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import logistic
from shopstream.llm.measures import text_measures
from shopstream.llm.shared import computed_once, held_out, if_small, labelled_sample

#: Labelled documents that the classifier learns from, at most.
MOST_LABELLED = 50_000
_SURE = 12.0


def _signs() -> list[Column]:
    m = {name: F.col(f"measures.{name}").cast("double") for name in
         ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_stutter")}
    words = F.greatest(m["n_words"], F.lit(1.0))
    shares = [m[n] / words for n in ("n_symbols", "n_marks", "n_upper", "n_repeat_words", "n_stutter")]
    steep = [F.log1p(20 * s) for s in shares]
    return [*shares, *steep, m["word_chars"] / words / 10, F.log1p(words) / 10, F.log1p(m["n_dup_lines"])]


def learn_weights(sample: DataFrame, label: str = "quality") -> list[float]:
    """Weights of the text's signs and the intercept, from a bounded labelled sample with ``measures``."""
    rows = np.array([list(r) for r in sample.select(label, *_signs()).collect()], float).reshape(-1, 1 + len(_signs()))
    return logistic.fit(rows[:, 1:], rows[:, 0]).tolist()


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def shrunk_scores(evidence: DataFrame) -> DataFrame:
    """Add ``score`` to rows of ``site``, ``section`` and ``belief`` (a probability inside (0, 1)).

    ``site_mean`` and ``section_mean`` are posterior means without the row's own
    belief, so that a lone document does not confirm itself.
    """
    sections = evidence.groupBy("site", "section").agg(
        F.count("*").alias("section_rows"), F.sum("belief").alias("section_sum")
    )
    sites = sections.groupBy(F.col("site").alias("of_site")).agg(
        F.sum("section_rows").alias("site_rows"), F.sum("section_sum").alias("site_sum")
    )
    both = if_small(sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).drop("of_site"))
    total = both.agg(F.sum("section_sum") / F.sum("section_rows")).first()[0]
    prior = total if total is not None else 0.5
    site_weight = _prior_rows(both.select("site", "site_rows", "site_sum").distinct(), "site_rows", "site_sum", F.lit(prior))
    section_weight = _prior_rows(both, "section_rows", "section_sum", F.col("site_sum") / F.col("site_rows"))

    own = F.col("belief")
    site_mean = (site_weight * prior + F.col("site_sum") - own) / (site_weight + F.col("site_rows") - 1)
    section_mean = (section_weight * F.col("site_mean") + F.col("section_sum") - own) / (section_weight + F.col("section_rows") - 1)
    groups = both.withColumnsRenamed({"site": "of_site", "section": "of_section"})
    same = F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section"))
    inside = lambda p: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return (
        evidence.join(groups, same)
        .withColumn("site_mean", inside(site_mean))
        .withColumn("section_mean", inside(section_mean))
        .withColumn("score", _probability(_log_odds(own) + _log_odds(F.col("section_mean")) - _log_odds(inside(F.lit(prior)))))
        .select(*evidence.columns, "site_mean", "section_mean", "score")
    )


def _prior_rows(groups: DataFrame, rows: str, total: str, mean: Column) -> float:
    """How many rows the higher level's mean counts for, from the spread of groups around it.

    For Beta-distributed group means with weight w, the spread beyond chance is
    mean * (1 - mean) / (w + 1).
    """
    off = F.pow(F.col(total) / F.col(rows) - mean, 2)
    usual = mean * (1 - mean)
    spread, chance, scale = groups.agg(
        F.sum(F.col(rows) * off) / F.sum(rows), F.sum(usual) / F.sum(rows), F.sum(F.col(rows) * usual) / F.sum(rows)
    ).first()
    if not scale:
        return 1.0
    return float(np.clip(scale / max(spread - chance, 1e-9) - 1, 1.0, 1e4))


def quality_scores(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``held_out``, ``belief``, ``site_mean``, ``section_mean``, ``score``, ``kept``.

    ``site`` and ``section`` name the columns for a document's host and the part
    of the host it lies in; missing values form a group of their own.  Missing
    texts count as empty.  ``kept`` is true from a score of one half.  Without
    labels every belief is one half.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", MOST_LABELLED)
    weights = learn_weights(sample.select("quality", text_measures(F.col("text")).alias("measures")))
    log_odds = sum((w * s for w, s in zip(weights, _signs())), F.lit(weights[-1]))
    measured = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), text_measures(F.col("text")).alias("measures"))
    bounded = F.greatest(F.lit(-_SURE), F.least(F.lit(_SURE), log_odds))
    evidence = computed_once(measured.select("doc_id", "site", "section", _probability(bounded).alias("belief")))
    return shrunk_scores(evidence).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "belief", "site_mean", "section_mean", "score", (F.col("score") >= 0.5).alias("kept")
    )
