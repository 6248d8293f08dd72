"""Quality rules with thresholds that risk control selects.

Every rule rejects texts of which some share is too high.  How high is decided
on labelled documents, by stratum: cutoffs are tried from lenient to strict, and
one is valid while an exact binomial test shows that it rejects few good
documents.  Trying stops at the first that fails the test, so a rule costs one
test in a row of tests; strata and rules are corrected for by Bonferroni.  A
stratum with too few labels to prove anything keeps all that passes the fixed
limits.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .measures import measure
from .storage import stored

#: Cutoffs of every rule, from lenient to strict.
CUTOFFS = [round(0.9 - 0.05 * i, 2) for i in range(16)] + [0.1, 0.05]


def _shares() -> dict[str, Column]:
    """The share that each rule limits, from 0 to 1."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbols": F.least(share("n_symbols", "n_words"), F.lit(1.0)), "repeated_lines": share("n_dup_lines", "n_lines"),
            "repeated_windows": share("n_repeat_words", "n_words"), "capitals": share("n_upper", "word_chars"),
            "repeated_words": 1 - share("n_distinct_words", "n_words")}


def at_most(found: int, n: int, rate: float) -> float:
    """P(X <= found) for a binomial X of n trials; 1 where ``found`` is no less than expected and so proves nothing."""
    if found >= n * rate:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(found + 1) - math.lgamma(n - found + 1)
                    + found * math.log(rate) + (n - found) * math.log1p(-rate))
    total = 0.0
    for i in range(found, -1, -1):  # the terms fall from here on
        if term <= total * 1e-18:
            break
        total += term
        term *= i / (n - i + 1) * (1 - rate) / rate
    return total


def select_cutoffs(counts: pd.DataFrame, risk: float, doubt: float) -> dict[tuple[str, str], float]:
    """The cutoff of each stratum and rule for which one could be proven.

    ``counts`` has a row for each ``stratum``, ``rule`` and ``level`` (how many
    of ``CUTOFFS`` a document exceeds) with its ``good`` and ``bad`` documents.
    All rules together reject more than ``risk`` of a stratum's good documents
    with a probability of ``doubt`` at most, over all strata.  Of the valid
    cutoffs, the most lenient is taken that rejects nearly all bad documents
    (99%) that the strictest does.
    """
    chosen = {}
    groups = counts.groupby(["stratum", "rule"])
    rules = counts["rule"].nunique()
    for key, rows in groups:
        by_level = rows.groupby("level")[["good", "bad"]].sum().reindex(range(len(CUTOFFS) + 1), fill_value=0)
        # A document that exceeds k cutoffs exceeds the k strictest.
        above = by_level[::-1].cumsum()[::-1]
        valid = []
        for i in range(len(CUTOFFS)):
            good, bad = above.loc[len(CUTOFFS) - i, ["good", "bad"]]
            if at_most(int(good), int(by_level["good"].sum()), risk / rules) > doubt / len(groups):
                break
            valid.append((int(bad), CUTOFFS[i]))
        if valid and valid[-1][0]:
            chosen[key] = next(cutoff for bad, cutoff in valid if bad >= 0.99 * valid[-1][0])
    return chosen


def _failed() -> Column:
    """The fixed limits: too few words, or too many of them repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def named_stratum(stratum: str) -> Column:
    """The values of a column, prefixed so that null has a name of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{stratum}`").cast("string")), F.lit(""))


def learn_cutoffs(counted: DataFrame, labels: DataFrame, risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """(stratum, limits): the proven cutoff of each rule, null where there is none.

    ``counted`` has ``doc_id``, ``stratum`` and the counts of each text; labels
    without a value are ignored.  Only strata with a proven cutoff have a row,
    and each of these has over a thousand labels.
    """
    shares = _shares()
    levels = [F.struct(F.lit(rule).alias("rule"), sum((share > c).cast("int") for c in CUTOFFS).alias("level"))
              for rule, share in shares.items()]
    counts = (counted.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").where(~_failed())
              .select("stratum", "quality", F.inline(F.array(*levels))).groupBy("stratum", "rule", "level")
              .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))).toPandas()
    cutoffs = select_cutoffs(counts, risk, doubt)
    return counted.sparkSession.createDataFrame(
        [(of, [cutoffs.get((of, rule)) for rule in shares]) for of in sorted({of for of, _ in cutoffs})],
        "stratum string, limits array<double>")


def judge(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names) and ``kept`` to rows with a stratum and counts."""
    broken = F.filter(F.array(*[F.when(share > F.col("limits")[i], F.lit(rule))
                                for i, (rule, share) in enumerate(_shares().items())]), lambda rule: rule.isNotNull())
    return (counted.join(F.broadcast(cutoffs), "stratum", "left").withColumn("base_failed", _failed())
            .withColumn("failed_rules", F.coalesce(broken, F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("limits"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, stratum, counts of the text, base_failed, failed_rules, kept) for each document.

    ``docs`` has ``doc_id``, ``text`` and the column ``stratum``; ``labels``
    has ``doc_id`` and ``quality`` (1 good, 0 bad).  ``base_failed`` marks
    texts of fewer than 20 words, and those with over 30% of their words in
    repeated windows.  ``failed_rules`` names the calibrated rules that the text
    breaks, and ``kept`` is true if it breaks none and passes the base.  Null
    texts have no words and fail; a null stratum is a stratum of its own.
    """
    counted = stored(measure(docs.select("doc_id", "text", named_stratum(stratum).alias("stratum")), "doc_id", "stratum"),
                     "measures")
    return judge(counted, learn_cutoffs(counted, labels))
