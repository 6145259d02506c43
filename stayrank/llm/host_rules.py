"""Document quality rules based on text statistics and per-host failure rates.

The raw failure rate is noisy for hosts with few documents. Each rate is therefore smoothed towards a beta prior
fitted across all hosts (empirical Bayes shrinkage), and host verdicts use only the smoothed rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.operators.skew import broadcast_if_small
from stayrank.sources.scratch import materialize

TRUSTED = "trusted"
SUSPECT = "suspect"
BLOCKED = "blocked"

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document statistics and for the smoothed fraction of a host's documents failing any rule."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.25
    max_dup_lines_per_word: float = 0.05
    word_length: tuple[float, float] = (2.0, 20.0)
    suspect_rate: float = 0.35
    blocked_rate: float = 0.7

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions that reject a document regardless of its host."""
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * F.col("n_words"),
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions, keyed by rule name.

        Valid content such as code or tables can fail the non-base rules, so their enforcement depends on the host.
        """
        n_words, (min_length, max_length) = F.col("n_words"), self.word_length
        return self.base_failures() | {
            "many_symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_dup_lines_per_word * n_words,
            "odd_word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


DEFAULT_RULES = QualityRules()


def apply_host_rules(
    doc_stats: DataFrame, host_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``failed_rules``, ``base_failed``, ``host_rate``, ``host_verdict`` and ``kept`` to each document.

    A document is rejected if it fails a base rule, its host is blocked, or its host is suspect and it fails any rule.
    ``doc_stats`` comes from ``add_text_statistics`` and is materialized once, so drop unneeded wide columns first.

    Null and empty texts fail as too short. Documents with a null host get no rate or verdict, and only the base rules
    apply. Duplicate rows are counted and preserved, and a value exactly at a threshold passes. Existing columns with
    the output names are replaced. Empty input produces empty output.
    """
    flags = {
        "failed_rules": _failed_rule_names(rules.failures()),
        "base_failed": F.size(_failed_rule_names(rules.base_failures())) > 0,
    }
    docs = materialize(doc_stats.drop("host_rate", "host_verdict").withColumns(flags))
    hosts = materialize(
        compute_host_failure_rates(docs, host_col, rules).select(
            "host", "host_rate", "host_verdict"
        )
    )
    # Both sides are materialized, so Spark can split skewed partitions when the host table is too large to broadcast.
    joined = docs.join(
        broadcast_if_small(hosts), docs[host_col] == hosts["host"], "left"
    ).drop(hosts["host"])
    verdict = F.col("host_verdict")
    passes_host_check = (
        F.when(verdict == BLOCKED, False)
        .when(verdict == SUSPECT, F.size("failed_rules") == 0)
        .otherwise(True)
    )
    return joined.withColumn("kept", ~F.col("base_failed") & passes_host_check)


def compute_host_failure_rates(
    doc_stats: DataFrame, host_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per host with its document count, total and per-rule failures, smoothed rate and verdict."""
    rule_counts = [
        F.count_if(condition).alias(f"n_{name}")
        for name, condition in rules.failures().items()
    ]
    n_failed = F.count_if(F.size(_failed_rule_names(rules.failures())) > 0).alias(
        "n_failed"
    )
    by_host = doc_stats.filter(F.col(host_col).isNotNull()).groupBy(
        F.col(host_col).alias("host")
    )
    hosts = materialize(
        by_host.agg(F.count("*").alias("n_docs"), n_failed, *rule_counts)
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    verdict = (
        F.when(rate > rules.blocked_rate, BLOCKED)
        .when(rate > rules.suspect_rate, SUSPECT)
        .otherwise(TRUSTED)
    )
    return hosts.withColumns({"host_rate": rate, "host_verdict": verdict})


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on host failure rates from ``n_failed`` and ``n_docs``, and return ``(alpha, beta)``.

    Uses the beta-binomial method of moments with equal weights (Kleinman, 1973), so that a very large host does not
    dominate the prior. Falls back to a uniform prior when there are fewer than two hosts.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_n = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    if variance is None:
        return 1.0, 1.0
    bernoulli_var = mean * (1 - mean)
    between_host_var = variance - bernoulli_var * mean_inverse_n
    min_strength, max_strength = PRIOR_STRENGTH
    strength = (
        bernoulli_var * (1 - mean_inverse_n) / between_host_var - 1
        if between_host_var > 0
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _failed_rule_names(rules: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
