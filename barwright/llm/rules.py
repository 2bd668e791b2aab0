"""Document quality rules, with results stored as a failure bitmask.

The text is scanned once. The results table holds each document's metrics and one bit per failed rule, so applying
a new policy or running a rule ablation needs only bitwise operations on a single column.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.measures import measure
from barwright.session import store

# SQL failure condition for each rule. A rule's index is its bit position in stored results, so only append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "exclamatory": "4 * n_exclamations > n_words",
    "stuttering": "5 * n_doubled_words > n_words",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
    "digit_heavy": "100 * n_digits > 30 * word_chars",
    "unpunctuated": "n_words > 200 * (n_stops + 1)",
    "garbled": "100 * n_garbled > word_chars",
    "abusive": "n_blocked_words >= 2 AND 500 * n_blocked_words > n_words",
}

# Seed blocklist of common English insults. Use `blocklist.learn_blocklist` to extend it.
INSULTS = tuple(
    "asshole bastard bitch clown cretin dimwit disgusting dumbass idiot idiots imbecile jackass jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless".split()
)


def get_rule_bitmask(rule_names: Iterable[str]) -> int:
    """Return the combined bitmask of the given rules."""
    return sum(1 << list(RULES).index(name) for name in set(rule_names))


def fails_any(rule_names: Iterable[str]) -> Column:
    """Return a boolean column that is true where a rule results row fails any of the given rules."""
    return F.col("failure_bits").bitwiseAND(get_rule_bitmask(rule_names)) != 0


@dataclass(frozen=True)
class FilterPolicy:
    """Keeps documents that fail no ``fatal`` rule and at most ``tolerated`` of the ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        warning_count = F.bit_count(
            failure_bits.bitwiseAND(get_rule_bitmask(self.warnings))
        )
        return (failure_bits.bitwiseAND(get_rule_bitmask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


MINIMAL_POLICY = FilterPolicy("1", ("too_short", "repeated_windows"))
STANDARD_POLICY = FilterPolicy(
    "2",
    fatal=(
        *MINIMAL_POLICY.fatal,
        "symbol_heavy",
        "repeated_lines",
        "shouting",
        "stuttering",
        "garbled",
        "abusive",
    ),
    warnings=(
        "odd_word_length",
        "few_letters",
        "exclamatory",
        "one_word_dominates",
        "digit_heavy",
        "unpunctuated",
    ),
    tolerated=1,
)


def build_rule_results(
    docs: DataFrame, output_dir: str | None = None, blocklist: Sequence[str] = INSULTS
) -> DataFrame:
    """Evaluate every rule once and materialize ``doc_id``, the metrics and ``failure_bits``.

    Results are written to ``output_dir``, which must not exist yet, or by default to a temporary table that lasts for
    the lifetime of the application. Null or empty text scores zero on every metric and fails only ``too_short``.
    Input rows are not deduplicated.
    """
    bits = [
        F.when(F.expr(condition), get_rule_bitmask([name])).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    rule_results = measure(docs, blocklist).withColumn(
        "failure_bits", reduce(lambda acc, bit: acc + bit, bits)
    )
    if output_dir is None:
        return store(rule_results)
    rule_results.write.parquet(output_dir)
    return docs.sparkSession.read.schema(rule_results.schema).parquet(output_dir)


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a ``kept`` column with each document's filter decision and a ``policy`` column with the policy version."""
    return rule_results.withColumns(
        {"kept": policy.keeps(F.col("failure_bits")), "policy": F.lit(policy.version)}
    )


def compute_ablations(
    rule_results: DataFrame,
    policies: Sequence[FilterPolicy] = (MINIMAL_POLICY, STANDARD_POLICY),
) -> DataFrame:
    """Compute the impact of each rule under each policy from a single aggregation by failure bitmask.

    ``n_failed`` counts the documents that fail the rule and ``n_kept`` those the policy keeps. Removing the rule would
    recover ``n_regained`` documents with ``words_regained`` words; making it fatal would drop ``n_at_risk`` documents.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failure_bits = F.col("failure_bits")
    scenarios = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            fails_any([rule]).alias("failed"),
            policy.keeps(failure_bits).alias("kept"),
            policy.keeps(failure_bits.bitwiseAND(~get_rule_bitmask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]
    agg_exprs = {
        "n_failed": "sum(if(failed, documents, 0))",
        "n_kept": "sum(if(kept, documents, 0))",
        "n_regained": "sum(if(kept_without AND NOT kept, documents, 0))",
        "words_regained": "sum(if(kept_without AND NOT kept, words, 0))",
        "n_at_risk": "sum(if(kept AND failed, documents, 0))",
    }
    grouped = bitmask_counts.select(
        "documents", "words", F.inline(F.array(*scenarios))
    ).groupBy("policy", "rule")
    return grouped.agg(
        *(F.expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items())
    )
