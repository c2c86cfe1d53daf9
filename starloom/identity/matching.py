"""Probabilistic record linkage for accounts, based on Fellegi and Sunter (1969).

Account pairs are compared field by field. Each outcome is weighted by its rate among matches (m-probability)
relative to its rate among non-matches (u-probability). The u-probabilities are estimated from random pairs, and the
m-probabilities are learned from unlabelled candidates by expectation maximisation. Spark does all pairing and
counting; fitting needs only the pair count for each of the few hundred possible comparison patterns.

A name shared with other profiles cannot link two accounts by itself: unless the birthdate or customer number
corroborates the match, the name's weight is capped according to its frequency.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    lower,
    nullif,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starloom.functions.text import UNKNOWN
from starloom.identity.candidates import generate_candidate_pairs, deduplicate_profiles
from starloom.identity.rules import get_customer_numbers
from starloom.operators.lookup import flag_matching_keys, lookup
from starloom.operators.profiling import key_counts
from starloom.quality.suites import EARLIEST_BIRTHDATE
from starloom.session import run_concurrently
from starloom.sources.scratch import materialise, materialise_all

SAME = "same"
CLOSE = "close"
DIFFERENT = "different"
# Initial m-probabilities, used before fitting. A null outcome, caused by a missing value, has zero weight.
INITIAL_RATES = {
    "first_name": {SAME: 0.75, CLOSE: 0.2, DIFFERENT: 0.05},
    "last_name": {SAME: 0.75, CLOSE: 0.2, DIFFERENT: 0.05},
    "birthdate": {SAME: 0.9, CLOSE: 0.05, DIFFERENT: 0.05},
    "country": {SAME: 0.9, DIFFERENT: 0.1},
    "number": {SAME: 0.5, DIFFERENT: 0.5},
}
# Maximum edit distance at which two values of a field count as close.
MAX_CLOSE_EDITS = {"first_name": 2, "last_name": 2, "birthdate": 1, "country": 0}
FIT_ITERATIONS = 30
MIN_PROBABILITY = 0.5

ComparisonPattern = tuple[str | None, ...]


@dataclass(frozen=True)
class MatchModel:
    """Match weights for each field's outcomes and the prior odds of a match, all on a log2 scale."""

    weights: Mapping[str, Mapping[str, float]]
    prior: float

    def probability(self, pattern: ComparisonPattern) -> float:
        """Return the match probability for a comparison pattern."""
        match_weight = sum(
            weights[outcome]
            for weights, outcome in zip(self.weights.values(), pattern)
            if outcome
        )
        return 1 / (1 + 2 ** -(self.prior + match_weight))

    def score(self, comparisons_df: DataFrame, account_count: int) -> DataFrame:
        """Add ``match_weight`` and ``match_probability`` to compared pairs drawn from ``account_count`` accounts."""
        first_name_weight, last_name_weight, *other_weights = (
            coalesce(
                *(
                    when(col(field) == outcome, weight)
                    for outcome, weight in weights.items()
                ),
                lit(0.0),
            )
            for field, weights in self.weights.items()
        )
        max_name_weight = F.log2(try_divide(lit(account_count), "namesakes"))
        match_weight = sum(
            other_weights, least(first_name_weight + last_name_weight, max_name_weight)
        )
        probability = 1 / (1 + F.pow(lit(2.0), -self.prior - col("match_weight")))
        return comparisons_df.withColumn("match_weight", match_weight).withColumn(
            "match_probability", probability
        )


def build_account_profiles(
    customers_df: DataFrame, demographics_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return one row per silver customer with the compared fields as strings. Blanks and placeholders become null."""
    valid_df = demographics_df.filter(col("bdate") >= EARLIEST_BIRTHDATE)
    birthdates_df = valid_df.groupBy("cid").agg(
        F.max("bdate").cast("string").alias("birthdate")
    )
    countries_df = (
        locations_df.filter(col("cntry") != UNKNOWN)
        .groupBy("cid")
        .agg(F.max(lower("cntry")).alias("country"))
    )
    accounts_df = customers_df.select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("cid"),
        nullif(lower("cst_firstname"), lit("")).alias("first_name"),
        nullif(lower("cst_lastname"), lit("")).alias("last_name"),
    )
    with_birthdate_df = lookup(accounts_df, birthdates_df, "cid", few_matches=True)
    return lookup(
        with_birthdate_df, countries_df, "cid", few_matches=True, probe=accounts_df
    ).drop("cid")


def match_accounts(
    raw_df: DataFrame, profiles_df: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return probable duplicate account pairs with their per-field comparison outcomes and match scores.

    Accounts that match on every field are linked only to the one with the lowest id, not to one another.
    Use ``find_component_roots`` to group the pairs into clusters.
    """
    named_df = profiles_df.withColumn(
        "name", concat("first_name", lit(" "), "last_name")
    )
    named_df, numbers_df = materialise_all(named_df, get_customer_numbers(raw_df))
    deduped_df = materialise(deduplicate_profiles(named_df))
    account_count = named_df.count()
    with_counts_df = lookup(
        named_df,
        materialise(key_counts(deduped_df, ["name"], "bearers")),
        "name",
        few_matches=True,
    )
    accounts_df = materialise(
        flag_matching_keys(
            with_counts_df,
            numbers_df.select("customer_id").distinct(),
            "has_number",
            probe=named_df,
        )
    )

    candidates_df, random_counts = run_concurrently(
        profiles_df.sparkSession,
        [
            lambda: materialise(
                _compare_pairs(
                    materialise(
                        generate_candidate_pairs(named_df, deduped_df, numbers_df)
                    ),
                    accounts_df,
                    numbers_df,
                )
            ),
            lambda: _count_patterns(
                _compare_pairs(
                    materialise(_sample_random_pairs(named_df, account_count)),
                    accounts_df,
                    numbers_df,
                )
            ),
        ],
    )
    model = fit_model(
        _count_patterns(candidates_df.filter("namesakes = 0")),
        random_counts,
        account_count * (account_count - 1) // 2,
    )
    return model.score(candidates_df, account_count).filter(
        col("match_probability") >= min_probability
    )


def fit_model(
    candidate_counts: Mapping[ComparisonPattern, int],
    random_counts: Mapping[ComparisonPattern, int],
    total_pairs: int,
) -> MatchModel:
    """Fit match weights by expectation maximisation from the pattern counts of candidate and random pairs."""
    u_probs = _estimate_outcome_rates(random_counts)

    def build_model(
        m_probs: Mapping[str, Mapping[str, float]], match_count: float
    ) -> MatchModel:
        weights = {
            field: {
                outcome: log2(m_prob / u_probs[field][outcome])
                for outcome, m_prob in outcomes.items()
            }
            for field, outcomes in m_probs.items()
        }
        return MatchModel(weights, log2((match_count + 1) / (total_pairs + 1)))

    model = build_model(INITIAL_RATES, sum(candidate_counts.values()) / 2)
    for _ in range(FIT_ITERATIONS):
        expected_matches = {
            pattern: count * model.probability(pattern)
            for pattern, count in candidate_counts.items()
        }
        model = build_model(
            _estimate_outcome_rates(expected_matches), sum(expected_matches.values())
        )
    return model


def _estimate_outcome_rates(
    pattern_counts: Mapping[ComparisonPattern, float],
) -> dict[str, dict[str, float]]:
    """Estimate each field's outcome rates, smoothing with the initial rates as one extra pair so none is 0."""
    rates = {}
    for position, (field, initial_rates) in enumerate(INITIAL_RATES.items()):
        counts = Counter(initial_rates)
        for pattern, pair_count in pattern_counts.items():
            counts[pattern[position]] += pair_count
        rates[field] = {
            outcome: counts[outcome] / (counts.total() - counts[None])
            for outcome in initial_rates
        }
    return rates


def _sample_random_pairs(profiles_df: DataFrame, account_count: int) -> DataFrame:
    """Pair each account with the previous one in hash order, within window partitions of about 100 rows."""
    id_hash = xxhash64("customer_id")
    previous_id = lag("customer_id").over(
        Window.partitionBy(id_hash % (account_count // 200 + 1)).orderBy(id_hash)
    )
    return profiles_df.select("customer_id", previous_id).toDF("low", "high").dropna()


def _compare_pairs(
    pairs_df: DataFrame, accounts_df: DataFrame, numbers_df: DataFrame
) -> DataFrame:
    """Compare materialised pairs field by field, and count competing same-name profiles as ``namesakes``."""
    low_numbers_df = pairs_df.join(numbers_df.toDF("low", "number"), "low")
    number_matches_df = (
        low_numbers_df.join(numbers_df.toDF("high", "number"), ["high", "number"])
        .select("low", "high")
        .distinct()
    )
    joined_df = pairs_df.join(
        number_matches_df.withColumn("shares_number", lit(True)),
        ["low", "high"],
        "left",
    )
    for side in ("low", "high"):
        profiles_df = accounts_df.select(
            col("customer_id").alias(side), struct("*").alias(f"{side}_profile")
        )
        joined_df = lookup(
            joined_df, profiles_df, side, few_matches=True, probe=pairs_df
        )

    low = col("low_profile")
    high = col("high_profile")
    same_name_count = greatest(low["bearers"], high["bearers"]) - when(
        low["name"] == high["name"], 2
    ).otherwise(1)
    is_corroborated = col("shares_number") | _compare_field(
        "birthdate", MAX_CLOSE_EDITS["birthdate"]
    ).isin(SAME, CLOSE)
    return joined_df.select(
        col("low").alias("customer_id_a"),
        col("high").alias("customer_id_b"),
        *(
            _compare_field(field, max_edits).alias(field)
            for field, max_edits in MAX_CLOSE_EDITS.items()
        ),
        when(col("shares_number"), SAME)
        .when(low["has_number"] & high["has_number"], DIFFERENT)
        .alias("number"),
        when(is_corroborated, 0)
        .otherwise(greatest(same_name_count, lit(0)))
        .alias("namesakes"),
    )


def _compare_field(field: str, max_edits: int) -> Column:
    edit_distance = levenshtein(
        f"low_profile.{field}", f"high_profile.{field}", max_edits
    )
    return (
        when(edit_distance == 0, SAME)
        .when(edit_distance > 0, CLOSE)
        .when(edit_distance < 0, DIFFERENT)
    )


def _count_patterns(comparisons_df: DataFrame) -> dict[ComparisonPattern, int]:
    return {
        tuple(pattern): count
        for *pattern, count in comparisons_df.groupBy(*INITIAL_RATES).count().collect()
    }
