"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule is a ratio from 0 to 1 that is high for low-quality text. One third of the labelled documents is used to
propose a cutoff per rule. Calibration steps then interpolate from cutoffs that reject nothing to the proposed ones.
In each stratum, the steps are tested in order on the other two thirds (the holdout) for as long as an exact binomial
test shows that the combined rules reject at most `max_false_rejection` of good documents. Fixed-sequence testing
needs no multiplicity correction; across strata, a Bonferroni correction applies. With probability `confidence`, the
bound therefore holds for all passing steps in all strata simultaneously, provided that the holdout documents are
independent samples. Each stratum uses the passing step that best separates its good and bad documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from orderloom.llm.arrays import dense_ids, offsets_to_parent_indices, segment_sums
from orderloom.llm.sampling import uniform_hash
from orderloom.llm.text import (
    Words,
    to_code_points,
    encode_words,
    split_words,
    make_text_udf,
)
from orderloom.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
)

# Each rule is a ratio of two counts: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Number of steps in both the cutoff search grid and the calibration sequence.
CALIBRATION_STEPS = 200

# Cost of rejecting a good document relative to keeping a bad one, used to choose among the passing steps.
FALSE_REJECTION_WEIGHT = 5


def compute_text_stats(text: Column | str) -> Column:
    """Return a struct of the `COUNTS` for the full text. All counts are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. `n_dup_lines` counts
    duplicates of earlier lines, and `n_repeat_words` counts the words in trigrams that occur more than once.
    """
    return make_text_udf(
        measure_texts, f"struct<{', '.join(f'{name}: long' for name in COUNTS)}>"
    )(text)


def measure_texts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    code_points, offsets = to_code_points(words.distinct)
    alphabet = np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint32).view(
        "U1"
    )
    symbols, capitals, letters = (
        segment_sums(char_mask.take(code_points), offsets)
        for char_mask in (
            np.isin(alphabet, list(SYMBOLS)),
            np.char.isupper(alphabet),
            np.char.isalpha(alphabet),
        )
    )
    per_word = {
        "word_chars": np.diff(offsets),
        "n_symbols": symbols,
        "n_capitals": capitals,
        "n_letterless_words": letters == 0,
    }
    counts = {
        name: segment_sums(values.take(words.codes), words.offsets)
        for name, values in per_word.items()
    }
    counts |= {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words),
        **_count_lines(texts),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_indices = words.owners
    codes = words.codes
    vocab_size = len(words.distinct)
    trigrams = doc_indices[:-2]
    for next_codes in (codes[:-2], codes[1:-1], codes[2:]):
        if int(trigrams.max(initial=0)) >= (1 << 62) // max(vocab_size, 1):
            trigrams = dense_ids(trigrams)
        trigrams = trigrams * vocab_size + next_codes
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    sorted_keys = np.sort(trigrams[starts])
    is_repeated = pc.is_in(
        pa.array(trigrams[starts]),
        pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]),
    )
    covered = np.zeros(len(codes), bool)
    covered[starts[is_repeated.to_numpy(zero_copy_only=False), None] + np.arange(3)] = (
        True
    )
    return segment_sums(covered, words.offsets)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = encode_words(line_lists.values, line_lists.offsets.to_numpy())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    )[lines.codes]
    doc_indices = offsets_to_parent_indices(lines.offsets)[has_word]
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(doc_indices << 32 | lines.codes[has_word]) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def fails_base_rules() -> Column:
    """Return whether the counts show a text to be too short or too repetitive. These two rules need no labels."""
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )


def rule_value(rule: str) -> Column:
    return zeroifnull(try_divide(*RULES[rule]))


@dataclass(frozen=True)
class QualityCutoffs:
    """The `proposed` cutoff for each rule and the calibration result for each stratum.

    `strata` has the columns `stratum`, `rung` (the selected step, from 0 to `CALIBRATION_STEPS`), `good` (the number
    of good holdout documents), `rejected` (how many of those the step rejects) and `upper_bound` (the exact bound on
    that rate). The row with a null stratum pools all strata, null included, with too few labels to calibrate alone.
    """

    proposed: Mapping[str, float]
    strata: DataFrame

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add or replace `base_failed`, `failed_rules` and `kept`. Requires the `COUNTS` and `stratum` columns."""
        pooled_row = self.strata.filter(col("stratum").isNull()).first()
        df = stats_df.select(
            struct("*").alias("row"), col("stratum").cast("string"), *COUNTS
        )
        df = df.join(self.strata.select("stratum", "rung"), "stratum", "left")
        step = coalesce("rung", lit(pooled_row.rung if pooled_row else 0))
        failed = {
            rule: _first_rejecting_step(rule, cutoff) <= step
            for rule, cutoff in self.proposed.items()
        }
        result_columns = {
            "base_failed": fails_base_rules(),
            "kept": ~reduce(or_, failed.values(), fails_base_rules()),
            "failed_rules": concat_ws(
                ",", *(when(condition, rule) for rule, condition in failed.items())
            ),
        }
        passthrough_columns = (
            col("row")[name].alias(name)
            for name in stats_df.drop(*result_columns).columns
        )
        return df.select(
            *passthrough_columns,
            *(column.alias(name) for name, column in result_columns.items()),
        )


def _first_rejecting_step(rule: str, proposed: float) -> Column:
    """Return the first step that rejects the rule's value, or CALIBRATION_STEPS + 1 if none does.

    The cutoff at step r is 1 - (1 - proposed) * r / CALIBRATION_STEPS.
    """
    return least(
        floor(try_divide(CALIBRATION_STEPS * (1 - rule_value(rule)), lit(1 - proposed)))
        + 1,
        lit(CALIBRATION_STEPS + 1),
    )


def calibrate(
    labelled_df: DataFrame, max_false_rejection: float = 0.05, confidence: float = 0.95
) -> QualityCutoffs:
    """Calibrate cutoffs on all rows of `doc_id`, `stratum`, the `COUNTS` and `quality` (1 good, 0 bad).

    Rows that have a null label or id or fail the base rules are dropped, and the rest are deduplicated by id. If there
    are too few good documents to guarantee the bound, only the base rules apply. Tasks return only histograms.
    """
    valid_df = labelled_df.select(
        "doc_id",
        col("stratum").cast("string"),
        (col("quality") > 0).alias("good"),
        *COUNTS,
    )
    valid_df = valid_df.dropna(subset=["doc_id", "good"]).filter(~fails_base_rules())
    valid_df = materialize(
        valid_df.groupBy("doc_id").agg(F.max(struct("*")).alias("row")).select("row.*")
    )
    is_train = uniform_hash("doc_id") < 1 / 3
    proposed = _propose_cutoffs(valid_df.filter(is_train))

    first_step = least(
        *(_first_rejecting_step(rule, cutoff) for rule, cutoff in proposed.items())
    )
    counts = [count_if("good").alias("good"), count_if(~col("good")).alias("bad")]
    histogram_df = materialize(
        valid_df.filter(~is_train)
        .groupBy("stratum", first_step.alias("rung"))
        .agg(*counts)
    )
    sizes_df = histogram_df.groupBy("stratum").agg(F.sum("good").alias("size")).dropna()
    # Bonferroni correction: one test for the pooled strata, plus one per stratum large enough to pass on its own.
    alpha = (1 - confidence) / (
        1
        + sizes_df.filter(
            col("size") >= _min_sample_size(max_false_rejection, 1 - confidence)
        ).count()
    )
    test_stratum = when(
        col("size") >= _min_sample_size(max_false_rejection, alpha), col("stratum")
    ).alias("stratum")
    pooled = histogram_df.join(sizes_df, "stratum", "left").groupBy(
        test_stratum, "rung"
    )

    def calibrate_stratum(holdout: pa.Table) -> pa.Table:
        good, bad = (
            np.bincount(holdout["rung"], holdout[label], CALIBRATION_STEPS + 2).cumsum()
            for label in ("good", "bad")
        )
        trials, passed = int(good[-1]), 0
        while (
            passed < CALIBRATION_STEPS
            and binomial_cdf(int(good[passed + 1]), trials, max_false_rejection)
            <= alpha
        ):
            passed += 1
        best_step = max(
            range(passed, -1, -1),
            key=lambda step: bad[step] - FALSE_REJECTION_WEIGHT * good[step],
        )
        bound = (
            binomial_upper_bound(int(good[best_step]), trials, alpha)
            if best_step
            else 0.0
        )
        result = {
            "rung": [best_step],
            "good": [trials],
            "rejected": [int(good[best_step])],
            "upper_bound": [bound],
        }
        return pa.table({"stratum": holdout["stratum"][:1], **result})

    by_stratum = pooled.agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    ).groupBy("stratum")
    strata_df = by_stratum.applyInArrow(
        calibrate_stratum,
        "stratum string, rung long, good long, rejected long, upper_bound double",
    )
    return QualityCutoffs(proposed, materialize(strata_df))


def _min_sample_size(rate: float, alpha: float) -> int:
    """Return the minimum number of failure-free trials to show a failure rate below `rate` at significance `alpha`."""
    return math.ceil(math.log(alpha) / math.log1p(-rate))


def _propose_cutoffs(train_df: DataFrame) -> dict[str, float]:
    """Return, per rule, the median of the cutoffs that best separate good from bad, or 1 if none beats no filter."""
    steps = array(*(ceil(CALIBRATION_STEPS * rule_value(rule)) for rule in RULES))
    gain = F.sum(when(col("good"), -1).otherwise(1))
    histogram_df = (
        train_df.select("good", posexplode(steps).alias("rule", "step"))
        .groupBy("rule", "step")
        .agg(gain)
    )
    gains = np.zeros((len(RULES), CALIBRATION_STEPS + 1))
    for rule, step, step_gain in histogram_df.collect():
        gains[rule, :step] += step_gain
    best_steps = (
        np.flatnonzero(row == row.max()) if row.max() > 0 else [CALIBRATION_STEPS]
        for row in gains
    )
    return {
        rule: int(steps[len(steps) // 2]) / CALIBRATION_STEPS
        for rule, steps in zip(RULES, best_steps)
    }


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the exact probability P(X <= failures) for X ~ Binomial(trials, rate)."""
    k = np.arange(1, failures + 1)
    log_ratios = np.log(trials - k + 1) - np.log(k) + math.log(rate) - math.log1p(-rate)
    return float(
        np.exp(trials * math.log1p(-rate) + np.cumsum(np.append(0, log_ratios))).sum()
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= failures) equals `alpha`."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(failures, trials, mid) > alpha else (low, mid)
        )
    return high
