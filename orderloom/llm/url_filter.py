"""Rule-based URL filtering that falls back to the likelihood ratio of two character language models.

One model is trained on the URLs that the rules allow, the other on those they block. Each is a variable-order
Markov model with Witten-Bell smoothing: a context is weighted by its observed counts, and the remaining weight
goes to the next lower order. Everything runs in built-in Spark expressions, and the models are DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.skew import counted_lookup_join
from orderloom.workspace import checkpoint_reliably

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# One in this many distinct rule-labelled URLs is held out from training for calibration.
CALIBRATION_FOLDS = 5

# Alphabet size of the uniform base distribution, used when there is no context or training data.
_ALPHABET_SIZE = 256
_START, _END = "\x02", "\x03"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"A verdict must be {ALLOW} or {BLOCK}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 5, min_log_odds: float = 0.0
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``log_odds`` and ``verdict`` for each row's ``url``.

    The longest matching rule takes precedence, and block rules win ties. ``log_ratio`` is the mean
    log-likelihood difference per character of host and path, using n-grams of up to ``order`` characters.
    ``log_odds`` is that ratio calibrated on held-out URLs. A URL that matches no rule is allowed if its log odds
    are at least ``min_log_odds``. The log odds are 0 unless the rules label at least one URL of each class.

    A null URL or one without ``://`` gets an empty host and path and is classified as usual. URLs are
    deduplicated for training and are not truncated. Empty input gives empty output. Other columns are
    preserved, except that an output column replaces an input column of the same name.
    """
    if order < 1:
        raise ValueError("order must be positive.")
    url = F.coalesce("url", F.lit(""))
    parsed = pages.drop(
        "host", "path", "rule", "log_ratio", "log_odds", "verdict"
    ).select(
        F.struct("*").alias("page"),
        F.translate(
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    parsed = parsed.withColumns(
        {
            "ruling": _match_rule(rules),
            "digest": F.unhex(F.sha2(F.concat("host", "path"), 224)),
        }
    )
    is_held_out = F.pmod(F.xxhash64("digest"), F.lit(CALIBRATION_FOLDS)) == 0
    addresses = parsed.select(
        "digest",
        F.concat("host", "path").alias("address"),
        "ruling.verdict",
        is_held_out.alias("held_out"),
    )
    scores = checkpoint_reliably(
        _compute_log_ratios(checkpoint_reliably(addresses.distinct()), order)
    )
    scores = scores.select(
        "digest", "log_ratio", _calibrate_log_odds(scores).alias("log_odds")
    )

    model_verdict = F.when(F.col("log_odds") >= min_log_odds, ALLOW).otherwise(BLOCK)
    return counted_lookup_join(parsed, scores, ["digest"]).select(
        "page.*",
        "host",
        "path",
        "ruling.rule",
        "log_ratio",
        "log_odds",
        F.coalesce("ruling.verdict", model_verdict).alias("verdict"),
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in by_precedence
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _compute_log_ratios(addresses: DataFrame, order: int) -> DataFrame:
    """Train both models and compute ``log_ratio`` for each distinct address."""
    padded = F.concat(F.lit(_START * (order - 1)), "address", F.lit(_END))
    ngram_array = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."))
    ngrams = addresses.select(
        "digest", "verdict", "held_out", F.explode(ngram_array).alias("gram")
    )
    # N-grams absent from the training data get zero counts, so the table covers every n-gram to be scored.
    counts = ngrams.groupBy("gram").agg(
        *(
            F.count_if((F.col("verdict") == verdict) & ~F.col("held_out")).alias(
                verdict
            )
            for verdict in VERDICTS
        )
    )
    model = compute_ngram_probabilities(counts, order)
    weights = checkpoint_reliably(
        model.select("gram", F.log(F.col(ALLOW) / F.col(BLOCK)).alias("weight"))
    )
    # Sum in fixed point (units of 1e-9) so the score does not depend on summation order.
    mean = F.sum(F.floor(F.col("weight") * 1e9)) / 1e9 / F.count("*")
    scored = counted_lookup_join(ngrams, weights, ["gram"])
    return scored.groupBy("digest", "verdict", "held_out").agg(mean.alias("log_ratio"))


def compute_ngram_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Convert each model's ``gram`` counts to smoothed probabilities of the last character given its context.

    Each window partition and join key has at most one row per character, which bounds skew.
    """
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(1, order + 1))
    )
    counts = counts.withColumn("gram", F.explode(suffixes))
    counts = counts.groupBy("gram").agg(
        *(F.sum(model).alias(model) for model in VERDICTS)
    )

    context_window = Window.partitionBy(F.left("gram", F.length("gram") - 1))
    ngram_stats = checkpoint_reliably(
        counts.select(
            "gram",
            *(
                F.struct(
                    F.col(model).alias("hits"),
                    F.sum(model).over(context_window).alias("total"),
                    F.count_if(F.col(model) > 0).over(context_window).alias("kinds"),
                ).alias(f"{model}_evidence")
                for model in VERDICTS
            ),
        )
    )

    def smooth_probability(model: str) -> Column:
        stats = F.col(f"{model}_evidence")
        backoff_prob = F.col(model)
        return F.coalesce(
            F.try_divide(
                stats.hits + stats.kinds * backoff_prob, stats.total + stats.kinds
            ),
            backoff_prob,
        ).alias(model)

    uniform = {model: F.lit(1 / _ALPHABET_SIZE) for model in VERDICTS}
    probabilities = (
        ngram_stats.filter(F.length("gram") == 1)
        .withColumns(uniform)
        .select("gram", *map(smooth_probability, VERDICTS))
    )
    for length in range(2, order + 1):
        higher_order = ngram_stats.filter(F.length("gram") == length).withColumn(
            "suffix", F.right("gram", F.lit(length - 1))
        )
        with_backoff = higher_order.join(
            probabilities.withColumnRenamed("gram", "suffix"), "suffix"
        )
        probabilities = with_backoff.select("gram", *map(smooth_probability, VERDICTS))
    return probabilities


def _calibrate_log_odds(scores: DataFrame) -> Column:
    """Return the log odds of allow, using equal-variance Gaussians fitted to each class's held-out log ratios.

    Falls back to the raw log ratio if the held-out URLs are too few to separate the classes.
    """
    ratio = F.col("log_ratio")
    held_out_ratio = F.when(F.col("held_out"), ratio)
    stats = scores.groupBy("verdict").agg(
        F.avg(held_out_ratio).alias("mean"),
        F.var_samp(held_out_ratio).alias("variance"),
    )
    stats_by_verdict = {row.verdict: row for row in stats.collect() if row.verdict}
    if len(stats_by_verdict) < len(VERDICTS):
        return F.lit(0.0)
    allowed = stats_by_verdict[ALLOW]
    blocked = stats_by_verdict[BLOCK]
    if not allowed.variance or not blocked.variance or allowed.mean <= blocked.mean:
        return ratio
    slope = 2 * (allowed.mean - blocked.mean) / (allowed.variance + blocked.variance)
    return slope * (ratio - (allowed.mean + blocked.mean) / 2)
