"""Document quality rules and host-level filtering based on document failure rates.

Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import WORD, names_where, ensure_parallelism, text_or_empty
from orderloom.operators.skew import lookup
from orderloom.workspace import materialize

# The failure condition for each rule, as a SQL predicate over the `compute_text_metrics` columns.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
DEFAULT_RULES = BASE_RULES | {
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Cap on the prior's effective sample size, in documents, even when hosts have near-identical failure rates.
_MAX_PRIOR_DOCUMENTS = 1000.0


def compute_text_metrics(documents: DataFrame, host: Column) -> DataFrame:
    """Return `doc_id`, `host` and metrics over the full text, splitting words on ASCII whitespace.

    `n_words` counts words, `word_chars` counts their code points, and `n_symbols` counts the characters
    `#*$%&|<>`. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier
    line. `n_repeat_words` counts words covered by a trigram that occurs more than once.
    """
    words, trigrams = F.col("words"), F.col("windows")

    def build_trigram(word: Column, start: Column) -> Column:
        return F.struct(
            F.xxhash64(word, words[start + 1], words[start + 2]).alias("key"),
            start.alias("start"),
        )

    def is_duplicate(trigram: Column, index: Column) -> Column:
        return (trigram["key"] == F.get(trigrams, index - 1)["key"]) | (
            trigram["key"] == F.get(trigrams, index + 1)["key"]
        )

    tokenized_df = ensure_parallelism(
        documents.select("doc_id", host.alias("host"), text_or_empty().alias("text"))
    ).select(
        "doc_id",
        "host",
        F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    # Sorting within the row makes duplicate trigrams adjacent, so words are never shuffled.
    sorted_trigrams = F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
        )
    )
    repeated_positions = F.transform(
        F.filter(trigrams, is_duplicate)["start"],
        lambda start: F.array(start, start + 1, start + 2),
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeated_positions))),
    }
    metric_cols = (metric.cast("long").alias(name) for name, metric in metrics.items())
    return tokenized_df.withColumn("windows", sorted_trigrams).select(
        "doc_id", "host", *metric_cols
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the per-host `documents` and `failures` counts and return (alpha, beta).

    Uses the method of moments for the beta-binomial distribution: the between-host variance not
    explained by sampling noise determines how strongly each host's rate is shrunk towards the mean.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_stats.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    prior_strength = _MAX_PRIOR_DOCUMENTS
    if variance and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            prior_strength = min(max(1 / correlation - 1, 1.0), prior_strength)
    return mean * prior_strength, (1 - mean) * prior_strength


def evaluate_quality_by_host(
    documents: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = DEFAULT_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's `compute_text_metrics` columns, `failed_rules`, host-level results and `kept` flag.

    `host_failure_rate` is the fraction of the host's documents that fail any rule, shrunk towards the
    mean by a beta prior fitted to all hosts so that small hosts are not rejected due to sampling noise.
    `host_rejected` is true if it exceeds `max_failure_rate`. A document is kept if it passes every rule and
    its host is not rejected. For crawled pages, use `main_text.extract_host` to get the host from a URL.

    Null text is treated as empty. Rows with a null host have a null rate and are evaluated on the rules alone.
    Duplicate rows and rows with a null ID are each counted and returned. Other columns are ignored.
    """
    metrics_df = compute_text_metrics(
        documents, F.col(host) if isinstance(host, str) else host
    )
    failed_rules = names_where({name: F.expr(rule) for name, rule in rules.items()})
    evaluated_df = materialize(metrics_df).withColumn("failed_rules", failed_rules)
    has_failed = F.size("failed_rules") > 0
    agg_exprs = F.count("*").alias("documents"), F.count_if(has_failed).alias(
        "failures"
    )
    host_stats = materialize(
        evaluated_df.dropna(subset="host").groupBy("host").agg(*agg_exprs)
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = F.round(
        (F.col("failures") + alpha) / (F.col("documents") + alpha + beta), 9
    )
    return (
        lookup(
            evaluated_df,
            host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
            ["host"],
        )
        .withColumn(
            "host_rejected",
            F.coalesce(F.col("host_failure_rate") > max_failure_rate, F.lit(False)),
        )
        .withColumn("kept", ~has_failed & ~F.col("host_rejected"))
    )
