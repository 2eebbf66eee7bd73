"""URL filtering by host reputation, using empirical Bayes shrinkage.

Each host's bad-page rate has a beta prior centred on its registered domain's rate. Likewise,
domains are shrunk toward their suffix's rate, and suffixes toward the global rate. Prior strength
is estimated from the variance between siblings. A page is blocked only if the lower credible bound
of its host's rate exceeds the threshold, so a few bad pages do not block a host, while a new host
under a bad domain is blocked immediately. The implementation uses only DataFrame functions.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.reuse import bind, with_pushdown_barrier
from tagtide.llm.rows import unwrap_rows, wrap_rows
from tagtide.llm.urls import (
    COMPOUND_SUFFIXES,
    UrlRule,
    normalize_host,
    match_longest_rule,
    extract_host,
    extract_path,
    extract_suffix_and_domain,
)
from tagtide.operators.skew import (
    find_hot_keys_from_counts,
    skip_skew_detection_if_small,
    salted_join,
)
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    drop_materialized,
)

LEVELS = ["suffix", "domain", "site"]
# Prior strength as a pseudo-count of pages. The default applies when no siblings can be compared.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

_MARKUP = r"(?is)<(script|style|title|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"


def is_junk_page(
    html: Column, min_words: int = 50, max_symbols_per_word: float = 0.1
) -> Column:
    """Label a page as junk if its visible text has too few words or too many symbols per word.

    Returns null for null content.
    """

    def is_junk(visible_text: Column) -> Column:
        n_symbols = F.regexp_count(visible_text, F.lit("[#*$%|]"))
        required_words = F.greatest(F.lit(min_words), n_symbols / max_symbols_per_word)
        return F.regexp_count(visible_text, F.lit(r"\S+")) < required_words

    return bind(F.regexp_replace(html, _MARKUP, " "), is_junk)


def compute_host_reputation(
    pages_df: DataFrame,
    is_bad: Column,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute ``pages``, ``bad_rate`` and ``lower_bound`` per ``site`` (normalized ``url`` host).

    ``is_bad`` is the page's label, or null if it is unlabelled. Hosts without labels fall back to
    their domain's prior.
    """
    labels_df = pages_df.select(
        normalize_host(extract_host(F.col("url"))).alias("site"),
        with_pushdown_barrier(is_bad.cast("int")).alias("bad"),
    )
    suffix, domain = extract_suffix_and_domain(F.col("site"), compound_suffixes)
    counts_df = labels_df.groupBy("site").agg(
        F.count("*").alias("pages"),
        F.count("bad").cast("double").alias("labelled"),
        F.count_if(F.col("bad") == 1).cast("double").alias("bad"),
    )
    sites_df, n_sites = materialize_with_count(
        counts_df.withColumns({"suffix": suffix, "domain": domain})
    )

    levels, nodes_df = [], sites_df
    for depth in reversed(range(len(LEVELS))):
        strength = _estimate_prior_strength(nodes_df, LEVELS[:depth])
        levels.append((nodes_df, strength))
        nodes_df = materialize(_pool_by_parent(nodes_df, LEVELS[:depth], strength))
    global_counts = nodes_df.first()

    rates_df = None
    for depth, (level_df, strength) in enumerate(reversed(levels)):
        if rates_df is None:
            prior = ((global_counts.bad or 0) + 0.5) / (
                (global_counts.labelled or 0) + 1
            )
            level_df = level_df.withColumn("prior", F.lit(prior))
        else:
            priors_df = rates_df.select(
                *LEVELS[:depth], F.col("bad_rate").alias("prior")
            )
            level_df = salted_join(
                level_df,
                priors_df,
                LEVELS[:depth],
                hot=skip_skew_detection_if_small(n_sites),
            )
        posterior_strength = F.col("labelled") + strength
        bad_rate = (F.col("bad") + F.col("prior") * strength) / posterior_strength
        rates_df = level_df.withColumns(
            {"bad_rate": bad_rate, "evidence": posterior_strength}
        )

    alpha = F.col("bad_rate") * F.col("evidence")
    lower_bound = beta_lower_bound(alpha, F.col("evidence") - alpha, confidence)
    reputation_df = materialize(
        rates_df.select("site", "pages", "bad_rate", lower_bound.alias("lower_bound"))
    )
    drop_materialized(nodes_df, *(level_df for level_df, _ in levels))
    return reputation_df


def classify_urls(
    pages_df: DataFrame,
    reputation_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound`` per ``url``.

    The longest matching rule determines the verdict. If none matches, the verdict is ``block`` when
    the host's lower bound exceeds ``max_bad_rate``, and ``allow`` otherwise or when the host is
    missing from ``reputation_df``. Null URLs and URLs without ``://`` map to the empty host.
    Duplicate rows are preserved.
    """
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    wrapped_df = wrap_rows(pages_df, host=host, path=path).withColumn(
        "site", normalize_host(F.col("host"))
    )
    hot_keys = find_hot_keys_from_counts(reputation_df, ["site"], "pages")
    rule = match_longest_rule(F.col("host"), F.col("path"), rules)
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    classified_df = salted_join(
        wrapped_df, reputation_df, ["site"], "left", hot_keys
    ).withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], reputation_verdict),
        }
    )
    return unwrap_rows(
        classified_df, "host", "path", "rule", "verdict", "bad_rate", "lower_bound"
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a Beta(alpha, beta) variable exceeds with probability ``confidence``.

    Uses Paulson's approximation, which treats the cube root of a gamma variable as normal. It
    requires parameters of at least 0.5, so smaller values are clamped to 0.5.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha = F.greatest(alpha, F.lit(0.5))
    beta = F.greatest(beta, F.lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    numerator = F.greatest((1 - a) ** 2 - z * z * a, F.lit(0.0))
    root = numerator / (
        (1 - a) * (1 - b) + z * F.sqrt(b * numerator + a * (1 - b) ** 2)
    )
    return 1 - beta / (alpha * root**3 + beta)


def _estimate_prior_strength(nodes_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate prior strength by the method of moments; sibling overdispersion lowers it."""
    n, n_bad = F.col("labelled"), F.col("bad")
    rate = F.try_divide(F.sum(n_bad), F.sum(n))
    dof = F.count("*") - 1
    variance = rate * (1 - rate)
    sum_squares = F.sum(n_bad * n_bad / n) - rate * F.sum(n_bad)
    max_sum_squares = variance * (F.sum(n) - F.try_divide(F.sum(n * n), F.sum(n)))
    dispersion_df = (
        nodes_df.filter(n > 0)
        .groupBy(*parent_keys)
        .agg(
            (sum_squares - variance * dof).alias("excess"),
            (max_sum_squares - variance * dof).alias("room"),
        )
    )
    excess, max_excess = dispersion_df.agg(F.sum("excess"), F.sum("room")).first()
    if max_excess is None or max_excess < 1e-6:
        return DEFAULT_STRENGTH
    correlation = max(excess / max_excess, 1 / (MAX_STRENGTH + 1))
    return max(1 / correlation - 1, MIN_STRENGTH)


def _pool_by_parent(
    nodes_df: DataFrame, parent_keys: Sequence[str], strength: float
) -> DataFrame:
    """Aggregate weighted label counts by parent. Each node's effective sample size is at most
    ``strength + 1`` pages, so a single large host cannot dominate its domain's estimate.
    """
    weight = (strength + 1) / (F.col("labelled") + strength)
    weighted_sums = [
        F.sum(F.col(name) * weight).alias(name) for name in ("labelled", "bad")
    ]
    return nodes_df.groupBy(*parent_keys).agg(*weighted_sums)
