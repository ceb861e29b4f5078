"""Document quality scoring that combines a text classifier with a per-site prior.

Sites use hierarchical beta priors: a path's rate of good documents is centered on its host's rate,
and a host's on the corpus rate. Prior strengths are estimated from all documents (empirical Bayes),
so small sites shrink toward the parent level while large sites are dominated by their own data.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName, as_column
from citytally.llm.classifier import TextClassifier, logit
from citytally.llm.tasks import stored, unique_column_name
from citytally.operators.joins import lookup_join

# Prior strength is a pseudo-count, measured in documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6
# Clamp site priors away from 0 and 1 so that a document's own evidence can still override them.
_MIN_PRIOR = 0.01


class SitePriors(NamedTuple):
    """Fitted priors: the corpus rate of good documents, both prior strengths, and per-site stats.

    `sites` has one row per `host` and `path`, with the document count (`docs`), the expected number
    of good documents (`good`), and the host's posterior mean excluding that path (`host_rate`).
    """

    corpus_rate: float
    host_strength: float
    path_strength: float
    sites: DataFrame


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercased host of a URL, or null if it cannot be parsed."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def url_section(url: ColumnOrName) -> Column:
    """Return the first directory of a URL's path, or an empty string if there is none."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _string_or_empty(column: ColumnOrName) -> Column:
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def _estimate_prior_strength(
    ss_between: float, dof: float, weight: float, variance: float
) -> float:
    """Estimate a beta prior's strength from between-group variation by the method of moments.

    `ss_between` is the between-group sum of squares, with `dof` degrees of freedom. Given an
    intraclass correlation `rho`, its expected value is `variance * (dof + rho * (weight - dof))`.
    """
    excess = ss_between - dof * variance
    if excess <= 0 or weight <= dof:
        return _MAX_STRENGTH
    return min(
        max(variance * (weight - dof) / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH
    )


def fit_site_priors(probabilities: DataFrame) -> SitePriors:
    """Fit the priors to rows of `host`, `path` and `chance`, the probability a document is good."""
    docs = F.col("docs")
    good = F.col("good")
    probability = F.col("chance")
    site_stats = probabilities.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("docs"),
        F.sum(probability).alias("good"),
        F.sum(probability**2).alias("doc_squares"),
    )
    sites = stored(site_stats, "sites")
    host_stats = sites.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("docs", "good", "doc_squares")),
        F.count("*").alias("paths"),
        F.sum(good**2 / docs).alias("path_squares"),
        (F.sum(docs) - F.sum(docs**2) / F.sum(docs)).alias("path_weight"),
    )
    totals = host_stats.agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.count("*").alias("hosts"),
        F.sum(good**2 / docs).alias("host_squares"),
        F.sum(docs**2).alias("size_squares"),
    ).first()
    if not totals.hosts:
        return SitePriors(
            0.5, _MAX_STRENGTH, _MAX_STRENGTH, sites.withColumn("host_rate", good)
        )

    corpus_rate = totals.good / totals.docs
    variance = totals.doc_squares / totals.docs - corpus_rate**2
    host_strength = _estimate_prior_strength(
        totals.host_squares - corpus_rate * totals.good,
        totals.hosts - 1,
        totals.docs - totals.size_squares / totals.docs,
        variance,
    )
    path_strength = _estimate_prior_strength(
        totals.path_squares - totals.host_squares,
        totals.paths - totals.hosts,
        totals.path_weight,
        variance * host_strength / (host_strength + 1),
    )
    host_totals = host_stats.select(
        "host", docs.alias("host_docs"), good.alias("host_good")
    )
    host_rate = (host_strength * corpus_rate + F.col("host_good") - good) / (
        host_strength + F.col("host_docs") - docs
    )
    site_rates = lookup_join(sites, host_totals, ["host"]).select(
        "host", "path", "docs", "good", host_rate.alias("host_rate")
    )
    return SitePriors(
        corpus_rate, host_strength, path_strength, stored(site_rates, "site-priors")
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    *,
    host: ColumnOrName,
    path: ColumnOrName,
    text: ColumnOrName = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Score documents, adding `evidence`, `site_prior`, the posterior `quality`, and `kept`.

    The site prior is leave-one-out, so a document's own evidence is not counted twice. `kept` is
    true if quality is at least `threshold`. A null host or path is treated as an empty string.
    A document with no words gets null evidence and quality 0, is not kept, and is excluded from
    its site's statistics. Rows are not deduplicated.

    The text column is scanned twice: once to fit the priors and once to score. It is shuffled only
    if the caller selects it and the materialized site table is too large to broadcast.
    """
    key_col, site_col, evidence_col = (
        unique_column_name(docs, name) for name in ("_key", "_site", "_ratio")
    )
    scored = docs.withColumns(
        {
            key_col: F.struct(
                _string_or_empty(host).alias("host"),
                _string_or_empty(path).alias("path"),
            ),
            evidence_col: classifier.evidence(docs.sparkSession, text),
        }
    )
    doc_prob = _sigmoid(F.col(evidence_col) + logit(classifier.base_rate))
    priors = fit_site_priors(
        scored.select(f"{key_col}.*", doc_prob.alias("chance")).dropna()
    )

    sites = priors.sites.select(
        F.struct("host", "path").alias(key_col),
        F.struct("docs", "good", "host_rate").alias(site_col),
    )
    site = F.col(site_col)
    strength = priors.path_strength
    leave_one_out = (strength * site["host_rate"] + site["good"] - doc_prob) / (
        strength + site["docs"] - 1
    )
    prior = F.coalesce(leave_one_out, F.lit(priors.corpus_rate))
    prior = F.least(F.greatest(prior, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    prior_odds = F.col("site_prior") / (1 - F.col("site_prior"))
    quality = _sigmoid(F.col("evidence") + F.log(prior_odds))
    return (
        scored.join(sites, key_col, "left")
        .withColumns({"evidence": F.col(evidence_col), "site_prior": prior})
        .withColumn("quality", F.coalesce(quality, F.lit(0.0)))
        .withColumn(
            "kept", F.col("evidence").isNotNull() & (F.col("quality") >= threshold)
        )
        .drop(key_col, site_col, evidence_col)
    )
