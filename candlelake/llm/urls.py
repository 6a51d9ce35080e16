"""URL classification by explicit rules, falling back to gradient-boosted trees if none matches.

The model uses only features of the URL string: lengths, depth, digits, entropy, query parameters,
and the block rates of its domain suffix and file suffix among the labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    log1p,
    log2,
    lower,
    max_by,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from candlelake.functions.barriers import allow_skew_join
from candlelake.session import broadcast_if_small, materialize

# Pseudo-count that smooths each suffix's block rate towards the overall rate.
PRIOR_URLS = 20

VERDICTS = ("allow", "block")


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lower-cased. The result is empty if there is no host.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without a host."""
    return _extract_url_part(url, 2)


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and its suffix statistics. ``trees`` is None unless both classes occur."""

    trees: GBTClassificationModel | None
    suffixes: Mapping[str, DataFrame]
    block_share: float

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add a ``features`` vector computed from ``url``."""
        url, joined = col("url"), rows
        features = _lexical_features(url)
        for name, suffix in _extract_suffixes(url).items():
            joined = joined.withColumn(name, suffix).join(
                self.suffixes[name], name, "left"
            )
            url_count, blocked_count = (
                nvl(f"{name}_{stat}", lit(0)) for stat in ("urls", "blocked")
            )
            features.append(
                (blocked_count + PRIOR_URLS * self.block_share)
                / (url_count + PRIOR_URLS)
            )
            features.append(log1p(url_count))
        vector = array_to_vector(
            array(*(feature.cast("double") for feature in features))
        )
        return joined.select(*rows.columns, vector.alias("features"))

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add the predicted ``block_probability`` for each ``url``."""
        if self.trees is None:
            return rows.withColumn("block_probability", lit(self.block_share))
        probability = vector_to_array(col("probability"))[1].alias("block_probability")
        return self.trees.transform(self.with_features(rows)).select(
            *rows.columns, probability
        )


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit a model on the ``url`` and ``is_blocked`` columns, ignoring unlabelled rows.

    Suffix statistics use all labelled rows; the trees are trained on a random sample of up to
    ``max_examples`` distinct rows. With fewer than two classes, the model always predicts the
    overall block rate.
    """
    label = col("is_blocked").cast("double").alias("label")
    examples = labelled_urls.select("url", label).dropna(subset="label")
    block_rate = examples.agg(avg("label")).first()[0] or 0.0
    if block_rate in (0.0, 1.0):
        return UrlModel(None, {}, block_rate)

    suffix_stats = {}
    for name, suffix in _extract_suffixes(col("url")).items():
        counts = count("*").alias(f"{name}_urls"), F.sum("label").alias(
            f"{name}_blocked"
        )
        suffix_stats[name] = broadcast_if_small(
            examples.groupBy(suffix.alias(name)).agg(*counts)
        )
    shuffled = examples.distinct().orderBy(xxhash64(lit(seed), "url", "label"))
    sample = shuffled.limit(max_examples)
    train_df = (
        UrlModel(None, suffix_stats, block_rate).with_features(sample).drop("url")
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, maxBins=64, seed=seed
    )
    return UrlModel(classifier.fit(materialize(train_df)), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | DataFrame,
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``.
    A rule also matches the host's subdomains. The longest matching rule takes precedence, with ties
    broken by the longer host. Unmatched URLs are blocked if their probability is at least
    ``block_threshold``.

    A mapping suits hundreds of rules and needs no shuffle. A DataFrame of ``rule`` and ``verdict``
    may be any size; rows with nulls are ignored, and conflicting verdicts resolve to ``block``.

    A null URL, or one without ``://``, has an empty host and path, so it falls back to the model.
    Every row is classified, including duplicates.
    """
    url_parts = {"host": host(col("url")), "path": path(col("url"))}
    rows = pages.select("url", struct("*").alias("row")).withColumns(url_parts)
    match_rules = (
        _match_rules_by_join if isinstance(rules, DataFrame) else _match_rules_inline
    )
    scored = model.with_probability(match_rules(rows, rules))
    model_verdict = when(
        col("block_probability") >= block_threshold, "block"
    ).otherwise("allow")
    verdict_columns = {
        "rule": col("ruling.rule"),
        "verdict": coalesce("ruling.verdict", model_verdict),
    }
    row = col("row")
    for name in ("host", "path", "rule", "block_probability", "verdict"):
        row = row.withField(name, col(name))
    return scored.withColumns(verdict_columns).select(row.alias("row")).select("row.*")


def _match_rules_inline(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest matching rule and its verdict as ``ruling``, using one column expression."""
    if not set(rules.values()) <= set(VERDICTS):
        raise ValueError("A rule's verdict must be allow or block")

    def match_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        in_domain = (col("host") == domain) | col("host").endswith(f".{domain}")
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        return when(
            in_domain & col("path").startswith(slash + path_prefix), rule_struct
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return rows.withColumn("ruling", coalesce(*map(match_rule, sorted_rules), no_match))


def _match_rules_by_join(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule and its verdict as ``ruling``, using equi-joins.

    Join keys are built by truncating a URL's path to each prefix length used by its domains' rules.
    This avoids a Cartesian product for a site with many rules and many pages.
    """
    non_null_rules = rules.select("rule", "verdict").dropna()
    if not non_null_rules.where(~col("verdict").isin(*VERDICTS)).isEmpty():
        raise ValueError("A rule's verdict must be allow or block")
    verdicts = materialize(
        non_null_rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    )
    domain = substring_index("rule", "/", 1)
    max_labels = verdicts.agg(F.max(size(split(domain, r"\.")))).first()[0] or 1
    path_lengths = collect_set(length("rule") - length(domain)).alias("lengths")
    lengths_by_domain = allow_skew_join(
        verdicts.groupBy(domain.alias("domain")).agg(path_lengths)
    )

    join_keys = ["host", "path"]
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    matches = (
        rows.select(*join_keys)
        .distinct()
        .withColumn("domain", explode(array_distinct(domains)))
        .join(lengths_by_domain, "domain")
        .select(*join_keys, "domain", explode("lengths").alias("length"))
        .withColumn("rule", concat("domain", left("path", "length")))
        .join(allow_skew_join(verdicts), "rule")
    )
    longest_match = max_by(
        struct("rule", "verdict"), array(length("rule"), length("domain"))
    )
    best_matches = matches.groupBy(*join_keys).agg(longest_match.alias("ruling"))
    return rows.join(allow_skew_join(best_matches), join_keys, "left")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(nvl(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group)


def _extract_suffixes(url: Column) -> dict[str, Column]:
    """Extract the top-level domain and file extension. Overlong values are treated as missing."""
    return {
        "domain_suffix": regexp_extract(
            host(url), r"\.([a-z][a-z0-9-]{0,62})(:\d*)?$", 1
        ),
        "file_suffix": lower(regexp_extract(path(url), r"\.(\w{1,8})$", 1)),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - length(replace(text, char)) / length(text)
        return acc - frequency * log2(frequency)

    distinct_chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(distinct_chars, lit(0.0), add_entropy_term)


def _lexical_features(url: Column) -> list[Column]:
    full_url = nvl(url, lit(""))
    url_host = host(url)
    url_path = path(url)
    query = _extract_url_part(url, 3)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    # Bind each URL part to a lambda argument so it is extracted once, not once per character.
    entropies = [transform(array(text), _entropy)[0] for text in (full_url, url_host)]
    return [
        *(length(text) for text in (full_url, url_host, url_path, query)),
        *(
            count_matches(text, r"\d") / greatest(length(text), lit(1))
            for text in (full_url, url_host)
        ),
        *entropies,
        count_matches(url_path, "[^/]+"),
        count_matches(query, "[^?&]+"),
        count_matches(url_host, "[^.]+"),
        count_matches(url_host, "-"),
        count_matches(full_url, "[%@_~]"),
    ]
