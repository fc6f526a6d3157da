"""Allow or block URLs by rule, falling back to boosted trees on lexical features when no rule matches.

The model is trained on rule-matched URLs and any explicitly labelled ones. One of five folds is held out. Block rates
for a URL's suffixes and first path segment are computed out-of-fold to prevent target leakage. All steps, including
training, are DataFrame operations.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.boosting import fit_boosted_trees
from tillhouse.llm.tables import read_pages
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize_and_measure

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_AFFIXES = {
    "host_suffix": ("host", r"\.([^.:]*+)(?::\d*+)?\z"),
    "path_suffix": ("path", r"\.([^./]*+)\z"),
    "first_segment": ("path", r"\A/([^/]*+)"),
}
_NUM_FOLDS = 5
_PRIOR_ROWS = 10
_NUM_BINS = 32


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Parse the text after the first ``://`` into ``host`` (ASCII-lowercased), ``path`` and ``query``."""
    parts = (
        regexp_extract(url, r"://([^/?#]*+)([^?#]*+)([^#]*+)", group)
        for group in (1, 2, 3)
    )
    host, path, query = (coalesce(part, lit("")) for part in parts)
    return {
        "host": translate(host, _UPPER, _UPPER.lower()),
        "path": path,
        "query": query,
    }


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict == BLOCK).alias("blocked"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, blocked: boolean>"))


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(translate(text, characters, ""))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits. Empty text has entropy 0."""
    length = greatest(F.length(text), lit(1))
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probs = transform(
        characters, lambda character: 1 - F.length(replace(text, character)) / length
    )
    return aggregate(probs, lit(0.0), lambda acc, p: acc - p * log2(p))


def _bucketize_count(count: Column) -> Column:
    """Map a count to one of fewer than 256 log-scale buckets. Small counts each get their own bucket."""
    return floor(8 * log2(count + 1)).cast("int")


def _bucketize_ratio(ratio: Column) -> Column:
    return floor(_NUM_BINS * coalesce(ratio, lit(0))).cast("int")


def lexical_features() -> dict[str, Column]:
    """Build bucketized integer features from a non-null ``url`` and its parsed parts."""
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    digits = "0123456789"
    return {
        "url_length": _bucketize_count(F.length(url)),
        "host_length": _bucketize_count(F.length(host)),
        "path_length": _bucketize_count(F.length(path)),
        "host_depth": _bucketize_count(_count_chars(host, ".")),
        "path_depth": _bucketize_count(_count_chars(path, "/")),
        "hyphens": _bucketize_count(_count_chars(host, "-")),
        "digit_ratio": _bucketize_ratio(
            try_divide(_count_chars(url, digits), F.length(url))
        ),
        "host_digit_ratio": _bucketize_ratio(
            try_divide(_count_chars(host, digits), F.length(host))
        ),
        "url_entropy": floor(8 * entropy(url)).cast("int"),
        "parameters": _bucketize_count(regexp_count(query, lit("[?&][^&]"))),
    }


def _with_affix_statistics(
    df: DataFrame, examples_df: DataFrame, affix: str, num_urls: int, block_rate: float
) -> DataFrame:
    """Add the inverse frequency of each row's affix across all URLs, and its smoothed out-of-fold block rate."""

    def compute_out_of_fold_rate(fold: int) -> Column:
        label = when(col("fold") != fold, col("learned"))
        return _bucketize_ratio(
            (count_if(label) + _PRIOR_ROWS * block_rate)
            / (F.count(label) + _PRIOR_ROWS)
        )

    stats_df = examples_df.groupBy(affix).agg(
        F.count("*").alias("urls"),
        _bucketize_count(num_urls / F.count("*")).alias(f"{affix}_rarity"),
        array(*map(compute_out_of_fold_rate, range(_NUM_FOLDS))).alias("rates"),
    )
    joined_df = lookup(df, stats_df, [affix], weight=col("urls"))
    return joined_df.withColumn(f"{affix}_blocked", col("rates")[col("fold")]).drop(
        "urls", "rates"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    trees: int = 10,
    depth: int = 3,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, longest matching ``rule``, ``verdict`` and ``block_score``.

    ``labels`` has ``url`` and ``blocked`` columns and is used only for training; rows with a null in either are
    ignored. URLs flagged as ``held_out`` are excluded from training.

    Block rules take precedence over allow rules of equal length. If no rule matches, a score above 0.5 blocks the URL,
    so everything is allowed when there are no labelled URLs. A URL that is null or lacks ``://`` has an empty host and
    path. URLs are never truncated. Duplicate rows are preserved and get the same verdict, ids may be null, other
    columns are ignored, and empty input produces an empty result.
    """
    urls_df = pages.select("page_id", "url", lit(None).cast("boolean").alias("given"))
    if labels is not None:
        labelled_df = labels.select(
            "url", col("blocked").cast("boolean").alias("given")
        ).dropna()
        urls_df = urls_df.unionByName(labelled_df, allowMissingColumns=True)
    lexical_cols = lexical_features()
    fold = pmod(xxhash64("url"), lit(_NUM_FOLDS)).cast("int")
    affixes = {
        name: lower(regexp_extract(part, pattern, 1))
        for name, (part, pattern) in _AFFIXES.items()
    }
    parsed_df = urls_df.fillna("", "url").withColumns(parse_url_parts(col("url")))
    annotated_df = parsed_df.withColumns(
        {"fit": _match_longest_rule(rules), "fold": fold, **lexical_cols, **affixes}
    )
    train_label = when(col("fold") > 0, coalesce("given", "fit.blocked")).alias(
        "learned"
    )
    examples_df, metrics = materialize_and_measure(
        annotated_df.select(
            "page_id",
            "host",
            "path",
            "fit.*",
            "given",
            "fold",
            train_label,
            *lexical_cols,
            *affixes,
        ),
        urls=F.count("*"),
        block_rate=avg(col("learned").cast("int")),
    )
    features_df = examples_df
    for affix in affixes:
        features_df = _with_affix_statistics(
            features_df,
            examples_df,
            affix,
            metrics["urls"],
            metrics["block_rate"] or 0.0,
        )

    feature_names = [
        *lexical_cols,
        *(f"{affix}_{stat}" for affix in affixes for stat in ("rarity", "blocked")),
    ]
    model = fit_boosted_trees(features_df, feature_names, col("learned"), trees, depth)
    verdict = (
        when(coalesce("blocked", col("block_score") > 0.5), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    scored_df = features_df.filter(col("given").isNull()).withColumn(
        "block_score", model.probability()
    )
    held_out = (col("fold") == 0).alias("held_out")
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "block_score", held_out
    )


def held_out_accuracy(verdicts: DataFrame) -> DataFrame:
    """Count held-out, rule-matched ``urls`` and compute model (``trees``) and ``majority`` baseline accuracy on them."""
    is_blocked = col("verdict") == BLOCK
    block_rate = avg(is_blocked.cast("int"))
    return verdicts.filter(col("held_out") & col("rule").isNotNull()).agg(
        F.count("*").alias("urls"),
        avg(((col("block_score") > 0.5) == is_blocked).cast("int")).alias("trees"),
        greatest(block_rate, 1 - block_rate).alias("majority"),
    )


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return classify_urls(read_pages(spark, data_dir))
