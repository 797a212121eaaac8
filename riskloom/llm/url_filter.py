"""Classify URLs using allowlist/blocklist rules, falling back to association rules mined from labelled URLs.

Each URL is tokenized into a basket of host, path and query tokens. FP-growth finds itemsets that frequently co-occur
with the "blocked" label. Itemsets that meet the support and confidence thresholds become rules, unless a proper subset
is already a rule. Baskets too long for FP-growth are mined with an Apriori-style level-wise search, so no rule is
missed. Rules are matched through an inverted index keyed by each rule's rarest token.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from riskloom.llm.batches import null_to_empty
from riskloom.llm.frames import digest, get_shuffle_partitions, materialize
from riskloom.operators.frames import union_all

ALLOW, BLOCK = "allow", "block"

# Basket item that represents the label. It has no colon, so it can't collide with a URL token.
_BLOCKED_ITEM = "blocked"


@dataclass(frozen=True)
class ListedRule:
    """An allowlist or blocklist entry for a lowercase host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_to_empty(url), r"://([^/?#]*)([^?#]*)([^#]*)", group)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def extract_url_tokens(url: Column | str) -> Column:
    """Tokenize a URL into distinct lowercase alphabetic or numeric tokens, such as ``host:casino`` and ``path:en``."""

    def tokenize(part: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+|\p{N}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def match_listed_rule(
    host: Column, path: Column, listed_rules: Sequence[ListedRule]
) -> Column:
    """Return the name (``rule``) and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            listed_rules,
            key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``baskets`` to every rule whose ``tokens`` are a subset of its ``basket``."""
    postings = baskets.withColumn("rarest_token", explode("basket")).join(
        rules, "rarest_token"
    )
    return postings.where(size(array_except("tokens", "basket")) == 0)


def _confidence() -> Column:
    return col("n_blocked") / col("n_urls")


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_urls", "n_blocked")]


def _collect_tokens_by_rarity() -> Column:
    return sort_array(collect_list(struct("n_urls", "token")))["token"]


def _index_itemsets(itemsets: DataFrame) -> DataFrame:
    """Key itemsets by their rarest token for :func:`_match_rules`. ``tokens`` must be sorted rarest first."""
    return itemsets.select("tokens", col("tokens")[0].alias("rarest_token"))


def _mine_rules_fp_growth(
    baskets: DataFrame,
    token_groups: DataFrame,
    min_support_count: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Mine candidate rules from the short baskets with FP-growth, then validate them against all ``baskets``.

    Finds at least every rule that matches no long blocked basket: excluding the long baskets doesn't reduce the
    support of such a rule, and can only raise its confidence.
    """
    short_baskets = baskets.where(~col("is_long"))
    if (n_short := short_baskets.count()) < min_support_count:
        return
    label = when(col("n_blocked") > 0, array(lit(_BLOCKED_ITEM))).otherwise(array())
    model = FPGrowth(
        minSupport=(min_support_count - 0.5) / n_short,
        minConfidence=min_confidence,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    ).fit(short_baskets.select(concat("basket", label).alias("items")))

    block_rules = model.associationRules.where(col("consequent")[0] == _BLOCKED_ITEM)
    rule_tokens = block_rules.select(
        "antecedent", explode("antecedent").alias("token")
    ).join(token_groups, "token")
    candidates = materialize(
        rule_tokens.groupBy("antecedent")
        .agg(_collect_tokens_by_rarity().alias("tokens"))
        .select("tokens")
    )
    rule_counts = (
        _match_rules(baskets, _index_itemsets(candidates))
        .groupBy("tokens")
        .agg(*_count_aggregates())
    )
    yield rule_counts.where(
        (col("n_blocked") >= min_support_count) & (_confidence() >= min_confidence)
    )


def _mine_rules_levelwise(
    baskets: DataFrame, min_support_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield the minimal rules that match a long blocked basket, by itemset size, with counts over all ``baskets``.

    An itemset is pruned only when no superset can be a minimal rule: it is infrequent, it contains a rule, none of its
    baskets meets the confidence threshold, or one of its tokens excludes no allowed URL and so adds no confidence.
    """
    is_long_blocked = col("is_long") & (col("n_blocked") > 0)
    if baskets.where(is_long_blocked).isEmpty():
        return
    distinct_baskets = materialize(
        baskets.groupBy("basket", "is_long").agg(*_count_aggregates())
    )
    repartitioned = distinct_baskets.repartition(
        baskets.sparkSession.sparkContext.defaultParallelism
    )
    is_confident = _confidence() >= min_confidence
    n_allowed = col("n_urls") - col("n_blocked")

    def count_and_prune(matches: DataFrame) -> DataFrame:
        can_grow = (bool_or(is_long_blocked) & bool_or(is_confident)).alias("can_grow")
        itemset_counts = matches.groupBy("tokens").agg(can_grow, *_count_aggregates())
        return itemset_counts.where(
            col("can_grow") & (col("n_blocked") >= min_support_count)
        ).drop("can_grow")

    suffix_tokens = expr(
        "slice(basket, int(array_position(basket, element_at(tokens, -1))) + 1, size(basket))"
    )
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    itemsets = materialize(
        count_and_prune(
            repartitioned.withColumn("token", explode("basket")).withColumn(
                "tokens", array("token")
            )
        )
    )
    while not (frontier := itemsets.where(~is_confident)).isEmpty():
        extended = _match_rules(repartitioned, _index_itemsets(frontier)).withColumn(
            "token", explode(suffix_tokens)
        )
        candidates = count_and_prune(
            extended.withColumn("tokens", array_append("tokens", col("token")))
        )
        subset_counts = frontier.select(
            col("tokens").alias("part"), n_allowed.alias("part_allowed")
        )
        with_subsets = candidates.withColumn("part", explode(subsets)).join(
            subset_counts, "part"
        )
        valid_subset_counts = (
            with_subsets.where(n_allowed < col("part_allowed"))
            .groupBy(*candidates.columns)
            .count()
        )
        itemsets = materialize(
            valid_subset_counts.where(col("count") == size("tokens")).drop("count")
        )
        yield itemsets.where(is_confident)


def _expand_token_groups(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its token groups' ``members``, and add ``rarest_token``."""
    rule_groups = rules.withColumn("token", explode("tokens")).join(
        token_groups.select("token", "members"), "token"
    )
    expanded = materialize(
        rule_groups.groupBy(*rules.columns).agg(
            collect_list("members").alias("choices")
        )
    )
    choice_columns = [
        f"choice_{index}"
        for index in range(expanded.agg(F.max(size("choices"))).first()[0] or 1)
    ]
    for index, name in enumerate(choice_columns):
        expanded = expanded.withColumn(name, explode_outer(get("choices", index)))
    members = array_compact(array(*choice_columns))
    return expanded.select(
        sort_array(members["token"]).alias("tokens"),
        array_min(members)["token"].alias("rarest_token"),
        "n_urls",
        "n_blocked",
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_blocked: int = 5,
    max_tokens: int = 12,
) -> DataFrame:
    """Mine blocking rules from all rows of ``labelled_urls`` (``url``, boolean ``blocked``).

    Returns each rule's sorted ``tokens``, ``rarest_token``, ``support`` (the fraction of labelled rows that match and
    are blocked) and ``confidence`` (the fraction of matching rows that are blocked). A rule must also match at least
    ``min_blocked`` blocked rows. Unlabelled rows are ignored, and duplicate rows are counted separately.

    Finds every minimal rule, meaning no proper subset is also a rule. A heavily duplicated URL with n tokens has 2**n
    frequent itemsets, so tokens that always co-occur are mined as one item, and single-token rules are removed from the
    baskets. Baskets that still exceed ``max_tokens`` use the level-wise search, which gives the same results.
    """
    tokenized = labelled_urls.where(isnotnull("blocked")).select(
        extract_url_tokens("url").alias("basket"), "blocked"
    )
    examples = materialize(
        tokenized.withColumn("example", monotonically_increasing_id())
    )
    n_examples = max(examples.count(), 1)
    min_support_count = max(min_blocked, math.ceil(min_support * n_examples), 1)
    is_confident = _confidence() >= min_confidence

    occurrences = examples.select(
        "example", "blocked", explode("basket").alias("token")
    )
    # 128-bit fingerprint of the set of examples that contain a token.
    fingerprint = struct(
        *[
            bit_xor(xxhash64(lit(salt), "example")).alias(salt)
            for salt in ("low", "high")
        ]
    )
    aggregates = [
        count("*").alias("n_urls"),
        count_if("blocked").alias("n_blocked"),
        fingerprint.alias("cover"),
    ]
    frequent_tokens = (
        occurrences.groupBy("token")
        .agg(*aggregates)
        .where(col("n_blocked") >= min_support_count)
    )
    members = collect_list(struct("n_urls", "token")).alias("members")
    token_groups = materialize(
        frequent_tokens.groupBy("cover", "n_urls", "n_blocked").agg(
            F.min("token").alias("token"), members
        )
    )

    low_confidence_tokens = occurrences.join(
        token_groups.where(~is_confident).select("token", "n_urls"), "token"
    )
    pruned_baskets = low_confidence_tokens.groupBy("example", "blocked").agg(
        _collect_tokens_by_rarity().alias("basket")
    )
    is_long = f"size(basket) > {max_tokens} AS is_long"
    baskets = materialize(
        pruned_baskets.selectExpr(
            "basket", "1L AS n_urls", "bigint(blocked) AS n_blocked", is_long
        )
    )

    rule_dfs = [
        token_groups.where(is_confident).select(
            array("token").alias("tokens"), "n_urls", "n_blocked"
        ),
        *_mine_rules_fp_growth(
            baskets, token_groups, min_support_count, min_confidence
        ),
        *_mine_rules_levelwise(baskets, min_support_count, min_confidence),
    ]
    rules = materialize(union_all(rule_dfs).distinct())
    redundant_rules = _match_rules(
        rules.selectExpr("tokens AS basket"), _index_itemsets(rules)
    ).where("size(tokens) < size(basket)")
    minimal_rules = _expand_token_groups(
        rules.join(
            redundant_rules.selectExpr("basket AS tokens"), "tokens", "left_anti"
        ),
        token_groups,
    )
    support = col("n_blocked") / n_examples
    return materialize(
        minimal_rules.select(
            "tokens",
            "rarest_token",
            support.alias("support"),
            _confidence().alias("confidence"),
        )
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to each row.

    ``rule`` names the matching listed rule, which takes precedence. ``mined_rule`` holds the tokens of the
    highest-confidence matching rule from :func:`mine_rules`, which blocks an unlisted URL. All other URLs are allowed,
    including nulls and URLs without ``://``, whose host and path are empty. Duplicate rows are preserved.
    """
    urls = pages.select(null_to_empty(url_column).alias("url")).distinct()
    baskets = urls.select(
        digest("url").alias("key"), extract_url_tokens("url").alias("basket")
    )
    top_rule = F.max(struct("confidence", "support", "tokens"))
    best_matches = (
        _match_rules(baskets, mined_rules).groupBy("key").agg(top_rule.alias("mined"))
    )

    parsed = pages.select(
        struct("*")
        .dropFields("host", "path", "rule", "verdict", "mined_rule", "confidence")
        .alias("page"),
        digest(url_column).alias("key"),
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
    )
    listed_match = match_listed_rule(col("host"), col("path"), listed_rules)
    return parsed.join(materialize(best_matches), "key", "left").select(
        "page.*",
        "host",
        "path",
        listed_match["rule"].alias("rule"),
        coalesce(
            listed_match["verdict"], when(isnull("mined"), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )
