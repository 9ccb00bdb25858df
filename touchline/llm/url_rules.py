"""Filter pages by URL using a curated allow/block list, then association rules mined from labelled URLs.

FP-growth (Han, Pei and Yin, 2000) finds the frequent itemsets of URL tokens for each verdict. A rule must meet
the minimum support and confidence, and have higher confidence than any of its subsets. Each URL is classified
by its highest-confidence matching rule (Liu, Hsu and Ma, 1998). Itemsets that occur in long URLs are mined
level-wise with Apriori instead (Agrawal and Srikant, 1994), which produces the same rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import literal, named_columns
from touchline.llm.expressions import extract_all_matches, ascii_lower
from touchline.operators.ordering import first_row_per_group
from touchline.operators.shaping import empty_table
from touchline.operators.sizing import broadcast_if_small, get_shuffle_partitions
from touchline.sources.scratch import ScratchWorkspace, materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate adult, gambling, pharmacy, spam and advertising sites.
SEED_WORDS = "adult porn xxx bets betting casino poker pills viagra spam warez ads adserver".split()

_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
_RULES_SCHEMA = "tokens array<string>, anchor string, verdict string, support bigint, confidence double"
# FP-growth enumerates every subset of a frequent basket, which is intractable for a long, often repeated URL.
# Baskets up to this size use FP-growth and longer ones use Apriori. The threshold does not affect the mined rules.
_MAX_SHORT_BASKET_SIZE = 8


class ListedRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return the ``host``, ``path`` and matching ``rule`` and ``verdict`` for each row of ``pages`` (page_id, url).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it, up
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule is used, with
    ties broken by list order. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, {group}), '')"
        for group in (1, 2)
    )
    parsed_urls = pages.select("page_id", "url").selectExpr(
        "page_id", f"{ascii_lower(host)} AS host", f"{path} AS path"
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule string, verdict string>")
    )
    for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        decision = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = best_match.when(is_match, decision)
    return parsed_urls.select(
        "*", best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def build_seed_labels(
    urls: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Build training labels for ``mine_rules`` from the output of ``apply_listed_rules``.

    Hosts containing a seed word are labelled block. Other URLs take their listed verdict, defaulting to allow.
    Unflagged URLs are needed as negative examples. Without them, a list that blocks one site's ``/de/`` pages
    would produce a rule that blocks German pages on every site.
    """
    verdict = F.coalesce(
        F.when(_has_seed_word(seed_words), BLOCK), "verdict", F.lit(ALLOW)
    )
    return urls.select("host", "path", verdict.alias("verdict"))


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine association rules from the allow and block rows of ``labelled_urls`` (host, path, verdict).

    Each rule has up to ``max_tokens`` ``tokens``, an ``anchor`` (its rarest token), a ``verdict``, a ``support``
    row count and a ``confidence``. Support must reach the ``min_support`` fraction of rows with that verdict,
    with a minimum of two rows. Thresholds are inclusive. The result is empty if no rows are labelled.
    """
    spark = labelled_urls.sparkSession
    with ScratchWorkspace(spark, "url-rules") as workspace:
        examples = workspace.store(
            labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK)).selectExpr(
                "monotonically_increasing_id() AS example",
                f"{_url_tokens_sql()} AS url_tokens",
                "verdict AS label",
            )
        )
        label_counts = examples.groupBy("label").count().collect()
        if not label_counts:
            return empty_table(spark, _RULES_SCHEMA)
        min_counts = {
            label: max(2, math.ceil(min_support * total))
            for label, total in label_counts
        }
        occurrences = examples.selectExpr(
            "example", "label", "explode(url_tokens) AS token"
        )
        frequent_tokens = workspace.store(
            occurrences.groupBy("token")
            .agg(
                *named_columns(seen="count(*)", blocked=f"count_if(label = '{BLOCK}')")
            )
            .filter(_meets_min_support_sql(min_counts))
            .selectExpr("token", "seen AS urls")
        )
        baskets = workspace.store(
            occurrences.join(broadcast_if_small(frequent_tokens), "token")
            .groupBy("example", "label")
            .agg(
                *named_columns(
                    url_tokens="sort_array(collect_list(token))",
                    is_long=f"count(*) > {_MAX_SHORT_BASKET_SIZE}",
                )
            )
        )
        distinct_baskets = workspace.store(
            baskets.groupBy("url_tokens", "is_long").agg(
                *named_columns(
                    basket="min(example)",
                    seen="count(*)",
                    blocked=f"count_if(label = '{BLOCK}')",
                )
            )
        )
        itemset_counts = [
            *_mine_short_basket_itemsets(
                baskets.filter("NOT is_long"),
                distinct_baskets,
                frequent_tokens,
                min_counts,
                max_tokens,
                workspace,
            ),
            *_mine_long_basket_itemsets(
                distinct_baskets, min_counts, max_tokens, workspace
            ),
        ]
        if not itemset_counts:
            return empty_table(spark, _RULES_SCHEMA)
        support_by_verdict = f"stack(2, '{BLOCK}', blocked, '{ALLOW}', seen - blocked) AS (verdict, support)"
        rules = (
            reduce(DataFrame.unionByName, itemset_counts)
            .selectExpr("tokens", "seen", support_by_verdict)
            .selectExpr("tokens", "verdict", "support", "support / seen AS confidence")
            .filter(
                " OR ".join(
                    f"(verdict = '{verdict}' AND support >= {min_count})"
                    for verdict, min_count in min_counts.items()
                )
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        anchored_rules = workspace.store(_with_anchor_token(rules, frequent_tokens))
        return materialize(_drop_redundant_rules(anchored_rules))


def classify_urls(
    urls: DataFrame, rules: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Fill in missing verdicts from ``apply_listed_rules`` using the best mined rule, defaulting to allow.

    A host containing any of ``seed_words`` is blocked regardless of support, unless the list allows the URL.
    ``mined_rule`` and ``confidence`` are set when a mined rule supplies the verdict. Ties prefer block, then
    higher support. A URL with no host or path matches no rule. Null ids and duplicate rows are classified
    normally, and empty input returns an empty result.
    """
    tokenised_urls = urls.select(
        "page_id", "host", "path", "rule", "verdict"
    ).withColumn("url_tokens", F.expr(_url_tokens_sql()))
    unclassified = (
        tokenised_urls.filter("verdict IS NULL").select("url_tokens").distinct()
    )
    rule_order = ["confidence DESC", "verdict DESC", "support DESC", "tokens"]
    best_rules = materialize(
        first_row_per_group(
            _match_rules(unclassified, rules), ["url_tokens"], rule_order
        ).selectExpr(
            "url_tokens AS judged",
            "verdict AS mined_verdict",
            "array_join(tokens, ' ') AS mined_rule",
            "confidence",
        )
    )
    has_seed_word = _has_seed_word(seed_words)
    join_condition = F.expr("url_tokens = judged AND verdict IS NULL") & (
        (F.col("mined_verdict") == BLOCK) | ~has_seed_word
    )
    joined = tokenised_urls.join(broadcast_if_small(best_rules), join_condition, "left")
    verdict = F.coalesce(
        "verdict", "mined_verdict", F.when(has_seed_word, BLOCK), F.lit(ALLOW)
    ).alias("verdict")
    return joined.select(
        "page_id", "host", "path", "rule", verdict, "mined_rule", "confidence"
    )


def _has_seed_word(seed_words: Sequence[str]) -> Column:
    host_words = F.split(F.coalesce("host", F.lit("")), "[^a-z]+")
    return F.arrays_overlap(host_words, F.lit(list(seed_words)).cast("array<string>"))


def _meets_min_support_sql(min_counts: dict[str, int]) -> str:
    """Build a predicate on the ``seen`` and ``blocked`` counts that checks if either verdict has minimum support."""
    support = {BLOCK: "blocked", ALLOW: "seen - blocked"}
    return " OR ".join(
        f"{support[verdict]} >= {min_count}"
        for verdict, min_count in min_counts.items()
    )


def _url_tokens_sql() -> str:
    """Build SQL that splits ``host`` and ``path`` into words, each prefixed with its URL component.

    Numbers are excluded because they are mostly ids.
    """
    token_exprs = (
        f"transform({extract_all_matches(f"lower(coalesce({part}, ''))", r'\p{L}+')}, word -> '{part}:' || word)"
        for part in ("host", "path")
    )
    return f"sort_array(array_union({', '.join(token_exprs)}))"


def _mine_short_basket_itemsets(
    short_baskets: DataFrame,
    distinct_baskets: DataFrame,
    frequent_tokens: DataFrame,
    min_counts: dict[str, int],
    max_tokens: int,
    workspace: ScratchWorkspace,
) -> Iterator[DataFrame]:
    """Yield the itemsets frequent in ``short_baskets`` alone, with ``seen`` and ``blocked`` counts over all URLs."""
    itemsets_per_label = [
        FPGrowth(
            minSupport=(min_counts[label] - 0.5) / total,
            numPartitions=get_shuffle_partitions(short_baskets.sparkSession),
        )
        .fit(
            short_baskets.filter(F.col("label") == label).selectExpr(
                "url_tokens AS items"
            )
        )
        .freqItemsets.selectExpr("sort_array(items) AS tokens")
        for label, total in short_baskets.groupBy("label").count().collect()
        if total >= min_counts[label]
    ]
    if not itemsets_per_label:
        return
    itemsets = reduce(DataFrame.union, itemsets_per_label).filter(
        F.size("tokens") <= max_tokens
    )
    candidates = workspace.store(_with_anchor_token(itemsets, frequent_tokens))
    yield _match_rules(distinct_baskets, candidates).groupBy("tokens").agg(
        *named_columns(seen="sum(seen)", blocked="sum(blocked)")
    )


def _mine_long_basket_itemsets(
    distinct_baskets: DataFrame,
    min_counts: dict[str, int],
    max_tokens: int,
    workspace: ScratchWorkspace,
) -> Iterator[DataFrame]:
    """Yield frequent itemsets that occur in a long basket, by size, with ``seen`` and ``blocked`` counts over all URLs.

    An itemset is not extended if all its URLs share a label, or if it matches as many URLs as one of its subsets.
    Any superset then has no higher confidence than one of its own subsets, so this pruning loses no rules.
    """
    if distinct_baskets.filter("is_long").isEmpty():
        return
    basket_columns = ["basket", "is_long", "seen", "blocked"]
    candidates = distinct_baskets.selectExpr(
        *basket_columns, "explode(url_tokens) AS token"
    ).selectExpr(*basket_columns, "array(token) AS tokens", "bigint(NULL) AS part_seen")
    for size in range(1, max_tokens + 1):
        counts = workspace.store(
            candidates.groupBy("tokens")
            .agg(
                *named_columns(
                    seen="sum(seen)",
                    blocked="sum(blocked)",
                    in_long="any(is_long)",
                    part_seen="min(part_seen)",
                )
            )
            .filter(
                f"in_long AND ({_meets_min_support_sql(min_counts)}) AND NOT (seen <=> part_seen)"
            )
            .select("tokens", "seen", "blocked")
        )
        yield counts
        mixed_label_itemsets = counts.filter(
            "blocked > 0 AND blocked < seen"
        ).selectExpr("tokens", "seen AS urls")
        if size == max_tokens or mixed_label_itemsets.isEmpty():
            return
        prefix_groups = workspace.store(
            candidates.join(broadcast_if_small(mixed_label_itemsets), "tokens")
            .groupBy(*basket_columns, F.expr(f"slice(tokens, 1, {size - 1}) AS prefix"))
            .agg(
                *named_columns(
                    endings=f"sort_array(collect_list(struct(tokens[{size - 1}] AS token, urls)))"
                )
            )
            .filter("size(endings) > 1")
        )
        candidates = (
            prefix_groups.repartition(
                get_shuffle_partitions(distinct_baskets.sparkSession),
                "basket",
                "prefix",
            )
            .selectExpr("*", "posexplode(endings) AS (place, one)")
            .selectExpr(
                *basket_columns,
                "prefix",
                "one",
                "explode(slice(endings, place + 2, size(endings))) AS other",
            )
            .selectExpr(
                *basket_columns,
                "prefix || array(one.token, other.token) AS tokens",
                "least(one.urls, other.urls) AS part_seen",
            )
        )


def _with_anchor_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Deduplicate ``itemsets`` and add each row's rarest token as its ``anchor``."""
    return (
        itemsets.withColumn("token", F.explode("tokens"))
        .join(broadcast_if_small(frequent_tokens), "token")
        .groupBy(*itemsets.columns)
        .agg(*named_columns(anchor="min_by(token, struct(urls, token))"))
        .selectExpr("tokens", "anchor", *itemsets.drop("tokens").columns)
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules that its ``url_tokens`` match, using each rule's rarest token as the join key."""
    candidates = urls.withColumn("anchor", F.explode("url_tokens")).join(
        broadcast_if_small(rules), "anchor"
    )
    return candidates.filter(
        "forall(tokens, token -> array_contains(url_tokens, token))"
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    supersets = rules.selectExpr(
        "tokens AS url_tokens", "verdict AS label", "confidence AS own_confidence"
    )
    subset_matches = _match_rules(supersets, rules).filter(
        "size(tokens) < size(url_tokens) AND label = verdict"
    )
    redundant = subset_matches.filter("confidence >= own_confidence")
    return rules.join(
        redundant.selectExpr("url_tokens AS tokens", "verdict"),
        ["tokens", "verdict"],
        "left_anti",
    )
