"""Test the URL list against hand-written cases and rule mining against brute force. All hosts are fictional."""

import itertools
import random
import re
from collections import Counter

import pytest

from tests.llm.support import create_corpus_df, data_dir, sort_rows, generate_table_rows
from tests.support import create_df, collect_sorted
from touchline.llm import queries
from touchline.llm.url_rules import (
    apply_listed_rules,
    classify_urls,
    mine_rules,
    build_seed_labels,
)

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "host string, path string, verdict string"

URL_LIST_CASES = {
    "https://A.Example.NET/en/x?y=/z#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?x=/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://planet/": ("planet", "/", None, None),
    "x://É.org/fr/\n://b/": ("É.org", "/fr/\n://b/", "org/fr/", "allow"),
    "ftp://example.com/de": ("example.com", "/de", None, None),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def labelled_urls():
    """Generate URLs labelled "block" only if the host is "scam" or the path contains both "free" and "spins"."""
    rng, rows = random.Random(0), []
    for _ in range(400):
        host, first, second = map(
            rng.choice, (["shop", "news", "scam"], ["free", "new"], ["spins", "maps"])
        )
        is_blocked = host == "scam" or (first, second) == ("free", "spins")
        rows.append(
            (
                f"{host}.test",
                f"/{first}-{second}/{rng.randrange(999)}",
                "block" if is_blocked else "allow",
            )
        )
    return rows


def padded_urls():
    """Pad every labelled URL with the same eight tokens, keeping its verdict."""
    return [
        (f"www.example.com.{host}", f"/en/blog/category/offers{path}.html", verdict)
        for host, path, verdict in labelled_urls()
    ]


def mixed_urls():
    """Generate short and long URLs with label noise, so that many rules need support from both groups."""
    rng, rows = random.Random(1), []
    for host, path, verdict in labelled_urls():
        slug = "-".join(rng.sample("abcdefghijkl", rng.choice([0, 2, 4, 5, 10])))
        rows.append(
            (
                host,
                f"{path}/{slug}",
                verdict if rng.random() < 0.8 else rng.choice(["allow", "block"]),
            )
        )
    return rows[25:] + [("short.test", "/", "block")] * 25


def test_url_list_uses_longest_host_suffix_and_path_prefix_match(spark):
    result_df = apply_listed_rules(
        create_corpus_df(spark, enumerate(URL_LIST_CASES), PAGES_SCHEMA),
        queries.URL_LIST,
    )
    assert collect_sorted(result_df) == [
        (page_id, *expected) for page_id, expected in enumerate(URL_LIST_CASES.values())
    ]


@pytest.mark.parametrize("urls", [labelled_urls, padded_urls, mixed_urls])
def test_mined_rules_match_brute_force(spark, urls):
    itemset_counts, rule_counts = Counter(), Counter()
    for host, path, verdict in urls():
        parts = {"host": host, "path": path}
        tokens = sorted(
            f"{part}:{word}"
            for part, text in parts.items()
            for word in re.findall("[a-z]+", text)
        )
        for itemset in (
            subset
            for size in (1, 2, 3)
            for subset in itertools.combinations(tokens, size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    verdict_counts = Counter(verdict for _, _, verdict in urls())
    frequent = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= 0.05 * verdict_counts[rule[1]]
    }
    strong_rules = {
        rule: confidence for rule, confidence in frequent.items() if confidence >= 0.6
    }
    expected = sorted(
        (list(tokens), verdict, rule_counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            other < confidence
            for (subset, label), other in strong_rules.items()
            if set(subset) < set(tokens) and label == verdict
        )
    )
    rules_df = mine_rules(
        create_df(spark, urls(), LABELLED_URLS_SCHEMA),
        min_support=0.05,
        min_confidence=0.6,
    )
    assert (
        collect_sorted(rules_df, "tokens", "verdict", "support", "confidence")
        == expected
    )


def test_mines_pair_from_long_urls_despite_very_long_url_with_conflicting_labels(spark):
    long_path = "/" + "/".join(map("".join, itertools.product("abcdefg", repeat=3)))
    conflicting_rows = [
        ("long.test", long_path, verdict) for verdict in ("allow", "block")
    ] * 50
    rules_df = mine_rules(
        create_df(spark, padded_urls() + conflicting_rows, LABELLED_URLS_SCHEMA)
    )
    assert collect_sorted(rules_df.filter("verdict = 'block'"), "tokens") == [
        (["host:scam"],),
        (["path:free", "path:spins"],),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_mined_rules_block_unseen_hosts_unless_allowlisted(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    long_path = "/" + "/".join(map("".join, itertools.product("abcdefgh", repeat=3)))
    edge_cases = [
        (None, None, "block"),
        ("x.test", "/", None),
        *[("long.test", long_path, "block")] * 200,
    ]
    verdicts = {
        (1, "http://other.test/spins/for/free"): "block",
        (2, "http://other.test/free"): "allow",
        (3, "http://scam.org/fr/free-spins"): "allow",
        (4, f"http://long.test{long_path}"): "block",
        (5, None): "allow",
        (None, "http://scam.test"): "block",
    }
    urls_df = apply_listed_rules(
        create_corpus_df(spark, 2 * list(verdicts), PAGES_SCHEMA), queries.URL_LIST
    )
    classified_df = classify_urls(
        urls_df,
        mine_rules(
            create_df(spark, labelled_urls() + edge_cases, LABELLED_URLS_SCHEMA)
        ),
    )
    expected = [(page_id, verdict) for (page_id, _), verdict in verdicts.items()]
    assert collect_sorted(classified_df, "page_id", "verdict") == sort_rows(
        2 * expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "http://plain.test/")]])
def test_allows_all_urls_without_labels(spark, rows):
    urls_df = apply_listed_rules(create_corpus_df(spark, rows, PAGES_SCHEMA), ())
    assert collect_sorted(
        classify_urls(urls_df, mine_rules(build_seed_labels(urls_df))), "verdict"
    ) == [("allow",)] * len(rows)


def test_seed_words_block_hosts_and_listed_paths_do_not_affect_other_sites(spark):
    verdicts = {
        "http://shop.example.com/de/": "block",
        "http://shop.example.com/en/": "allow",
        "http://library.test/de/": "allow",
        "http://lucky-casino.test/en/": "block",
    }
    pages = [
        *(f"{url}{i}" for url in verdicts for i in range(30)),
        "http://lucky.test/en/",
    ]
    urls_df = apply_listed_rules(
        create_corpus_df(spark, enumerate(pages), PAGES_SCHEMA), queries.URL_LIST
    )
    expected = [*(verdict for verdict in verdicts.values() for _ in range(30)), "block"]
    assert collect_sorted(
        classify_urls(urls_df, mine_rules(build_seed_labels(urls_df))),
        "page_id",
        "verdict",
    ) == list(enumerate(expected))


def test_seed_word_blocks_host_below_min_support_unless_allowlisted(spark):
    pages = [
        "http://casino.test/en/",
        "http://poker.org/fr/",
        *(f"http://library.test/en/{n}" for n in range(60)),
    ]
    urls_df = apply_listed_rules(
        create_corpus_df(spark, enumerate(pages), PAGES_SCHEMA), queries.URL_LIST
    )
    classified_df = classify_urls(urls_df, mine_rules(build_seed_labels(urls_df)))
    assert collect_sorted(
        classified_df.filter("verdict = 'block'"), "page_id", "mined_rule", "confidence"
    ) == [(0, None, None)]


def test_min_support_is_relative_to_row_count_per_verdict(spark):
    rows = (
        [("library", "/", "allow")] * 3000
        + [("scam", "/", "block")] * 3
        + [("kiosk", "/", "allow")] * 3
    )
    rules_df = mine_rules(create_df(spark, rows, LABELLED_URLS_SCHEMA))
    assert collect_sorted(rules_df, "tokens", "verdict") == [
        (["host:library"], "allow"),
        (["host:scam"], "block"),
    ]


def test_query_classifies_every_page_and_respects_url_list(spark):
    pages = dict(generate_table_rows("pages", "page_id", "url"))
    rows = collect_sorted(
        queries.url_verdicts(spark, data_dir()),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[0] for row in rows] == sorted(pages)
    for page_id, host, path, rule, verdict in rows:
        assert re.fullmatch(
            rf"https?://{re.escape(host + path)}([?#].*)?", pages[page_id]
        )
        matching_rules = {
            h + p: v
            for v, h, p in queries.URL_LIST
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        }
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict in ([matching_rules[rule]] if rule else ["allow", "block"])
