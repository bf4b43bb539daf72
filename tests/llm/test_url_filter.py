import random
from collections import Counter
from datetime import datetime, timedelta

from depotflow.llm.url_filter import apply_url_rules, build_validity_intervals
from tests.llm.corpus import table

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
FILTER_ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
)

# All hosts and addresses here are made up for the tests.
HOSTS = [
    "shop.example",
    "a.shop.example",
    "b.a.shop.example",
    "workshop.example",
    "other.test",
]
PATHS = ["/", "/news", "/news/2024", "/newsletter"]


def hour(n):
    """Return midnight plus n hours on a date when daylight saving begins in some time zones."""
    return None if n is None else datetime(2024, 3, 10) + timedelta(hours=n)


def create_filter_entries_df(spark, rows):
    return table(
        spark, [(*row[:2], *map(hour, row[2:])) for row in rows], FILTER_ENTRIES_SCHEMA
    )


def reference_verdict(host, path, fetched_at, entries):
    """Replay entries up to fetched_at and return the most specific active (pattern, action)."""
    action_by_pattern = {}
    for pattern, action, listed_at, expires_at in sorted(
        entries,
        key=lambda e: (e[2], ["remove", "allow", "block"].index(e[1]), e[3] or 999),
    ):
        if listed_at <= fetched_at:
            action_by_pattern[pattern] = (
                action if fetched_at < (expires_at or 999) else "remove"
            )
    active_matches = []
    for pattern, action in action_by_pattern.items():
        domain, _, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"/{path_prefix}/"
        )
        if action != "remove" and (
            is_match or not path_prefix and f".{host}".endswith(f".{domain}")
        ):
            active_matches.append((len(domain), len(path_prefix), pattern, action))
    return max(active_matches)[2:] if active_matches else (None, None)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a.example", "block", 1),
        ("A.example.", "block", 1),
        ("a.example/", "remove", 3),
        ("a.example", "allow", 5),
        ("a.example", "block", 5, 7),
        ("a.example", "allow", 9),
        ("b.example/x", "block", 2, 2),
        (None, "block", 1),
        ("/path", "block", 1),
        ("c.example", None, 1),
        ("c.example", "watch", 1),
        ("c.example", "block", None),
    ]
    assert sorted(
        build_validity_intervals(create_filter_entries_df(spark, entries)).collect(),
        key=lambda r: r[2],
    ) == [
        ("a.example/", "block", hour(1), hour(3)),
        ("a.example/", "block", hour(5), hour(7)),
        ("a.example/", "allow", hour(9), None),
    ]


def test_verdicts_match_reference_when_hosts_are_split_across_partitions(
    spark, as_if_large
):
    rng = random.Random(1)
    entries = [
        (
            rng.choice(HOSTS[:3]) + rng.choice(PATHS[:3]),
            rng.choice(["block", "allow", "remove"]),
            rng.randrange(30),
            rng.choice([None, rng.randrange(1, 40)]),
        )
        for _ in range(120)
    ]
    visits = [
        (rng.choice(HOSTS), rng.choice(PATHS), rng.randrange(-1, 41))
        for _ in range(900)
    ]
    captures = table(
        spark, [(f"https://{h}{p}", hour(t)) for h, p, t in visits], CAPTURES_SCHEMA
    )
    verdicts = apply_url_rules(
        captures, create_filter_entries_df(spark, entries)
    ).collect()
    assert Counter(row[:4] for row in verdicts) == Counter(
        (f"https://{h}{p}", hour(t), *reference_verdict(h, p, t, entries))
        for h, p, t in visits
    )
    assert all(row.kept == (row.action != "block") for row in verdicts)


def test_normalizes_urls_before_matching_and_keeps_edge_case_rows(spark):
    blocked = [
        "HTTP://name:word@WWW.Shop.Example.:8080/news?x=1#top",
        " //shop.example//%6Eews/",
        "shop.example/news/" + "deep/" * 100_000,
        "https://" + "sub." * 100_000 + "shop.example/news",
    ]
    unlisted = [
        None,
        "",
        "not a url",
        "https://shop.example@other.test/news",
        "http://[::1]/news",
    ]
    unlisted += [
        "https://other.test/?next=shop.example/news",
        "https://shop.example/%zz",
    ]
    rows = [(url, hour(2)) for url in blocked * 2 + unlisted] + [(blocked[0], None)]
    captures = table(spark, rows, CAPTURES_SCHEMA).selectExpr(
        "*", "1 kept", "2 visit", "3 row", "4 time"
    )
    entries = create_filter_entries_df(spark, [("shop.example/news", "block", 1)]).drop(
        "expires_at"
    )
    verdicts = apply_url_rules(captures, entries).collect()
    assert Counter((row.url, row.kept) for row in verdicts) == Counter(
        (url, url in unlisted or not fetched_at) for url, fetched_at in rows
    )
    assert {(row.visit, row.row, row.time) for row in verdicts} == {(2, 3, 4)}


def test_handles_empty_inputs(spark):
    captures = table(spark, [("https://shop.example/", hour(1))], CAPTURES_SCHEMA)
    assert (
        not apply_url_rules(
            captures, create_filter_entries_df(spark, []), keep_unlisted=False
        )
        .first()
        .kept
    )
    assert apply_url_rules(
        captures.limit(0), create_filter_entries_df(spark, [(HOSTS[0], "block", 0)])
    ).isEmpty()
