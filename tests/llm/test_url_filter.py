"""Tests for URL parsing and blocklist filtering. All URLs and blocklists are synthetic."""

import random

from pyspark.sql.functions import col

from skytally.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    with_block_status,
    build_validity_intervals,
)
from skytally.llm.urls import (
    extract_domain,
    extract_host,
    extract_path,
    extract_public_suffix,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import at, collect_sorted_rows

CAPTURES_SCHEMA = "n long, url string, fetched_at timestamp"
ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp"


def test_extracts_url_components(spark):
    cases = [
        (
            "HTTPS://u@WWW.A.co.uk.:80//x/%61+s/?q=/#f",
            "www.a.co.uk",
            "/x/a+s",
            "co.uk",
            "a.co.uk",
        ),
        (
            "http://good.test\\@evil.test/",
            "good.test",
            "/@evil.test",
            "test",
            "good.test",
        ),
        (" a.de/100% ", "a.de", "/100%", "de", "a.de"),
        ("http://10.0.0.1#x", "10.0.0.1", "", None, "10.0.0.1"),
        ("http://[::1]:8/a", "[::1]", "/a", None, "[::1]"),
        ("mailto:someone@a.test", None, "", None, None),
        ("no address", None, "", None, None),
        (None, None, None, None, None),
    ]
    urls_df = table(
        spark, "n int, url string", [(n, case[0]) for n, case in enumerate(cases)]
    )
    url = col("url")
    host = extract_host(col("url"))
    parsed_df = urls_df.select(
        "n",
        url,
        host,
        extract_path(url),
        extract_public_suffix(host),
        extract_domain(host),
    )
    assert [row[1:] for row in collect_sorted_rows(parsed_df)] == cases


def test_builds_validity_intervals_from_entries(spark):
    changelog = [
        ("block", 0),
        ("block", 0),
        ("remove", 1),
        ("allow", 400),
        ("remove", 400),
        ("x", 500),
    ]
    entries_df = table(
        spark,
        ENTRIES_SCHEMA,
        [("l", "*.A.test/", action, at(days=d)) for action, d in changelog],
    )
    assert collect_sorted_rows(build_validity_intervals(entries_df)) == [
        ("l", "a.test", "", "allow", at(days=400), None),
        ("l", "a.test", "", "block", at(days=0), at(days=1)),
    ]


def reference_url_decision(host, path, fetched_at, entries):
    changelog = sorted(
        (e for e in entries if e[3] <= fetched_at),
        key=lambda e: (e[3], ACTIONS.index(e[2])),
    )
    matches = []
    for (list_name, pattern), action in {
        entry[:2]: entry[2] for entry in changelog
    }.items():
        pattern_host = pattern.partition("/")[0]
        pattern_path = pattern.removeprefix(pattern_host)
        is_match = f".{host}".endswith(f".{pattern_host}") and f"{path}/".startswith(
            f"{pattern_path}/"
        )
        if is_match and action != "remove":
            matches.append(
                (
                    len(pattern_host),
                    len(pattern_path),
                    action == "block",
                    list_name,
                    pattern,
                )
            )
    return max(matches)[2:] if matches else (False, None, None)


def test_block_status_matches_point_in_time_changelog_replay(spark):
    rng = random.Random(6)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "aa.test"]
    paths = ["", "/ad", "/ads", "/ads/x", "/ads/x/y"]

    def sample_host_path_timestamp():
        return rng.choice(hosts), rng.choice(paths), at(days=rng.randrange(0, 200, 4))

    samples = [sample_host_path_timestamp() for _ in range(150)]
    entries = [
        (rng.choice("lm"), h + p, rng.choice(ACTIONS), ts) for h, p, ts in samples
    ]
    samples = [sample_host_path_timestamp() for _ in range(600)]
    captures = [(n, f"http://{h}{p}?q", ts) for n, (h, p, ts) in enumerate(samples)]
    status_df = with_block_status(
        table(spark, CAPTURES_SCHEMA, captures), table(spark, ENTRIES_SCHEMA, entries)
    )
    assert collect_sorted_rows(
        status_df, "n", "verdict.blocked", "verdict.list_name", "verdict.pattern"
    ) == [
        (n, *reference_url_decision(*capture, entries))
        for n, capture in enumerate(samples)
    ]


def test_handles_edge_case_rows(spark):
    changelog = [
        (None, "old.test", "BLOCK", None),
        ("l", "new.test", "block", at(5)),
        (None,) * 4,
    ]
    rows = [
        (None, None, at(9)),
        (1, "", None),
        *[(2, "http://new.test", at(4))] * 2,
        (3, "http://new.test", at(5)),
        (4, "http://new.test", None),
        (5, f"http://{'a.' * 20_000}old.test{'/b' * 200_000}", at(days=-9000)),
    ]
    captures_df = with_conflicting_columns(table(spark, CAPTURES_SCHEMA, rows))
    entries_df = with_conflicting_columns(table(spark, ENTRIES_SCHEMA, changelog))
    allowed_df = drop_blocked(captures_df, entries_df)
    assert allowed_df.columns == captures_df.columns
    assert collect_sorted_rows(allowed_df, "n", "verdict") == [
        (n, "mine") for n in (None, 1, 2, 2)
    ]
    assert drop_blocked(captures_df, entries_df.limit(0)).count() == len(rows)
    assert drop_blocked(captures_df.limit(0), entries_df).isEmpty()
