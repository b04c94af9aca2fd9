"""Tests for effective-dated URL blocklists and allowlists. All domains are synthetic."""

import random
import re
from datetime import timedelta

from laborlake.llm.url_lists import ACTIONS, classify_captures, validity_intervals
from laborlake.llm.urls import url_host, url_path_segments
from tests.builders import START_TIME, make_df
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import with_conflicting_columns

CAPTURES_SCHEMA = {"page_id": "bigint", "url": "string", "fetched_at": "timestamp"}
ENTRIES_SCHEMA = {
    "pattern": "string",
    "action": "string",
    "effective_at": "timestamp",
    "category": "string",
}


def _day_to_timestamp(day):
    return None if day is None else START_TIME + timedelta(days=day)


def _make_entries_df(spark, entries):
    return make_df(
        spark,
        [
            (pattern, action, _day_to_timestamp(day), "test")
            for pattern, action, day in entries
        ],
        ENTRIES_SCHEMA,
    )


def test_urls_are_canonicalized(spark):
    cases = [
        (
            " HTTPS://user:pw@WWW.Example.ORG.:8080/a//B/?q=/x#/y",
            "www.example.org",
            ["a", "B"],
        ),
        ("example.org/a%20b+c/./d/../e", "example.org", ["a b+c", "e"]),
        ("http://good.example@bad.example\\..\\%zz", "bad.example", ["%zz"]),
        ("//[::1]:80", "[::1]", []),
        ("example.org?x=a@b.example", "example.org", []),
        ("http:///path", None, []),
        ("not a url", None, []),
        (None, None, None),
    ]
    urls = make_df(spark, [case[:1] for case in cases], {"url": "string"})
    assert_same_rows(
        urls.select("url", url_host("url"), url_path_segments("url")), cases
    )


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        *[
            ("*.A.example", "Block", 1),
            ("http://a.example/", "allow", 3),
            ("a.example", "remove", 70),
        ]
        * 2,
        *[("a.example", action, 100) for action in ACTIONS],
        ("b.example/x/", "allow", None),
        (None, "block", 1),
        ("c.example", "ponder", 1),
        ("c.example", None, 1),
    ]
    expected = [
        ("a.example", "block", 1, 3),
        ("a.example", "allow", 3, 70),
        ("a.example", "block", 100, None),
    ]
    expected += [("b.example/x", "allow", None, None)]
    assert_same_rows(
        validity_intervals(_make_entries_df(spark, entries)).drop("category"),
        [
            (
                *row[:2],
                *(
                    day and int(_day_to_timestamp(day).timestamp()) * 10**6
                    for day in row[2:]
                ),
            )
            for row in expected
        ],
    )


def test_verdicts_match_point_in_time_replay_of_entries(spark, without_broadcasts):
    rng = random.Random(0)
    hosts = [
        "example",
        "a.example",
        "www.a.example",
        "ba.example",
        "b.test",
        "10.0.0.1",
        "0.1",
    ]
    paths = ["", "/x", "/x/y", "/xy", "/x/y/z/deep"]
    entries = [
        tuple(map(rng.choice, (hosts, paths[:3], ACTIONS, range(90))))
        for _ in range(90)
    ]
    entries += [
        ("a.example", "", rng.choice(ACTIONS), rng.randrange(90)) for _ in range(45)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-2, 95))
        for _ in range(1_500)
    ]

    def replay_entries(host, path, day):
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        )
        latest_actions = {
            (domain, prefix): action
            for domain, prefix, action, effective_day in sorted_entries
            if effective_day <= day
        }
        active_matches = [
            (len(domain), len(prefix), action, domain + prefix)
            for (domain, prefix), action in latest_actions.items()
            if action != "remove" and f"{path}/".startswith(f"{prefix}/")
            if host == domain
            or (host.endswith(f".{domain}") and not host[-1].isdigit())
        ]
        return max(active_matches, default=(0, 0, "unlisted", None))[2:]

    rows = [
        (page_id, f"https://{host}{path}?p=1", _day_to_timestamp(day))
        for page_id, (host, path, day) in enumerate(captures)
    ]
    entries_df = _make_entries_df(
        spark, [(host + path, action, day) for host, path, action, day in entries]
    )
    classified = classify_captures(
        make_df(spark, rows, CAPTURES_SCHEMA), entries_df, era_days=7
    )
    expected = [
        (page_id, *replay_entries(*capture)) for page_id, capture in enumerate(captures)
    ]
    assert_same_rows(classified.select("page_id", "verdict", "pattern"), expected)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", plan_of(classified)
    )


def test_handles_edge_case_rows(spark):
    cases = [
        *[(1, "a.example", 5, "block", False)] * 2,
        (1, "a.example", 4, "unlisted", True),
        (None, "a.example", None, "block", False),
        (2, "x." * 5_000 + "a.example" + "/p" * 50_000, 6, "block", False),
        (3, None, 6, "invalid", False),
        (4, "", None, "invalid", False),
    ]
    captures = with_conflicting_columns(
        make_df(
            spark,
            [(*case[:2], _day_to_timestamp(case[2])) for case in cases],
            CAPTURES_SCHEMA,
        )
    )
    entries = with_conflicting_columns(
        _make_entries_df(spark, [("a.example", "block", 5)])
    )
    classified = classify_captures(captures, entries).select(
        "page_id", "verdict", "kept"
    )
    assert_same_rows(classified, [(case[0], *case[3:]) for case in cases])
    assert classify_captures(captures, entries.limit(0)).where("kept").count() == 5
    assert classify_captures(captures.limit(0), entries).isEmpty()
