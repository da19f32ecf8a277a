"""Test team name resolution, suggestions, fuzzy matching and ID reconciliation."""

from difflib import SequenceMatcher
from itertools import combinations

import numpy as np

from courtcast.functions.text import WHITE_SPACE, casefold, strip
from courtcast.operators import lookalikes, suggestions
from courtcast.operators.identities import reconcile_team_ids
from courtcast.operators.teams import build_team_directory, resolve_requested_teams
from courtcast.plans import names
from courtcast.plans.features import DEDUPLICATED_TEAMS_SQL
from courtcast.sources.local import create_local_dataframe
from tests.builders import (
    make_game,
    build_matchup_request,
    table,
    make_teams,
    to_sorted_tuples,
)
from tests.compare import assert_same_rows


def test_casefold_and_strip_match_python_on_unicode(spark):
    chars = "".join(
        chr(code_point)
        for code_point in range(0x21, 0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [chars[i : i + 16] for i in range(0, len(chars), 16)] + [
        "ΟΔΟΣ Σ",
        "",
        f"{WHITE_SPACE}a b{WHITE_SPACE}",
    ]
    result = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).selectExpr("text", casefold("text"), strip("text"))
    assert all(
        (casefolded, stripped) == (text.casefold(), text.strip())
        for text, casefolded, stripped in result.collect()
    )


def test_resolves_teams_by_name_or_id(spark):
    teams = make_teams(
        (1, "Alder"),
        (2, "Straße"),
        (3, "ALDER"),
        (2, "Birch"),
        (4, "77"),
        (5, "Cedar "),
        (6, None),
    )
    expected = {
        "\xa0aLdEr\t": ("by_name", 3, "ALDER"),
        "STRASSE": ("by_name", 2, "Straße"),
        "birch": ("by_name", 2, "Straße"),
        " 001\n": ("by_id", 1, "Alder"),
        "6": ("by_id", 6, None),
        "77": ("unknown_id", None, None),
        "9" * 25: ("unknown_id", None, None),
        "+1": ("unknown_name", None, None),
        "#1": ("unknown_name", None, None),
        "Cedar ": ("unknown_name", None, None),
        "": ("unknown_name", None, None),
    }
    requests = table(
        spark,
        "matchup_requests",
        [build_matchup_request(1, text, None) for text in expected],
    )
    assert {
        row[0]: row[1:4]
        for row in resolve_requested_teams(
            requests, table(spark, "teams", teams)
        ).collect()
    } == expected
    assert to_sorted_tuples(
        build_team_directory(table(spark, "teams", teams)).filter("found_by_name"),
        "team_id",
        "other_names",
    ) == [(2, ["Birch"]), (3, [])]


def reference_top_matches(query: str, candidates) -> list[tuple[float, str]]:
    matcher = SequenceMatcher(None, b=query, autojunk=False)
    scores = []
    for name in candidates:
        matcher.set_seq1(name)
        if (
            matcher.real_quick_ratio() >= 0.6
            and matcher.quick_ratio() >= 0.6
            and matcher.ratio() >= 0.6
        ):
            scores.append((matcher.ratio(), name))
    return sorted(scores, reverse=True)[:3]


def test_candidate_pruning_preserves_all_top_matches(spark):
    rng = np.random.default_rng(1)
    alphabet = [*"ab !ß😀\0cdefg"]

    def make_noisy_variant(char_indices: list[int]) -> str:
        noise_rate = rng.uniform(0, 0.4)
        segments = (
            [n] if rng.random() > noise_rate else rng.integers(12, size=rng.integers(3))
            for n in char_indices
        )
        return "".join(alphabet[n] for segment in segments for n in segment)

    stems = [
        rng.integers(rng.integers(2, 13), size=length).tolist()
        for length in [*range(1, 25), 150] * 3
    ]
    queries, candidates = (
        {make_noisy_variant(stem) for stem in stems * num_variants} - {""}
        for num_variants in (4, 8)
    )
    result = suggestions.find_closest_names(
        create_local_dataframe(spark, zip(queries), "typed string"),
        create_local_dataframe(spark, zip(candidates), "folded string"),
    )
    assert to_sorted_tuples(result) == sorted(
        (query, name, score, rank)
        for query in queries
        for rank, (score, name) in enumerate(
            reference_top_matches(query, candidates), 1
        )
    )


def test_suggestions_do_not_depend_on_tiling_or_length(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "ROWS_PER_TILE", 7)
    rng = np.random.default_rng(0)
    words = sorted(
        {
            "".join(rng.choice(list("abc"), length))
            for length in [*range(1, 20), 70, 140, 260] * 8
        }
    )
    queries = [*words[::4], "xyz", "mnopqrs"]
    candidates = [*words[1::2], "xqyqzqq", "mps"]
    result = suggestions.find_closest_names(
        create_local_dataframe(spark, [(query,) for query in queries], "typed string"),
        create_local_dataframe(
            spark, [(name,) for name in candidates], "folded string"
        ),
    )
    expected = [
        (query, name, score, rank)
        for query in queries
        for rank, (score, name) in enumerate(
            reference_top_matches(query, candidates), 1
        )
    ]
    assert (
        to_sorted_tuples(result) == sorted(expected)
        and ("xyz", "xqyqzqq", 0.6, 1) in expected
    )


def test_suggest_team_names(spark, data_dir, frame):
    teams = frame(
        "SELECT team_id, team_name FROM teams WHERE team_name IS NOT NULL ORDER BY line_no"
    )
    name_lookup = {
        name.casefold(): {"suggested_name": name, "team_id": team_id}
        for team_id, name in teams.itertuples(index=False)
    }
    expected = [
        {
            "team_text": query,
            "suggestion_no": rank,
            **name_lookup[name],
            "similarity": score,
        }
        for query in frame(
            f"SELECT team_text FROM ({names.RESOLVED_NAMES_SQL}) WHERE status = 'unknown_name'"
        )["team_text"]
        for rank, (score, name) in enumerate(
            reference_top_matches(query.strip().casefold(), name_lookup), 1
        )
    ]
    assert_same_rows(names.suggest_team_names(spark, data_dir), expected)


def assert_similar_name_recall(result, team_names: dict[int, str]) -> None:
    casefolded = {
        team_id: name.casefold() for team_id, name in sorted(team_names.items()) if name
    }
    trigrams = {
        team_id: {name[i : i + 3] for i in range(len(name) - 2)}
        for team_id, name in casefolded.items()
        if len(name) > 2
    }
    jaccard_scores = (
        ((a, b), len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    expected = {pair: score for pair, score in jaccard_scores if score >= 0.7}
    rows = to_sorted_tuples(result)
    actual = {(a, b): score for a, b, score in rows}
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    false_negatives = expected.keys() - actual.keys()
    assert len(false_negatives) <= 0.02 * len(expected) and all(
        casefolded[a] != casefolded[b] for a, b in false_negatives
    )


def test_similar_team_names(spark, data_dir, frame):
    teams = frame(DEDUPLICATED_TEAMS_SQL)
    assert_similar_name_recall(
        names.approx_lookalike_team_names(spark, data_dir),
        dict(zip(teams["team_id"], teams["team_name"])),
    )


def test_similar_team_names_with_many_near_and_exact_duplicates(spark, monkeypatch):
    stems = [
        "".join(chars)
        for chars in np.random.default_rng(0).choice(list("abcdefgh😀\n"), (40, 16))
    ]
    team_names = dict(
        enumerate(
            [
                stem + suffix
                for stem in stems
                for suffix in ("", " St", " ST", " Tech", " A")
            ]
            + ["ßa", "SSA", "ab", "ab", None]
        )
    )
    teams = table(spark, "teams", make_teams(*team_names.items()))
    similar_pairs = lookalikes.find_similar_team_names(teams)
    assert_similar_name_recall(similar_pairs, team_names)
    monkeypatch.setattr(lookalikes, "CROWDED_BUCKET", 1)
    assert_same_rows(lookalikes.find_similar_team_names(teams), similar_pairs)


def test_reconciles_team_ids_by_name_league_and_schedule(spark):
    teams = make_teams(
        (100, "Alder"),
        (100, "New Alder"),
        (205, "NEW ALDER."),
        (205, "Ash"),
        (310, "ash"),
        (415, "Birch"),
        (520, "BIRCH"),
        (625, "Cedar"),
    ) + [{"line_no": 99, "team_id": 730, "team_name": "Alder", "league_id": 2}]
    games = [
        make_game(100, 625, 1, 2024),
        make_game(205, 625, 1, 2025),
        make_game(310, 625, 1),
        make_game(415, 520, 2),
        make_game(415, 625, 3),
    ]
    games += [make_game(451, 625, 4), make_game(8888, 625, 3), make_game(7777, 625, 5)]
    holdout_games = [
        {
            "league_id": 1,
            "w_team_id": 9999,
            "w_team_name": "CEDAR",
            "l_team_id": 100,
            "l_team_name": "Alder",
        }
    ]
    result = reconcile_team_ids(
        table(spark, "teams", teams),
        table(spark, "regular_games", games),
        table(spark, "holdout_games", holdout_games),
    )
    assert to_sorted_tuples(result, "team_id", "club_id", "verdict", "evidence") == [
        (100, 100, "own", None),
        (205, 100, "merged", "shared_name"),
        (310, 100, "merged", "shared_name"),
        (415, 415, "own", None),
        (451, 415, "merged", "typo"),
        (520, 520, "kept_apart", "shared_name"),
        (625, 625, "own", None),
        (730, 730, "own", None),
        (7777, 7777, "unmatched", None),
        (8888, 415, "merged", "same_report"),
        (9999, 625, "merged", "entered_name"),
    ]


def test_every_team_id_maps_to_one_canonical_club_id(spark, data_dir, frame):
    rows = to_sorted_tuples(
        names.reconcile_team_identities(spark, data_dir), "team_id", "club_id"
    )
    expected_ids = frame("""
        SELECT * FROM (
            SELECT team_id FROM teams UNION SELECT unnest([w_team_id, l_team_id]) FROM regular_games
            UNION SELECT unnest([w_team_id, l_team_id]) FROM holdout_games
        ) WHERE team_id IS NOT NULL ORDER BY 1
    """)
    club_by_team = dict(rows)
    assert [team_id for team_id, _ in rows] == list(expected_ids["team_id"])
    assert all(club_by_team[club_id] == club_id for club_id in club_by_team.values())
