"""Tests for alias matching and match passage selection, using synthetic clubs and hand-computed results."""

import pytest

from tests.support import archive, make_event, create_df, collect_sorted
from touchline.operators.events import clean_events
from touchline.operators.metrics import MetricTables
from touchline.retrieval import display, passages
from touchline.retrieval.aliases import MatchAliases, expand_aliases, find_note_mentions
from touchline.retrieval.coverage import compute_note_coverage
from touchline.retrieval.index import ensure_index
from touchline.retrieval.match_context import (
    METHODOLOGY_QUERIES,
    MatchSearches,
    retrieve_contexts,
)

# Two clubs share the alias "los rojos".
CLUB_ALIASES = {
    "norte": ["norte", "los rojos"],
    "sur": ["sur", "real sur"],
    "este": ["este", "los rojos"],
    "lago": ["lago"],
}


@pytest.fixture(scope="module")
def dictionary(spark):
    return create_df(
        spark,
        [(club, alias) for club, names in CLUB_ALIASES.items() for alias in names],
        "team_aliases",
    )


@pytest.fixture(scope="module")
def aliases(spark, dictionary):
    teams = [("m1", "Real Sur", 1), ("m1", "Norte", 2), ("m1", "Nuevo", 3)]
    return MatchAliases.of(
        create_df(spark, teams, "match_id string, team string, team_no int"), dictionary
    )


def offers(spark, *candidates):
    rows = [
        {"candidate_id": candidate_id, "match_id": "m1", **fields}
        for candidate_id, fields in enumerate(candidates, 1)
    ]
    return create_df(spark, rows, "context_candidates")


def assess_candidates(spark, aliases, *candidates):
    return passages.classify_candidates(
        passages.profile_passages(
            offers(spark, *candidates), "candidate_id", aliases.known
        ),
        aliases,
    )


def test_alias_matching_treats_only_ascii_alphanumerics_as_word_characters(
    spark, dictionary
):
    bodies = {"a.md": "surco norte2 sureste", "b.md": "suré", "c.md": "¡LOS\n-rojos!"}
    mentions_df = find_note_mentions(
        create_df(spark, bodies.items(), "context_docs"), dictionary
    )
    assert collect_sorted(mentions_df) == [
        ("b.md", "sur", "sur"),
        ("c.md", "este", "los rojos"),
        ("c.md", "norte", "los rojos"),
    ]


def test_team_inherits_aliases_from_all_matching_clubs(spark, dictionary):
    teams_df = create_df(
        spark, [("C.D. Norte",), ("Real",), ("Nortes",), ("?",)], "team string"
    )
    assert collect_sorted(expand_aliases(teams_df, dictionary)) == [
        ("C.D. Norte", "c d norte", False),
        ("C.D. Norte", "los rojos", True),
        ("C.D. Norte", "norte", True),
        ("Nortes", "nortes", False),
        ("Real", "real", False),
        ("Real", "real sur", True),
        ("Real", "sur", True),
    ]


def test_classifies_candidates_and_keeps_first_duplicate(spark, aliases):
    texts = [
        "Los Rojos y el Lago",
        "El Lago y su xG",
        "equipo: otro, con xG",
        "Nuevo: el pipeline",
        "Nuevo gana",
    ]
    candidates = [
        *({"text": text} for text in [*texts, texts[0]]),
        {"text": "El Norte", "match_id": "m2"},
    ]
    assert [
        row[2:]
        for row in collect_sorted(
            passages.flag_accepted_candidates(
                assess_candidates(spark, aliases, *candidates)
            )
        )
    ] == [
        ("own_team", True),
        ("other_team", False),
        ("team_passage", False),
        ("generic", True),
        ("off_topic", False),
        ("own_team", False),
        ("other_team", False),
    ]


def test_ranks_team_passages_in_team_order_then_guides_by_tier_and_score(
    spark, aliases
):
    candidates = [
        {"title": "Zonas", "score": 0.9, "text": "El Norte, de pasada"},
        {"title": "Glosario", "score": 0.1},
        {"source": "nuevo_2026.md"},
        {"title": "Norte", "text": "Ganó al Sur"},
        {"title": "Norte"},
        {"title": "Intensidad", "score": 0.9},
    ]
    ranked_df = passages.rank_candidates(assess_candidates(spark, aliases, *candidates))
    assert [
        row[1:]
        for row in collect_sorted(ranked_df, "place", "candidate_id", "team_no", "tier")
    ] == [
        (4, 1, None),
        (5, 2, None),
        (3, 3, None),
        (2, None, 0),
        (6, None, 2),
        (1, None, 2),
    ]


def test_snippet_strips_headings_of_at_most_five_words(spark):
    text = "# a b c d e\r## a b c d e f\nEquipo = Norte\ntipo_documento: guía\n  queda\xa0 esto "
    snippets_df = display.with_snippets(offers(spark, {"text": text}, {}))
    assert collect_sorted(snippets_df, "candidate_id", "snippet") == [
        (1, "## a b c d e f queda esto"),
        (2, ""),
    ]


def test_merge_by_title_uses_longest_snippet_or_fallback_text(spark):
    entries = [
        (1, "fallback", "zonas altas", "parte"),
        (2, "fallback", "zonas", "igual"),
    ]
    glossary_df = create_df(spark, entries, "catalog_entries")
    duplicates = [
        {"title": title, "text": text}
        for title, text in [("Guía", "a"), ("GUÍA!", "bb"), ("guía", "cc")]
    ]
    snippets_df = display.with_snippets(
        offers(spark, *duplicates, {"title": "Zonas"}, {"source": "Altas"}, {})
    )
    assert collect_sorted(
        display.rank_by_candidate_order(
            display.merge_by_title(snippets_df, glossary_df)
        ),
        "* EXCEPT (match_id)",
    ) == [
        (1, "Guía", "bb", "snippet"),
        (2, "Zonas", "igual", "exact"),
        (3, "Altas", "parte", "partial"),
        (4, display.DEFAULT_TITLE, display.DEFAULT_TEXT, "default"),
    ]


def test_display_selects_five_passages_and_truncates_at_500_characters(spark, aliases):
    texts = {
        "A": "El Sur",
        "B": "x",
        "C": "x",
        "Glosario": "x" * 501,
        "Norte": "x" * 500,
        "Lago": "Ante el Sur",
    }
    snippets_df = display.with_snippets(
        offers(
            spark, *({"title": title, "text": text} for title, text in texts.items())
        )
    )
    display_df = display.select_display_passages(
        display.merge_by_title(snippets_df, create_df(spark, [], "catalog_entries")),
        aliases,
    )
    assert collect_sorted(
        display_df, "place", "title", "length(text)", "truncated"
    ) == [
        (1, "Lago", 11, False),
        (2, "Norte", 500, False),
        (3, "Glosario", 503, True),
        (4, "A", 6, False),
        (5, "B", 1, False),
    ]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    notes = {
        "norte.md": "# Norte\n\nEl Norte presiona muy arriba.",
        "lago.md": "# Lago\n\nEl Lago cuida sus presiones.",
        "guia.md": "# Guía\n\nEl xG mide cada ocasión.",
        "apodo.md": "# Apodo\n\nLos Rojos juegan en casa.",
    }
    return ensure_index(
        create_df(spark, notes.items(), "context_docs"),
        str(tmp_path_factory.mktemp("index")),
    )


def test_match_context_includes_team_notes_and_guides_and_excludes_other_clubs(
    spark, dictionary, index
):
    events_df = archive(
        spark, [make_event(), make_event(), make_event("Ball Recovery", "Sur", "Bea")]
    )
    searches = MatchSearches.of(MetricTables.of(events_df), dictionary)
    queries = [
        text for _, text in collect_sorted(searches.by_match, "query_no", "query_text")
    ]
    assert (queries[0], queries[2]) == ("Norte", "Sur") and tuple(
        queries[7:]
    ) == METHODOLOGY_QUERIES
    assert queries[4:7] == [
        "estilo tactico Norte",
        "recuperaciones presion contexto tactico Sur",
        "perfil jugador Ana",
    ]
    retrieved_df = retrieve_contexts(searches, index).offers
    assert collect_sorted(retrieved_df, "place", "doc_id", "query_no") == [
        (1, "norte_1", 1),
        (2, "guia_1", 2),
    ]


def test_coverage_reports_first_failed_check_per_team(spark, dictionary, index):
    events_df = archive(
        spark,
        [make_event(team=team) for team in ("Norte", "Este", "Sur", "Cuida", " ")],
    )
    assert collect_sorted(
        compute_note_coverage(clean_events(events_df), index, dictionary)
    ) == [
        ("Cuida", 1, 0, 0, 1, 0, 1, None, "no_alias"),
        ("Este", 1, 1, 1, 0, 0, 0, None, "not_retrieved"),
        ("Norte", 1, 2, 2, 1, 1, 0, 1, "ok"),
        ("Sur", 1, 0, 0, 0, 0, 0, None, "no_notes"),
    ]
