"""Format each match's passages for display or for an LLM prompt."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import literal, named_columns
from touchline.functions.text import (
    SPACE,
    truncate_with_ellipsis,
    filled,
    first_non_empty,
    matches,
    normalize_text,
    collapse_whitespace,
    split_on_pattern,
    strip_whitespace,
)
from touchline.operators.ordering import (
    first_row_per_group,
    collect_ordered_sql,
    with_row_number,
    top_n_per_group,
)
from touchline.operators.sizing import broadcast_if_small, prepare_lookup_side
from touchline.retrieval.aliases import MatchAliases, find_aliases
from touchline.retrieval.passages import tier_expr
from touchline.sources.scratch import materialize

# Defaults for a passage with no title, source or usable text.
DEFAULT_TITLE = "documento"
UNKNOWN_SOURCE = "desconocido"
DEFAULT_TEXT = "Documento contextual validado por el filtro RAG del partido."

SHORT_HEADING_WORDS = 5
MAX_DISPLAY_CONTEXTS = 5
MAX_DISPLAY_CHARS = 500

# Passage format in prompts, the total character budget, and the minimum length of a truncated passage.
PASSAGE_TEMPLATE = "[{n}] {title} ({source})\n{text}"
PASSAGE_SEPARATOR = "\n\n"
MAX_PROMPT_CHARS = 1600
MIN_TRUNCATED_CHARS = 121

_NGRAM_SIZE = 3


def with_snippets(passages: DataFrame) -> DataFrame:
    """Add a non-null ``snippet`` column: the text on one line, with short headings and metadata lines removed."""
    normalized_line = normalize_text("line")
    is_heading = matches("line", rf"\A{SPACE}*#")
    is_short_heading = f"{is_heading} AND array_size(split({normalized_line}, ' ')) <= {SHORT_HEADING_WORDS}"
    is_type_metadata = f"{matches('line', '(?i)documento')} AND contains({normalized_line}, 'tipo documento')"
    is_team_metadata = matches("line", rf"(?i)\A{SPACE}*equipo{SPACE}*[:=]")
    lines = split_on_pattern("coalesce(text, '')", r"[\r\n]")
    content_lines = f"filter({lines}, line -> NOT ({is_short_heading} OR {is_type_metadata} OR {is_team_metadata}))"
    return passages.selectExpr(
        "*", collapse_whitespace(f"array_join({content_lines}, ' ')") + " AS snippet"
    )


def _substring_join_keys(text: str, as_part: str, as_whole: str) -> str:
    """Return SQL that generates n-gram join keys, so two strings share a key if one contains the other.

    A string's prefix of up to three characters must occur in any string that contains it. Each string therefore
    gets one key for its prefix, tagged ``as_part``, and one for each of its n-grams, tagged ``as_whole``.
    """
    ngrams = ", ".join(
        f"regexp_extract_all({text}, '(?s)(?=(.{{{size}}}))')"
        for size in range(_NGRAM_SIZE + 1)
    )
    ngram_keys = (
        f"transform(array_distinct(concat({ngrams})), gram -> '{as_whole}' || gram)"
    )
    return f"explode(array_append({ngram_keys}, '{as_part}' || left({text}, {_NGRAM_SIZE}))) AS overlap"


def _lookup_fallback_texts(titles: DataFrame, glossary: DataFrame) -> DataFrame:
    """Look up the fallback entry for each ``normal_title``: an exact match, else a substring match either way."""
    keyed_terms = glossary.filter("kind = 'fallback' AND term != ''").selectExpr(
        "line_no",
        "term",
        "description",
        _substring_join_keys("term", as_part="<", as_whole=">"),
    )
    keyed_titles = titles.distinct().selectExpr(
        "*", _substring_join_keys("normal_title", as_part=">", as_whole="<")
    )
    matched = keyed_titles.join(keyed_terms, "overlap").filter(
        "contains(term, normal_title) OR contains(normal_title, term)"
    )
    return first_row_per_group(
        matched, ["normal_title"], ["term != normal_title", "line_no"]
    ).selectExpr(
        "normal_title",
        "'' AS text",
        "description",
        "IF(term = normal_title, 'exact', 'partial') AS fit",
    )


def merge_by_title(candidates: DataFrame, glossary: DataFrame) -> DataFrame:
    """Deduplicate candidates by match and title, keeping the longest ``snippet`` or using a fallback text.

    ``origin`` records which was used, and ``candidate_id`` is that of the first candidate with the title.
    """
    raw_title = strip_whitespace(first_non_empty("title", "source", "doc_id"))
    labelled = candidates.selectExpr(
        "match_id", "candidate_id", "snippet", f"{raw_title} AS given"
    )
    labelled = labelled.selectExpr(
        "*", f"IF(given = '', '{DEFAULT_TITLE}', given) AS label"
    )
    keyed = labelled.selectExpr(
        "*", f"{normalize_text('label')} AS normal_title"
    ).selectExpr("*", "IF(normal_title = '', lower(label), '') AS symbols")
    deduplicated = keyed.groupBy("match_id", "normal_title", "symbols").agg(
        *named_columns(
            candidate_id="min(candidate_id)",
            title="min_by(label, candidate_id)",
            text="min_by(snippet, struct(-length(snippet), candidate_id))",
        )
    )
    deduplicated = materialize(deduplicated)
    fallback_texts = _lookup_fallback_texts(
        deduplicated.filter("text = ''").select("normal_title"), glossary
    )
    return deduplicated.join(
        prepare_lookup_side(fallback_texts), ["normal_title", "text"], "left"
    ).selectExpr(
        "match_id",
        "candidate_id",
        "title",
        "normal_title",
        f"CASE WHEN text != '' THEN text WHEN fit IS NULL THEN {literal(DEFAULT_TEXT)} ELSE description END AS text",
        "IF(text != '', 'snippet', coalesce(fit, 'default')) AS origin",
    )


def rank_by_candidate_order(merged: DataFrame) -> DataFrame:
    """Rank each match's merged passages by the first ``candidate_id`` of their title, as ``place``."""
    ranked = with_row_number(merged, ["match_id"], ["candidate_id"], "place")
    return ranked.selectExpr("match_id", "place", "title", "text", "origin")


def select_display_passages(merged: DataFrame, aliases: MatchAliases) -> DataFrame:
    """Select and truncate the top merged passages for each report: its teams' passages first, then guides by tier.

    Most passages are shared across matches, so features are computed once per distinct passage and joined back.
    """
    keyed = merged.selectExpr(
        "*", "sha2(concat_ws('|', normal_title, text), 256) AS passage"
    )
    features = _extract_display_features(
        keyed.select("passage", "normal_title", "text").distinct(), aliases.known
    )
    enriched = (
        keyed.select("match_id", "title", "passage")
        .join(prepare_lookup_side(features), "passage")
        .join(broadcast_if_small(aliases.by_match), "match_id", "left")
        .selectExpr(
            "*",
            "array_min(transform(mentioned, alias -> team_by_alias[alias])) AS team_no",
        )
    )
    order_by = ["team_no", "IF(team_no IS NULL, tier, NULL)", "title"]
    top_passages = top_n_per_group(
        enriched, ["match_id"], order_by, MAX_DISPLAY_CONTEXTS, rank="place"
    )
    return top_passages.select("match_id", "place", "title", "text", "truncated")


def _extract_display_features(
    passages: DataFrame, known_aliases: DataFrame
) -> DataFrame:
    """Return each ``passage`` with its truncated ``text``, its ``tier`` and the ``mentioned`` aliases used to rank it."""
    club_titles = known_aliases.filter("in_dictionary").selectExpr(
        "alias AS normal_title", "true AS is_club"
    )
    normalized = passages.join(
        broadcast_if_small(club_titles), "normal_title", "left"
    ).selectExpr("*", f"{normalize_text('text')} AS normal_text")
    # Search the text for aliases only if the title is a club name. The '|' stops a phrase from spanning both.
    normalized = normalized.selectExpr(
        "*", "IF(is_club, normal_title || '|' || normal_text, normal_title) AS searched"
    )
    is_too_long = f"coalesce(length(text) > {MAX_DISPLAY_CHARS}, false)"
    feature_exprs = {
        "text": f"IF({is_too_long}, {truncate_with_ellipsis('text', MAX_DISPLAY_CHARS)}, text)",
        "truncated": is_too_long,
        "tier": tier_expr("normal_title", "normal_text"),
    }
    agg_exprs = {
        name: f"first(IF(alias IS NULL, {expr}, NULL), true)"
        for name, expr in feature_exprs.items()
    }
    alias_mentions = find_aliases(
        normalized, ["passage"], "searched", known_aliases, keep_all=True
    )
    return alias_mentions.groupBy("passage").agg(
        *named_columns(**agg_exprs, mentioned="collect_list(alias)")
    )


def pack_prompt_context(
    candidates: DataFrame, max_chars: int = MAX_PROMPT_CHARS
) -> DataFrame:
    """Concatenate each match's passages, in candidate order, into one ``block`` within a ``max_chars`` budget.

    The first passage that does not fit is truncated (flagged by ``cut``) if at least ``MIN_TRUNCATED_CHARS``
    characters remain. Separators do not count towards the budget.
    """
    # Even empty passages use part of the budget, which bounds the number of candidates needed per match.
    max_passages = (
        max_chars // len(PASSAGE_TEMPLATE.format(n=1, title="", source="", text="")) + 1
    )
    # Text beyond the budget cannot affect the output, so truncate it before the shuffle.
    text_expr = f"left(coalesce(replace({strip_whitespace('text')}, char(10), ' '), ''), {max_chars}) AS text"
    truncated = candidates.selectExpr(
        "match_id", "candidate_id", "title", "source", text_expr
    )
    passage_expr = filled(
        PASSAGE_TEMPLATE,
        title=f"coalesce(title, '{DEFAULT_TITLE}')",
        source=f"coalesce(source, '{UNKNOWN_SOURCE}')",
    )
    formatted = top_n_per_group(
        truncated, ["match_id"], ["candidate_id"], max_passages, rank="n"
    ).selectExpr("match_id", "n", f"{passage_expr} AS piece")
    cumulative_chars = "sum(length(piece)) OVER (PARTITION BY match_id ORDER BY n ROWS UNBOUNDED PRECEDING)"
    with_remaining_chars = formatted.selectExpr(
        "*",
        f"int(greatest({max_chars} - {cumulative_chars} + length(piece), 0)) AS room",
    )
    fits_budget = "length(piece) <= room"
    is_truncated = f"length(piece) > room AND room >= {MIN_TRUNCATED_CHARS}"
    included_text = f"CASE WHEN {fits_budget} THEN piece WHEN {is_truncated} THEN {truncate_with_ellipsis('piece', 'room')} END"
    blocks = with_remaining_chars.groupBy("match_id").agg(
        *named_columns(
            block=f"array_join({collect_ordered_sql('n', included_text)}, {literal(PASSAGE_SEPARATOR)})",
            pieces=f"count_if({fits_budget} OR {is_truncated})",
            cut=f"max({is_truncated})",
        )
    )
    candidate_counts = candidates.groupBy("match_id").agg(
        *named_columns(offered="count(*)")
    )
    return blocks.join(candidate_counts, "match_id").selectExpr(
        "match_id", "block", "pieces", "offered", "cut"
    )
