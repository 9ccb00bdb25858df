"""Detect club mentions in text by alias matching.

The alias dictionary has a ``canonical`` club name and one ``alias`` per row, both normalised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns
from touchline.functions.text import (
    ASCII_ALPHANUMERICS,
    has_phrase,
    normalize_text,
    split_on_pattern,
)
from touchline.operators.sizing import (
    broadcast_if_small,
    is_small,
    prepare_lookup_side,
    materialize_if_large,
    repartition_for_parallelism,
)
from touchline.sources.scratch import materialize


def find_aliases(
    texts: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    aliases: DataFrame,
    *,
    keep_all: bool = False,
) -> DataFrame:
    """Join each row of ``texts`` to the rows of ``aliases`` whose ``alias`` occurs as a phrase in ``text_col``.

    A phrase can only occur where its longest word does, so an equi-join on that word generates candidate
    pairs and only those are tested. ``keep_all`` adds a row with a null alias for every text.
    """
    separator = f"[^{ASCII_ALPHANUMERICS}]"
    longest_word = f"array_max(transform({split_on_pattern('alias', separator)}, w -> struct(length(w), w AS word))).word"
    keyed_aliases = aliases.selectExpr("*", f"{longest_word} AS _word")
    words = f"array_distinct({split_on_pattern(text_col, separator)})"
    explode_expr = (
        f"explode({f'array_append({words}, NULL)' if keep_all else words}) AS _word"
    )
    join_type = "left" if keep_all else "inner"
    if is_small(aliases):
        candidates = texts.selectExpr("*", explode_expr).join(
            F.broadcast(keyed_aliases), "_word", join_type
        )
    else:
        # Shuffle only the keys with the exploded words, then join the text back once per candidate alias.
        candidate_keys = texts.selectExpr(*key_cols, explode_expr).join(
            keyed_aliases, "_word", join_type
        )
        candidates = candidate_keys.filter("_word IS NULL OR alias IS NOT NULL").join(
            texts, list(key_cols)
        )
    return candidates.filter(f"_word IS NULL OR {has_phrase(text_col, 'alias')}").drop(
        "_word"
    )


def find_note_mentions(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per note and dictionary entry whose alias occurs anywhere in the note body."""
    texts = repartition_for_parallelism(notes, "file_name").selectExpr(
        "file_name", f"{normalize_text('body')} AS text"
    )
    return find_aliases(texts, ["file_name"], "text", dictionary).selectExpr(
        "file_name", "canonical", "alias"
    )


def get_known_aliases(
    dictionary: DataFrame, teams: DataFrame | None = None
) -> DataFrame:
    """Return the distinct dictionary aliases and normalised team names, with an ``in_dictionary`` flag."""
    aliases = dictionary.selectExpr("alias", "true AS in_dictionary")
    if teams is not None:
        team_names = teams.selectExpr(
            f"{normalize_text('team')} AS alias", "false AS in_dictionary"
        )
        aliases = aliases.unionByName(team_names.filter("alias != ''"))
    return aliases.groupBy("alias").agg(
        *named_columns(in_dictionary="max(in_dictionary)")
    )


def expand_aliases(teams: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return all aliases of each ``team``: its normalised name plus the aliases of every matching club.

    A club matches if one of its aliases occurs as a phrase in the team name, or vice versa.
    """
    team_names = (
        teams.select("team")
        .distinct()
        .selectExpr("team", f"{normalize_text('team')} AS name")
    )
    team_names = materialize_if_large(team_names.filter("name != ''"))
    self_aliases = team_names.selectExpr("team", "name AS alias")
    entries = dictionary.selectExpr("canonical", "alias AS entry")
    alias_in_name = find_aliases(team_names, ["team"], "name", dictionary).select(
        "team", "canonical"
    )
    name_in_alias = find_aliases(
        entries, ["canonical", "entry"], "entry", self_aliases
    ).select("team", "canonical")
    club_aliases = alias_in_name.unionByName(name_in_alias).join(
        broadcast_if_small(dictionary), "canonical"
    )
    return (
        club_aliases.selectExpr("team", "alias", "true AS in_dictionary")
        .unionByName(self_aliases.selectExpr("*", "false AS in_dictionary"))
        .groupBy("team", "alias")
        .agg(*named_columns(in_dictionary="max(in_dictionary)"))
    )


@dataclass(frozen=True)
class MatchAliases:
    """Alias lookup tables for detecting team mentions in passages.

    ``known``: alias, in_dictionary. ``by_match``: match_id and ``team_by_alias``, a map from each alias to
    the lowest ``team_no`` with that alias in the match.
    """

    known: DataFrame
    by_match: DataFrame

    @classmethod
    def of(cls, match_teams: DataFrame, dictionary: DataFrame) -> MatchAliases:
        """Build the lookup tables from the materialized, numbered teams of each match."""
        team_aliases = match_teams.join(
            prepare_lookup_side(expand_aliases(match_teams, dictionary)), "team"
        )
        first_team_per_alias = team_aliases.groupBy("match_id", "alias").agg(
            *named_columns(team_no="min(team_no)")
        )
        team_by_alias = "map_from_entries(collect_list(struct(alias, team_no)))"
        by_match = first_team_per_alias.groupBy("match_id").agg(
            *named_columns(team_by_alias=team_by_alias)
        )
        return cls(
            materialize_if_large(get_known_aliases(dictionary, match_teams)),
            materialize_if_large(by_match),
        )

    def stored(self) -> MatchAliases:
        """Return a materialized copy, for jobs that reuse the aliases across several steps."""
        return MatchAliases(materialize(self.known), materialize(self.by_match))
