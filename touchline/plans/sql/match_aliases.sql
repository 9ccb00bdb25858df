-- The aliases of each team of each match, with the pattern that finds them as a phrase.
SELECT match_id, team_no, alias, '(^|[^a-z0-9])' || alias || '([^a-z0-9]|$)' AS phrase
FROM match_teams JOIN team_aliases_used USING (team)
