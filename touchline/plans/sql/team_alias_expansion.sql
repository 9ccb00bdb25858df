SELECT team, alias, alias IN (SELECT alias FROM team_aliases) AS in_dictionary
FROM team_aliases_used SEMI JOIN clean_events USING (team)
