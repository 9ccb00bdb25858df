-- A search for each team's name, in the place of the saved searches.
SELECT DISTINCT team AS query_id, team AS query_text, 5 AS k FROM clean_events WHERE team != ''
