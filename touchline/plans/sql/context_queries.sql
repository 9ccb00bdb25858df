WITH on_teams AS (
    SELECT match_id,
           flatten(list([team, team || ' contexto tactico analisis partido xG presiones recuperaciones']
                        ORDER BY team_no)) AS texts
    FROM match_teams
    GROUP BY match_id
), listed AS (
    SELECT match_id, list_filter(coalesce(texts, []) || [
        'estilo tactico ' || nullif(top_team_by_total_events, ''),
        'recuperaciones presion contexto tactico '
            || nullif(nullif(top_team_by_recoveries, top_team_by_total_events), ''),
        'perfil jugador ' || nullif(top_player_by_participation, ''),
        'metricas xG OBV presiones recuperaciones tiros pases',
        'intensidad temporal zonas progresion lectura tactica',
        'como interpretar informe partido datos Kafka Spark RAG'
    ], lambda text: text IS NOT NULL) AS searches
    FROM match_summary LEFT JOIN on_teams USING (match_id)
    WHERE status = 'ok'
)
SELECT match_id, generate_subscripts(searches, 1)::INT AS query_no, unnest(searches) AS query_text FROM listed
