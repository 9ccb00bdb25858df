"""DDL schemas for the event feed, input tables and output tables."""

# Every categorical value in the feed is an id/name struct; points are [x, y] or [x, y, height].
_ID_NAME_TYPE = "struct<id: int, name: string>"
_POINT_TYPE = "array<double>"

# Schema of a raw event from the data provider. All fields are optional.
EVENT_SCHEMA = f"""
    id string, match_id string, index int, period int, timestamp string, minute int, second int,
    type {_ID_NAME_TYPE}, possession int, possession_team {_ID_NAME_TYPE}, play_pattern {_ID_NAME_TYPE},
    team {_ID_NAME_TYPE}, player {_ID_NAME_TYPE}, position {_ID_NAME_TYPE}, location {_POINT_TYPE}, duration double,
    obv_for_after double, obv_for_before double, obv_for_net double,
    obv_against_after double, obv_against_before double, obv_against_net double, obv_total_net double,
    tactics struct<
        formation: int, lineup: array<struct<player: {_ID_NAME_TYPE}, position: {_ID_NAME_TYPE}, jersey_number: int>>>,
    pass struct<
        recipient: {_ID_NAME_TYPE}, length: double, angle: double, height: {_ID_NAME_TYPE}, end_location: {_POINT_TYPE},
        body_part: {_ID_NAME_TYPE}, type: {_ID_NAME_TYPE}, outcome: {_ID_NAME_TYPE}, technique: {_ID_NAME_TYPE},
        cross: boolean, switch: boolean, cut_back: boolean, through_ball: boolean, deflected: boolean,
        shot_assist: boolean, goal_assist: boolean, assisted_shot_id: string>,
    shot struct<
        xg: double, end_location: {_POINT_TYPE}, key_pass_id: string,
        outcome: {_ID_NAME_TYPE}, body_part: {_ID_NAME_TYPE}, type: {_ID_NAME_TYPE}, technique: {_ID_NAME_TYPE},
        first_time: boolean, one_on_one: boolean, open_goal: boolean, follows_dribble: boolean>,
    carry struct<end_location: {_POINT_TYPE}>,
    dribble struct<outcome: {_ID_NAME_TYPE}, overrun: boolean, nutmeg: boolean>,
    duel struct<type: {_ID_NAME_TYPE}, outcome: {_ID_NAME_TYPE}>,
    foul_committed struct<card: {_ID_NAME_TYPE}, type: {_ID_NAME_TYPE}, penalty: boolean, advantage: boolean>,
    foul_won struct<defensive: boolean, penalty: boolean>,
    interception struct<outcome: {_ID_NAME_TYPE}>,
    ball_receipt struct<outcome: {_ID_NAME_TYPE}>,
    ball_recovery struct<offensive: boolean, recovery_failure: boolean>,
    clearance struct<body_part: {_ID_NAME_TYPE}, aerial_won: boolean>,
    goalkeeper struct<type: {_ID_NAME_TYPE}, outcome: {_ID_NAME_TYPE}, position: {_ID_NAME_TYPE}, technique: {_ID_NAME_TYPE}>
"""

MESSAGES_SCHEMA = (
    "message_id bigint, sent_at timestamp, message_key string, payload string"
)
ARCHIVE_SCHEMA = f"message_id bigint, sent_at timestamp, {EVENT_SCHEMA}"
REJECTED_EVENTS_SCHEMA = f"{ARCHIVE_SCHEMA}, reasons string"

MATCH_FILES_SCHEMA = "file_path string, body string"
QUARANTINED_FILES_SCHEMA = (
    "file_path string, format string, first_bad_line int, body string"
)
NOTES_SCHEMA = "file_name string, body string"

TEAM_SHEET_SCHEMA = (
    "team string, coach string, tactical_style string, historical_context string"
)
PLAYER_SHEET_SCHEMA = (
    "player string, team string, position_group string, player_profile string"
)
TEAM_ALIASES_SCHEMA = "canonical string, alias string"
GLOSSARY_SCHEMA = "kind string, term string, description string"

LINEUPS_SCHEMA = """
    match_id string, team_id int, team string, formation int,
    player_id int, player string, position_id int, position string, jersey_number int
"""

ENRICHED_EVENTS_SCHEMA = """
    message_id bigint, event_id string, match_id string, event_index int, period int, timestamp string,
    minute int, second int, event_type string, event_type_raw string, possession int,
    possession_team_id int, possession_team string, play_pattern string, team_id int, team string,
    player_id int, player string, position_id int, position string,
    x double, y double, end_x double, end_y double, location_zone string, duration double,
    pass_outcome string, pass_height string, pass_type string, pass_recipient string,
    pass_length double, pass_angle double, pass_shot_assist boolean, pass_goal_assist boolean,
    shot_xg double, shot_outcome string, shot_body_part string, shot_type string,
    dribble_outcome string, duel_type string, duel_outcome string, foul_card string,
    interception_outcome string, ball_receipt_outcome string, keeper_type string, keeper_outcome string,
    obv_total_net double, event_value double,
    is_pass int, is_successful_pass int, is_shot int, is_goal int, is_foul_committed int, is_foul_won int,
    is_ball_recovery int, is_pressure int, is_interception int, is_clearance int, is_carry int,
    is_dribble int, is_successful_dribble int, is_duel int, is_final_third_event int,
    is_attacking_third_entry int, is_shot_assist int, is_goal_assist int,
    coach string, tactical_style string, historical_context string,
    position_group string, player_profile string
"""

TEAM_METRICS_SCHEMA = """
    match_id string, team string, coach string, tactical_style string,
    total_events bigint, passes bigint, successful_passes bigint, shots bigint, goals bigint,
    xg_total double, fouls_committed bigint, fouls_won bigint, ball_recoveries bigint, pressures bigint,
    interceptions bigint, clearances bigint, carries bigint, dribbles bigint, successful_dribbles bigint,
    final_third_events bigint, attacking_third_entries bigint, avg_event_x double,
    event_value_total double, obv_total_net double, pass_success_rate double
"""

PLAYER_METRICS_SCHEMA = """
    match_id string, team string, player string, position string,
    position_group string, player_profile string,
    participation_total bigint, passes bigint, successful_passes bigint, shots bigint, goals bigint,
    xg_total double, shot_assists bigint, goal_assists bigint, ball_recoveries bigint, pressures bigint,
    interceptions bigint, clearances bigint, successful_dribbles bigint, fouls_committed bigint,
    fouls_won bigint, avg_event_x double, game_contribution double, obv_total_net double,
    pass_success_rate double
"""

INTERVAL_METRICS_SCHEMA = """
    match_id string, team string, minute_interval_start bigint, minute_interval_end bigint,
    events_in_interval bigint, passes_in_interval bigint, shots_in_interval bigint,
    goals_in_interval bigint, recoveries_in_interval bigint, pressures_in_interval bigint,
    xg_in_interval double, interval_value double
"""

# Schemas of the Parquet tables in a data folder, keyed by table name.
INPUT_TABLE_SCHEMAS = {
    "match_events": ARCHIVE_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "match_files": MATCH_FILES_SCHEMA,
    "context_docs": NOTES_SCHEMA,
    "context_candidates": """
        candidate_id bigint, match_id string, doc_id string, source string, title string,
        score double, text string
    """,
    "match_questions": "question_id bigint, asked_at timestamp, match_id string, question string",
    "draft_comments": "comment_id bigint, created_at timestamp, match_id string, body string",
    "teams": f"line_no bigint, {TEAM_SHEET_SCHEMA}",
    "players": f"line_no bigint, {PLAYER_SHEET_SCHEMA}",
    "team_aliases": TEAM_ALIASES_SCHEMA,
    "catalog_entries": f"line_no bigint, {GLOSSARY_SCHEMA}",
    "search_queries": "query_id bigint, query_text string, k int",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}
