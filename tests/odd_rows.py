"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import (
    KICK_OFF,
    Record,
    make_event,
    name,
    sent,
    make_shot,
    make_starting_xi,
)

_random = random.Random(7)
_pick = _random.choice

LONG_NAME = "Club " + "muy " * 80 + "largo"
FIXTURES = {
    "007": ["Peña Norte", "Sur/Este 100%"],
    "7": ["Sur/Este 100%", "Ñ"],
    "m/1 %41": ["Peña Norte", "PEÑA NORTE", "", "Peña Norte\t", LONG_NAME],
    "": ["Peña Norte", "Ñ"],
    "late": ["Ñ", "Peña Norte"],
}
MATCH_IDS = [*FIXTURES, "007 ", "unknown", "blank", "lineup only"]


def _random_point() -> list[float | None] | None:
    x = _pick([-3.0, 0.0, 39.99, 40.0, 60.25, 79.99, 80.0, 110.5, 125.0])
    return _pick(
        [[x, _pick([-1.0, 10.0, 44.5, 80.0])]] * 6 + [None, [], [x], [None, 5.0]]
    )


def _random_event(match_id: str) -> Record:
    team = _pick(FIXTURES[match_id])
    players = ["Ana", " Ana ", "ANA", "Éva", "Zoe", "", None]
    event_types = ["Pass"] * 6 + [
        " PASS ",
        "Shot",
        "Shot",
        "Carry",
        "Pressure",
        "Pressure",
        "Ball Recovery",
        "Duel",
    ]
    event_types += [
        "Interception",
        "Dribble",
        "Foul Committed",
        "Foul Won",
        "Own Goal Against",
        "Clearance",
        "Pass\t",
        None,
    ]
    day_offset = 70 if match_id == "late" else _pick([0] * 20 + [90])
    return make_event(
        _pick(event_types),
        _pick([team] * 20 + [f" {team} ", None]),
        id=_pick([f"e{_random.randrange(90)}"] * 20 + [" e1 ", "E1", "", None]),
        match_id=_pick([match_id] * 20 + [f" {match_id} ", None]),
        sent_at=KICK_OFF
        + timedelta(
            days=day_offset,
            minutes=_pick([0, 5, 10, 25, 41]),
            microseconds=_pick([0, 0, 1]),
        ),
        index=_pick([*range(-1, 40), None]),
        period=_pick([1, 1, 1, 2, None]),
        minute=_pick([0, 0, 0, 1, 4, 5, 6, 130, 131, -1, None]),
        second=_pick([0, 0, 3, 5, 6, 59, None]),
        player_=name(_pick(players), _pick([1, 2, 3] + [None] * 30)),
        position=_pick([name("Wing"), name(" Back "), name(None), None]),
        possession=_pick([1, 2, 3, None]),
        possession_team=name(_pick(FIXTURES[match_id])),
        play_pattern=_pick([name("Open"), name("Corner"), None]),
        location=_random_point(),
        obv_total_net=_pick([None, None, 0.0005, -0.0005, 0.012, -0.25]),
        pass_={
            "recipient": name(_pick(players)),
            "outcome": _pick([None, None, name(None), name("Out"), name("")]),
            "height": name(_pick(["High", " High ", "high", "Ground"])),
            "length": _pick([None, 3.5, 12.0, 40.25]),
            "end_location": _random_point(),
            "shot_assist": _pick([True, False, None]),
        },
        carry={"end_location": _random_point()},
        shot={
            "xg": _pick([None, 0.0625, 0.1, 0.3335]),
            "outcome": name(_pick([" GOAL ", "Saved", None])),
            "key_pass_id": _pick([f" e{_random.randrange(90)}", "", None]),
        },
        dribble={"outcome": name(_pick(["Complete", "Incomplete"]))},
    )


EVENTS = sent(
    [
        *(_random_event(match_id) for match_id in FIXTURES for _ in range(220)),
        *[
            make_starting_xi(
                "Peña Norte", [*"ABCDEFGHIJ", None], match_id="007", id="xi"
            )
        ]
        * 3,
        make_starting_xi("Peña Norte", ["A"], 352, match_id="007"),
        make_starting_xi("Albión", ["Solo"], match_id="7", minute=None),
        make_starting_xi(" ", ["Blank"], match_id="7", id=None),
        make_starting_xi(None, ["Nobody's"], match_id="7"),
        make_starting_xi("Ñ", [], match_id="late"),
        make_starting_xi("Ñ", ["Lost"], match_id=None),
        make_starting_xi("Ñ", ["Early"], match_id="lineup only", minute=999),
        make_shot("Goal", team=" ", player=None, match_id="blank"),
    ]
)


def _build_payload(message: Record, **overrides: object) -> str:
    return json.dumps(
        {
            key: value
            for key, value in message.items()
            if key not in ("message_id", "sent_at")
        }
        | overrides
    )


_VALID_EVENT = EVENTS[-1]
_PAYLOADS = [
    *(
        None,
        "",
        "42",
        "null",
        "heartbeat",
        f"[{_build_payload(_VALID_EVENT)}]",
        _build_payload(_VALID_EVENT)[:-1],
        "{}",
    ),
    *(_build_payload(_VALID_EVENT, minute=minute) for minute in (7.0, "7", 2**40)),
    *(
        _build_payload(_VALID_EVENT, obv_total_net=value)
        for value in (" +.5e1 ", "0,04", "NaN", "", "-0.0004", 2, True, [1])
    ),
    _build_payload(_VALID_EVENT, match_id=7, note="😀\n"),
    _build_payload(_VALID_EVENT, type="Shot"),
]
MESSAGES = [
    (event["message_id"], event["sent_at"], event["match_id"], _build_payload(event))
    for event in EVENTS
]
MESSAGES += [
    (-i, KICK_OFF, "unknown_match", payload) for i, payload in enumerate(_PAYLOADS)
]

_PAYLOADS_WITHOUT_MATCH_ID = [
    json.dumps(
        {k: v for k, v in json.loads(_build_payload(e)).items() if k != "match_id"}
    )
    for e in EVENTS[-60:]
]
FILES = [
    ("a/007.json", " \n[" + ",\n".join(_PAYLOADS_WITHOUT_MATCH_ID) + "]\n"),
    ("b/007.json", "\r\n\r\n" + "\r\n \r\n".join(_PAYLOADS_WITHOUT_MATCH_ID[:9])),
    (
        "mixed.final.json",
        "\n".join(
            _build_payload(_VALID_EVENT, match_id=match_id)
            for match_id in (None, "", 7, " 7 ")
        ),
    ),
    ("empty_event.json", '[{}, { }, {"index": 2.0}, {"index": -1}]'),
    ("nothing.json", "[]"),
    ("blank.json", " \n"),
    ("cut.json", "[" + _PAYLOADS_WITHOUT_MATCH_ID[0]),
    ("scalar.json", '[{}, "{}"]'),
    ("hole.json", "[{}, null]"),
    ("bad_line.json", "\n\n{}\n\n{} {}\n[]"),
    ("other.JSON", "{}"),
]

_WORDS = (
    "Peña Norte|peña-NORTE|nortes|norteño|sur este|Ñ|añejo|los rojos|Albión|xG|glosario|zonas|pipeline|dragón|"
    "lectura táctica|informe|contexto|partido|perfil|jugador Ana|de|y|la|EQUIPO = norte|tipo_documento: equipo|"
    "ΟΔΌ|数据|3,5|😀|\n|\r\n|\n\n|\n \xa0\n|\t|\n# Corto\n|\n  # uno dos tres cuatro cinco seis\n|\nFuente: x\n"
).split("|")


def _random_text(num_words: int) -> str:
    return " ".join(_random.choices(_WORDS, k=num_words))


NOTES = [
    *((f"nota_{i}.md", _random_text(_pick([3, 12, 40]))) for i in range(40)),
    ("copia_a.md", "# Norte #\n\nLos rojos presionan alto en cada partido."),
    ("copia_b.md", "# Norte #\n\nLos rojos presionan alto en cada partido."),
    (
        "l'éQUIPE_2do_b.md",
        "#  \r\rsolo xG\r\rtres palabras solas\r\r# Tarde\rclave: valor\r\ra b c d\r",
    ),
    ("tubo.md", "el pipeline de datos del partido"),
    ("vacía.md", ""),
    ("otra.txt", "Peña Norte"),
]

_TITLES = [
    None,
    "",
    " \xa0",
    "Peña Norte",
    "peña  norte!",
    "Norte B",
    "Glosario",
    "¿?",
    "¡!",
    "Zo",
    "Albión",
    "Otro",
]
CANDIDATES = [
    {
        "candidate_id": i,
        "match_id": _pick(MATCH_IDS),
        "doc_id": _pick([None, "", "d1", "d2", f"n{i}", "norte_3"]),
        "source": _pick([None, "", "notas/guia.md", "notas/guia.md", "albión.md"]),
        "title": _pick(_TITLES),
        "score": _pick([None, -0.0, 0.0, 0.25, 0.5]),
        "text": _pick(
            [
                None,
                "",
                "# Corto",
                _random_text(1),
                _random_text(2),
                _random_text(4),
                _random_text(_pick([8, 8, 90])),
            ]
        ),
    }
    for i in range(300)
]
CANDIDATES += [
    {"candidate_id": 300 + i, "match_id": "tiny", "title": "", "source": ""}
    for i in range(220)
]

_TOPICS = "RECUPERÓ particip obv xg pases tramo shot foul gol lineup alineación".split()
QUESTIONS = [
    (i, KICK_OFF, match_id, question)
    for i, (match_id, question) in enumerate(
        (m, q) for m in [*MATCH_IDS, None] for q in [*_TOPICS, None]
    )
]

_ENDINGS = [
    "",
    "ana 3",
    "PEÑA NORTE ٣",
    "éva",
    "nadie 3",
    "Algunas posibles preguntas: 3",
    "<b>&amp; \"'\r\n3 ñ",
]
_BODIES = [
    None,
    *(
        f"\xa0{'x' * size}{suffix}"
        for size in (0, 345, 349, 400)
        for suffix in _ENDINGS
    ),
]
COMMENTS = [
    (
        i,
        KICK_OFF + timedelta(seconds=_pick([0, 0.9, 5])),
        _pick([*MATCH_IDS, None]),
        body,
    )
    for i, body in enumerate(_BODIES * 2)
]

TABLES = {
    "match_events": EVENTS,
    "topic_messages": MESSAGES,
    "match_files": FILES,
    "context_docs": NOTES,
    "context_candidates": CANDIDATES,
    "match_questions": QUESTIONS + QUESTIONS[:5],
    "draft_comments": COMMENTS,
    "teams": [
        (2, "Peña Norte", "Second", "direct", "x"),
        (1, "Peña Norte", None, ' "calm", \\ wide ', "line\nbreaks\r\nof\rall kinds"),
        (3, " ñ\t", "#Padded", "", "null"),
        (4, None, None, None, None),
        (5, "", "Blank", None, None),
    ],
    "players": [
        (1, "Ana", "Peña Norte", "forward", None),
        (2, "Ana", "Peña Norte", "keeper", "tall"),
        (3, "Eva", "Ñ", "defender", "lost accent"),
        (4, "zoe ", "Ñ", "defender", "padded"),
        (5, None, "Ñ", "keeper", "nameless"),
    ],
    "team_aliases": [
        ("peña norte", "peña norte"),
        ("peña norte", "norte"),
        ("peña norte", "los rojos"),
        ("norte b", "norte b"),
        ("norte b", "los rojos"),
        ("sur este", "real sur este 100 fc"),
        ("sur este", "sur este"),
        ("eñe", "ñ"),
    ],
    "catalog_entries": [
        (1, "zone", "final_third", None),
        (2, "zone", "final_third", "repeated"),
        (3, "zone", "Unknown", "other case"),
        (4, "event_type", "SHOT", "first"),
        (5, "event_type", "Shot", "second"),
        (6, "event_type", " Pass", "padded"),
        (7, "event_type", "Duel", None),
        (8, "metric", "goals", "scored"),
        (9, "fallback", "", "empty term"),
        (10, "fallback", None, "no term"),
        (11, "fallback", "apuntes de zonas", "Sobre zonas"),
        (12, "fallback", "norte", "Sobre los rojos"),
        (13, "fallback", "peña norte", "Sobre Peña Norte"),
        (14, "fallback", "glosario", None),
    ],
    "search_queries": [
        *(
            (i, _random_text(_pick([1, 3, 9])), _pick([None, 1, 3, 10]))
            for i in range(20)
        ),
        *[
            (20, None, 3),
            (21, "", 3),
            (22, "inaudito", 3),
            (23, "PRESIONAN alto", 0),
            (24, "presionan alto", 1),
        ],
    ],
    "documents": [(i, body) for i, (_, body) in enumerate(NOTES)] + [(-1, None)],
    "benchmark": [(i, _random_text(15)) for i in range(5)] + [(5, None)],
}
