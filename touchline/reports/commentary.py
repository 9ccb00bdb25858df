"""Generate short commentary for each match with an LLM."""

from __future__ import annotations

import json
import logging
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame

from touchline.errors import InputError
from touchline.functions.numbers import format_decimal
from touchline.functions.sql import literal
from touchline.functions.text import filled
from touchline.operators.metrics import MetricTables
from touchline.operators.summary import (
    collect_leaders_by_type,
    build_compact_summary,
    compute_totals,
)
from touchline.reports.comments import with_verdicts
from touchline.reports.lines import format_sum_sql
from touchline.retrieval.display import pack_prompt_context
from touchline.sources.scratch import materialize

# Takes the system prompt and a match prompt; returns the generated text, or None if there is no response.
Model = Callable[[str, str], str | None]

SYSTEM_PROMPT = (
    "Redactas en español, para un cuerpo técnico, la lectura de un partido de fútbol en cuatro párrafos "
    "cortos: balance, equipos, jugadores y lección táctica. Apoya cada afirmación en un nombre o un número "
    "de los datos, y calla lo que no esté en ellos. Las notas son solo trasfondo: no las resumas ni las cites."
)
PROMPT_TEMPLATE = "DATOS (JSON)\n{payload}\n\nNOTAS\n{notes}"
NO_NOTES = "(ninguna)"

# Fallback commentary for matches with no usable model output.
FALLBACK_TEMPLATE = (
    "El partido se cerró con {goals} goles en {shots} tiros y un xG conjunto de {xg}, a lo largo de {events} "
    "eventos registrados. {busiest} fue el equipo que más intervino y nadie generó mejores ocasiones que "
    "{dangerous}. Con balón, el pase más fiable fue el de {precise}, con un {rate}% de acierto; sin él, "
    "{recovering} encabezó la cuenta de recuperaciones con {recoveries}. El ritmo alcanzó su punto más alto "
    "a partir del minuto {peak}, el primer tramo que conviene repasar en vídeo."
)
FALLBACK_PLAYERS_TEMPLATE = "{involved} fue quien más participó en el juego y {valuable} quien más valor aportó."

# After this many consecutive failed calls, the task assumes the model is down and fails so Spark can retry it.
_MAX_FAILED_CALLS = 5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChatModel:
    """HTTP client for a model served through a chat-completions API.

    Failed requests are retried with exponential backoff, up to ``attempts`` requests in total.
    """

    url: str
    name: str
    timeout_seconds: float = 300
    attempts: int = 3
    pause_seconds: float = 1
    max_tokens: int = 550
    temperature: float = 0.1

    def __call__(self, system_prompt: str, prompt: str) -> str | None:
        messages = [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": prompt},
        ]
        body = {
            "model": self.name,
            "messages": messages,
            "max_tokens": self.max_tokens,
            "temperature": self.temperature,
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)["choices"][0]["message"]["content"]
            except (
                OSError,
                HTTPException,
                ValueError,
                LookupError,
                TypeError,
            ) as error:
                _log.warning("No answer from model %s: %s", self.name, error)
        return None


def build_prompts(tables: MetricTables, contexts: DataFrame) -> DataFrame:
    """Build each match's ``prompt`` from its compact summary and as many ``contexts`` as fit the character budget."""
    prompt_sql = filled(PROMPT_TEMPLATE, notes=f"coalesce(block, {literal(NO_NOTES)})")
    prompt_inputs = build_compact_summary(tables).join(
        pack_prompt_context(contexts), "match_id", "left"
    )
    return prompt_inputs.selectExpr("match_id", f"{prompt_sql} AS prompt")


def draft_comments(
    tables: MetricTables,
    contexts: DataFrame,
    model: Model,
    open_calls: int | None = None,
) -> DataFrame:
    """Generate an unvalidated comment per match, with up to ``open_calls`` concurrent calls (default: one per core).

    Responses are materialized immediately so downstream steps and their retries do not repeat the model calls.
    The job fails if no prompt gets a response. Prompts are never skipped: an outage fails the task, which Spark
    attempts up to ``spark.task.maxFailures`` times before failing the job.
    """

    def run_inference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        consecutive_failures = 0
        for batch in batches:
            completions = []
            for prompt in batch["prompt"]:
                completions.append(model(SYSTEM_PROMPT, prompt))
                consecutive_failures = (
                    consecutive_failures + 1 if completions[-1] is None else 0
                )
                if consecutive_failures == _MAX_FAILED_CALLS:
                    raise InputError(
                        f"The model answered none of {consecutive_failures} prompts in a row."
                    )
            yield batch.assign(body=completions)

    num_partitions = open_calls or contexts.sparkSession.sparkContext.defaultParallelism
    prompts = build_prompts(tables, contexts).repartition(num_partitions, "match_id")
    responses = prompts.mapInPandas(
        run_inference, "match_id string, prompt string, body string"
    )
    drafts = materialize(
        responses.selectExpr(
            "*", "xxhash64(*) AS comment_id", "current_timestamp() AS created_at"
        )
    )
    prompt_count, response_count = drafts.selectExpr("count(*)", "count(body)").first()
    if prompt_count and not response_count:
        raise InputError(f"The model answered none of {prompt_count} prompts.")
    return drafts


def _build_fallback_comments(tables: MetricTables) -> DataFrame:
    team_comment_sql = filled(
        FALLBACK_TEMPLATE,
        xg=format_sum_sql("xg_total"),
        busiest="leaders.top_team_by_total_events.team",
        dangerous="leaders.top_team_by_xg.team",
        precise="leaders.top_team_by_pass_success.team",
        rate=format_decimal("leaders.top_team_by_pass_success.value"),
        recovering="leaders.top_team_by_recoveries.team",
        recoveries=format_decimal("leaders.top_team_by_recoveries.value"),
        peak="leaders.highest_intensity_interval.interval_start",
    )
    most_involved_col = "leaders.top_player_by_participation.player"
    most_valuable_col = "leaders.top_player_by_contribution.player"
    player_comment_sql = f"IF({most_involved_col} != '', {filled(FALLBACK_PLAYERS_TEMPLATE, involved=most_involved_col, valuable=most_valuable_col)}, NULL)"
    match_stats = compute_totals(tables.teams).join(
        collect_leaders_by_type(tables), "match_id"
    )
    return match_stats.selectExpr(
        "match_id",
        f"concat_ws(' ', {team_comment_sql}, {player_comment_sql}) AS stand_in",
    )


def generate_commentary(
    tables: MetricTables,
    contexts: DataFrame,
    model: Model | None = None,
    open_calls: int | None = None,
) -> DataFrame:
    """Return one commentary ``body`` per match, with its ``prompt`` and ``origin``.

    The origin is 'model' if the model's response passed the quality checks. It is 'template' if no model was
    given, the model did not respond or the response failed a check; ``model_verdict`` records the reason.
    """
    if model:
        responses = with_verdicts(
            draft_comments(tables, contexts, model, open_calls), tables
        ).selectExpr(
            "match_id",
            "prompt",
            "body",
            "IF(body IS NULL, 'no_answer', verdict) AS model_verdict",
        )
    else:
        responses = build_prompts(tables, contexts).selectExpr(
            "*", "string(NULL) AS body", "'no_model' AS model_verdict"
        )
    return responses.join(_build_fallback_comments(tables), "match_id").selectExpr(
        "match_id",
        "IF(model_verdict = 'accepted', body, stand_in) AS body",
        "IF(model_verdict = 'accepted', 'model', 'template') AS origin",
        "model_verdict",
        "prompt",
    )
