"""Shared utilities for the two text classifiers: bounded sampling, an optimiser, and scoring in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import select_texts
from touchline.llm.words import batch_texts


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of ``candidates`` by a hash of ``doc_id`` and join their texts.

    Ids are sampled before any text is read, which bounds the broadcast size and avoids shuffling the corpus.
    """
    sampled = (
        candidates.distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), *candidates.columns)
        .limit(max_rows)
    )
    return select_texts(docs).join(F.broadcast(sampled), "doc_id")


def map_texts(
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_column: str = "text",
) -> Column:
    """Apply ``batch_fn`` to ``text_column`` in Arrow batches of bounded size. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in batch_texts(texts)])

    return F.arrow_udf(apply, result_type)(F.col(text_column).cast("string"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) whose learning rate decays linearly to zero over ``total_steps``.

    Updates ``parameters`` in place.
    """

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, total_steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = total_steps
        self._taken = 0

    def step(self, *gradients: np.ndarray | float) -> None:
        """Perform one optimisation step, given one gradient per parameter."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._taken)
                / (np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8)
            )
