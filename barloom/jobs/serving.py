"""Publish responses to logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.models.bundle import ModelBundle
from barloom.operators.serving import answer_index_requests
from barloom.sources.reports import write_json


def publish_index_answers(
    requests: DataFrame,
    constituents: DataFrame,
    bars: DataFrame,
    model: ModelBundle,
    out: str,
) -> DataFrame:
    """Return responses to index requests, and overwrite ``out/answer_symbols`` with the contributing symbols.

    The symbols are written once per index and interval, by descending weight, rather than once per request.
    """
    responses = answer_index_requests(requests, constituents, bars, model)
    write_json(responses.symbols(), f"{out}/answer_symbols")
    return responses.answers
