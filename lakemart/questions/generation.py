"""Generate SQL from questions using batch LLM inference.

A model is any callable that maps a batch of prompts to replies and can be serialized to the
executors. Use `create_http_model` for one served over HTTP. The library does not bundle a model.
"""

import json
import sys
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from enum import Enum
from http.client import HTTPException

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.questions.guards import OK, screen, strip_whitespace
from lakemart.questions.prompts import (
    CHARS_PER_TOKEN,
    INSTRUCTIONS,
    format_history,
    build_prompt,
)
from lakemart.session import get_shuffle_partitions
from lakemart.sources.scratch import materialize

# Pickle this module by value so the executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ModelFailure(Enum):
    """Failure reason that a model returns in place of the reply to a single prompt."""

    UNREACHABLE = "unreachable"
    TIMEOUT = "timeout"
    CUT_OFF = "cut_off"


Model = Callable[[Sequence[str]], Sequence[str | ModelFailure | None]]


def create_http_model(
    url: str,
    name: str,
    timeout: float = 300,
    context_tokens: int = 8192,
    reply_tokens: int = 1024,
    temperature: float = 0,
    stop: Sequence[str] = (";", "###"),
) -> Model:
    """Create a model for an endpoint that takes `{model, prompt, options}` and returns `{response}`.

    A failed call affects only its own prompt. If a prompt leaves no room for the reply within
    `context_tokens`, or its reply reaches `reply_tokens`, that prompt gets `ModelFailure.CUT_OFF`
    so truncated output is never treated as complete.
    """
    token_limits = {"num_ctx": context_tokens, "num_predict": reply_tokens}
    options = {**token_limits, "temperature": temperature, "stop": list(stop)}
    max_prompt_tokens = context_tokens - reply_tokens

    def request_completion(prompt: str) -> str | ModelFailure | None:
        if len(prompt) // CHARS_PER_TOKEN > max_prompt_tokens:
            return ModelFailure.CUT_OFF
        body = {"model": name, "prompt": prompt, "stream": False, "options": options}
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(url, json.dumps(body).encode(), headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                reply = json.load(response)
        except (OSError, HTTPException, json.JSONDecodeError) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            return ModelFailure.TIMEOUT if timed_out else ModelFailure.UNREACHABLE
        is_truncated = (
            reply.get("done_reason") == "length"
            or reply.get("prompt_eval_count", 0) > max_prompt_tokens
        )
        return ModelFailure.CUT_OFF if is_truncated else reply.get("response")

    return lambda prompts: [request_completion(prompt) for prompt in prompts]


def generate_replies(
    requests: DataFrame,
    model: Model,
    schema_notes: str,
    instructions: str = INSTRUCTIONS,
    tasks: int | None = None,
) -> DataFrame:
    """Add the model's `reply` or `model_fault` to each request; both are null if screening fails.

    Prompts are deduplicated and spread over `tasks` partitions. Replies are materialized, so
    actions on the result never call the model again. The long schema notes are added to each
    prompt after repartitioning to keep them out of the shuffle.
    """
    tasks = tasks or get_shuffle_partitions(requests.sparkSession)
    prompt_parts = F.array(
        strip_whitespace("question"), format_history(F.col("history"))
    )
    prompt_id = F.when(screen("question") == OK, F.sha2(F.to_json(prompt_parts), 256))
    keyed_requests = requests.drop("reply", "model_fault").withColumn(
        "prompt_id", prompt_id
    )

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            outputs = model(batch["prompt"].tolist())
            yield batch[["prompt_id"]].assign(
                reply=[
                    None if isinstance(output, ModelFailure) else output
                    for output in outputs
                ],
                model_fault=[
                    output.value if isinstance(output, ModelFailure) else None
                    for output in outputs
                ],
            )

    prompt = build_prompt(
        F.col("parts")[0], F.col("parts")[1], instructions, schema_notes
    )
    replies = (
        keyed_requests.select("prompt_id", prompt_parts.alias("parts"))
        .dropna()
        .distinct()
        .repartition(tasks, "prompt_id")
        .select("prompt_id", prompt.alias("prompt"))
        .mapInPandas(
            predict_batches, "prompt_id string, reply string, model_fault string"
        )
    )
    return keyed_requests.join(
        materialize(replies, "replies"), "prompt_id", "left"
    ).drop("prompt_id")
