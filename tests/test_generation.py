"""Tests for SQL generation with a caller-supplied model: prompt construction and error handling."""

import io
import json
from urllib.error import URLError

from lakemart.model.tables import SQL_REQUESTS
from lakemart.questions import generation
from lakemart.questions.answers import validate_requests
from lakemart.questions.generation import ModelFailure
from lakemart.sources.scratch import create_literal_df
from tests.support import collect_sorted_rows


def test_model_receives_full_prompts_for_valid_questions_only(spark):
    # Synthetic chat history.
    history = [
        {"role": "user", "content": "Sales?"},
        {"role": "assistant", "content": "SELECT 1"},
    ]
    records = [
        {"request_id": 1, "question": " By year? ", "history": history},
        {"request_id": 2, "question": "x; DROP it"},
    ]
    requests_df = create_literal_df(spark, records, SQL_REQUESTS.ddl)
    echoed_prompts_df = generation.generate_replies(
        requests_df, list, "NOTES", "RULES", tasks=1
    )
    assert collect_sorted_rows(echoed_prompts_df, "request_id", "reply") == [
        (
            1,
            "### Instructions:\nRULES\n\n### Input:\nNOTES\n"
            "\n-- Recent context (for reference only):\n"
            "-- Previous question: Sales?\n-- Previous SQL: SELECT 1\n"
            "\nQuestion: By year?\n\n### Response:\n",
        ),
        (2, None),
    ]


def test_http_model_posts_each_prompt(monkeypatch):
    def fake_urlopen(request, timeout):
        payload = json.loads(request.data)
        return io.StringIO(
            json.dumps({"response": f"{payload['model']}: {payload['prompt']}"})
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    model = generation.create_http_model("http://model.example.test/generate", "tuned")
    assert model(["a", "b"]) == ["tuned: a", "tuned: b"]


def test_http_model_reports_failures_and_truncation_per_prompt(monkeypatch):
    def fake_urlopen(request, timeout):
        prompt = json.loads(request.data)["prompt"]
        if error := {"down": URLError("refused"), "slow": URLError(TimeoutError())}.get(
            prompt
        ):
            raise error
        return io.StringIO(json.dumps({"response": "SELECT 1", "done_reason": prompt}))

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    model = generation.create_http_model("http://model.example.test", "m", 1, 100, 50)
    assert model(["down", "slow", "length", "long" * 60, "stop"]) == [
        ModelFailure.UNREACHABLE,
        ModelFailure.TIMEOUT,
        ModelFailure.CUT_OFF,
        ModelFailure.CUT_OFF,
        "SELECT 1",
    ]


def test_model_failure_sets_status_only_on_affected_request(spark):
    def fake_model(prompts: list[str]) -> list:
        return [
            next((f for f in ModelFailure if f.value in prompt), "SELECT 1")
            for prompt in prompts
        ]

    questions = ["unreachable", "timeout", "cut_off", "fine"]
    records = [
        {"request_id": n, "question": question} for n, question in enumerate(questions)
    ]
    requests_df = create_literal_df(spark, records, SQL_REQUESTS.ddl)
    replies_df = generation.generate_replies(requests_df, fake_model, "", tasks=1)
    statuses = collect_sorted_rows(
        validate_requests(replies_df), "request_id", "refusal.status"
    )
    assert statuses == [(0, 503), (1, 504), (2, 500), (3, None)]
