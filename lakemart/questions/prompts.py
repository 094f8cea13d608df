"""Build model prompts from instructions, schema notes, recent chat history and the question."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.questions.guards import logged_requests

INSTRUCTIONS = "Write one SQL query."
SCHEMA_NOTES = "Retail core tables."
MAX_HISTORY_MESSAGES = 4
CHARS_PER_TOKEN = 4

# The prompt format the model was fine-tuned on. Chat history is rendered as SQL comments.
PROMPT_TEMPLATE = (
    "### Instructions:\n%s\n\n### Input:\n%s\n%s\nQuestion: %s\n\n### Response:\n"
)
HISTORY_HEADING = "\n-- Recent context (for reference only):\n"
MESSAGE_PREFIXES = {"user": "-- Previous question: ", "assistant": "-- Previous SQL: "}


def format_history(history: Column) -> Column:
    """Format recent messages oldest first, skipping unknown roles. Empty if there is no history."""
    prefixes = F.create_map(
        *(F.lit(text) for pair in MESSAGE_PREFIXES.items() for text in pair)
    )
    messages = (
        F.try_element_at(history, F.lit(-offset))
        for offset in range(MAX_HISTORY_MESSAGES, 0, -1)
    )
    lines = (
        F.concat(
            prefixes[message["role"]],
            F.coalesce(message["content"], F.lit("")),
            F.lit("\n"),
        )
        for message in messages
    )
    text = F.concat_ws("", F.lit(HISTORY_HEADING), *lines)
    return F.when(F.size(history) > 0, text).otherwise("")


def build_prompt(
    question: Column, context: Column, instructions: str, schema_notes: str
) -> Column:
    """Build the prompt up to the start of the response. `context` is the formatted chat history."""
    return F.format_string(
        PROMPT_TEMPLATE, F.lit(instructions), F.lit(schema_notes), context, question
    )


def estimate_tokens(text: Column | str) -> Column:
    """Estimate the token count from the number of characters."""
    return F.floor(F.length(text) / CHARS_PER_TOKEN).cast("int")


def prompt_context(spark: SparkSession, location: str) -> DataFrame:
    """Return each request's formatted history and a token estimate for history plus question."""
    token_estimate = estimate_tokens(F.concat_ws("", "history_text", "question"))
    return (
        logged_requests(spark, location)
        .withColumn("history_text", format_history(F.col("history")))
        .select("request_id", "history_text", token_estimate.alias("token_estimate"))
        .distinct()
    )
