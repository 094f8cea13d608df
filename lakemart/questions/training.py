"""Build training examples for the SQL model from questions with hand-written gold SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.keys import add_shuffled_row_numbers
from lakemart.questions.guards import logged_requests
from lakemart.questions.prompts import (
    INSTRUCTIONS,
    SCHEMA_NOTES,
    estimate_tokens,
    build_prompt,
)
from lakemart.sources.scratch import new_scratch_path

EOS_TOKEN = "</s>"
SPLIT_SEED = 42
TEST_SPLIT_DIVISOR = 10
# Token thresholds for approaching and exceeding the maximum training sequence length.
TOKEN_LIMITS = (2800, 3056)


def select_gold_pairs(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have both a question and gold SQL."""
    return requests.select("request_id", "question", "gold_sql").dropna().distinct()


def with_split(pairs: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Assign a random 10% of the pairs (rounded up) to "test" and the rest to "train".

    The split is deterministic for a given seed and set of IDs, regardless of row order.
    """
    shuffled = add_shuffled_row_numbers(pairs, "position", ["request_id"], seed)
    split = F.when(F.col("position") % TEST_SPLIT_DIVISOR == 1, "test").otherwise(
        "train"
    )
    return shuffled.withColumn("split", split).drop("position")


def with_example_text(
    pairs: DataFrame,
    instructions: str = INSTRUCTIONS,
    schema_notes: str = SCHEMA_NOTES,
    eos_token: str = EOS_TOKEN,
) -> DataFrame:
    """Add `example_text`: the prompt followed by the gold SQL and the EOS token."""
    prompt = build_prompt(F.col("question"), F.lit(""), instructions, schema_notes)
    return pairs.withColumn(
        "example_text", F.concat(prompt, "gold_sql", F.lit(eos_token))
    )


def training_examples(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the examples to a new directory, partitioned by train/test `split`, and return them."""
    pairs = with_split(select_gold_pairs(logged_requests(spark, location)))
    examples = with_example_text(pairs).select("request_id", "example_text", "split")
    output = output or new_scratch_path(spark, "training-examples")
    examples.write.parquet(output, partitionBy="split")
    return spark.read.schema(examples.schema).parquet(output)


def training_length_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return one row of token length statistics and the number of examples over each limit."""
    examples = with_example_text(select_gold_pairs(logged_requests(spark, location)))
    return examples.select(estimate_tokens("example_text").alias("tokens")).selectExpr(
        "count(*) AS examples",
        "min(tokens) AS min_tokens",
        "max(tokens) AS max_tokens",
        "CAST(sum(tokens) DIV nullif(count(*), 0) AS int) AS avg_tokens",
        *(f"count_if(tokens > {limit}) AS over_{limit}" for limit in TOKEN_LIMITS),
    )
