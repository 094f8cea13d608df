"""Toxicity detection with a chain of linear classifiers, one per category (Read et al., 2011).

Each classifier takes a text's word-prefix features and the probabilities predicted by earlier
classifiers. Training uses out-of-fold probabilities, from models that never saw the document,
so later classifiers weight them according to their accuracy on unseen text.

Feature counting and per-model feature selection run in Spark. Only occurrences of the selected
features in the bounded training sample are collected to the driver to fit the weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm import arrays
from lakemart.llm.arrays import Batches
from lakemart.llm.corpus import contents, assign_doc_ids
from lakemart.llm.linear import Examples, LinearModel, character_classes, fit
from lakemart.llm.steps import interim_steps

# A feature is selected if it is over _MIN_LIFT times as frequent in positives as in negatives and
# its likelihood-ratio statistic is at least _MIN_EVIDENCE (a p-value of roughly 1e-5).
_MIN_LIFT = 4
_MIN_EVIDENCE = 18.0
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in the order in which they are applied."""

    categories: tuple[str, ...]
    links: tuple[LinearModel, ...]

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities, all 0 for null or blank text."""
        vocabulary = arrays.distinct(
            np.concatenate([model.features for model in self.links])
        )

        @F.arrow_udf(", ".join(f"`{name}` double" for name in self.categories))
        def classify(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            char_classes = character_classes()
            for text_array in text_arrays:
                batches = arrays.slices(
                    [pa.record_batch({"content": text_array})], _SLICE_BYTES
                )
                example_batches = (
                    Examples.of(batch["content"].to_pylist(), vocabulary, char_classes)
                    for batch in batches
                )
                probs = np.hstack(
                    [self._apply(examples) for examples in example_batches]
                )
                yield pa.StructArray.from_arrays(probs, self.categories)

        return classify(F.coalesce(text, F.lit("")).cast("binary"))

    def _apply(self, examples: Examples) -> np.ndarray:
        probs = []
        for model in self.links:
            probs.append(model.predict(examples, probs))
        return np.array(probs) * (examples.words > 0)


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each stratum and feature."""
    char_classes = character_classes()
    for batch in batches:
        strata = batch["stratum"].to_numpy()
        for stratum in arrays.distinct(strata):
            for rows in arrays.slices(
                [batch.filter(strata == stratum)], 4 * _SLICE_BYTES
            ):
                examples = Examples.of(rows["content"].to_pylist(), None, char_classes)
                features, counts = np.unique(examples.features, return_counts=True)
                stratum_ids = np.full(len(counts), stratum)
                yield pa.record_batch(
                    {"stratum": stratum_ids, "feature": features, "count": counts}
                )


def _extract_features(batches: Batches, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count and the `known` features it contains."""
    char_classes = character_classes()
    for batch in arrays.slices(batches, _SLICE_BYTES):
        examples = Examples.of(batch["content"].to_pylist(), known, char_classes)
        offsets = np.searchsorted(examples.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        with_word_counts = batch.drop_columns("content").append_column(
            "words", pa.array(examples.words)
        )
        yield with_word_counts.append_column(
            "found", pa.ListArray.from_arrays(offsets, examples.features)
        )


def _select_discriminative_features(
    feature_counts: DataFrame,
    stratum_sizes: dict[int, int],
    pos_strata: list[int],
    neg_strata: list[int],
) -> np.ndarray:
    """Return all features that distinguish a category's positive strata from its negative strata."""
    n_pos, n_neg = (
        sum(stratum_sizes[stratum] for stratum in strata)
        for strata in (pos_strata, neg_strata)
    )
    if not (n_pos and n_neg):
        return np.empty(0, np.int64)

    def count_documents(strata: list[int]) -> Column:
        return F.sum(F.when(F.col("stratum").isin(strata), F.col("count")).otherwise(0))

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / sum(counts))).otherwise(0.0) for n in counts
        )

    pos_freq, neg_freq = F.col("a"), F.col("b")
    split_log_likelihood = log_likelihood(pos_freq, neg_freq) + log_likelihood(
        n_pos - pos_freq, n_neg - neg_freq
    )
    selected_features = (
        feature_counts.groupBy("feature")
        .agg(
            count_documents(pos_strata).alias("a"),
            count_documents(neg_strata).alias("b"),
        )
        .where(pos_freq * n_neg > _MIN_LIFT * neg_freq * n_pos)
        .withColumn(
            "evidence",
            2 * (split_log_likelihood - log_likelihood(F.lit(n_pos), F.lit(n_neg))),
        )
        .where(F.col("evidence") >= _MIN_EVIDENCE)
    )
    return np.sort(selected_features.select("feature").toArrow()["feature"].to_numpy())


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    size: int,
) -> DataFrame:
    """Sample up to `size` distinct labelled texts, each keyed by its smallest labelled `doc_id`.

    `stratum` packs one label bit per category, with the fold index in the higher bits.
    """
    texts = contents(assign_doc_ids(documents))
    id_hash = F.xxhash64("doc_id")
    label_bitmask = sum(
        F.max(F.col(name).cast("boolean")).cast("long") * 2**bit
        for bit, name in enumerate(categories)
    )
    doc_labels = (
        labels.dropna(subset=list(categories))
        .groupBy("doc_id")
        .agg(label_bitmask.alias("flags"))
    )
    stratum = F.col("flags") + F.pmod(id_hash, F.lit(folds)) * 2 ** len(categories)
    sampled_ids = (
        texts.select("doc_id", F.unhex(F.sha2("content", 256)).alias("digest"))
        .join(doc_labels, "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.bit_or("flags").alias("flags"))
        .orderBy(id_hash, "doc_id")
        .limit(size)
        .select("doc_id", stratum.alias("stratum"))
    )
    return texts.join(F.broadcast(sampled_ids), "doc_id")


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    folds: int = 3,
) -> ClassifierChain:
    """Train one classifier for each of `categories`, which are 0/1 or boolean columns of `labels`.

    Up to `max_examples` distinct texts are sampled by ID hash, and each model uses every feature
    that is discriminative in the sample. Label rows with a null category are dropped. A text is
    positive if any label for it or its duplicates is positive. A category with no positive
    examples gets probabilities near 0.
    """
    if folds < 2 or not categories:
        raise ValueError("A chain needs a category and two folds at least.")
    num_categories = len(categories)
    with interim_steps(documents.sparkSession) as materialise:
        sample = materialise(
            _sample_training_data(documents, labels, categories, folds, max_examples)
        )
        stratum_sizes = dict(sample.groupBy("stratum").count().collect())
        feature_counts = materialise(
            sample.mapInArrow(_count_features, "stratum long, feature long, count long")
        )

        def select_features(bit: int, held_out: int | None) -> np.ndarray:
            strata = [
                stratum
                for stratum in stratum_sizes
                if stratum >> num_categories != held_out
            ]
            pos_strata, neg_strata = (
                [s for s in strata if s >> bit & 1 == label] for label in (1, 0)
            )
            return _select_discriminative_features(
                feature_counts, stratum_sizes, pos_strata, neg_strata
            )

        # Fit every classifier on the full sample, and all but the last once per held-out fold too.
        model_keys = [(bit, None) for bit in range(num_categories)]
        model_keys += [
            (bit, held_out)
            for bit in range(num_categories - 1)
            for held_out in range(folds)
        ]
        features = {key: select_features(*key) for key in model_keys}
        extract_fn = partial(
            _extract_features,
            known=arrays.distinct(np.concatenate([*features.values()])),
        )
        schema = "doc_id long, stratum long, words long, found array<long>"
        table = sample.mapInArrow(extract_fn, schema).toArrow().sort_by("doc_id")

    doc_features = table["found"].combine_chunks()
    strata = table["stratum"].to_numpy()
    row_idx, _ = arrays.segment_indices(doc_features.value_lengths().to_numpy())
    examples = Examples(
        table["words"].to_numpy(), row_idx, doc_features.flatten().to_numpy()
    )
    models = []
    oof_probs = []
    fold_ids = strata >> num_categories
    for bit in range(num_categories):
        fit_fn = partial(fit, examples, list(oof_probs), strata >> bit & 1)
        models.append(fit_fn(features[bit, None], np.ones(len(strata), bool)))
        if bit < num_categories - 1:
            fold_models = (
                fit_fn(features[bit, fold], fold_ids != fold) for fold in range(folds)
            )
            probs = np.array(
                [model.predict(examples, oof_probs) for model in fold_models]
            )
            oof_probs.append(probs[fold_ids, np.arange(len(fold_ids))])
    return ClassifierChain(tuple(categories), tuple(models))


def classify(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, one `<category>_score` per category and a `rejected` flag for each row.

    A text is rejected if the probability of the chain's last category is above `threshold`.
    """
    scored = documents.select(
        "doc_id", chain.probabilities(F.col("text")).alias("scores")
    )
    scores = [F.col("scores")[name].alias(f"{name}_score") for name in chain.categories]
    return scored.select("doc_id", *scores, (scores[-1] > threshold).alias("rejected"))


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `classify` would reject. Keeps all columns and does not shuffle."""
    return documents.where(
        chain.probabilities(F.col("text"))[chain.categories[-1]] <= threshold
    )
