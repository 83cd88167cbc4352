"""Score documents for toxicity with calibrated gradient-boosted trees.

Spark samples the labelled documents, learns a lexicon from their term counts, and extracts a dense
feature vector for each. The trees are fitted on that bounded table, and then score every document
in the task that reads it. A score depends only on the text.

Training is cross-fitted. A document's features use the lexicon learned from the other folds, and
the calibration is fitted on out-of-fold margins. Both therefore reflect how the model performs on
unseen text.

Texts are never truncated, and null text is treated as empty. Rows with a null or duplicate id are
scored like any other, extra columns never affect a score, and empty input produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    exp,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)

from tidetable.llm.batches import map_text_batches, apply_text_udf
from tidetable.llm.boosting import BoostedTrees, Calibration
from tidetable.llm.corpus import document_id
from tidetable.llm.shingles import Similarity
from tidetable.llm.toxicity_features import Lexicon, count_terms, extract_text_features
from tidetable.scratch import intermediate_tables
from tidetable.session import repartition_if_small

NUM_FOLDS = 5

# Priors: the fraction of terms that are abusive, and their relative frequency in clean text.
_ABUSIVE_TERM_PRIOR = 1e-3
_CLEAN_USAGE_RATE = 0.05
_MIN_TERM_WEIGHT = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. If ``trees`` is None, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: BoostedTrees | None = None
    calibration: Calibration | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 30_000,
        max_terms: int = 20_000,
        seed: int = 0,
    ) -> ToxicityModel:
        """Fit the model on a seeded sample of at most ``max_training_rows`` rows of ``labels``.

        ``labels`` has the columns ``doc_id`` and ``toxic``. Null labels and ids are ignored, and an
        id with conflicting labels is treated as toxic. Near-duplicates with the same label count
        once, so that a large duplicate cluster cannot make its terms look abusive. If either class
        has fewer than two examples, the model always predicts the fraction of toxic examples, or 0
        if there are none.
        """
        sampled_labels = (
            labels.select(document_id(), (col("toxic").cast("int") > 0).alias("toxic"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(xxhash64(lit(seed), "doc_id"))
            .limit(max_training_rows)
        )
        texts = repartition_if_small(docs.select(document_id(), "text"))
        with intermediate_tables(docs.sparkSession) as materialize:
            training_labels = materialize(
                _deduplicate_examples(texts.join(broadcast(sampled_labels), "doc_id"))
            )
            class_counts = dict(training_labels.groupBy("toxic").count().collect())
            base_rate = class_counts.get(True, 0) / max(sum(class_counts.values()), 1)
            if min(class_counts.get(True, 0), class_counts.get(False, 0)) < 2:
                return cls(base_rate)
            examples = texts.join(broadcast(training_labels), "doc_id")
            lexicon = _learn_lexicon(examples, base_rate, max_terms)
            x, y = _collect_features(examples, lexicon)

        # Stratify the folds by label so that every training split contains both classes.
        folds = np.argsort(np.argsort(y, kind="stable")) % NUM_FOLDS
        models, margins = [], np.zeros(len(y))
        for fold in np.unique(folds):
            models.append(BoostedTrees.fit(x[folds != fold], y[folds != fold]))
            margins[folds == fold] = models[-1].margins(x[folds == fold])
        lexicon = Lexicon(lexicon.terms, lexicon.weights[NUM_FOLDS:])
        return cls(
            base_rate,
            lexicon,
            BoostedTrees.average(models),
            Calibration.fit(margins, y),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.trees is None:
            return np.full(len(texts), self.base_rate)
        features = extract_text_features(
            texts, self.lexicon, np.zeros(len(texts), np.intp)
        )
        return self.calibration(
            self.trees.margins(np.column_stack(list(features.values())))
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row."""
        scored = repartition_if_small(docs.select(document_id(), "text")).select(
            "doc_id", apply_text_udf(self.scores, "double").alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, regardless of their ids."""
        return repartition_if_small(docs).filter(
            apply_text_udf(self.scores, "double") < threshold
        )


def _deduplicate_examples(labelled_docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``toxic`` and ``fold`` for one document per label and min shingle hash."""

    def compute_sketches(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["toxic"],
            Similarity().sketches(batch["text"])[1],
        ]

    return (
        map_text_batches(
            labelled_docs,
            compute_sketches,
            "doc_id long, toxic boolean, sketch array<long>",
        )
        .groupBy("toxic", get("sketch", 0).alias("family"))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic", pmod(F.hash("family"), lit(NUM_FOLDS)).alias("fold"))
    )


def _learn_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Learn the terms most likely to be abusive.

    The weights have one row per held-out fold, followed by one row learned from all folds.
    """
    count_columns = [
        f"{label}{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]

    def count_batch_terms(batch: pa.RecordBatch) -> list:
        class_ids = np.asarray(batch["toxic"]) * NUM_FOLDS + batch["fold"].to_numpy()
        terms, counts = count_terms(batch["text"], class_ids, len(count_columns))
        return [terms, *counts]

    # Log-likelihood ratio of each document label, given an abusive versus a non-abusive term.
    toxic_llr = math.log((1 - _CLEAN_USAGE_RATE * (1 - base_rate)) / base_rate)
    clean_llr = math.log(_CLEAN_USAGE_RATE)

    def out_of_fold_weight(held_out_fold: int) -> Column:
        clean_count, toxic_count = (
            expr(
                " + ".join(
                    f"sum({label}{fold})"
                    for fold in range(NUM_FOLDS)
                    if fold != held_out_fold
                )
            )
            for label in ("clean", "toxic")
        )
        return 1 / (
            1
            + exp(-toxic_count * toxic_llr - clean_count * clean_llr)
            / _ABUSIVE_TERM_PRIOR
        )

    top_terms = (
        map_text_batches(
            examples,
            count_batch_terms,
            ", ".join(["term string", *[f"{c} int" for c in count_columns]]),
        )
        .groupBy("term")
        .agg(array(*map(out_of_fold_weight, range(NUM_FOLDS + 1))).alias("weights"))
        .filter(array_max("weights") >= _MIN_TERM_WEIGHT)
        .orderBy(array_max("weights").desc(), "term")
        .take(max_terms)
    )
    weights = np.reshape([row.weights for row in top_terms], (-1, NUM_FOLDS + 1)).T
    return Lexicon(tuple(row.term for row in top_terms), weights)


def _collect_features(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels to the driver, one row per ``doc_id``, sorted by id."""

    def featurize_batch(batch: pa.RecordBatch) -> list:
        features = extract_text_features(
            batch["text"], lexicon, batch["fold"].to_numpy()
        )
        return [
            batch["doc_id"],
            batch["toxic"],
            list(np.column_stack(list(features.values()))),
        ]

    table = (
        map_text_batches(
            examples,
            featurize_batch,
            "doc_id long, toxic boolean, features array<double>",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return np.stack(table["features"].to_numpy()), table["toxic"].to_numpy().astype(
        float
    )
