"""Scores toxicity using gradient-boosted trees over dense features, with isotonic calibration.

Most of the signal comes from a lexicon learned from the labels, so it adapts to any language.
Training examples are split into folds, and each uses an out-of-fold lexicon to prevent target
leakage; the trees would otherwise overfit to words that only identify the example itself. One fold
is also held out from tree training for calibration.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from stockloom.llm.corpus import bounded_sample, broadcast_if_small, select_id_and_text
from stockloom.llm.tasks import BATCH_BYTES, Chunks, Columns, map_chunks
from stockloom.llm.toxicity_features import (
    TIERS,
    Lexicon,
    TokenizedTexts,
    dense_features,
)
from stockloom.operators.relational import aggregate, derive, first_per_key, project
from stockloom.sources.scratch import materialize

_log = logging.getLogger(__name__)

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# Lexicon variant n holds out fold n, so this variant uses every fold.
_FULL_LEXICON_INDEX = _NUM_FOLDS
# Use few partitions: the training set is bounded and narrow, and each tree level runs a job on it.
_TRAINING_TASKS = 4
# Blend in this fraction of the raw score to preserve ranking where the calibration curve is flat.
_RAW_SCORE_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees and a calibrator. Without trees, every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_examples: int = 50_000,
        trees: int = 12,
        max_terms: int | None = None,
    ) -> "ToxicityModel":
        """Train on at most `max_examples` of the documents that have a `toxic` label.

        Documents are sampled by a hash of `doc_id`. Null ids and labels are ignored, a document is
        toxic if any of its labels is 1, and identical texts are deduplicated. Training requires
        both classes; otherwise a warning is logged and every score is the only label present, or
        0 if there are no examples.

        The lexicon includes every term predictive of toxicity, regardless of length. If more than
        `max_terms` qualify, it keeps the top `max_terms` by weight and a warning is logged.
        """
        examples_df = materialize(
            _build_training_examples(docs_df, labels_df, max_examples)
        )
        label_counts = examples_df.groupBy("fold", "label").count().collect()
        total = sum(row["count"] for row in label_counts)
        base_rate = sum(row["count"] * row.label for row in label_counts) / max(
            total, 1
        )
        if base_rate in (0, 1):
            _log.warning(
                "%d examples, none of them different: all scores are %d",
                total,
                base_rate,
            )
            return cls(base_rate)

        lexicon = _learn_lexicon(examples_df, base_rate, max_terms)
        features_df = materialize(
            _extract_features(examples_df, lexicon, label="int", fold="int")
        )
        features_df = features_df.coalesce(_TRAINING_TASKS)
        # Training needs both classes, even if the calibration fold has the only toxic example.
        train_labels = [
            row.label for row in label_counts if row.fold != _CALIBRATION_FOLD
        ]
        is_holdout = (features_df["fold"] == _CALIBRATION_FOLD) & features_df[
            "label"
        ].isin(train_labels)
        classifier = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.25, seed=0)
        gbt_model = classifier.fit(features_df.filter(~is_holdout))
        # Add (0, 0) and (1, 1) so calibration covers all raw scores, even with few examples.
        endpoints_df = project(
            docs_df.sparkSession.range(2), raw="double(id)", label="int(id)"
        )
        calibration_df = (
            _predict_raw_scores(gbt_model, features_df.filter(is_holdout))
            .select("raw", "label")
            .union(endpoints_df)
        )
        calibration = IsotonicRegression(
            featuresCol="raw", predictionCol="calibrated"
        ).fit(calibration_df)
        return cls(base_rate, lexicon, gbt_model, calibration)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its full text is toxic.

        The text is the only model input, and null text is treated as empty. Duplicate rows and
        null ids are scored like any other row. No shuffle is required.
        """
        docs_df = select_id_and_text(docs_df)
        if self.trees is None:
            return project(docs_df, "doc_id", score=f"double({self.base_rate})")
        features_df = _extract_features(
            derive(docs_df, fold=str(_FULL_LEXICON_INDEX)),
            self.lexicon,
            doc_id="bigint",
        )
        calibrated_df = self.calibration.transform(
            _predict_raw_scores(self.trees, features_df)
        )
        score_expr = f"calibrated + {_RAW_SCORE_WEIGHT} * (raw - calibrated)"
        return project(calibrated_df, "doc_id", score=score_expr)


def _build_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    valid_df = project(
        labels_df, doc_id="bigint(doc_id)", label="int(int(toxic) = 1)"
    ).dropna()
    sampled_df = bounded_sample(
        aggregate(valid_df, ["doc_id"], label="max(label)"), max_examples, "doc_id"
    )
    labelled_df = select_id_and_text(docs_df).join(
        broadcast_if_small(sampled_df, max_examples), "doc_id"
    )
    hashed_df = project(labelled_df, "text", "label", text_hash="xxhash64(text)")
    deduplicated_df = first_per_key(hashed_df, ["text_hash"], ["label DESC"])
    return project(
        deduplicated_df, "text", "label", fold=f"int(pmod(text_hash, {_NUM_FOLDS}))"
    )


def _learn_lexicon(
    examples_df: DataFrame, base_rate: float, max_terms: int | None
) -> Lexicon:
    """Select and weight the terms most predictive of toxicity in any lexicon variant.

    A term's weight is the Wilson lower bound on the toxic rate of the examples containing it,
    rescaled so that the base rate maps to 0 and a rate of 100% maps to 1.
    """
    count_cols = [
        f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]

    def count_terms(chunks: Chunks) -> Iterator[Columns]:
        for chunk in chunks:
            terms, text_indices, term_indices = TokenizedTexts(
                chunk["text"]
            ).distinct_terms()
            col_indices = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            num_terms = len(terms)
            counts = np.bincount(
                col_indices[text_indices] * num_terms + term_indices,
                minlength=len(count_cols) * num_terms,
            )
            yield {
                "term": terms,
                **dict(zip(count_cols, counts.reshape(-1, num_terms), strict=True)),
            }

    schema = ", ".join(["term string", *(f"{name} int" for name in count_cols)])
    partial_counts_df = map_chunks(examples_df, count_terms, schema, BATCH_BYTES)
    # A punctuation-only word produces an empty term and a bare hyphen as its stem.
    valid_df = partial_counts_df.filter("term NOT IN ('', '-')")
    counts_df = aggregate(
        valid_df, ["term"], **{name: f"sum({name})" for name in count_cols}
    )

    def build_weight_expr(holdout_fold: int) -> str:
        toxic, clean = (
            f"double({' + '.join(f'{label}_{fold}' for fold in range(_NUM_FOLDS) if fold != holdout_fold)})"
            for label in ("toxic", "clean")
        )
        margin = f"2 * sqrt({toxic} * {clean} / greatest({toxic} + {clean}, 1) + 1)"
        lower_bound = f"({toxic} + 2 - {margin}) / ({toxic} + {clean} + 4)"
        return f"({lower_bound} - {base_rate}D) / {1 - base_rate}D"

    weight_exprs = {
        f"weight_{variant}": build_weight_expr(variant)
        for variant in range(_FULL_LEXICON_INDEX + 1)
    }
    weighted_df = project(
        counts_df, "term", **weight_exprs, best=f"greatest({', '.join(weight_exprs)})"
    )
    ranked_df = weighted_df.filter(f"best >= {TIERS[0]}").orderBy(
        weighted_df["best"].desc(), "term"
    )
    table = (
        ranked_df if max_terms is None else ranked_df.limit(max_terms + 1)
    ).toArrow()
    if max_terms is not None and len(table) > max_terms:
        _log.warning(
            "more than max_terms=%d terms qualify: the weakest are left out", max_terms
        )
        table = table[:max_terms]
    weights = np.array([table[name].to_numpy() for name in weight_exprs])
    terms = pa.array(table["term"].to_pylist(), pa.large_string())
    return Lexicon(terms, np.where(weights >= TIERS[0], weights, 0))


def _extract_features(
    df: DataFrame, lexicon: Lexicon, **passthrough_cols: str
) -> DataFrame:
    """Compute `features` from each row's text using the lexicon variant for its fold.

    `passthrough_cols` maps the names of the columns to retain to their SQL types.
    """

    def featurize(chunks: Chunks) -> Iterator[Columns]:
        for chunk in chunks:
            features = dense_features(chunk["text"], lexicon, chunk["fold"].to_numpy())
            matrix = np.column_stack(list(features.values()))
            yield {
                "features": list(matrix),
                **{name: chunk[name] for name in passthrough_cols},
            }

    schema = ", ".join(
        ["features array<double>", *map(" ".join, passthrough_cols.items())]
    )
    features_df = map_chunks(df, featurize, schema, BATCH_BYTES)
    return features_df.withColumn("features", array_to_vector("features"))


def _predict_raw_scores(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )
