"""Detect toxic passages as maximal-scoring segments and compute a calibrated score per document.

Each word is scored by its log-odds of appearing in toxic versus clean text. Clean texts, especially
long ones, contain high-scoring segments by chance. Their expected count follows the extreme-value model
``E = K * n_words * exp(-decay * score)``. A document's evidence is the combined surprisal of its
passages under that model, so a short insult is detected even in a very long text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallywatch.llm.arrays import run_start_mask, expand_lengths
from tallywatch.llm.frames import steps, select_text_bytes, utf8_bytes
from tallywatch.llm.near_duplicates import drop_near_duplicates
from tallywatch.llm.segments import STEM_BYTES, Lexicon
from tallywatch.llm.tasks import Columns, map_texts, make_text_udf
from tallywatch.llm.words import BYTE_MASKS, Words
from tallywatch.sources.scratch import Materializer

MAX_LABELLED = 50_000
MAX_FEATURES = 200_000
FOLDS = 4
# Feature selection thresholds: a likelihood-ratio statistic with a p-value of about 1/30,000, and
# odds in toxic texts at least e times those in clean texts.
MIN_SIGNIFICANCE = 16.0
MIN_LOG_ODDS = 1.0
# The Dirichlet prior adds this fraction of the pooled counts to each class, plus one shared pseudocount.
PRIOR_SHARE = 0.01
MAX_EXPECTED = 0.01
EVIDENCE_BINS_PER_UNIT = 50

COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, extreme-value parameters for clean texts, and logistic calibration of the evidence."""

    lexicon: Lexicon
    log_k: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    def judge(self, n_words: int, scores: Sequence[float]) -> tuple[np.ndarray, float]:
        """Return the E-value of each segment and the overall evidence for the text.

        An E-value is the expected number of segments scoring at least as high in a clean text of this
        length. Evidence is based on the total surprisal of the significant segments, falling back to
        the top-scoring segment if none is significant.
        """
        if not len(scores):
            return np.empty(0), 0.0
        log_e_values = self.log_k + log(n_words) - self.decay * np.asarray(scores)
        e_values = np.exp(log_e_values)
        log_clipped = np.maximum(log_e_values, -30)
        surprisals = (
            log_clipped - log_e_values - np.log(-np.expm1(-np.exp(log_clipped)))
        )
        return e_values, float(
            np.log1p(max(surprisals[e_values <= MAX_EXPECTED].sum(), surprisals.max()))
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit a model on the texts of up to ``max_labelled`` ids in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Near-duplicates
    (verified similarity of 0.8 or more) are deduplicated, keeping the lowest id. Calibration uses
    out-of-fold scores. Without toxic examples, the model flags nothing as toxic.
    """
    with steps(documents.sparkSession) as materializer:
        examples_df = _build_training_examples(
            documents, labels, max_labelled, materializer
        )
        *fold_lexicons, lexicon = _fit_lexicons(examples_df, materializer)
        schema = "toxic int, n_words long, scores array<double>"
        scored_df = materializer(
            map_texts(examples_df, _search_held_out, schema, fold_lexicons)
        )
        model = ToxicityModel(
            lexicon,
            *_fit_extreme_value_distribution(scored_df.filter("toxic = 0"), lexicon),
        )
        evidence = make_text_udf(
            documents.sparkSession, _evidence, "value double", model
        )("scores", "n_words")
        evidence_bin = (
            F.round(evidence["value"] * EVIDENCE_BINS_PER_UNIT) / EVIDENCE_BINS_PER_UNIT
        )
        bins_df = (
            scored_df.select(evidence_bin.alias("bin"), "toxic")
            .groupBy("bin")
            .agg(F.count("*"), F.sum("toxic"))
        )
        intercept, slope = _fit_logistic(
            *np.array(sorted(bins_df.collect()), float).reshape(-1, 3).T
        )
        return replace(model, intercept=intercept, slope=slope)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and the toxic ``passages`` of each document.

    Passages are the segments whose ``expected`` count in a clean text of the same length is at most
    0.01, given as UTF-8 byte spans. Null and empty texts get the lowest score and no passages.
    """
    return documents.select(
        "doc_id", _toxicity_column(documents.sparkSession, model)
    ).select("doc_id", "assessed.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents whose toxicity score is below ``threshold``."""
    return documents.filter(
        _toxicity_column(documents.sparkSession, model)["score"] < threshold
    )


def _toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    schema = "score double, passages array<struct<start int, end int, log_odds double, expected double>>"
    return make_text_udf(spark, _assess, schema, model)(utf8_bytes()).alias("assessed")


def _build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int,
    materializer: Materializer,
) -> DataFrame:
    """Sample labelled texts and assign each a ``fold``. Drop near-duplicates, which would skew word counts."""
    valid_labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sample_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = sample_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled_df = materializer(
        select_text_bytes(documents)
        .join(broadcast(sample_df), "doc_id")
        .withColumnRenamed("data", "text")
    )
    fold = pmod(xxhash64("text"), lit(FOLDS)).alias("fold")
    return materializer(
        drop_near_duplicates(labelled_df).select(
            col("text").alias("data"), "toxic", fold
        )
    )


def _fit_lexicons(examples_df: DataFrame, materializer: Materializer) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then one on all folds. Each word is counted once per text."""
    schema = ", ".join(f"{name} long" for name in ("word", "head", *COUNT_COLUMNS))
    sum_exprs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    words_df = materializer(
        map_texts(examples_df, _count_words, schema)
        .groupBy("word", "head")
        .agg(*sum_exprs)
    )
    totals = np.array(
        [total or 0 for total in words_df.agg(*sum_exprs).first()]
    ).reshape(FOLDS, 2)

    stems = inline(array_compact(array(*map(_stem, STEM_BYTES))))
    stems_df = (
        words_df.select(stems, *COUNT_COLUMNS).groupBy("word", "level").agg(*sum_exprs)
    )
    features_df = stems_df.union(words_df.select("word", lit(0), *COUNT_COLUMNS))

    train_splits = [
        [fold for fold in range(FOLDS) if fold != held_out]
        for held_out in range(FOLDS + 1)
    ]
    test_stats = array(
        *[_significance(folds, totals[folds].sum(axis=0) + 1) for folds in train_splits]
    )
    max_stat = array_max("tests")
    significant_df = features_df.withColumn("tests", test_stats).filter(
        max_stat >= MIN_SIGNIFICANCE
    )
    table = (
        significant_df.orderBy(max_stat.desc(), "word").limit(MAX_FEATURES).toArrow()
    )
    return [
        _build_lexicon(table, i, folds, totals[folds].sum(axis=0) + 1)
        for i, folds in enumerate(train_splits)
    ]


def _stem(length: int) -> Column:
    """Return the feature for a word's first ``length`` bytes, or null if the word is shorter."""
    shorter_stem, stem = (
        col("head").bitwiseAND(int(mask))
        for mask in BYTE_MASKS.view(np.int64)[length - 1 : length + 1]
    )
    return when(
        stem != shorter_stem, struct(stem.alias("word"), lit(length).alias("level"))
    )


def _significance(folds: list[int], totals: np.ndarray) -> Column:
    """Return a feature's likelihood-ratio statistic if it is overrepresented in toxic texts, otherwise 0."""
    clean, toxic = (
        expr(" + ".join(f"{label}_{fold}" for fold in folds))
        for label in ("clean", "toxic")
    )
    toxic_share = float(totals[1] / totals.sum())

    def term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, 2 * count * F.log(count / (clean + toxic) / expected_share)
        ).otherwise(0)

    return when(
        toxic > (clean + toxic) * toxic_share,
        term(toxic, toxic_share) + term(clean, 1 - toxic_share),
    ).otherwise(0)


def _build_lexicon(
    table: pa.Table, split_index: int, folds: list[int], totals: np.ndarray
) -> Lexicon:
    counts = (
        np.column_stack([table[name] for name in COUNT_COLUMNS])
        .reshape(-1, FOLDS, 2)[:, folds]
        .sum(axis=1)
    )
    prior = PRIOR_SHARE * counts.sum(axis=1, keepdims=True) + totals / totals.sum()
    p_clean, p_toxic = ((counts + prior) / (totals + PRIOR_SHARE * totals.sum())).T
    test_stats = (
        table["tests"].combine_chunks().flatten().to_numpy()[split_index :: FOLDS + 1]
    )
    features = table["word"].to_numpy().view(np.uint64)
    log_odds = np.log(p_toxic / p_clean)
    selected = np.flatnonzero(
        (test_stats >= MIN_SIGNIFICANCE) & (log_odds >= MIN_LOG_ODDS)
    )
    selected = selected[np.argsort(features[selected])]
    # In toxic texts, other words lose the probability mass these features gain. Features within a level are disjoint.
    excess_mass = np.bincount(
        table["level"].to_numpy()[selected], (p_toxic - p_clean)[selected]
    ).max(initial=0)
    return Lexicon(
        features[selected], log_odds[selected], log(1 - min(excess_mass, 0.5))
    )


def _fit_extreme_value_distribution(
    clean_df: DataFrame, lexicon: Lexicon
) -> tuple[float, float]:
    """Estimate ``log K`` and the decay from the rate and exponential score tail of segments in clean texts.

    With true log-odds, the decay would be exactly 1 and ``K`` close to the fraction of toxic words in
    toxic texts. Segments that this theoretical model makes implausible across the whole sample are dropped
    as label noise. If the remaining scores have a wider interquartile range than it predicts, the decay is lower.
    """
    n_words = clean_df.agg(F.sum("n_words")).first()[0] or 0
    outlier_threshold = log(1 - lexicon.background * n_words / MAX_EXPECTED)
    scores_df = clean_df.select(explode("scores").alias("score")).filter(
        col("score") < outlier_threshold
    )
    n_segments, quartiles = scores_df.agg(
        F.count("*"), percentile(F.round("score", 1), [0.25, 0.5, 0.75])
    ).first()
    q1, median, q3 = quartiles or (0, 0, 0)
    decay = 1 / max((q3 - q1) / log(3), 1)
    return log((n_segments + 1) / 2 / (n_words + 1)) + decay * median, decay


def _fit_logistic(
    evidence: np.ndarray, n_texts: np.ndarray, n_toxic: np.ndarray
) -> list[float]:
    """Fit intercept and slope by Newton's method, adding a weak L2 penalty and one clean example with zero evidence."""
    inputs = np.column_stack([np.ones(len(evidence) + 1), np.append(evidence, 0)])
    n_texts = np.append(n_texts, 1)
    n_toxic = np.append(n_toxic, 0)
    l2_penalty = 0.1
    weights = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ weights)
        hessian = inputs.T * (
            n_texts * probs * (1 - probs)
        ) @ inputs + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, inputs.T @ (n_toxic - n_texts * probs) - l2_penalty * weights
        )
    return weights.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["data"])
    vocab, first_indices, word_ids = np.unique(
        words.hashes(), return_index=True, return_inverse=True
    )
    occurrences = np.sort(
        word_ids * len(batch) + expand_lengths(np.diff(words.bounds))[0]
    )
    word_ids, text_ids = np.divmod(occurrences[run_start_mask(occurrences)], len(batch))
    col_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
    counts = np.bincount(
        word_ids * len(COUNT_COLUMNS) + col_indices[text_ids],
        minlength=len(vocab) * len(COUNT_COLUMNS),
    )
    return (
        vocab.view(np.int64),
        words.heads()[first_indices].view(np.int64),
        *counts.reshape(-1, len(COUNT_COLUMNS)).T,
    )


def _search_held_out(batch: pa.RecordBatch, lexicons: list[Lexicon]) -> Columns:
    labels, n_words, scores = [], [], []
    for fold, lexicon in enumerate(lexicons):
        fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
        words = Words(fold_batch["data"])
        labels += fold_batch["toxic"].to_pylist()
        n_words += np.diff(words.bounds).tolist()
        scores += [
            [score for *_, score in segments] for segments in lexicon.segments(words)
        ]
    return labels, n_words, scores


def _evidence(scores: pa.Array, n_words: pa.Array, model: ToxicityModel) -> Columns:
    return [
        [model.judge(*row)[1] for row in zip(n_words.to_pylist(), scores.to_pylist())]
    ]


def _assess(texts: pa.Array, model: ToxicityModel) -> Columns:
    words, evidence, passages = Words(texts), [], []
    for n_words, segments in zip(
        np.diff(words.bounds).tolist(), model.lexicon.segments(words)
    ):
        e_values, text_evidence = model.judge(
            n_words, [score for *_, score in segments]
        )
        evidence.append(text_evidence)
        passages.append(
            [
                (*segment, e_value)
                for segment, e_value in zip(segments, e_values)
                if e_value <= MAX_EXPECTED
            ]
        )
    return _sigmoid(model.intercept + model.slope * np.array(evidence)), passages
