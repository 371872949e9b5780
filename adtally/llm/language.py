"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits, and each bit has a logistic classifier over hashed
character n-grams. The predicted language is the one whose codeword has the lowest loss. Codewords
differ in many bits, so decoding tolerates a few classifier errors, and each bit's loss is weighted
by that classifier's accuracy on that language (Escalera, Pujol and Radeva,
"Loss-weighted decoding for error-correcting output coding", 2008).
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import product
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.tasks import run_bounds, ship_library
from adtally.llm.texts import text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_MARGIN = 0.1

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_SPACE = ord(" ")

_TEXTS_PER_TRAINER = 500
_MIN_PASSAGE_LENGTH = 16
_MIN_STEPS = 2000
_LEARNING_RATE = 0.7

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": "string", "score": "double", "ambiguous": "bool", "rejected": "bool"}
)


@cache
def _letter_lookup_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    # Unicode has no letters beyond its first four planes.
    for code_point in range(0x40000):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _to_code_points(text: str) -> np.ndarray:
    """Convert text to lowercase code points, with a single space around each word."""
    code_points = _letter_lookup_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    is_letter = code_points != _SPACE
    return code_points.compress(np.r_[True, is_letter[1:] | is_letter[:-1]])


def _ngram_features(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: n-gram hash buckets and square-rooted relative frequencies."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    buckets = []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> (32 - _FEATURE_BITS))
    sorted_buckets = np.sort(np.concatenate(buckets))
    bounds = run_bounds(sorted_buckets)
    return sorted_buckets[bounds[:-1]], np.sqrt(
        np.diff(bounds) / len(sorted_buckets), dtype=np.float32
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 row per language: an exhaustive code for up to 6, else the best random code."""
    if num_languages <= 6:
        splits = [
            (1, *rest) for rest in product((-1, 1), repeat=max(num_languages - 1, 0))
        ][:-1]
        return np.array(splits, np.float32).reshape(len(splits), num_languages).T
    shape = (num_languages, ceil(10 * log2(num_languages)))
    candidates = np.random.default_rng(0).choice(np.float32([-1, 1]), (100, *shape))
    codewords = min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )
    return codewords[:, np.ptp(codewords, axis=0) > 0]


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC classifier. ``code``, ``weights`` and ``reliability`` have one column per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, text: str) -> tuple[str, float, float | None]:
        """Return the most likely language, its probability and its margin over any runner-up."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None
        buckets, values = _ngram_features(_to_code_points(text))
        logits = (values @ self.weights.take(buckets, axis=0)).astype(np.float64)
        losses = (self.reliability * np.logaddexp(0, -self.code * logits)).sum(axis=1)
        # Two codewords differ in about half their bits, so the log odds are twice the gap in loss.
        odds = np.exp(2 * (losses.min() - losses))
        second_prob, best_prob = np.sort(odds)[-2:] / odds.sum()
        return self.languages[losses.argmin()], best_prob, best_prob - second_prob


def _train(sample: pa.Table, codewords: np.ndarray) -> pa.Table:
    """Fit all bit classifiers with AdaGrad, evaluating each passage before training on it.

    Texts are split into passages of doubling length, so the model fits both short and long texts.
    """
    passages = []
    for row in sample.sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    ).to_pylist():
        code_points = _to_code_points(row["text"])
        num_splits = ((len(code_points) - 1) // _MIN_PASSAGE_LENGTH).bit_length()
        split_points = _MIN_PASSAGE_LENGTH << np.arange(num_splits)
        passages += [
            (row["label"], passage) for passage in np.split(code_points, split_points)
        ]
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 1e-3)
    correct_counts = np.ones_like(codewords)
    steps = np.random.default_rng(0).permutation(max(len(passages), _MIN_STEPS))
    for index in steps % len(passages):
        label, passage = passages[index]
        buckets, values = _ngram_features(passage)
        active_weights = weights.take(buckets, axis=0)
        margins = codewords[label] * (values @ active_weights)
        correct_counts[label] += margins > 0
        neg_grad = values[:, None] * (codewords[label] * (1 - np.tanh(margins / 2)) / 2)
        grad_sq_sums[buckets] = active_sums = (
            grad_sq_sums.take(buckets, axis=0) + neg_grad * neg_grad
        )
        weights[buckets] = active_weights + _LEARNING_RATE * neg_grad / np.sqrt(
            active_sums
        )
    return pa.table(
        {"weights": [weights.tobytes()], "right": [correct_counts.tobytes()]}
    )


def _stratified_sample(
    labeled: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Select the ``quota`` distinct texts with the lowest hash per language, ranked in ``place``."""
    label = F.array_position(F.lit([*counts]), F.col("lang")).cast("int") - 1
    # Downsample at scan time so that only about twice the quota is sorted per language.
    fractions = F.lit([min(1.0, 2 * (quota + 10) / count) for count in counts.values()])
    return (
        labeled.withColumn("label", label)
        .filter(F.col("draw") / 2.0**64 + 0.5 <= fractions[F.col("label")])
        .dropDuplicates(["label", "draw"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
    )


def fit_language_model(docs: DataFrame, sample_size: int = 4000) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``sample_size`` documents.

    The sample is stratified equally by language, with at least one text each. It is selected by
    text hash, so the model is independent of ids, partitioning and duplicate rows. Rows with no
    language or no letters are ignored. Shards of the sample are trained in parallel and their
    weights averaged. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    ship_library(docs.sparkSession)
    labeled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    labeled = labeled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labeled = labeled.withColumn("draw", F.xxhash64("text"))
    counts_df = labeled.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(counts_df.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    codewords = build_codewords(len(counts))
    if len(counts) < 2:
        return LanguageModel([*counts], codewords, np.empty((0, 0)), codewords)
    quota = max(1, sample_size // len(counts))
    num_trainers = ceil(
        sum(min(count, quota) for count in counts.values()) / _TEXTS_PER_TRAINER
    )
    # Languages with fewer than two texts per trainer are replicated to all trainers.
    is_rare = F.lit(
        [min(count, quota) < 2 * num_trainers for count in counts.values()]
    )[F.col("label")]
    round_robin = F.array(F.col("place") % num_trainers)
    trainer_ids = F.when(is_rare, F.lit([*range(num_trainers)])).otherwise(round_robin)
    shard_models = (
        _stratified_sample(labeled, counts, quota)
        .select("label", "draw", "text", F.explode(trainer_ids).alias("trainer"))
        .repartitionById(num_trainers, "trainer")
        .groupBy("trainer")
        .applyInArrow(
            lambda shard: _train(shard, codewords), "weights binary, right binary"
        )
        .collect()
    )
    weights, correct_counts = (
        sum(np.frombuffer(buffer, np.float32) for buffer in buffers).reshape(
            -1, codewords.shape[1]
        )
        for buffers in zip(*sorted(shard_models), strict=True)
    )
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel([*counts], codewords, weights / len(shard_models), reliability)


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_margin: float
) -> Column:
    ship_library(spark)
    # The broadcast is bounded: 2^17 weights for each of the 90 bits needed for MAX_LANGUAGES.
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for text in map(pa.StringScalar.as_py, texts):
            language, score, margin = broadcast_model.value.decode(text)
            ambiguous = margin is not None and bool(margin < min_margin)
            rejected = ambiguous or not any(map(str.isalpha, text))
            predictions.append((language, score, ambiguous, rejected))
        return pa.array(predictions, _PREDICTION_TYPE)

    return predict(text_or_empty())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each row independently from its full text, without a shuffle.

    Returns ``doc_id``, ``lang_pred``, ``score`` (its probability), ``ambiguous`` (the margin over
    the runner-up is below ``min_margin``) and ``rejected`` (the text is ambiguous or has no
    letters). Ties are broken alphabetically. Null texts and texts without letters get ``und`` with
    score 0, as does every text if the model has no languages. Duplicate rows get the same
    prediction, and empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, model, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, model, min_margin)["rejected"]
    )
