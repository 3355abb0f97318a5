"""Text quality scoring with two heuristic filters and a calibrated logistic regression on hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from legwork.functions.columns import alias_columns
from legwork.llm.corpus import WHITESPACE, to_utf8, apply_text_udf
from legwork.llm.fitting import (
    collect_texts,
    sample_by_hash,
    log_loss,
    minimise_lbfgs,
    sigmoid,
)
from legwork.llm.ragged import Ragged, ranges, runs, hash64, slice_by_size

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
WORD_ORDERS, CHARACTER_ORDERS = (1, 2), (2, 3)
BUCKET_BITS = 18

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_FOLDS = 3
_REGULARISATION = 1e-3
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def fail(self, n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text."""
    windows = words.ngrams(REPEAT_WINDOW)
    keys = windows.values + np.repeat(
        hash64(np.arange(len(words.lengths))), windows.lengths
    )
    order = np.argsort(keys)
    _, counts = runs(keys[order])
    repeat_starts = ranges(words.starts, windows.lengths)[
        order[np.repeat(counts > 1, counts)]
    ]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return words.sums(is_covered)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _extract_features(texts: list[bytes], words: Ragged) -> Iterator[Ragged]:
    """Yield hash buckets for each n-gram type. A feature's value is its relative frequency within its text and type."""
    characters = Ragged.of_characters([text.decode(errors="replace") for text in texts])
    for tokens, orders in ((words, WORD_ORDERS), (characters, CHARACTER_ORDERS)):
        for n in orders:
            yield tokens.ngrams(n).buckets(BUCKET_BITS)


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log-odds that a text is high quality. The weights already include the calibration."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: list[bytes], words: Ragged) -> np.ndarray:
        means = (
            features.sums(self.weights[features.values])
            / np.maximum(features.lengths, 1)
            for features in _extract_features(texts, words)
        )
        return sigmoid(sum(means) + self.intercept)


class _Examples:
    """Training examples, stored as a sparse feature matrix and labels."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        self.labels, self._blocks = labels, []
        for chunk in slice_by_size(np.fromiter(map(len, texts), np.int64), 1 << 18):
            for features in _extract_features(
                texts[chunk], Ragged.of_words(text.split() for text in texts[chunk])
            ):
                cells, counts = np.unique(
                    features.row_numbers() << BUCKET_BITS | features.values,
                    return_counts=True,
                )
                rows = cells >> BUCKET_BITS
                buckets = Ragged(
                    cells - (rows << BUCKET_BITS),
                    np.bincount(rows, minlength=len(features.lengths)),
                )
                self._blocks.append(
                    (
                        chunk,
                        buckets,
                        (counts / features.lengths[rows]).astype(np.float32),
                    )
                )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the margin of each example. The last weight is the intercept."""
        margins = np.full(len(self.labels), weights[-1])
        for chunk, buckets, frequencies in self._blocks:
            margins[chunk] += buckets.sums(weights[buckets.values] * frequencies)
        return margins

    def add_loss(self, weights: np.ndarray, gradient: np.ndarray) -> float:
        loss, margin_grads = log_loss(self.margins(weights), self.labels)
        for chunk, buckets, frequencies in self._blocks:
            np.add.at(
                gradient,
                buckets.values,
                np.repeat(margin_grads[chunk], buckets.lengths) * frequencies,
            )
        gradient[-1] += margin_grads.sum()
        return loss


def _fit_logistic_regression(folds: list[_Examples]) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = _REGULARISATION * weights
        return (
            gradient @ weights / 2
            + sum(fold.add_loss(weights, gradient) for fold in folds),
            gradient,
        )

    return minimise_lbfgs(objective, 2**BUCKET_BITS + 1, steps=25)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on smoothed labels and return the slope and offset that map held-out margins to log-odds."""
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        loss, margin_grads = log_loss(inputs @ coefficients, targets)
        return loss, margin_grads @ inputs

    return minimise_lbfgs(objective, 2, steps=100)


def _fit(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Average the models from stratified k-fold cross-validation and calibrate on their out-of-fold margins."""
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    if min(num_pos, num_neg) < 2:
        return QualityModel(
            np.zeros(2**BUCKET_BITS, np.float32),
            float(np.log((num_pos + 1) / (num_neg + 1))),
        )
    fold_indices = [
        np.argsort(labels, kind="stable")[fold::_FOLDS] for fold in range(_FOLDS)
    ]
    folds = [
        _Examples([texts[row] for row in rows], labels[rows]) for rows in fold_indices
    ]
    fold_weights = [
        _fit_logistic_regression([other for other in folds if other is not fold])
        for fold in folds
    ]
    held_out_margins = np.concatenate(
        [fold.margins(weights) for fold, weights in zip(folds, fold_weights)]
    )
    slope, offset = _calibrate(
        held_out_margins, np.concatenate([fold.labels for fold in folds])
    )
    weights = slope * np.mean(fold_weights, axis=0)
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1] + offset))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    thresholds: Thresholds = Thresholds(),
    max_rows: int = 5000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a quality model on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    Labels other than 0 (bad) and 1 (good) are ignored, as are texts that fail the heuristic filters, since those are
    rejected regardless of score. With fewer than two examples of either class, the model predicts the smoothed positive
    rate for every text, which is 0.5 if there are no labels at all.
    """
    valid_labels_df = labels.select(
        *alias_columns(id=id_col, label=col(label_col).cast("double"))
    ).where("label in (0, 1)")
    sampled_df = sample_by_hash(valid_labels_df, "id", max_rows, seed)
    examples_df = docs.select(*alias_columns(id=id_col, text=to_utf8(text_col))).join(
        broadcast(sampled_df), "id"
    )
    sample = collect_texts(
        examples_df.orderBy("place", "label", "text").limit(max_rows), "text", max_bytes
    )

    texts = sample["text"].to_pylist()
    passes_filters = np.zeros(len(sample), bool)
    for chunk in slice_by_size(np.fromiter(map(len, texts), np.int64), 1 << 18):
        words = Ragged.of_words(text.split() for text in texts[chunk])
        passes_filters[chunk] = ~thresholds.fail(
            words.lengths, _count_repeated_words(words)
        )
    return _fit(
        [texts[row] for row in np.flatnonzero(passes_filters)],
        sample["label"].to_numpy()[passes_filters],
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add metrics computed over the full text, the model's ``quality_score`` and the ``kept`` flag to every row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in five-word windows that occur more than once).
    Texts that are too short or too repetitive, including all null and empty ones, are flagged ``base_failed``. Others
    are kept if their score meets the threshold. Rows are scored independently, so ids and duplicates have no effect.
    """

    def score_batch(texts: list[bytes]) -> dict:
        words = Ragged.of_words(text.split() for text in texts)
        n_repeat_words = _count_repeated_words(words)
        scores = model.probabilities(texts, words)
        failed = thresholds.fail(words.lengths, n_repeat_words)
        return {
            "n_words": words.lengths,
            "word_chars": [
                len(text.translate(None, WHITESPACE + _UTF8_CONTINUATIONS))
                for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": n_repeat_words,
            "base_failed": failed,
            "kept": ~failed & (scores >= thresholds.min_probability),
            "quality_score": scores,
        }

    return apply_text_udf(docs, text_col, score_batch, _RESULT_SCHEMA)
