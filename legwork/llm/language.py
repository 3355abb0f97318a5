"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

The model follows Joulin et al., Bag of Tricks for Efficient Text Classification, 2016. Probabilities are
calibrated on held-out text of varying lengths, and low-confidence predictions are flagged as rejected.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from legwork.functions.columns import alias_columns
from legwork.llm.corpus import to_utf8, apply_text_udf
from legwork.llm.fitting import collect_texts, sample_by_hash
from legwork.llm.ragged import Ragged

UNDETERMINED = "und"
SUBWORD_LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 17
DIMENSIONS = 16

_SPACE = ord(" ")
_SHORTEST_SPAN, _LONGEST_SPAN = 8, 1024
_SPANS_PER_DRAW = 1000
_INITIAL_LEARNING_RATE = 2.0
_HOLDOUT_INTERVAL = 8
_MIN_HOLDOUT_SIZE = 10
_CALIBRATION_SPANS = 4000


def _hash_subwords(texts: list[str]) -> list[Ragged]:
    """Return the hash buckets for each subword length. Words are lowercased runs of letters with boundary markers."""
    characters = Ragged.of_characters([f" {text.lower()} " for text in texts])
    is_letter = np.strings.isalpha(characters.values.view("<U1"))
    normalized = Ragged(
        np.where(is_letter, characters.values, np.uint32(_SPACE)), characters.lengths
    )
    hashes_by_length = [normalized.where(is_letter).ngrams(1)]
    for n in SUBWORD_LENGTHS[1:]:
        # Each text ends with a boundary marker, so a subword cannot span two texts.
        is_letter_at = [np.roll(is_letter, -offset) for offset in range(n)]
        is_subword = (
            np.logical_and.reduce(is_letter_at[1:-1])
            if n > 2
            else is_letter_at[0] | is_letter_at[1]
        )
        hashes = Ragged(normalized.values, np.array([len(is_letter)])).ngrams(n).values
        hashes_by_length.append(
            Ragged(hashes[is_subword[: len(hashes)]], normalized.sums(is_subword))
        )
    return [subwords.buckets(BUCKET_BITS) for subwords in hashes_by_length]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``embeddings`` has one row per dimension; logits scale by ``scale * subwords ** power``."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    is_known: np.ndarray
    scale: float = 1.0
    power: float = 0.0
    min_score: float = 0.5
    min_known_share: float = 0.5

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count, and fraction of subwords seen in training."""
        subwords = _hash_subwords(texts)
        counts = sum(buckets.lengths for buckets in subwords)

        def mean_pool(table: np.ndarray) -> np.ndarray:
            return sum(
                buckets.sums(table[buckets.values]) for buckets in subwords
            ) / np.maximum(counts, 1)

        hidden = [mean_pool(dimension) for dimension in self.embeddings]
        return (
            sum(np.outer(*pair) for pair in zip(hidden, self.output)),
            counts,
            mean_pool(self.is_known),
        )

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.scale * counts[:, None] ** self.power)

    def predict(self, texts: list[bytes]) -> dict:
        logits, counts, known_share = self.read(
            [text.decode(errors="replace") for text in texts]
        )
        predicted = np.where(counts > 0, logits.argmax(axis=1), len(self.languages))
        languages = pa.array([*self.languages, UNDETERMINED]).take(predicted)
        scores = np.where(
            predicted < len(self.languages),
            self.probabilities(logits, counts).max(axis=1),
            0.0,
        )
        is_accepted = (
            (scores > 0)
            & (scores >= self.min_score)
            & (known_share >= self.min_known_share)
        )
        return {"lang_pred": languages, "score": scores, "rejected": ~is_accepted}


def _sample_spans(
    texts: list[str], count: int, rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Return random spans, from word length to page length, and the indices of their source texts."""
    rows = rng.integers(len(texts), size=count)
    lengths = np.geomspace(_SHORTEST_SPAN, _LONGEST_SPAN, count).astype(int)
    rng.shuffle(lengths)
    max_starts = np.maximum(np.array([len(texts[row]) for row in rows]) - lengths, 0)
    starts = rng.integers(max_starts + 1)
    return [
        texts[row][start : start + length]
        for row, start, length in zip(rows, starts, lengths)
    ], rows


def _fit_sgd(
    texts: list[str],
    labels: np.ndarray,
    languages: list[str],
    steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the model with SGD, one span per step, decaying the learning rate linearly to zero.

    Embeddings are initialized to zero so that unseen subwords do not bias the prediction.
    """
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    is_known = np.zeros(2**BUCKET_BITS, bool)
    for step in range(0, steps, _SPANS_PER_DRAW):
        learning_rate = _INITIAL_LEARNING_RATE * (1 - step / steps)
        spans, rows = _sample_spans(texts, _SPANS_PER_DRAW, rng)
        keys = np.concatenate(
            [
                hashes.row_numbers() << BUCKET_BITS | hashes.values
                for hashes in _hash_subwords(spans)
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        buckets = Ragged(
            keys % 2**BUCKET_BITS,
            np.bincount(keys >> BUCKET_BITS, minlength=len(spans)),
        )
        frequencies = (
            counts / np.repeat(buckets.sums(counts), buckets.lengths)
        ).astype(np.float32)
        is_known[buckets.values] = True
        for bucket_ids, weights, label in zip(
            buckets.rows(), Ragged(frequencies, buckets.lengths).rows(), labels[rows]
        ):
            vectors = embeddings[bucket_ids]
            hidden = weights @ vectors
            error = _softmax(hidden @ output)
            error[label] -= 1
            embeddings[bucket_ids] = vectors - np.outer(
                weights, output @ (learning_rate * error)
            )
            output -= np.outer(hidden, learning_rate * error)

    # Project onto the subspace that affects the logits, which has at most one dimension per language.
    basis, output = np.linalg.qr(output)
    return LanguageModel(
        languages, np.ascontiguousarray((embeddings @ basis).T), output, is_known
    )


def _calibrate(
    model: LanguageModel, spans: list[str], labels: np.ndarray, precision: float
) -> LanguageModel:
    """Fit the temperature on held-out spans and choose the lowest score threshold that meets the target precision."""
    logits, counts, known_share = model.read(spans)
    logits, known_share, labels, counts = (
        values[counts > 0] for values in (logits, known_share, labels, counts)
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, counts)[np.arange(len(labels)), labels]
            + 1e-9
        ).sum()

    grid = [
        (scale, power)
        for scale in np.geomspace(0.02, 4, 24)
        for power in np.linspace(0, 0.6, 7)
    ]
    model = min(
        (replace(model, scale=scale, power=power) for scale, power in grid),
        key=log_loss,
    )

    scores = model.probabilities(logits, counts).max(axis=1)
    by_score_desc = np.argsort(-scores, kind="stable")
    cumulative_correct = np.cumsum(
        logits.argmax(axis=1)[by_score_desc] == labels[by_score_desc]
    )
    accepted = by_score_desc[
        cumulative_correct >= precision * np.arange(1, len(scores) + 1)
    ]
    known_share_quantile = (
        np.quantile(known_share, 1 - precision) if len(scores) else 1.0
    )
    return replace(
        model,
        min_score=scores[accepted].min(initial=1.0),
        min_known_share=0.75 * known_share_quantile,
    )


def train_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 20_000,
    precision: float = 0.99,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on at most ``max_rows`` documents and ``max_bytes`` of text, sampled evenly across languages.

    Rows with no language label or no letters are ignored; the id is used only for sampling. One eighth of each
    language's texts is held out for calibration. If that totals fewer than ten, the holdout and calibration are skipped.
    """
    labelled = docs.select(
        *alias_columns(
            id=id_col, lang=col(lang_col).cast("string"), text=to_utf8(text_col)
        )
    )
    sample_df = sample_by_hash(
        labelled.where("lang is not null"), "id", max_rows, seed, per="lang"
    )
    sample = collect_texts(sample_df, "text", max_bytes)
    decoded = (text.decode(errors="replace") for text in sample["text"].to_pylist())
    examples = [
        pair
        for pair in zip(sample["lang"].to_pylist(), decoded)
        if any(map(str.isalpha, pair[1]))
    ]
    if not examples:
        zeros = np.zeros(2**BUCKET_BITS, bool)
        return LanguageModel([], zeros[None], np.zeros((1, 1)), zeros)

    examples.sort(key=lambda pair: pair[0])
    texts = np.array([text for _, text in examples], object)
    languages, labels, counts = np.unique(
        np.array([lang for lang, _ in examples], object), False, True, True
    )
    is_held_out = (
        Ragged(labels, counts).positions() % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1
    )
    is_held_out &= is_held_out.sum() >= _MIN_HOLDOUT_SIZE
    rng = np.random.default_rng(seed)
    model = _fit_sgd(
        texts[~is_held_out].tolist(),
        labels[~is_held_out],
        languages.tolist(),
        steps,
        rng,
    )
    if not is_held_out.any():
        return model
    spans, rows = _sample_spans(texts[is_held_out].tolist(), _CALIBRATION_SPANS, rng)
    return _calibrate(model, spans, labels[is_held_out][rows], precision)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add each document's predicted language ``lang_pred``, its probability ``score``, and a ``rejected`` flag.

    A prediction is rejected if its score is below the calibrated threshold or too many subwords are out of vocabulary,
    as with an unknown script. Null texts and texts with no letters get ``und`` with score 0, as do all texts if the
    model had no training data. Ties go to the first language in order. The full text is the only feature used.
    """
    return apply_text_udf(
        docs,
        text_col,
        model.predict,
        "lang_pred string, score double, rejected boolean",
    )
