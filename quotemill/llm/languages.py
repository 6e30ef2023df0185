"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. Each pair of closely related
languages thus gets a dedicated SVM, and the number of SVMs grows with the size of the families
rather than quadratically with the total number of languages.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from quotemill.llm.blocks import blocks, select_id_and_text, map_blocks, sanitize_text
from quotemill.llm.learning import fit_linear_svm, sample_per_label, sigmoid
from quotemill.llm.words import NON_LETTER_FOLD_TABLE, folded_bytes
from quotemill.session import create_small_dataframe
from quotemill.sources.scratch import checkpoint_to_parquet

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. Any unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
# Maps each n-gram length to the odd multiplier used to hash it.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_SVM_COST = 10.0
# Gives a text on the margin boundary of an SVM a probability of 0.98.
_SIGMOID_SCALE = 4.0
_LETTER = r"\p{L}"


@dataclass
class OneVsOneClassifier:
    """One linear SVM per pair of classes in ``rivals``; the last ``weights`` column is the bias."""

    rivals: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and that class's lowest pairwise probability.

        The class with the most votes is chosen, with ties broken by margin.
        """
        margins = features @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(features), len(self.rivals)))
        min_margins = np.full(votes.shape, np.inf)
        for margin, pair in zip(margins.T, combinations(range(len(self.rivals)), 2)):
            for class_idx, signed_margin in zip(pair, (margin, -margin)):
                votes[:, class_idx] += signed_margin > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], signed_margin
                )
        probs = sigmoid(_SIGMOID_SCALE * min_margins)
        predictions = (votes + probs / 2).argmax(axis=1)
        return predictions, probs[np.arange(len(features)), predictions]


@dataclass
class LanguageModel:
    """A family classifier and one language classifier per family, in matching order."""

    of_families: OneVsOneClassifier
    of_languages: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict:
        """Return the ``family``, ``lang_pred`` and ``score`` columns for ``texts``."""
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER).to_numpy(False))
        if self.of_languages and len(rows):
            features = _features(texts.take(rows))
            family_ids, scores[rows] = self.of_families.decide(features)
            for family_id in np.unique(family_ids):
                model = self.of_languages[family_id]
                family_rows = rows[family_ids == family_id]
                language_ids, probs = model.decide(features[family_ids == family_id])
                families[family_rows] = self.of_families.rivals[family_id]
                languages[family_rows] = np.array(model.rivals, object)[language_ids]
                scores[family_rows] *= probs
        return {
            "family": pa.array(families),
            "lang_pred": pa.array(languages),
            "score": scores,
        }


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_texts: int = 500,
    max_bytes: int = 8_000_000,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, fitting each SVM in a separate task.

    Each language and each family is trained on a sample of at most ``max_texts`` distinct,
    untruncated texts. Sampling for a language stops once it reaches ``max_bytes``. Rows with a
    null ``lang`` or without any letters are ignored.
    """
    examples = docs.select(
        "doc_id", col("lang").cast("string").alias("label"), sanitize_text()
    )
    sample = sample_per_label(examples, max_texts, max_bytes)
    sample = checkpoint_to_parquet(sample.filter(col("text").rlike(_LETTER)))

    family_map = {code: family for family, codes in families.items() for code in codes}
    members = {}
    for (label,) in sorted(sample.select("label").distinct().collect()):
        code = re.split("[-_]", label)[0].lower()
        members.setdefault(
            family_map.get(label) or family_map.get(code, label), []
        ).append(label)
    # One mapping per classifier, from each class to the language labels it covers.
    class_maps = [
        members,
        *({label: [label] for label in labels} for labels in members.values()),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    weights = _fit_pairwise_svms(sample, class_pairs, max_texts)

    offsets = np.cumsum(
        [len(class_map) * (len(class_map) - 1) // 2 for class_map in class_maps]
    )
    models = [
        OneVsOneClassifier(list(class_map), w)
        for class_map, w in zip(class_maps, np.split(weights, offsets))
    ]
    return LanguageModel(models[0], models[1:])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``family``, ``lang_pred`` and a ``score`` from 0 to 1 for each row.

    Predictions depend only on the full ``text``, so ids may be null or duplicated. The result is
    ``und`` with a score of 0 if the text is null or has no letters, or if the model was trained
    on no languages. Ties go to the language that sorts first.
    """
    return map_blocks(
        select_id_and_text(docs),
        lambda block: {"doc_id": block["doc_id"], **model.predict(block["text"])},
        "doc_id BIGINT, family STRING, lang_pred STRING, score DOUBLE",
    )


def _fit_pairwise_svms(
    sample: DataFrame, class_pairs: list[tuple], max_texts: int
) -> np.ndarray:
    pair_rows = [
        (label, pair_id, side == 0)
        for pair_id, pair in enumerate(class_pairs)
        for side, labels in enumerate(pair)
        for label in labels
    ]
    pair_labels = create_small_dataframe(
        sample.sparkSession, pair_rows, "label STRING, duel INT, is_first BOOLEAN"
    )
    # Sample round-robin across a family's languages so that the rare ones are represented.
    label_rank = row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    class_rank = row_number().over(
        Window.partitionBy("duel", "is_first").orderBy("turn", "label")
    )
    joined = (
        sample.withColumn("turn", label_rank)
        .join(pair_labels, "label")
        .repartition("duel")
    )
    train_set = joined.withColumn("place", class_rank).filter(col("place") <= max_texts)
    svms = train_set.groupBy("duel").applyInArrow(
        _fit_binary_svm, "duel INT, weights ARRAY<FLOAT>"
    )
    weights = svms.toArrow().sort_by("duel")["weights"].combine_chunks().flatten()
    return weights.to_numpy().reshape(len(class_pairs), _N_FEATURES + 1)


def _fit_binary_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("is_first", "ascending"), ("place", "ascending")])
    features = np.vstack(
        [_features(block["text"]) for block in blocks(examples.to_batches())]
    )
    is_positive = examples["is_first"].to_numpy()
    class_freq = np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    weights = np.append(
        *fit_linear_svm(features, is_positive, _SVM_COST / (2 * class_freq))
    )
    return pa.table(
        {"duel": examples["duel"][:1], "weights": [weights.astype(np.float32)]}
    )


def _features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram frequencies."""
    data, bounds = folded_bytes(pc.utf8_lower(texts), NON_LETTER_FOLD_TABLE)
    byte_windows = np.ndarray(bounds[-1], "<u4", data, strides=(1,)).copy()
    hashes = np.empty((bounds[-1], len(_NGRAM_HASH_MULTIPLIERS)), np.uint16)
    for column, (n, multiplier) in enumerate(_NGRAM_HASH_MULTIPLIERS.items()):
        ngrams = byte_windows & np.uint32((1 << 8 * n) - 1)
        hashes[:, column] = ngrams * np.uint32(multiplier) >> np.uint32(
            32 - _FEATURE_BITS
        )
        for tail_offset in range(1, n):
            hashes[np.maximum(bounds[1:] - tail_offset, bounds[:-1]), column] = (
                _N_FEATURES
            )
    # Ignore runs of digits and punctuation (folded to spaces), which carry no language signal.
    hashes[np.flatnonzero(byte_windows & 0xFFFF == 0x2020)] = _N_FEATURES

    counts = np.empty((len(texts), _N_FEATURES), np.float32)
    for row, (start, end) in enumerate(zip(bounds, bounds[1:])):
        counts[row] = np.bincount(hashes[start:end].ravel(), minlength=_N_FEATURES + 1)[
            :-1
        ]
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)
