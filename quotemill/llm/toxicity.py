"""Toxicity scoring with a string-kernel SVM trained on labelled sentences.

A sentence takes the score of its most toxic word, which makes this a multiple-instance SVM
(Andrews, Tsochantaridis and Hofmann, 2002): every word of a clean sentence must be classified as
negative, and one word of each toxic sentence, its *witness*, as positive. Words are compared with
the subsequence kernel, so misspelt and inflected insults are also detected. Taking the maximum
keeps a single insult from being diluted in a long text.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bool_or, broadcast, col, xxhash64

from quotemill.llm.blocks import blocks, release_memory, is_run_start, sanitize_text
from quotemill.llm.learning import fit_linear_svm, sample_per_label, sigmoid
from quotemill.llm.readings import BagOfWords
from quotemill.llm.subsequence_kernel import NystroemEmbedding, WordSubsequences

# Each distinct word is scored once per block, so large blocks reduce repeated work.
_BLOCK_BYTES = 1 << 23
_SENTENCE_END = r"[.!?]+\s+|\n"
# Prefix lengths used as stems to pool evidence across inflected forms.
_STEM_LENGTHS = (5, 7)
# Maximum number of sentences labelled toxic per toxic text.
_MAX_CANDIDATE_SENTENCES = 4
_PASSES, _CLEAN_WORDS_PER_PASS = 5, 1_500
_SVM_COST = 10.0
# Maps a decision value of 1 (the edge of the margin) to a toxicity probability of 0.98.
_SIGMOID_SCALE = 4.0


@dataclass
class ToxicityModel:
    """A fitted SVM: subsequence ``hashes``, their ``weights`` and the ``bias``."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, subsequences: WordSubsequences) -> np.ndarray:
        """Return the decision value of each word; positive values indicate toxicity."""
        return subsequences.dot(self.hashes, self.weights) + self.bias

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score from 0 to 1 for each text. Texts must be non-null."""
        scores = [np.zeros(0)]
        for block in blocks([_to_record_batch(texts)], _BLOCK_BYTES):
            bags = BagOfWords(block["text"])
            max_margins = np.full(block.num_rows, -np.inf, np.float32)
            np.maximum.at(
                max_margins,
                bags.texts,
                self.margins(WordSubsequences(bags.vocabulary))[bags.words],
            )
            scores.append(sigmoid(_SIGMOID_SCALE * max_margins))
        return pa.array(np.concatenate(scores))


_ALWAYS_NON_TOXIC_MODEL = ToxicityModel(
    np.zeros(0, np.int64), np.zeros(0, np.float32), -1.0
)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5_000,
    max_bytes: int = 12_000_000,
    n_landmarks: int = 512,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs`` and the ``toxic`` column of ``labels``.

    The model is fitted on a per-class sample of at most ``max_texts`` distinct, untruncated texts;
    sampling stops once they reach ``max_bytes``. A text may be a single sentence. In longer texts,
    every sentence of a clean text is labelled clean, and sentences of a toxic text are labelled
    toxic if they contain words typical of that class.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. If either class has
    no examples, the model classifies everything as non-toxic.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("label")
    )
    toxic, clean = (
        doc_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_texts)
        for label in (True, False)
    )
    examples = docs.select("doc_id", sanitize_text()).join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    sample = sample_per_label(examples, max_texts, max_bytes)
    model_df = sample.groupBy().applyInArrow(
        lambda table: _fit_sample(table, n_landmarks),
        "hashes ARRAY<BIGINT>, weights ARRAY<FLOAT>, bias DOUBLE",
    )
    hashes, weights, bias = (model_df.collect() or [astuple(_ALWAYS_NON_TOXIC_MODEL)])[
        0
    ]
    return ToxicityModel(
        np.array(hashes, np.int64), np.array(weights, np.float32), bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, where 0.5 or higher is toxic.

    The score depends only on the full ``text``, so ids may be null or duplicated. Null texts and
    texts without letters score 0. Letters separated by punctuation, digits or single spaces are
    also scored as one word, repeated and decorated letters are normalized, and very long words
    are split into chunks.
    """
    return docs.select("doc_id", _score(model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below 0.5, preserving all columns."""
    return docs.filter(_score(model) < 0.5)


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split labelled texts and return ``(sentences, labels)``, omitting ambiguous sentences."""
    trimmed = (
        pc.utf8_trim_whitespace(block[0]) for block in blocks([_to_record_batch(texts)])
    )
    sentence_lists = pa.concat_arrays(
        [pc.split_pattern_regex(chunk, _SENTENCE_END) for chunk in trimmed]
    )
    sentences = sentence_lists.flatten()
    sentence_to_text = pc.list_parent_indices(sentence_lists).to_numpy()
    bags = BagOfWords(sentences)
    text_ids = sentence_to_text.astype(np.int32)[bags.texts]
    llrs = _log_likelihood_ratios(bags.vocabulary, bags.words, text_ids, is_toxic)

    # Correct for multiple comparisons: some ratios reach log(vocabulary size) by chance alone.
    candidates = np.flatnonzero(
        (llrs > np.log(len(llrs) + 1))[bags.words] & is_toxic[text_ids]
    )
    candidates = candidates[
        np.lexsort((-llrs[bags.words[candidates]], text_ids[candidates]))
    ]
    ranks = np.arange(len(candidates)) - np.searchsorted(
        text_ids[candidates], text_ids[candidates]
    )

    has_label = (~is_toxic | (pc.list_value_length(sentence_lists).to_numpy() == 1))[
        sentence_to_text
    ]
    has_label[bags.texts[candidates[ranks < _MAX_CANDIDATE_SENTENCES]]] = True
    return sentences.filter(has_label), is_toxic[sentence_to_text[has_label]]


def fit_sentences(
    sentences: pa.Array, is_toxic: np.ndarray, n_landmarks: int
) -> ToxicityModel:
    """Fit the SVM to labelled sentences.

    Each pass selects landmarks from the witnesses and the hard negatives (the highest-scoring
    clean words), fits a linear SVM to the Nystroem embeddings, and then reselects both groups.
    Frequent witnesses are augmented: variants with an inserted character are added as positives,
    so that gapped matches get weight, and their halves are added as negatives.
    """
    bags = BagOfWords(sentences)
    in_toxic = is_toxic[bags.texts]
    clean_counts = np.bincount(bags.words[~in_toxic], minlength=len(bags.vocabulary))
    if not (in_toxic.any() and clean_counts.any()):
        return _ALWAYS_NON_TOXIC_MODEL

    subsequences = WordSubsequences(bags.vocabulary)
    clean_ids = np.flatnonzero(clean_counts)
    candidates = bags.words[in_toxic]
    sentence_ids = bags.texts[in_toxic]
    word_scores = _log_likelihood_ratios(
        bags.vocabulary, bags.words, bags.texts, is_toxic
    )
    negatives = _top_k_words(clean_ids, clean_counts, _CLEAN_WORDS_PER_PASS)
    for _ in range(_PASSES):
        order = np.lexsort((-word_scores[candidates], sentence_ids))
        sentence_witnesses = candidates[order[is_run_start(sentence_ids[order])]]
        toxic_counts = np.bincount(sentence_witnesses, minlength=len(subsequences))
        witnesses = np.flatnonzero(toxic_counts)

        landmarks = _top_k_words(witnesses, toxic_counts, n_landmarks // 2)
        halves, gapped_words = _generate_word_variants(
            bags.vocabulary.take(landmarks[toxic_counts[landmarks] > 2])
        )
        landmarks = np.union1d(
            landmarks,
            _top_k_words(negatives, word_scores, n_landmarks - len(landmarks)),
        )
        embedding = NystroemEmbedding(bags.vocabulary.take(landmarks))
        observed_words = bags.vocabulary.take(np.concatenate([negatives, witnesses]))
        counts = np.concatenate([clean_counts[negatives], toxic_counts[witnesses]])
        counts = np.pad(counts, (len(halves), len(gapped_words)), constant_values=1)
        weights, bias = fit_linear_svm(
            embedding.embed(pa.concat_arrays([halves, observed_words, gapped_words])),
            np.arange(len(counts)) >= len(halves) + len(negatives),
            _SVM_COST * np.sqrt(counts),
        )
        model = ToxicityModel(*embedding.unfold(weights), bias)
        word_scores = model.margins(subsequences)
        negatives = np.union1d(
            negatives, _top_k_words(clean_ids, word_scores, _CLEAN_WORDS_PER_PASS)
        )
    return model


def _fit_sample(sample: pa.Table, n_landmarks: int) -> pa.Table:
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    texts = sample["text"].combine_chunks().cast(pa.string())
    model = fit_sentences(
        *label_sentences(texts, sample["label"].to_numpy()), n_landmarks
    )
    release_memory()
    return pa.table(
        {"hashes": [model.hashes], "weights": [model.weights], "bias": [model.bias]}
    )


def _to_record_batch(texts: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"text": texts})


def _score(model: ToxicityModel) -> Column:
    return arrow_udf(lambda texts: model.scores(texts), "double")(sanitize_text())


def _generate_word_variants(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return word halves, and variants with an unused character inserted at one of three positions."""
    halves, gapped_words = set(), set()
    for word in words.to_pylist():
        middle = len(word) // 2
        halves |= {word[:middle], word[-middle:]} - {"", word}
        gapped_words |= {
            f"{word[:pos]}_{word[pos:]}" for pos in (1, middle, len(word) - 1)
        }
    return pa.array(sorted(halves), pa.string()), pa.array(
        sorted(gapped_words), pa.string()
    )


def _top_k_words(word_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return word_ids[np.argsort(-scores[word_ids], kind="stable")[:k]]


def _log_likelihood_ratios(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood ratio (LLR) that each word, or its stem, indicates toxic texts.

    The null hypothesis is that the word occurs at the same rate in both classes.
    """
    pairs = text_ids.astype(np.int64)
    pairs <<= 32
    pairs |= word_ids
    pairs.sort()
    word_ids, text_ids = pairs[is_run_start(pairs)].view("<i4").reshape(-1, 2).T
    counts = np.zeros((2, len(vocabulary)), np.int32)
    np.add.at(
        counts.ravel(),
        word_ids + is_toxic[text_ids] * np.int32(len(vocabulary)),
        np.int32(1),
    )
    base_rate = (counts[1].sum() + 1) / (len(word_ids) + 2)
    indicator_rate = 1 - (1 - base_rate) / 20
    word_llrs = (
        np.log([(1 - indicator_rate) / (1 - base_rate), indicator_rate / base_rate])
        @ counts
    )

    llrs = word_llrs
    for length in _STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode().indices
        )
        stem_llrs = np.bincount(stems.to_numpy(), word_llrs)[stems.to_numpy()]
        llrs = np.where(word_llrs > 0, np.maximum(llrs, stem_llrs), word_llrs)
    return llrs
