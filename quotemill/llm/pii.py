"""PII detection and redaction using regex patterns and a semi-Markov CRF.

The patterns detect email addresses, IPv4 addresses, card numbers and international phone numbers.
The CRF covers what they cannot: names, street addresses, secrets, bank account and ID numbers,
national phone numbers, IPv6 addresses and obfuscated email addresses.
"""

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, lit

from quotemill.llm.blocks import blocks, select_id_and_text, map_blocks, sanitize_text
from quotemill.llm.learning import sample_per_label
from quotemill.llm.pii_examples import WORD_CLASSES, generate_synthetic_examples
from quotemill.llm.pii_patterns import Span, pattern_spans
from quotemill.llm.semi_crf import SemiCRF

_DOTTED_NUMBER = re.compile(r"[0-9.]+")
_SPANS_TYPE = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class PersonalDataModel:
    """PII detector that runs both the regex patterns and a ``crf`` over each full text."""

    def __init__(self, crf: SemiCRF):
        self._crf = crf

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the pattern spans and the additional CRF spans for each text."""
        strings = [text or "" for text in texts.to_pylist()]
        # No pattern can match without one of these characters.
        may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        exact = [
            pattern_spans(text) if eligible else []
            for text, eligible in zip(strings, may_match)
        ]
        return exact, list(
            map(_get_additional_spans, strings, exact, self._crf.find(strings))
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Replace each span with a placeholder for its kind; return null for texts without PII."""
        redacted = []
        for block in blocks([pa.record_batch({"text": texts})]):
            for text, exact, learned in zip(block["text"], *self.find(block["text"])):
                spans, cleaned = exact + learned, None
                # Rescan, as an address's digits may have made an adjacent card number look invalid.
                while spans:
                    cleaned = _replace(cleaned or text.as_py(), spans)
                    spans = pattern_spans(cleaned)
                redacted.append(cleaned)
        return pa.array(redacted, pa.string())


def train_personal_data_model(
    docs: DataFrame,
    annotated: Sequence[tuple[str, Sequence[Span]]] = (),
    n_planted: int = 3_000,
    max_texts: int = 100,
    max_bytes: int = 500_000,
) -> PersonalDataModel:
    """Train the CRF on ``n_planted`` synthetic values and any ``annotated`` sentences.

    The values are injected into text sampled from ``docs``. Sampling stops at ``max_texts``
    untruncated texts or once it reaches ``max_bytes``. Falls back to random words if there is no
    text.
    """
    sample = sample_per_label(
        select_id_and_text(docs).withColumn("label", lit(0)), max_texts, max_bytes
    )
    corpus = sorted(sample.toArrow()["text"].to_pylist())
    examples = [*generate_synthetic_examples(corpus, n_planted), *annotated]
    shuffled = [
        examples[idx] for idx in np.random.default_rng(0).permutation(len(examples))
    ]
    return PersonalDataModel(SemiCRF(shuffled, WORD_CLASSES))


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and ``learned_spans`` for each row.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    Pattern spans are always kept, and may overlap if they differ in kind. CRF spans are ordered
    and exclude those already covered by pattern spans. A null text has no spans. Results depend
    only on the full ``text``, so ids may be null or duplicated.
    """
    schema = f"doc_id BIGINT, pattern_spans {_SPANS_TYPE}, learned_spans {_SPANS_TYPE}"
    return map_blocks(
        select_id_and_text(docs), partial(_find_spans_in_block, model), schema
    )


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest one. No pattern matches the
    redacted text. ``n_chars`` is updated if present. All rows and columns are preserved, and rows
    without spans are unchanged.
    """
    redacted = arrow_udf(lambda texts: model.redact(texts), "string")(sanitize_text())
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def _find_spans_in_block(model: PersonalDataModel, block: pa.RecordBatch) -> dict:
    exact, learned = (
        pa.array(spans, _ARROW_SPANS_TYPE) for spans in model.find(block["text"])
    )
    return {"doc_id": block["doc_id"], "pattern_spans": exact, "learned_spans": learned}


def _get_additional_spans(
    text: str, exact: Sequence[Span], learned: Sequence[Span]
) -> list[Span]:
    is_covered = np.zeros(len(text), bool)
    additional_spans = []
    for _, start, end in exact:
        is_covered[start:end] = True
    for kind, start, end in learned:
        # The CRF's shape features cannot validate octet ranges, so defer to the IPv4 pattern.
        is_ipv4_like = kind == "ip" and _DOTTED_NUMBER.fullmatch(text, start, end)
        if not is_ipv4_like and not is_covered[start:end].all():
            additional_spans.append((kind, start, end))
    return additional_spans


def _replace(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
