"""Encode text as BPE token ids using a tokenization automaton, and decode the ids.

Each text's ``ids`` are packed into one binary value of little-endian unsigned 32-bit integers,
which training jobs read with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from quotemill.llm.blocks import (
    to_list_array,
    blocks,
    sizes_to_offsets,
    select_id_and_text,
    map_blocks,
)
from quotemill.llm.bpe_automaton import TokenAutomaton

DEFAULT_FILE = "word_bpe_49k.json"

_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
# Visible Latin characters, whose normalization, case and category match in all Unicode versions.
_LATIN = re.compile("[!-~¡-ſ]+")
# Limits of the per-task encoding cache: maximum number of entries and maximum key length.
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 340_000, 48


class WordTokenizer:
    """Byte-level BPE from a ``tokenizer.json``; lowercases, drops spaces and marks word ends."""

    def __init__(self, config: dict):
        model = config["model"]
        normalizer = config["normalizer"] or {}
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [
            step["type"] for step in normalizer.get("normalizers", []) + pre_tokenizers
        ]
        if steps != _STEPS or not model["end_of_word_suffix"] or config["decoder"]:
            raise ValueError(
                f"expected the steps {_STEPS}, a word-end suffix and no decoder"
            )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._automaton = TokenAutomaton(
            model["vocab"], merges, model["end_of_word_suffix"]
        )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_pattern = regex.compile(pre_tokenizers[0]["pattern"]["Regex"])
        self._byte_symbols = _byte_symbols()
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode_rules = tokenizers.Tokenizer.from_str(
            json.dumps(config | empty_model)
        )

        id_to_token = {
            idx: token for token, idx in (model["vocab"] | self._special).items()
        }
        self.labels = pa.array(
            [id_to_token.get(idx) for idx in range(max(id_to_token) + 1)]
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "WordTokenizer":
        """Load and compile ``path``, defaulting to the word tokenizer in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encoder(self) -> Callable[[bytes], bytes]:
        """Return a function that encodes UTF-8 text as packed ids, caching results per word."""
        cache = _BoundedCache(self._encode_chunk)
        return lambda text: b"".join(map(cache.__getitem__, text.split()))

    def _encode_chunk(self, chunk: bytes, cache: dict[bytes, bytes]) -> bytes:
        """Encode one whitespace-delimited chunk. No tokenizer step crosses chunk boundaries."""
        if chunk.isalpha() and chunk.islower():
            return _packed(self._automaton.encode(chunk.decode()))
        ids = []
        for segment in self._special_pattern.split(chunk.decode()):
            if segment in self._special:
                ids.append(_packed([self._special[segment]]))
                continue
            for word in self._split(segment):
                key = word.encode()
                ids.append(
                    cache[key]
                    if key.isalpha()
                    else _packed(self._automaton.encode(word))
                )
        return b"".join(ids)

    def _split(self, segment: str) -> list[str]:
        """Normalize and pre-tokenize a segment into words, with one symbol per byte."""
        if segment.isascii() and segment.isalpha():
            return [segment.lower()]
        if _LATIN.fullmatch(segment):
            words = self._word_pattern.findall(segment.lower())
            return [
                word.encode().decode("latin-1").translate(self._byte_symbols)
                for word in words
            ]
        # Other characters depend on the Unicode tables that the tokenizer file was built for.
        normalized = self._unicode_rules.normalizer.normalize_str(segment)
        return [
            word
            for word, _ in self._unicode_rules.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]


def encode(
    docs_df: DataFrame, tokenizer: WordTokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids`` and optionally ``decoded``.

    Sequences are not truncated or padded, and no tokens are added. Special tokens in the text map
    to their ids. Null or blank text yields no tokens. Rows are processed independently, so
    ``doc_id`` may be null or duplicated.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for block in blocks(batches):
            texts = block["text"].cast(pa.binary()).to_pylist()
            ids = pa.array(list(map(encoder, texts)), pa.binary())
            n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            columns = {"doc_id": block["doc_id"], "n_tokens": n_tokens, "ids": ids}
            if with_decoded:
                columns["decoded"] = _arc_labels(tokenizer.labels, ids)
            yield pa.record_batch(columns)

    schema = (
        "doc_id BIGINT, n_tokens BIGINT, ids BINARY" + ", decoded STRING" * with_decoded
    )
    return select_id_and_text(docs_df).mapInArrow(encode_blocks, schema)


def decode(encoded_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Decode each row's ``ids`` to space-separated tokens, returning ``doc_id`` and ``decoded``.

    Tokens keep their byte-level symbols and end-of-word suffixes. Null ``ids`` decode to an empty
    string, and out-of-vocabulary ids are skipped.
    """
    labels = tokenizer.labels
    ids = coalesce("ids", lit(b"")).alias("text")
    return map_blocks(
        encoded_df.select(col("doc_id").cast("bigint"), ids),
        lambda block: {
            "doc_id": block["doc_id"],
            "decoded": _arc_labels(labels, block["text"]),
        },
        "doc_id BIGINT, decoded STRING",
    )


def _arc_labels(labels: pa.Array, packed_ids: pa.Array) -> pa.Array:
    token_ids = np.frombuffer(b"".join(packed_ids.to_pylist()), "<u4")
    offsets = sizes_to_offsets(pc.binary_length(packed_ids).to_numpy() // 4)
    tokens = labels.take(pa.array(token_ids, mask=token_ids >= len(labels)))
    if tokens.null_count:
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_symbols() -> str:
    """Map each byte to itself if visible in Latin-1, else to the next free symbol from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return "".join(
        chr(byte) if is_visible[byte] else next(fallback_chars) for byte in range(256)
    )


class _BoundedCache(dict):
    """Cache of ``func(key, cache)`` results that is cleared when it reaches its size limit."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key):
        value = self._function(key, self)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MEMO_KEY_LENGTH:
            self[key] = value
        return value
