"""BPE encoding and decoding of a corpus with a tokenization automaton."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import with_struct_fields
from locusmill.llm.spans import lengths_to_offsets, list_array, concat_ranges
from locusmill.llm.token_automaton import TokenAutomaton
from locusmill.llm.word_splitting import TOKENIZER_STEPS, WordSplitter
from locusmill.llm.workers import BroadcastModel, WordCache, map_texts, sanitize_text

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive characters starting at U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Words never contain spaces, so a space is the end-of-word marker. A literal space maps to a byte invalid in UTF-8.
WORD_END, UNUSED_BYTE = b" ", b"\xff"
RESULT_TYPES = {
    "token_ids": "array<int>",
    "n_tokens": "long",
    "packed_ids": "binary",
    "decoded_text": "string",
}


class BpeTokenizer:
    """A ``tokenizers`` JSON file, compiled. It must be a lower-casing, byte-level BPE with marked word ends."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_bytes())
        _validate_tokenizer_config(config)
        model = config["model"]
        vocabulary = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._automaton = TokenAutomaton(
            _build_token_bytes(vocabulary, model["end_of_word_suffix"]), merges
        )
        self._splitter = WordSplitter()
        self._cache = WordCache()

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_label = {
            token_id: label
            for label, token_id in (vocabulary | self._special_ids).items()
        }
        self.labels = pa.array(
            map(id_to_label.get, range(max(id_to_label) + 1)), pa.string()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special tokens in the text are recognized, but none are added."""
        split_texts = [self._specials.split(text) for text in texts.to_pylist()]
        ids, offsets = self._encode_ordinary(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        special_ids = np.array(
            [
                token_id
                for parts in split_texts
                for token_id in (*map(self._special_ids.get, parts[1::2]), -1)
            ]
        )
        has_special = special_ids >= 0
        ids = np.insert(ids, offsets[1:][has_special], special_ids[has_special])
        offsets = offsets + lengths_to_offsets(has_special)
        return list_array(
            offsets[lengths_to_offsets([len(parts) // 2 + 1 for parts in split_texts])],
            ids,
        )

    def _encode_ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = self._splitter.split(texts)
        unique_words, inverse = words.distinct()
        encoded_words = self._cache.get(unique_words, self._paths)
        ids = np.frombuffer(b"".join(encoded_words), np.int32)
        lengths = (
            np.fromiter(map(len, encoded_words), np.int64, len(encoded_words))
            // ids.itemsize
        )
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[inverse], lengths[inverse])],
            lengths_to_offsets(lengths[inverse])[words.bounds],
        )

    def _paths(self, words: list[bytes]) -> list[bytes]:
        return [
            array("i", self._automaton.encode(word + WORD_END)).tobytes()
            for word in words
        ]


def encode_texts(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    output_cols: Sequence[str] = ("token_ids",),
    text_col: str = "text",
) -> DataFrame:
    """Encode texts and add ``output_cols``, matching ``tokenizers`` without added tokens, truncation or padding.

    Supported columns are ``token_ids``, ``n_tokens``, ``packed_ids`` (little-endian 32-bit integers) and
    ``decoded_text``, which matches :func:`decode_tokens` but avoids a second round trip to Python.

    A null or empty text has no tokens; texts and words of any length are encoded in full. Encoding depends only on
    each row's text and needs no shuffle, so other columns may be null and duplicate rows get identical results. Empty
    input produces empty output, and result columns overwrite input columns of the same name.
    """
    broadcast_tokenizer = BroadcastModel(documents.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> dict:
        ids = broadcast_tokenizer.get().encode(texts)
        column_builders = {
            "token_ids": lambda: ids,
            "n_tokens": ids.value_lengths,
            "packed_ids": lambda: [
                doc_tokens.values.to_numpy().astype("<u4").tobytes()
                for doc_tokens in ids
            ],
            "decoded_text": lambda: _join_token_labels(
                ids, broadcast_tokenizer.get().labels
            ),
        }
        return {name: column_builders[name]() for name in output_cols}

    schema = ", ".join(f"{name} {RESULT_TYPES[name]}" for name in output_cols)
    return with_struct_fields(
        documents, map_texts(encode, schema, sanitize_text(text_col))
    )


def decode_tokens(
    encoded: DataFrame, tokenizer: BpeTokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``: the token labels joined with spaces, including special tokens.

    This matches the ``tokenizers`` output for a tokenizer without a decoder. A null or empty array yields an empty
    string, and null and unknown ids are skipped. Rows and other columns are handled as in :func:`encode_texts`.
    """
    broadcast_labels = BroadcastModel(encoded.sparkSession, tokenizer.labels)
    decode_udf = F.arrow_udf(
        lambda id_lists: _join_token_labels(id_lists, broadcast_labels.get()), "string"
    )
    return encoded.withColumn(
        "decoded_text", decode_udf(F.coalesce(token_ids_col, F.array()))
    )


def _join_token_labels(id_lists: pa.ListArray, labels: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    tokens = labels.take(pa.array(ids, mask=(ids < 0) | (ids >= len(labels))))
    if tokens.null_count:
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        tokens = tokens.drop_null()
    return pc.binary_join(list_array(offsets, tokens), " ")


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    if (
        any(
            config[step] != expected
            for step, expected in (TOKENIZER_STEPS | {"decoder": None}).items()
        )
        or not (model["type"] == "BPE" and model["end_of_word_suffix"])
        or any(map(model.get, UNSUPPORTED_MODEL_OPTIONS))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "the tokenizer is not a plain lower-casing, byte-level BPE with marked word ends"
        )


def _build_token_bytes(vocabulary: dict[str, int], suffix: str) -> dict[int, bytes]:
    """Map each token id to the byte sequence it represents."""
    non_printable = (byte for byte in range(256) if byte not in VISIBLE_BYTES)
    codepoint_to_byte = dict(enumerate(non_printable, 0x100))

    def label_to_bytes(label: str) -> bytes:
        stem = label.removesuffix(suffix)
        content = (
            stem.translate(codepoint_to_byte)
            .encode("latin-1")
            .replace(WORD_END, UNUSED_BYTE)
        )
        return content if stem == label else content + WORD_END

    return {token_id: label_to_bytes(label) for label, token_id in vocabulary.items()}
