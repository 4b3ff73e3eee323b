"""Tokenize Arrow batches of text using publicly available tokenizer files.

Token ids always come from the tokenizer's own library, without added special tokens, truncation or padding.
Most tokenizers never merge across word boundaries. For those, texts are split at word boundaries and each
distinct piece is encoded once, which produces the same ids several times faster.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from importlib import metadata
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from ledger_audit.llm.batches import concat_ranges, iter_text_chunks, get_utf8_buffers

_LIBRARY_CHUNK_BYTES = 1 << 13
_REMEMBERED_BYTES = 32 << 20

# Configurations of the tokenizers library in which no token spans a word and the space after it.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLIT_KEEPING_SPACE = [
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
]
_SPLIT_DROPPING_SPACE = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
]

# Both pre-tokenizers split these punctuation marks from a preceding letter, and neither splits a word of these letters:
# the Latin, Greek and Cyrillic ones stable across Unicode versions, except İ, whose lowercase contains a non-letter.
_CLOSING_MARKS = '.,;:!?")#$%&*'
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# Added tokens that match this pattern are never split and never occur inside a plain word.
_MARKER = r"[<\[][\w|/]+[\]>]"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# (concatenated token ids, token count per text)
_EncodedTexts = tuple[Iterable[int], Iterable[int]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the task closure so executors need no access to the file."""

    definition: bytes
    library: str
    is_wordwise: bool = False
    ignores_spacing: bool = False

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        path = Path(path)
        if path.suffix == ".model":
            return cls(path.read_bytes(), "sentencepiece")
        if path.suffix != ".json":
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
        definition = path.read_bytes()
        pretokenizer = _get_word_pretokenizer(json.loads(definition))
        return cls(
            definition,
            "tokenizers",
            pretokenizer is not None,
            pretokenizer is _SPLIT_DROPPING_SPACE,
        )

    def version(self) -> str:
        """Return a hash of the tokenizer file and its library's name and version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    def encoder(self) -> Encoder:
        return _CachingPieceEncoder(self) if self.is_wordwise else Encoder(self)


def _get_word_pretokenizer(config: dict) -> list[dict] | None:
    """Return the matching known pre-tokenizer, or None if there is none or words cannot be encoded independently."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    if config["model"].get("dropout"):
        return None
    if any(
        step not in _WORDWISE_NORMALIZERS
        for step in get_steps(config["normalizer"], "normalizers")
    ):
        return None
    if any(
        token["rstrip"] or not re.fullmatch(_MARKER, token["content"])
        for token in config["added_tokens"]
    ):
        return None
    configured_steps = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in get_steps(config["pre_tokenizer"], "pretokenizers")
    ]
    return next(
        (
            steps
            for steps in (_SPLIT_KEEPING_SPACE, _SPLIT_DROPPING_SPACE)
            if steps == configured_steps
        ),
        None,
    )


class Encoder:
    """Encoder for whole texts. Single-threaded because Spark already runs one task per core."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        if vocabulary.library == "sentencepiece":
            self._tokenizer = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.definition
            )
            self.size = self._tokenizer.vocab_size()
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        return _encode_in_chunks(self._encode_texts, texts)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        return self.encode(texts)[1]

    def _encode_texts(self, texts: list[str]) -> _EncodedTexts:
        if self._vocabulary.library == "sentencepiece":
            ids = self._tokenizer.encode(texts, num_threads=1)
        else:
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return chain.from_iterable(ids), map(len, ids)


class _CachingPieceEncoder(Encoder):
    """Encoder that caches token ids per piece and clears the cache when it exceeds its size limit."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        cache_indices, counts = self._entries(texts)
        starts = np.cumsum(self._lengths) - self._lengths
        return (
            self._ids[
                concat_ranges(starts[cache_indices], self._lengths[cache_indices])
            ],
            counts,
        )

    def count(self, texts: pa.StringArray) -> np.ndarray:
        return self._entries(texts)[1]

    def _entries(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new pieces, then return the cache index of each piece and the token count of each text."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._lengths.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        pieces, text_offsets = _split_at_word_boundaries(texts)
        dict_array = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(dict_array.dictionary.take(misses), _PLAIN_WORD)
        )
        for indices, encode_fn in (
            (misses[is_plain], self._encode_words),
            (misses[~is_plain], self._encode_texts),
        ):
            cache_indices[indices] = len(self._pieces) + np.arange(len(indices))
            self._remember(dict_array.dictionary.take(indices), encode_fn)

        cache_indices = cache_indices[dict_array.indices.to_numpy()]
        return cache_indices, np.diff(
            np.append(0, np.cumsum(self._lengths[cache_indices]))[text_offsets]
        )

    def _encode_words(self, words: list[str]) -> _EncodedTexts:
        """Encode plain words directly with the model. They need no pre-tokenization, the library's main cost."""
        joined = "0".join(words)
        for normalizer in filter(
            None, (self._tokenizer.normalizer, tokenizers.normalizers.ByteLevel())
        ):
            joined = normalizer.normalize_str(
                joined.replace(" ", "") if self._vocabulary.ignores_spacing else joined
            )
        tokens = list(map(self._tokenizer.model.tokenize, joined.split("0")))
        return map(attrgetter("id"), chain.from_iterable(tokens)), map(len, tokens)

    def _remember(
        self, pieces: pa.StringArray, encode_fn: Callable[[list[str]], _EncodedTexts]
    ) -> None:
        ids, lengths = _encode_in_chunks(encode_fn, pieces)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._lengths = np.append(self._ids, ids), np.append(
            self._lengths, lengths
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int64)


def _encode_in_chunks(
    encode_fn: Callable[[list[str]], _EncodedTexts], texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts in small chunks to limit memory use, since the libraries return a Python object per token."""
    ids = [np.empty(0, np.uint32)]
    lengths = [np.empty(0, np.int64)]
    for chunk in iter_text_chunks(texts, _LIBRARY_CHUNK_BYTES):
        chunk_ids, chunk_lengths = encode_fn(
            chunk.to_numpy(zero_copy_only=False).tolist()
        )
        ids.append(np.fromiter(chunk_ids, np.uint32))
        lengths.append(np.fromiter(chunk_lengths, np.int64))
    return np.concatenate(ids), np.concatenate(lengths)


def _split_at_word_boundaries(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray]:
    """Split before spaces known to follow non-whitespace, and before closing punctuation after a Latin-1 letter.

    Returns the pieces and the index of each text's first piece.
    """
    data, text_offsets = get_utf8_buffers(texts)
    candidates = np.flatnonzero(data < ord("@"))
    current_byte, prev_byte, prev2_byte = (
        data.take(candidates - lag, mode="clip") for lag in range(3)
    )
    follows_word = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_is_in_byte_set(prev2_byte, _WIDE_SPACE_BYTES)
    )
    follows_accented = (prev2_byte == "é".encode()[0]) & ~_is_in_byte_set(
        prev_byte, "×÷".encode()
    )
    follows_letter = (
        _is_in_byte_set(prev_byte, string.ascii_letters.encode()) | follows_accented
    )
    ends_word = _is_in_byte_set(current_byte, _CLOSING_MARKS.encode()) & follows_letter
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[(current_byte == ord(" ")) & follows_word | ends_word]] = (
        is_boundary[text_offsets]
    ) = True
    piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(piece_offsets, text_offsets)


def _is_in_byte_set(values: np.ndarray, byte_set: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[values]
