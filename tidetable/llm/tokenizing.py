"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tidetable.llm.batches import (
    TRANSFER_BYTES,
    to_python_strings,
    byte_slices,
    text_bytes,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger batches contain more duplicate words, which only need to be encoded once.
TOKEN_BATCH_BYTES = TRANSFER_BYTES

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Regex engines may classify newer Unicode characters differently, but they agree on Latin, Greek,
# Cyrillic, general punctuation and the basic Chinese and Korean blocks.
_UNUSUAL_CHAR_PATTERN = (
    r"[^\x01-\x{4FF}\x{2000}-\x{206F}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]"
)
_MAX_FAST_PATH_WORD_LENGTH = 1000
_SEPARATOR, _SEPARATOR_ID = "\0", 2**31


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task so executors need no file access.

    With ``wordwise``, texts are split before spaces and each distinct word in a batch is encoded
    once. This is faster, and yields the same ids provided the tokenizer always splits there too.
    """

    name: str
    definition: str = field(repr=False)
    wordwise: bool

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, wordwise: bool | None = None
    ) -> Vocabulary:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        By default, ``wordwise`` is enabled only for plain byte-level tokenizers.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        definition = path.read_text(encoding="utf-8")
        if wordwise is None:
            wordwise = _is_plain_byte_level(json.loads(definition))
        return cls(path.stem, definition, wordwise)

    @property
    def version(self) -> str:
        """The name plus a hash of the definition, so that a modified file gets a new version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their ``len(texts) + 1`` offsets.

        No special tokens are added, and any that appear in a text are encoded as ordinary text.
        """
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.wordwise:
            # A space adjacent to a visible ASCII character always starts a token.
            is_visible = (data > ord(" ")) & (data <= ord("~"))
            is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
                is_visible[:-2] | is_visible[2:]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            byte_slices(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        encoded = _get_encoder(self.definition).encode(words.dictionary)
        ids, word_offsets = text_bytes(encoded.take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )


class _Encoder:
    """Encodes with ``tokenizers``, or with the much faster ``tiktoken`` where results match."""

    def __init__(self, definition: str):
        self._definition = definition
        self._fast = None
        if _is_plain_byte_level(config := json.loads(definition)):
            self._fast = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=_decode_byte_level_vocab(config["model"]["vocab"]),
                special_tokens={_SEPARATOR: _SEPARATOR_ID},
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed as bytes."""
        if self._fast is None:
            return self._one_by_one(words)
        use_fast_path = (
            np.asarray(pc.binary_length(words)) <= _MAX_FAST_PATH_WORD_LENGTH
        )
        use_fast_path &= ~np.asarray(
            pc.match_substring_regex(words, _UNUSUAL_CHAR_PATTERN)
        )
        encoded = [
            self._at_once(words.filter(use_fast_path)),
            self._one_by_one(words.filter(~use_fast_path)),
        ]
        positions = np.where(
            use_fast_path,
            np.cumsum(use_fast_path),
            use_fast_path.sum() + np.cumsum(~use_fast_path),
        )
        return pa.concat_arrays(encoded).take(positions - 1)

    def _at_once(self, words: pa.Array) -> pa.Array:
        joined = _SEPARATOR.join(["", *to_python_strings(words), ""])
        ids = self._fast.encode_to_numpy(joined, allowed_special="all").astype(
            TOKEN_ID_DTYPE
        )
        separator_indices = np.flatnonzero(ids == _SEPARATOR_ID)
        offsets = (
            separator_indices - np.arange(len(separator_indices))
        ) * TOKEN_ID_DTYPE.itemsize
        return byte_slices(np.delete(ids, separator_indices), offsets)

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(w, add_special_tokens=False)
            for w in to_python_strings(words)
        )
        return pa.array(
            [np.array(e.ids, TOKEN_ID_DTYPE).tobytes() for e in encodings],
            pa.large_binary(),
        )


# Cache the encoder so that later tasks in the same worker process reuse it.
_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with only the standard split pattern and merges in token id order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or any(map(model.get, unsupported_options))
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _decode_byte_level_vocab(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Invert the byte-to-Unicode mapping, which assigns non-printing bytes to U+0100 and up."""
    non_printing = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(non_printing, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
