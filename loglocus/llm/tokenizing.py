"""Batch-encode texts to token IDs using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from loglocus.errors import InputError
from loglocus.llm.arrays import lengths_to_offsets, ranges, to_binary

TOKEN_DTYPE = np.dtype("<u4")

# Per-encoder cache limits. A full cache takes about 100 MB for typical words.
_MAX_CACHED_FRAGMENTS = 600_000
_MAX_CACHED_FRAGMENT_BYTES = 40
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a vocabulary file on the driver from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return (Path(folder) / name).read_text(encoding="utf-8")


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across word boundaries, and words repeat often. For such vocabularies, texts
    are split into *fragments* at safe boundaries and each distinct fragment is tokenized only once.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(vocabulary)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._may_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["model"].get("dropout")
            )
        )
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per text. Texts must be valid UTF-8."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        is_boundary = _find_safe_boundaries(joined)
        for text, start in zip(texts, text_offsets, strict=False):
            if not self._may_cut or any(token in text for token in self._added_tokens):
                is_boundary[start : start + len(text)] = False
        # Discard any boundary before a text's last byte, since its lookahead read into the next text.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = to_binary(
            np.frombuffer(joined, np.uint8), np.diff(boundaries)
        ).dictionary_encode()
        unique_fragments = fragments.dictionary.to_numpy(zero_copy_only=False)
        codes = fragments.indices.to_numpy()
        encoded = [
            self._cache.get(fragment) or self._encode_fragment(fragment)
            for fragment in unique_fragments
        ]
        lengths = np.fromiter(map(len, encoded), np.int64) // TOKEN_DTYPE.itemsize
        ids = np.frombuffer(b"".join(encoded), TOKEN_DTYPE)[
            ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        ]
        return ids, np.diff(
            lengths_to_offsets(lengths[codes])[
                np.searchsorted(boundaries, text_offsets)
            ]
        )

    def _encode_fragment(self, fragment: bytes) -> bytes:
        ids = np.array(
            self._tokenizer.encode(fragment.decode(), add_special_tokens=False).ids,
            TOKEN_DTYPE,
        ).tobytes()
        if (
            len(fragment) <= _MAX_CACHED_FRAGMENT_BYTES
            and len(self._cache) < _MAX_CACHED_FRAGMENTS
        ):
            self._cache[fragment] = ids
        return ids


def _find_safe_boundaries(text: bytes) -> np.ndarray:
    """Flag the offsets, from 0 to ``len(text)``, where splitting leaves byte-level pre-tokenization unchanged.

    It is safe to split before the last space or newline preceding a word, after that newline, and between
    an ASCII letter and punctuation.
    """

    def is_one_of(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            text.translate(bytes(code in byte_values for code in range(256))), bool
        )

    word_follows = ~is_one_of(bytes(range(33)) + _UNICODE_SPACE_LEAD_BYTES)[1:]
    letter_before_punct = (
        is_one_of(string.ascii_letters.encode())[:-1]
        & is_one_of(string.punctuation.encode())[1:]
    )
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[:-2] = is_one_of(b" \n")[:-1] & word_follows
    is_boundary[1:-1] |= is_one_of(b"\n")[:-1] & word_follows | letter_before_punct
    return is_boundary
