"""Encode batches of texts with any tokenizer from the Hugging Face tokenizers library."""

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stowcast.llm.pretokens import Pretokens, fill_nulls, uses_byte_level_pretokenizer
from stowcast.llm.ragged import (
    from_binary_array,
    from_list_array,
    row_ids_to_offsets,
    to_binary_array,
    to_list_array,
)

# Each worker caches token ids for this many short words, using about 150 MB.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizer.json`` file, read on the driver and shipped to the executors."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def read(cls, filename: str, tokenizer_dir: str | None = None) -> "TokenizerFile":
        """Read ``filename`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, so that editing the file changes the version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, without truncating or adding special tokens."""
        return _get_encoder(self.definition).encode(texts)


class _Encoder:
    """Encodes once per distinct word if words tokenize independently, otherwise once per text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = uses_byte_level_pretokenizer(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            encode = self._tokenizer.encode
            token_ids = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            return from_list_array(pa.array(token_ids, pa.list_(pa.int32())))
        pretokens = Pretokens.of(texts, self._added)
        distinct_words = pretokens.distinct.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._remembered.get, distinct_words)), pa.binary()
        )
        cache_misses = distinct_words[
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        ]
        encoded = [
            token_ids
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
            for token_ids in self._encode_words(
                cache_misses[start : start + _WORDS_PER_CALL]
            )
        ]
        word_token_ids = fill_nulls(cached_ids, pa.array(encoded, pa.binary()))
        return pretokens.assemble(
            to_list_array(*from_binary_array(word_token_ids, "i4"))
        )

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        encoding = self._tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        offsets = row_ids_to_offsets(np.array(encoding.word_ids), len(words))
        encoded = to_binary_array(np.array(encoding.ids, np.int32), offsets).to_pylist()
        if len(self._remembered) < _MAX_CACHED_WORDS:
            pairs = zip(words, encoded)
            self._remembered.update(
                p for p in pairs if len(p[0]) <= _MAX_CACHED_WORD_BYTES
            )
        return encoded


_get_encoder = lru_cache(maxsize=1)(_Encoder)
