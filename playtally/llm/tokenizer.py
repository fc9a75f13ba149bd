"""Byte-level BPE tokenizers loaded from Hugging Face ``tokenizers`` JSON files."""

import itertools
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playtally.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

RaggedArray = tuple[np.ndarray, np.ndarray]

_WORDS_PER_CALL = 128
# UTF-8 lead bytes of all characters that may be whitespace.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def read_tokenizer_definition(path: str | Path) -> str:
    """Read a tokenizer's JSON definition, raising ``ValueError`` unless it is plain byte-level BPE."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        model.get("ignore_merges"),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


def map_distinct_words(
    batches: list[pa.Array], func: Callable[[pa.Array], RaggedArray]
) -> Iterator[RaggedArray]:
    """Call ``func`` once on the distinct words, then yield a ragged array per batch with one row per word."""
    chunks = pa.chunked_array(batches).dictionary_encode().chunks
    encoded = pa.concat_arrays(chunks or [batches[0].dictionary_encode()])
    values, offsets = func(encoded.dictionary)
    lengths = np.diff(offsets)
    for start, end in itertools.pairwise(
        lengths_to_offsets([len(batch) for batch in batches])
    ):
        word_idx = encoded.indices[start:end].to_numpy()
        yield values[
            concat_ranges(offsets[word_idx], lengths[word_idx])
        ], lengths_to_offsets(lengths[word_idx])


def _safe_split_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark positions followed by a space and a non-whitespace character in the same text. No token crosses these."""
    is_non_whitespace = np.append(~_MAYBE_WHITESPACE.take(data), False)
    is_non_whitespace[bounds] = False
    return np.append((data == 0x20) & is_non_whitespace[1:], False)


class Encoder:
    """Produces the same token ids as ``tokenizers``, but encodes each distinct word only once."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        vocabulary = self._library.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self._library.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, batches: list[pa.Array]) -> Iterator[RaggedArray]:
        """Yield the token ids and per-text offsets for each batch."""
        words, word_offsets_per_batch = [], []
        for data, bounds in map(flat_bytes, batches):
            is_split = _safe_split_mask(data, bounds)
            is_split[bounds] = True
            word_bounds = np.flatnonzero(is_split)
            words.append(to_binary_array(data, word_bounds))
            word_offsets_per_batch.append(np.searchsorted(word_bounds, bounds))
        for word_offsets, (ids, offsets) in zip(
            word_offsets_per_batch, map_distinct_words(words, self._encode_words)
        ):
            yield ids, offsets[word_offsets]

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode concatenated words to reduce call overhead, then recover per-word offsets from token byte lengths."""
        data, bounds = flat_bytes(words)
        is_chunk_boundary = ~_safe_split_mask(data, bounds)[bounds]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            to_binary_array(data, bounds[is_chunk_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._library.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder cached for this process. Parallelism is off by default, as a Spark task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
