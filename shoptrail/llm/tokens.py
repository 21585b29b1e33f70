"""Text tokenization with pretrained vocabularies."""

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shoptrail.llm.batches import lengths_to_offsets, concat_ranges
from shoptrail.llm.words import WordSequence

# Pre-tokenization pattern that splits text before byte-level BPE merges are applied.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each worker caches token ids by word and resets the cache once it holds this many ids.
MAX_CACHED_TOKEN_IDS = 8_000_000

_WORDS_PER_CALL = 256
_WHITESPACE_PROBE = " It's  a\ttest,\n\n12 .\x0b\x0c\r. Über all "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder` (default `$TOKENIZER_DIR`). It must also exist on the executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_level_encoding(ranks_file: str) -> tiktoken.Encoding:
    """Load a lossless encoding from a `.tiktoken` file, without special tokens."""
    with open(ranks_file, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        ranks_file, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class TextEncoder:
    """Encodes texts as token ids using a `tokenizers` file, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. In that
    case each distinct word is tokenized once and cached, which is several times faster.
    """

    def __init__(self, path: str, max_cached_ids: int = MAX_CACHED_TOKEN_IDS):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids_of(_WHITESPACE_PROBE) == list(
            chain(*map(self._ids_of, _WHITESPACE_PROBE.split()))
        )
        self._remembered_ids = max_cached_ids
        self._known = _KnownWords()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Null texts produce no ids."""
        if not self._by_word:
            encoded = [
                np.array(self._ids_of(text or ""), np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        words = WordSequence(texts)
        hashes, inverse_idx = np.unique(words.hashes, return_inverse=True)
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[inverse_idx] = np.arange(len(inverse_idx))
        cache = (
            self._known
            if len(self._known.ids) < self._remembered_ids
            else _KnownWords()
        )
        is_miss = ~cache.has(hashes)
        self._known = cache = cache.plus(
            hashes[is_miss],
            *self._encode_words(words.strings().take(occurrence_idx[is_miss])),
        )
        cache_idx = np.searchsorted(cache.hashes, hashes)
        starts = cache.starts[cache_idx][inverse_idx]
        lengths = cache.lengths[cache_idx][inverse_idx]
        return (
            cache.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths[start : start + len(batch)] = np.bincount(
                encoded.word_ids, minlength=len(batch)
            )
        return np.array(ids, np.uint32), lengths


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer file, so its word cache is reused across tasks."""
    return TextEncoder(path)


class _KnownWords:
    """A token id cache: sorted word hashes, each with the start and length of its slice of `ids`."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.hashes, hashes) < np.searchsorted(
            self.hashes, hashes, side="right"
        )

    def plus(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> "_KnownWords":
        insert_idx = np.searchsorted(self.hashes, hashes)
        merged = _KnownWords()
        merged.hashes = np.insert(self.hashes, insert_idx, hashes)
        merged.starts = np.insert(
            self.starts, insert_idx, len(self.ids) + lengths_to_offsets(lengths)[:-1]
        )
        merged.lengths = np.insert(self.lengths, insert_idx, lengths)
        merged.ids = np.concatenate([self.ids, ids])
        return merged
