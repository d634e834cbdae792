"""Encode batches of texts as token ids, caching words to avoid tokenizing them repeatedly."""

from __future__ import annotations

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from kerbsight.llm.batches import RaggedArray, ascii_lowercase, lengths_to_offsets

_CACHE_BYTES = 8 << 20
_BYTES_PER_ENCODE_CALL = 1 << 13

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and all others to code points starting at U+0100.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
# An optional space followed by UTF-8 encoded Latin or Cyrillic letters.
_PLAIN_WORD = r"\A ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC9\xD0\xD1][\x80-\xBF])+\z"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer splits regardless of the surrounding text."""
    is_letter = ascii_lowercase(content) - np.uint8(ord("a")) < 26
    is_visible = content - np.uint8(ord("!")) <= ord("~") - ord("!")
    # Two-byte characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= content[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    starts = np.zeros(len(content) + 1, bool)
    starts[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (content[1:] < 128)) | (
        is_visible[:-1] & (content[1:] == ord(" "))
    )
    starts[2:-1] |= (
        is_visible[:-2]
        & (content[1:-1] == ord("\n"))
        & (is_letter[2:] | (content[2:] == 0xC3))
    )
    return starts


class BatchEncoder:
    """Batch tokenizer that produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into words only for plain byte-level tokenizers. Other tokenizers receive the full text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = self._known_ids = pa.array([], pa.binary())
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_word = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def _words(self, texts: RaggedArray) -> RaggedArray:
        if not self._by_word:
            return texts
        starts = _word_starts(texts.values)
        content = texts.values.tobytes()
        for token in self._added:
            pos = content.find(token)
            while pos >= 0:
                row = texts.rows_at(pos)
                starts[texts.offsets[row] : texts.offsets[row + 1]] = False
                pos = content.find(token, texts.offsets[row + 1])
        starts[texts.offsets] = True
        return RaggedArray(texts.values, np.flatnonzero(starts))

    def _encode_fully(self, words: RaggedArray) -> list[list[int]]:
        strings = [
            word.decode(errors="replace") for word in words.to_binary().to_pylist()
        ]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def _merge_only(self, words: RaggedArray) -> list[list[int]]:
        """Apply only the BPE merges to words the pre-tokenizer would not split, at a quarter of the full cost."""
        mapped = _BYTE_TO_UNICODE[words.values].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(mapped[start:end])]
            for start, end in pairwise(words.offsets.tolist())
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._by_word
        )
        parts, order = [pa.array([], pa.binary())], []
        for mask, encode in (
            (is_plain, self._merge_only),
            (~is_plain, self._encode_fully),
        ):
            order.append(np.flatnonzero(mask))
            for _, batch in RaggedArray.of_bytes(words.filter(mask)).slices(
                _BYTES_PER_ENCODE_CALL
            ):
                ids = encode(batch)
                lengths = np.fromiter(map(len, ids), np.int64)
                parts.append(
                    RaggedArray(
                        np.fromiter(chain.from_iterable(ids), "<u4"),
                        lengths_to_offsets(lengths),
                    ).to_binary()
                )
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate(order), kind="stable")
        )

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        """Encode distinct words through the cache. Frequent words appear early, so a full cache is never updated."""
        indices = pc.index_in(words, self._known)
        misses = words.filter(indices.is_null())
        miss_indices = pa.array(
            np.arange(len(misses), dtype=np.int32) + len(self._known)
        )
        ids = pa.concat_arrays([self._known_ids, self._ids_of(misses)])
        if self._by_word and self._known.nbytes < _CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(pc.replace_with_mask(indices, indices.is_null(), miss_indices))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        words = self._words(texts)
        text_bounds = (
            np.searchsorted(words.offsets, texts.offsets)
            if self._by_word
            else np.arange(len(texts) + 1)
        )
        encoded = words.to_binary().dictionary_encode()
        ids = RaggedArray.of_bytes(
            self._remembered_ids(encoded.dictionary).take(encoded.indices)
        )
        return RaggedArray(ids.values.view("<u4"), ids.offsets[text_bounds] // 4)
