"""Tokenise many texts while encoding each distinct word only once."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waybill.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

TOKEN_DTYPE = np.dtype("<u4")

# The words met first are mostly the frequent ones, so a full cache just stops growing.
CACHE_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 4096


class WordCachingEncoder:
    """Gives the ids that ``Tokenizer.encode`` gives without special tokens, several times faster.

    A byte-level tokenizer never joins a visible character with the space after it. Texts can
    therefore be cut at those places, and their words looked up. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core, and the library's threads would only cost it time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_spaces = _cuts_at_spaces(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, TOKEN_DTYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each UTF-8 text; null counts as empty."""
        data, text_bounds = flatten_bytes(texts)
        word_bounds = self._word_bounds(data, text_bounds)
        words = binary_column(data, word_bounds).dictionary_encode()
        ids, bounds, entries = self._look_up(words.dictionary)
        indices = words.indices.to_numpy()
        starts = bounds[entries][indices]
        counts = (bounds[entries + 1] - bounds[entries])[indices]
        cuts = lengths_to_offsets(counts)[
            np.searchsorted(word_bounds, text_bounds[1:-1])
        ]
        return np.split(ids[concat_ranges(starts, counts)], cuts)

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        is_bound = np.zeros(len(data) + 1, bool)
        if self._cuts_at_spaces:
            # No white space is among printable ASCII, or the two-byte characters from U+00C0 on.
            last, lead = data[1:-1], data[:-2]
            is_visible = ((last > 0x20) & (last < 0x7F)) | (
                (lead >= 0xC3) & (lead <= 0xDF)
            )
            is_bound[2:-1] = (data[2:] == 0x20) & is_visible
        is_bound[text_bounds] = True
        return np.flatnonzero(is_bound)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and their bounds for the cached and the new words, and each word's entry there."""
        places = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cached = np.flatnonzero(places >= 0)
        entries = np.full(len(words), -1)
        entries[places[cached]] = cached
        missing = np.flatnonzero(entries < 0)
        entries[missing] = len(self._words) + np.arange(len(missing))

        new_words = words.take(missing)
        ids, counts = [self._ids], []
        for start in range(0, len(new_words), _ENCODE_BATCH_SIZE):
            some = new_words.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            texts = [word.decode(errors="replace") for word in some]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            encoded = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE))
            counts.extend(map(len, encoded))
        ids = np.concatenate(ids)
        bounds = np.concatenate(
            [self._bounds[:-1], self._bounds[-1] + lengths_to_offsets(counts)]
        )
        if (
            self._words.nbytes + new_words.nbytes + ids.nbytes + bounds.nbytes
            <= CACHE_BYTES
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._bounds = ids, bounds
        return ids, bounds, entries


def _cuts_at_spaces(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
    )
