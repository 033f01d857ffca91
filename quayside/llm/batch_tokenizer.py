"""Tokenize many texts with the tokenizers library, asking it about each distinct word only once."""

import os
from functools import cached_property
from itertools import pairwise
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from quayside.llm.arrays import (
    SPACE,
    Ragged,
    split_and_dictionary_encode,
    from_lists,
    from_texts,
    lengths_to_offsets,
    iter_batch_slices,
)

_MAX_CACHE_BYTES = 32 << 20
_BYTES_PER_CALL = 16 << 10
_WORDS_PER_PHRASE = 48
_WORDS_PER_PACK = 24
_LF = ord("\n")
# The punctuation marks that end a word. They are neighbours in ASCII, so one comparison finds them all.
_SPLIT_PUNCTUATION = "!\"#$%&'()*+,-."
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The last two bytes of every white space character beyond ASCII.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]
# Letters both in an early and in a late version of Unicode, and so in the one that the library was built with.
_IS_LETTER = np.array(
    [
        char.isalpha() and ucd_3_2_0.category(char)[0] == "L"
        for char in map(chr, range(0x10000))
    ]
)
# A byte-level vocabulary spells a visible byte as itself, and the others as the characters from U+0100 on.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != SPACE for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
# A byte that UTF-8 never uses.
_SEPARATOR_BYTE = 0xFF


class BatchTokenizer:
    """Gives the ids that the tokenizer gives for whole texts, without its special tokens around them.

    A plain byte-level tokenizer splits texts by a known pattern, so they are cut where it is sure to. For any other
    tokenizer, a whole text counts as one word.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_plain = _is_plain(self._tokenizer)
        self._merger = (
            Tokenizer(self._tokenizer.model)
            if self._is_plain and _supports_word_packing(self._tokenizer)
            else None
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text. A null text has none."""
        raw = from_texts(texts)
        words, distinct = split_and_dictionary_encode(
            raw, _word_starts(raw.values) if self._is_plain else raw.offsets
        )
        ids, bounds = from_lists(self._ids_of(distinct))
        # As bytes, a word's ids are copied in one piece, without an index for each.
        copied = from_texts(
            Ragged(ids.view(np.uint8), ids.itemsize * bounds)
            .as_binary()
            .take(words.values)
        )
        return Ragged(
            copied.values.view(ids.dtype), copied.offsets[words.offsets] // ids.itemsize
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        found = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        unknown = np.flatnonzero(places < 0)
        is_run = (
            _is_alphabetic_word(words.take(unknown))
            if self._merger
            else np.zeros(len(unknown), bool)
        )
        unknown = np.concatenate([unknown[is_run], unknown[~is_run]])
        new, places[unknown] = words.take(unknown), len(self._words) + np.arange(
            len(unknown)
        )
        runs = new[: is_run.sum()]
        others = new[is_run.sum() :]
        merged = (
            self._merged(runs[part])
            for part in iter_batch_slices(runs, _BYTES_PER_CALL)
        )
        asked = (
            self._asked(others[part])
            for part in iter_batch_slices(others, _BYTES_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *merged, *asked])
        if self._words.nbytes + new.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new]), ids
        return ids.take(places)

    def _merged(self, words: pa.Array) -> pa.Array:
        """Words that the pattern leaves whole go straight to the library's model, in chains with barriers between."""
        data, bounds = from_texts(words)
        spelled = (
            _BYTE_TO_UNICODE.take(np.insert(data, bounds[1:], _SEPARATOR_BYTE))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (bounds[:-1] + np.arange(len(words)))[::_WORDS_PER_PACK].tolist()
        chains = [
            spelled[start:end] for start, end in pairwise([*starts, len(spelled)])
        ]
        ids = from_lists(
            pa.array(
                [each.ids for each in self._merger.encode_batch_fast(chains)],
                _TOKEN_IDS_TYPE,
            )
        ).values
        is_barrier = ids == self._merger.token_to_id(chr(_SEPARATOR_BYTE))
        return Ragged(
            ids[~is_barrier],
            np.append(0, np.flatnonzero(is_barrier) - np.arange(len(words))),
        ).as_lists()

    def _asked(self, words: pa.Array) -> pa.Array:
        """Words that are sure to come apart again are joined into phrases, which the library takes faster."""
        if not self._is_plain:
            return self._encoded(words)
        data, bounds = from_texts(words)
        is_joined = np.isin(bounds, _word_starts(data))
        is_joined[::_WORDS_PER_PHRASE] = False
        ids = from_lists(
            self._encoded(Ragged(data, bounds[~is_joined]).as_binary())
        ).values
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        ).as_lists()

    def _encoded(self, parts: pa.Array) -> pa.Array:
        texts = parts.cast(pa.large_string()).to_pylist()
        return pa.array(
            [
                each.ids
                for each in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            _TOKEN_IDS_TYPE,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A byte-level token is spelled with one character per byte."""
        return np.array(
            [
                len(self._tokenizer.id_to_token(each))
                for each in range(self._tokenizer.get_vocab_size())
            ]
        )


def _is_plain(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        and all(
            token.content.isascii()
            and set(token.content).isdisjoint(f" \n{_SPLIT_PUNCTUATION}")
            for token in added
        )
    )


def _supports_word_packing(tokenizer: Tokenizer) -> bool:
    """Whether a run of letters gets the same ids between two barriers as it does alone."""
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and not any(token.content.isalpha() for token in added)
        and "".join(tokenizer.get_vocab()).count(chr(_SEPARATOR_BYTE)) == 1
    )


def _is_alphabetic_word(words: pa.Array) -> np.ndarray:
    """Per word: whether it has nothing but letters, after a space at most."""
    points = np.frombuffer(
        from_texts(words).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    chars = Ragged(
        points,
        lengths_to_offsets(pc.utf8_length(words.cast(pa.large_string())).to_numpy()),
    )
    fits = _IS_LETTER.take(points, mode="clip")
    firsts = chars.offsets[:-1]
    fits[firsts] |= points[firsts] == SPACE
    return chars.reduce(fits, np.logical_and)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Before a space or LF that follows no white space, after such a lone LF, and before a stop after a letter."""
    before = data[:-1]
    here = data[1:]
    letters = _is_letter(data)
    is_lf = here == _LF
    is_start = ((here == SPACE) | is_lf) & (before > SPACE)
    wide = np.flatnonzero((before > 127) & is_start)
    is_start[
        wide[
            np.isin(
                data[wide - 1].astype(np.uint16) << 8 | data[wide],
                _UNICODE_SPACE_SUFFIXES,
            )
        ]
    ] = False

    is_start[1:] |= is_start[:-1] & is_lf[:-1] & letters[2:]
    is_start |= (here - ord(_SPLIT_PUNCTUATION[0]) < len(_SPLIT_PUNCTUATION)) & letters[
        :-1
    ]
    return np.flatnonzero(is_start) + 1


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 32) - ord("a") < 26
