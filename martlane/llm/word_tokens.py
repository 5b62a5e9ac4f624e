"""Fast token ids for tokenizers that drop white space.

Such a tokenizer never joins characters across white space, so the ids of a
text are the ids of its words in a row. Natural text repeats its words: each
distinct word is encoded once per worker and looked up afterwards, whatever its
case and with or without a closing mark.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Distinct words remembered by a worker before it starts afresh (about 250 MB).
REMEMBERED_WORDS = 1_500_000
_SEPARATOR = "\x00"
# What may follow these letters without changing their ids. The letters (Latin and
# Cyrillic) stay letters when they are normalised.
_MARKS = (".", ",")
_LETTERS = r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{400}-\x{481}\x{48A}-\x{52F}]+[.,]?$"


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text; workers build the tokenizer from it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_by_worker: dict[tuple[int, int], WordTokenizer] = {}


def worker_tokenizer(tokenizer_json: str, end_id: int) -> WordTokenizer:
    """The worker's own tokenizer, which keeps its words from task to task."""
    key = (hash(tokenizer_json), end_id)
    if key not in _by_worker:
        _by_worker.clear()
        _by_worker[key] = WordTokenizer(tokenizer_json, end_id)
    return _by_worker[key]


class _Places(dict):
    """Word to place; unseen words get the next place and wait for encoding."""

    def __init__(self, words):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.waiting: list[bytes] = []

    def __missing__(self, word):
        place = self[word] = len(self)
        self.waiting.append(word)
        return place


class _Ids:
    """The ids of many words in a row, with the number of ids of each word."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids, lengths
        self.starts = np.cumsum(lengths) - lengths

    def followed_by(self, ids: np.ndarray, lengths: np.ndarray) -> _Ids:
        return _Ids(np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths]))

    def take(self, places: np.ndarray) -> _Ids:
        lengths = self.lengths[places]
        shift = np.repeat(self.starts[places] - (np.cumsum(lengths) - lengths), lengths)
        return _Ids(self.ids[shift + np.arange(len(shift))], lengths)


def _in_a_row(words: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return (np.array([x for ids in words for x in ids], np.uint32),
            np.array([len(ids) for ids in words], np.int64))


class WordTokenizer:
    """Encodes texts with a white-space-dropping tokenizer, word by word.

    ``end_id`` closes every text. The result equals the library's encoding of
    the whole text without special tokens.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._full = Tokenizer.from_str(tokenizer_json)
        # Lower-case letters pass the normaliser and the splitter unchanged.
        self._letters = Tokenizer.from_str(tokenizer_json)
        self._letters.normalizer = None
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        for tokenizer in (self._full, self._letters):
            tokenizer.model._resize_cache(0)
        self._separator_id = self._encode_alone(_SEPARATOR)[0]
        suffix = getattr(self._full.model, "end_of_word_suffix", None) or _SEPARATOR
        self._closes_word = np.zeros(self._full.get_vocab_size(), bool)
        self._closes_word[[i for token, i in self._full.get_vocab().items() if token.endswith(suffix)]] = True
        self._end_id = end_id
        self._forget()

    def _forget(self) -> None:
        first = ["", *_MARKS]
        self._places = _Places([word.encode() for word in first])
        self._known = _Ids(*_in_a_row([self._encode_alone(word) for word in first]))

    def _encode_alone(self, word: str) -> list[int]:
        return self._full.encode(word, add_special_tokens=False).ids

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case words of letters, from one call over all of them."""
        ids = np.array(self._letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self._closes_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_others(words)

    def _encode_others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words, from one call over all of them where none holds the separator."""
        if any(_SEPARATOR in word for word in words):
            return _in_a_row([self._encode_alone(word) for word in words])
        joined = f" {_SEPARATOR} ".join([*words, ""])
        ids = np.array(self._full.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        closing = ids == self._separator_id
        return ids[~closing], np.diff(np.flatnonzero(closing), prepend=-1) - 1

    def _learn(self, words: list[bytes]) -> None:
        """Encode ``words``, which have the places after the known ones."""
        letters, others = [], []
        texts = [word.decode("utf-8", "replace") for word in words]
        for i, text in enumerate(texts):
            lower = text.lower()
            # Python lowers a capital sigma by its place in the word, the tokenizer does not.
            if text.isalpha() and lower.isalpha() and (
                    text.isascii() or unicodedata.is_normalized("NFC", text) and "\u03a3" not in text):
                texts[i] = lower
                letters.append(i)
            else:
                others.append(i)
        found = [encode([texts[i] for i in group[begin:begin + 1000]])
                 for encode, group in ((self._encode_letters, letters), (self._encode_others, others))
                 for begin in range(0, len(group), 1000)]
        ids, lengths = map(np.concatenate, zip(*found, strict=True))
        in_order = _Ids(ids, lengths).take(np.argsort(letters + others))
        self._known = self._known.followed_by(in_order.ids, in_order.lengths)

    def _encode_words(self, words: pa.StringArray) -> _Ids:
        letters = pc.match_substring_regex(words, _LETTERS)
        bodies = pc.if_else(letters, pc.ascii_lower(pc.ascii_rtrim(words, "".join(_MARKS))), words).dictionary_encode()
        distinct = bodies.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self._places.__getitem__, distinct), np.int64, len(distinct))
        if self._places.waiting:
            self._learn(self._places.waiting)
            self._places.waiting = []
        # Every word is its body and then its mark, or the empty word.
        pairs = np.zeros((len(words), 2), np.int64)
        pairs[:, 0] = places[bodies.indices.to_numpy()]
        for mark in _MARKS:
            closed = pc.and_(letters, pc.ends_with(words, mark)).to_numpy(zero_copy_only=False)
            pairs[closed, 1] = self._places[mark.encode()]
        found = self._known.take(pairs.ravel())
        return _Ids(found.ids, found.lengths.reshape(-1, 2).sum(axis=1))

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (UTF-8) in a row, and where each text's ids end.

        A missing text counts as empty and has the closing id alone.
        """
        if len(self._places) > REMEMBERED_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        counts = pc.list_value_length(split).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        words = split.flatten().dictionary_encode()
        table = self._encode_words(words.dictionary).followed_by(np.array([self._end_id], np.uint32), np.array([1]))
        found = table.take(np.insert(words.indices.to_numpy(), np.cumsum(counts), len(words.dictionary)))
        return found.ids, np.cumsum(found.lengths)[np.cumsum(counts + 1) - 1]
