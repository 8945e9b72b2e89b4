"""Token ids of whole texts by a ``tokenizers`` file that separates words at white space."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Sequence

import numpy as np

from roadflow.llm.pair_tree_bpe import byte_letters

#: Most distinct words remembered by one Python worker (about 150 MB).
MAX_WORDS = 600_000
#: A control character that stands alone between words while new ones are encoded.
_BREAK = "\x01"
#: Stands for the end of a word among the bytes that are merged.
_END = "\0"
#: Words of Latin-1 letters, perhaps with stops behind them. Lower-casing them is the only
#: normalisation that applies, and the stops are a word of their own.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def _merger(path: str):
    """The file's merges as ``tiktoken`` ranks, several times faster for new words. A token
    that ends a word has the byte of ``_END`` last."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    suffix, letters = data["model"]["end_of_word_suffix"], byte_letters()
    added, ranks = {t["content"] for t in data["added_tokens"]}, {}
    for token, i in data["model"]["vocab"].items():
        if token not in added:
            ends = len(token) > len(suffix) and token.endswith(suffix)
            letters_of = token[: -len(suffix)] if ends else token
            ranks[bytes(letters[c] for c in letters_of) + _END.encode() * ends] = i
    return tiktoken.Encoding("words", pat_str=f"[^{_END}]*{_END}", mergeable_ranks=ranks, special_tokens={})


def whole_words(path: str) -> list[bytes]:
    """The words that the file's vocabulary has as one token, in the order of their ids."""
    with open(path, encoding="utf-8") as f:
        data = json.load(f)["model"]
    suffix, letters = data["end_of_word_suffix"], byte_letters()
    ends = [t[: -len(suffix)] for t in sorted(data["vocab"], key=data["vocab"].get) if t.endswith(suffix) and t != suffix]
    return [bytes(letters[c] for c in t) for t in ends]


class WordIds:
    """Encodes texts word by word and remembers the ids of the words it has met.

    Holds for tokenizers whose ids never depend on what stands beyond a space or a line
    feed. Ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._max_words = max_words
        self._known: dict[str, bytes] = {"": b""}
        (self._break_id,) = self._ids(_BREAK)
        self._merger = _merger(path)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _remember(self, words: list[str], ids: np.ndarray) -> None:
        """``ids`` has those of all words, with the break's id between one and the next."""
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, [*(4 * np.flatnonzero(ids == self._break_id)).tolist(), len(raw)], strict=True):
            self._known[word] = raw[start:end]
            start = end + 4

    def _learn(self, words: set[str]) -> None:
        plain, pieces, others = [], [], []
        for word in words:
            if m := _PLAIN.fullmatch(word):
                plain.append(word)
                pieces.append(f"{m[1]}{_END}{m[2]}{_END}" if m[2] else word + _END)
            elif _BREAK in word:
                self._known[word] = self._ids(word).tobytes()
            else:
                others.append(word)
        if plain:
            self._remember(plain, np.array(self._merger.encode_ordinary(f"{_BREAK}{_END}".join(pieces).lower()), "<u4"))
        if others:
            self._remember(others, self._ids(f" {_BREAK} ".join(others)))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for a null text."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split) - self._known.keys()
        if len(new) + len(self._known) > self._max_words:
            self._known = {"": b""}
            new = set().union(*split) - {""}
        self._learn(new)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder for each file and Python worker, kept from task to task."""
    return WordIds(path)
