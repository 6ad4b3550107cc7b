"""Token ids of texts from a word-based tokenizer file, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pulseboard.llm.words import hold

MOST_WORDS = 250_000
#: Latin letters that are composed already and have a one-to-one lower case, then marks that never join a letter.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?$%&*#|()\"-]*)")
PROBES = ("Hello", "hello.", "WORLD!!", "Élève,", "straße", "naïve$$$", "x", "Ünder---", "Ærø?")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Recent(dict):
    """A table that forgets: once it is full, entries that weren't asked for since the last time go."""

    def __init__(self, most: int):
        super().__init__()
        self.half, self.older = most // 2, {}

    def trim(self) -> None:
        if len(self) > self.half:
            self.older = dict(self)
            self.clear()


class Parts(Recent):
    """From letters in lower case, or marks, to their ids by the tokenizer's merge model."""

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__(most)
        self.tokenize = tokenizer.model.tokenize
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the merge model spells the letters of PLAIN beyond ASCII.
        self.spelled = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            tokens = self.tokenize(text if text.isascii() else text.translate(self.spelled))
            ids = packed([t.id for t in tokens])
        if len(text) <= 64:
            self[text] = ids
        return ids


class WordIds(Recent):
    """From a word's UTF-8 bytes to its ids as little-endian unsigned 32-bit integers.

    A tokenizer that never merges across white space gives a text the ids of its words, one after another. Words
    are cut at ASCII white space only, which every such tokenizer treats as a boundary. Most words are plain letters
    with marks behind them; those go straight to the tokenizer's merge model, letters and marks apart, and all
    others through its full pipeline. The short way is used only if it agrees with the full one on PROBES.
    """

    def __init__(self, path: str):
        super().__init__(MOST_WORDS)
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = Parts(self.tokenizer, MOST_WORDS)
        self.match = PLAIN.fullmatch
        if any(self[w.encode()] != self.full(w) for w in PROBES):
            self.match = lambda text: None
        self.clear()

    def full(self, word: str) -> bytes:
        return packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode("utf-8", "replace")
            if found := self.match(text):
                letters, marks = found.groups()
                ids = self.parts[letters.lower()]
                if marks:
                    ids += self.parts[marks]
            else:
                ids = self.full(text)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def forget(self) -> None:
        for table in (self, self.older, self.parts, self.parts.older):
            table.clear()

    def encode(self, text: bytes) -> bytes:
        """All ids of a text, in order."""
        hold("ids", self.forget)
        self.trim()
        self.parts.trim()
        return b"".join(map(self.__getitem__, text.split()))


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One table per file and Python worker."""
    return WordIds(path)
