"""Token ids of whole texts from those of their words, most of which have been seen before."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
import tokenizers

#: Words kept at hand; at most three times as many are, in some 60 MB.
KEPT_WORDS = 100_000
#: These separate words for Python's str.split(), but not for the tokenizer.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: Words of printable ASCII and of letters that Latin languages of Western Europe add.
LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")
#: How the tokenizer cuts such a word in lower case.
LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: The letters that stand for bytes outside printable ASCII: the byte's own in Latin-1, or the next free one from 256 on.
UNPRINTED = [byte for byte in range(256) if not (0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xAC or byte >= 0xAE)]
BYTE_LETTERS = {byte: 256 + place for place, byte in enumerate(UNPRINTED)}


class WordCache:
    """Encodes texts word by word: ``split`` cuts a text, ``look_up`` gives the ids of new words.

    Ids are little-endian unsigned 32-bit integers; a text's are those of its words in a row.
    ``kept_words`` bounds the memory: words not used for long are let go.
    """

    def __init__(
        self, split: Callable[[str], list[str]], look_up: Callable[[list[str]], dict[str, bytes]],
        kept_words: int, chars_at_once: int,
    ) -> None:
        self.split, self.look_up, self.kept_words, self.chars_at_once = split, look_up, kept_words, chars_at_once
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded: list[bytes] = []
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= self.chars_at_once or end == len(texts):
                split = [self.split(x) for x in texts[start:end]]
                self._learn(set().union(*split))
                encoded += [b"".join(map(self.recent.__getitem__, words)) for words in split]
                start, size = end, 0
        return encoded

    def forget(self) -> None:
        """Let go of all words, so that an idle worker holds no memory for them."""
        self.recent, self.older = {}, {}

    def _learn(self, words: set[str]) -> None:
        """Have the ids of all ``words`` in ``recent``; words not used for long are let go."""
        if len(self.recent) > self.kept_words:
            self.older, self.recent = self.recent, {}
        unseen = words - self.recent.keys()
        known = unseen & self.older.keys()
        self.recent.update((word, self.older[word]) for word in known)
        if new := list(unseen - known):
            self.recent |= self.look_up(new)


def words_of(text: str) -> list[str]:
    if any(c in text for c in NOT_SPACE):
        return [word for word in re.split(r"[ \t\r\n]+", text) if word]
    return text.split()


class WordIds(dict[str, bytes]):
    """Ids of words, each worked out by ``encode`` when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]) -> None:
        self.encode, self.older = encode, older

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids


class WordTokenizer:
    """Encodes texts by the tokenizer file at ``path``, without special tokens.

    For files like CLIP's: lower-cased byte-level BPE with word ends, which drops white space
    and never joins what it separates. Some ``kept_words`` are remembered; those not used for long are let go.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.kept_words = kept_words
        self.forget()

    def forget(self) -> None:
        """Let go of all words, so that an idle worker holds no memory for them."""
        self.words = WordIds(self._encode_word, {})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        encoded = []
        for text in texts:
            if len(self.words) > self.kept_words:
                self.words.older = {}
                self.words = WordIds(self._encode_word, self.words)
            encoded.append(b"".join(map(self.words.__getitem__, words_of(text))))
        return encoded

    def _encode_word(self, word: str) -> bytes:
        if not LATIN.fullmatch(word):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        lower = word.lower()
        pieces = [lower] if lower.isalpha() else LATIN_PIECES.findall(lower)
        if pieces != [word]:  # the pieces are words elsewhere, or parts of other words
            return b"".join(map(self.words.__getitem__, pieces))
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()
