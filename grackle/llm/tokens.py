"""Token ids of whole texts, with the ids of known words remembered."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

#: Words that a worker process still remembers when its task is over.
KEPT_WORDS = 100_000

#: Closes every document.
END_ID = 1
END = END_ID.to_bytes(4, "little")

#: Letter-and-digit runs, and runs of anything else that is not a blank.
UNIT = re.compile(r"[^\W_]+|(?:[^\w \n]|_)+")

#: A mark that ends a word; it is encoded apart from the letter before it.  These
#: letters stay single letters in lower case and under Unicode composition.
MARKED = r"([a-zß-öø-įı-ɏ])([.,;:!?]) "

#: Letters below this character have been letters in every Unicode version.
SETTLED = "\u0370"


def unchanged(text: str) -> bool:
    """Whether Unicode composition leaves the text as it is."""
    return text.isascii() or unicodedata.is_normalized("NFC", text)


def lower_case(text: str) -> str:
    """The text in lower case where that cannot change its ids, else the text itself."""
    low = text.lower()
    return low if "<|" not in text and "Σ" not in text and unchanged(text) and unchanged(low) else text


def parts_of(word: str) -> list[str]:
    """Parts of a word that can be encoded on their own."""
    if "'" in word or "<|" in word:
        return [word]
    if word.isascii():
        return [word] if word.isalpha() and word.islower() else UNIT.findall(word.lower())
    if word != word.lower() or not unchanged(word):
        return [word]
    return [word] if word.isalpha() else UNIT.findall(word)


def word_tokenizer(tokenizer: str) -> Tokenizer:
    """The tokenizer's merges alone, for lower-case words of letters between blanks.

    It has no cache of its own, since every word is sent to it once.
    """
    model = json.loads(tokenizer)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    suffix = model["end_of_word_suffix"]
    words = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges, cache_capacity=0, end_of_word_suffix=suffix))
    words.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return words


_encoders: dict[str, Encoder] = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts word by word with a tokenizer that drops white space and case.

    The tokenizer never joins characters across a blank or line feed, nor a
    letter or digit with another character, except after an apostrophe.  So
    the ids of a text are those of its parts in order, and each part is
    encoded once while it is remembered.  Words with an apostrophe, a special
    token or characters that change with their neighbours are encoded whole.

    At most about ``most`` words are remembered.  Beyond that the later half
    is forgotten: common words are met early, so they stay.
    """

    def __init__(self, tokenizer: str, most: int = 450_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words = word_tokenizer(tokenizer)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.most = most

    @staticmethod
    def shared(tokenizer: str) -> Encoder:
        """The worker process's encoder for this tokenizer, with what it remembers."""
        if tokenizer not in _encoders:
            _encoders.clear()
            _encoders[tokenizer] = Encoder(tokenizer)
        return _encoders[tokenizer]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, closed by END_ID.

        Arrow splits the texts and numbers their distinct words, so Python
        looks up each word once for all texts given together.
        """
        lines = pa.array([lower_case(text).replace("\n", " ") for text in texts], pa.large_string())
        split = pc.split_pattern(pc.replace_substring_regex(lines, MARKED, r"\1 \2 "), " ")
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most:
            self.forget(self.most // 2)
        self._learn([word for word in words if word not in self.known])
        ids = pa.array([self.known[word] for word in words], pa.large_binary()).take(places.indices)
        _, ends, data = ids.buffers()
        if not len(ids):
            return [END] * len(texts)
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data)
        return [bytes(data[start:end]) + END for start, end in zip(cuts, cuts[1:])]

    def forget(self, kept: int = KEPT_WORDS) -> None:
        """Remember only the first ``kept`` words."""
        if len(self.known) > kept:
            self.known = dict(islice(self.known.items(), kept))

    def _learn(self, words: list[str]) -> None:
        composed = {word: parts for word in words if (parts := parts_of(word)) != [word]}
        new = (set(words) - composed.keys()).union(*composed.values()) - self.known.keys()
        letters = [unit for unit in new if unit.isalpha()]
        for start in range(0, len(letters), 1000):
            self._encode_letters(letters[start : start + 1000])
        self._encode_each([unit for unit in new if not unit.isalpha()])
        for word, parts in composed.items():
            self.known[word] = b"".join([self.known[part] for part in parts])

    def _encode_letters(self, units: list[str]) -> None:
        """Encode many one-word units as one text, cut after each word's last id."""
        text = " ".join(units)
        tokenizer = self.words if max(text) < SETTLED and text == lower_case(text) else self.tokenizer
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(self.closes[ids]) + 1
        if len(cuts) != len(units) or cuts[-1] != len(ids):
            return self._encode_each(units)
        data, start = ids.tobytes(), 0
        for unit, end in zip(units, (cuts * 4).tolist()):
            self.known[unit] = data[start:end]
            start = end

    def _encode_each(self, units: list[str]) -> None:
        for unit, found in zip(units, self.tokenizer.encode_batch_fast(units, add_special_tokens=False)):
            self.known[unit] = np.array(found.ids, "<u4").tobytes()
