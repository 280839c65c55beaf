"""Token ids of texts, many times faster than encoding each text by itself.

Prose repeats its words. For tokenizers that drop white space and lower-case
their input, a text's ids are the ids of its words one after the other, so each
task keeps the ids of the words it has met and only asks the tokenizer's model
about new ones. Texts with characters outside Latin-1, control characters or a
special token's string, and other kinds of tokenizers, go to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

WORD_BPE = "word_bpe_49k.json"

# Known words are forgotten beyond this many, which bounds a task's memory.
KNOWN_WORDS = 1_000_000


def word_bpe_path() -> str:
    """The word BPE's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


class _Known(dict):
    """Values by key, made on first use."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


def _latin_pattern(pattern: str) -> str:
    """``pattern`` for texts within Latin-1: letters and numbers listed, runs of letters tried first.

    No other alternative matches at a letter, so the order changes nothing but speed.
    """
    parts = sorted(pattern.split("|"), key=lambda part: part != r"[\p{L}]+")
    for kind in "LN":
        chars = "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)
        parts = [part.replace(rf"\p{{{kind}}}", chars) for part in parts]
    return "|".join(parts)


class TextEncoder:
    """Texts to ids as little-endian unsigned 32-bit integers, without special tokens added."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and cuts[0].get("behavior") == "Removed"
        if self.by_word:
            self.odd = re.compile(r"[^\t-\r -~\xa1-\xff]").search
            self.special = [t["content"] for t in spec["added_tokens"]]
            self.cut = re.compile(_latin_pattern(cuts[0]["pattern"]["Regex"])).findall
            to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
            chars = _Known(lambda c: to_bytes.pre_tokenize_str(c)[0][0])
            number = [i.to_bytes(4, "little") for i in range(self.vocabulary)]
            tokenize = self.tokenizer.model.tokenize
            self.known = _Known(lambda word: b"".join(
                [number[t.id] for t in tokenize("".join(map(chars.__getitem__, word)))]))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.by_word and not self.odd(text) and not ("<|" in text and any(s in text for s in self.special)):
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            return b"".join(map(self.known.__getitem__, self.cut(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python process."""
    return TextEncoder(path)
