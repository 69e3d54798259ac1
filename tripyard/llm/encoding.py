"""Token ids of whole texts, with a word-level memory so that each distinct word is merged once.

A byte-pair tokenizer never merges across the boundaries its pre-tokenizer
sets, so the ids of a text are the ids of its parts in order. Texts are cut at
single spaces, which are such boundaries in the two families handled here;
every other tokenizer gets whole texts.
"""

from __future__ import annotations

import json
import re
import struct
import zlib

import numpy as np

#: Words and parts kept per Python worker, some 200 bytes each. More are encoded anew each time; no text is shortened.
REMEMBERED_WORDS = 400_000
REMEMBERED_PARTS = 300_000
#: Longer ones are encoded every time instead of being remembered.
LONGEST_REMEMBERED = 40

#: Marks that form one pre-token when they close a word; the apostrophe may open a contraction.
MARKS = ".,;:!?%*&$#()[]{}<>=+-/|~^@\""
#: How byte-level models spell a byte: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
SPELLING = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
SPACED_RUN = re.compile(r" [\t-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|"
                        r"[\t-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000] ")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

_ENCODERS: dict[tuple, Encoder] = {}


def cutting_rule(definition: dict) -> str:
    """How single spaces behave: "lead" (they open the next word), "drop" (they vanish), or "whole"."""
    pre, model = definition.get("pre_tokenizer") or {}, definition["model"]
    added = definition.get("added_tokens") or []
    if model["type"] != "BPE" or any(not t.get("special") for t in added) or \
            definition.get("normalizer") and any(t.get("normalized") for t in added):
        return "whole"
    if pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space") \
            and not definition.get("normalizer"):
        return "lead"
    steps = pre.get("pretokenizers", [])
    if model.get("end_of_word_suffix") and steps and steps[0].get("behavior") == "Removed" and steps[0].get("invert") \
            and r"[^\s\p{L}\p{N}]" in steps[0]["pattern"].get("Regex", ""):
        return "drop"
    return "whole"


class Encoder:
    """Texts to little-endian id bytes of one tokenizer definition (the text of its JSON file).

    The string of a special token inside a text becomes that token, as the
    tokenizers library has it, or with `specials_as_text` ordinary text.
    """

    def __init__(self, definition: str, dtype: str, specials_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = specials_as_text
        settings = json.loads(definition)
        self.rule = cutting_rule(settings)
        self.specials = [] if specials_as_text else [t["content"] for t in settings.get("added_tokens") or []]
        self.pack = struct.Struct("<H" if dtype == "u2" else "<I").pack
        self.dtype = "<" + dtype
        self.normalize = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str
        self.cut = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.missed = 0

    def _word(self, word: str) -> bytes:
        """Ids of one pre-token, spelled in the model's own characters."""
        ids = self.words.get(word)
        if ids is None:
            pack = self.pack
            ids = b"".join([pack(t.id) for t in self.merge(word)])
            if len(word) <= LONGEST_REMEMBERED and len(self.words) < REMEMBERED_WORDS:
                self.words[word] = ids
        return ids

    def _remember(self, part: str, ids: bytes) -> None:
        """Keep the parts seen first, the frequent ones among them, and start anew after as many misses as are worth it."""
        if len(self.parts) < REMEMBERED_PARTS:
            self.parts[part] = ids
            return
        self.missed += 1
        if self.missed > 10 * REMEMBERED_PARTS:
            self.parts.clear()
            self.words.clear()
            self.missed = 0

    def _plain(self, lead: str, piece: str) -> bytes | None:
        """Ids of one word and its closing marks, by far the most frequent case; None for anything else."""
        core = piece.rstrip(MARKS)
        if not core.isalpha():
            return None
        if self.rule == "drop":
            word = core.lower() if core.isascii() else self.normalize(core)
            if not word.isalpha():  # lowering can add a mark that is no letter
                return None
        else:
            word = core
        if not core.isascii():
            word = word.encode().decode("latin-1").translate(SPELLING)
        ids = self._word(lead + word)
        return ids + self._word(piece[len(core):]) if len(core) < len(piece) else ids

    def _part(self, part: str) -> bytes:
        """Ids of what stands between two spaces; the space before it belongs to it under "lead"."""
        lead = SPELLING[32] if self.rule == "lead" else ""
        if "\n" not in part:
            ids = self._plain(lead, part)
            if ids is not None:
                return ids
        else:
            first, *others = part.split("\n")
            pieces = [self._plain(lead, first), *[self._plain("", piece) for piece in others]]
            if None not in pieces:
                return (self._word(SPELLING[10]) if lead else b"").join(pieces)
        if self.rule == "lead":
            part = " " + part
        return b"".join([self._word(w) for w, _ in self.cut(self.normalize(part) if self.normalize else part)])

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; none for a null or empty one."""
        if not text:
            return b""
        if self.rule == "whole" or any(map(text.__contains__, self.specials)):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        first = b""
        if self.rule == "lead":
            # Runs of white space stay together: only a space between two other characters separates.
            runs = "  " in text or text[-1] == " " or SPACED_RUN.search(text)
            head, *rest = SINGLE_SPACE.split(text) if runs else text.split(" ")
            first = b"".join([self._word(w) for w, _ in self.cut(head)]) if head else b""
        else:
            rest = text.split(" ")
        parts = self.parts
        found = list(map(parts.get, rest))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    part = rest[i]
                    ids = parts.get(part)  # it may have come earlier in this text
                    if ids is None:
                        ids = self._part(part)
                        if len(part) <= LONGEST_REMEMBERED:
                            self._remember(part, ids)
                    found[i] = ids
        return first + b"".join(found)


class BroadcastEncoder:
    """An encoder to broadcast. A worker makes it at its first text and lets go of all that it remembers with the broadcast value,
    once its tasks no longer use that; memory is then free for the steps that follow."""

    def __init__(self, definition: str, dtype: str = "u4"):
        self.settings, self.made = (definition, dtype), None

    def encode(self, text: str | None) -> bytes:
        if self.made is None:
            self.made = Encoder(*self.settings)
        return self.made.encode(text)


def encoder(definition: str, dtype: str = "u4", specials_as_text: bool = False) -> Encoder:
    """The worker's encoder of this definition, made once per Python worker."""
    key = (zlib.crc32(definition.encode()), len(definition), dtype, specials_as_text)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition, dtype, specials_as_text)
    return _ENCODERS[key]


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
