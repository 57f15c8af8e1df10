"""Fast exact token ids for whole texts.

Running a tokenizer over every text spends most of its time on words that it
has met before. Both tokenizer kinds used here split a text at white space
before anything else, so the ids of a text are the ids of its white-space
pieces one after another. `TextEncoder` keeps the ids of the pieces it has
met and asks the tokenizer only for new ones. The ids are those of
`Tokenizer.encode(text, add_special_tokens=False)`; a text that holds the
string of an added token, such as an end mark, goes to the tokenizer whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

# Characters with the Unicode property White_Space.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pieces of a text when a single space belongs to the word behind it.
SPACED_PIECES = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")
ADJACENT_SPACES = re.compile(f"[{SPACES}](?:[{SPACES}]|$)")
WORDS = re.compile(f"[^{SPACES}]+")
# str.split() also splits at these, which are not white space to a tokenizer.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")

# A memo holds up to twice this many pieces, about 200 bytes each.
MEMO_PIECES = 400_000


class _Memo(dict):
    """Ids of pieces as little-endian 32-bit integers, made on first use.

    When it is full, its pieces become the older half: those met again move
    back, the rest go when the memo fills up the next time.
    """

    def __init__(self, encode) -> None:
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece)
        if len(self) >= MEMO_PIECES:
            self._older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class _Letters(dict):
    """How the tokenizer spells a single character, or NUL where it isn't one letter to it."""

    def __init__(self, units) -> None:
        super().__init__()
        self._units_of = units

    def __missing__(self, character: str) -> str:
        units = self._units_of(character)
        spelled = self[character] = units[0] if len(units) == 1 else "\0"
        return spelled


class TextEncoder:
    """Encodes texts with the tokenizer file at `path`."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.vocabulary = self._tokenizer.get_vocab_size()
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added]
        # Added tokens that are sought in the normalized text can't be told from the text itself.
        sought_later = self._tokenizer.normalizer and any(token.normalized for token in added)
        self._split = self._whole if sought_later else self._splitter(config)
        self._normalize = self._tokenizer.normalizer and self._tokenizer.normalizer.normalize_str
        self._letters = _Letters(self._units_of)
        self._pieces = _Memo(self._encode_piece)
        self._after_space = _Memo(self._encode_spaced_piece)

    def _splitter(self, config: dict):
        steps = config["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        if config["post_processor"] or config["model"]["type"] != "BPE":
            return self._whole
        if config["normalizer"] is None and [s.get("type") for s in steps] == ["ByteLevel"] \
                and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]:
            return self._spaced
        if steps[0].get("type") == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
            return self._unspaced
        return self._whole

    def encode(self, text: str) -> bytes:
        """Ids of `text` as little-endian unsigned 32-bit integers."""
        for token in self._added:
            if token in text:
                return self._whole(text)
        return self._split(text)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _unspaced(self, text: str) -> bytes:
        words = WORDS.findall(text) if SEPARATOR_CONTROLS.search(text) else text.split()
        return b"".join(map(self._pieces.__getitem__, words))

    def _spaced(self, text: str) -> bytes:
        if ADJACENT_SPACES.search(text):
            return b"".join(map(self._pieces.__getitem__, SPACED_PIECES.findall(text)))
        parts: list[bytes] = []
        for number, line in enumerate(text.split("\n")):
            if number:
                parts.append(self._pieces["\n"])
            first, *rest = line.split(" ")
            if first:
                parts.append(self._pieces[first])
            parts.extend(map(self._after_space.__getitem__, rest))
        return b"".join(parts)

    def _encode_piece(self, piece: str) -> bytes:
        return self._encode_word(piece, "", self._pieces)

    def _encode_spaced_piece(self, piece: str) -> bytes:
        return self._encode_word(piece, " ", self._after_space)

    def _encode_word(self, piece: str, space: str, memo: _Memo) -> bytes:
        # Most pieces are one word, perhaps with a stop or comma: one unit to
        # the tokenizer, spelled letter by letter.
        if piece.isalpha():
            if piece.isascii() or unicodedata.is_normalized("NFC", piece):
                unit = "".join(map(self._letters.__getitem__, space + piece))
                if "\0" not in unit:
                    return self._encode_unit(unit)
        elif piece[-1:] in (".", ",") and piece[:-1].isalpha():
            return memo[piece[:-1]] + self._pieces[piece[-1]]
        return b"".join(map(self._encode_unit, self._units_of(space + piece)))

    def _units_of(self, piece: str) -> list[str]:
        if self._normalize:
            piece = self._normalize(piece)
        return [unit for unit, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(piece)]

    def _encode_unit(self, unit: str) -> bytes:
        ids = [token.id for token in self._tokenizer.model.tokenize(unit)]
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file; kept between tasks."""
    return TextEncoder(path)
