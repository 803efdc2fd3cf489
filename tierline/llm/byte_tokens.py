"""Fast encoding with byte-level tokenizers.

A byte-level tokenizer cuts a text before each space that leads a word, so the ids
of a word never depend on its neighbours.  Each different word is therefore encoded
once in a task and then looked up.  Texts where this does not hold (white space
beside a space, or the string of a special token) are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: Bytes of text in the words that one encoder remembers with their ids.
KEPT_BYTES = 4_000_000
#: How byte-level tokenizers cut a text before they merge bytes.
_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOOSE_SPACE = re.compile(r" (?=\s|$)")


def _alphabet() -> dict[str, int]:
    """The letter that stands for each byte in such a vocabulary: itself where it is printable."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _load(definition: str):
    """The tokenizer, its vocabulary as bytes by id, and a fast encoder of plain text where it has one."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
    cut, model, added = parts.get("pre_tokenizer") or {}, parts["model"], parts.get("added_tokens") or []
    if cut.get("type") != "ByteLevel" or model.get("type") != "BPE":
        raise ValueError("not a byte-level BPE tokenizer")
    letters, special = _alphabet(), {t["content"]: t["id"] for t in added}
    vocabulary = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    tokens = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
    for token, i in [*vocabulary.items(), *((t.encode(), i) for t, i in special.items())]:
        tokens[i] = token
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    simple = (made == sorted(made) and cut.get("use_regex", True) and not cut.get("add_prefix_space")
              and not any(parts.get(k) for k in ("normalizer", "truncation", "padding"))
              and not any(model.get(k) for k in ("dropout", "ignore_merges", "end_of_word_suffix"))
              and not any(t[k] for t in added for k in ("lstrip", "rstrip", "single_word")))
    fast = tiktoken.Encoding("words", pat_str=_CUT, mergeable_ranks=vocabulary, special_tokens={}) if simple else None
    return tokenizer, tokens, fast, tuple(special)


class ByteEncoder(dict):
    """Encodes texts as the tokenizer with this definition (the text of its JSON file) does.

    With ``plain``, strings of special tokens inside a text are ordinary text.
    Ids come as little-endian bytes of type ``width``.  ``tokens`` has the bytes
    of each id.  The words it remembers are freed with it.
    """

    def __init__(self, definition: str, plain: bool = False):
        self.tokenizer, self.tokens, self.fast, special = _load(definition)
        self.plain, self.special = plain, () if plain else special
        self.width = "<u2" if len(self.tokens) <= 1 << 16 else "<u4"
        self.kept = 0

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.width).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of a word with the space before it."""
        ids = self._pack(self.fast.encode_ordinary(f" {word}"))
        if self.kept < KEPT_BYTES:
            self[word] = ids
            self.kept += len(word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, without those that a tokenizer puts around it."""
        if not text:
            return b""
        if self.fast is None or any(s in text for s in self.special):
            self.tokenizer.encode_special_tokens = self.plain
            return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if _LOOSE_SPACE.search(text):
            return self._pack(self.fast.encode_ordinary(text))
        first, *words = text.split(" ")
        return self._pack(self.fast.encode_ordinary(first)) + b"".join(map(self.__getitem__, words))
