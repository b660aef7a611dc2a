"""Token ids of texts for tokenizers that drop white space, word by word."""

from __future__ import annotations

import json
import re
from array import array

CACHED_WORDS = 700_000  # encoded words that a worker remembers
LETTERS = "a-zß-öø-ɏ"  # lower-case letters up to the extended Latin blocks
#: How such a tokenizer cuts lower-case words of these letters and ASCII signs before it merges bytes.
PIECE = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ɏ]+")  # neither the one capital whose lower case is two characters
CUT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
WORD_END = "</w>"


def _word_merger(spec: dict):
    """A faster encoder for lower-case pieces that each end in NUL; none if the tokenizer works otherwise."""
    import tiktoken

    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    steps = [(s["type"], s.get("pattern"), s.get("invert")) for s in cut.get("pretokenizers", [])]
    known = steps == [("Split", {"Regex": CUT}, True), ("ByteLevel", None, None)] and model.get("end_of_word_suffix") == WORD_END
    changes = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    if not known or changes != ["NFC", "Replace", "Lowercase"]:
        return None
    vocab = model["vocab"]
    pairs = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the rest follow 255
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    order = [*byte, *(c + WORD_END for c in byte), *pairs]
    made = [vocab.get(token, -1) for token in order[256:]]
    if made != sorted(made):  # merges must rank by id, those with a word's end first
        return None
    ranks = {}
    for token in order:
        ended = token.endswith(WORD_END)
        ranks.setdefault(bytes(byte[c] for c in token.removesuffix(WORD_END)) + b"\0" * ended, vocab[token])
    return tiktoken.Encoding("words", pat_str="[^\0]*\0", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class WordEncoder(dict):
    """Encodes texts word by word, remembering words.

    A tokenizer that drops white space gives a text the ids of its words.  Words with unusual characters are
    encoded by the tokenizer itself, and so are whole texts with a special token, or all if it keeps white space.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merged = _word_merger(json.loads(tokenizer_json))
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):
            lower = word.lower()
            ids = self._merged((lower if word.isalpha() else "\0".join(PIECE.findall(lower))) + "\0")
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        found = self[word] = array("I", ids).tobytes()
        return found

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if not self._merged or self._special.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))
