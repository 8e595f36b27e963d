"""Token ids of whole texts from a public tokenizer file, one word at a time.

Words recur, so each worker keeps the ids of the words it has seen and only
new words reach the tokenizer.  This gives the same ids as encoding the whole
text for lower-casing tokenizers that drop white space, never join across it,
and keep a run of letters apart from a full stop or comma after it.
"""

from __future__ import annotations

import os

# Words kept per worker; the store is emptied when it is full.
KEPT_WORDS = 600_000


def _plain_letters(text: str) -> bool:
    """Latin letters only, in composed form, and still so in lower case (``\u0130`` is not)."""
    return text.isalpha() and (text.isascii() or max(text) < "\u0250") and text.lower().isalpha()


class WordTokenizer(dict):
    """Maps UTF-8 words to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        text = word.decode()
        if _plain_letters(text):
            lower = text.lower()
            ids = self[lower.encode()] if lower != text else self._of_letters(text)
        elif text[-1] in ".," and _plain_letters(text[:-1]):
            ids = self[text[:-1].lower().encode()] + self[word[-1:]]
        else:
            encoded = self._tokenizer.encode(text, add_special_tokens=False)
            ids = b"".join([i.to_bytes(4, "little") for i in encoded.ids])
        self[word] = ids
        return ids

    def _of_letters(self, word: str) -> bytes:
        # Lower-case Latin letters pass the normaliser and the splitter unchanged,
        # so only the byte mapping is left to do before the merges.
        if not word.isascii():
            word = self._bytes.pre_tokenize_str(word)[0][0]
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(word)])

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, four bytes each."""
        return b"".join([self[w] for w in text.split()])


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
