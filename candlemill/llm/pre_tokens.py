"""Pre-tokenization: split text into the pieces that byte-level tokenizers encode independently."""

import re
from collections.abc import Callable, Mapping

import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken and tokenizers treat as punctuation.
_RECENT_BMP_CHARS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d"
)
_RECENT_SUPPLEMENTARY_CHARS = (
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    "\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U0003ffff"
)
_CLASS_OR_ESCAPE = re.compile(
    r"(?P<set>\[(?:\\.|[^\]\\])+\]|\\[pP]\{\w+\}|\\[sSdDwW])|\\."
)
_MEMO_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 48


def make_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that finds all matches of ``pattern`` using Unicode 16 character classes.

    ``re`` is twice as fast as ``regex`` but lacks those classes. It is used for text within the
    Basic Multilingual Plane (BMP), where the classes are small enough to expand into ranges.
    """
    recent_chars = f"[{_RECENT_BMP_CHARS}{_RECENT_SUPPLEMENTARY_CHARS}]"
    unicode16_pattern = re.sub(
        r"\\p\{[LN]\w?\}", lambda found: f"[{found[0]}--{recent_chars}]", pattern
    )
    full_regex = regex.compile(unicode16_pattern, regex.VERSION1)
    bmp_regex = re.compile(_CLASS_OR_ESCAPE.sub(_expand_char_class, pattern))
    fallback_chars = re.compile(f"[{_RECENT_BMP_CHARS}\U00010000-\U0010ffff]")

    def split(text: str) -> list[str]:
        return (
            full_regex
            if not text.isascii() and fallback_chars.search(text)
            else bmp_regex
        ).findall(text)

    return split


def _expand_char_class(found: re.Match) -> str:
    """Expand a matched character class into explicit BMP code point ranges."""
    if not found["set"]:
        return found[0]
    runs = regex.finditer(f"{found[0]}+", "".join(map(chr, range(0x10000))))
    return (
        "["
        + "".join(rf"\u{run.start():04x}-\u{run.end() - 1:04x}" for run in runs)
        + "]"
    )


class PreTokenCache(dict):
    """Cache of lazily computed results per pre-token. Resets to the ``known`` entries when full."""

    def __init__(
        self, compute: Callable[[str], object], known: Mapping[str, object]
    ) -> None:
        super().__init__(known)
        self._work_out, self._known = compute, known

    def __missing__(self, pre_token: str) -> object:
        result = self._work_out(pre_token)
        if len(self) >= _MEMO_ENTRIES + len(self._known):
            self.clear()
            self.update(self._known)
        if len(pre_token) <= _MAX_CACHE_KEY_LENGTH:
            self[pre_token] = result
        return result
