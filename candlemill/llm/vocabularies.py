"""Loaders for the vocabulary files of public byte-level BPE tokenizers."""

import base64
import json
import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from pathlib import Path

from candlemill.llm.merging import merger
from candlemill.llm.pre_tokens import SPLIT_PATTERN


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(directory, filename)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id, and the merge rules.

    A pair of ids with a rank in ``ranks`` merges into the id ``made[rank]``. The file is read on
    the driver, and the lookup tables (a few megabytes) are serialised with the tasks.
    """

    tokens: list[bytes]
    ranks: dict[tuple[int, int], int]
    made: list[int]
    pattern: str = SPLIT_PATTERN
    special_strings: tuple[str, ...] = ()

    @classmethod
    def from_ranks(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a tiktoken file. Any two tokens that concatenate to a third merge at its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        ranks = {
            (ids[token[:split_at]], ids[token[split_at:]]): rank
            for token, rank in ids.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ids and token[split_at:] in ids
        }
        tokens = _order_tokens_by_id(ids)
        return cls(tokens, ranks, list(range(len(tokens))), pattern)

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a plain byte-level BPE model from a Hugging Face tokenizers JSON file."""
        spec = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level(spec)
        model = spec["model"]
        char_to_byte = _build_char_to_byte_map()
        ids = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        added = tuple(token["content"] for token in spec["added_tokens"])
        bytes_to_id = {
            bytes(map(char_to_byte.get, text)): i
            for text, i in ids.items()
            if text not in added
        }
        ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        merged_ids = [ids[left + right] for left, right in merges]
        return cls(
            _order_tokens_by_id(bytes_to_id), ranks, merged_ids, SPLIT_PATTERN, added
        )

    def merger(self) -> Callable[[bytes], list[int]]:
        """Return a function that encodes a pre-token's bytes as token ids using the merge rules."""
        byte_to_id = {
            token[0]: i for i, token in enumerate(self.tokens) if len(token) == 1
        }
        return merger([byte_to_id[byte] for byte in range(256)], self.ranks, self.made)

    def strings(self) -> Iterator[tuple[str, int]]:
        """Yield the text and id of each token that is valid UTF-8, and so can equal a pre-token."""
        for token_id, token in enumerate(self.tokens):
            with suppress(UnicodeDecodeError):
                yield token.decode(), token_id


def _order_tokens_by_id(ids: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        tokens[token_id] = token
    return tokens


def _build_char_to_byte_map() -> dict[str, int]:
    """Invert the byte-level alphabet: printable bytes map to themselves, the rest to U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
