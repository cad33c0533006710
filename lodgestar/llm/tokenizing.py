"""Tokenizer files inside tasks: ``tokenizers`` for .json files, ``sentencepiece`` for .model files."""

import hashlib
import json
import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path
from typing import Any, Self

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgestar.llm.arrays import iter_text_slices
from lodgestar.llm.words import (
    ASCII_SPACES,
    WordCache,
    all_bytes_except,
    split_at_boundaries,
)

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
ID_LIST_TYPE = pa.list_(pa.int32())
WHOLE_TEXT_BYTES = 2**18
WORDWISE_BYTES = 8 * 2**20
# The last UTF-8 byte of every white-space character; U+3000 is the highest of them.
WHITESPACE_LAST_BYTES = bytes(
    {chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()}
)
TRAILING_PUNCTUATION = ".,;:!?"
WORD_BOUNDARIES = (all_bytes_except(WHITESPACE_LAST_BYTES), ASCII_SPACES), (
    string.ascii_letters.encode(),
    TRAILING_PUNCTUATION.encode(),
)
# Latin, Greek and Cyrillic letters. No normal form joins one of them with its neighbour.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# The usual word pattern of lower-casing BPE tokenizers. None of its matches contains white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers and pre-tokenizers that never look across one of the WORD_ENDS.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "use_regex": False,
    "add_prefix_space": False,
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default in the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class JsonEncoder:
    """Encodes each distinct word once if that provably gives the library's ids, else whole texts."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        definition = json.loads(content)
        self._added = definition["added_tokens"]
        self.normalizes = self._tokenizer.normalizer is not None
        self._memory = None
        if _supports_wordwise_encoding(definition):
            self._memory = WordCache(self._encode_words)
            blanks = self._spellings(ASCII_SPACES.decode(), "")
            letters = self._spellings(PLAIN_LETTERS, "a")
            self._spelling = str.maketrans(blanks | letters)
            self._is_plain = re.compile(
                f"({'|'.join(blanks)})?[{''.join(letters)}]+"
            ).fullmatch

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of consecutive runs of the texts."""
        if self._memory is None:
            for part in iter_text_slices(texts, WHOLE_TEXT_BYTES):
                yield pa.array(map(self._encode_text, part.to_pylist()), ID_LIST_TYPE)
            return
        for part in iter_text_slices(texts, WORDWISE_BYTES):
            words = split_at_boundaries(part, *WORD_BOUNDARIES)
            yield words.join(self._memory.ids(words.distinct))

    def normal_form(self, text: str) -> bytes:
        """Equal only for texts with equal ids. Special strings are matched before a text is normalised."""
        if any(token["content"] in text for token in self._added):
            return b"\xff" + text.encode()
        return self._tokenizer.normalizer.normalize_str(text).encode()

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """A plain word goes straight to the model; the steps before it take three times as long."""
        tokenize = self._tokenizer.model.tokenize
        ids = (
            (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if self._is_plain(word)
                else self._encode_text(word)
            )
            for word in words.cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        return pa.array(ids, ID_LIST_TYPE)

    def _spellings(self, characters: str, before: str) -> dict[str, str]:
        """What the model is given for each character that stays in one word with the letters around it."""
        spellings = {}
        for character in characters:
            probe = f"{before}{character}a"
            normalized = (
                self._tokenizer.normalizer.normalize_str(probe)
                if self.normalizes
                else probe
            )
            [word, _], *others = self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
            if not others:
                spellings[character] = word[len(before) : -1]
        return spellings


class SentencePieceEncoder:
    """The same interface for a SentencePiece model."""

    normalizes = True

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content, num_threads=1)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for part in iter_text_slices(texts, WHOLE_TEXT_BYTES):
            yield pa.array(self._processor.encode(part.to_pylist()), ID_LIST_TYPE)

    def normal_form(self, text: str) -> bytes:
        return self._processor.normalize(text).encode()


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer's file. It is broadcast, so executors need no copy of their own."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        file = Path(path)
        if file.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{file.name} is none of the known kinds of tokenizer: {', '.join(LIBRARY_BY_EXTENSION)}"
            )
        return cls(LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())

    def version_digest(self) -> str:
        """Changes with the file's content and with the release of the library that reads it."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()

    def encoder(self) -> JsonEncoder | SentencePieceEncoder:
        """Adds no special tokens, and neither truncates nor pads. Each process loads it once."""
        return _load_encoder(self)


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> JsonEncoder | SentencePieceEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        JsonEncoder(file.content)
        if file.library == "tokenizers"
        else SentencePieceEncoder(file.content)
    )


def _supports_wordwise_encoding(definition: dict[str, Any]) -> bool:
    normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
    first, *later = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    return (
        all(_matches_any_config(step, WORDWISE_NORMALIZERS) for step in normalizers)
        and _matches_any_config(first, WORDWISE_PRE_TOKENIZERS)
        and all(
            _matches_any_config(step, (BYTE_LEVEL_PRE_TOKENIZER,)) for step in later
        )
        and not definition["model"].get("dropout")
        and all(_is_standalone_token(token) for token in definition["added_tokens"])
    )


def _is_standalone_token(token: dict[str, Any]) -> bool:
    """Whether an added token ignores its surroundings, and can neither be cut nor occur in a plain word."""
    looks_around = any(
        token[option] for option in ("lstrip", "rstrip", "single_word", "normalized")
    )
    return not (
        looks_around
        or token["content"].isalpha()
        or re.search(rf"[\s{TRAILING_PUNCTUATION}]", token["content"])
    )


def _get_stage_steps(stage: dict[str, Any] | None, parts: str) -> list[dict[str, Any]]:
    return stage.get(parts, [stage]) if stage else []


def _matches_any_config(
    step: dict[str, Any], kinds: tuple[dict[str, Any], ...]
) -> bool:
    return any(
        all(step.get(option) == value for option, value in kind.items())
        for kind in kinds
    )
