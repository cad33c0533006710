"""Open-vocabulary encoding of texts to token ids for the quality model.

Tokens are words, numbers and runs of punctuation. Words are lowercased unless they are all uppercase. Token
ids are hashes, so the vocabulary has no fixed size. The low bits encode the token's shape class, which
serves as a fallback for out-of-vocabulary tokens.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgestar.llm.arrays import lengths_to_offsets, iter_text_slices
from lodgestar.llm.words import ASCII_SPACES, TokenizedTexts, split_by_byte_class

# Id 0 means no token. STUTTER replaces the third and subsequent tokens in a run of identical tokens.
(
    BEGIN,
    END,
    STUTTER,
    OTHER_WORD,
    OTHER_CAPITALS,
    OTHER_NUMBER,
    OTHER_MIXED,
    OTHER_SYMBOLS,
) = range(1, 9)
RESERVED_IDS = 9
CLASS_MASK = 15

# Non-ASCII symbols and characters from scripts written without spaces become single-character tokens.
STANDALONE_CHAR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]|[\p{Han}\p{Hiragana}\p{Katakana}]"
BYTE_CLASSES = bytes(
    0 if byte in ASCII_SPACES else 1 + (chr(byte) in string.punctuation)
    for byte in range(256)
)


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts: ``codes`` are indices into ``ids``, and ``bounds`` are the text offsets."""

    ids: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        """Iterate over the token id arrays, one per text."""
        return iter(np.split(self.ids[self.codes], self.bounds[1:-1]))


def encode(texts: pa.Array) -> Iterator[EncodedTexts]:
    """Encode texts as 64-bit token ids, yielding consecutive batches."""
    for batch in iter_text_slices(texts):
        tokens, normalized_tokens = _tokenize(batch)
        hashes = tokens._replace(distinct=normalized_tokens).hashes().view(np.int64)
        ids = np.append(
            hashes & ~CLASS_MASK | _classify_tokens(normalized_tokens), STUTTER
        )
        codes = tokens.codes.copy()
        codes[_find_repeated_tokens(tokens)] = len(normalized_tokens)
        yield EncodedTexts(ids, codes, tokens.bounds)


def marked(batches: Sequence[EncodedTexts]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids (reserved first) and all texts as indices into them, each wrapped in BEGIN and END."""
    encoded = pc.dictionary_encode(
        np.concatenate([np.arange(RESERVED_IDS), *(batch.ids for batch in batches)])
    )
    indices = encoded.indices.to_numpy()[RESERVED_IDS:]
    sequences = []
    for batch, offset in zip(
        batches, lengths_to_offsets([len(batch.ids) for batch in batches])
    ):
        boundary_tokens = np.tile([BEGIN, END], len(batch.bounds) - 1)
        sequences.append(
            np.insert(
                indices[offset:].take(batch.codes),
                batch.bounds.repeat(2)[1:-1],
                boundary_tokens,
            )
        )
    return encoded.dictionary.to_numpy(), np.concatenate(sequences)


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return the tokenized texts and the normalized lookup form of each distinct token."""
    tokens = split_by_byte_class(
        pc.replace_substring_regex(texts, STANDALONE_CHAR_PATTERN, r" \0 "),
        BYTE_CLASSES,
    )
    raw_tokens = tokens.distinct.cast(pa.string())
    is_all_caps = pc.and_(
        pc.utf8_is_upper(raw_tokens), pc.greater(pc.utf8_length(raw_tokens), 1)
    )
    return tokens, pc.if_else(is_all_caps, raw_tokens, pc.utf8_lower(raw_tokens))


def _classify_tokens(normalized_tokens: pa.Array) -> np.ndarray:
    predicates = {
        OTHER_NUMBER: pc.utf8_is_digit,
        OTHER_CAPITALS: pc.utf8_is_upper,
        OTHER_WORD: pc.utf8_is_alpha,
        OTHER_MIXED: pc.utf8_is_alnum,
    }
    masks = [
        predicate(normalized_tokens).to_numpy(zero_copy_only=False)
        for predicate in predicates.values()
    ]
    return np.select(masks, list(predicates), OTHER_SYMBOLS)


def _find_repeated_tokens(tokens: TokenizedTexts) -> np.ndarray:
    is_repeat = np.zeros(len(tokens.codes) + 1, bool)
    is_repeat[1:-1] = tokens.codes[1:] == tokens.codes[:-1]
    is_repeat[tokens.bounds] = False
    return np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
