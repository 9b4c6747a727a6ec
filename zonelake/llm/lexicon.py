"""Encode words for the language model as input symbols, output classes and in-class frequencies.

The most frequent words get dedicated symbols and classes. All other words fall back to their
suffix, a strong grammatical signal, and are distinguished within a class by their corpus counts.
"""

import zlib
from typing import NamedTuple

import numpy as np

from zonelake.llm.batches import Words, to_byte_buffers

# The low bits of a word's key hold a hash of its last two bytes.
ENDINGS = 256
ENDING_CLASSES = 32
WORD_CLASSES = 64
CLASSES = ENDING_CLASSES + WORD_CLASSES
SYMBOLS = 2048
# Pads the context window before and after each document.
_PADDING_SYMBOL = SYMBOLS - 1

# Additive smoothing, so that unseen words have nonzero probability.
SMOOTHING = 0.5


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash key for each distinct word."""
    data, offsets = to_byte_buffers(words.distinct)
    byte_hashes = np.array([zlib.crc32(bytes([byte])) for byte in range(256)])
    last_bytes = data[offsets[1:] - 1]
    prev_bytes = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    suffix_hashes = (byte_hashes[last_bytes] + (byte_hashes[prev_bytes] >> 8)) % ENDINGS
    return words.hashes().view(np.int64) // ENDINGS * ENDINGS + suffix_hashes


class Examples(NamedTuple):
    """Encoded examples for a batch of documents, one per word in input order."""

    keys: np.ndarray
    # Context symbols around each word, excluding the word itself.
    contexts: np.ndarray
    classes: np.ndarray
    # Corpus count of each word, or zero if the word is not in the head.
    counts: np.ndarray


class Head(NamedTuple):
    """Lookup table of the most frequent words in a corpus, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "Head":
        """Build the lookup table from words sorted by descending count."""
        ranks = np.argsort(keys)
        # Append a sentinel with the maximum key so binary search always returns a valid index.
        sentinel = np.iinfo(np.int64).max, 0, SYMBOLS
        return cls(*map(np.append, (keys[ranks], counts[ranks], ranks), sentinel))

    def examples(self, words: Words, radius: int) -> Examples:
        keys = hash_words(words)
        indices = np.searchsorted(self.keys, keys)
        in_head = self.keys[indices] == keys
        counts = self.counts[indices] * in_head
        ranks = np.where(in_head, self.ranks[indices], SYMBOLS)
        classes = np.where(
            ranks < WORD_CLASSES, ENDING_CLASSES + ranks, keys % ENDING_CLASSES
        )
        symbols = np.where(
            ENDINGS + ranks < _PADDING_SYMBOL, ENDINGS + ranks, keys % ENDINGS
        )

        # Concatenate the documents into one array, separated by `radius` padding symbols.
        doc_lengths = np.diff(words.offsets)
        sequence = words.sequence
        positions = np.arange(len(sequence)) + np.repeat(
            radius * np.arange(1, len(doc_lengths) + 1), doc_lengths
        )
        padded = np.full(
            len(sequence) + radius * (len(doc_lengths) + 1), _PADDING_SYMBOL, np.int16
        )
        padded[positions] = symbols[sequence]
        context_offsets = (offset for offset in range(-radius, radius + 1) if offset)
        contexts = np.column_stack(
            [padded[positions + offset] for offset in context_offsets]
        )
        return Examples(keys[sequence], contexts, classes[sequence], counts[sequence])
