"""Linear-time byte-pair encoding of a pre-tokenized piece of text, without replaying the merges.

Two tokens are compatible if encoding their concatenated text gives exactly those two tokens. The
encoding of a text is then its unique segmentation in which all adjacent tokens are compatible
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder finds that
segmentation from left to right. An Aho-Corasick automaton gives the longest token at each position.
If it is incompatible with the previous token, the encoder tries shorter ones, and backtracks by one
token when none are left.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Sentinel for the end-of-word suffix. Byte-level alphabets never contain it.
_WORD_END = "\n"
_NO_MERGE_RANK = float("inf")


class BoundedCache(dict):
    """A cache that computes missing values on demand and evicts all entries when full."""

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value


@dataclass(frozen=True)
class MergeTables:
    """The encoder's lookup tables for a vocabulary. All fields are plain data."""

    # Matches every token that merging can produce, and yields its ID.
    automaton: ahocorasick.Automaton
    # Indexed by token ID: its length, and the longest token that is a proper prefix of it (or -1).
    lengths: list[int]
    shorter: list[int]
    # Indexed by token ID: the rank of the merge that produces it (or -1), and the merged pair.
    ranks: list[int]
    halves: list[tuple[int, int] | None]
    pair_ranks: dict[tuple[int, int], int]
    word_end: str

    @classmethod
    def build(
        cls, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]], suffix: str
    ) -> "MergeTables":
        vocab_size = max(vocabulary.values()) + 1
        word_end = _WORD_END if suffix else ""
        columns = (
            [0] * vocab_size,
            [-1] * vocab_size,
            [-1] * vocab_size,
            [None] * vocab_size,
        )
        tables = cls(ahocorasick.Automaton(), *columns, {}, word_end)
        id_to_text = {
            token: text[0] + word_end * (len(text) > 1)
            for text, token in vocabulary.items()
            if text[1:] in ("", suffix)
        }
        for rank, (left_text, right_text) in enumerate(merges):
            left, right = pair = vocabulary[left_text], vocabulary[right_text]
            token = vocabulary[left_text + right_text]
            if token in id_to_text:
                raise ValueError(
                    f"Several merges make the token {left_text + right_text!r}."
                )
            # Skip merges whose inputs can never be adjacent; the resulting token is unreachable.
            if (
                left in id_to_text
                and right in id_to_text
                and tables.compatible(left, right)
            ):
                id_to_text[token] = id_to_text[left] + id_to_text[right]
                tables.ranks[token] = tables.pair_ranks[pair] = rank
                tables.halves[token] = pair

        text_to_id = {token_text: token for token, token_text in id_to_text.items()}
        for token, token_text in id_to_text.items():
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            prefix_tokens = (
                text_to_id[prefix] for prefix in prefixes if prefix in text_to_id
            )
            tables.lengths[token], tables.shorter[token] = len(token_text), next(
                prefix_tokens, -1
            )
            tables.automaton.add_word(token_text, token)
        tables.automaton.make_automaton()
        return tables

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be built without any merge crossing their boundary.

        Merges at the boundary are undone in reverse order. At each step, the adjacent subtokens
        must not form a pair that merges before the one just undone. Ties go to the leftmost
        merge.
        """
        rank_limit = _NO_MERGE_RANK
        while self.pair_ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if self.ranks[left] > self.ranks[right]:
                rank_limit = self.ranks[left]
                left = self.halves[left][1]
            elif self.ranks[right] >= 0:
                rank_limit = self.ranks[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False


class BacktrackingEncoder:
    def __init__(self, tables: MergeTables, remembered_pairs: int = 2**19):
        self._tables = tables
        size = self._size = len(tables.lengths)
        # Cache compatibility lazily: a full table would take gigabytes, and texts use few pairs.
        self._fits = BoundedCache(
            lambda pair: tables.compatible(*divmod(pair, size)), remembered_pairs
        )

    def encode(self, piece: str) -> list[int]:
        """Return the token IDs of a piece written in the vocabulary's byte-level alphabet."""
        lengths = self._tables.lengths
        next_prefix = self._tables.shorter
        is_compatible = self._fits
        piece += self._tables.word_end
        # Matches are ordered by end position, so the last one for each start is the longest.
        matches = self._tables.automaton.iter(piece)
        longest_by_start = {end + 1 - lengths[token]: token for end, token in matches}

        tokens, position, stop = [], 0, len(piece)
        token = longest_by_start.get(0, -1)
        # Only one compatible segmentation reaches each position, so none is visited twice.
        while position < stop:
            if token < 0:
                last_token = tokens.pop()
                position -= lengths[last_token]
                token = next_prefix[last_token]
            elif not tokens or is_compatible[tokens[-1] * self._size + token]:
                tokens.append(token)
                position += lengths[token]
                token = longest_by_start.get(position, -1)
            else:
                token = next_prefix[token]
        return tokens
