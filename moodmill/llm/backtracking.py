"""Linear-time byte-pair encoding of a single word, without replaying the merges.

Two tokens are compatible if encoding their concatenation returns the same two tokens. A word's
encoding is its only segmentation in which all adjacent tokens are compatible (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023), so it can be found by backtracking search.
"""

from collections.abc import Mapping, Sequence

import ahocorasick

from moodmill.llm.workers import BoundedCache

COMPATIBILITY_ENTRIES = 200_000
# Tokens only use code points below this offset. Adding it to a character marks the end of a word.
WORD_END_SHIFT = 0x200


class BacktrackingEncoder:
    """Encodes words written in a byte-level vocabulary's alphabet. Merges must be in the order they were learned."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        self._word_end = end_of_word_suffix
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._origins: dict[int, tuple[int, int, int]] = {}
        token_texts = self._spell_reachable_tokens(vocabulary, merges)
        self._lengths = {token: len(text) for token, text in token_texts.items()}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, text in token_texts.items():
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()
        self._next_shorter = {
            token: self._longest_matches(text[1:]).get(len(text) - 2)
            for token, text in token_texts.items()
        }
        self._compatible = BoundedCache(
            lambda pair: self._stay_apart(*pair, len(merges)), COMPATIBILITY_ENTRIES
        )

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids.

        Scan right to left, taking the longest token compatible with the one after it. If there is none, backtrack
        and shorten the previous choice. Each suffix has a unique encoding, so no position is entered twice.
        """
        longest_matches = self._longest_matches(self._with_end(word))
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        tokens, position = [], len(word) - 1
        token = longest_matches.get(position)
        while position >= 0:
            if token is None:
                token = tokens.pop()
                position += lengths[token]
                token = next_shorter[token]
            elif not tokens or compatible[token, tokens[-1]]:
                tokens.append(token)
                position -= lengths[token]
                token = longest_matches.get(position)
            else:
                token = next_shorter[token]
        tokens.reverse()
        return tokens

    def _with_end(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)
            if self._word_end and word
            else word
        )

    def _longest_matches(self, text: str) -> dict[int, int]:
        """Map each position to the longest token ending there. The automaton yields the longest match first."""
        return dict(reversed(list(self._automaton.iter(text))))

    def _spell_reachable_tokens(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> dict[int, str]:
        """Return the text of every token that encodes to itself, recording its merge rank and pair in ``_origins``."""
        characters = [token for token in vocabulary if len(token) == 1]
        token_texts = {vocabulary[character]: character for character in characters}
        token_texts |= {
            vocabulary[character + self._word_end]: self._with_end(character)
            for character in characters
        }
        unresolved_merges = set()
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, merged = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if left not in token_texts or right not in token_texts:
                unresolved_merges.add((left, right))
            elif merged not in token_texts and self._stay_apart(left, right, rank):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self._origins[merged] = rank, left, right
        if any(
            left in token_texts and right in token_texts
            for left, right in unresolved_merges
        ):
            raise ValueError(
                "a merge comes before the merge that makes one of its parts"
            )
        return token_texts

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoing their merges in reverse order visits every pair that was ever adjacent at the boundary.
        """
        unmerged = -1, None, None
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_part = self._origins.get(left, unmerged)
            right_rank, right_part, _ = self._origins.get(right, unmerged)
            if left_rank > right_rank:
                left, rank_limit = left_part, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one at the boundary takes precedence.
                right, rank_limit = right_part, right_rank + 1
            else:
                return True
        return False
