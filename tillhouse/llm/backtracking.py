"""Byte pair encoding (BPE) by backtracking, without applying merges to the full text.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
its own concatenation. The encoder therefore picks the longest token compatible with the previous
one and backtracks if there is none. Each prefix has a unique encoding, so a failed position never
needs to be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import ahocorasick

_MAX_CACHE_SIZE = 200_000


class BoundedCache(dict):
    """A memoization cache that computes values on demand and evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class BacktrackingEncoder:
    """A tokenizer equivalent to BPE merging the highest-scoring pair first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        reachable_tokens = {token for token in scores if self.merge(token) == [token]}
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for token in reachable_tokens:
            if len(token) > 1:
                self._automaton.add_word(token, (len(token) - 1, token))
                prefixes = (token[:length] for length in range(len(token) - 1, 1, -1))
                self._shorter[token] = next(
                    (p for p in prefixes if p in reachable_tokens), token[0]
                )
        self._automaton.make_automaton()
        self._compatible = BoundedCache(
            lambda pair: self.merge(pair[0] + pair[1]) == list(pair)
        )

    def merge(self, text: str) -> list[str]:
        """Run the reference BPE algorithm. It is quadratic, so is used only on one or two tokens."""
        tokens, get_score = list(text), self._scores.get
        while True:
            best_score, best_index = None, 0
            for i in range(len(tokens) - 1):
                score = get_score(tokens[i] + tokens[i + 1])
                if score is not None and (best_score is None or score > best_score):
                    best_score, best_index = score, i
            if best_score is None:
                return tokens
            tokens[best_index : best_index + 2] = [
                tokens[best_index] + tokens[best_index + 1]
            ]

    def split(self, text: str) -> list[str]:
        """Tokenize text. Each out-of-vocabulary character becomes its own token."""
        longest_matches = [*text, None]
        if self._shorter:
            for end, (offset, token) in self._automaton.iter(text):
                longest_matches[end - offset] = token

        failed = bytearray(len(longest_matches))
        compatible = self._compatible
        get_shorter_token = self._shorter.get
        tokens: list[str] = []
        position, token = 0, longest_matches[0]
        while position < len(text):
            if token is None:
                failed[position] = True
                token = tokens.pop()
                position -= len(token)
                token = get_shorter_token(token)
            elif failed[position + len(token)] or (
                tokens and not compatible[tokens[-1], token]
            ):
                token = get_shorter_token(token)
            else:
                tokens.append(token)
                position += len(token)
                token = longest_matches[position]
        return tokens
