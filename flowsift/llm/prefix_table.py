"""Single-pass, left-to-right BPE encoding that avoids applying the merges to the input.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that encoding
their concatenation yields the same two tokens. Each prefix therefore has a unique last token: of the tokens ending
there, the one compatible with the last token of the preceding prefix. The ids are then recovered by backtracking.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import pairwise

from flowsift.llm.piece_model import PieceModel

_CACHE_SIZE = 1 << 17


class PrefixTable:
    """A per-task BPE encoder. Tokens are represented as strings; an out-of-vocabulary character is its own token."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._states = {
            piece[:size] for piece in model.pieces for size in range(len(piece) + 1)
        }
        self._step = lru_cache(_CACHE_SIZE)(self._next_state)
        self._compatible = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self._history = cache(self._merge_history)

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Yield each text's token ids. Reuses the prefix shared with the previous text, so sorted input is faster."""
        step, is_compatible = self._step, self._compatible
        prev_text, states, last_tokens = "", [""], [""]
        for text in texts:
            prefix_length = 0
            for prev_char, curr_char in zip(prev_text, text):
                if prev_char != curr_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], last_tokens[prefix_length + 1 :]
            state = states[-1]
            for character in text[prefix_length:]:
                state, matches = step(state, character)
                for token in matches:
                    if is_compatible(last_tokens[-len(token)], token):
                        break
                else:
                    token = character
                states.append(state)
                last_tokens.append(token)
            prev_text = text
            yield self._ids_backwards(last_tokens)

    def _ids_backwards(self, last_tokens: list[str]) -> list[int]:
        pieces = self._model.pieces
        ids = []
        end = len(last_tokens) - 1
        while end:
            token = last_tokens[end]
            if token in pieces:
                ids.append(pieces[token])
            else:
                ids.extend(
                    self._model.byte_ids[byte] for byte in reversed(token.encode())
                )
            end -= len(token)
        ids.reverse()
        return ids

    def _next_state(self, state: str, character: str) -> tuple[str, tuple[str, ...]]:
        """Compute an Aho-Corasick transition. The state is the longest input suffix that is a prefix of some piece.

        Also returns the merged tokens ending at this position, longest first. Transitions are computed lazily.
        """
        state += character
        while state not in self._states:
            state = state[1:]
        suffixes = (state[start:] for start in range(len(state) - 1))
        return state, tuple(
            token
            for token in suffixes
            if token in self._model.pieces and self._history(token)
        )

    def _merge_history(self, token: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) before each merge and after the final one.

        Returns an empty list for a piece that is unreachable by merging.
        """
        symbols, history = list(token), []
        while True:
            scores = [
                self._model.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history if len(symbols) == 1 else []
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge has priority. Ties resolve leftmost."""
        if not left:
            return True
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_score = self._model.scores.get(
                left_symbol + right_symbol, -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_symbol, _, right_score = next(right_history)
            elif left_score > -math.inf:
                _, left_symbol, left_score = next(left_history)
            else:
                return True
