"""Tokenize texts into normalized words and weight each word by its context."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantmill.llm.batches import (
    Tokens,
    to_byte_buffer,
    encode_tokens,
    concat_ranges,
    run_start_mask,
)

# Context window size, in words on each side.
WINDOW = 6

QUOTATION_MARKS = '"“”„«»'

# Cue words for reported or discussed speech and for direct address, in four languages.
REPORTING_WORDS = """
    said says wrote writes called quote quoted quoting word words term slur insult
    sagte schrieb nannte zitat wort
    écrit traité citation mot
    dijo escribió llamó cita palabra
""".split()
SECOND_PERSON_WORDS = "you your yourself dich dein bist toi vous eres usted".split()

# Weight multipliers for words inside quotes, near reporting words and near second-person words.
QUOTED, REPORTED, ADDRESSED = 0.1, 0.4, 1.5

# Characters substituted for letters, as in "stup!d". They are kept only inside a word.
_OBFUSCATION_CHARS = "@$*!"
_SEPARATORS = bytes(
    ord(char) for char in string.punctuation if char not in _OBFUSCATION_CHARS + '"'
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_STRIP_CHARS = _OBFUSCATION_CHARS + "¡¿…‘’–—"


class Wording(NamedTuple):
    """Normalized lowercase tokens, with flags for leading and trailing quotation marks.

    A standalone quotation mark is represented as an empty token with ``mark_before`` set.
    """

    tokens: Tokens
    mark_before: np.ndarray
    mark_after: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Wording":
        data, offsets = to_byte_buffer(texts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(_TO_SPACES)),
        ]
        cleaned = pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        row, code, spellings = encode_tokens(pc.utf8_split_whitespace(cleaned))

        with_quotes = pc.utf8_trim(pc.utf8_lower(spellings), _STRIP_CHARS)
        left_trimmed = pc.utf8_ltrim(with_quotes, QUOTATION_MARKS)
        unquoted = pc.utf8_rtrim(left_trimmed, QUOTATION_MARKS)
        normalized = pc.utf8_trim(unquoted, _STRIP_CHARS).dictionary_encode()
        return cls(
            Tokens(row, normalized.indices.to_numpy()[code], normalized.dictionary),
            _to_numpy_mask(pc.not_equal(with_quotes, left_trimmed))[code],
            _to_numpy_mask(pc.not_equal(left_trimmed, unquoted))[code],
        )

    def intent(self, positions: np.ndarray) -> np.ndarray:
        """Return the context weight of each word at ``positions``, or 1 if there are no cues.

        A word anywhere in a quoted span gets the low ``QUOTED`` weight, unless the unquoted part of
        its window has a second-person word and no reporting word, as in: you are an "idiot".
        """
        row, code, vocabulary = self.tokens
        window_start = np.maximum(
            positions - WINDOW, np.searchsorted(row, row[positions])
        )
        window_end = np.minimum(
            positions + WINDOW + 1, np.searchsorted(row, row[positions], side="right")
        )

        def find_cues(cue_words: list[str]) -> np.ndarray:
            is_cue = _to_numpy_mask(
                pc.is_in(vocabulary, pa.array(cue_words, vocabulary.type))
            )
            return np.flatnonzero(is_cue[code])

        def in_window(cue_idx: np.ndarray) -> np.ndarray:
            return np.searchsorted(cue_idx, window_end) > np.searchsorted(
                cue_idx, window_start
            )

        reporting = find_cues(REPORTING_WORDS)
        addressing = find_cues(SECOND_PERSON_WORDS)
        quoted = self.quoted()
        cue_weight = REPORTED ** in_window(reporting) * ADDRESSED ** in_window(
            addressing
        )
        is_direct_address = in_window(addressing[~quoted[addressing]]) & ~in_window(
            reporting[~quoted[reporting]]
        )
        return np.where(quoted[positions] & ~is_direct_address, QUOTED, cue_weight)

    def quoted(self) -> np.ndarray:
        """Return a mask of the words between consecutive opening and closing quotes in a text.

        A leading quote opens a span and a trailing quote closes it. A standalone quote does the
        opposite of the previous one, or opens if it is the first. Unmatched quotes are ignored.
        """
        row, code, vocabulary = self.tokens
        quotes = np.flatnonzero(np.column_stack([self.mark_before, self.mark_after]))
        word_idx, is_trailing = np.divmod(quotes, 2)
        is_standalone = _to_numpy_mask(pc.equal(vocabulary.take(code[word_idx]), ""))
        is_first = run_start_mask(row[word_idx])
        quote_idx = np.arange(len(quotes))
        anchor_idx = np.maximum.accumulate(
            np.where(is_standalone & ~is_first, 0, quote_idx)
        )
        is_opening = (is_trailing[anchor_idx] + quote_idx - anchor_idx) % 2 == 0
        pair_starts = np.flatnonzero(is_opening[:-1] & ~is_opening[1:] & ~is_first[1:])
        start = word_idx[pair_starts]
        end = (word_idx + is_trailing)[pair_starts + 1]
        quoted = np.zeros(len(row), bool)
        quoted[concat_ranges(start, end - start)] = True
        return quoted


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
