"""Structural text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from saldo.llm.batches import TokenizedTexts

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_letterless_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_REPEAT_WINDOW = 3


def compute_text_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the exact ``COUNTS`` for each text from its tokenized words.

    ``word_chars`` counts the code points in words, and symbols are ``#*$%&|<>``. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier line of the same text. ``n_repeat_words`` counts the words
    covered by a trigram that occurs more than once in the text.
    """
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_capitals": words.total(
            pc.count_substring_regex(words.vocabulary, r"\p{Lu}")
        ),
        "n_letterless_words": words.counts
        - words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[is_non_blank]
    distinct_keys = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.windows(_REPEAT_WINDOW)
    group_ids = words.text_of[starts]
    # Refine the groups of equal windows one word at a time, dropping windows as soon as they are unique.
    for offset in range(_REPEAT_WINDOW):
        keys = pa.array(group_ids.astype(np.int64) << 32 | words.ids[starts + offset])
        group_ids = keys.dictionary_encode().indices.to_numpy()
        has_duplicate = np.bincount(group_ids)[group_ids] > 1
        starts = starts[has_duplicate]
        group_ids = group_ids[has_duplicate]
    covered = np.zeros(len(words.ids), bool)
    covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(words.text_of[covered], minlength=len(words.counts))
