"""Tokenization, features and graph edges for candidate PII mentions."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showshelf.llm import arrays
from showshelf.llm.personal_data.patterns import (
    CUE_WORDS,
    PII_KINDS,
    Span,
    find_pattern_spans,
)

# Label for non-entity tokens. An entity's label is its index in PII_KINDS plus 1.
OUTSIDE_LABEL = 0
NUM_LABELS = 1 + len(PII_KINDS)

# An edge links a mention to an adjacent token, or to the next identical or similar token.
ADJACENT, REPEATED, SIMILAR = EDGE_TYPES = range(3)

# (earlier, later) mention indices per edge type. Indices are unique within each array.
Edges = list[tuple[np.ndarray, np.ndarray]]

_OTHER, _LOWER, _UPPER, _DIGIT, _JOINER = range(5)
_JOINERS = "._@+-%"
_KEY_VALUE_SEPARATORS = [ord(separator) for separator in ":="]
_SPACE = ord(" ")

# Tokens are similar if they share a case-insensitive prefix of this length.
_STEM_LENGTH = 5

# Cap on the per-text stem count, so very long texts still map to a feature seen in training.
_FREQUENT_USE_THRESHOLD = 8


class Tokens:
    """A batch of texts tokenized into alphanumeric runs, linked by single joiners such as dots.

    Token ``i`` spans ``starts[i]`` to ``ends[i]`` in the newline-joined texts and belongs to text
    ``rows[i]``. ``families[i]`` is a hash shared by all tokens in that text with the same stem.
    A token is ``plain`` if it has no uppercase letter, digit or joiner, and ``hinted`` if it is not
    plain, follows ``:`` or ``=``, or is one of the two tokens after a cue word. ``patterns`` holds
    the regex matches per text, and ``matched[i]`` is the label they assign to the token.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("")
        self.patterns = find_pattern_spans(texts)
        self.text_starts = 1 + arrays.sizes_to_offsets(
            pc.utf8_length(texts).to_numpy() + 1
        )
        joined = "\n".join(["", *texts.to_pylist(), ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes, self._folded = _classify_code_points(self.codes)

        is_alnum = (classes != _OTHER) & (classes != _JOINER)
        in_token = is_alnum | (classes == _JOINER) & np.roll(is_alnum, 1) & np.roll(
            is_alnum, -1
        )
        starts, ends = (
            (np.flatnonzero(in_token[1:] != in_token[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        self.classes = classes
        self.starts = starts
        self.ends = ends
        self.rows = arrays.offsets_to_segment_ids(
            np.searchsorted(starts, self.text_starts)
        )
        self.matched = self.labels(self.patterns)
        stems = _hash_stems(self._folded, starts, ends - starts)
        self.families = arrays.combine_hashes(stems, self.rows.astype(np.uint64))
        self._sorted_families = np.sort(self.families)

        non_lower_positions = np.flatnonzero(in_token & (classes != _LOWER))
        self.plain = np.ones(len(self), bool)
        self.plain[np.searchsorted(starts, non_lower_positions, side="right") - 1] = (
            False
        )
        self.hinted = ~self.plain | np.isin(
            _peek_char(self.codes, starts - 1, -1), _KEY_VALUE_SEPARATORS
        )
        cue_indices = np.flatnonzero(np.isin(stems, _hash_cue_stems()))
        cue_indices = cue_indices[_cue_label(self.words(cue_indices)) != OUTSIDE_LABEL]
        for offset in (1, 2):
            self.hinted[cue_indices[self._has_near(cue_indices, offset)] + offset] = (
                True
            )

    def __len__(self) -> int:
        return len(self.starts)

    def labels(self, spans: Mapping[int, Iterable[Span]]) -> np.ndarray:
        """Return each token's label, given entity spans keyed by text index."""
        labels = np.full(len(self), OUTSIDE_LABEL)
        for row, text_spans in spans.items():
            for kind, start, end in text_spans:
                token_start = np.searchsorted(
                    self.ends, self.text_starts[row] + start, side="right"
                )
                token_end = np.searchsorted(self.starts, self.text_starts[row] + end)
                labels[token_start:token_end] = 1 + PII_KINDS.index(kind)
        return labels

    def words(self, indices: np.ndarray, offset: int = 0) -> np.ndarray:
        """Return the token hashes at ``indices + offset``, or 0 where that is outside the text."""
        in_bounds = self._has_near(indices, offset)
        starts = self.starts[indices + offset * in_bounds]
        ends = self.ends[indices + offset * in_bounds]
        folded_bytes = self._folded.view(np.uint8)
        return (
            arrays.hash_spans(folded_bytes, 4 * starts, 4 * (ends - starts)) * in_bounds
        )

    def uses(self, indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given token's stem within its text."""
        group_starts = np.searchsorted(self._sorted_families, self.families[indices])
        return (
            np.searchsorted(self._sorted_families, self.families[indices], side="right")
            - group_starts
        )

    def around(self, indices: np.ndarray) -> np.ndarray:
        """Return a mask of the given tokens, their neighbours, and same-text stem matches of either."""
        nearby = np.concatenate(
            [indices[self._has_near(indices, offset)] + offset for offset in (-1, 0, 1)]
        )
        return pc.is_in(self.families, pa.array(self.families[nearby])).to_numpy(False)

    def common_words(self, mask: np.ndarray) -> np.ndarray:
        """Return the sorted hashes of plain words that ``mask`` selects in more than one text."""
        indices = np.flatnonzero(self.plain & mask)
        return _find_shared_hashes(self.words(indices), self.rows[indices])

    def _has_near(self, indices: np.ndarray, offset: int) -> np.ndarray:
        neighbours = np.clip(indices + offset, 0, len(self) - 1)
        return (neighbours == indices + offset) & (
            self.rows[neighbours] == self.rows[indices]
        )


class Mentions:
    """The candidate tokens selected by ``mask``, which form the variables of the CRF.

    Mention ``i`` is token ``at[i]``. It shares that token's ``starts``, ``ends``, ``rows`` and
    ``matched`` values and has the hashed features ``features[i]``. Uncapitalized names are
    distinguished from ordinary text by their absence from ``common_words``.
    """

    def __init__(self, tokens: Tokens, mask: np.ndarray, common_words: np.ndarray):
        self.at = indices = np.flatnonzero(mask)
        self.starts = tokens.starts[indices]
        self.ends = tokens.ends[indices]
        self.rows = tokens.rows[indices]
        self.matched = tokens.matched[indices]
        self.text_starts = tokens.text_starts
        self._words = tokens.words(indices)
        self._families = tokens.families[indices]
        self.features = self._features(tokens, common_words)

    def __len__(self) -> int:
        return len(self.starts)

    def common_features(self) -> np.ndarray:
        """Return the sorted feature hashes that occur in more than one text."""
        return _find_shared_hashes(
            self.features.ravel(), self.rows.repeat(self.features.shape[1])
        )

    def edges(self, is_anchor: np.ndarray) -> Edges:
        """Build the edges that propagate evidence from the mentions in the ``is_anchor`` mask.

        Edges reach each anchor's neighbours and all tokens in the same text that share a stem with
        either. Same-stem tokens are chained, so the edge count is linear in a word's frequency.
        """
        is_separated = (self.starts[1:] - self.ends[:-1] > 1) | (
            np.diff(self.rows) != 0
        )
        same_stem = np.diff(self._families) == 0
        adjacent = np.flatnonzero(
            (is_anchor[1:] | is_anchor[:-1]) & ~is_separated & ~same_stem
        )
        reached_stems = self._families[
            np.concatenate([np.flatnonzero(is_anchor), adjacent, adjacent + 1])
        ]
        chained = np.flatnonzero(
            arrays.find_sorted(np.unique(reached_stems), self._families) >= 0
        )
        chained = chained[np.argsort(self._families[chained], kind="stable")]
        links = np.flatnonzero(np.diff(self._families[chained]) == 0)
        src, dst = chained[links], chained[links + 1]
        same_word = self._words[src] == self._words[dst]
        return [
            (adjacent, adjacent + 1),
            (src[same_word], dst[same_word]),
            (src[~same_word], dst[~same_word]),
        ]

    def _features(self, tokens: Tokens, common_words: np.ndarray) -> np.ndarray:
        is_common = tokens.plain[self.at] & (
            arrays.find_sorted(common_words, self._words) >= 0
        )
        codes, classes = tokens.codes, tokens.classes
        prev_word, prev2_word, next_word = (
            tokens.words(self.at, offset) for offset in (-1, -2, 1)
        )
        lengths = self.ends - self.starts
        char_classes = classes[arrays.concat_ranges(self.starts, lengths)]
        bounds = arrays.sizes_to_offsets(lengths)
        word_shape = 2 * classes[self.starts].astype(np.int64) + is_common
        for char_class in (_LOWER, _UPPER, _DIGIT, _JOINER):
            count = arrays.segment_sums(char_classes == char_class, bounds)
            word_shape = 3 * word_shape + np.minimum(count, 2)
        prev_char = _peek_char(codes, self.starts - 1, -1)
        next_char = _peek_char(codes, self.ends, 1)
        prev_cue = _cue_label(prev_word)
        prev2_cue = _cue_label(prev2_word)
        prev_indices = np.maximum(self.at - 1, 0)
        follows_common = tokens.plain[prev_indices] & (
            arrays.find_sorted(common_words, prev_word) >= 0
        )
        follows_uncommon = (
            self.starts - tokens.ends[prev_indices] == 1
        ) & ~follows_common
        # Each feature template is crossed with the word shape, which encodes character classes.
        templates = (
            (),
            (np.minimum(lengths // 3, 8),),
            (self.matched,),
            (prev_char,),
            (next_char,),
            (self._words,),
            (np.log2(np.minimum(tokens.uses(self.at), _FREQUENT_USE_THRESHOLD)),),
            (prev_word,),
            (next_word,),
            (prev_cue,),
            (prev_cue, prev_char),
            (prev2_cue, prev_char),
            (prev2_cue, follows_uncommon),
        )
        features = np.empty((len(self), len(templates)), np.uint64)
        for template_id, parts in enumerate(templates):
            feature_hash = arrays.combine_hashes(
                word_shape.astype(np.uint64), template_id
            )
            for part in parts:
                feature_hash = arrays.combine_hashes(
                    feature_hash, part.astype(np.uint64)
                )
            features[:, template_id] = feature_hash
        return features


def _classify_code_points(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class and lowercase form of each code point."""
    counts = np.bincount(codes)
    classes = np.zeros(len(counts), np.uint8)
    folded = np.zeros(len(counts), np.uint32)
    for code in np.flatnonzero(counts).tolist():
        character = chr(code)
        folded[code] = ord(character.lower()[0])
        if character in _JOINERS:
            classes[code] = _JOINER
        elif character.isdecimal():
            classes[code] = _DIGIT
        elif unicodedata.category(character)[0] in "LM":
            classes[code] = _UPPER if character.isupper() else _LOWER
    return classes[codes], folded[codes]


def _peek_char(codes: np.ndarray, positions: np.ndarray, direction: int) -> np.ndarray:
    """Return the code point at each position, skipping at most one space in ``direction``."""
    return np.where(
        codes[positions] == _SPACE,
        codes.take(positions + direction, mode="clip"),
        codes[positions],
    )


def _find_shared_hashes(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    return np.unique(hashes[rows != rows[first_indices[inverse]]])


def _hash_stems(
    folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash up to the first ``_STEM_LENGTH`` code points of each span."""
    stems = np.zeros(len(starts), np.uint64)
    for offset in range(_STEM_LENGTH):
        stems = arrays.combine_hashes(
            stems, folded.take(starts + offset, mode="clip") * (offset < lengths)
        )
    return stems


def _hash_cue_stems() -> np.ndarray:
    cues = [cue for kind_cues in CUE_WORDS.values() for cue in kind_cues]
    lengths = np.array(list(map(len, cues)))
    codes = np.frombuffer("".join(cues).encode("utf-32-le"), np.uint32)
    return _hash_stems(codes, arrays.sizes_to_offsets(lengths)[:-1], lengths)


def _cue_label(word_hashes: np.ndarray) -> np.ndarray:
    """Map cue word hashes to their entity label, and all other hashes to ``OUTSIDE_LABEL``."""
    labels = np.full(len(word_hashes), OUTSIDE_LABEL)
    for kind, cues in CUE_WORDS.items():
        cue_hashes = arrays.hash_strings(
            pa.array([cue.encode("utf-32-le") for cue in cues])
        )
        labels[np.isin(word_hashes, cue_hashes)] = 1 + PII_KINDS.index(kind)
    return labels
