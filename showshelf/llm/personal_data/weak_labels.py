"""Weakly supervised training examples for unannotated corpora.

Regex matches are used directly as labels. All other labels come from inserting synthetic entities
into corpus texts: once after a cue word, and again without one, where only a skip edge can
distinguish them from synthetic decoys inserted the same way. Existing cue words are removed first,
because the entities after them are unlabelled and would act as false negatives. Some names are
lowercased, and one cue is placed before ordinary words so the model does not learn to tag
everything that follows a cue.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterator

from showshelf.llm.personal_data.patterns import CUE_WORDS, Span

# Separators between a cue word and its entity.
_CONNECTORS = {
    "card": (" ", ": ", " number "),
    "phone": (" ", ": ", ". "),
    "name": (" ", ": ", ". ", " is "),
    "secret": ("=", ": ", ' = "', " "),
}

_NUMBER_FORMATS = {
    "phone": ("###-####", "###-###-####", "##########"),
    "card": ("################", "####-####-####-####"),
}

_ENTITIES_PER_TEXT = 3
_LOWERCASE_NAME_RATE = 0.35
_CUES = [(kind, cue) for kind, cues in CUE_WORDS.items() for cue in cues]
_CUE_PATTERN = re.compile(rf"\b({'|'.join(cue for _, cue in _CUES)})\b", re.IGNORECASE)

# (text, entity kind) segments; the kind is None for non-entity text.
_Phrase = list[tuple[str, str | None]]


def plant_entities(text: str) -> tuple[str, list[Span]]:
    """Insert synthetic entities and decoys between words; return the new text and entity spans."""
    rng = random.Random(text)
    text = _CUE_PATTERN.sub("", text)
    boundaries = [0, *(match.end() for match in re.finditer("(?<=[^0-9)])[ \n]", text))]
    phrases = [
        phrase
        for _ in range(_ENTITIES_PER_TEXT)
        for phrase in _generate_entity_phrases(rng)
    ]
    phrases += _generate_negative_cues(text, rng)
    rng.shuffle(phrases)
    augmented, spans, cursor = "", [], 0
    for boundary, phrase in zip(
        sorted(rng.choices(boundaries, k=len(phrases))), phrases
    ):
        augmented = augmented + text[cursor:boundary]
        cursor = boundary
        for segment, kind in phrase:
            if kind:
                spans.append(Span(kind, len(augmented), len(augmented) + len(segment)))
            augmented += segment
        augmented += rng.choice([" ", " ", ", ", ". "])
    return augmented + text[cursor:], spans


def _generate_entity_phrases(rng: random.Random) -> Iterator[_Phrase]:
    """Yield a cued entity, its uncued repeats, and about as many decoys of the same format."""
    kind, cue = _random_cue(rng)

    def maybe_lowercase(value: str) -> str:
        return (
            value.lower()
            if kind == "name" and rng.random() < _LOWERCASE_NAME_RATE
            else value
        )

    entity = _random_value(kind, rng)
    decoy = _random_value(kind, rng)
    first_name = (
        f"{_random_value(kind, rng)} " if kind == "name" and rng.random() < 0.5 else ""
    )
    yield [
        (cue, None),
        (maybe_lowercase(first_name + entity), kind),
        ('"' * cue.count('"'), None),
    ]
    for _ in range(rng.choice([0, 1, 1, 2])):
        is_inflected = kind == "name" and len(entity) > 4 and rng.random() < 0.3
        yield [(maybe_lowercase(entity + "s" * is_inflected), kind)]
    for _ in range(rng.choice([1, 1, 2])):
        yield [(maybe_lowercase(decoy), None)]


def _generate_negative_cues(text: str, rng: random.Random) -> Iterator[_Phrase]:
    """Yield a negative example: a cue followed by lowercase words that repeat in the text, if any."""
    word_counts = Counter(
        word for word in text.split() if word.isalpha() and word == word.lower()
    )
    if repeated_words := [word for word, count in word_counts.items() if count > 1]:
        _, cue = _random_cue(rng)
        yield [
            (
                cue + " ".join(rng.choices(repeated_words, k=2)) + '"' * cue.count('"'),
                None,
            )
        ]


def _random_cue(rng: random.Random) -> tuple[str, str]:
    """Return a random entity kind and a matching cue word with its connector appended."""
    kind, cue = rng.choice(_CUES)
    return kind, rng.choice([cue, cue.capitalize()]) + rng.choice(_CONNECTORS[kind])


def _random_value(kind: str, rng: random.Random) -> str:
    if kind == "name":
        syllable_range = range(rng.randint(2, 4))
        syllables = (
            rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou")
            for _ in syllable_range
        )
        return "".join(syllables)[rng.randint(0, 1) :].capitalize()
    if kind == "secret":
        lowercase = string.ascii_lowercase
        alphabet = string.digits + rng.choice(
            [lowercase[:6], lowercase, string.ascii_letters]
        )
        characters = rng.choices(alphabet, k=rng.randint(6, 40))
        return "".join(characters) + rng.choice(string.digits)
    return re.sub(
        "#", lambda _: str(rng.randrange(10)), rng.choice(_NUMBER_FORMATS[kind])
    )
