"""Synthetic test documents: text in artificial languages and edge-case rows."""

from random import Random

import numpy as np

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "north": ["sk", "jor", "ø", "vik", "en", "hal", "dr", "um"],
    "south": ["ma", "ña", "lo", "ci", "en", "ro", "que", "ía"],
    "east": ["ша", "ко", "ви", "ля", "ор", "ны"],
}

# Text fragments on which tokenizers and word splitters tend to disagree.
TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
    ),
    *("a", "B", "the", "aaa", "é", "É", "ß", "я", "日本", "\U0001f600", "́", "1", "½"),
    *("'s", "'", ".", ",", "!", "#", "|", "...", "<|endoftext|>", "<s>", "▁"),
]


def generate_prose(rng: Random, word_count: int, language: str = "north") -> str:
    """Generate sentences of random words built from the syllables of ``language``."""
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(word_count)
    )
    return "".join("".join(word) + rng.choice(separators) for word in words).strip()


def generate_fuzz_texts(count: int) -> list[str]:
    rng = Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return normal and duplicate rows, null and duplicate ids, and null, empty and long texts."""
    rng = Random(0)
    duplicate_row = (7, generate_prose(rng, 80))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, generate_prose(rng, 40_000)),
        (5, "x" * 20_000),
        (None, generate_prose(rng, 60)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (7, generate_prose(rng, 70)),
        (-8, "one"),
        *enumerate(generate_fuzz_texts(150), 100),
        *enumerate(
            (generate_prose(rng, rng.randint(5, 400), "south") for _ in range(30)), 300
        ),
    ]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
