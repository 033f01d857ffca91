"""Synthetic text generators and a reference connected components implementation for tests."""

import random
from collections.abc import Hashable, Iterable

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly".split(),
    "de": "sch ung ein ich ü ä ß keit ge ver tz pf".split(),
    "ru": "ко на ст пр ов ен ия ть ло ра ще бы".split(),
}


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_lines: int = 4, language: str = "en") -> str:
    return "\n".join(
        " ".join(words(rng, rng.randint(8, 20), language)).capitalize() + "."
        for _ in range(num_lines)
    )


def generate_low_quality_text(rng: random.Random) -> str:
    tokens = words(rng, rng.randint(20, 60))
    return rng.choice(
        [
            "!! ".join(tokens).upper(),
            "### ".join(tokens),
            " ".join(tokens[:1] * len(tokens)),
        ]
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with random substitutions, insertions and deletions."""
    result = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[], words(rng, 1), [result[index], *words(rng, 1)]]
        )
    return result


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
