"""Helpers for small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = (
    "key",
    "copy",
    "copies",
    "number",
    "spans",
    "digest",
    "block",
    "size",
    "score",
    "prediction",
    "row",
    "a.b",
)

SYLLABLES = {
    "xa": ("ka", "ti", "mo", "ru", "sa", "ne", "po", "li"),
    "xb": ("sch", "ür", "ein", "pf", "ach", "ö", "ung", "tz"),
    "xc": ("жи", "ло", "ста", "ни", "ко", "ве", "ры", "ду"),
}


def generate_words(rng: random.Random, n_words: int, language: str = "xa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "xa") -> str:
    return " ".join(generate_words(rng, n_words, language))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def shingles(text: str | None, width: int = 5) -> list[tuple[bytes, ...]]:
    words = (text or "").lower().encode().split()
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    ]


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
