"""Synthetic text generation and reference graph algorithms for the tests."""

import hashlib
import random
from collections.abc import Iterable

import pyarrow.parquet as pq

_SYLLABLES = "ba be do fi gu ha jo ke lu mi na po ra se ti vo wa zu".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate reproducible text made of random pseudo-words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
