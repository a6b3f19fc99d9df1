"""Identity of molecule graphs: one key per graph, whatever the order of its atoms."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _ranks(keys: list) -> list[int]:
    place = {key: i for i, key in enumerate(sorted(set(keys)))}
    return [place[key] for key in keys]


def _refined(colours: list[int], neighbours: list[list[tuple[int, float]]]) -> list[int]:
    """Tell atoms of one colour apart by the colours around them, until nothing changes."""
    while True:
        around = [tuple(sorted((colours[w], order) for w, order in near)) for near in neighbours]
        finer = _ranks(list(zip(colours, around)))
        if max(finer, default=0) == max(colours, default=0):
            return finer
        colours = finer


def _reached(start: list[int], symmetries: list[list[int]]) -> set[int]:
    """Atoms that the symmetries can bring a starting atom to."""
    found, new = set(start), list(start)
    while new:
        v = new.pop()
        for image in symmetries:
            if image[v] not in found:
                found.add(image[v])
                new.append(image[v])
    return found


def canonical_form(labels: Sequence[tuple], bonds: Sequence[tuple[int, int, float]]) -> tuple:
    """Labels and bonds of a graph in an order that depends on nothing but the graph.

    Two graphs have equal forms exactly if they are isomorphic with equal labels and bond orders.
    Atoms that refinement leaves alike are singled out in turn, and of all numberings reached this
    way the one with the least form counts. Symmetries found between numberings save the branches
    that they map onto one another.
    """
    neighbours: list[list[tuple[int, float]]] = [[] for _ in labels]
    for a, b, order in bonds:
        neighbours[a].append((b, order))
        neighbours[b].append((a, order))

    def branch(colours: list[int]) -> tuple[list[int], list[int], list[int]]:
        colours = _refined(colours, neighbours)
        alike = min((c for c, n in Counter(colours).items() if n > 1), default=None)
        return colours, [v for v, c in enumerate(colours) if c == alike], []

    path: list[int] = []  # atoms singled out so far; branches[i] chooses path[i]
    branches = [branch(_ranks(list(labels)))]
    known: list[tuple[tuple, list[int], list[int]]] = []  # form, numbering and path: the first found and the least
    symmetries: list[list[int]] = []
    while branches:
        colours, choices, tried = branches[-1]
        if choices:
            done = _reached(tried, [s for s in symmetries if all(s[v] == v for v in path)])
            atom = next((v for v in choices if v not in done), None)
            if atom is None:
                branches.pop()
                del path[-1:]
                continue
            tried.append(atom)
            path.append(atom)
            branches.append(branch([2 * c - (v == atom) for v, c in enumerate(colours)]))
            continue
        numbering = sorted(range(len(colours)), key=colours.__getitem__)
        edges = sorted((min(colours[a], colours[b]), max(colours[a], colours[b]), order) for a, b, order in bonds)
        form = tuple(labels[v] for v in numbering), tuple(edges)
        back = len(path) - 1
        same = next((k for k in known if k[0] == form), None)
        if same:
            image = dict(zip(same[1], numbering))
            symmetries.append([image[v] for v in range(len(colours))])
            back = next(i for i, (a, b) in enumerate(zip(same[2], path)) if a != b)
        elif not known:
            known = [(form, numbering, path.copy())] * 2
        elif form < known[1][0]:
            known[1] = form, numbering, path.copy()
        del branches[back + 1:], path[max(back, 0):]
    return known[1][0]


@F.pandas_udf(StringType())
def _graph_key(atoms: pd.Series, bonds: pd.Series) -> pd.Series:
    keys = []
    for nodes, edges in zip(atoms, bonds):
        place = {node["atom_idx"]: i for i, node in enumerate(nodes)}
        labels = [(node["element"], bool(node["aromatic"]), int(node["charge"])) for node in nodes]
        links = [(place[e["src"]], place[e["dst"]], float(e["bond_order"])) for e in (edges if edges is not None else [])]
        keys.append(hashlib.sha256(repr(canonical_form(labels, links)).encode()).hexdigest())
    return pd.Series(keys, dtype=object)


def graph_keys(atoms: DataFrame, bonds: DataFrame, mol: str) -> DataFrame:
    """(mol, graph_key): keys are equal exactly for isomorphic graphs with equal element, aromatic flag, charge and bond orders."""
    nodes = atoms.groupBy(mol).agg(F.collect_list(F.struct("atom_idx", "element", "aromatic", "charge")).alias("_atoms"))
    edges = bonds.groupBy(mol).agg(F.collect_list(F.struct("src", "dst", "bond_order")).alias("_bonds"))
    return nodes.join(edges, mol, "left").select(mol, _graph_key("_atoms", "_bonds").alias("graph_key"))
