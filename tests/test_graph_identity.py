"""Graph identity against relabelled copies, look-alikes that refinement cannot tell apart, and brute force."""

import itertools
import random
import time

from retort.operators.graph_identity import canonical_form, graph_keys
from retort.operators.molecules import parse_smiles


def ring(*atoms):
    return [(a, b, 1.0) for a, b in zip(atoms, atoms[1:] + atoms[:1])]


def shuffled(labels, bonds, seed):
    order = list(range(len(labels)))
    random.Random(seed).shuffle(order)
    moved = [(order[b], order[a], o) for a, b, o in bonds]
    return [label for _, label in sorted(zip(order, labels))], random.Random(seed).sample(moved, len(moved))


CUBE = [(a, a ^ bit, 1.0) for a in range(8) for bit in (1, 2, 4) if a < a ^ bit]


def test_atom_order_never_matters():
    graphs = [
        ([("C",)] * 8, CUBE),
        ([("C",)] * 12, ring(*range(6)) + ring(*range(6, 12)) + [(0, 6, 1.0)]),
        ([("C",), ("N",), ("C",), ("C",), ("C",)], [(0, i, 1.0 + (i == 2)) for i in range(1, 5)]),
        ([("O",)] * 9, []),
        ([], []),
    ]
    for labels, bonds in graphs:
        assert len({canonical_form(*shuffled(labels, bonds, seed)) for seed in range(20)}) == 1


def test_all_small_graphs_equal_brute_force():
    pairs = list(itertools.combinations(range(5), 2))
    forms, classes = {}, {}
    for chosen in range(1 << len(pairs)):
        bonds = [(a, b, 1.0) for i, (a, b) in enumerate(pairs) if chosen >> i & 1]
        least = min(tuple(sorted(tuple(sorted((p[a], p[b]))) for a, b, _ in bonds)) for p in itertools.permutations(range(5)))
        form = canonical_form([("C",)] * 5, bonds)
        assert forms.setdefault(form, least) == least and classes.setdefault(least, form) == form
    assert len(forms) == 34  # graphs on five nodes


def test_highly_symmetric_graphs_stay_fast():
    start = time.monotonic()
    chain = [edge for i in range(12) for edge in ring(*range(6 * i, 6 * i + 6))] + [(6 * i + 3, 6 * i + 6, 1.0) for i in range(11)]
    canonical_form([("C",)] * 72, chain)  # twelve rings in a row, each of which can be flipped
    canonical_form([("C",)] * 41, [(0, i, 1.0) for i in range(1, 41)])  # forty equal branches
    assert time.monotonic() - start < 20


def test_look_alikes_have_different_keys(spark):
    smiles = {
        "decalin": ["C1CCC2CCCCC2C1", "C12CCCCC1CCCC2"],
        "bicyclopentyl": ["C1CCCC1C1CCCC1", "C1CC(CC1)C2CCCC2"],
        "cyclohexane": ["C1CCCCC1"],
        "two cyclopropanes": ["C1CC1.C1CC1"],
        "charged": ["C[NH3+]"],
        "neutral": ["CN", "NC"],
    }
    rows = [(f"{name} {i}", text) for name, texts in smiles.items() for i, text in enumerate(texts)]
    _, _, atoms, bonds = parse_smiles(spark.createDataFrame(rows, "name string, smiles string"), "name")
    keys = {}
    for row in graph_keys(atoms, bonds, "name").collect():
        keys.setdefault(row["name"].rsplit(" ", 1)[0], set()).add(row.graph_key)
    assert all(len(found) == 1 for found in keys.values())
    assert len(set.union(*keys.values())) == len(smiles)
