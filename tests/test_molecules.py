"""SMILES and structure-record parsing on small hand-written inputs."""

from pyspark.sql import functions as F

from retort.operators import molecules as mol


def parse(spark, smiles):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(smiles)], "id long, smiles string")
    return mol.parse_smiles(df, "id", "smiles")


def bonds_of(bonds, i):
    return sorted((r["src"], r["dst"], r["bond_order"]) for r in bonds.where(F.col("id") == i).collect())


def test_bonds_of_worked_examples(spark):
    _, _, _, bonds = parse(spark, ["CC(=O)O", "C1CC1", "C(C)(C)C", "c1ccccc1", "CC.O"])
    assert bonds_of(bonds, 0) == [(0, 1, 1.0), (1, 2, 2.0), (1, 3, 1.0)]
    assert bonds_of(bonds, 1) == [(0, 1, 1.0), (0, 2, 1.0), (1, 2, 1.0)]
    assert bonds_of(bonds, 2) == [(0, 1, 1.0), (0, 2, 1.0), (0, 3, 1.0)]
    assert bonds_of(bonds, 3) == [(0, 1, 1.5), (0, 5, 1.5), (1, 2, 1.5), (2, 3, 1.5), (3, 4, 1.5), (4, 5, 1.5)]
    assert bonds_of(bonds, 4) == [(0, 1, 1.0)]


def test_bracket_atoms(spark):
    _, _, atoms, _ = parse(spark, ["C[NH3+]", "[O-]c1cc[nH]c1", "[S+2]"])
    rows = {(r["id"], r["atom_idx"]): r for r in atoms.collect()}
    assert rows[(0, 1)]["charge"] == 1 and rows[(0, 1)]["h_count"] == 3 and rows[(0, 1)]["element"] == "N"
    assert rows[(0, 0)]["h_count"] is None
    assert rows[(1, 0)]["charge"] == -1
    assert rows[(1, 4)]["aromatic"] and rows[(1, 4)]["h_count"] == 1 and rows[(1, 4)]["element"] == "N"
    assert rows[(2, 0)]["charge"] == 2


def test_invalid_rows_are_rejected_with_reason(spark):
    # made-up broken structures for the test
    df = spark.createDataFrame(
        [(0, None), (1, "  "), (2, "C(C"), (3, "C1CC"), (4, "C[Xx]"), (5, " CCO\r\n"), (6, "CC)C(")],
        "id long, smiles string",
    )
    valid, rejected, _, _ = mol.parse_smiles(df, "id", "smiles")
    reasons = {r["id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {0: "null", 1: "empty", 2: "unbalanced_branch", 3: "unclosed_ring", 4: "unknown_bracket_atom", 6: "unbalanced_branch"}
    assert [r["smiles_trim"] for r in valid.collect()] == ["CCO"]


def test_fingerprints_ignore_atom_order(spark):
    _, _, atoms, bonds = parse(spark, ["OCC", "CCO", "Oc1ccccc1", "c1ccccc1O"])
    circ = {r["id"]: r["bits"] for r in mol.circular_fingerprint(atoms, bonds, "id").collect()}
    path = {r["id"]: r["bits"] for r in mol.path_fingerprint(atoms, bonds, "id").collect()}
    assert circ[0] == circ[1] and circ[2] == circ[3]
    assert path[0] == path[1] and path[2] == path[3]
    r0 = {r["id"]: r["bits"] for r in mol.circular_fingerprint(atoms, bonds, "id", radius=0).collect()}
    assert set(r0[2]) <= set(circ[2])


def test_descriptors(spark):
    _, _, atoms, bonds = parse(spark, ["c1ccccc1O", "CC.O"])
    d = {r["id"]: r for r in mol.descriptors(atoms, bonds, "id").collect()}
    assert d[0]["n_heavy"] == 7 and d[0]["n_rings"] == 1 and d[0]["n_aromatic"] == 6 and d[0]["n_hetero"] == 1
    assert d[1]["n_bonds"] == 1 and d[1]["n_rings"] == 0
    assert abs(d[1]["chi0"] - 2.0) < 1e-12 and abs(d[1]["chi1"] - 1.0) < 1e-12


def test_descriptors_without_heavy_atoms_and_with_bare_ions(spark):
    _, _, atoms, bonds = parse(spark, ["[H][H]", "[H+].[Cl-]"])
    d = {r["id"]: r for r in mol.descriptors(atoms, bonds, "id").collect()}
    assert (d[0]["n_heavy"], d[0]["n_bonds"], d[0]["n_rings"], d[0]["total_charge"], d[0]["chi0"]) == (0, 0, 0, 0, 0.0)
    assert (d[1]["n_heavy"], d[1]["n_halogen"], d[1]["n_rings"], d[1]["total_charge"]) == (1, 1, 0, 0)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _parsed(spark):
    return mol.parse_smiles(spark.createDataFrame([(1, "CC(=O)c1ccccc1"), (2, "[NH4+].[Cl-]")], "id long, smiles string"), "id")[2:]


def test_bonds_are_found_without_broadcasting_atoms(spark):
    assert "Broadcast" not in _plan(_parsed(spark)[1])


def test_descriptors_broadcast_no_atoms(spark):
    assert "Broadcast" not in _plan(mol.descriptors(*_parsed(spark), "id"))


def test_circular_fingerprints_broadcast_no_atoms(spark):
    assert "Broadcast" not in _plan(mol.circular_fingerprint(*_parsed(spark), "id"))


def test_path_fingerprints_broadcast_no_paths(spark):
    assert "Broadcast" not in _plan(mol.path_fingerprint(*_parsed(spark), "id"))


def test_path_labels_need_no_join(spark):
    labels = mol.path_labels(*_parsed(spark), "id", max_len=3)
    assert "Join" not in _plan(labels)
    assert {r.label for r in labels.where("id = 1").collect()} >= {"C|2.0|O", "C|1.0|C|2.0|O", "C|1.5|C|1.5|C|1.5|C"}
