"""Molecule strings and graphs as Spark tables.

SMILES text is tokenised with one regular expression into an array column; all
validation is array logic in the JVM. Atoms and bonds come from exploding the
tokens and windows per molecule (a molecule is a bounded group). Descriptors and
fingerprints are windows and aggregates over the atom and bond tables of a whole
library, partitioned by molecule id. These tables are many times larger than the texts
they come from, from which Spark guesses their size: a join could broadcast them whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Element symbols H (Z = 1) to Og (Z = 118), in atomic-number order.
ELEMENT_SYMBOLS = [
    "H", "He", "Li", "Be", "B", "C", "N", "O", "F", "Ne", "Na", "Mg", "Al", "Si", "P", "S", "Cl", "Ar",
    "K", "Ca", "Sc", "Ti", "V", "Cr", "Mn", "Fe", "Co", "Ni", "Cu", "Zn", "Ga", "Ge", "As", "Se", "Br", "Kr",
    "Rb", "Sr", "Y", "Zr", "Nb", "Mo", "Tc", "Ru", "Rh", "Pd", "Ag", "Cd", "In", "Sn", "Sb", "Te", "I", "Xe",
    "Cs", "Ba", "La", "Ce", "Pr", "Nd", "Pm", "Sm", "Eu", "Gd", "Tb", "Dy", "Ho", "Er", "Tm", "Yb", "Lu",
    "Hf", "Ta", "W", "Re", "Os", "Ir", "Pt", "Au", "Hg", "Tl", "Pb", "Bi", "Po", "At", "Rn",
    "Fr", "Ra", "Ac", "Th", "Pa", "U", "Np", "Pu", "Am", "Cm", "Bk", "Cf", "Es", "Fm", "Md", "No", "Lr",
    "Rf", "Db", "Sg", "Bh", "Hs", "Mt", "Ds", "Rg", "Cn", "Nh", "Fl", "Mc", "Lv", "Ts", "Og",
]
# Aromatic (lower-case) symbols allowed inside brackets.
AROMATIC_BRACKET = ["b", "c", "n", "o", "p", "s", "se", "as", "te"]
HALOGENS = ["F", "Cl", "Br", "I"]

# One SMILES token: bracket atom, organic-subset atom (two-letter first), aromatic atom,
# wildcard, ring label (%nn or one digit), bond symbol, dot or branch parenthesis.
TOKEN = r"\[[^\[\]]*\]|Br|Cl|[BCNOPSFI]|[bcnops]|\*|%[0-9]{2}|[0-9]|[=#\-:/\\$.()]"
BRACKET = r"^\[([0-9]*)([A-Z][a-z]?|[a-z][a-z]?|\*)(@*)(H[0-9]*)?([+-]+[0-9]*)?(:[0-9]+)?\]$"
BOND_SYMBOLS = ["-", "=", "#", ":", "/", "\\", "$"]

_MOLECULES_AT_ONCE = 500  # molecules whose path labels are held in Python together

_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trim_structure(c: Column) -> Column:
    """Leading and trailing spaces, tabs, CR and LF removed."""
    return F.regexp_replace(c, _WS, "")


def tokens(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit(TOKEN), 0)


def _bracket_ok(tok: Column) -> Column:
    sym = F.regexp_extract(tok, BRACKET, 2)
    known = F.array(*[F.lit(s) for s in ELEMENT_SYMBOLS + AROMATIC_BRACKET + ["*"]])
    return F.rlike(tok, F.lit(BRACKET)) & F.array_contains(known, sym)


def validate_smiles(df: DataFrame, smiles: str = "smiles") -> DataFrame:
    """Add `smiles_trim`, `tokens` and `reason` (null when the structure is readable)."""
    t = trim_structure(F.col(smiles))
    out = df.withColumn("smiles_trim", t).withColumn("tokens", tokens(F.col("smiles_trim")))
    toks = F.col("tokens")
    covered = F.aggregate(toks, F.lit(0), lambda acc, x: acc + F.length(x)) == F.length("smiles_trim")
    depth = F.aggregate(
        toks,
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
        lambda acc, x: F.struct(
            (acc["d"] + F.when(x == "(", 1).when(x == ")", -1).otherwise(0)).alias("d"),
            F.least(acc["m"], acc["d"] + F.when(x == "(", 1).when(x == ")", -1).otherwise(0)).alias("m"),
        ),
    )
    balanced = (depth["d"] == 0) & (depth["m"] >= 0)
    labels = F.filter(toks, lambda x: F.rlike(x, F.lit(r"^(%[0-9]{2}|[0-9])$")))
    rings_ok = F.forall(F.array_distinct(labels), lambda l: F.size(F.filter(labels, lambda x: x == l)) % 2 == 0)
    brackets_ok = F.forall(F.filter(toks, lambda x: F.startswith(x, F.lit("["))), _bracket_ok)
    has_atom = F.exists(toks, lambda x: F.rlike(x, F.lit(r"^(\[.*\]|Br|Cl|[BCNOPSFIbcnops*])$")))
    reason = (
        F.when(F.col(smiles).isNull(), "null")
        .when(F.length("smiles_trim") == 0, "empty")
        .when(~covered, "unknown_token")
        .when(~balanced, "unbalanced_branch")
        .when(~rings_ok, "unclosed_ring")
        .when(~brackets_ok, "unknown_bracket_atom")
        .when(~has_atom, "no_atom")
    )
    return out.withColumn("reason", reason)


def _is_atom(tok: Column) -> Column:
    return F.rlike(tok, F.lit(r"^(\[.*\]|Br|Cl|[BCNOPSFIbcnops*])$"))


def token_table(valid: DataFrame, mol: str) -> DataFrame:
    """(mol, t, tok) with branch depth, atom index, and context of every token."""
    exploded = valid.select(F.col(mol), F.posexplode("tokens").alias("t", "tok"))
    w = Window.partitionBy(mol).orderBy("t")
    step = F.when(F.col("tok") == "(", 1).when(F.col("tok") == ")", -1).otherwise(0)
    after = F.sum(step).over(w.rowsBetween(Window.unboundedPreceding, 0))
    is_atom = _is_atom(F.col("tok"))
    tt = exploded.withColumn("_after", after).withColumn("is_atom", is_atom)
    # '(' and ')' sit at the depth outside the branch they open or close
    depth = F.when(F.col("tok") == "(", F.col("_after") - 1).otherwise(F.col("_after"))
    tt = tt.withColumn("depth", depth)
    tt = tt.withColumn("atom_idx", (F.sum(F.col("is_atom").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("int"))
    tt = tt.withColumn("prev1", F.lag("tok", 1).over(w)).withColumn("prev2", F.lag("tok", 2).over(w))
    return tt.drop("_after")


def _symbol(tok: Column) -> Column:
    return F.when(F.startswith(tok, F.lit("[")), F.regexp_extract(tok, BRACKET, 2)).otherwise(tok)


def _is_aromatic(sym: Column) -> Column:
    return (sym != "*") & (F.lower(sym) == sym)


def atoms_from_tokens(tt: DataFrame, mol: str) -> DataFrame:
    """Atom rows: element, aromatic, charge, h_count (null outside brackets)."""
    a = tt.where("is_atom")
    tok = F.col("tok")
    bracket = F.startswith(tok, F.lit("["))
    sym = _symbol(tok)
    element = F.when(sym == "*", "*").otherwise(F.concat(F.upper(F.substring(sym, 1, 1)), F.substring(sym, 2, 1)))
    hpart = F.regexp_extract(tok, BRACKET, 4)
    h_count = F.when(bracket, F.when(hpart == "", 0).when(hpart == "H", 1).otherwise(F.substring(hpart, 2, 3).cast("int")))
    cpart = F.regexp_extract(tok, BRACKET, 5)
    sign = F.when(F.startswith(cpart, F.lit("-")), -1).otherwise(1)
    digits = F.regexp_extract(cpart, r"([0-9]+)$", 1)
    mag = F.when(digits != "", digits.cast("int")).otherwise(F.length(cpart))
    charge = F.when(bracket & (cpart != ""), sign * mag).otherwise(0)
    return a.select(mol, "atom_idx", element.alias("element"), _is_aromatic(sym).alias("aromatic"), charge.cast("int").alias("charge"), h_count.cast("int").alias("h_count"))


def _order(sym: Column, both_aromatic: Column) -> Column:
    return (
        F.when(sym == "=", 2.0)
        .when(sym == "#", 3.0)
        .when(sym == "$", 4.0)
        .when(sym == ":", 1.5)
        .when(sym.isin("-", "/", "\\"), 1.0)
        .when(both_aromatic, 1.5)
        .otherwise(1.0)
    )


def bonds_from_tokens(tt: DataFrame, mol: str) -> DataFrame:
    """Chain, branch and ring-closure bonds: (mol, src, dst, bond_order), src < dst.

    Windows over a molecule's tokens lead every atom and ring label to the atom it is bonded to,
    so the tokens are moved once, by molecule, and never joined.
    """
    in_order = Window.partitionBy(mol).orderBy("t")
    at_depth = Window.partitionBy(mol, "depth").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    same_label = Window.partitionBy(mol, "tok").orderBy("t")
    atom = F.when(F.col("is_atom"), F.struct("atom_idx", _is_aromatic(_symbol(F.col("tok"))).alias("aromatic")))
    tt = tt.withColumn("_atom", atom)
    tt = tt.withColumn("_last_same", F.last("_atom", ignorenulls=True).over(at_depth))
    # the atom before '(' at the outer depth is the branch's anchor
    tt = tt.withColumn("_anchor", F.when(F.col("tok") == "(", F.col("_last_same")))
    tt = tt.withColumn("_branch_anchor", F.last("_anchor", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    tt = tt.withColumn("_current", F.max("_atom").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    tt = tt.withColumn("_sym", F.when(F.col("prev1").isin(*BOND_SYMBOLS), F.col("prev1")))
    opener = (F.col("prev1") == "(") | (F.col("prev1").isin(*BOND_SYMBOLS) & (F.col("prev2") == "("))
    after_dot = (F.col("prev1") == ".") | (F.col("prev1").isin(*BOND_SYMBOLS) & (F.col("prev2") == "."))
    parent = F.when(after_dot, F.lit(None)).when(opener, F.col("_branch_anchor")).otherwise(F.col("_last_same"))
    # ring closures: a label attaches to the last atom before it; equal labels pair in order
    closes = F.rlike(F.col("tok"), F.lit(r"^(%[0-9]{2}|[0-9])$")) & (F.row_number().over(same_label) % 2 == 0)
    opened = F.lag(F.struct("_current", "_sym"), 1).over(same_label)
    tt = tt.withColumn("_closes", closes).withColumn("_opened", opened)
    bonds = tt.where(F.col("is_atom") | F.col("_closes")).select(
        mol,
        F.col("_current").alias("_a"),
        F.when(F.col("is_atom"), parent).otherwise(F.col("_opened._current")).alias("_p"),
        F.when(F.col("is_atom"), F.col("_sym")).otherwise(F.greatest("_sym", "_opened._sym")).alias("_sym"),
    ).where(F.col(mol).isNotNull() & F.col("_a").isNotNull() & F.col("_p").isNotNull())
    order = _order(F.coalesce(F.col("_sym"), F.lit("")), F.col("_a.aromatic") & F.col("_p.aromatic"))
    return bonds.select(
        mol, F.least("_a.atom_idx", "_p.atom_idx").alias("src"), F.greatest("_a.atom_idx", "_p.atom_idx").alias("dst"), order.alias("bond_order")
    )


def parse_smiles(df: DataFrame, mol: str, smiles: str = "smiles"):
    """(valid rows with smiles_trim, rejected rows with reason, atoms, bonds)."""
    checked = validate_smiles(df, smiles)
    valid = checked.where(F.col("reason").isNull())
    rejected = checked.where(F.col("reason").isNotNull()).select(mol, "reason")
    tt = token_table(valid.select(mol, "tokens"), mol)
    atoms = atoms_from_tokens(tt, mol)
    bonds = bonds_from_tokens(tt, mol)
    return valid, rejected, atoms, bonds


# ---------------------------------------------------------------- descriptors

@F.pandas_udf(IntegerType())
def _joined(src: pd.Series, dst: pd.Series) -> pd.Series:
    """How many of a molecule's bonds join two parts, when they are added one after the other."""
    counts = []
    for ends in zip(src, dst):
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        joined = 0
        for a, b in zip(*(e.tolist() for e in ends)):
            a, b = find(a), find(b)
            if a != b:
                parent[a] = b
                joined += 1
        counts.append(joined)
    return pd.Series(counts, dtype="int32")


def descriptors(atoms: DataFrame, bonds: DataFrame, mol: str) -> DataFrame:
    """Counts, ring number and connectivity indices per molecule over heavy atoms.

    Heavy atoms exclude H and *; degree counts bonded heavy atoms; chi0 and chi1 are
    the zero- and first-order connectivity indices. The charge is that of all atoms but *.
    A molecule without heavy atoms has zeros.

    Atoms and the two ends of every bond are rows of one table that is moved once, by molecule;
    what an end needs to know of its atom, or of the bond's other end, comes from windows.
    """
    el = F.col("element")
    is_heavy = ~el.isin("H", "*")
    is_atom = F.col("_bond").isNull()
    at_atom, at_bond = Window.partitionBy(mol, "atom_idx"), Window.partitionBy(mol, "_bond")
    ends = bonds.select(mol, "src", "dst").withColumn("_bond", F.monotonically_increasing_id())
    ends = ends.select(mol, "_bond", F.explode(F.array("src", "dst")).alias("atom_idx"))
    rows = atoms.select(mol, "atom_idx", "element", "aromatic", "charge").unionByName(ends, allowMissingColumns=True)
    rows = rows.withColumn("_heavy", F.coalesce(F.max(is_heavy).over(at_atom), F.lit(False)))
    rows = rows.withColumn("_linked", ~is_atom & F.min("_heavy").over(at_bond))  # a bond between heavy atoms
    rows = rows.withColumn("_deg", F.count_if("_linked").over(at_atom)).where(is_atom | F.col("_linked"))
    parts = rows.groupBy(mol, "_bond").agg(  # one row per bond, and one for all atoms
        F.count_if(is_atom).alias("n_atoms"),
        F.count_if(is_heavy).alias("n_heavy"),
        F.count_if(is_heavy & (el != "C")).alias("n_hetero"),
        F.count_if(el.isin("N", "O")).alias("n_n_o"),
        F.count_if(el.isin(*HALOGENS)).alias("n_halogen"),
        F.count_if(is_heavy & F.col("aromatic")).alias("n_aromatic"),
        F.sum(F.when(el != "*", F.col("charge"))).alias("total_charge"),
        F.size(F.collect_set(F.when(is_heavy, F.col("atom_idx")))).alias("n_places"),
        F.sum(F.when(is_atom & (F.col("_deg") > 0), 1 / F.sqrt("_deg"))).alias("chi0"),
        (1 / F.sqrt(F.nullif(F.min("_deg") * F.max("_deg"), F.lit(0)))).alias("chi1"),
        F.min("atom_idx").alias("src"),
        F.max("atom_idx").alias("dst"),
    )
    counts = ["n_heavy", "n_hetero", "n_n_o", "n_halogen", "n_aromatic", "total_charge"]
    of_bond = lambda c: F.when(~is_atom, F.col(c))
    sums = parts.groupBy(mol).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("int").alias(c) for c in [*counts, "n_atoms", "n_places"]],
        F.count("_bond").cast("int").alias("n_bonds"),
        F.coalesce(F.sum("chi0"), F.lit(0.0)).alias("chi0"),
        F.coalesce(F.sum(of_bond("chi1")), F.lit(0.0)).alias("chi1"),
        F.collect_list(of_bond("src")).alias("_src"),
        F.collect_list(of_bond("dst")).alias("_dst"),
    ).where("n_atoms > 0")
    n_rings = F.col("n_bonds") - F.col("n_heavy") + F.col("n_places") - _joined("_src", "_dst")
    return sums.select(mol, *counts, "n_bonds", n_rings.cast("int").alias("n_rings"), "chi0", "chi1")


# ---------------------------------------------------------------- fingerprints

def circular_ids(atoms: DataFrame, bonds: DataFrame, mol: str, radius: int = 2) -> DataFrame:
    """(mol, atom_idx, r, ident) for r = 0..radius; ident at r combines the r-1 identifiers of
    the atom and its neighbours with bond orders, independent of neighbour order.

    Atoms and directed bonds are rows of one table, moved once, by molecule. A bond reads the
    identifier of the atom it comes from (`atom_idx`) and hands it to the one it leads to (`_to`).
    """
    ways = F.explode(F.array(F.struct(F.col("src").alias("atom_idx"), F.col("dst").alias("_to")), F.struct(F.col("dst").alias("atom_idx"), F.col("src").alias("_to"))))
    edges = bonds.select(mol, "bond_order", ways.alias("_way")).select(mol, "bond_order", "_way.*")
    rows = atoms.select(mol, "atom_idx", F.col("atom_idx").alias("_to"), "element", "aromatic", "charge").unionByName(edges, allowMissingColumns=True)
    is_atom = F.col("element").isNotNull()
    here, there = Window.partitionBy(mol, "atom_idx"), Window.partitionBy(mol, "_to")
    rows = rows.withColumn("_deg", F.count_if(~is_atom).over(there))
    rows = rows.withColumn("_id0", F.when(is_atom, F.xxhash64("element", "aromatic", "charge", "_deg"))).withColumn("_atom", is_atom)
    rows = rows.drop("element", "aromatic", "charge", "_deg")
    for r in range(1, radius + 1):
        rows = rows.withColumn("_from", F.max(f"_id{r - 1}").over(here))
        env = F.array_sort(F.collect_list(F.when(~F.col("_atom"), F.struct("bond_order", F.col("_from").alias("nid")))).over(there))
        rows = rows.withColumn("_env", env).withColumn(f"_id{r}", F.when(F.col("_atom"), F.xxhash64(F.lit(r), F.col(f"_id{r - 1}"), F.col("_env"))))
    levels = F.posexplode(F.array(*[F.col(f"_id{r}") for r in range(radius + 1)])).alias("r", "ident")
    return rows.where("_atom").select(mol, "atom_idx", levels)


def circular_fingerprint(atoms: DataFrame, bonds: DataFrame, mol: str, radius: int = 2, bits: int = 2048) -> DataFrame:
    ids = circular_ids(atoms, bonds, mol, radius)
    fp = ids.groupBy(mol).agg(F.array_sort(F.collect_set(F.pmod(F.col("ident"), F.lit(bits)).cast("int"))).alias("bits"))
    return fp


def _paths(elements: dict[int, str], bonds: Iterable[tuple[int, int, str]], max_len: int) -> list[str]:
    """Labels of a molecule's simple paths of 1..max_len bonds."""
    around: dict[int, list[tuple[int, str]]] = {atom: [] for atom in elements}
    for a, b, order in bonds:
        around[a].append((b, order))
        around[b].append((a, order))
    found = set()
    open_paths = [((a, b), (elements[a], order, elements[b])) for a in around for b, order in around[a]]
    while open_paths:
        atoms, label = open_paths.pop()
        if atoms[0] <= atoms[-1]:  # the other direction is a path of its own
            found.add(min("|".join(label), "|".join(label[::-1])))
        if len(atoms) <= max_len:
            open_paths += [(atoms + (b,), label + (order, elements[b])) for b, order in around[atoms[-1]] if b not in atoms]
    return list(found)


def path_lists(atoms: DataFrame, bonds: DataFrame, mol: str, max_len: int) -> DataFrame:
    """(mol, labels) per molecule with atoms: its distinct path labels. Paths never leave the task that finds them."""
    ends = bonds.select(mol, F.struct("src", "dst", F.format_number("bond_order", 1).alias("order")).alias("_bond"))
    rows = atoms.select(mol, F.struct("atom_idx", "element").alias("_atom")).unionByName(ends, allowMissingColumns=True)
    graphs = rows.groupBy(mol).agg(F.collect_list("_atom").alias("_atoms"), F.collect_list("_bond").alias("_bonds")).where(F.size("_atoms") > 0)

    def labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[s:s + _MOLECULES_AT_ONCE] for b in batches for s in range(0, len(b), _MOLECULES_AT_ONCE)):
            found = []
            for nodes, links in zip(batch["_atoms"], batch["_bonds"]):
                elements = {n["atom_idx"]: n["element"] for n in nodes}
                joined = [(e["src"], e["dst"], e["order"]) for e in links if e["src"] in elements and e["dst"] in elements]
                found.append(_paths(elements, joined, max_len))
            yield pd.DataFrame({mol: batch[mol], "labels": found})

    return graphs.mapInPandas(labels, f"{mol} {dict(atoms.dtypes)[mol]}, labels array<string>")


def path_labels(atoms: DataFrame, bonds: DataFrame, mol: str, max_len: int = 7) -> DataFrame:
    """(mol, label) for every simple path of 1..max_len bonds, label = the lesser of its two
    directions written as element, bond order, element, ..."""
    return path_lists(atoms, bonds, mol, max_len).select(mol, F.explode("labels").alias("label"))


def path_fingerprint(atoms: DataFrame, bonds: DataFrame, mol: str, max_len: int = 7, bits: int = 2048) -> DataFrame:
    hashed = F.transform("labels", lambda label: F.pmod(F.xxhash64(label), F.lit(bits)).cast("int"))
    return path_lists(atoms, bonds, mol, max_len).select(mol, F.array_sort(F.array_distinct(hashed)).alias("bits"))
