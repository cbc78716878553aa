"""Manifests against a plain computation over lists."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def fold(nodes):
    """The root over a list of digests and each one's siblings, level by level."""
    proofs, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for owner in owners[k]:
                    proofs[owner].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, owners = [digest(*(nodes[j] for j in run)) for run in runs], [[o for j in run for o in owners[j]] for run in runs]
    return nodes[0], proofs


def by_hand(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(*map(field, r)))):
        groups.setdefault(row[1], []).append(digest(*map(field, row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    folded = {g: fold(groups[g]) for g in names}
    root, upper = fold([folded[g][0] for g in names])
    return sorted((leaf, folded[g][0], root, digest(*(a + b for a, b in proof + above)))
                  for g, above in zip(names, upper) for leaf, proof in zip(groups[g], folded[g][1]))


def proved(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, tree string, leaf_text string").repartition(5)
    table = table.withColumn("leaf", merkle.row_digest(*map(F.col, table.columns)))
    return merkle.prove_rows(spark, table, "tree", ["doc_id"])


@pytest.mark.parametrize("sizes", [{"en": 600, "de": 8, None: 9, "": 1, "é": 65, "-": 1}, {"en": 1}, {f"g{k}": 1 for k in range(70)}])
def test_manifest_equals_a_plain_computation(spark, sizes):
    rng = random.Random(4)
    rows = [(rng.randint(0, 10 ** 6), group, rng.choice(["text", "", None, "Ünï:-"])) for group, n in sizes.items() for _ in range(n)]
    rows += [rows[0]] * 3 + [(None, rows[0][1], "x")]  # repeated rows and a missing id
    table = proved(spark, rows)
    assert table.columns == ["doc_id", "tree", "leaf_text", "leaf", "siblings", "subroot", "root"]
    got = table.select("leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")), merkle.folded_root(F.col("leaf"), F.col("siblings")),
                       merkle.folded_root(F.lit("0" * 64), F.col("siblings"))).collect()
    assert sorted(tuple(r[:4]) for r in got) == by_hand(rows)
    assert all(r[4] == r[2] != r[5] for r in got)


def test_an_empty_table_has_no_proofs(spark):
    assert proved(spark, []).count() == 0
