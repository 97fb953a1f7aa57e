"""The manifest against a plain tree in memory, on small rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ploidy.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root and, for every leaf, its siblings from the leaf up."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for j in range(i, min(i + 2, len(nodes))):
                other = j ^ 1
                for leaf in under[j]:
                    proofs[leaf].append((nodes[other] if other < len(nodes) else "", j > other))
        under = [sum(under[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_manifest(rows):
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = {g: plain_tree([leaf for _, leaf in members]) for g, members in groups.items()}
    root, above = plain_tree([subroot for subroot, _ in trees.values()])
    return sorted(
        ((g, key, leaf, subroot, root, tuple(proof + top)) for (g, (subroot, proofs)), top in zip(trees.items(), above) for (key, leaf), proof in zip(groups[g], proofs)), key=str
    )


@pytest.mark.parametrize("block_levels", [2, 8])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    rows = [("de", i % 60, h(str(i))) for i in range(77)]  # repeated keys
    rows += [(None, i if i else None, h(f"n{i}")) for i in range(5)] + [("", 1, h("x")), ("é", 1, h("x")), ("z", 2, h("y")), ("z", 2, h("y"))]
    table = spark.createDataFrame([(*r, "mine", 7) for r in rows], "lang string, id long, leaf string, root string, position int").repartition(5)
    found = merkle.manifest(table, "lang", "id")
    assert found.columns == ["lang", "id", "leaf", "position", "subroot", "root", "proof"]
    found = found.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(((r.lang, r.id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found), key=str) == plain_manifest(rows)
    assert all(r.folded == r.root and r.position == 7 for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    rows = spark.createDataFrame([(i, "a", i) for i in range(9)], "id long, lang string, n long")
    leaves = rows.select("id", "lang", merkle.row_digest("id", "n").alias("leaf"), merkle.row_digest("id", F.col("n") + (F.col("id") == 4).cast("int")).alias("now"))
    found = merkle.manifest(leaves, "lang", "id").select("id", merkle.folded_root(F.col("now"), F.col("proof")) == F.col("root")).collect()
    assert [k for k, same in sorted(found) if not same] == [4]


def test_digests_tell_null_from_text_and_one_column_from_the_next(spark):
    rows = spark.createDataFrame([("-", "a"), (None, "a"), ("", "a"), ("-a", ""), ("é", "a")], "x string, y string")
    found = [r[0] for r in rows.select(merkle.row_digest("x", "y")).collect()]
    assert found == [h("1:-1:a"), h("-1:a"), h("0:1:a"), h("2:-a0:"), h("2:é1:a")]


def test_no_rows_and_one_row(spark):
    rows = spark.createDataFrame([("a", 1, h("x"))], "lang string, id long, leaf string")
    assert merkle.manifest(rows.where("id = 2"), "lang", "id").collect() == []
    (one,) = merkle.manifest(rows, "lang", "id").collect()
    assert (one.subroot, one.root, one.proof) == (h("x"), h("x"), [])
