"""The Merkle manifest against plain hashing. All documents are made up."""

import hashlib
import tempfile

import pytest

from pressline.llm.merkle_manifest import Block, addresses, check_documents, fold, levels_over, write_manifest

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings_of(levels, i):
    found = []
    for nodes in levels[:-1]:
        first = i // 3 * 3
        found += [x for j, x in enumerate(nodes[first : first + 3], first) if j != i]
        i //= 3
    return found


def documents():
    rows = [(i, f"s{i % 3}" if i % 7 else None, "en", i, f"text {i}\nsecond line", "clash") for i in range(70)]
    rows += [(500, "ünï", None, None, None, None), (501, "s9", "de", 0, "", ""), (502, "s9", "de", 9, "long " * 50_000, "")]
    return rows


@pytest.mark.parametrize("levels", range(1, 6))
def test_addresses_fill_the_block_once(levels):
    places = sorted(p for level in addresses(levels) for p in level)
    assert places == list(range((3**levels - 1) // 2))


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 27])
def test_paths_lead_to_the_root(n):
    nodes = [hashlib.sha256(bytes([i])).digest() for i in range(n)]
    block = Block.build(nodes, levels_over(n))
    root = tree_of([x.hex() for x in nodes])[-1][0]
    stored = Block.read(n, block.digests.tobytes())
    assert {fold(x, stored.path(i)).hex() for i, x in enumerate(nodes)} == {root}


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest(spark, block_levels):
    rows = documents()
    folder = tempfile.mkdtemp(prefix="manifest-") + "/out"
    write_manifest(spark.createDataFrame(rows, DOCUMENTS), folder, block_levels)
    changed = [r if r[0] % 2 else (*r[:4], (r[4] or "").replace("\n", "") or r[4], r[5]) for r in rows if r[0] != 5]
    found = {r.doc_id: r for r in check_documents(spark, folder, spark.createDataFrame(changed, DOCUMENTS)).collect()}

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf_of(r) for r in rows if r[1] == s]) for s in sources}
    top = tree_of([trees[s][-1][0] for s in sources])
    assert set(found) == {r[0] for r in rows}
    for row in rows:
        r, tree = found[row[0]], trees[row[1]]
        proof = siblings_of(tree, tree[0].index(leaf_of(row))) + siblings_of(top, sources.index(row[1]))
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf_of(row), tree[-1][0], top[-1][0], digest(*proof))
        kept = row in changed
        assert r.verified == kept and (r.folded_root == r.root) == kept
        assert (r.folded_root is None) == (row[0] == 5)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "en", 1, "same", None)] * 3 + [(None, "a", "en", 1, "x", None), (None, None, "en", 1, "y", None)]
    folder = tempfile.mkdtemp(prefix="manifest-") + "/out"
    docs = spark.createDataFrame(rows, DOCUMENTS)
    write_manifest(docs, folder)
    found = check_documents(spark, folder, docs).collect()
    assert len(found) == 5 and all(r.verified for r in found)


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="manifest-") + "/out"
    docs = spark.createDataFrame([], DOCUMENTS)
    write_manifest(docs, folder)
    assert check_documents(spark, folder, docs).collect() == []
