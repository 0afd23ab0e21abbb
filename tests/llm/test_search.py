"""Near duplicates, vector links, the quality model and page archives. All rows are made up."""

import base64
import hashlib
import io
import random
import tempfile
import zipfile

import numpy as np
import pytest

from pressline.llm.darts import mix, signatures
from pressline.llm.near_duplicates import near_duplicate_classes, one_of_each
from pressline.llm.page_archives import archived_pages, payload_digest, read_archives, with_repeats, write_archives
from pressline.llm.quality_model import FACTORS, features, quality_scores, train
from pressline.llm.vector_links import linked_vectors, plan_tables
from pressline.llm.zip_format import members, stored_range


def test_signatures_estimate_weighted_similarity():
    element = mix(np.arange(300, dtype=np.uint64))
    a, b = np.random.default_rng(1).uniform(0.1, 4, (2, 300))
    owner = np.repeat([0, 1], 300)
    found = signatures(owner, np.tile(element, 2), 3, 2000, np.concatenate([a, b]))
    assert (found[0] == found[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)
    assert not found[2].any()


def _classes(texts):
    """Classes by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))})
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_near_duplicate_classes(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [None, "", "  ", "one", "one", "two words"]
    for size in (1, 2, 5, 40):
        base = [word() for _ in range(200)]
        for _ in range(size):
            copy = list(base)
            for i in rng.sample(range(200), rng.choice([0, 1, 3, 6])):
                copy[i] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _classes(texts)
    left = one_of_each(docs.unionByName(docs.where("doc_id = 3")))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(found.values())) and left.columns == docs.columns
    assert near_duplicate_classes(docs.limit(0)).count() == 0
    unnamed = docs.where("doc_id in (3, 4, 7)").selectExpr("cast(null as long) doc_id", "text", "kept")
    both = near_duplicate_classes(docs.unionByName(unnamed)).collect()
    assert {r.doc_id: r.class_id for r in both} == found | {None: None} and sum(r.kept for r in both if r.doc_id is None) == 3


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    v = rng.standard_normal((400, 16))
    v[100:200] = v[7] + 0.1 * rng.standard_normal((100, 16))
    v[200:260] = v[8]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    links = np.array([found[i].n_links for i in range(400)])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.98 * (near.sum() - 400)
    assert found[150].component_id == 7 and found[259].component_id == 8
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(900, 905))
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert linked_vectors(empty).count() == 0


def test_vectors_of_two_lengths_and_repeated_rows(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size in (3, 8):
        v = rng.standard_normal((120, size))
        v[20:60] = v[3] + 0.05 * rng.standard_normal((40, size))
        v[60:70] = v[4] * rng.uniform(1, 5, (10, 1))
        rows += [(1000 * size + i, x.tolist(), 1) for i, x in enumerate(v)]
    rows += [(1, None, 1), (1, None, 1), (2, [1.0, float("inf")], 1), (None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)]
    units = {i: np.array(x) / np.linalg.norm(x) for i, x, _ in rows if i is not None and i > 3}
    near = {i: {j for j, b in units.items() if i != j and len(a) == len(b) and a @ b >= 0.95} for i, a in units.items()}
    repeated = rows + rows[:30] + [rows[5]] * 40
    frame = spark.createDataFrame(repeated, "vec_id long, embedding array<double>, n long")
    found = linked_vectors(frame).collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(str(r[0]) for r in repeated)
    assert len(set(found)) == len(rows) - 1
    links = {r.vec_id: r.n_links for r in found}
    assert all(links[i] <= len(near[i]) for i in near)
    assert sum(links[i] for i in near) >= 0.98 * sum(map(len, near.values()))
    assert links[1] == links[2] == links[3] == links[None] == 0


def test_tables_grow_slowly():
    assert plan_tables(10**9)[0] < 20 * plan_tables(100)[0]


def test_scores_equal_the_sum_over_pairs():
    model = train([], np.zeros(0))
    model.factors = np.random.default_rng(0).normal(0, 0.3, model.factors.shape).astype(np.float32)
    x = features(["a few words here"])
    pairs = sum(
        float(model.factors[a] @ model.factors[b]) * p * q
        for i, (a, p) in enumerate(zip(x.slots, x.values))
        for b, q in list(zip(x.slots, x.values))[:i]
    )
    assert FACTORS == 8 and model.score(x)[0] == pytest.approx(1 / (1 + np.exp(-pairs)), rel=1e-3)


def test_quality_model_tells_held_out_documents_apart(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices(["river", "house", "walks", "slowly", "green"], k=60))
    bad = lambda: " ".join(rng.choices(["WIN!!", "$$$", "###", "river", "CLICK!!"], k=60))
    docs = [(i, good() if i % 2 else bad(), "x") for i in range(500)] + [(900, None, "x"), (901, "", "x")]
    labels = [(i, i % 2, 0) for i in range(500)] + [(900, None, None)]
    scored = quality_scores(
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality long, toxic long"),
    ).collect()
    assert len(scored) == 502 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 500]
    assert held and np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.98


def test_page_archives(spark):
    html = [None, "", "<p>ü</p>", "<p>ü</p>", "a\r\n\r\nWARC/1.1\r\n", "x" * 300_000, "<p>ü</p>"]
    url = ["http://a/b c", None, "http://a/\r\nWARC-Type: bad", "é", "", "u", "u"]
    pages = spark.createDataFrame(list(zip(range(7), url, html)), "page_id long, url string, html string")
    found = {r.page_id: r for r in archived_pages(pages, "file://" + tempfile.mkdtemp(prefix="pages-")).collect()}
    first = {0: None, 1: 0, 2: None, 3: 2, 4: None, 5: None, 6: 2}
    for i, text in enumerate(html):
        data, r = (text or "").encode(), found[i]
        assert (r.payload_bytes, r.refers_to, r.url) == (len(data), first[i], url[i] or "")
        assert r.record_type == ("response" if first[i] is None else "revisit")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload == (data if first[i] is None else None)


def test_archived_pages_with_missing_and_repeated_ids(spark):
    rows = [(None, "same"), (4, "same"), (3, "same"), (3, "other"), (3, "other"), (None, "alone"), (9, "other"), (None, None)]
    rows += [(20 + i, f"page {i} " * 50) for i in range(30)]
    pages = spark.createDataFrame([(i, None, t, "clash") for i, t in rows], "page_id long, url string, html string, d string")
    folder = "file://" + tempfile.mkdtemp(prefix="pages-")
    written = write_archives(with_repeats(pages.coalesce(1)), folder, warc_bytes=2_000).checkpoint()
    found = [(r.page_id, r.payload_digest, r.refers_to) for r in read_archives(written, folder).collect()]
    refers_to = {(4, "same"): 3, (9, "other"): 3}
    wanted = [(i, payload_digest((t or "").encode()), refers_to.get((i, t))) for i, t in rows]
    assert sorted(map(str, found)) == sorted(map(str, wanted))
    path = written.first().path
    assert len([n for n in zipfile.ZipFile(path).namelist() if n.endswith(".warc")]) > 3
    assert archived_pages(pages.limit(0), folder).count() == 0


def test_zip_directory_with_64_bit_fields():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i in range(66_000):  # more members than the plain end record can count
            archive.writestr(f"m{i}", str(i))
        with archive.open("ü/last", "w", force_zip64=True) as file:
            file.write(b"data")
        archive.comment = b"a comment"
    listed = list(members(out, len(out.getvalue())))
    assert len(listed) == 66_001 and listed[-1].name == "ü/last"
    at, size = stored_range(out, listed[-1])
    assert out.getvalue()[at : at + size] == b"data"
    with pytest.raises(ValueError):
        list(members(io.BytesIO(b"no archive"), 10))
