"""Held-out accuracy and defined results of the learned operators."""

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import jobs, licenses, quality, toxicity
from eventide.llm.labelled_pages import labelled_pages
from eventide.llm.pages import PageModel, extract_main_text, read_blocks
from tests.conftest import data_root


def labelled(spark, data_dir, query, label):
    rows = query(spark, data_dir).join(jobs.read(spark, data_dir, "labels"), "doc_id")
    return rows.where(F.col(label).isNotNull())


def test_toxicity_of_held_out_documents(spark):
    data_dir = f"{data_root()}/sf0.1"
    rows = labelled(spark, data_dir, jobs.document_toxicity, "toxic").where("held_out").select("toxic", "score", "predicted").collect()
    toxic = np.array([r["toxic"] == 1 for r in rows])
    caught = np.array([r["predicted"] == 1 for r in rows])
    assert caught[toxic].mean() > 0.8 and toxic[caught].mean() > 0.85
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_toxicity_without_examples_and_of_odd_rows(spark, documents):
    docs = documents([None, "", "some text", "some text"]).withColumn("score", F.lit("own"))
    empty = documents([])
    for toxic, other in ((empty, empty), (empty, docs), (docs, empty)):
        out = toxicity.score(docs, toxicity.train(toxic, other, prior=0.1), out="score")
        assert out.columns == docs.columns and all(0 <= r["score"] <= 1 for r in out.collect())
    assert toxicity.score(empty, toxicity.train(empty, empty, 0.0)).count() == 0


def test_toxicity_is_learned_from_all_texts(spark):
    # Each number stands in eight of the 8,000 toxic texts only, so most would be missed if half of them were left out.
    toxic = spark.range(8_000).selectExpr("id AS doc_id", "lpad(string(id % 1000), 3, '0') AS text")
    model = toxicity.train(toxic, spark.range(20_000).selectExpr("id AS doc_id", "'other words' AS text"), prior=0.1)
    assert set(model.places.tolist()) == {x for number in range(1000) for x in toxicity.signs(b"%03d" % number)}


def test_toxicity_model_is_the_same_however_texts_are_spread(spark):
    draw = np.random.default_rng(0)
    parts = [(np.repeat(np.arange(50), 2), draw.integers(0, 6, 100), *draw.integers(0, 9, (2, 50)).astype(float)) for _ in range(3)]
    whole = tuple(np.concatenate(x) for x in zip(*[(own[0] + 50 * place, *own[1:]) for place, own in enumerate(parts)]))
    in_toxic = np.bincount(whole[1], whole[2][whole[0]], 6)
    known = in_toxic, int(whole[2].sum()), int(whole[3].sum()), 0.2
    spread = toxicity.fit(spark.sparkContext.parallelize(parts, 3), *known, rounds=20)
    single = toxicity.fit(spark.sparkContext.parallelize([whole], 1), *known, rounds=20)
    assert np.allclose(np.r_[spread], np.r_[single]) and np.any(single[0] > 0)


def test_quality_agrees_with_labels_it_never_saw(spark):
    rows = labelled(spark, f"{data_root()}/sf0.01", jobs.document_quality, "quality").select("quality", "predicted").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in rows]) > 0.97


def test_label_model_finds_the_poor_labeller():
    draw = np.random.default_rng(0)
    good = draw.random(4000) < 0.8
    cast = [np.where(draw.random(4000) < right, good, ~good).astype(int) for right in (0.95, 0.95, 0.9, 0.55)]
    patterns, counts = np.unique(["".join(map(str, x)) for x in zip(*cast)], return_counts=True)
    chance = quality.label_model(dict(zip(patterns, counts.tolist())))
    assert chance["1110"] > 0.95 and chance["0001"] < 0.05
    assert quality.label_model({}) == {}


def test_quality_of_odd_rows(documents):
    out = {r["doc_id"]: r["quality"] for r in quality.score_quality(documents([None, " \n", "few words", "word " * 9000])).collect()}
    assert out[0]["score"] == out[1]["score"] == 0 and out[2]["votes"] == "2" * len(quality.LABELLERS)
    assert quality.score_quality(documents([])).count() == 0


def test_licences_in_other_spellings(spark, documents):
    name, text = next(x for x in licenses.KNOWN_TEXTS if x[0] == "BSD-3-Clause")
    texts = [
        "Copyright (c) 2011, Some Owner. All rights reserved.\n\n" + text.lower().replace("merchantability", "merchantibility"),
        "A story.\nReleased under the M.I.T. licence\nreleased UNDER the MIT License!", text[:-40], None, "",
    ]
    out = {r["id"]: r for r in licenses.find_licenses(documents(texts)).collect()}
    assert [out[i]["license"] for i in range(5)] == [name, None, None, None, None]
    assert [out[i]["notices"] for i in range(5)] == [[], ["MIT"], [], [], []]
    assert licenses.find_licenses(documents([])).count() == 0


def test_notices_of_all_documents(spark, tables):
    docs = jobs.read(spark, tables, "documents")
    found = jobs.document_licenses(spark, tables)
    assert found.count() == docs.count()
    plain = docs.where(F.col("text").rlike(r"(?m)^Released under the MIT License\.$")).select("doc_id")
    assert plain.join(found.where(F.array_contains("notices", "MIT")), "doc_id", "left_anti").count() == 0


def test_every_licence_line_of_the_tables_is_found(spark):
    lines = jobs.read(spark, f"{data_root()}/sf0.1", "documents").select(F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.col("line").rlike(r"(?i)\b(licen[sc]ed|released) under\b")).distinct()
    found = {r["id"]: r["notices"] for r in licenses.find_licenses(lines, "line", "line").collect()}
    assert len(found) == 4 and all(found.values())
    assert found["Licensed under CC BY-NC 4.0."] == ["CC-BY-NC-4.0"]


def test_creative_commons_notices(spark, documents):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Released under CC-BY-SA-3.0": "CC-BY-SA-3.0",
        "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License (CC BY-NC 4.0)": "CC-BY-NC-4.0",
        "This article is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "CC-BY-ND-3.0",
        "This work is licensed under CC BY-NC-SA 4.0. To view a copy of this license, visit "
        "http://creativecommons.org/licenses/by-nc-sa/4.0/": "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution-Non-Commercial-No Derivative Works 2.5": "CC-BY-NC-ND-2.5",
        "Licensed under CC BY-NC.": "CC-BY-NC",
    }
    out = {r["id"]: r["notices"] for r in licenses.find_licenses(documents(list(notices))).collect()}
    assert [out[i] for i in range(len(notices))] == [[name] for name in notices.values()]


def test_whole_licence_texts_as_they_are_copied(spark, documents):
    full = {}
    for name, text in licenses.whole_texts():
        full.setdefault(name, text)
    short = {}
    for name, text in licenses.KNOWN_TEXTS:
        short.setdefault(name, text)
    # The owners are made up for the test.
    owner = "Copyright (c) 2015, Some Owner\nAll rights reserved.\n\n"
    apache = full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2015 Some Owner")
    copies = [(name, full[name]) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")] + [
        ("Apache-2.0", apache),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("GPL-2.0", full["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
        ("BSD-2-Clause", "BSD 2-Clause License\n\n" + owner + short["BSD-2-Clause"]),
        ("BSD-3-Clause", "The 3-Clause BSD License\n====\n" + owner + short["BSD-3-Clause"].replace("the copyright holder nor", "Some Owner nor")),
        ("MIT", owner + "# The MIT License (MIT)\n\n" + short["MIT"]),
        (None, "The MIT License\nA story about it."),
        (None, apache[:-200]),
    ]
    out = {r["id"]: r["license"] for r in licenses.find_licenses(documents([text for _, text in copies])).collect()}
    assert [out[i] for i in range(len(copies))] == [name for name, _ in copies]


def marked_text(html):
    """The text that a labelled page marks as its own."""
    runs = {}
    for place, block in enumerate(read_blocks(html)):
        for order, text in block.pieces if block.label == "1" else ():
            runs.setdefault((order, place), []).append(text)
    return " ".join(x for x in (" ".join("".join(runs[key]).split()) for key in sorted(runs)) if x)


def test_main_text_of_pages_not_learned_from():
    model = PageModel(labelled_pages())
    pages = labelled_pages(200, seed=99)
    unmarked = [page.replace(" data-main=1", "").replace(" data-main=0", "") for page in pages]
    assert np.mean([model.main_text(a) == marked_text(b) for a, b in zip(unmarked, pages)]) > 0.95


def test_broken_markup_and_odd_pages(spark):
    html = """<body><nav><a href=/>Home</a> <a href=/n>News</a></nav><article><h1>Caf&eacute; &amp;&#32;bar</h1>
      <script>var t="</p>";</script><p><b>First\n  line<br><p>Second <a href=x>li</a>ne<!-- no --><ul><li>one<li>two</ul>
      <div class="comments"><p>Great post, thanks</p></div></article><footer>&copy; me</footer>"""
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<"), (5, "<nav><a href=x>Home</a></nav>")], "page_id long, html string")
    out = {r["page_id"]: r["main_text"] for r in extract_main_text(pages.withColumn("main_text", F.lit(1))).collect()}
    assert out == {1: "Café & bar First line Second line one two", 2: "", 3: "", 4: "<", 5: ""}
    assert extract_main_text(pages.limit(0)).count() == 0
