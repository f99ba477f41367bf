"""The corpus stages, language ID and quality models on small rows made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corescope.llm import language_id, measures, quality_gam, quality_rules
from corescope.llm import textbytes as tb

SYLLABLES = {"aa": "ta ke lo mi ra so".split(), "bb": "scht zur ich ung ein ver".split()}


def words(lang, n, rng):
    return [rng.choice(SYLLABLES[lang]) + rng.choice(SYLLABLES[lang]) + rng.choice(["", "", "."]) for _ in range(n)]


def some_docs():
    rng, docs, labels = random.Random(8), [], []
    for i in range(240):
        lang, bad = rng.choice(["aa", "bb"]), i % 4 == 0
        text = words(lang, rng.randrange(25, 200), rng)
        docs.append((i, " ".join(w + rng.choice(["###", "%%%"]) * bad for w in text), lang, f"s{i % 5}", 1, "x"))
        if i % 3:
            labels.append((i, int(not bad), 0))
    copy = docs[1][1]
    docs += [(1000, copy, "aa", None, 1, "x"), (1001, copy + " more", None, "s1", 1, None), (1001, copy + " more", None, "s1", 1, None)]
    docs += [(2000, None, "aa", "s1", None, "x"), (2001, "", None, None, None, None), (2002, " 12 \n", "bb", "s2", 3, "x"), (None, None, None, None, None, None)]
    docs += [(3000, " ".join(words("aa", 60_000, rng)), "aa", "s3", 1, "x")]
    return docs, labels + [(5, None, None), (9999, 1, 0), (1, 1, 0)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    docs, labels = some_docs()
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, kept string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).cache()
        seen[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    languages, quality, single, mixed, _ = seen.values()
    assert not {2000, 2001, 2002, None} & set(languages) and set(range(240)) | {3000} <= set(languages)
    assert {i for i in quality if i < 240} == {i for i in range(240) if i % 4}
    assert len(single) == len(set(single)) and 1 in single and not {1000, 1001} & set(single)
    assert set(mixed) <= set(single) and sorted(seen["SentencePiece encoding"]) == sorted(mixed)
    assert corpus_pipeline.run(spark, tables).count() == len(mixed)


def test_stages_without_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_languages_held_out(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = language_id.predict(docs, language_id.fit(docs.where("doc_id % 2 = 0")))
    rows = found.join(docs.select("doc_id", "lang").distinct(), "doc_id").where("doc_id < 1000").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows)
    assert {r.doc_id: (r.lang_pred, r.score) for r in found.where("doc_id >= 2000 and doc_id < 3000").collect()} == dict.fromkeys([2000, 2001, 2002], ("und", 0.0))
    nothing = language_id.predict(docs, language_id.fit(docs.limit(0)))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


def test_many_languages():
    known = {f"l{i:03}": [i * 1000 + j for j in range(50)] for i in range(130)}
    filters = language_id.Filters.build({k: np.array(v, np.uint64) for k, v in known.items()})
    shares = filters.explained(np.array(known["l100"], np.uint64), np.zeros(50, int), 1)
    assert shares[0].argmax() == 100 and shares[0, 100] > 0.99


def test_quality_scores_held_out(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    tables_ = quality_gam.fit(docs, labels.where("doc_id % 2 = 0"))
    rows = quality_gam.classify(docs, tables_).where("doc_id < 240 and doc_id % 2 = 1 or doc_id % 4 = 0 and doc_id < 240").collect()
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in rows) >= 0.97 * len(rows)
    assert {r.score for r in quality_gam.classify(docs, quality_gam.fit(docs, labels.limit(0))).collect()} == {0.5}
    everything = quality_rules.apply_rules(docs, quality_rules.fit(docs, labels.limit(0)))
    assert everything.where(F.col("kept") == F.col("base_failed")).count() == 0


def plain_counts(text):
    found = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


def test_counts_match_plain_version():
    rng = random.Random(9)
    texts = ["", None, "é", " a", "a\n", "a\na\n a\n\n\n", "x " * 40, "a b c", "#|&\n#|&"]
    texts += ["".join(rng.choice("ab é\n\t#") for _ in range(rng.randrange(120))) for _ in range(300)]
    for size in (1, 100, 1 << 20):
        got = []
        for _, data, offsets in tb.slices([pa.record_batch({"text": pa.array(texts)}).slice(0, 150), pa.record_batch({"text": pa.array(texts)}).slice(150)], size=size):
            c = measures.count(data, offsets)
            got += zip(c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words)
        assert [tuple(map(int, g)) for g in got] == [plain_counts(t or "") for t in texts]
