import re

import numpy as np

from tally.llm import boosted_trees, jobs, language_id, license_scan, quality


def test_held_out_languages_and_quality(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    found = jobs.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.93


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(7).uniform(-1, 1, (3000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = boosted_trees.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    assert boosted_trees.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_odd_texts(odd_docs, no_docs):
    known = odd_docs.selectExpr("doc_id", "text", "'en' as lang")
    found = {row["doc_id"]: row for row in language_id.identify(odd_docs, language_id.learn_profiles(known)).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 8, 6)] == ["und"] * 4 + ["en"]
    assert language_id.identify(odd_docs, language_id.learn_profiles(known.limit(0))).where("lang_pred <> 'und'").count() == 0
    measured = quality.measure(odd_docs)
    scores = quality.score_quality(measured, quality.fit_quality(measured.selectExpr("statistics", "1 as quality"))).collect()
    assert len(scores) == odd_docs.count() and all(0 <= row["score"] <= 1 for row in scores)
    assert quality.measure(no_docs).count() == 0


def test_license_places_equal_a_search_of_the_words(spark, odd_docs, no_docs):
    rows = [(1, "MIT License mit license, the GNU general\npublic license"), (2, "apache-license cc by by cc by"), (3, None), (3, "license mit"),
            (4, "Licensed under the new Apache License, Version 2.0")]
    scanned = license_scan.summarize(license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        text = next(text for doc, text in rows if doc == row["doc_id"] and len(re.findall(r"\w+", text or "")) == row["n_words"])
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        places = sorted(i for phrase in license_scan.PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        assert (row["n_base"], row["first_word"], row["last_word"]) == (len(places), min(places, default=None), max(places, default=None))
    assert "apache-2.0-notice" in next(row for row in scanned if row["doc_id"] == 4)["labels"]  # one word was put in
    assert license_scan.scan(odd_docs).count() == odd_docs.count()
    assert license_scan.scan(no_docs).count() == 0


def test_license_notices_must_read_in_order(spark):
    apache = "licensed under the apache license version 2 0"
    mit = "permission is hereby granted free of charge to any person obtaining a copy of this software"
    texts = {  # notices changed for the test
        1: ("2 0 version 2 license version apache license the apache licensed under", "apache"),
        2: (" filler words between ".join(mit.split()), ""),
        3: ("and so ".join(f"{a} {b} " + "x " * 40 for a, b in zip(mit.split(), mit.split()[1:])), ""),
        4: ("intro " * 50 + apache.replace("apache", "new apache") + " outro" * 50, "apache,apache-2.0-notice"),
        5: (mit.replace("any person", "every person") + ". " + apache, "apache,apache-2.0-notice,mit-notice"),
        6: ("released under the GNU Lesser General Public License", "lgpl-notice"),
        7: ((mit + " and ") * 300, "mit-notice"),
    }
    docs = spark.createDataFrame([(i, text) for i, (text, _) in texts.items()], "doc_id long, text string")
    found = {row["doc_id"]: row["labels"] for row in license_scan.summarize(license_scan.scan(docs)).collect()}
    assert found == {i: labels for i, (_, labels) in texts.items()}


def test_ordered_runs():
    assert license_scan.ordered_run([], 5, 3) == (0, 0)
    assert license_scan.ordered_run([(10 + i, i) for i in range(5)], 6, 3) == (10, 5)
    assert license_scan.ordered_run([(10 - i, i) for i in range(5)], 6, 3)[1] == 1
    assert license_scan.ordered_run([(10, 0), (11, 1), (14, 2), (15, 3), (90, 4)], 6, 3) == (10, 4)
