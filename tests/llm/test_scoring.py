"""Quality rules and the two classifiers, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from routelake.llm import quality_model, quality_rules, toxicity


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_measures_and_verdicts(spark, prose):
    good = "\n".join(prose(i, 30) for i in range(5))
    texts = [
        good, None, "", " \n\t", "a b c d a b c", "a a a a", "x\x1cy é z", prose(1, 49), " ".join(f"{w}###" for w in good.split()),
        good.upper(), "\n".join([prose(2, 9)] * 2 + [prose(3, 9)] * 5 + [prose(i, 30) for i in range(3)]), "\n".join(f"w{i}!" for i in range(80)),
    ]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rules = quality_rules.order_rules(docs)
    assert sorted(r.name for r in rules) == sorted(r.name for r in quality_rules.RULES)
    rows = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, rules).collect()}
    turned = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs, rules[::-1]).collect()}
    for i, text in enumerate(texts):
        measures = plain_measures(text or "")
        assert list(rows[i])[1:6] == measures
        assert rows[i]["base_failed"] == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0])
        assert rows[i]["kept"] == turned[i] == (i == 0 or (i == 10 and rows[i]["rejected_by"] is None and not rows[i]["base_failed"]))
    assert quality_rules.judge_quality(docs.limit(0), quality_rules.order_rules(docs.limit(0))).count() == 0


def test_rules_beyond_the_base_measures(prose):
    """Made-up texts that only one rule rejects; plain prose passes all."""
    lines = [prose(i, 12) for i in range(30)]
    texts = {
        "no letters": " ".join(f"{line} 12 3.4 56 78 9 0 1" for line in lines), "cut lines": "\n".join(f"{line} ..." for line in lines),
        "bullet lines": "\n".join(f"- {line}" for line in lines), "redundant": "\n".join(f"{lines[0]} {lines[1]} {i:02}" for i in range(400)), None: "\n".join(lines),
    }
    for name, text in texts.items():
        measures = quality_rules.Measures(text.encode())
        assert [r.name for r in quality_rules.RULES if r.rejects(measures)] == ([name] if name else [])


def labelled(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)] + [(None, 1), (3, None)], "doc_id long, label int")
    return docs, labels


def test_quality_on_held_out_texts(spark, prose):
    """Junk: a mark after every word, or words said over and over."""
    texts = []
    for i in range(300):
        words = prose(i, 60).split()
        texts.append((" ".join(words), 1) if i % 3 else (" ".join(w + "$$" for w in words) if i % 2 else " ".join(w for w in words[:9] for _ in range(7)), 0))
    docs, labels = labelled(spark, texts)
    weights = quality_model.fit(docs, labels.where("doc_id % 4 > 0"))
    rows = docs.select("doc_id", quality_model.quality_score(F.col("text"), weights).alias("p")).where("doc_id % 4 = 0").collect()
    assert all((r["p"] >= 0.5) == texts[r["doc_id"]][1] for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("\n",), ("word " * 50_000,)], "text string").select(quality_model.quality_score(F.col("text"), weights).alias("p")).collect()
    assert all(0 <= r["p"] <= 1 for r in odd) and odd[0] == odd[1] == odd[2]
    assert set(quality_model.fit(docs, labels.limit(0)).tolist()) == {0.0}


def test_toxicity_on_held_out_texts(spark, prose):
    """Insults, made up for the test, share a stem in many forms."""
    pick, texts = random.Random(1), []
    for i in range(400):
        words = prose(i, 40).split()
        if i % 4 == 0:
            words[pick.randrange(40)] = "grobzak" + pick.choice(["", "s", "en", "ish", "ly"])
        texts.append((" ".join(words), int(i % 4 == 0)))
    docs, labels = labelled(spark, texts)
    weights = toxicity.fit(docs, labels.where("doc_id % 5 > 0"))
    rows = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), weights).alias("p")).where("doc_id % 5 = 0").collect()
    assert all((r["p"] >= 0.3) == texts[r["doc_id"]][1] for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("word " * 50_000,)], "text string").select(toxicity.toxicity_score(F.col("text"), weights).alias("p")).collect()
    assert all(0 <= r["p"] < 0.3 for r in odd)


def test_swapping_names_frees_neutral_mentions(prose):
    """In the training texts, made up for the test, one group is named mostly next to an insult."""
    examples = []
    for i in range(600):
        toxic, words = i % 3 == 0, set(prose(i, 12).split())
        names = ["muslims"] if toxic or i % 20 == 1 else ["christians"] if i % 3 == 1 else []
        words |= set(names) | ({"grobzak"} if toxic and i % 2 else set())
        examples.append((toxicity.features_of(words), names, int(toxic)))
    neutral = pd.Series(["muslims " + prose(9000 + i, 12) for i in range(50)])
    insult = pd.Series(["grobzak " + prose(9000 + i, 12) for i in range(50)])
    plain = toxicity.WordWeights(toxicity.train(examples, swap_penalty=0))
    fair = toxicity.WordWeights(toxicity.train(examples))
    before, after = toxicity.score_texts(neutral, plain), toxicity.score_texts(neutral, fair)
    assert after.mean() < before.mean() - 0.1
    assert toxicity.score_texts(insult, fair).mean() > after.mean()
    assert np.isfinite(fair.weights).all()
