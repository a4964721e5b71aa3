import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguehouse.llm.language_id import ORDER, document_languages, fit_languages, label_languages, sequences


def code(word):
    """The hash of a short sequence, built letter by letter; a blank is a word end."""
    out = 0
    for letter in word:
        out = out << 12 | (0 if letter == " " else 1 + ord(letter) % 4095)
    return out


def test_sequences_stay_inside_words():
    found, starts = sequences(["Ab, abcdefg", "", "?!", "É"])
    words = [" a", " ab", " ab ", " a", " ab", " abc", " abcd", "abcde", "bcdef", "cdefg", "defg ", " é", " é "]
    assert found.tolist() == [code(w) for w in words]
    assert starts.tolist() == [0, 11, 11, 11, 13]


@pytest.fixture(scope="module")
def rows(prose):
    # Two made-up languages that share most letters.
    return [(i, " ".join(prose(i, 30)).replace("a", "é" if i % 2 else "a"), "xx" if i % 2 else "yy") for i in range(120)]


def plain_kneser_ney(texts):
    """Probability of the last letter of a word part, from dictionaries."""
    counts = {ORDER: Counter()}
    for text in texts:
        for word in re.findall(r"\w+", text):
            spelled = f"{' ' * ORDER}{word} "
            for end in range(ORDER + 1, len(spelled) + 1):
                counts[ORDER][spelled[end - ORDER : end]] += 1
    for k in range(ORDER - 1, 0, -1):
        counts[k] = Counter()
        for part, n in counts[k + 1].items():
            counts[k][part[1:]] += n if k > 1 and part[1] == " " else 1
    totals, kinds, discount = defaultdict(int), Counter(), {}
    for k, parts in counts.items():
        occurring = Counter(parts.values())
        discount[k] = (occurring[1] + 0.5) / (occurring[1] + 2 * occurring[2] + 1)
        for part, n in parts.items():
            totals[k, part[:-1]] += n
            kinds[k, part[:-1]] += min(n, discount[k])

    def probability(part):
        k = len(part)
        if k == 0:
            return 1 / 4096
        if (k, part[:-1]) not in totals:
            return probability(part[1:])
        own = max(counts[k][part] - discount[k], 0)
        return (own + kinds[k, part[:-1]] * probability(part[1:])) / totals[k, part[:-1]]

    return probability


def test_models_equal_plain_dictionaries(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_languages(table)
    learned = [r.text for r in table.where(F.pmod(F.xxhash64("text"), F.lit(10)) != 0).where("lang = 'xx'").collect()]
    probability = plain_kneser_ney(learned)
    parts = ["   ab", "   éb", "  ébc", "abcde", "éfgh ", "nopqr", "    z", " zzzz"]
    found = models.bits(np.array([code(p) for p in parts]))[:, models.langs.index("xx")]
    assert found == pytest.approx([-math.log2(probability(p)) for p in parts], abs=1e-6)
    after = (code("  éb") << 12) + np.arange(4096)
    assert (2 ** -models.bits(after)).sum(axis=0) == pytest.approx(np.ones(2))


def test_labels_and_odd_texts(spark, rows):
    models = fit_languages(spark.createDataFrame([*rows, (None, None, "xx"), (1, "abc", None), (2, "", "zz")], "doc_id long, text string, lang string"))
    assert models.langs == ["xx", "yy"]
    texts = [*(r[1] for r in rows[:6]), None, "", "12 ?!", "́", "ŵŷžđ" * 200, rows[0][1] * 1000]
    asked = spark.createDataFrame([(i, t, "old", "kept") for i, t in enumerate(texts)], "doc_id long, text string, score string, lang string")
    found = {r.doc_id: r for r in label_languages(asked, models).collect()}
    assert [found[i].lang_pred for i in range(12)] == ["yy", "xx"] * 3 + ["und"] * 4 + [found[10].lang_pred, "yy"]
    assert all(found[i].accepted == (i not in (6, 7, 8, 9, 10)) for i in range(11))
    assert all(0 <= r.score <= 1 and r.lang == "kept" for r in found.values()) and found[6].score == 0


def test_nothing_to_learn_from(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = label_languages(table, fit_languages(table.limit(0))).collect()
    assert {(r.lang_pred, r.score, r.accepted) for r in found} == {("und", 0.0, False)}


def test_accuracy_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
