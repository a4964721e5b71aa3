import random
import re

from leaguehouse.llm import decontamination, licenses, line_dedup, toxicity

DOCS = "doc_id long, text string"


def test_benchmark_passages_are_found_with_edits(spark, prose):
    item = " ".join(prose(1, 40))
    edited = " ".join(w if i % 17 else "zz" for i, w in enumerate(item.split()))
    lead = "Für den Anfang: "
    docs = [(1, f"{lead}{item}. end"), (2, " ".join(prose(2, 300)) + "\n" + edited.upper()), (3, " ".join(prose(3, 5000))), (4, None), (5, ""), (6, item[:40])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(spark.createDataFrame(docs, DOCS), benchmark).collect()}
    assert set(found) == {1, 2}
    assert found[1].item_id == 7 and found[1].edits == 0 and (found[1].start, found[1].end) == (len(lead), len(lead) + len(item))
    more = spark.createDataFrame([(i, t, i) for i, t in docs], DOCS + ", item_id long")
    assert sorted(r.item_id for r in decontamination.drop_contaminated(more, benchmark).collect()) == [3, 4, 5, 6]
    assert decontamination.find_passages(more, benchmark.limit(0)).collect() == []


def test_license_phrases_and_misspelt_notices(spark):
    texts = [
        "Café. All rights   reserved! CC-BY and cc by", "Relesed under the MIT License.", None, "", "all rights", "x" * 3_000_000 + " all rights reserved",
        "Licensed under the GNU General Public License, version 3",
    ]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (9, 3, 1, 7, "cc-by,reserved", "cc-by,reserved"), (5, 0, None, None, "", "mit"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (2, 0, None, None, "", ""), (4, 1, 1, 1, "reserved", "reserved"), (9, 1, 4, 4, "gpl", "gpl"),
    ]
    assert got[0].score == 1 and 0.5 < got[1].score < 1 and got[2].score == 0
    assert (got[1].notices[0].first_word, got[1].notices[0].words) == (0, 5) and got[1].notices[0].edits == 1


def test_repeated_lines_equal_brute_force(spark, prose):
    draws, docs = random.Random(3), []
    pool = [" ".join(prose(i, 3 + 2 * i)) for i in range(25)]
    for i in range(60):
        lines = []
        for line in draws.choices(pool, k=4):
            words = line.split()
            for _ in range(draws.randrange(3)):
                words[draws.randrange(len(words))] = f"w{draws.randrange(50)}"
            lines.append(" ".join(words))
        docs.append((i, "\n".join(lines)))
    docs += [(60, None), (61, ""), (62, docs[0][1]), (62, docs[0][1])]

    def shingles(line):
        words = re.findall(r"\w+", line)
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    seen, removed = [], []
    for _, text in docs:
        removed.append([])
        for k, line in enumerate((text or "").split("\n")):
            own = shingles(line)
            if own and any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                removed[-1].append(k)
            if own:
                seen.append(own)
    table = spark.createDataFrame([(n, i, t) for n, (i, t) in enumerate(docs)], "row long, " + DOCS)
    got = line_dedup.repeated_lines(table).orderBy("row").collect()
    assert [r.removed for r in got] == removed
    kept = line_dedup.drop_repeated_lines(table.coalesce(1)).orderBy("row").collect()
    assert kept[62].text == "" and kept[60].text is None and kept[0].text == docs[0][1]
    assert line_dedup.repeated_lines(table.limit(0)).collect() == []


def test_many_different_short_lines_all_stay(spark):
    docs = [(i, "\n".join(f"entry {i} number {k}" for k in range(2000))) for i in range(60)]
    table = spark.createDataFrame([(i, i, t) for i, t in docs], "row long, " + DOCS)
    assert [(r.n_lines, r.removed) for r in line_dedup.repeated_lines(table).collect()] == [(2000, [])] * 60


def test_toxicity_learns_stems_and_reads_clauses(spark, prose):
    # The insult "grubble" is made up for the test; it only stands in texts labelled toxic.
    docs = [(i, " ".join([*prose(i, 60), *(["you", "grubblek", "and", "grubbles"] if i % 4 == 0 else []), *prose(i + 999, 20)])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs += [(400, None), (401, ""), (402, "Such grubblers! You grubble."), (403, " ".join(prose(9, 50_000)))]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS + ", score string")
    model = toxicity.fit_toxicity(table, labels)
    assert any(s.startswith("grubb") for s in model.stems)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table, model).collect()}
    assert got == {i: int((i < 400 and i % 4 == 0) or i == 402) for i, _ in docs}
    assert toxicity.drop_toxic(table, model).where("score = 'x'").count() == sum(not v for v in got.values())
    assert toxicity.fit_toxicity(table, labels.limit(0)).stems == toxicity.ToxicityModel().stems


def test_grammar_tells_aimed_denied_and_reported_insults():
    automaton = toxicity.ToxicityModel().automaton()

    def counts(text):
        return dict(zip(toxicity.PATTERNS, toxicity.patterns_in(text, automaton), strict=True))

    assert counts("You idiot.")["aimed"] == 1
    assert counts("This is not an idiot.")["denied"] == 1
    assert counts("She said: fine. He wrote that the idiot left.")["reported"] == 1
    assert counts("I will kill you. Ich werde dich umbringen. They kill him.") == {"insult": 0, "aimed": 0, "denied": 0, "reported": 0, "threat": 3}
    assert not any(counts("They kill time. He can murder a curry.").values())
    assert counts("You " + "and so on " * 100 + "idiot")["aimed"] == 1
    assert not any(counts("idiotic skill").values())


def test_lines_that_share_too_few_first_shingles_are_not_compared(spark):
    lines = spark.createDataFrame([(1, 10, [1, 2, 3]), (2, 10, [1, 5, 6]), (3, 10, [1, 2, 4])], "set long, n int, heads array<long>")
    assert [tuple(pair) for pair in line_dedup._candidates(lines).collect()] == [(1, 3)]


def test_sketches_leave_every_match_of_lines(spark):
    draws, sets = random.Random(5), {}
    for i in range(60):
        size = draws.choice([1, 5, 46, 200])
        own = draws.sample(range(1 << 40), size)
        sets[2 * i] = own
        sets[2 * i + 1] = own[draws.randrange(size // 4 + 1) :] + draws.sample(range(1 << 40), draws.randrange(size // 9 + 1))
    rows = spark.createDataFrame([(i, s) for i, s in sets.items()], "set long, tokens array<long>")
    tokens = rows.selectExpr("set", "tokens", "size(tokens) n").withColumn("sketch", line_dedup._sketch(rows.tokens))
    pairs = [(2 * i, 2 * j + 1) for i in range(60) for j in {i, (i + 1) % 60}]
    got = {tuple(pair) for pair in line_dedup._alike(spark.createDataFrame(pairs, "a long, b long"), tokens).collect()}
    assert got == {(a, b) for a, b in pairs if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert 10 < len(got) < 60


def test_only_texts_with_lines_to_compare_are_moved(spark):
    texts = spark.range(20_000).selectExpr("id", "xxhash64(id) text_key")
    asked = texts.where("id % 100 = 0")
    kept = {r.id for r in line_dedup._sieved(texts, asked).collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 250
    assert line_dedup._sieved(texts, asked.limit(0)).count() == 0


def test_few_other_texts_pass_however_many_are_asked_for(spark):
    texts = spark.range(4_000_000).selectExpr("id", "xxhash64(id) text_key")
    kept = line_dedup._sieved(texts, texts.where("id % 4 = 0")).selectExpr("count_if(id % 4 = 0)", "count_if(id % 4 > 0)").first()
    assert kept[0] == 1_000_000 and kept[1] < 3_000_000 / 8


def test_lines_to_compare_are_found_without_moving_texts(spark, capsys):
    docs = spark.createDataFrame([(i or None, "\n".join(f"Text {i} line {k}" for k in range(20))) for i in range(500)], DOCS)
    docs = docs.selectExpr("doc_id", "text", "xxhash64(text) text_key")
    firsts = docs.where("doc_id is null or doc_id % 50 = 0").selectExpr("struct(doc_id, 7 as line, text_key) first")
    lines = line_dedup._asked_lines(docs, firsts)
    got = {r.text for r in lines.collect()}
    assert got >= {f"text {i} line 7" for i in range(0, 500, 50)} and len(got) < 15
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        line_dedup._asked_lines(docs, firsts).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
