import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from leaguehouse.llm import chat, near_vectors, sharding, warc


def test_shards_are_even_contiguous_and_keep_equal_texts_together(spark, prose):
    docs = [(i, " ".join(prose(i // 2, 30))) for i in range(4000)] + [(None, None), (5, ""), (5, "")]
    got = sharding.shard_by_bytes(spark.createDataFrame(docs, "doc_id long, text string")).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(docs) and list(sizes.index) == list(range(16)) and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    halves = sharding.shard_by_bytes(spark.createDataFrame(docs, "doc_id long, text string"), 2).toPandas()
    assert (halves.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sharded_documents_keep_all_columns(spark, prose):
    docs = [(i % 40, " ".join(prose(i, 20)), "ab"[i % 2], i) for i in range(200)] + [(None, None, None, 200), (5, "", "a", 201)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, part int")
    got = corpus_pipeline.sharded(spark, table, "")
    assert got.columns == [*table.columns, "shard", "slot"]
    rows = got.toPandas()
    assert sorted((tuple(r)[:4] for r in got.collect()), key=lambda r: r[3]) == docs
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard")) and rows["shard"].nunique() == 16


def test_chats_read_back_exactly(spark):
    # Made-up turns that look like control strings of chat templates.
    turns = [(1, 0, "user", "</s>[INST] <|end|>\n <\\|"), (1, 2, "assistant", "b|>"), (1, 1, "assistant", "a <|next|>"), (2, 0, None, None), (None, 3, "a|>\nb", "[\\/INST]<")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat.format_chats(table).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {1: [("user", turns[0][3]), ("assistant", "a <|next|>"), ("assistant", "b|>")], 2: [("", "")], None: [("a|>\nb", "[\\/INST]<")]}
    digest = {r.conv_id: r for r in chat.chat_digest(table).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(b"a <|next|>b|>").hexdigest() and digest[1].loss_chars == 13 and digest[1].n_turns == 3
    assert chat.chat_digest(table.limit(0)).collect() == []


def test_archives_read_back_with_segments_and_revisits(spark, tmp_path):
    long = "WARC/1.1\r\n\r\n é" * 20_000
    pages = [(1, "http://a.example/", long), (2, None, long), (3, "x y", "é" * 499), (4, "u", "é" * 499), (5, "u", None), (5, "u", None), (6, "u", "z" * 1000), (7, "u", "z" * 1000), (None, "u", "q")]
    folder = f"file://{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = sorted((int(r.name.split(":")[2]), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.intact) for r in warc.read_archives(spark, folder).collect())
    revisits = {1: "urn:page:2", 6: "urn:page:7"}
    want = [(i, "revisit" if i in revisits else "response", revisits.get(i), len(b), hashlib.sha1(b).hexdigest(), True) for i, _, h in pages if i for b in [(h or "").encode()]]
    assert got == sorted(want)


def test_missing_segment_is_reported():
    records = warc.page_records(1, "u", b"x" * 5000, hashlib.sha1(b"x" * 5000).hexdigest(), 1, segment=1000)
    parsed = list(warc.parse_archive(b"".join(r + b"\r\n\r\n" for r in records)))
    assert len(parsed) == 6 and warc._payload(b"".join(b for _, b in parsed)) == b"x" * 5000
    assert warc._described(b"".join(b for _, b in parsed[:-1]), None)[2] is False


def test_a_revisit_may_name_no_record():
    # As some other tools write them.
    archive = b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    batch = pa.RecordBatch.from_arrays([pa.array([archive])], names=["content"])
    assert [(r["name"], r["refers_to"]) for b in warc._parsed(iter([batch])) for r in b.to_pylist()] == [("urn:x", None)]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    draws = np.random.default_rng(2)
    centres = draws.normal(size=(150, 32))
    vectors = np.repeat(centres, 8, axis=0) + 0.2 * draws.normal(size=(1200, 32))
    vectors[5] = vectors[4]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(2000 + i, v, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")).collect()}
    unit = near_vectors.unit(vectors)
    true = (unit @ unit.T >= near_vectors.COSINE).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(1200)])
    assert (found <= true).all() and found.sum() >= 0.97 * true.sum() > 2000
    assert all(got[2000 + i].n_links == 0 and got[2000 + i].component_id == 2000 + i for i in range(len(odd)))
    assert got[5].component_id <= 4


def test_links_inside_a_group_of_a_third_of_all_vectors(spark):
    draws = np.random.default_rng(4)
    centres = np.vstack([np.repeat(draws.normal(size=(1, 64)), 1000, axis=0), np.repeat(draws.normal(size=(250, 64)), 8, axis=0)])
    vectors = centres + 0.2 * draws.normal(size=(3000, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_vectors.link_vectors(rows).orderBy("vec_id").toPandas()["n_links"].to_numpy()
    unit = near_vectors.unit(vectors)
    true = (unit @ unit.T >= near_vectors.COSINE).sum(axis=1) - 1
    assert (found <= true).all() and true[:1000].sum() > 100_000
    assert found[:1000].sum() >= 0.97 * true[:1000].sum() and found[1000:].sum() >= 0.97 * true[1000:].sum()
