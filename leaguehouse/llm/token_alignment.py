"""How two tokenizers cut the same documents, as groups of tokens that cover equal bytes.

Both sides' tokens tile a text's UTF-8 bytes. ``merge_asof``, keyed by document, finds for
each token start the other side's token that covers it. Done in both directions, this gives
every overlapping pair once. Where an overlapping pair ends at the same byte, both sides
have a boundary, and the tokens up to there form a group. The last tokens of a group are linked.

Side A is a byte-level BPE and reads a space and the text; side B is a piece model, which
adds that space itself. Names of special tokens inside a text are plain text. A null or
empty text has no tokens, and neither has one that a side doesn't give back byte for byte
(the piece model reads U+2581 as a space).

The tokenizer files are read where the job starts and travel to the tasks with it. Texts are
handled about a megabyte at a time, a longer text alone.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.llm.words import pieces
from leaguehouse.session import store

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
PIECE_BYTES = 1 << 20

#: Columns of an alignment.
ADDED = ["a_ids", "b_ids", "a_counts", "b_counts"]

#: How a byte-level tokenizer splits a text into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The quick encoder can't take white space this long.
_LONG_SPACE = re.compile(r"\s{1000}")


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelBpe:
    """A byte-level BPE from the text of its JSON file."""

    def __init__(self, spec: str):
        import tiktoken
        import tokenizers

        self.exact = tokenizers.Tokenizer.from_str(spec)
        self.exact.encode_special_tokens = True
        model, special = json.loads(spec)["model"], {t["content"] for t in json.loads(spec)["added_tokens"]}
        byte_of = _byte_of_char()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        # Where ids rise with the order of merges they are ranks, and the quick encoder gives the same tokens.
        self.quick = tiktoken.Encoding("quick", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}) if merged == sorted(merged) else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        def one(text: str) -> list[int]:
            if self.quick and not _LONG_SPACE.search(text):
                return self.quick.encode_ordinary(f" {text}")
            return self.exact.encode(f" {text}", add_special_tokens=False).ids

        return [one(t) if t else [] for t in texts]


class PieceModel:
    """A piece model from the bytes of its file."""

    def __init__(self, proto: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(n[3:-1], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _tokens(tokenizer: ByteLevelBpe | PieceModel, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    """The tokens of all texts (doc, no, start, end, id), and which texts they give back."""
    found = tokenizer.encode(texts)
    expected = [f" {t}".encode() if t else b"" for t in texts]
    whole = np.array([b"".join(map(tokenizer.tokens.__getitem__, ids)) == e for ids, e in zip(found, expected, strict=True)], bool)
    counts = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))
    sizes = np.fromiter(map(len, tokenizer.tokens), np.int64, len(tokenizer.tokens))[ids]
    doc = np.repeat(np.arange(len(texts)), counts)
    # Places count on from text to text, so that they rise over the whole frame.
    before = np.concatenate([[0], np.cumsum([len(e) + 1 for e in expected])[:-1]]) if texts else np.zeros(0, np.int64)
    ends = np.cumsum(sizes)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]) if texts else np.zeros(0, np.int64)
    ends += (before - np.concatenate([[0], ends])[first])[doc]
    frame = pd.DataFrame({"doc": doc, "start": ends - sizes, "end": ends, "id": ids})
    return frame, whole


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All overlapping pairs of tokens of two frames (doc, start, end, ...; sorted by start),
    as positions ``a`` and ``b`` in the frames."""
    a = pd.DataFrame({"doc": a["doc"], "start": a["start"], "a": np.arange(len(a))})
    b = pd.DataFrame({"doc": b["doc"], "start": b["start"], "b": np.arange(len(b)), "b_start": b["start"]})
    covering_b = pd.merge_asof(a, b, on="start", by="doc")
    covering_a = pd.merge_asof(b, a.assign(a_start=a["start"]), on="start", by="doc")
    # Tokens that start together were found from the first side already.
    return pd.concat([covering_b[["a", "b"]], covering_a.loc[covering_a["a_start"] != covering_a["b_start"], ["a", "b"]]])


@lru_cache(maxsize=1)
def _sides(spec: str, proto: bytes) -> dict[str, ByteLevelBpe | PieceModel]:
    """Both tokenizers, built once for all tasks of a Python worker."""
    return {"a": ByteLevelBpe(spec), "b": PieceModel(proto)}


def aligned(batches: Iterator[pa.RecordBatch], spec: str, proto: bytes, text: str, keep: list[str]) -> Iterator[pa.RecordBatch]:
    """The alignment of each text of ``batches``; see ``align_tokens``."""
    sides = _sides(spec, proto)
    for whole in batches:
        for batch in pieces(whole, text, PIECE_BYTES):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            found = {side: _tokens(tokenizer, texts) for side, tokenizer in sides.items()}
            sound = found["a"][1] & found["b"][1]
            tokens = {side: frame[sound[frame["doc"]]].reset_index(drop=True) for side, (frame, _) in found.items()}
            pairs = overlaps(tokens["a"], tokens["b"])
            place = {side: pairs[side].to_numpy() for side in sides}
            together = tokens["a"]["end"].to_numpy()[place["a"]] == tokens["b"]["end"].to_numpy()[place["b"]]
            arrays = {}
            for side, frame in tokens.items():
                last = np.sort(place[side][together])  # the last token of each group
                starts = np.searchsorted(frame["doc"], np.arange(len(texts) + 1))
                arrays[f"{side}_ids"] = pa.ListArray.from_arrays(starts.astype(np.int32), frame["id"].to_numpy(np.int32))
                groups = np.searchsorted(frame["doc"].to_numpy()[last], np.arange(len(texts) + 1))
                arrays[f"{side}_counts"] = pa.ListArray.from_arrays(groups.astype(np.int32), np.diff(last, prepend=-1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(arrays[c] for c in ADDED)], names=[*keep, *ADDED])


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The contents of both tokenizer files in ``folder`` (TOKENIZER_DIR if not given)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as byte_level, open(os.path.join(folder, PIECE_FILE), "rb") as piece:
        return byte_level.read(), piece.read()


def align_tokens(docs: DataFrame, tokenizers: tuple[str, bytes], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row (all but the text if not given), both sides'
    token ids in order, and how many of them each group takes: a_ids, b_ids, a_counts,
    b_counts. Input columns with these names are replaced."""
    keep = [c for c in (keep if keep is not None else docs.columns) if c not in (text, *ADDED)]
    spec, proto = tokenizers
    source = docs.select(*keep, F.col(text).cast("string").alias(text))
    empty = {c: F.array().cast("array<int>") for c in ADDED}
    return source.mapInArrow(lambda batches: aligned(batches, spec, proto, text, keep), source.select(*keep).withColumns(empty).schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, a hash of the groups and the distinct links of each aligned document."""
    names: np.ndarray = np.zeros(0, "S1")
    spelled: dict[bytes, np.ndarray] = {}
    for batch in batches:
        ids, counts = ({s: batch.column(f"{s}_{what}") for s in "ab"} for what in ("ids", "counts"))
        values = {s: ids[s].flatten().to_numpy().astype(np.int64) for s in "ab"}
        sizes = {s: counts[s].flatten().to_numpy().astype(np.int64) for s in "ab"}
        ends = {s: np.cumsum(sizes[s]) for s in "ab"}
        # Written out, a group is its A ids, then its B ids; the last id of each carries the mark that follows.
        most = max([int(v.max()) for v in values.values() if len(v)], default=0)
        if most >= len(names):
            names = np.arange(2 * most + 1).astype(f"S{len(str(2 * most))}")
            spelled = {mark: np.char.add(names, mark) for mark in (b",", b"|", b";")}
        written = np.empty(len(values["a"]) + len(values["b"]), spelled[b","].dtype)
        for side, mark in (("a", b"|"), ("b", b";")):
            part = spelled[b","][values[side]]
            part[ends[side] - 1] = spelled[mark][values[side][ends[side] - 1]]
            other = ends["b"] - sizes["b"] if side == "a" else ends["a"]
            written[np.arange(len(part)) + np.repeat(other, sizes[side])] = part
        starts = ids["a"].offsets.to_numpy() - ids["a"].offsets[0].as_py() + ids["b"].offsets.to_numpy() - ids["b"].offsets[0].as_py()
        texts = [written[lo:hi].tobytes().translate(None, b"\0")[:-1] for lo, hi in zip(starts, starts[1:], strict=False)]
        links = (values["a"][ends["a"] - 1] << 32) | values["b"][ends["b"] - 1]
        groups = counts["a"].offsets.to_numpy() - counts["a"].offsets[0].as_py()
        distinct = [np.unique(links[lo:hi], return_counts=True) for lo, hi in zip(groups, groups[1:], strict=False)]
        offsets = np.concatenate([[0], np.cumsum([len(pairs) for pairs, _ in distinct])]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, np.concatenate(part).astype(np.int64)) for part in zip(*distinct, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(np.diff(x.offsets.to_numpy()).astype(np.int64)) for x in (ids["a"], ids["b"], counts["a"])),
             pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts]), *lists],
            names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"],
        )


def alignment_digest(docs: DataFrame, tokenizers: tuple[str, bytes]) -> DataFrame:
    """Size of each document's alignment, a hash of its groups, and how usual its links are.

    Returns doc_id; n_a, n_b, n_groups and n_links; count_sum, the sum over the links of how
    many links of all documents join the same two ids; n_best, the links whose count no other
    A id reaches with that B id; groups_sha256, of the groups as ``a1,a2|b1;a3|b2,b3``.

    The counts are sent to all tasks. Of two linked tokens one ends with the other, so there
    are at most as many pairs as the two vocabularies have bytes, whatever the corpus.
    """
    spec, proto = tokenizers
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = store(source.mapInArrow(
        lambda batches: _digests(aligned(batches, spec, proto, "text", ["doc_id"])),
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>",
    ).withColumn("row", F.monotonically_increasing_id()), "token-links")
    links = found.select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("*", "link.*").drop("link")
    counts = links.where("pairs is not null").groupBy("pairs").agg(F.sum("times").alias("count"))
    counts = store(counts, "link-counts")
    b_id = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))
    best = counts.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("best"))
    known = counts.withColumn("b_id", b_id).join(best, "b_id").select("pairs", "count", (F.col("count") == F.col("best")).alias("is_best"))
    scored = links.join(F.broadcast(known), "pairs", "left")
    return scored.groupBy("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256").agg(
        F.coalesce(F.sum(F.when(F.col("is_best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("count") * F.col("times")), F.lit(0)).alias("count_sum"),
    ).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data: str) -> DataFrame:
    """Alignment of all ``documents`` between the two tokenizers in TOKENIZER_DIR."""
    return alignment_digest(spark.read.parquet(f"{data}/documents.parquet"), read_tokenizers())
