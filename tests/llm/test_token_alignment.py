import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from leaguehouse.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, _byte_of_char, align_tokens, alignment_digest, read_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "The brown fox isn't here, says Zoë.", "The brown fox isn't here, says Zoë.", None, "", " ", "  two  spaces\n\n", "naïve 日本語 🙂 text", "a▁b",
    "no <|endoftext|> or <s> here </s>", "\x00\x07 control", "word" * 5000, " " * 30_000 + "x", "Übergrößenträger, donc l'été", "<0x41> plain",
]


def token_bytes():
    byte_of = _byte_of_char()
    a = Tokenizer.from_file(os.path.join(FOLDER, BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_FILE))

    def both(text):
        left = a.encode(f" {text}", add_special_tokens=False)
        right = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        right = [(i, bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in right]
        return [(i, bytes(byte_of[c] for c in t)) for i, t in zip(left.ids, left.tokens, strict=True)], right

    return both


def groups_of(text, both):
    """Groups by walking along both sides, one token at a time."""
    sides = both(text) if text else ([], [])
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return []
    groups, places, at = [([], [])], [0, 0], [0, 0]
    while at != [len(sides[0]), len(sides[1])]:
        behind = 0 if places[0] < places[1] or (places[0] == places[1] and not groups[-1][0]) else 1
        token, spelled = sides[behind][at[behind]]
        groups[-1][behind].append(token)
        places[behind] += len(spelled)
        at[behind] += 1
        if places[0] == places[1] and all(groups[-1]):
            groups.append(([], []))
    return groups[:-1]


@pytest.fixture(scope="module")
def expected():
    both = token_bytes()
    return [groups_of(t, both) for t in TEXTS]


def test_groups_equal_a_walk_over_the_tokens(spark, expected):
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, a_ids int")
    found = {r.doc_id: r for r in align_tokens(docs, read_tokenizers()).collect()}
    assert len(found) == len(TEXTS) and found[0].source == "kept"
    for i, groups in enumerate(expected):
        for side, ids, counts in ((0, found[i].a_ids, found[i].a_counts), (1, found[i].b_ids, found[i].b_counts)):
            assert ids == [token for g in groups for token in g[side]], TEXTS[i]
            assert counts == [len(g[side]) for g in groups]


def test_digest_counts_links_over_all_documents(spark, expected):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0])]
    found = alignment_digest(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), read_tokenizers()).collect()
    assert len(found) == len(rows)
    all_groups = [*expected, expected[0]]
    links = [[(a[-1], b[-1]) for a, b in groups] for groups in all_groups]
    counts = Counter(pair for of_doc in links for pair in of_doc)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    by_id = {r.doc_id: r for r in found}
    for (doc_id, _), groups, pairs in zip(rows, all_groups, links, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert tuple(by_id[doc_id]) == (
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(pairs),
            sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


def test_no_documents(spark):
    assert alignment_digest(spark.createDataFrame([], "doc_id long, text string"), read_tokenizers()).count() == 0
