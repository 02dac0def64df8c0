"""Token alignment against a plain version that encodes whole texts one by one."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclestat.llm import token_alignment
from cyclestat.llm.token_alignment import align_tokens, common_ends, merge_cuts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def file(name):
    with open(os.path.join(FOLDER, name), "rb") as f:
        return f.read()


def plain(rows):
    """Every text by the tokenizers' own libraries, groups by comparing all ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letter = {c: i for c, i in token_alignment._byte_letters().items()}
    found = []
    for doc_id, text in rows:
        whole = (" " + (text or "")).encode()
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(letter[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups = []
        if text and b"".join(bytes_a) == whole == b"".join(bytes_b):
            ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]).tolist(), np.cumsum([len(t) for t in bytes_b]).tolist()
            start = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
                start = end
        found.append((doc_id, groups))
    holders = Counter(pair for _, groups in found for pair in {(i, j) for x, y in groups for i in x for j in y})
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    out = []
    for doc_id, groups in found:
        links = [(i, j) for x, y in groups for i in x for j in y]
        named = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((
            doc_id, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links), hashlib.sha256(named.encode()).hexdigest() if named else "",
        ))
    return sorted(out, key=repr)


ODD = [
    "The quick brown fox can't jump over 1234567 lazy dogs!", "The quick brown fox", "The quick brown fox", "  two  blanks   and more  ", " ", "\n", "a\n b\t\tc \n",
    "Straße naïve café 日本語の文章 🙂🙂 ñandú", "no break  blank  wide 　 x", "a ▁ sign that the piece model reads as a blank", "<|endoftext|> and <s> are plain text </s>",
    "", None, "nul\x00byte", "x" * 3000, "aaaa aaaa aaaaaaaa" * 50, "ends with white space \n\n", "   starts with it", "ends with one blank ", "é ",
]


def test_equals_plain_version(spark, documents, monkeypatch):
    rows = [(i, text) for i, text in enumerate(ODD)] + [(None, "no id"), (3, ODD[3])]
    docs = documents([(i, text, "en", "s") for i, text in rows]).repartition(3)
    got = align_tokens(docs, file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows)
    assert align_tokens(docs.limit(0), file("byte_bpe_50k.json"), file("piece_bpe_32k.model")).count() == 0


def test_small_blocks_and_long_texts_give_the_same(spark):
    import pyarrow as pa

    aligner = token_alignment.Aligner(
        token_alignment.ByteLevelTokenizer(file("byte_bpe_50k.json")), token_alignment.PieceTokenizer(file("piece_bpe_32k.model"))
    )
    texts = ["word of a very long text, " * 20_000, *[t for t in ODD if t]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    hashes = lambda size: [h for _, block in token_alignment.text_blocks(batch, size) for h in token_alignment.align_block(aligner, block)["hashes"]]
    assert len(list(token_alignment.text_blocks(batch, 10))) > 5
    assert hashes(10) == hashes(1 << 30)


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60), min_size=1), st.sets(st.integers(1, 60), min_size=1), st.integers(1, 9))
def test_pieces_of_a_merge(a, b, work):
    a, b = np.array(sorted(a | {61})), np.array(sorted(b | {61}))
    cuts_a, cuts_b = merge_cuts(a, b, work)
    assert (np.diff(cuts_a) + np.diff(cuts_b)).max() <= work + 2 and (np.diff(cuts_a) >= 0).all() and (np.diff(cuts_b) >= 0).all()
    ends_a, ends_b = common_ends(a, b, work)
    assert a[ends_a - 1].tolist() == b[ends_b - 1].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
