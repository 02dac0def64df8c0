"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers see a blank and the text. Where a token of A and a token of B end at
the same byte, a group of tokens ends. Tokens of one group belong together: they are
linked. Neither tokenizer joins the end of a word with the blank behind it, so every
group lies inside one word, and every different word of a block of texts is encoded and
aligned once.

The merge of A's and B's token ends is divided into pieces of equal work: a binary
search on evenly spaced diagonals of the merge finds how many ends of each side lie
before each cut. Every piece finds the common ends among its own tokens. A group that
reaches over a cut is closed by the first common end of a later piece.

How often an id pair is linked is counted in documents. Each block of texts adds up its
own pairs, asks for their corpus-wide counts, and gets them back by a shuffle. So a pair
that every document holds is one row per block.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.storage import read_table, stored

#: Texts are aligned together until they add up to this many bytes.
BLOCK_BYTES = 4 << 20
#: Token ends, of both sides together, that one piece of the merge holds.
PIECE_ENDS = 1 << 18

STATS = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the other bytes in turn from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


#: How a byte-level BPE divides a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words encoded in one call.
WORDS_AT_ONCE = 1000


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the lists, and how many lie before each list."""
    borders = np.append(0, np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists))))
    return np.fromiter(chain.from_iterable(lists), np.int64, borders[-1]), borders


class ByteLevelTokenizer:
    """A byte-level BPE given by the contents of its JSON file. Its ids have to be in
    the order of its merges."""

    def __init__(self, content: bytes):
        from tiktoken import Encoding

        described, letters = json.loads(content), _byte_letters()
        vocabulary = described["model"]["vocab"]
        extra = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.token_bytes = [b""] * (max([*vocabulary.values(), *extra.values()]) + 1)
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in extra}
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in extra.items())]:
            self.token_bytes[i] = token
        merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in described["model"]["merges"]]
        splitter = described["pre_tokenizer"]
        if described["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or [vocabulary[m] for m in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("not a plain byte-level BPE with ids in the order of its merges")
        self.encoding = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.array([len(t) for t in self.token_bytes])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words' tokens, and numbers of tokens before each word."""
        ids, borders = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            found = np.array(self.encoding.encode_ordinary("".join(some)), np.int64)
            word_ends, ends = np.cumsum([len(w.encode()) for w in some]), np.cumsum(self.sizes[found])
            border = np.searchsorted(ends, word_ends, "right")
            if not np.array_equal(ends[border - 1], word_ends):  # white space at the end of one joined that of the next
                found, border = _flat([self.encoding.encode_ordinary(w) for w in some])
                border = border[1:]
            ids.append(found)
            borders.append(borders[-1][-1] + border)
        return np.concatenate(ids), np.concatenate(borders)


class PieceTokenizer:
    """A piece model with byte fallback, given by the contents of its file. It puts a
    blank before each text by itself. No piece may have a blank behind a letter."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces reach over the end of a word")
        self.blank = [self.model.piece_to_id("▁")]
        self.token_bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(t) for t in self.token_bytes])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words' tokens, and numbers of tokens before each word."""
        # The model puts no blank before nothing, but a text may end with a lone one.
        return _flat([ids or self.blank for ids in self.model.encode([w[1:] for w in words], num_threads=1)])


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster on whole numbers than np.unique."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])[: len(x)]]


def word_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places at which a word starts: texts start there, or a blank follows something
    other than white space. Words keep the white space before them.

    After a character that is encoded like white space beyond ASCII, none starts.
    """
    before = data[:-1]
    starts = np.ones(len(data) + 1, bool)
    starts[1:-1] = (data[1:] == 0x20) & (before > 0x20) & (before != 0x7F)
    beyond = np.flatnonzero(starts[1:-1] & (before >= 0x80))
    wide = (data[np.maximum(beyond - 1, 0)] == 0xC2) | np.isin(data[np.maximum(beyond - 2, 0)], [0xE1, 0xE2, 0xE3])
    starts[beyond[wide] + 1] = False
    starts[offsets] = True
    return np.flatnonzero(starts)


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """How many values of the sorted arrays ``a`` and ``b`` lie before each cut that
    divides their merge into pieces of ``work`` values. Equal values stay together, so
    a piece may have one value more."""
    diagonal = np.arange(work, len(a) + len(b), work)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        ahead = np.zeros(len(diagonal), bool)
        ahead[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    from_a, from_b = low, diagonal - low
    split = (from_a > 0) & (from_b < len(b))
    split[split] = a[from_a[split] - 1] == b[from_b[split]]
    return np.concatenate([[0], from_a, [len(a)]]), np.concatenate([[0], from_b + split, [len(b)]])


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of tokens of A and of B up to each common end of the sorted ends."""
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    cuts_a, cuts_b = merge_cuts(a, b, work)
    for a0, a1, b0, b1 in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
        if a1 > a0 and b1 > b0:
            place = np.minimum(np.searchsorted(b[b0:b1], a[a0:a1]), b1 - b0 - 1)
            same = np.flatnonzero(b[b0:b1][place] == a[a0:a1])
            found_a.append(a0 + same + 1)
            found_b.append(b0 + place[same] + 1)
    return np.concatenate(found_a), np.concatenate(found_b)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring borders."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[borders])


class Aligner:
    """Aligns different words, given as an Arrow array of texts that start with a blank."""

    def __init__(self, a: ByteLevelTokenizer, b: PieceTokenizer):
        self.tokenizers = (a, b)
        self.bytes = [pa.array(t.token_bytes, pa.large_binary()) for t in (a, b)]
        # Every id as text, with each sign that can follow it in a group.
        self.names = pa.array([f"{i}{sign}" for t, signs in ((a, ",|"), (b, ",;")) for i in range(len(t.token_bytes)) for sign in signs], pa.large_string())

    def encoded(self, words: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of all words' tokens and numbers of tokens before each word, for A and B,
        and which words both tokenizers give back byte by byte. Others get no tokens."""
        texts = words.to_pylist()
        ids, borders, right = [], [], np.ones(len(texts), bool)
        for tokenizer, table in zip(self.tokenizers, self.bytes):
            for found, to in zip(tokenizer.encode(texts), (ids, borders)):
                to.append(found)
            joined = table.take(pa.array(ids[-1]))
            ends = np.frombuffer(joined.buffers()[1], np.int64)[borders[-1]] if len(joined) else np.zeros(len(texts) + 1, np.int64)
            if len(texts):
                rebuilt = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), joined.buffers()[2] or pa.py_buffer(b"")])
                right &= pa.compute.equal(rebuilt, words.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        for side in range(2):
            size = np.diff(borders[side])
            ids[side] = ids[side][np.repeat(right, size)]
            borders[side] = np.append(0, np.cumsum(size * right))
        return ids, borders, right

    def align(self, words: pa.Array) -> dict:
        """For every word: counts of tokens, groups and links, its groups as text, and
        whether it could be encoded. For all links of all words: the id pairs."""
        (a, b), (words_a, words_b), right = self.encoded(words)
        sizes_a, sizes_b = (t.sizes for t in self.tokenizers)
        ends_a, ends_b = common_ends(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))
        in_a, in_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        groups = np.searchsorted(ends_a, words_a, "right")
        groups[0] = 0

        # A group's tokens of A come first, then those of B.
        name = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[ends_a - 1] = last_b[ends_b - 1] = True
        name[np.arange(len(a)) + np.repeat(ends_b - in_b, in_a)] = a * 2 + last_a
        name[np.arange(len(b)) + np.repeat(ends_a, in_b)] = (b + len(sizes_a)) * 2 + last_b
        named = self.names.take(pa.array(name))
        text_ends = np.frombuffer(named.buffers()[1], np.int64)[words_a + words_b] if len(named) else np.zeros(len(words) + 1, np.int64)

        links = in_a * in_b
        of_a = np.repeat(np.arange(len(a)), np.repeat(in_b, in_a))
        of_b = ragged(np.repeat(ends_b - in_b, in_a), np.repeat(in_b, in_a))
        link_borders = np.append(0, np.cumsum(links))[groups]
        return {
            "right": right, "link_borders": link_borders, "pairs": a[of_a] << 32 | b[of_b],
            "stats": np.stack([np.diff(words_a), np.diff(words_b), np.diff(groups), np.diff(link_borders)]),
            "groups": pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(text_ends), named.buffers()[2] or pa.py_buffer(b"")]),
        }


def text_blocks(batch: pa.RecordBatch, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(doc_id, blank and text) of neighbouring rows of about ``size`` bytes. An empty
    or null text stays empty."""
    texts = batch.column("text").fill_null("").cast(pa.large_string())
    length = pa.compute.binary_length(texts).to_numpy()
    block = np.cumsum(length) // size
    for start, end in zip(*(lambda at: (at, np.append(at[1:], len(length))))(np.flatnonzero(np.diff(block, prepend=-1)))):
        some = texts.slice(start, end - start)
        blank = pa.compute.if_else(pa.compute.equal(pa.compute.binary_length(some), 0), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
        yield batch.column("doc_id").slice(start, end - start), pa.compute.binary_join_element_wise(blank, some, pa.scalar("", pa.large_string()))


def align_block(aligner: Aligner, texts: pa.Array) -> dict:
    """Everything about a block of texts but the counts of other blocks: for every text
    its words, counts and the hash of its groups; for every word its links; for every id
    pair the number of texts that hold it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    borders = word_borders(data, offsets) if len(data) else np.zeros(1, np.int64)
    spelled = pa.Array.from_buffers(pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int64)), texts.buffers()[2] or pa.py_buffer(b"")])
    encoded = spelled.dictionary_encode()
    words, first = encoded.indices.to_numpy().astype(np.int64), np.searchsorted(borders, offsets)
    found = aligner.align(encoded.dictionary)

    # A text with a word that can't be given back has no tokens at all.
    right = sums(~found["right"][words], first) == 0
    kept = np.repeat(right, np.diff(first))
    words, first = words[kept], np.append(0, np.cumsum(np.diff(first) * right))
    stats = np.stack([sums(s[words], first) for s in found["stats"]])

    hashes = []
    for start in range(0, len(texts), 256):
        some = first[start : start + 257]
        joined = found["groups"].take(pa.array(words[some[0] : some[-1]]))
        if len(joined):
            ends, named = np.frombuffer(joined.buffers()[1], np.int64)[some - some[0]], memoryview(joined.buffers()[2] or b"")
        else:
            ends, named = np.zeros(len(some), np.int64), memoryview(b"")
        hashes += [hashlib.sha256(named[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends.tolist(), ends[1:].tolist())]

    pairs = distinct(found["pairs"])
    pair = np.searchsorted(pairs, found["pairs"])
    holders = np.zeros(len(pairs), np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    n_links = np.diff(found["link_borders"])
    for start in range(0, len(texts), 1024):
        some = slice(first[start], first[min(start + 1024, len(texts))])
        once = distinct(text[some] * len(n_links) + words[some])
        held, word = np.divmod(once, max(len(n_links), 1))
        at = ragged(found["link_borders"][word], n_links[word])
        holders += np.bincount(distinct(np.repeat(held, n_links[word]) * len(pairs) + pair[at]) % max(len(pairs), 1), minlength=len(pairs))
    return {"words": words, "first": first, "stats": stats, "hashes": hashes, "pairs": pairs, "holders": holders, "pair": pair, "link_borders": found["link_borders"]}


ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, words array<int>,"
    " pairs array<long>, holders array<long>, link_borders array<int>, link_pairs array<int>"
)


def aligned_texts(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """One row per text, with its block. The first row of a block also has the block's
    id pairs, the number of texts that hold each, and the links of each word."""
    contents = docs.sparkSession.sparkContext.broadcast((a, b))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            for ids, texts in text_blocks(batch):
                aligner = aligner or Aligner(ByteLevelTokenizer(contents.value[0]), PieceTokenizer(contents.value[1]))
                found = align_block(aligner, texts)
                lists = lambda name, kind: pa.array([found[name], *[None] * (len(texts) - 1)], pa.list_(kind))
                found["link_pairs"] = found["pair"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(texts), block)), ids.cast(pa.int64()), *map(pa.array, found["stats"]), pa.array(found["hashes"], pa.string()),
                    pa.ListArray.from_arrays(pa.array(found["first"].astype(np.int32)), pa.array(found["words"].astype(np.int32))),
                    lists("pairs", pa.int64()), lists("holders", pa.int64()), lists("link_borders", pa.int32()), lists("link_pairs", pa.int32()),
                ], names=[c.split()[0] for c in ALIGNED.split(", ")])
                block += 1

    return docs.select("doc_id", "text").mapInArrow(rows, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): the number of documents that hold each linked id pair, and
    whether no pair with the same id of A is in more documents."""
    pairs = aligned.where("pairs is not null").select(F.inline(F.arrays_zip("pairs", "holders")))
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("count")).where("count > 0")
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _scored(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Links of every text of a block that are their A id's best, and the sum of all
    links' counts."""
    texts = texts.combine_chunks()
    # The row that has the block's links
    holder = int(np.flatnonzero(texts.column("pairs").is_valid().to_numpy())[0])
    block = {c: texts.column(c)[holder].values.to_numpy() for c in ("pairs", "link_borders", "link_pairs")}
    place = np.searchsorted(block["pairs"], counts.column("pair").to_numpy())
    words = texts.column("words").combine_chunks()
    words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
    offsets, flat = words.offsets.to_numpy(), words.values.to_numpy()
    out = texts.select(["doc_id", *STATS])
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        value = np.zeros(len(block["pairs"]), np.int64)
        value[place] = counts.column(column).to_numpy()
        of_word = sums(value[block["link_pairs"]], block["link_borders"])
        out = out.append_column(name, pa.array(sums(of_word[flat], offsets)))
    return out.append_column("groups_sha256", texts.column("groups_sha256"))


def align_tokens(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """Alignment of the tokens of ``a``, a byte-level BPE, and ``b``, a piece model,
    both given by the contents of their files, for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an A and a B token
    in one group), n_best (links whose id pair is in as many documents as any other pair
    of their A id), count_sum (documents with the id pair, summed over the links) and
    groups_sha256, the hash of all groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte,
    have zeros and an empty hash. Repeated rows are documents of their own. Other
    columns are not read. An empty table gives an empty result.
    """
    aligned = stored(aligned_texts(docs, a, b), "aligned")
    asked = aligned.where("pairs is not null").select(F.col("block").alias("asking"), F.explode("pairs").alias("pair"))
    known = asked.join(link_counts(aligned), "pair")
    return aligned.groupBy("block").cogroup(known.groupBy("asking")).applyInArrow(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def documents_with_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the 50k byte-level BPE with the 32k piece model over all documents.
    The tokenizers lie in ``tokenizer_dir``, or where TOKENIZER_DIR says."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    contents = [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, sf_dir, "documents"), *contents)
