"""How the tokens of two tokenizers line up: byte-level BPE on one side, sentence pieces on the other.

Both cut the same bytes. Where tokens of both end at the same byte, a text can be cut in two, and each half again, until no
shared end is left inside: those leaves are the smallest groups of tokens that stand for the same bytes. The last tokens of
a group are linked. Links are counted over the whole corpus, which shows the usual partner of each token.

No token of either side goes on from a visible character to a space or line end, so texts are first cut there, and each distinct
stretch is encoded and aligned once a task.

As linked tokens end alike, the shorter one is an ending of the longer. Two vocabularies therefore allow fewer links than
all their tokens have bytes, however large the corpus, so the table of counts can be sent to every executor.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.session import materialize, scratch_tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: A space or line end, and all that follows up to the next one after a visible character.
STRETCH = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
REMEMBERED = 200_000  # stretches of up to LONGEST characters that a task keeps; the others are aligned anew
LONGEST = 64
CHUNK = 1 << 20  # characters of which new stretches are encoded together
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links map<long, long>"


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token id, whose entries spell each byte as one printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for entry, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(value[c] for c in entry) if all(c in value for c in entry) else entry.encode()
    return tokens


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece id; pieces such as ``<0x0A>`` are single bytes."""
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


def _outward(first: int, last: int) -> Iterator[int]:
    """The numbers from ``first`` to before ``last``, those near the middle first."""
    middle = (first + last) // 2
    for step in range(last - first):
        yield middle + (step // 2 if step % 2 == 0 else -(step + 1) // 2)


def leaf_groups(ends_a: Sequence[int], ends_b: Sequence[int]) -> list[tuple[int, int]]:
    """The last token on both sides of every smallest group, in order.

    The arguments are the ends of all tokens of one text, the last of which are equal.
    """
    leaves, halves = [], [(0, len(ends_a) - 1, 0, len(ends_b) - 1)]
    while halves:
        first_a, last_a, first_b, last_b = halves.pop()
        if first_b < last_b:
            for i in _outward(first_a, last_a):
                j = bisect_left(ends_b, ends_a[i], first_b, last_b)
                if ends_b[j] == ends_a[i]:
                    halves += [(i + 1, last_a, j + 1, last_b), (first_a, i, first_b, j)]
                    break
            else:
                leaves.append((last_a, last_b))
        else:
            leaves.append((last_a, last_b))
    return leaves


def _ends(tokens: list[int], content: list[bytes]) -> list[int]:
    end = 0
    return [end := end + len(content[i]) for i in tokens]


class Aligner:
    """Aligns texts under one pair of tokenizers, given as the contents of their files."""

    def __init__(self, byte_tokenizer: bytes, piece_tokenizer: bytes):
        self.a = Tokenizer.from_str(byte_tokenizer.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer)
        self.bytes_a, self.bytes_b = byte_level_tokens(self.a), piece_tokens(self.b)
        if any(re.search(r"[^\s\ufffd][ \n]", token.decode(errors="replace")) for token in self.bytes_a + self.bytes_b):
            raise ValueError("a token goes on from a visible character to a space or line end")
        self.names = [*map(str, range(max(len(self.bytes_a), len(self.bytes_b))))]
        self.before = self.b.encode("x")  # put before each stretch, as texts get a space only at their start
        # What is known of each stretch: its tokens on both sides as one number, its groups as text, and its links.
        self.sizes: dict[str, int] = {}
        self.written: dict[str, bytes] = {}
        self.links: dict[str, list[int]] = {}
        self.unlike: set[str] = set()  # stretches that a tokenizer doesn't reproduce

    def _learn(self, stretch: str, a: list[int], b: list[int]) -> None:
        content = stretch.encode()
        if not content == b"".join([self.bytes_a[i] for i in a]) == b"".join([self.bytes_b[i] for i in b]):
            self.unlike.add(stretch)
        groups, links, next_a, next_b, names = [], [], 0, 0, self.names
        if stretch not in self.unlike:
            for i, j in leaf_groups(_ends(a, self.bytes_a), _ends(b, self.bytes_b)):
                side_a = names[a[i]] if i == next_a else ",".join([names[k] for k in a[next_a:i + 1]])
                side_b = names[b[j]] if j == next_b else ",".join([names[k] for k in b[next_b:j + 1]])
                groups.append(f"{side_a}|{side_b}")
                links.append(a[i] << 32 | b[j])
                next_a, next_b = i + 1, j + 1
        self.sizes[stretch], self.written[stretch], self.links[stretch] = len(a) << 32 | len(b), ";".join(groups).encode(), links

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """The columns of ``ALIGNED`` but for ``doc_id``, for some texts."""
        stretches = [STRETCH.findall(" " + text) if text else [] for text in texts]
        if len(self.sizes) > REMEMBERED:
            for known in (self.sizes, self.written, self.links, self.unlike):
                known.clear()
        new = [*set().union(*stretches).difference(self.sizes)]
        encoded = self.a.encode_batch_fast(new, add_special_tokens=False)
        pieces = self.b.encode(["x" + stretch for stretch in new], num_threads=1)
        for stretch, a, b in zip(new, encoded, pieces, strict=True):
            self._learn(stretch, a.ids, b[len(self.before):])
        if self.unlike:
            stretches = [parts if self.unlike.isdisjoint(parts) else [] for parts in stretches]
        sizes = [sum(map(self.sizes.__getitem__, parts)) for parts in stretches]
        links = [Counter(chain.from_iterable(map(self.links.__getitem__, parts))) for parts in stretches]
        groups = [b";".join(map(self.written.__getitem__, parts)) for parts in stretches]
        for stretch in new:
            if len(stretch) > LONGEST:
                del self.sizes[stretch], self.written[stretch], self.links[stretch]
                self.unlike.discard(stretch)
        offsets = pa.array(accumulate(map(len, links), initial=0), pa.int32())
        keys, times = (pa.array([*chain.from_iterable(part)], pa.int64()) for part in (links, map(dict.values, links)))
        return {"n_a": pa.array([n >> 32 for n in sizes], pa.int64()), "n_b": pa.array([n % 2 ** 32 for n in sizes], pa.int64()),
                "n_groups": pa.array([count.total() for count in links], pa.int64()),
                "groups": pa.array(groups, pa.binary()).cast(pa.string()), "links": pa.MapArray.from_arrays(offsets, keys, times)}


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """The smallest groups of tokens that stand for the same bytes, for every document.

    Both arguments are paths of tokenizer files. Texts are read with a space before them, and strings of special tokens are
    ordinary text. ``groups`` lists token ids as ``a1,a2|b1;a3|b2,b3``. ``links`` counts the pairs of tokens that end
    together, as ``a * 2 ** 32 + b``. NULL and empty texts have no tokens, nor have texts that either tokenizer doesn't
    reproduce byte by byte. Every row is returned, also without or with a repeated ``doc_id``; other columns are ignored.
    """
    contents = []
    for path in (byte_tokenizer, piece_tokenizer):
        with open(path, "rb") as file:
            contents.append(file.read())

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(*contents)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            start = size = 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= CHUNK or end == len(texts):
                    columns = {"doc_id": batch.column("doc_id")[start:end]} | aligner.align(texts[start:end])
                    yield pa.RecordBatch.from_pydict(columns)
                    start, size = end, 0

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(compute, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, its ``count`` over all documents, and whether no other link of the same piece is more frequent: ``best``."""
    counts = aligned.select(F.explode("links").alias("link", "times")).groupBy("link").agg(F.sum("times").alias("count"))
    piece = F.col("link").bitwiseAND(F.lit(2 ** 32 - 1)).alias("piece")
    highest = counts.groupBy(piece).agg(F.max("count").alias("highest"))
    return counts.join(F.broadcast(highest), F.col("piece") == piece).select(
        "link", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_summary(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Sizes, link statistics and a digest of the alignment of every document.

    ``n_best`` counts the links that are the most frequent ones of their piece in the corpus, and ``count_sum`` adds up how
    frequent all links are there. ``groups_sha256`` is empty without tokens. See :func:`align` for odd rows.
    """
    with scratch_tables(docs.sparkSession) as keep:
        digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
        aligned = keep(align(docs, byte_tokenizer, piece_tokenizer).withColumns(
            {"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups"))
        counts = keep(link_counts(aligned))
        links = aligned.select("row", F.explode("links").alias("link", "times")).join(F.broadcast(counts), "link")
        sums = links.groupBy("row").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"))
        return materialize(aligned.join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
