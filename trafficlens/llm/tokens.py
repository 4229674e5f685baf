"""Tokenising whole corpora with public tokenizers, each distinct word once.

Texts are cut at white space into pieces that the tokenizer treats alike
wherever they stand. The distinct pieces of a part of the corpus form a table;
the tokenizer sees each of them once and the results are joined back by position.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from trafficlens.llm.words import hash_spans, in_slices, words_of

#: How byte-level vocabularies cut text before merging.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space besides the bytes that separate words.
RARE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: The table of a task starts anew beyond this many pieces, which bounds its memory.
MAX_PIECES = 1_000_000
#: Words encoded at once; what the tokenizer returns for a word takes far more memory than its ids.
AT_ONCE = 5_000


def tokenizer_text(folder: str | None, name: str) -> str:
    """Content of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=4)
def load_tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceTable:
    """Numbers the distinct hashes that a task meets, in the order of their first sight."""

    def __init__(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every hash, and the positions that first show each new one."""
        distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        numbers = np.empty(len(distinct), np.int64)
        numbers[known] = self.numbers[place[known]]
        new = ~known
        numbers[new] = len(self.hashes) + np.arange(new.sum())
        self.hashes = np.insert(self.hashes, place[new], distinct[new])
        self.numbers = np.insert(self.numbers, place[new], numbers[new])
        return numbers[at], first[new]


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]


# --- encoding and decoding ---------------------------------------------------------------------

def word_ids(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of one word after the other, and how many each word has."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(words), AT_ONCE):
        found = [e.ids for e in tokenizer.encode_batch(words[start:start + AT_ONCE], add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.int32, sizes[-1].sum()))
    return np.concatenate(ids), np.concatenate(sizes)


def _encode(batches: Iterator[pa.RecordBatch], content) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(content.value)
    pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
    table = None
    for batch in in_slices(batches, limit=2 << 20):
        if table is None or len(table) > MAX_PIECES:
            table, ids, ends = PieceTable(), np.zeros(0, np.int32), np.zeros(1, np.int64)
        words = words_of(batch.column("text"))
        numbers, new = table.find(words.hashes)
        added, sizes = word_ids(tokenizer, strings(words.data, words.starts[new], words.ends[new]))
        ids = np.concatenate([ids, added])
        ends = np.concatenate([ends, ends[-1] + np.cumsum(sizes)])
        # join back by position: the ids of word after word
        start, size = ends[numbers], ends[numbers + 1] - ends[numbers]
        upto = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.repeat(start - upto[:-1], size) + np.arange(upto[-1])]
        offsets = pa.array(upto[words.first].astype(np.int32))
        spelled = pa.ListArray.from_arrays(offsets, pieces.take(pa.array(flat)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(flat)), pc.binary_join(spelled, " ")],
            ["id", "ids", "decoded"])


def encode_words(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each whole text and the text that they decode to.

    tokenizer: content of a tokenizer file whose pre-tokens never hold white
    space and whose decoder joins the pieces of the ids with spaces. Each task
    encodes a distinct word once; nothing is shuffled.

    Returns ``id_col, ids, decoded``, one row per input row. Null and empty texts
    have no ids and decode to the empty text; repeated rows give repeated rows.
    """
    if load_tokenizer(tokenizer).decoder is not None:
        raise ValueError("the tokenizer needs a decoder of its own; its pieces can't be joined by spaces")
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_encode, content=content), f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document and digests of its ids and of its decoded text."""
    coded = encode_words(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         tokenizer_text(tokenizer_dir, "word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


# --- counting ----------------------------------------------------------------------------------

def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings of the vocabulary that encode, on their own, as exactly one token."""
    decode = decoders.ByteLevel().decode
    spelled = [s for t in tokenizer.get_vocab(with_added_tokens=False) if "�" not in (s := decode([t]))]
    found = tokenizer.encode_batch(spelled, add_special_tokens=False)
    return frozenset(s for s, e in zip(spelled, found) if len(e) == 1)


@lru_cache(maxsize=1)
def _unsettled() -> re.Pattern:
    """Characters that Unicode versions may class differently: unassigned ones, and all beyond 16 bits."""
    free = "".join(f"\\u{c:04x}" for c in range(0x10000)
                   if unicodedata.category(chr(c)) == "Cn")
    return re.compile(f"[{free}\U00010000-\U0010ffff]")


def piece_lengths(pieces: list[str], tokenizer: Tokenizer, whole: frozenset[str]) -> np.ndarray:
    """Tokens in each piece: pre-tokens that are whole tokens count as one, the rest are merged."""
    sizes, rest, owners = np.zeros(len(pieces), np.int64), [], []
    unsettled = _unsettled().search
    for i, piece in enumerate(pieces):
        if piece in whole:
            sizes[i] = 1
        elif not piece.isascii() and unsettled(piece):
            rest.append(piece)
            owners.append(i)
        else:
            for part in PRE_TOKENS.findall(piece):
                if part in whole:
                    sizes[i] += 1
                else:
                    rest.append(part)
                    owners.append(i)
    merged = tokenizer.encode_batch(rest, add_special_tokens=False)
    np.add.at(sizes, np.array(owners, np.int64), np.fromiter(map(len, merged), np.int64, len(merged)))
    return sizes


def _count(batches: Iterator[pa.RecordBatch], content) -> Iterator[pa.RecordBatch]:
    text, whole = content.value
    tokenizer, table = load_tokenizer(text), None
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    for batch in in_slices(batches):
        if table is None or len(table) > MAX_PIECES:
            table, lengths = PieceTable(), np.zeros(0, np.int64)
        texts = pc.fill_null(batch.column("text"), "")
        words = words_of(texts)
        # a space before a word belongs to it; the other white space between two words is one piece,
        # but a last character other than a space is a piece of its own
        start_of = np.zeros(len(texts), np.int64)
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start_of[1:] = text_ends[:-1]
        count = words.counts
        gap_from = np.concatenate([[0], words.ends])[:-1]
        has = np.flatnonzero(count)
        gap_from[words.first[has]] = start_of[has]
        spaced = (words.starts > gap_from) & (words.data[words.starts - 1] == 0x20)
        from_ = words.starts - spaced
        alone = (from_ > gap_from) & ~spaced
        tail_from = start_of.copy()
        tail_from[has] = words.ends[words.first[has + 1] - 1]
        spans = [(from_, words.ends, np.repeat(np.arange(len(texts)), count)),
                 (gap_from, from_ - alone, np.repeat(np.arange(len(texts)), count)),
                 ((from_ - 1)[alone], from_[alone], np.repeat(np.arange(len(texts)), count)[alone]),
                 (tail_from, text_ends, np.arange(len(texts)))]
        starts, ends, owner = (np.concatenate(x) for x in zip(*spans))
        some = ends > starts
        starts, ends, owner = starts[some], ends[some], owner[some]
        numbers, new = table.find(hash_spans(words.data, starts, ends))
        lengths = np.concatenate([lengths, piece_lengths(
            strings(words.data, starts[new], ends[new]), tokenizer, whole)])
        n = np.bincount(owner, lengths[numbers], len(texts)).astype(np.int64)
        # pieces depend on their surroundings in texts with special tokens or rare white space
        odd = pc.match_substring_regex(texts, RARE_SPACE)
        for s in special:
            odd = pc.or_(odd, pc.match_substring(texts, s))
        odd = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if len(odd):
            n[odd] = [len(e) for e in tokenizer.encode_batch(texts.take(pa.array(odd)).to_pylist(),
                                                             add_special_tokens=False)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(n)], ["id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of each whole text under a byte-level vocabulary.

    tokenizer: content of the tokenizer's file. The strings that encode alone as
    one token are found beforehand; a pre-token among them counts as one, and
    only the others go through the merges, each distinct one once per task.

    Returns ``id_col, n_bytes, n_tokens``, one row per input row. Null texts count
    as empty and have no tokens; repeated rows give repeated rows.
    """
    content = docs.sparkSession.sparkContext.broadcast((tokenizer, whole_tokens(load_tokenizer(tokenizer))))
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_count, content=content), f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 limit: int = 1024) -> DataFrame:
    """Tokens of each document, and whether it is too long for one context of `limit` tokens."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer_text(tokenizer_dir, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
