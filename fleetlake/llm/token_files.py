"""Token files with random access to every token.

Documents are encoded in ascending order of their ids and packed into segments. A segment holds its
token ids as directly addressable codes: the low byte of every id stands in level 0, the next byte
of those ids that need one in level 1, and so on. A bitmap per level marks the ids that go on, and a
directory of running counts of its set bits gives an id's place in the next level. So any token is
read with one look per level, without decoding what comes before it.

Segments are rows of a Parquet table, which Spark writes to and reads from any store it knows.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import read_table, shared_by_tasks, whole_text
from fleetlake.session import run_dir

END_OF_TEXT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEGMENT_TOKENS = 1 << 20
MAGIC = b"DAC1"
#: Bits between two entries of a level's rank directory.
RANK_BITS = 512
#: Pieces whose tokens a Python worker remembers in each of two generations, at about 200 bytes each.
REMEMBERED_PIECES = 400_000
#: Bytes of text that are encoded together.
BYTES_AT_ONCE = 6_000_000

SEGMENTS = (
    "part int, segment int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "codes binary"
)


def pack_codes(ids: np.ndarray) -> bytes:
    """Token ids (unsigned, up to 32 bits) as directly addressable codes.

    Layout, little-endian: the magic, the number of levels, the number of ids at each level (64 bits
    each), then for each level its bytes, its bitmap (lowest bit first) and its rank directory.
    """
    rest, levels = ids.astype(np.uint32), []
    while not levels or len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS)) if len(more) else np.empty(0)
        ranks = np.concatenate([[0], np.cumsum(blocks)[:-1]]) if len(blocks) else blocks
        levels.append((len(rest), (rest & 255).astype(np.uint8), bitmap, ranks.astype("<u8")))
        rest = rest[more] >> 8
    head = MAGIC + struct.pack(f"<I{len(levels)}Q", len(levels), *(n for n, *_ in levels))
    return b"".join([head, *(part.tobytes() for _, *parts in levels for part in parts)])


class PackedCodes:
    """Reads single ids or ranges of ids from packed codes."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a block of packed token codes")
        (n_levels,) = struct.unpack_from("<I", data, 4)
        sizes = struct.unpack_from(f"<{n_levels}Q", data, 8)
        self.levels, at = [], 8 + 8 * n_levels
        for n in sizes:
            parts = []
            for count, kind in ((n, np.uint8), (-(-n // 8), np.uint8), (-(-n // RANK_BITS), "<u8")):
                parts.append(np.frombuffer(data, kind, count, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        return int(self.read(i, i + 1)[0])

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        ids, places = np.zeros(end - start, np.uint32), np.arange(end - start)
        for level, (low, bitmap, ranks) in enumerate(self.levels):
            if not len(places):
                break
            ids[places] |= low[start:end].astype(np.uint32) << (8 * level)
            block = start // RANK_BITS
            first = block * RANK_BITS
            bits = np.unpackbits(bitmap[first // 8 : -(-end // 8)], bitorder="little")
            more = bits[start - first : end - first].astype(bool)
            start = int(ranks[block]) + int(bits[: start - first].sum())
            places = places[more]
            end = start + len(places)
        return ids


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the tokens of pieces seen before.

    Such a tokenizer never joins text across the place where a blank or line end follows something
    else, nor letters with a full stop or comma behind them. So a text's tokens are those of the pieces
    between such places, and each distinct piece of a batch is looked up once. Texts with other white
    space or runs of it, and texts that hold a special token, are rare and encoded in one go.
    """

    #: Signs that mark a piece without a blank before it: at the start of a text, and behind letters.
    START, JOINED = "\x01", "\x02"
    WHOLE = (
        r"[\x01\x02\t\r\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
        r"|[ \n][ \n]"
    )

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.words = Tokenizer(self.tokenizer.model)
        # How the tokenizer spells the bytes of a blank and of Latin letters.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [c for c in map(chr, range(128, 256)) if c.isalpha()]
        self.spelling = {ord(c): spell(c)[0][0] for c in [" ", *letters]}
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([self.WHOLE, *special])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text."""
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        encoded = iter(self._by_pieces(texts.filter(pa.array(~whole))))
        return [
            np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4") if alone else next(encoded)
            for i, alone in enumerate(whole)
        ]

    def _by_pieces(self, texts: pa.Array) -> list[np.ndarray]:
        marked = pc.replace_substring(texts, "\n", " \n")
        marked = pc.replace_substring_regex(marked, "([A-Za-zÀ-ÖØ-öø-ÿ])([.,])", rf"\1 {self.JOINED}\2")
        marked = pc.binary_join_element_wise(self.START, marked, "")
        pieces = pc.split_pattern(marked, " ")
        coded = pieces.flatten().dictionary_encode()
        found = self._tokens(coded.dictionary.to_pylist())
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        numbers = coded.indices.to_numpy()
        lengths = sizes[numbers]
        ends = np.cumsum(lengths)
        tokens = ids[np.repeat(starts[numbers] - ends + lengths, lengths) + np.arange(lengths.sum())]
        text_ends = np.concatenate([[0], ends])[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        return [tokens[a:b] for a, b in zip(text_ends[:-1], text_ends[1:], strict=True)]

    def _tokens(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known, self.older = {}, self.known
        words, others = [], []
        for piece in pieces:
            if piece in self.known:
                continue
            if (ids := self.older.get(piece)) is not None:
                self.known[piece] = ids
            elif piece.isalpha() and max(piece) <= "ÿ":
                words.append(piece)
            else:
                others.append(piece)
        # A blank and letters are one word, which needs no splitting.
        spelled = [f"Ġ{w if w.isascii() else w.translate(self.spelling)}" for w in words]
        plain = [p if p[:1] == "\n" else p[1:] if p[:1] in (self.START, self.JOINED) else f" {p}" for p in others]
        for names, texts, encoder in ((words, spelled, self.words), (others, plain, self.tokenizer)):
            for at in range(0, len(names), 2000):  # what the tokenizer returns takes a lot of memory
                made = encoder.encode_batch_fast(texts[at : at + 2000], add_special_tokens=False)
                self.known.update((p, array("I", e.ids).tobytes()) for p, e in zip(names[at : at + 2000], made, strict=True))
        return list(map(self.known.__getitem__, pieces))


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker; later tasks find its pieces already known."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return shared_by_tasks(f"tokens {path}", lambda: TextEncoder(path))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about ``BYTES_AT_ONCE`` of text each, or a single longer text."""
    part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_OF_TEXT, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Encodes every document and writes the segments to ``folder``, in ascending order of doc_id.

    Every text is closed by ``end_id``; a null text counts as empty and has that id alone. Rows with a
    null id come first; repeated rows are written as often as they stand. An empty table gives a table
    without segments.
    """

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, tokens, size, segment, written = [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            values = [part, segment, written, size, doc_ids, [len(t) for t in tokens], pack_codes(np.concatenate(tokens))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _SEGMENT_TYPES, strict=True)], _SEGMENT_NAMES)

        for batch in rows:
            for some in _slices(batch):
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1)), strict=True):
                    doc_ids.append(doc_id)
                    tokens.append(np.append(ids, np.uint32(end_id)))
                    size += len(tokens[-1])
                    if size >= segment_tokens:
                        yield packed()
                        doc_ids, tokens, size, segment, written = [], [], 0, segment + 1, written + size
        if tokens:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text(F.col("text")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(folder)


_SEGMENT_NAMES = ["part", "segment", "first_token", "n_tokens", "doc_ids", "lengths", "codes"]
_SEGMENT_TYPES = [
    pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(),
]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the token files: doc_id, start, n_tokens and ids_crc32.

    ``start`` is the number of tokens of all documents before it, ``ids_crc32`` the unsigned crc32 of
    its ids as little-endian 32-bit numbers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    # One row for each partition that wrote segments.
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start")
    )
    placed = segments.join(F.broadcast(before), "part").select(
        (F.col("part_start") + F.col("first_token")).alias("start"), "doc_ids", "lengths", "codes"
    )

    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start, doc_ids, lengths, codes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                packed = PackedCodes(codes)
                ids = packed.read(0, len(packed)).astype("<u4")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": pa.array(begins + start, pa.int64()),
                        "n_tokens": pa.array(lengths, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the documents to token files of this run and describes them as read back."""
    folder = run_dir(spark, "token_files")
    write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, folder)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents into token files and lists each document's place in them."""
    return token_files(spark, read_table(spark, folder, "documents"))
