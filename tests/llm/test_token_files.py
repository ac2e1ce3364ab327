import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetlake.llm.token_files import TOKENIZER_FILE, PackedCodes, TextEncoder, pack_codes, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_any_token_is_read_without_the_others():
    rng = np.random.default_rng(0)
    for ids in ([], [0], [255, 256], rng.integers(0, 2**32, 3000), rng.integers(0, 50_000, 20_000)):
        ids = np.array(ids, np.uint32)
        packed = PackedCodes(pack_codes(ids))
        assert len(packed) == len(ids) and (packed.read(0, len(ids)) == ids).all()
        for i in rng.integers(0, len(ids), 50) if len(ids) else []:
            assert packed[int(i)] == ids[i]
            assert (packed.read(int(i), min(len(ids), int(i) + 700)) == ids[i : i + 700]).all()


def test_pieces_give_the_tokens_of_the_whole_text():
    rng, plain = random.Random(1), Tokenizer.from_file(PATH)
    signs = [" ", "  ", "\n", "\t", "a", "b!", "'s", "'", "é", "1", "\r\n", "\xa0", "\x1c", "\x01", "...", ",", "<|endoftext|>"]
    calm = [" a", " b,", "\n", ".c", "'s", "é.", " 1", "...", "x", ","]
    texts = ["".join(rng.choice(kind) for _ in range(25)) for kind in (signs, calm) for _ in range(2000)]
    texts += ["", " ", "\n\n  a"]
    for text, ids in zip(texts, TextEncoder(PATH).encode(pa.array(texts)), strict=True):
        assert list(ids) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_keep_order_and_tokens(spark, tmp_path, prose):
    rows = [(i * 3 % 101, prose(i)) for i in range(101)] + [(500, None), (501, ""), (None, "first"), (7, "again"), (502, prose(9000))]
    folder = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), folder, PATH, segment_tokens=500)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted(i for i, _ in rows if i is not None)]
    plain, texts, start = Tokenizer.from_file(PATH), dict(rows), 0
    for r in found:
        assert r.start == start
        start += r.n_tokens
        if r.doc_id != 7:
            ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
            assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids))


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), folder, PATH)
    assert read_token_files(spark, folder).count() == 0
