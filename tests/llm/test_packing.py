import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadpulse.llm.packing import best_fit, pack_batches, pack_documents, piece_checksums
from roadpulse.llm.tokens import read_vocabulary

TEXTS = ["one two three", None, "", "word " * 5000, "ünï cödé 好\n\n  <|endoftext|> it's", "x", "x", "\t \n 12345 " * 60,
         "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n b <|endoftext| >"]


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_every_token_lies_in_one_piece(spark):
    rows = [(i, t, 5) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(2)
    packed = pack_documents(documents, block_tokens=4000).cache()
    assert packed.select("sequence_id").distinct().count() == packed.count()
    found = {i: [] for i, *_ in rows}
    for row in packed.collect():
        assert len(row.tokens) == sum(p.length for p in row.pieces) <= 1024
        at = 0
        for piece in row.pieces:
            assert piece.offset == at
            at += piece.length
            found[piece.doc_id].append((piece.start, row.tokens[piece.offset:at], piece.doc_tokens))
    for (i, *_), ids in zip(rows, reference_ids(TEXTS)):
        assert sum((part for _, part, _ in sorted(found[i])), []) == ids
        assert {n for _, _, n in found[i]} == {len(ids)}
    for row in piece_checksums(packed).collect():
        ids = np.array(reference_ids([TEXTS[row.doc_id]])[0][row.start:row.start + row.length], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids.tobytes())


def test_empty_table_and_null_id(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    row = piece_checksums(pack_documents(spark.createDataFrame([(None, "a")], "doc_id long, text string"))).first()
    assert row.doc_id is None and row.length == 2


def test_large_batches_are_packed_in_little_memory():
    # 6 million tokens, 24 MB of ids.
    texts = pa.array([f"{i}" + " word" * 1500 for i in range(4000)])
    ranks, batch = read_vocabulary(), pa.RecordBatch.from_arrays([pa.array(range(4000)), texts], ["doc_id", "text"])
    tokens = 0
    tracemalloc.start()
    for packed in pack_batches(iter([batch]), ranks):
        tokens += len(packed.column("tokens").values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens > 6_000_000
    assert peak < 48 << 20


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_matches_a_plain_search(lengths):
    sequence, offset, used = best_fit(np.array(lengths, np.int64), 16)
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 16) - length)
    assert used == len(rooms)
    fill = np.bincount(sequence, weights=lengths, minlength=used) if lengths else np.zeros(0)
    assert sorted(16 - fill) == sorted(rooms)
    cells = [(s, o + k) for s, o, n in zip(sequence, offset, lengths) for k in range(n)]
    assert len(set(cells)) == len(cells)
