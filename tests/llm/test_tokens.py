import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from callscope.llm import packing, pieces, token_files
from callscope.session import run_dir
from tests.llm.rows import frame, texts

FOLDER = os.environ["TOKENIZER_DIR"]


def library_ids(name, rows, end):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for _, t in rows]


def test_token_files_hold_the_library_ids_in_order(spark):
    rows = sorted(texts(), key=lambda r: (r[0], r[1] or ""))
    path = run_dir(spark, "test-tokens")
    token_files.write(frame(spark, rows), path, os.path.join(FOLDER, "word_bpe_49k.json"), shards=5)
    got = token_files.read(spark, path).orderBy("start").collect()
    start = 0
    for row, (doc_id, _), ids in zip(got, rows, library_ids("word_bpe_49k.json", rows, 1), strict=True):
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_any_range_of_a_compressed_block(n):
    ids = np.random.default_rng(n).zipf(1.5, n).clip(0, 49_000).astype(np.uint32)
    rules, lengths, symbols = token_files.compress(ids)
    assert len(symbols) < n or n < 5000
    for a, b in ((0, n), (n // 3, n // 2), (n // 2, n // 2), (n - 1, n)):
        if 0 <= a <= b:
            assert token_files.expand(rules, lengths, symbols, a, b).tolist() == ids[a:b].tolist()


@pytest.mark.parametrize("share", [3, 50_000])
def test_packing_places_every_id_once(spark, share):
    rows = [(i, t) for i, t in texts() if i != 3006]
    cut = packing.token_pieces(frame(spark, rows), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), end_id=2, capacity=256)
    got = packing.pack_pieces(cut, 256, share=share).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for (doc_id, _), ids in zip(rows, library_ids("byte_bpe_50k.json", rows, 2)):
        at = 0
        for number, r in enumerate(sorted(by_doc.pop(doc_id), key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (number, at) and (number == 0 or r["length"] == 256)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    assert not by_doc
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    if share > 100:
        lengths = [r["length"] for r in got]
        fewest = max(sum(lengths) / 256, sum(n > 128 for n in lengths))     # no packing can do with less
        assert len(by_sequence) <= 11 / 9 * fewest + 1


def test_merge_dropout_decodes_to_the_same_text(spark):
    model, rows = os.path.join(FOLDER, "piece_bpe_32k.model"), texts()
    decoded = pieces.decode(pieces.encode(frame(spark, rows), model, seed=5, rate=0.3), model).collect()
    assert sorted((r["doc_id"], r["text"]) for r in decoded) == sorted((i, t or "") for i, t in rows)
    by_id = {r["doc_id"]: list(r["ids"]) for r in decoded}
    assert len({tuple(by_id[i]) for i in range(2000, 2005)}) > 1      # copies, cut differently
    again = pieces.encode(frame(spark, rows), model, seed=5, rate=0.3, decoded=True).collect()
    assert {r["doc_id"]: list(r["ids"]) for r in again} == by_id
    assert sorted((r["doc_id"], r["text"]) for r in again) == sorted((i, t or "") for i, t in rows)


def test_without_dropout_ids_are_the_librarys():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    plain = [text for _, text in texts() if text and "\u2581" not in text]
    got = pieces.encode_texts(plain, [0] * len(plain), pieces.load(path, 0.0))
    assert [ids.tolist() for ids in got] == SentencePieceProcessor(model_file=path).encode(plain)


def test_words_side_by_side_are_cut_as_one_by_one():
    segmenter = pieces.Segmenter(pieces.Pieces(os.path.join(FOLDER, "piece_bpe_32k.model")), 0.3)
    words = [word for _, text in texts() for word in pieces.words_of(text or "")] + ["", "a" * 31, "a" * 32, "\u2581b", "x\ny", "\ud800é"] * 9
    keys = pieces.occurrence_keys(np.full(len(words), 7), np.arange(len(words)))
    got = segmenter.segment(words, keys)
    signs = segmenter.pieces.signs_of(words)
    for word, key, ids, own in zip(words, keys.tolist(), *(np.split(x.values, x.starts[1:]) for x in (got, signs)), strict=True):
        assert b"".join(segmenter.pieces.values[i] for i in own) == (" " + word).encode("utf-8", "surrogatepass")
        assert ids.tolist() == segmenter.pieces.segment(own.tolist(), key, segmenter.limit)


def test_each_occurrence_of_a_word_is_varied_on_its_own():
    segmenter = pieces.load(os.path.join(FOLDER, "piece_bpe_32k.model"), 0.1)
    for word in ("people", "information", "development"):
        _, merges = segmenter.pieces.segment_all(segmenter.pieces.signs_of([word]), np.zeros(1, int), 0)
        rank, place = np.divmod(merges.values, pieces.LONGEST + 1)
        for keys in (pieces.occurrence_keys(np.arange(9000), np.zeros(9000)), pieces.occurrence_keys(np.full(9000, 5), np.arange(9000))):
            untouched = ~pieces.skipped(keys[:, None], place, rank, segmenter.limit).any(axis=1)
            assert abs(untouched.mean() - 0.9 ** len(rank)) < 0.03
            ids = segmenter.segment([word] * 9000, keys)
            assert len({tuple(x.tolist()) for x in np.split(ids.values, ids.starts[1:])}) > 4
        texts_apart = pieces.encode_texts([word] * 500, list(range(500)), segmenter)
        assert len({tuple(ids.tolist()) for ids in texts_apart}) > 4


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert packing.pack_documents(empty, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0
    assert pieces.encode(empty, os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
    path = run_dir(spark, "test-tokens")
    token_files.write(empty, path, os.path.join(FOLDER, "word_bpe_49k.json"))
    assert token_files.read(spark, path).count() == 0
