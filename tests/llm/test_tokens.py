"""Token files give back what the tokenizer gives for whole texts."""

import os
import zlib

import numpy as np
import pytest

from cartwheel.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Don't stop me \x0b now\x1c, 123 '' 's", None, "", " \n", "x<|endoftext|>y <|startoftext|>", "É é ́ İstanbul ΣΑΣ 😀", "word " * 5000, "Word WORD, H\u0331 h\u0331 <|ENDOFTEXT|>", "THE Cat, the CAT"]


def test_levels_round_trip_and_random_access():
    ids = np.random.default_rng(1).choice([3, 255, 256, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    for part in (ids, ids[:1], ids[:0], ids[:512]):
        stored = tokens.AddressableIds.from_bytes(tokens.AddressableIds.of(part).to_bytes())
        assert (stored.all() == part).all()
        assert all(stored[i] == part[i] for i in range(0, len(part), 7))


def test_files_hold_the_tokenizers_ids(spark, monkeypatch):
    docs = spark.createDataFrame([(10 * i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    path = tokens.write_token_files(docs, PATH, 1)
    got = tokens.read_token_files(spark, path).orderBy("doc_id").collect()
    model, start = tokens.word_encoder(tokens.read_definition(PATH)).model, 0
    for i, (row, text) in enumerate(zip(got, TEXTS, strict=True)):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert tuple(row) == (10 * i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("limit", [0, 10**6])
def test_encoder_forgets_without_harm(monkeypatch, limit):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", limit)
    encoder = tokens.WordEncoder(tokens.read_definition(PATH))
    for text in TEXTS:
        data = (text or "").encode()
        assert encoder.encode([data])[0].tolist() == encoder.model.encode(text or "", add_special_tokens=False).ids
        assert encoder.lengths([data, data]).tolist() == [len(encoder.encode([data])[0])] * 2
