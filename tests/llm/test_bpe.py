"""Encoding and decoding compared with the tokenizers library. The texts are made up, some deliberately broken."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from salesmart.llm import bpe

TEXTS = [None, "", "Hello,   World's 123!\n", "ΑΣ éÉ İ a\x00b", "x <|endoftext|>y", "ab" * 3000, "a" * 5000, "😀" * 400, "the " * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


def test_same_as_library(spark, path):
    library = Tokenizer.from_file(path)
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in bpe.token_digests(docs).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want = library.decode(ids, skip_special_tokens=False)
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == sha256(want.encode()).hexdigest()
    full = {r.doc_id: r for r in bpe.encode_texts(docs).collect()}
    assert full[2].decoded == "hello , world 's 1 2 3 !"
    assert full[0].ids == [] and full[0].decoded == ""
    assert bpe.token_digests(docs.limit(0)).count() == 0


def test_streamed_words_equal_whole_words(path):
    codec, rng = bpe.Codec(path), random.Random(4)
    for _ in range(100):
        word = "".join(rng.choice(rng.choice(["ab", "theinr", "éa"])) for _ in range(rng.choice([3, 400, 1500]))).encode()
        whole = codec._merged([codec.inner[b] for b in word[:-1]] + [codec.last[word[-1]]])
        cut = rng.randrange(len(word))
        assert list(codec.stream([word[:cut], word[cut:]], window=16)) == whole
