"""Words and numbers go to the merges directly, with the tokenizer's own ids."""

from __future__ import annotations

import os
import sys

import pytest
from tokenizers import Tokenizer

from monthcast.llm import text
from monthcast.llm.token_store import _Encoder


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_plain_pieces_skip_the_search_for_cuts(tokenizer_json, monkeypatch):
    pieces = ["word", " word", " Łódź,", " naïve***", " 1234", "12.", " a_b", " it's", " x'", " 3rd", " ,", " <|endoftext|>",
              " a<|endoftext|>", " 中文", " ß-", "!", " é́", " $5", " ªb"]
    own = Tokenizer.from_str(tokenizer_json)
    expected = [b"".join(i.to_bytes(4, "little") for i in own.encode(p, add_special_tokens=False).ids) for p in pieces]
    encoder = _Encoder(tokenizer_json)
    assert encoder.ids_of(pieces) == expected
    encoder.known.clear()
    monkeypatch.setattr(encoder, "_encode", lambda texts: pytest.fail("searched") if texts else [])
    assert encoder.ids_of(pieces[:6]) == expected[:6]


def test_steps_that_keep_nothing_free_what_others_kept():
    text.kept_in_process("large", lambda: bytearray(10))
    sys.modules["_monthcast_kept"].stage = "another stage"
    text.forget_other_stages()
    assert not hasattr(sys.modules["_monthcast_kept"], "large")
