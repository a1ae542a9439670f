"""Remembered words give the same ids as whole texts."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulon.llm.encoding import TextEncoder, text_encoder

PIECES = ["word", "Word", "été", "日本", "x1", "it's", "'s", ".", ",,", "...", "<|endoftext|>", " ", "  ", "\n", "\t", "\x1c", "́", "Σ", " ", "1", "_"]


@lru_cache
def library(name):
    """The tokenizer as the library loads it by default."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name,dtype", [("byte_bpe_50k.json", "<u2"), ("word_bpe_49k.json", "<u4")])
@settings(max_examples=400, deadline=None)
@given(pieces=st.lists(st.sampled_from(PIECES), max_size=12))
def test_same_ids_as_the_library(name, dtype, pieces):
    encoder = text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name), dtype)
    text = "".join(pieces)
    whole = library(name).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), dtype).tolist() == whole


def test_many_lines_without_spaces(tokenizer_dir):
    encoder = text_encoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    text = "\n".join(["line"] * 20_000)
    assert encoder.encode(text) == encoder.encode_whole(text)


def test_special_tokens_as_text(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    text = "end <|endoftext|> start"
    assert 50256 in np.frombuffer(text_encoder(path).encode(text), "<u4")
    assert 50256 not in np.frombuffer(text_encoder(path, special_as_text=True).encode(text), "<u4")
