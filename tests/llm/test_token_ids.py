"""Tests for cached token encoding against direct tokenizer output."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import token_ids

# Synthetic fragments that cover normalization and pre-tokenization edge cases.
TEXT_FRAGMENTS = [
    *(
        "The",
        "don't",
        "'s",
        "ΟΔΟΣ",
        "İ",
        "e",
        "\u0301",
        "\u0338",
        "12",
        "...",
        "😀",
        "中文",
        "\x00",
    ),
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\u00a0", "\u2003"),
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [500, 10**7])
def test_encoder_ids_match_tokenizer(monkeypatch, name, cache_bytes):
    monkeypatch.setattr(token_ids, "_CACHE_BYTES", cache_bytes)
    path = token_ids.resolve_tokenizer_path(name)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    encoder = token_ids.Encoder(path)
    texts = ["", " "]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(600)
    ]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    for block in (
        slice(0, 1),
        slice(1, 2),
        slice(2, 300),
        slice(100, 400),
        slice(0, None),
    ):
        ids, lengths = encoder.encode(pa.array(texts)[block], end_id=1)
        result = [seq.tolist() for seq in np.split(ids, np.cumsum(lengths)[:-1])]
        assert result == expected[block]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        token_ids.resolve_tokenizer_path()
