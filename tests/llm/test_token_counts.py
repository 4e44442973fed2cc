import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from chartmill.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose


def make_reference_token_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_count(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "the",
        "I",
        "'s",
        "12",
        "▁",
        "é",
        "語",
        "🎵",
        "_",
        ".",
        "<s>",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 5000,
        generate_prose(rng, 8000),
        *("".join(rng.choices(fragments, k=60)) for _ in range(200)),
    ]
    counter = TokenCounter.load(spark, name)
    reference_counter = make_reference_token_counter(
        Path(os.environ["TOKENIZER_DIR"], name)
    )
    assert len(counter.parts("one two three", 1)) == 3
    counts_df = count_tokens(documents(spark, texts), counter, part_length=1)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == [
        (len((text or "").encode()), reference_counter(text or "")) for text in texts
    ]


def test_text_is_not_split_or_truncated_when_tokens_span_words(spark, tmp_path):
    tokenizer = Tokenizer(
        models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "phrases.json"))
    counter = TokenCounter.load(spark, "phrases.json", str(tmp_path))
    assert collect_by_id(
        count_tokens(documents(spark, ["a a", "aaaa"]), counter, part_length=1),
        "n_tokens",
    ) == [1, 4]


def test_rejects_unsupported_tokenizer_file(spark):
    with pytest.raises(ValueError, match="tokenizer file"):
        TokenCounter.load(spark, "ranks.txt")
