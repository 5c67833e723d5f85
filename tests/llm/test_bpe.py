import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from locusmill.llm.bpe import BpeTokenizer, decode_tokens, encode_texts
from locusmill.llm.corpus import WORD_TOKENIZER, load_word_tokenizer
from locusmill.llm.token_automaton import START_STATE, TokenAutomaton
from locusmill.llm.vocabularies import tokenizer_file
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [
        "'s",
        "'ll",
        "'",
        " ",
        "<|endoftext|>",
        "<|",
        "1",
        "Σ",
        "\u0301",
        "the",
        "!",
        "</w>",
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_word_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))


def apply_merges(tokens, merges):
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens):
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_accepts_exactly_canonical_bpe_sequences(seed):
    rng = random.Random(seed)
    vocab = [b"\0", b"\1"]
    merges = []
    while len(merges) < 10:
        left, right = rng.choices(
            range(len(vocab)), [1 / len(piece) ** 2 for piece in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton(dict(enumerate(vocab)), merges)

    for word in (word for size in range(10) for word in product((0, 1), repeat=size)):
        assert automaton.encode(bytes(word)) == apply_merges(list(word), merges)
    reachable_tokens = [
        token
        for token, piece in enumerate(vocab)
        if apply_merges(list(piece), merges) == [token]
    ]
    for first, second in product(reachable_tokens, repeat=2):
        is_canonical = apply_merges(list(vocab[first] + vocab[second]), merges) == [
            first,
            second,
        ]
        assert (
            automaton.step(automaton.step(START_STATE, first), second) is not None
        ) == is_canonical


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="two earlier"):
        TokenAutomaton({0: b"a", 1: b"aa", 2: b"aaa"}, [(1, 0, 2), (0, 0, 1)])
    with pytest.raises(ValueError, match="marked word ends"):
        BpeTokenizer(tokenizer_file("byte_bpe_50k.json"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=6), max_size=10).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_huggingface_on_arbitrary_text(tokenizer, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_encode_matches_huggingface_on_full_vocab_and_unicode(tokenizer, library):
    vocab = sorted(piece.removesuffix("</w>") for piece in library.get_vocab())
    random.Random(0).shuffle(vocab)
    characters = "a".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    texts = [" ".join(vocab), "".join(vocab), characters]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_round_trip_matches_huggingface_on_edge_cases(any_spark, tokenizer, library):
    rows = [*enumerate(EDGE_CASE_TEXTS + LONG_TEXTS), (None, "twice"), (None, "twice")]
    documents_df = with_conflicting_columns(
        create_df(any_spark, rows), "token_ids", "decoded_text"
    )
    decoded_df = decode_tokens(encode_texts(documents_df, tokenizer), tokenizer)
    expected_tokens = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        decoded_df, "doc_id", "token_ids", "decoded_text", "_value"
    ) == sort_rows(
        (doc_id, ids, library.decode(ids, skip_special_tokens=False), "mine")
        for doc_id, ids in expected_tokens
    )
    assert (
        decode_tokens(
            encode_texts(documents_df.limit(0), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    encoded_df = create_df(
        spark,
        [(1, None), (2, []), (3, [-1, 320, None, 10**6, 49407])],
        "id int, token_ids array<int>",
    )
    decoded_df = decode_tokens(encoded_df, tokenizer)
    assert collect_sorted_rows(decoded_df, "id", "decoded_text") == [
        (1, ""),
        (2, ""),
        (3, "a</w> <|endoftext|>"),
    ]
