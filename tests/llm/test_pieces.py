"""Tests that encoding and decoding match the sentencepiece package."""

import os
import random
from hashlib import sha256

import pytest
import sentencepiece

from mailroster.llm import pieces, queries
from mailroster.llm.corpus import read_corpus
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, sort_rows, collect_sorted

EDGE_CASE_TEXTS = [
    " ",
    "▁",
    "a▁ ▁b",
    " " * 17 + "a" + " " * 999,
    "<s> </s><0x41>",
    "\0�🫠梦",
    "a;\r\n\r\r\r b",
    "a" * 700,
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return pieces.load_vocabulary(model_file)


def test_encode_matches_sentencepiece_on_random_and_edge_case_texts(
    spark, library, vocabulary
):
    rng = random.Random(1)
    fragments = [*"ab  \n.=-▁éя語🫠", "the", "ing", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3000).replace(" ", ""),
        "".join(rng.choices("語本。1the", k=5000)),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    texts += [library.decode(rng.choices(range(32_000), k=30)) for _ in range(2000)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded = [
        (row[0], library.encode(row[1] or "", add_bos=True, add_eos=True))
        for row in rows
    ]
    actual_df = pieces.encode(
        documents(spark, rows),
        vocabulary,
        True,
        with_decoded=True,
        keep=["doc_id", "a.b", "c0"],
    )
    assert collect_sorted(actual_df) == sort_rows(
        (n, "extra", "extra", ids, library.decode(ids)) for n, ids in encoded
    )


def test_decode_matches_sentencepiece_on_arbitrary_token_ids(
    spark, library, vocabulary
):
    rng = random.Random(2)
    edge_case_ids = [0, 1, 2, 259, 28705, *(3 + byte for byte in " é語🫠▁".encode())]
    sequences = [
        [rng.choice([*edge_case_ids, rng.randrange(32_000)]) for _ in range(n % 9)]
        for n in range(4000)
    ]
    input_df = create_df(
        spark,
        "doc_id int, ids array<int>",
        [*enumerate(sequences), (-1, None), (-2, [None, 264])],
    )
    expected = [
        (-2, "a"),
        (-1, ""),
        *((n, library.decode(ids) if ids else "") for n, ids in enumerate(sequences)),
    ]
    assert collect_sorted(pieces.decode(input_df, vocabulary)) == expected


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, [], "")])])
def test_encode_handles_empty_input_and_null_text(spark, vocabulary, rows, expected):
    assert (
        collect_sorted(
            pieces.encode(
                documents(spark, rows), vocabulary, add_end=False, with_decoded=True
            )
        )
        == expected
    )


def test_round_trip_job_hashes_match_sentencepiece(spark, sample, library):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    encoded = [
        (n, library.encode(text, add_eos=True))
        for n, text, *_ in collect_sorted(read_corpus(spark, sample))
    ]
    expected = [
        (
            n,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for n, ids in encoded
    ]
    assert collect_sorted(queries.piece_round_trip(spark, sample)) == expected
