import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from saldo.llm import recipe
from saldo.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from tests.builders import collect_sorted_rows
from tests.compare import in_order
from tests.llm import samples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


def assert_matches_tiktoken(spark, codec, rows, packed=False):
    encoding = make_tiktoken_encoding(codec)
    expected = []
    for doc_id, text, *_ in rows:
        ids = encoding.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                struct.pack(f"<{len(ids)}I", *ids) if packed else ids,
                (text or "").encode(),
            )
        )
    assert collect_sorted_rows(
        codec.decode(codec.encode(samples.make_corpus_df(spark, rows), packed))
    ) == in_order(expected)


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rng = random.Random(2)
    alphabet = " \n\t\r\x0b\x1c\x1f\x85\xa0\u2003\u3000\ufeff'sdtaeéß漢ж٣²Ⅷ1.,!😀\u0301\U0001e290"
    edge_cases = [
        "<|endoftext|>",
        "I'LL don't  they've   \n\n x",
        "a" * 1024,
        "a" * 1025,
        "=" * 30_000,
        " " * 3000 + "x",
    ]
    edge_cases += [
        "".join(samples.generate_words("joined", 5000)),
        *("".join(rng.choices(alphabet, k=80)) for _ in range(150)),
    ]
    assert_matches_tiktoken(
        spark,
        recipe.load_codec(),
        [*enumerate(edge_cases), *samples.make_edge_case_rows()],
    )


def test_merges_apply_by_rank_then_leftmost_and_skip_in_vocabulary_words(spark):
    codec = BytePairCodec(
        BYTE_RANKS
        | {b"aab": 256, b"aa": 257, b"ab": 258, b"ba": 259, b"xyz": 260, b"baa": 70_000}
    )
    rng = random.Random(4)
    words = [
        "aaa",
        "xyz",
        "xyzx",
        *("".join(rng.choices("ab", k=size)) for size in (*range(1, 40), 1500)),
    ]
    assert_matches_tiktoken(spark, codec, list(enumerate(words)), packed=True)
    assert_matches_tiktoken(spark, codec, [(1, None)], packed=True)
    assert_matches_tiktoken(spark, codec, [])


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark):
    def decode_ids(ids):
        return collect_sorted_rows(
            BytePairCodec(BYTE_RANKS).decode(
                spark.range(1).withColumn("ids", F.lit(ids).cast("array<int>"))
            )
        )

    assert decode_ids([0xC3, 0x00, 0xFF]) == [(0, [0xC3, 0x00, 0xFF], b"\xc3\x00\xff")]
    assert decode_ids(None) == [(0, None, b"")]
    with pytest.raises(Exception, match="unknown token id 256"):
        decode_ids([65, 256])


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
