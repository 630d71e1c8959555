"""Round-trip tests for the token store, using the tokenizer library as the reference."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxledger.llm.queries import (
    END_ID,
    TOKENIZER_FILE,
    read_corpus_table,
    token_digests,
)
from rxledger.llm.token_ids import Encoder, Vocabulary
from rxledger.llm.token_store import StoreSettings, TokenStore, write_token_store
from tests.compare import rows
from tests.conftest import sample_tables_dir
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose

CORPUS = [*((n * 7 % 500, prose(n, 30)) for n in range(500)), *EDGE_CASE_DOCUMENTS]
TEXT_FRAGMENTS = [
    *" \n\t\r'.,!7aZé中😀\xa0\x85\x1f\0 ́",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]


def load(name: str) -> tuple[Vocabulary, Tokenizer]:
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name), END_ID
    )
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="module")
def ids_of():
    _, tokenizer = load(TOKENIZER_FILE)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="module")
def store(at_scale, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store at 100%"
    vocabulary, _ = load(TOKENIZER_FILE)
    return write_token_store(
        documents(at_scale, CORPUS),
        str(store_dir),
        vocabulary,
        settings=StoreSettings(4096),
    )


def local_store_path(store: TokenStore) -> Path:
    return Path(store.folder.removeprefix("file:"))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(name):
    vocabulary, tokenizer = load(name)
    encoder = Encoder(vocabulary)

    @settings(deadline=None, max_examples=150, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
            for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    assert_encodings_match()


def test_all_rows_round_trip_in_id_order(store, ids_of):
    actual = sorted(rows(store.read()), key=lambda row: row["start"])
    tokens = [tuple(np.frombuffer(row["ids"], "<u4").tolist()) for row in actual]
    doc_ids = [row["doc_id"] for row in actual]
    assert Counter(zip(doc_ids, tokens)) == Counter(
        (doc_id, tuple(ids_of(text))) for doc_id, text in CORPUS
    )
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert [*(row["start"] for row in actual), store.manifest["tokens"]] == [
        0,
        *accumulate(map(len, tokens)),
    ]
    assert store.manifest["shards"] == 3


def test_lookup_by_document_id(store, ids_of):
    assert [ids.tolist() for ids in store.lookup(9005)] == [ids_of(prose(9005, 60))] * 2
    assert store.lookup(600) == []


def test_shards_are_valid_zstandard_and_dictionary_improves_compression(store, ids_of):
    dictionary = zstandard.ZstdCompressionDict(
        (local_store_path(store) / "dictionary.zdict").read_bytes()
    )
    [shard] = store.shards().filter("number = 1").collect()
    with zstandard.ZstdDecompressor(dictionary).stream_reader(
        (local_store_path(store) / "tokens" / f"{shard.name}.bin").read_bytes(),
        read_across_frames=True,
    ) as reader:
        content = reader.read()
    arrays = [
        np.array(ids_of(dict(CORPUS)[n]), "<u2").tobytes()
        for n in range(shard.first_id, shard.last_id + 1)
    ]
    assert content == b"".join(arrays)
    assert shard.bytes < 0.9 * sum(len(zstandard.compress(array)) for array in arrays)


def test_ignores_orphaned_file_from_failed_task(store):
    (local_store_path(store) / "tokens" / "000001-lost.bin").write_bytes(
        b"half a frame"
    )
    assert store.read().count() == len(CORPUS)


def test_rejects_incomplete_store_mismatched_dictionary_and_overwrite(
    spark, store, tmp_path
):
    with pytest.raises(FileNotFoundError, match="didn't finish"):
        TokenStore(spark, str(tmp_path))
    (tmp_path / "manifest.json").write_bytes(
        (local_store_path(store) / "manifest.json").read_bytes()
    )
    (tmp_path / "dictionary.zdict").write_bytes(b"another one")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, CORPUS), str(tmp_path), load(TOKENIZER_FILE)[0]
        )


def test_token_digests_on_sample_corpus(spark, ids_of):
    sample_dir = str(sample_tables_dir("sf0.001"))
    start = 0
    expected = []
    for doc in sorted(
        rows(read_corpus_table(spark, sample_dir, "documents")),
        key=lambda doc: doc["doc_id"],
    ):
        ids = np.array(ids_of(doc["text"]), "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_digests(spark, sample_dir).collect())) == expected
