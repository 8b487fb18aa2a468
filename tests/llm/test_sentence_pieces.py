import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rollcall.llm import queries
from rollcall.llm.piece_codec import decode, encode_documents
from rollcall.llm.piece_model import PieceModel
from rollcall.llm.settings import resolve_vocabulary_path
from tests.helpers import bag, read_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose, records


@pytest.fixture(scope="module")
def model_file():
    return resolve_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def assert_encoding_matches_library(processor, encoded_df, rows):
    actual = [(r["doc_id"], str(r["ids"]), r["lossless"]) for r in records(encoded_df)]
    expected = [
        (
            doc_id,
            str(None if text is None else processor.encode(text)),
            "▁" not in (text or ""),
        )
        for doc_id, text, *_ in rows
    ]
    assert [row[0] for row in bag(expected) - bag(actual)] == [] and len(actual) == len(
        rows
    )


def test_sample_corpus_encoding_matches_sentencepiece(spark, sample_dir, library):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_encoding_matches_library(
        library, queries.sentence_pieces(spark, sample_dir), rows
    )


@pytest.mark.parametrize("frequent_words", [0, 500])
def test_edge_case_encoding_matches_sentencepiece(
    spark, model, library, frequent_words
):
    rng = random.Random(frequent_words)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    texts = ["".join(rng.choices(pieces, k=60)) for _ in range(400)]
    texts += [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ["ab", "el ", "=- ", "   t", ".*/"] * 10
    ]
    texts += [char * n + "x" for char in " -=a\r" for n in range(40)]
    texts += ["a▁b", "ab" * 30_000, " " * 3000, "𐍈𐍈 �"]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded_df = encode_documents(
        documents(spark, rows, clashing=True), model, frequent_words
    )
    assert_encoding_matches_library(library, encoded_df, rows)


def test_pretokenization_is_batch_independent_and_never_splits_a_piece(model):
    rng = random.Random(0)
    pieces = set(model.pieces["piece"].to_pylist())
    texts = [
        "".join(rng.choices("ghnwayiu é日", k=rng.randrange(9))) for _ in range(3000)
    ]
    texts += ["Mea", "nw", "hile", "Meanwhile", "xnwx"]
    batch_words = model.spelling.words(pa.array(texts)).to_pylist()
    assert batch_words[-2] == [b" Meanwhile"] and not any(
        b"nw" in word for word in batch_words[-1]
    )
    for text, words in zip(texts, batch_words):
        assert model.spelling.words(pa.array([text])).to_pylist() == [words]
        for boundary in range(1, len(words)):
            left, right = b"".join(words[:boundary]), b"".join(words[boundary:])
            crossing_spans = {
                left[i:] + right[: j + 1]
                for i in range(len(left))
                for j in range(len(right))
            }
            assert not crossing_spans & pieces


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, model_file, tmp_path
):
    # Synthetic scores are multiples of 1/8, so sums are exact in floating point and often tie.
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randint(8, 40) / 8
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    rows = [(n, f"{prose(n)}  é 𐍈\t日本") for n in range(40)]
    encoded_df = encode_documents(
        documents(spark, rows), PieceModel(tmp_path / "unigram.model")
    )
    assert_encoding_matches_library(
        SentencePieceProcessor(model_proto=proto.SerializeToString()), encoded_df, rows
    )


def test_decode_round_trips_text_and_handles_special_and_invalid_ids(
    spark, model, library
):
    cases = [
        (library.encode(row[1]), row[1])
        for row in make_edge_case_rows()
        if row[1] is not None
    ]
    cases += [(None, None), ([1, *library.encode(" hi"), 2], " hi"), ([3 + 0xE2], "�")]
    cases += [
        ([*library.encode("a"), unknown_id], "a ⁇ ")
        for unknown_id in (None, 0, -1, 32_000)
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert all(
        text == decoded
        for text, decoded in cases_df.select(
            "text", decode(col("ids"), model)
        ).collect()
    )


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalises text"):
        PieceModel(tmp_path / "lossy.model")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_text(spark, model, library, rows):
    assert_encoding_matches_library(
        library, encode_documents(documents(spark, rows), model), rows
    )
