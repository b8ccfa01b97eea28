import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from orbweave.llm import sentence_pieces
from tests.llm.corpora import prose


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_ids_are_those_of_the_models_own_encoder_and_give_the_text_back(spark, model):
    rng = random.Random(9)
    # made up for the test: text without spaces , unknown characters, missing texts
    texts = [" ".join(prose(rng, 400)), "".join(prose(rng, 300)), "international" * 120, "  two  spaces \n\t tab", "漢字🙂 é" * 90, "The end of the story. " * 60, "", None, "x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    whole = SentencePieceProcessor(model_proto=model)
    for giant in (10**9, 600):  # all in one task each, then long ones dealt out
        encoded = sentence_pieces.encode(docs, model, chunk=100, giant=giant)
        got = {r.doc_id: r for r in sentence_pieces.decode(encoded, model).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            assert got[i].text == (text or "")
            assert np.frombuffer(bytes(got[i].ids), np.int32).tolist() == whole.encode(text or "")


def test_long_texts_are_cut_only_where_no_piece_spans(model):
    pieces = sentence_pieces.Pieces(model)
    assert pieces.chunks("ab  cd ef", 3) == ["ab  cd", " ef"]
    assert len(pieces.chunks("The end of the story. " * 60, 100)) > 10
